"""Wording of common licences, by family: the texts that licence statements are compared with.

Placeholders for names and years are left out. Long texts are those that authors put at
the top of files or beside their work, paragraph by paragraph.
"""

NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.", "Apache License 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        "License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
        "either express or implied. See the License for the specific language governing permissions "
        "and limitations under the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "The MIT License (MIT)",
        "This software is licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
        "to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, "
        "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
        "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE "
        "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
        "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE.",
        "SPDX-License-Identifier: MIT",
    ],
    "isc": [
        "The ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this permission "
        "notice appear in all copies.",
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO "
        "THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.",
        "SPDX-License-Identifier: ISC",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY "
        "EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
        "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
        "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. "
        "See the GNU General Public License for more details.",
        "You should have received a copy of the GNU General Public License along with this program. "
        "If not, see https://www.gnu.org/licenses/.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of "
        "the GNU Lesser General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "public-domain": [
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, "
        "either in source code form or as a compiled binary, for any purpose, commercial or "
        "non-commercial, and by any means.",
        "Dieses Werk ist gemeinfrei.", "Cette œuvre est dans le domaine public.",
        "Esta obra está en el dominio público.",
    ],
    "proprietary": [
        "Copyright 2024. All rights reserved.", "All rights reserved.",
        "(c) 2024 The Company", "© 2024 The Company", "© The Company Ltd", "Copyright (c) 2024 by the authors",
        "No part of this publication may be reproduced, distributed or transmitted in any form or by "
        "any means without the prior written permission of the publisher.",
        "Alle Rechte vorbehalten.", "Tous droits réservés.", "Todos los derechos reservados.",
    ],
    # Statements that leave the licence open, or name one of no family above.
    "unknown": [
        "See the LICENSE file for the terms.", "See LICENSE for license information.",
        "This software is distributed under the terms of the license in the file COPYING.",
        "Use of this source code is governed by a license that can be found in the LICENSE file.",
        "Licensed under the terms of the Example License.", "Released under the Example Public License.",
        "Siehe die Lizenz in der Datei LICENSE.", "Voir le fichier LICENSE pour la licence.",
        "Consulte la licencia en el archivo LICENSE.",
    ],
}

# Names by which short statements refer to a family, and such statements in several languages.
NAMES = {
    "apache": ["Apache-2.0", "Apache 2"],
    "mit": ["MIT"],
    "isc": ["ISC"],
    "bsd": ["BSD", "BSD-3-Clause"],
    "gpl": ["GPL", "GPLv3", "GPL-3.0", "GNU GPL", "AGPLv3"],
    "lgpl": ["LGPL", "LGPLv3", "LGPL-2.1"],
    "mpl": ["MPL", "MPL-2.0"],
    "unknown": ["Eclipse Public", "European Union Public", "Common Public", "Artistic", "Boost Software", "zlib"],
}
STATEMENTS = [
    "Released under {}.", "Distributed under the terms of {}.", "Released under the {} License.",
    "Available under the terms of the {} License.",
    "Veröffentlicht unter der {}-Lizenz.", "Distribué sous licence {}.", "Publicado bajo la licencia {}.",
]

# Sentences that use the same words without stating a licence.
ORDINARY = [
    "You need a driving licence to rent a car.", "The bar lost its licence last year.",
    "The author holds the copyright of several books.", "A licence fee is due each month.",
    "Ask for permission before you enter.", "The general public was not admitted.",
    "They discussed which license to choose for the project.",
    "The new version of the law was released in May.", "Copyright is a kind of property right.",
    "Points (a), (b) and (c) are explained below.", "He was released without conditions.",
    "The software is easy to use and free of charge.", "You can renew the licence at the counter.",
    "All rights and duties pass to the new owner.", "The file is in the folder for this work.",
]

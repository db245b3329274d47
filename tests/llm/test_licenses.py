from pyspark.sql import functions as F

from storefold.llm import licenses
from storefold.llm.licenses import find_licenses


def test_families_of_notices_and_other_lines(spark, documents):
    ordinary = [(i, f"The {w} went home early.\nIt was a {w} day for the whole {w} village.")
                for i, w in enumerate("green tired busy small happy quiet northern old".split() * 9)]
    cases = {
        100: ("Released under the MIT License.", "mit"),
        101: ("licensed under the apache license, version 2.0", "apache"),
        102: ("This work is licensed under the GNU General Public License, version 2.", "gpl"),
        103: ("Licensed under CC BY-NC 3.0.", "cc-by-nc"),
        105: ("Released under GPLv3.", "gpl"),
        106: ("Distributed under the terms of Apache-2.0", "apache"),
        107: ("Das Programm steht unter der MIT-Lizenz.", "mit"),
        108: ("Ce logiciel est distribué sous licence BSD.", "bsd"),
        109: ("Released under LGPL-3.0", "lgpl"),
        104: ("Published under the terms of the Foo Public License.", "unknown"),
    }
    rows = ordinary + [(i, f"Some text.\n{t}\nMore.") for i, (t, _) in cases.items()]
    docs = documents(rows + [(200, None), (201, ""), (None, "All rights reserved.")]) \
        .withColumn("family", F.lit("own"))
    found = {r["doc_id"]: (r["line"], r["family"]) for r in find_licenses(docs).collect()}
    assert found.pop(None)[0] == 0
    assert found == {i: (1, family) for i, (_, family) in cases.items()}
    assert find_licenses(docs.limit(0)).count() == 0


def test_every_copyright_sign_gets_a_row(spark, documents):
    docs = documents([(1, "(c) 2024 Example Ltd"), (2, "© Example Ltd"), (3, "Alle Rechte vorbehalten."),
                      (4, "(c) is the third point"), (5, "Sie kam mit dem Zug."), (6, "SIE KAM MIT DEM ZUG.")])
    assert {r["doc_id"] for r in find_licenses(docs).collect()} == {1, 2, 3}


# Wordings made up for this test; none is among the texts that the model is trained on.
HELD_OUT = {
    "mit": ["The code in this repository is released under the MIT License",
            "All examples are available under the MIT license.",
            "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND",
            "software and associated documentation files, to deal in the Software"],
    "isc": ["Permission to use, copy, modify, and distribute this software for any purpose is hereby granted"],
    "apache": ["This project is licensed under the Apache License 2.0.",
               "you may not use this file except in compliance with the License."],
    "gpl": ["The source is licensed under the GNU General Public License version 2",
            "it under the terms of the GNU General Public License as published by"],
    "bsd": ["Redistribution and use in source and binary forms are permitted"],
    "cc-by-sa": ["Our texts are licensed under a Creative Commons Attribution-ShareAlike 3.0 License."],
    "unknown": ["This software is distributed under the terms described in the LICENSE file."],
    None: ["You can apply for a fishing licence at the town hall on Monday.",
           "The general impression was that the public liked the new version.",
           "She asked for permission to use the copy machine.", "Die Fahrschule hat keine Lizenz mehr.",
           "The notice was included in the file by the author.", "Sie fuhr mit der Bahn unter dem Berg.",
           "It was released last year and sold many copies.", "The conditions on the road were bad."],
}


def test_held_out_wordings(spark, documents):
    lines = [(family, text) for family, texts in HELD_OUT.items() for text in texts]
    ordinary = [(1000 + i, f"The {w} went home early {i} times.\nIt was a {w} day.")
                for i, w in enumerate("green tired busy small happy quiet northern old".split() * 20)]
    docs = documents([(i, text) for i, (_, text) in enumerate(lines)] + ordinary)
    found = {r["doc_id"]: r["family"] for r in find_licenses(docs).collect()}
    stated = {i for i, (family, _) in enumerate(lines) if family}
    right = sum(found.get(i) == lines[i][0] for i in stated)
    assert right >= 0.9 * len(stated), {lines[i]: found.get(i) for i in stated}
    assert len(found.keys() - stated) <= 1, [lines[i] for i in found.keys() - stated if i < 1000]


def test_every_ordinary_line_counts_in_training(spark, documents, monkeypatch):
    """A phrase close to a licence is judged by all lines, not only by those of some documents."""
    seen = []
    real = licenses.train
    monkeypatch.setattr(licenses, "train", lambda s, lines: seen.append(lines.count()) or real(s, lines))
    licenses.find_licenses(documents([(i, f"First line {i}.\n\nSecond line.\nThird line.") for i in range(40)]))
    assert seen == [120]

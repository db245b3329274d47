from storefold.llm.html_text import main_texts

# Invented pages.
PLAIN = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="page menu-open">
<header>Site</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies to make this page better for all of our readers.</p></div>
<div id="content-17"><h1>Title &amp; more</h1><p>First   line<br>goes <b>on</b>&nbsp;here.
<p>Second &lt;p&gt; is<!-- <p>hidden --> longer than the first one.</p>
<script>var t = "</p><p>no";</script><ul><li>one<li>two</ul><form><p>Your name</p></form></div>
<aside><p>Read these other stories about very different things, too.</p></aside>
<section class="comments"><p>I have never read anything better than this in my life.</p></section>
<footer>&copy; all of us</footer></body></html>"""
TEXT = "Title & more\n\nFirst line goes on here.\n\nSecond <p> is longer than the first one.\n\none\n\ntwo"


def texts(spark, rows):
    pages = spark.createDataFrame([(i, u, h, "own") for i, u, h in rows],
                                  "page_id long, url string, html string, text string")
    return {r["page_id"]: r["text"] for r in main_texts(pages).collect()}


def test_article_without_its_surroundings(spark):
    other = PLAIN.replace("content-17", "content-9")
    assert texts(spark, [(1, "http://a/1", PLAIN), (2, "http://a/2", other)]) == {1: TEXT, 2: TEXT}


def test_pages_follow_the_path_that_their_host_agrees_on(spark):
    page = "<body><div class='story'><p>{}</p></div><div class='extra'><p>{}</p></div></body>"
    rows = [(i, "http://h/", page.format("long story " * 9, "")) for i in range(5)]
    rows.append((9, "http://h/", page.format("short", "a much longer extra text " * 3)))
    found = texts(spark, rows)
    assert found[9].startswith("short")


def test_odd_pages(spark):
    found = texts(spark, [(1, None, None), (2, "x", ""), (3, None, "only <b>text &am"), (4, "", "<p"),
                          (4, "", "<p"), (5, "u", "<div title='a > b'><p>x" + "<i>y</i> " * 20000)])
    assert {k: found[k] for k in (1, 2, 3, 4)} == {1: "", 2: "", 3: "only text &am", 4: ""}
    assert len(found[5]) == 40000
    assert texts(spark, []) == {}


def test_captions_belong_to_the_article(spark):
    page = "<article><p>Before it.</p><figure><img src=a><figcaption>A boat</figcaption></figure><p>After</article>"
    assert texts(spark, [(1, "http://a/", page)]) == {1: "Before it.\n\nA boat\n\nAfter"}


def test_names_that_describe_the_layout_hide_nothing(spark):
    story, talk = "A story that goes on for a while.", "<p>" + "What a fine story this is! " * 9 + "</p>"
    pages = [
        f"<div class='layout has-sidebar'><p>{story}</p></div><div class='sidebar'><p>Other stories</p></div>",
        f"<div class='no-left-sidebar'><article><p>{story}</p></article></div><div id=comments>{talk}</div>",
        f"<div class='sidebar-right'><main><p>{story}</p></main></div><div class='banner'><p>Buy!</p></div>",
        f"<div class='social-page'><div><p>{story}</p></div><div class='share'><p>Share</p></div></div>",
        f"<div class='menu-left'><div><p>{story}</p></div></div><div class='comments'>{talk}</div>",
        f"<div class='ad'>{talk}</div><main><div class='sidebar-left'><p>{story}</p></div></main>",
        f"<div><p>{story}</p></div><div class='comments'><article class='comment'>{talk}</article></div>",
    ]
    found = texts(spark, [(i, f"http://host{i}/", p) for i, p in enumerate(pages)])
    assert found == {i: story for i in range(len(pages))}


def test_silent_elements_end_with_their_parent(spark):
    page = "<article><p>Before {} it.</p><p>The rest of the story.</p></article>"
    silent = ["<svg class='x' />", "<svg><path d='M0'/><text>No</text></svg>", "<b><object data=a>No</b>",
              "<select><option>No<option>No</select>", "<noscript><p>No</p><img src=a></noscript>"]
    found = texts(spark, [(i, f"http://host{i}/", page.format(t)) for i, t in enumerate(silent)] + [
        (10, "http://a/", page.replace("it.", "<noscript>No").format("it.")),
        (11, "http://b/", page.format("<math><mi>x</mi><mo>=</mo><mn>2</mn></math> and <math/>"))])
    want = "Before it.\n\nThe rest of the story."
    assert found == {**{i: want for i in range(len(silent))}, 10: want,
                     11: want.replace("it.", "x=2 and it.")}


def test_titles_sources_and_forms_around_the_page(spark):
    story = "<p>A story that goes on for a while.</p><p>And then it comes to an end.</p>"
    text = "A story that goes on for a while.\n\nAnd then it comes to an end."
    menu = "<div><a href=/>Home</a> <a href=/a>About</a></div>"
    sources = "<ul><li><a href=/1>A report on long stories</a></li><li><a href=/2>How stories end</a></li></ul>"
    pages = [
        f"<body>{menu}<div class=post><h1><a href=/x>The title</a></h1><div class=entry>{story}</div></div></body>",
        f"<body><form id=all><div>{story}</div><input name=q></form></body>",
        f"<body>{menu}<div class=page><div class=text>{story}</div><div class=sources>{sources}</div></div></body>",
        f"<header>Site</header><article><header class=entry-header><h1>The title</h1></header>{story}</article>",
        f"<div>{story}</div><form><p>Your name and your message to us</p></form>",
        f"<div><div class=a>{story}</div><div class=b><h3><a href=/y>Quite another story</a></h3></div></div>",
    ]
    found = texts(spark, [(i, f"http://host{i}/", p) for i, p in enumerate(pages)])
    assert found == {0: f"The title\n\n{text}", 1: text, 3: f"The title\n\n{text}", 4: text, 5: text,
                     2: f"{text}\n\nA report on long stories\n\nHow stories end"}

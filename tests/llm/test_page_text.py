from marquee.llm.page_text import main_text, page_texts

PROSE = "A made-up sentence that is long enough to count as prose, with a comma or two in it."


def test_article_without_its_surroundings():
    html = f"""<!DOCTYPE html><html class="no-menu"><head><title>T &amp; T</title><style>p{{}}</style>
    <script>var t="</p><p>no";</script></head><body class="with-sidebar"><header>Site</header>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><!-- ad --><div class="ad">{PROSE}</div>
    <div id="cookie-notice">{PROSE}</div><article><h1>T &amp; T</h1><p><b>{PROSE}<br><p>One&nbsp;
    two\tthree &lt;b&gt; caf&eacute;.</p><p>Of.</p><aside>{PROSE}</aside><form>Name <input></form></article>
    <section class="comments"><article class="comment"><p>{PROSE}</p></article></section>
    <div class="sidebar"><p>{PROSE}</p></div><footer>&copy; me</footer>"""
    assert main_text(html) == f"T & T\n{PROSE}\nOne two three <b> café.\nOf."


def test_pages_without_an_article_element():
    menu = "".join(f'<div><a href="/{i}">Link {i}</a> <a href="/x">x</a></div>' for i in range(12))
    body = f"<div><h2>Head</h2><p>{PROSE}</p><p>{PROSE}</p><p>Short.</p><p>{PROSE}</p></div>"
    assert main_text(f"<body>{menu}{body}{menu}</body>") == f"Head\n{PROSE}\n{PROSE}\nShort.\n{PROSE}"


def test_marks_on_elements_that_hold_the_article_or_its_heading():
    story = f"<p>{PROSE}</p><p>Short.</p><p>{PROSE}</p>"
    side = f'<div class="sidebar"><p>{PROSE}</p></div>'
    text = f"{PROSE}\nShort.\n{PROSE}"
    assert main_text(f'<body><div class="content has-sidebar">{story}</div>{side}</body>') == text
    assert main_text(f'<body><form id="search"><div><h1>Head</h1>{story}</div>{side}</form></body>') == f"Head\n{text}"
    head = '<header class="entry-header"><h1>Head</h1></header>'
    assert main_text(f"<body><article>{head}{story}</article>{side}</body>") == f"Head\n{text}"
    remarks = f'<div class="comments">{"<p>" + PROSE + "</p>"}</div>' * 9
    assert main_text(f"<body><div><h1>Head</h1>{story}</div>{remarks}</body>") == f"Head\n{text}"


def test_article_elements_are_a_hint_only():
    links = "<ul>" + "".join(f'<li><a href="/{i}">Other story {i}</a></li>' for i in range(9)) + "</ul>"
    story = f"<h1>Head</h1><p>{PROSE}</p><p>Short.</p><p>{PROSE}</p>"
    text = f"Head\n{PROSE}\nShort.\n{PROSE}"
    assert main_text(f"<body><article>{story}{links}</article></body>") == text
    teaser = '<article><h3><a href="/x">Next</a></h3><p>More.</p></article>'
    assert main_text(f"<body><div>{story}</div>{teaser}</body>") == text


def test_nothing_of_an_article_in_parts_is_lost():
    a, b, c = (f"{PROSE} {x}" for x in ("One.", "Two.", "Three."))
    pages = {
        f"<div>{a}</div><div>{b}</div><div>{c}</div>": [a, b, c],
        f"<div><h2>First</h2><p>{a}</p></div><div><h2>Second</h2><p>{b}</p></div>": ["First", a, "Second", b],
        f"<div><h1>Head</h1><p>{a}</p><table><tr><td>1</td><td>2</td></tr></table><p>{b}</p></div>": ["Head", a, "1 2", b],
        f'<div><h1>Head</h1><p>{a}</p><div class="quote">Brief quote.</div><p>{b}</p></div>': ["Head", a, "Brief quote.", b],
        f'<article><p>{a}</p><p class="share-text">{b}</p><section id="related-work"><h2>Work</h2><p>{c}</p></section></article>':
            [a, b, "Work", c],
        f"<head><title>T</title><p>{a}": [a],
    }
    for html, lines in pages.items():
        assert main_text(html).split("\n") == lines
        if not html.startswith("<head>"):
            menu = "<nav>" + "".join(f'<a href="/{i}">Link {i}</a> ' for i in range(9)) + "</nav>"
            page = f"<html><head><title>T</title></head><body>{menu}{html}<footer>Made by us.</footer></body></html>"
            assert main_text(page).split("\n") == lines


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "deep"
    html = [None, "", " ", "plain text", "<p>", "<script>x", "<p>a<p>b", deep, "<p>" + "word " * 200000, "<![x", "</p></b>x"]
    want = ["", "", "", "plain text", "", "", "a\nb", "deep", ("word " * 200000).strip(), None, "x"]
    rows = spark.createDataFrame(list(enumerate(html)), "page_id long, html string").selectExpr(
        "*", "null as url", "'mine' as text")
    got = {r["page_id"]: r["text"] for r in page_texts(rows, carry=("page_id",)).collect()}
    assert all(got[i] == w for i, w in enumerate(want) if w is not None)
    assert page_texts(rows.where("false"), carry=("page_id",)).count() == 0

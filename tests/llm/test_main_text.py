"""Main text of made-up pages, and the cut against trying every labelling."""

import random
import time

from quantlake.llm import main_text as m

LONG = "A sentence of the article that is long enough to read as one. "
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a = "<p>no</p>";</script></head>
<body class="page no-sidebar"><header class=top><h1>Site</h1></header><nav><ul><li><a href=/a>Menu</a></ul></nav>
<div id="cookie-notice">We use cookies, please accept them all.</div><div class="ad">Buy this now.</div>
<div class=layout><main><article><header><h1>Title &lt;x&gt; &amp;amp;</h1></header>
<p><b>{LONG}<br>after  a
break<p>Second, with <a href=x>a link</a>&#33;<ul><li>one<li>two</ul><!-- no --><form><input><button>Go</button>Mail</form></article>
<section class="comments"><h3>Comments</h3><article class="comment"><p>{LONG}</p></article></section></main>
<aside><p>{LONG}</aside></div><footer>&copy; me</footer>"""


def test_article_without_its_surroundings():
    assert m.main_text(PAGE).split("\n\n") == [
        "Title <x> &amp;", f"{LONG}after a break", "Second, with a link!", "one", "two"]


def test_odd_pages():
    assert [m.main_text(x) for x in (None, "", "<p> &nbsp; </p>", "<script>x")] == [""] * 4
    assert m.main_text("only text") == "only text"
    assert m.main_text("</p></div>a<p>b</i>") == "a\n\nb"
    assert m.main_text("<div>" * 3000 + "deep") == "deep"
    many = m.main_text("<article>" + "<p>Some words here.</p>" * 20_000)
    assert many.count("\n\n") == 19_999


def test_head_ends_without_its_closing_tag():
    head = "<html><head><meta charset=utf-8><title>T</title><style>p{}</style>"
    for page in (f"<body><p>{LONG}", f"<p>{LONG}", f"<img src=x>{LONG}", LONG, f"</head><body><p>{LONG}", f"<noscript><body><p>{LONG}"):
        assert m.main_text(head + page) == LONG.strip()


def test_layout_words_do_not_count_against_an_article():
    for name in ("layout no-sidebar", "has-sidebar", "page--with-menu", "sidebar-right", "fixed-header", "l-without_header wide"):
        assert m.main_text(f'<body><div class="{name}"><article><p>{LONG}</p></article></div>') == LONG.strip()
    assert m.main_text(f'<body><div class="no-sidebar"><p>{LONG}</p></div>') == LONG.strip()
    for name in ("sidebar", "related-posts", "footer-widgets"):
        assert m.main_text(f'<body><div class="{name}"><article><p>{LONG}</p></article></div>') == ""
    assert m.main_text(f'<body><div class="sidebar-right"><p>{LONG}</p></div>') == ""


def test_minimum_cut_is_the_cheapest_labelling():
    r = random.Random(4)
    for _ in range(150):
        n = r.randint(0, 8)
        scores = [r.uniform(-2, 2) for _ in range(n)]
        ties = [(a, b, r.uniform(0, 2)) for a in range(n) for b in range(a) if r.random() < 0.5]

        def cost(label):
            own = sum(max(s, 0) if not kept else max(-s, 0) for s, kept in zip(scores, label))
            return own + sum(c for a, b, c in ties if label[a] != label[b])

        best = min(cost([k >> i & 1 for i in range(n)]) for k in range(2**n))
        assert abs(cost(m.minimum_cut(scores, ties)) - best) < 1e-6


def test_table(spark):
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (2, None, None, "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    out = m.extract_main_text(df).collect()
    assert [(r.page_id, r.url, r.n_chars == len(r.text)) for r in out] == [(1, "u", True), (2, None, True), (2, None, True)]
    assert m.extract_main_text(df.limit(0)).count() == 0


def test_a_form_around_the_page_is_no_form():
    form = '<form method=post id="form1" class="form"><div>{}<input name=q></div></form>'
    assert m.main_text("<body>" + form.format(f"<h1>Title</h1><p>{LONG}</p>" + "<nav><a href=/>Home</a></nav>")) == f"Title\n\n{LONG.strip()}"
    assert m.main_text(f"<body><p>{LONG}{LONG}</p>" + form.format("<p>Write to us, we answer soon.</p>")) == f"{LONG}{LONG}".strip()


def test_ids_made_from_headings_do_not_count():
    page = f"""<article><h1>Drug</h1><h2 id="legal-status">Legal status</h2><p>{LONG}</p>
    <section id="side-effects"><h2 id=search>Side effects</h2><p>{LONG}</p></section>
    <section id="newsletter-box"><p>Get our letter.</p></section><div id="side"><p>{LONG}</p></div></article>"""
    assert m.main_text(page).split("\n\n") == ["Drug", "Legal status", LONG.strip(), "Side effects", LONG.strip()]
    assert m.main_text(page.replace("article>", "div>")) == m.main_text(page)


def test_formulas_stay_in_their_sentence():
    formula = '<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation encoding="application/x-tex">x = 2</annotation></math>'
    assert m.main_text(f"<p>{LONG}Here {formula} holds.</p>") == f"{LONG}Here x=2 holds."


def test_time_grows_with_the_page():
    start = time.monotonic()
    for piece in ("<font>a ", "<font><p>a", "<b><div>a</b>", "<i>a</b>", "<li><font>a", "<td>a<font>", "<a href=x>a", "<form>a"):
        m.main_text(f"<body><p>{LONG}" + piece * 50_000)
    assert time.monotonic() - start < 60

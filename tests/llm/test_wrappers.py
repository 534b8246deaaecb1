"""Wrappers and main texts of pages that are made up for the test."""

from immostar.llm import wrappers as W

PAGE = """<!DOCTYPE html><html><head><title>T {n}</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="home">
<header><a href="/">Site</a></header><nav><ul><li>Home<li>News</ul></nav><!-- ad <p>x</p> --><div class="top-ad">Buy {n}</div>
<article><header><h1>Head&nbsp;{n} &amp; more</h1></header>{body}
<div id="comments"><p>First!</p></div><form><p>Mail</p><input value=">"></form><aside>See</aside></article>
<div class='sidebar'>Side</div><footer>&copy; {n}</footer></body></html>"""


def test_main_text(spark):
    pages = [
        (1, "http://a.example/1", PAGE.format(n=1, body="<p>One\n <b>bold</b>&lt;b&gt;<p>Two<br>lines</p><ul><li>x<li>y</ul>"), "x"),
        (2, "http://a.example/2", PAGE.format(n=2, body="<p>Only"), "x"),
        (2, "http://A.example/2", PAGE.format(n=2, body="<p>Only"), "x"),
        (3, None, None, "x"), (4, "", "", "x"), (5, "http://b.example", "bare &eacute; text", "x"), (6, "nowhere", "<nav>Menu</nav><script>x", "x"),
    ]
    found = W.extract(spark.createDataFrame(pages, "page_id long, url string, html string, text string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == [
        (1, "Head 1 & more\nOne bold<b>\nTwo lines\nx\ny"), (2, "Head 2 & more\nOnly"), (2, "Head 2 & more\nOnly"), (3, ""), (4, ""), (5, "bare é text"), (6, ""),
    ]
    assert W.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_alignment_finds_optional_and_repeated_groups():
    a = W.page_wrapper("<div><h1>A</h1><p>x</p><p>y</p></div>")
    b = W.page_wrapper("<div><h1>A</h1><ul><li>z</ul><p>y</p></div>")
    assert W.expression(a) == "<div>(<h1>(text)<p>(text)+)"
    assert W.expression(W.aligned(a, b)) == "<div>(<h1>(text)<ul>(<li>(text))?<p>(text)+)"


def test_template_text_without_an_article_element():
    wrapper = W.aligned(*(W.page_wrapper(f"<div><h2>Welcome</h2><p>{text}</p></div>") for text in ("one", "two")))
    assert W.main_slots(wrapper) == ["/div/p"]


def test_host_with_two_templates(spark):
    other = "<body><div class='top'>Welcome</div><div class='content'><h1>Title {n}</h1><p>Text {n}</p></div><div class='sidebar'>Side {n}</div></body>"
    single = "<body><section><p>Lone page</p></section></body>"
    pages = [PAGE.format(n=n, body=f"<p>Body {n}") for n in range(3)] + [other.format(n=n) for n in range(3, 6)] + [single]
    for host in ("http://a.example/", ""):
        found = W.extract(spark.createDataFrame([(i, f"{host}{i}", p) for i, p in enumerate(pages)], "page_id long, url string, html string")).collect()
        assert [r.text for r in sorted(found)] == [f"Head {n} & more\nBody {n}" for n in range(3)] + [f"Title {n}\nText {n}" for n in range(3, 6)] + ["Lone page"]


def test_text_of_a_single_page_is_not_the_templates():
    wrapper = W.aligned(W.page_wrapper("<div><p>one</p></div>"), W.page_wrapper("<div><p>two</p><ul><li>x<li>x</ul></div>"))
    assert W.main_slots(wrapper) == ["/div/p", "/div/ul/li"]


def test_copies_of_a_page_count_once(spark):
    pages = [(f"http://a.example/{i}", PAGE.format(n=i // 40, body="<p>Copy")) for i in range(80)]
    assert W.page_wrappers(spark.createDataFrame(pages, "url string, html string")).count() == 2


def text_of(page):
    return W.main_text(page, set(W.main_slots(W.page_wrapper(page))))


def test_class_names_of_pages_and_articles_that_only_sound_aside():
    inside = "<p>Text</p><div class='comments'><article class='comment'><p>First!</p></article></div>"
    for page in (
        f"<body class='has-sidebar ad-free'><article>{inside}</article></body>",
        f"<article class='post comments-open'>{inside}</article>",
        f"<div class='with-sidebar'><main>{inside}</main></div>",
        f"<body><svg class='i'/><article>{inside}</article><svg><text>x</text></svg></body>",
    ):
        assert text_of(page) == "Text", page


def test_deep_and_broken_pages_take_time_in_proportion():
    for deep in (1200, 20_000):
        assert text_of("<div>" * deep + "<article><p>Deep</p></article>" + "</div>" * deep) == "Deep"
        assert text_of("<article><p>Top</p>" + "<div>" * deep + "<nav>Menu</nav></article>") == "Top"
    assert "end" in text_of("<article>" + "<a href='x>" * 8000 + "</a><p>'> end" + '<i "' * 8000)

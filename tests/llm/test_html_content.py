"""Main text of made-up pages."""

import time

import pytest

from tesserae.llm import html_content


@pytest.mark.parametrize("page, want", [
    ("<article><h1>T &amp; U</h1><p>a <b>b</b>c<br>d\n  e<p>f</article><footer>x</footer>", "T & U\na bc d e\nf"),
    ("<body><nav>menu</nav><div>one</div>two<aside>side</aside><script>if(a<b){}</script></body>", "one\ntwo"),
    ("<main><p>x</p><div class='comments'><p>reader</p></div><form>f</form><!-- <p>no</p> --><p>y &lt;z&gt;</main>",
     "x\ny <z>"),
    ('<article><div class="ad-box">buy</div><p title="a>b">t</p></article>', "t"),
    ("plain & text", "plain & text"), ("", ""), ("<article></article>", ""), ("<p>open <i>tag", "open tag"),
    ("<ul><li>a<li>b</ul></div></p>c", "a\nb\nc"),
])
def test_text_of_one_page(page, want):
    assert html_content.main_text(page) == want


def wrapper(pages):
    roots = map(html_content.parse, pages)
    return html_content._fold(("h", html_content.template(r, html_content._page_digest(r))) for r in roots)["h"]


def texts(pages):
    tree = html_content._recurring(wrapper(pages))
    return [html_content.main_text(p, tree) for p in pages]


def test_trees_align_and_varying_text_becomes_a_slot():
    pages = [f"<body><div class=top>Site</div><h1>Title {i}</h1>{'<p>x</p>' * i}<div>legal</div></body>" for i in range(4)]
    merged = wrapper(pages)
    top, title, text, legal = merged[2][0][2]
    assert [n[0] for n in (top, title, text, legal)] == ["div.top", "h1", "p", "div"]
    assert top[1] and legal[1] and title[1] is None


NEWS = """<body><ul><li><a href=/>Home</a><li><a href=/s>Shop</a></ul><h1>{0} news</h1><p>Text of {0}.</p>{1}
<table><tr><td>Imprint</table></body>"""
SHOP = """<div id=top><p>Free delivery</p></div><main><h2>{0}</h2><p class='market-share'>About {0}</p>{1}
<div class=box>Call us</div></main><div class=site-footer>{0}</div>"""
BLOG = """<article><h1>My day</h1><section><p>Hello {0}</p></section>{1}</article><div>Powered by a tool</div>"""


@pytest.mark.parametrize("number", [2, 3, 6])
@pytest.mark.parametrize("form, want", [
    (NEWS, "{0} news\nText of {0}."), (SHOP, "{0}\nAbout {0}"), (BLOG, "My day\nHello {0}")])
def test_pages_marked_by_hand(form, want, number):
    """What only one page has stays, what recurs on different pages goes, however many pages there are."""
    pages = [form.format(f"item{i}", "<div class='note'>Only here</div>" if i == 1 else "") for i in range(number)]
    assert texts(pages) == [want.format(f"item{i}") + ("\nOnly here" if i == 1 else "") for i in range(number)]


def test_copies_of_a_page_are_no_template():
    page = "<body><div><p>One story</p></div><ul><li>a</ul></body>"
    assert texts([page] * 4) == ["One story\na"] * 4


@pytest.mark.parametrize("broken", ["<b>", "<a ", "<div>", "<p><i>", "</b><b>", "<a title='", "<a title=\"x>", "<!--", "<script>", "<td><b>",
                                    "<", "&lt;<x"])
def test_broken_pages_take_little_time(broken):
    page = "<article><p>start</p>" + broken * (1_000_000 // len(broken))
    begun = time.process_time()
    tree = html_content.template(html_content.parse(page))
    assert html_content.main_text(page, tree).startswith("start") and time.process_time() - begun < 60


def test_constant_sections_of_a_host_are_left_out(spark):
    page = "<body><div class='intro'><b>Our site</b></div><div class='text'><p>Story {}</p></div></body>".format
    rows = [(i, "http://h.io/x", page(i)) for i in range(5)] + [(5, "http://lone.io/", page(5)), (6, None, None),
                                                                 (7, "http://h.io/y", ""), (7, "http://h.io/y", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumnRenamed("url", "URL")
    out = html_content.extract(pages, "URL").collect()
    texts = {r["page_id"]: r["text"] for r in out}
    assert len(out) == len(rows)
    assert texts == {i: f"Story {i}" for i in range(5)} | {5: "Our site\nStory 5", 6: "", 7: ""}


def test_empty_table(spark):
    assert html_content.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0

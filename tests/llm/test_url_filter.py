"""URL rules, aliases and precedence."""

import pytest
from pyspark.sql import functions as F

from tesserae.llm import url_filter
from tesserae.llm.components import connected_components

RULES = [("block", "net", "/"), ("allow", "good.net", "/en/"), ("block", "bad.com", "/"), ("allow", "ok.org", "/")]
PAGES = "page_id long, url string, html string"


def test_parts_of_an_address(spark):
    urls = ["HTTP://WWW.Ex.COM/a/b?x=/y#z", "https://ex.com?q", "no address", None, "x://É.com#/p", "a://b://c/d"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    got = rows.select(url_filter.host(F.col("url")), url_filter.path(F.col("url"))).collect()
    assert [tuple(r) for r in got] == [
        ("www.ex.com", "/a/b"), ("ex.com", ""), ("", ""), ("", ""), ("É.com", ""), ("b:", "//c/d")]


def test_rules_and_aliases(spark):
    canonical = '<head><LINK href="{}" rel=canonical></head>'.format
    pages = spark.createDataFrame([
        (1, "http://a.good.net/en/1", ""), (2, "http://good.net/de/1", None), (3, "http://notbad.com/", ""),
        (4, "http://mirror.io/1", canonical("http://bad.com/1")),
        (5, "http://mirror.io/2", canonical("http://bad.com/2")),
        (6, "http://other.io/2", '<meta http-equiv="refresh" content="0; url=http://mirror.io/2/">'),
        (7, "http://third.io/", canonical("http://ok.org/x")), (7, "http://third.io/", canonical("http://ok.org/x")),
        (8, None, None), (9, "http://bad.com/3", canonical("http://ok.org/x"))], PAGES)
    out = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge(pages, RULES).collect()}
    assert out == {1: ("good.net/en/", "allow"), 2: ("net/", "block"), 3: (None, "allow"), 4: (None, "block"),
                   5: (None, "block"), 6: (None, "block"), 7: (None, "allow"), 8: (None, "allow"), 9: ("bad.com/", "block")}
    # an observed redirect to an allowed address outweighs the blocked alias
    moved = spark.createDataFrame([("http://mirror.io/1", "http://ok.org/y")], "from_url string, to_url string")
    assert url_filter.judge(pages, RULES, moved).where("page_id = 4").first()["verdict"] == "allow"
    assert url_filter.judge(spark.createDataFrame([], PAGES), RULES).count() == 0


def test_rules_see_the_closing_slash_of_aliases(spark):
    canonical = '<link rel="canonical" href="{}">'.format
    pages = spark.createDataFrame([
        (1, "http://mirror.io/1", canonical("https://spam.net/")), (2, "http://mirror.io/2", canonical("http://good.net/en/")),
        (3, "http://mirror.io/3", '<meta http-equiv="refresh" content="0; url=https://junk.net/">'),
        (4, "http://spam.net", canonical("http://spam.net/"))], PAGES)
    out = {r["page_id"]: r["verdict"] for r in url_filter.judge(pages, RULES).collect()}
    assert out == {1: "block", 2: "allow", 3: "block", 4: "block"}


def test_links_are_read_as_browsers_read_them(spark):
    canonical = '<link rel="canonical" href="{}">'.format
    pages = spark.createDataFrame([
        (1, "http://x.io/?a=1&b=2", canonical("http://bad.com/")), (2, "http://y.io/", canonical("http://x.io/?a=1&amp;b=2")),
        (3, "http://z.io/", f"<!-- {canonical('http://bad.com/')} --><p>"), (4, "http://v.io/", f"<script>'{canonical('http://bad.com/')}'</script>"),
        (5, "http://w.io/", f"<!-- open {canonical('http://bad.com/')}")], PAGES)
    out = {r["page_id"]: r["verdict"] for r in url_filter.judge(pages, RULES).collect()}
    assert out == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


@pytest.mark.parametrize("edges, want", [
    ([(i, i + 1) for i in range(30)], {i: 0 for i in range(31)}),
    ([(9, i) for i in range(8)] + [(20, 21), (5, 5), (33, 33), (None, 4)], {i: 0 for i in [*range(8), 9]} | {20: 20, 21: 20, 33: 33}),
    ([], {}),
])
def test_components(spark, edges, want):
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len(want) and {r["node"]: r["component"] for r in got} == want

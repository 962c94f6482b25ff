"""Vector search against brute force, and URL rules with aliases, on made-up rows."""

import random

from pyspark.sql import functions as F

from dealscope.llm.components import connected_components
from dealscope.llm.sliced_search import sliced_search
from dealscope.llm.url_rules import judged_urls, page_links, resolved
from tests.llm import brute

RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"))


def test_sliced_search_matches_brute_force(spark):
    draw = random.Random(1)
    vectors = [(n, [draw.gauss(0, 0.4) for _ in range(12)]) for n in range(150)]
    vectors += [(200 + n, [0.25] * 12) for n in range(40)]  # many ties
    vectors += [(300, None), (301, [None] * 12), (302, [float("nan")] * 12), (303, [float("inf")] * 12), (304, [0.0] * 12)]
    table = spark.createDataFrame([(*x, 1) for x in vectors], "vec_id long, embedding array<float>, row int")
    exact = [(x.vec_id, x.embedding) for x in table.collect()]
    asks = [n for n, x in enumerate(vectors) if x[0] % 10 == 0]
    for blocks in ({}, {"rows_per_block": 50, "queries_per_block": 7}):
        found = {}
        for x in sorted(sliced_search(table, F.col("vec_id") % 10 == 0, k=8, **blocks).collect()):
            assert x["rank"] == len(found.setdefault(x.query_id, [])) + 1
            found[x.query_id].append((x.vec_id, x.score))
        assert found == brute.neighbours(exact, asks, k=8)


def test_few_or_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0]), (0, [1.0]), (1, [-1.0])], "vec_id long, embedding array<double>")
    got = sorted(map(tuple, sliced_search(table, F.col("vec_id") == 0, k=5).select("query_id", "vec_id", "score").collect()))
    assert got == [(0, 0, 4096), (0, 0, 4096), (0, 1, -4096), (0, 1, -4096)]
    assert sliced_search(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_components_of_chains_and_hubs(spark):
    edges = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a int, b int")).collect()))
    assert got == {**{n: 0 for n in range(41)}, **{n: 100 for n in range(100, 160)}, 200: 200, 201: 200}


def test_rules_and_aliases(spark):
    # Pages made up for this test.
    canonical = '<html><LINK rel="canonical" href="{}"></html>'
    pages = spark.createDataFrame([
        (1, "http://a.Example.com/en/x?q=1", ""), (2, "https://www.example.com/en/x", ""), (3, "http://b.net/es/", None),
        (4, "http://mirror.org/1", canonical.format("http://b.net/es/")),  # alias of a blocked page
        (5, "http://mirror.org/2", '<meta http-equiv="refresh" content="0; url=http://mirror.org/1/">'),  # and its alias
        (6, "http://both.org/", canonical.format("http://c.net/es/1")), (7, "http://both.org/ok", canonical.format("http://both.org/")),
        (8, "http://fine.com/", canonical.format("http://both.org/")),  # an allowed alias comes first
        (9, None, "x"), (10, "no address", "x"), (11, "http://plain.org", "")], "page_id int, url string, html string")
    got = {x.page_id: (x.host, x.path, x.rule, x.verdict) for x in judged_urls(pages, page_links(pages), RULES).collect()}
    assert got[1] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert got[2] == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert got[3][2:] == ("net/es/", "block")
    assert {n: got[n][2:] for n in (4, 5, 6, 7, 8)} == {4: (None, "block"), 5: (None, "block"), 6: (None, "allow"),
                                                         7: (None, "allow"), 8: ("com/", "allow")}
    assert got[9] == got[10] == ("", "", None, "allow") and got[11] == ("plain.org", "", None, "allow")


def test_links_are_resolved_as_browsers_do(spark):
    from urllib.parse import urljoin

    links = ["/es/1", "es/1", "./a", "../a/./b", "../../../a", "..", ".", "?id=2&amp;x=1", "x?y=/../z", "//Other.org/p", "https://o.org/", "a/"]
    pages = ["http://x.net/a/b/c.html?q=/r/s", "http://x.net/a/"]
    table = spark.createDataFrame([(p, k) for p in pages for k in links], "url string, link string")
    for x in table.select("url", "link", resolved(table["link"], table["url"]).alias("got")).collect():
        assert x.got == urljoin(x.url, x.link.replace("&amp;", "&")), x


def test_relative_links_count_and_queries_stay_apart(spark):
    # Pages made up for this test.
    canonical = '<link rel="canonical" href="{}">'
    pages = spark.createDataFrame([
        (1, "http://x.org/en/1", canonical.format("//b.net/es/1")), (2, "http://x.org/2", canonical.format("en/1")),
        (3, "http://y.org/item?id=1", canonical.format("http://b.net/es/2")), (4, "http://y.org/item?id=2", ""),
        (4, "http://y.org/item?id=2", ""), (5, "http://y.org/item?id=1#top", None)], "page_id int, url string, html string")
    got = sorted((x.page_id, x.verdict) for x in judged_urls(pages, page_links(pages), RULES).collect())
    assert got == [(1, "block"), (2, "block"), (3, "block"), (4, "allow"), (4, "allow"), (5, "block")]
    none = pages.limit(0)
    assert judged_urls(none, page_links(none), RULES).count() == 0

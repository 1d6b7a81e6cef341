"""URL verdicts by rule and by list."""

from buslake.llm.urls import judge_urls


def test_rules_and_list(spark):
    expected = {
        1: ("http://A.example.ORG/es/1?x#y", "a.example.org", "/es/1", "example.org/es/", "block"),
        2: ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        3: ("https://badexample.org/es/1", "badexample.org", "/es/1", "org/", "allow"),
        4: ("x://b.com/de/", "b.com", "/de/", "com/de/", "block"),
        5: ("http://www.Listed.net:80/p/?utm_source=1&b=2&a=1#z", "www.listed.net:80", "/p/", None, "block"),
        6: ("http://listed.net/P?b=2&a=1", "listed.net", "/P", None, "allow"),
        7: (None, "", "", None, "allow"), 8: ("no scheme/x", "", "", None, "allow"),
        9: ("http://org", "org", "", None, "allow"), 10: ("http://h.net?q=/a", "h.net", "", None, "allow"),
        11: ("http://x.net/" + "y" * 200000, "x.net", "/" + "y" * 200000, None, "allow"),
    }
    pages = spark.createDataFrame([(i, e[0], "k") for i, e in expected.items()], "page_id long, url string, known string")
    listed = spark.createDataFrame([("https://listed.net/p?a=1&b=2",), ("https://listed.net/p?a=1&b=2",), (None,), ("",)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, listed).collect()}
    assert got == {i: e[1:] for i, e in expected.items()}
    assert judge_urls(pages, listed.limit(0)).count() == len(expected)
    assert judge_urls(pages.limit(0), listed).collect() == []


def test_large_list(spark):
    urls = spark.range(20000).selectExpr("id as page_id", "concat('http://h', id % 97, '.net/', id) as url")
    got = judge_urls(urls, urls.filter("page_id % 3 = 0"))
    assert got.filter("(verdict = 'block') != (page_id % 3 = 0)").count() == 0 and got.count() == 20000

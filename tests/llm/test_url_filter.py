from propensia.llm import url_filter

SCHEMA = "page_id long, url string, verdict string"
CASES = {  # url: host, path, rule, verdict where a rule fits
    "https://WWW.Example.ORG/es/9?x=/": ("www.example.org", "/es/9", "example.org/es/", "block"),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://a.com/fr/x#y": ("a.com", "/fr/x", "com/fr/", "allow"),
    "ftp://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
    "http://a.com?q=/de/": ("a.com", "", None, None),
    "http://org": ("org", "", None, None),
    "http://a.b://c/de/": ("a.b:", "//c/de/", None, None),
    "no address": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def test_rules_decide_first(spark):
    rows = [(i, u, "") for i, u in enumerate(CASES)]
    out = {r["page_id"]: r for r in url_filter.judge_urls(spark.createDataFrame(rows + rows[:1], SCHEMA)).collect()}
    assert len(out) == len(CASES)
    for i, (host, path, rule, verdict) in enumerate(CASES.values()):
        assert (out[i]["host"], out[i]["path"], out[i]["rule"]) == (host, path, rule)
        assert out[i]["verdict"] == (verdict or out[i]["verdict"]) and out[i]["verdict"] in ("allow", "block")


def test_mined_rules_judge_the_rest(spark):
    urls = [f"http://{h}{i}.{d}/x/{i}" for i in range(60) for h, d in (("ads.track", "com"), ("news", "org"))]
    rules = (url_filter.UrlRule("block", "com", "/x/"), url_filter.UrlRule("allow", "org", "/x/"))
    more = ["http://shop.com/y/1", "http://paper.org/y/1"]
    out = {r["page_id"]: r for r in url_filter.judge_urls(
        spark.createDataFrame([(i, u, "") for i, u in enumerate(urls + more)], SCHEMA), rules, otherwise="unknown").collect()}
    assert len(out) == len(urls) + 2
    assert (out[120]["verdict"], out[120]["mined"]) == ("block", ["tld=com"])
    assert (out[121]["verdict"], out[121]["mined"]) == ("allow", ["tld=org"])


def test_no_rows(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], SCHEMA)).count() == 0

"""URL verdicts against a direct reading of the rules."""

import re

from adpulse.llm.url_filter import SITE_RULES, judge_urls, page_verdicts


def brute(url, rules, default="allow"):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split(r"[/?#]", rest)[0]
    path = re.split(r"[?#]", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(-len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = min(fits, default=(0, None, default))
    return host, path, rule, verdict


URLS = [
    "http://Example.COM/en/a?x=1", "https://www.example.com/en/", "https://m.www.example.com/en/x/y#z", "http://example.com",
    "http://example.com/", "http://a.net/es/1", "http://a.net/esx", "http://net/fr/", "http://a.net?/es/", "no url", "", None,
    "http://x.com:80/en/", "http://notexample.com/en/", "a://b://c.com/en/", "http:///en/", "http://ÉX.com//en/", "x://com/\n/en/",
]


def test_rules(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS * 2)], "page_id int, url string, rule string")
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    got = {r["page_id"]: tuple(r)[2:] for r in judge_urls(pages, rules).collect()}
    assert got == {i: brute(u, SITE_RULES) for i, u in enumerate(URLS * 2)}


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id int, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(r)[2:] for r in judge_urls(pages, rules, default="block").collect()] == [("a.com", "/", None, "block")]
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_many_entries_on_stored_pages(spark, odd):
    got = page_verdicts(spark, odd).collect()
    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    assert len(got) == len(urls) and all(tuple(r)[1:] == brute(urls[r["page_id"]], SITE_RULES) for r in got)

from __future__ import annotations

import random
import re

from sealwright.llm.url_filter import filter_urls

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Made up to be odd.
URLS = [
    None, "", "no scheme", "http://", "://a.org", "HTTP://WWW.Example.ORG/es/x?q#f", "http://org/", "http://borg/", "http://a.com/fr/1?x=/de/", "http://a.com?/fr/",
    "http://a.com#x://b.org/", "http://example.org/en/12", "http://a.example.org/en/2", "x://é.com/de/ü\nz", "http://com/fr", "http://a.com/fr/" + "y" * 100_000,
]


def parts(url: str | None) -> tuple[str, str, str | None]:
    if "://" not in (url or ""):
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])]
    return host, path, max(fits, key=len, default=None)


def test_hosts_paths_and_rules(spark, small):
    urls = URLS + [r["url"] for r in spark.read.parquet(f"{small}/pages.parquet").select("url").collect()]
    rows = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 as codes", "'r' as ratio")).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule = parts(urls[r["page_id"]])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == RULES[rule] if rule else r["verdict"] in ("allow", "block")


def test_unruled_urls_follow_the_language_of_the_ruled(spark):
    random.seed(1)
    good, bad = (lambda: random.choice(["guide", "paper", "notes"]) + str(random.randrange(99))), (lambda: random.choice(["xxl-bonus", "casino", "spin"]) + str(random.randrange(99)))
    rows = [f"http://h{i}.good/{good()}/{good()}" for i in range(400)] + [f"http://h{i}.bad/{bad()}/{bad()}" for i in range(400)]
    rows += [f"http://h{i}.net/{good()}/{good()}" for i in range(200)] + [f"http://h{i}.net/{bad()}/{bad()}" for i in range(200)]
    found = filter_urls(spark.createDataFrame(list(enumerate(rows)), "page_id long, url string"), [("allow", "good/"), ("block", "bad/")])
    right = [(r["verdict"] == "allow") == (r["page_id"] < 1000) for r in found.collect() if r["page_id"] >= 800]
    assert sum(right) >= 0.95 * len(right)


def test_empty_table(spark):
    assert filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0

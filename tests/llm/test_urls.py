"""URL rules against plain matching, and the trees' accuracy on held-out URLs. All hosts are made up."""

import random
import re

import pytest

from facility_analytics.llm import urls

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def plain(url):
    host, path = (re.match(r"([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()) if url and "://" in url else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if ("." + host).endswith("." + r[1]) and path.startswith(r[2])]
    best = max(fits, key=lambda r: len(r[1] + r[2]), default=None)
    return host, path, best and best[1] + best[2], best and best[0]


def test_rules(spark):
    rng = random.Random(1)
    parts = ["http", "://", "a.", "Example.", "NET", "net", "com", "org", "É", "/", "/en/", "/de/", "fr/", "?q=1", "#x", "://", "\n"]
    rows = [None, "", "http://net", "x://example.net/en/", "net/", "http://xnet/"] + ["".join(rng.choices(parts, k=rng.randint(2, 9))) for _ in range(800)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(rows)], "page_id long, url string, host string")
    found = urls.judge_urls(pages, RULES).collect()
    assert len(found) == len(rows)
    for r in found:
        host, path, rule, verdict = plain(rows[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule), rows[r.page_id]
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_trees_on_held_out_urls(spark):
    """Blocked pages have long numeric paths with parameters; hosts tell nothing here."""
    rng = random.Random(2)
    rows = []
    for i in range(1500):
        bad, ruled = rng.random() < 0.5, i < 1000
        top = "xyz" if not ruled else "bad" if bad else "good"
        tail = "".join(rng.choices("0123456789", k=30)) + "?a=1&b=2" if bad else "news/item"
        rows.append((i, f"http://h{rng.randint(0, 9999)}.{top}/{tail}"))
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = urls.judge_urls(pages, [("block", "bad", "/"), ("allow", "good", "/")]).where("rule is null").collect()
    right = sum((r.verdict == "block") == ("?" in rows[r.page_id][1]) for r in found)
    assert len(found) == 500 and right >= 450


@pytest.mark.parametrize("rules, want", [([], {"allow"}), (RULES[:1], {"block"})])
def test_one_sided_rules(spark, rules, want):
    pages = spark.createDataFrame([(1, "http://a.net/"), (1, "http://a.org/"), (None, None)], "page_id long, url string")
    found = urls.judge_urls(pages, rules)
    assert {r.verdict for r in found.collect()} == want and found.count() == 3
    assert urls.judge_urls(pages.limit(0), rules).count() == 0

"""URL parts, rules and the spelling models, on addresses made up for the tests."""

import random
from collections import Counter
from math import log

import pytest

from shelfwise.llm import url_filter

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
CASES = [
    ("https://A.Example.NET/en/1?x#y", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("x://notexample.com/de/", "notexample.com", "/de/", None, None),
    ("x://example.com/de/#a", "example.com", "/de/", "example.com/de/", "block"),
    ("x://a.org/fr/b://c", "a.org", "/fr/b://c", "org/fr/", "allow"),
    ("x://a.net?q=/en/", "a.net", "", None, None),
    ("x://b.net", "b.net", "", None, None),
    ("no scheme/at/all", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
    ("x://é.ORG/fr/\nz", "é.org", "/fr/\nz", "org/fr/", "allow"),
]


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(CASES)], "page_id long, url string, rule string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, RULES).collect()}
    assert len(rows) == len(CASES)
    for i, (_, host, path, rule, verdict) in enumerate(CASES):
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == verdict if verdict else rows[i].verdict in ("allow", "block")


def test_spelling_decides_where_no_rule_fits(spark):
    urls = [f"http://good{i}.allowed/reading/story-{i}" for i in range(60)] + [f"http://xx{i}.blocked/casino-win-{i}" for i in range(60)]
    new = ["http://other.test/reading/story-77", "http://other.test/casino-win-77"]
    pages = spark.createDataFrame(list(enumerate(urls + new + [new[1], None])), "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, {"allowed/": "allow", "blocked/": "block"}).collect()}
    assert [rows[i].verdict for i in range(120, 124)] == ["allow", "block", "block", "allow"]
    assert rows[121].evidence == pytest.approx(rows[122].evidence)


def test_every_string_is_kept(spark):
    rng = random.Random(3)
    urls = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=12)) for _ in range(8000)]
    spelled = ["^^^^" + u + "$" for u in urls]
    want = {s[i - k : i + 1] for s in spelled for i in range(4, len(s)) for k in range(5)}
    assert len(want) > 50_000
    examples = spark.createDataFrame([(u, i % 2 == 0, 1) for i, u in enumerate(urls)], "url string, allowed boolean, times long")
    assert {r.gram for r in url_filter.spelling_table(examples)[0].collect()} == want


def test_evidence_equals_a_plain_markov_model(spark):
    rng = random.Random(8)
    kinds = {True: ["".join(rng.choices("aab/", k=rng.randrange(1, 9))) for _ in range(40)], False: ["".join(rng.choices("abbc", k=rng.randrange(1, 9))) for _ in range(25)]}
    seen = {kind: Counter() for kind in kinds}
    for kind, urls in kinds.items():
        for url in urls:
            s = "^^^^" + url + "$"
            seen[kind].update((s[i - k : i], s[i]) for i in range(4, len(s)) for k in range(5))

    def chance(kind, context, char):
        shorter = chance(kind, context[1:], char) if context else 1 / url_filter.CHARACTERS
        total = sum(n for (c, _), n in seen[kind].items() if c == context)
        return (seen[kind][context, char] + url_filter.SMOOTHING * shorter) / (total + url_filter.SMOOTHING)

    examples = spark.createDataFrame([(u, kind, 1) for kind, urls in kinds.items() for u in urls], "url string, allowed boolean, times long")
    new = ["aaz", "cab/", "", "zz", "a" * 40, *kinds[True][:5]]
    urls = spark.createDataFrame([(u,) for u in new], "url string").distinct()
    got = {r.url: r.evidence for r in url_filter.spelling_evidence(urls, *url_filter.spelling_table(examples)).collect()}
    for url in new:
        s = "^^^^" + url + "$"
        ratios = [log(chance(True, s[i - 4 : i], s[i]) / chance(False, s[i - 4 : i], s[i])) for i in range(4, len(s))]
        assert got[url] == pytest.approx(sum(ratios) / len(ratios))


def test_empty_table(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0

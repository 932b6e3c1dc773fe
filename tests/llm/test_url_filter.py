"""Verdicts on addresses against plain versions of the given and the mined rules."""

from __future__ import annotations

import os
import re
from itertools import combinations

from inboxlens.llm import jobs
from inboxlens.llm.url_filter import DEFAULT_RULES, UrlRule, judged_urls

# Made-up addresses: odd forms, hosts in capitals, a host that only ends like a rule's.
ODD = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "no scheme.com/en/": ("", "", None, "allow"),
    "http://": ("", "", None, "allow"),
    "HTTP://A.EXAMPLE.COM/en/x?q=/es/#f": ("a.example.com", "/en/x", "example.com/en/", "block"),
    "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
    "https://x.www.example.com/en/": ("x.www.example.com", "/en/", "www.example.com/en/", "allow"),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "https://example.com?p=1": ("example.com", "", None, "allow"),
    "https://example.com/en": ("example.com", "/en", "com/", "allow"),
    "ftp://u@É.net/fr/://x.com/": ("u@É.net", "/fr/://x.com/", "net/fr/", "block"),
    "http://" + "a." * 3000 + "net/es/" + "b/" * 3000: ("a." * 3000 + "net", "/es/" + "b/" * 3000, "net/es/", "block"),
}


def test_given_rules(spark):
    rows = [(i, url, "x") for i, url in enumerate(ODD)] * 2
    found = judged_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()
    assert len(found) == len(rows)
    wanted = dict(enumerate(ODD.values()))
    assert all(tuple(r)[1:] == wanted[r["page_id"]] for r in found)


def test_empty_table(spark):
    assert judged_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def tokens(host: str, path: str) -> frozenset[str]:
    find = lambda text: re.findall(r"[^\W_]+", text)
    return frozenset([*find(host), *("/" + t for t in find(path))])


def plain_verdicts(labelled: dict, others: set, support: float, confidence: float) -> dict:
    """Tries every combination of every labelled address's tokens."""
    counts = {}
    for address, verdict in labelled.items():
        held = tokens(*address)
        for size in range(1, len(held) + 1):
            for some in combinations(sorted(held), size):
                counts.setdefault(some, {"allow": 0, "block": 0})[verdict] += 1
    rules = []
    for some, of in counts.items():
        for verdict, hits in of.items():
            sure = hits / (sum(of.values()) + 2)
            if hits >= support * len(labelled) and sure >= confidence:
                rules.append((sure, hits, verdict, frozenset(some)))
    best = lambda address: max((r[:3] for r in rules if r[3] <= tokens(*address)), default=(0, 0, "allow"))[2]
    return {a: best(a) for a in others}


def test_mined_rules_equal_all_combinations(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet"))
    for rules in (DEFAULT_RULES, [UrlRule("com", "/de/", "allow"), UrlRule("net", "/en/", "block"), UrlRule("org", "/fr/", "allow")]):
        found = judged_urls(pages, rules, 0.02, 0.7).collect()
        labelled = {(r["host"], r["path"]): r["verdict"] for r in found if r["rule"]}
        others = {(r["host"], r["path"]): r["verdict"] for r in found if not r["rule"]}
        assert others == plain_verdicts(labelled, set(others), 0.02, 0.7)
        assert set(others.values()) == {"allow", "block"}


def test_every_page_of_the_table(spark, sf001):
    found = jobs.judged_urls(spark, sf001)
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet"))
    assert found.count() == pages.count()
    assert found.where("verdict is null or host is null or path is null").count() == 0

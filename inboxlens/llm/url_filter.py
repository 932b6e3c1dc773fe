"""Addresses allowed or blocked by given rules, and by rules mined from what those decide.

A given rule names a host and the start of a path. It holds for that host and
all hosts below it, and the longest fitting rule wins. The addresses that it
decides are labels: FP-growth finds combinations of host and path tokens that
come with one verdict often enough (support) and reliably enough (confidence).
These mined rules judge the other addresses. They are looked up in an inverted
index that lists each rule under its rarest token, so common tokens such as a
top-level domain don't meet every rule that holds them.

The confidence of a mined rule counts two labels against it in advance. A few
matching addresses are thus no evidence yet, without a limit on their number.

Null addresses, and those without ``://``, have an empty host and path. They and
addresses that no rule fits get the verdict ``allow``. Repeated rows are judged
alike, and an empty table gives no rows. Only the columns ``page_id`` and ``url``
are read, so other columns can't clash. Addresses may be of any length.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.storage import stored

ALLOW, BLOCK = "allow", "block"
# Share of all labelled addresses that must hold a combination and its verdict.
LEAST_SUPPORT = 0.005
LEAST_CONFIDENCE = 0.8
# Labels counted against each rule in advance.
ASSUMED_MISSES = 2
# Marks the verdict among the items; no token starts with it.
_LABEL = "="
RULE_FIELDS = "needed array<string>, rarest string, verdict string, confidence double, hits double"


class UrlRule(NamedTuple):
    """``host`` and all hosts below it, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


DEFAULT_RULES = [
    UrlRule("com", "/", ALLOW),
    UrlRule("example.com", "/en/", BLOCK),
    UrlRule("www.example.com", "/en/", ALLOW),
    UrlRule("net", "/es/", BLOCK),
    UrlRule("net", "/fr/", BLOCK),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    start = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: list[UrlRule], value: str) -> Column:
    """The given field (``name`` or ``verdict``) of the longest rule that fits ``host`` and ``path``, else null."""
    host, path = F.col("host"), F.col("path")
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host))):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, value))).otherwise(found)
    return found


def url_tokens() -> Column:
    """Distinct tokens of ``host`` and ``path``: runs of letters and digits, path tokens with a slash in front."""
    tokens = lambda c: F.filter(F.split(c, r"[^\p{L}\p{N}]+"), lambda t: t != "")
    in_path = F.transform(tokens(F.col("path")), lambda t: F.concat(F.lit("/"), t))
    return F.array_distinct(F.concat(tokens(F.col("host")), in_path))


def mined_rules(
    labelled: DataFrame, least_support: float = LEAST_SUPPORT, least_confidence: float = LEAST_CONFIDENCE
) -> DataFrame:
    """Rules ``(needed, rarest, verdict, confidence, hits)`` from different addresses with ``tokens`` and ``verdict``.

    An address must hold all tokens in ``needed``; ``rarest`` is the one of them
    that the fewest labelled addresses hold.
    """
    items = labelled.select(F.array_append("tokens", F.concat(F.lit(_LABEL), F.col("verdict"))).alias("items"))
    items = stored(items, "url-items")
    total = items.count()
    if not total:
        return labelled.sparkSession.createDataFrame([], RULE_FIELDS)
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(items)
    label = F.col("consequent")[0]
    hits = F.round(F.col("support") * total)
    found = model.associationRules.where(label.startswith(_LABEL)).select(
        F.col("antecedent").alias("needed"),
        F.substring(label, len(_LABEL) + 1, F.length(label)).alias("verdict"),
        (hits / (hits / F.col("confidence") + ASSUMED_MISSES)).alias("confidence"),
        hits.alias("hits"),
    )
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    listed = found.where(F.col("confidence") >= least_confidence).withColumn("token", F.explode("needed"))
    rule = ["needed", "verdict", "confidence", "hits"]
    rules = listed.join(single, "token").groupBy(*rule).agg(F.min_by("token", F.struct("freq", "token")).alias("rarest"))
    return stored(rules.select("needed", "rarest", "verdict", "confidence", "hits"), "url-rules")


def by_mined_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``host``, ``path`` and ``mined`` verdict of the addresses that a mined rule fits.

    Of several rules the most reliable decides, then the one with more hits.
    """
    index = rules.select("rarest", "needed", F.struct("confidence", "hits", "verdict").alias("rule"))
    met = addresses.withColumn("token", F.explode("tokens")).join(index, F.col("token") == F.col("rarest"))
    fits = met.where(F.size(F.array_except("needed", "tokens")) == 0)
    return fits.groupBy("host", "path").agg(F.max("rule").getField("verdict").alias("mined"))


def judged_urls(
    pages: DataFrame,
    rules: list[UrlRule] = DEFAULT_RULES,
    least_support: float = LEAST_SUPPORT,
    least_confidence: float = LEAST_CONFIDENCE,
) -> DataFrame:
    """``page_id``, ``host``, ``path``, the given ``rule`` that fits (else null) and the ``verdict`` of every page."""
    host, path = host_and_path(pages["url"])
    urls = pages.select(pages["page_id"], host.alias("host"), path.alias("path"))
    # An address counts once, however many pages have it.
    addresses = urls.select("host", "path").distinct().withColumn("verdict", fitting_rule(rules, "verdict"))
    addresses = stored(addresses.withColumn("tokens", url_tokens()), "url-addresses")
    mined = mined_rules(addresses.where("verdict is not null"), least_support, least_confidence)
    others = by_mined_rules(addresses.where("verdict is null"), mined)
    verdict = F.coalesce(fitting_rule(rules, "verdict"), F.col("mined"), F.lit(ALLOW))
    return urls.join(others, ["host", "path"], "left").select(
        "page_id", "host", "path", fitting_rule(rules, "name").alias("rule"), verdict.alias("verdict")
    )

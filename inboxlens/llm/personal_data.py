"""Personal data in whole texts: well-known forms, and identifiers found by their surroundings.

E-mail addresses, IP addresses, card and telephone numbers have fixed forms. They
are the seeds for other identifiers, such as keys and passwords: every token
with a digit has two lexical patterns, the word before it and its own shape. A
pattern is as trustworthy as the tokens that occur in it, a token as its patterns,
and a few rounds over this graph of patterns and tokens carry trust from the seeds
to unseen ones. Version numbers and the like stand in patterns without seeds.

Everything is built-in column functions. Null texts have no findings, and an empty
table gives no rows. Findings depend on the text alone, so they are joined by a key of
it, and repeated rows get equal ones. Other columns of ``docs`` travel inside a struct,
so none can clash with a new one. Arrays of findings are summed up in blocks, so very
long texts with very many findings take time about in proportion.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.storage import stored

# Possessive quantifiers match the same as greedy ones here, without going back or deeper for long runs.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9]++(?:[ -][0-9]++)*+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ["email", "ip", "card", "phone"]
OTHER = "other"

# A token with a digit; its core lies between signs that only surround it.
TOKEN = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
# Tokens with a shorter core identify nobody.
LEAST_LENGTH = 8

ROUNDS = 6
# Tokens that a pattern is assumed to have without trust, so that rare ones need more evidence.
PRIOR = 1.0
TRUSTED = 0.5

# Entries of an array that are worked on one after another.
BLOCK = 256

_SPANS = "array<struct<kind:string,start:int,end:int>>"
_TOKEN = "struct<core:string,word_before:string,start:int,end:int>"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def blocks(values: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of each block of up to ``BLOCK`` entries of the array ``values``."""
    last = F.greatest(F.floor((F.size(values) - 1) / BLOCK), F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: use(F.slice(values, k * BLOCK + 1, F.lit(BLOCK))))


def before_each(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each of the whole numbers ``values`` what ``add`` makes of 0 and all earlier ones."""

    def scan(part: Column) -> Column:
        start = F.array(F.lit(0)).cast("array<int>")
        return F.aggregate(part, start, lambda so_far, v: F.array_append(so_far, add(F.element_at(so_far, -1), v)))

    def joined(parts: Column, heads: Column) -> Column:
        inner = lambda part, k: F.transform(F.slice(part, F.lit(1), F.size(part) - 1), lambda v: add(heads[k], v))
        return F.flatten(F.transform(parts, inner))

    scanned = once(values, lambda v: blocks(v, scan))
    return once(scanned, lambda parts: once(scan(F.transform(parts, lambda p: F.element_at(p, -1))), lambda heads: joined(parts, heads)))


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` with the text before each (``gap``) and their place in code points."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    length = lambda pair: F.char_length(pair["gap"]) + F.char_length(pair["value"])

    def placed(pairs: Column, before: Column) -> Column:
        def place(pair: Column, k: Column) -> Column:
            start, end = before[k] + F.char_length(pair["gap"]), before[k] + length(pair)
            return F.struct(pair["value"].alias("value"), pair["gap"].alias("gap"), start.alias("start"), end.alias("end"))

        return F.transform(pairs, place)

    full = F.filter(pairs, lambda p: p["value"].isNotNull())
    return once(full, lambda p: once(before_each(F.transform(p, length), lambda x, y: x + y), lambda before: placed(p, before)))


def _passes_luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the end counts double, less nine if over nine."""

    def add(total: Column, at: Column) -> Column:
        digit = digits.substr(F.char_length(digits) - at, F.lit(1)).cast("int")
        double = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(at % 2 == 1, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.char_length(digits) - 1), F.lit(0), add) % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.char_length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False)


def _is_ip(value: Column) -> Column:
    small = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    return value.rlike(rf"^{small}(?:\.{small}){{3}}$")


def _is_phone(value: Column) -> Column:
    return F.char_length(_digits(value)).between(8, 15)


def fails_check(core: Column) -> Column:
    """Whether a token has one of the known forms but not its check: such numbers identify nobody."""
    card = core.rlike(f"^{CARD}$") & F.char_length(_digits(core)).between(16, 19)
    return (
        (card & ~_is_card(core))
        | (core.rlike(r"^[0-9]+(?:\.[0-9]+){3}$") & ~_is_ip(core))
        | (core.rlike(f"^{PHONE}$") & ~_is_phone(core))
    )


def known_forms(text: Column) -> Column:
    """Findings of the fixed forms as an array of ``kind``, ``start`` and ``end``, by kind and then by place."""
    forms = [
        ("email", EMAIL, text.contains("@"), lambda v: F.lit(True)),
        ("ip", IP, text.rlike(r"[0-9]\.[0-9]"), _is_ip),
        ("card", CARD, text.rlike("[0-9]"), _is_card),
        ("phone", PHONE, text.contains("+"), _is_phone),
    ]
    return F.concat(*[_findings(text, *form) for form in forms])


def _findings(text: Column, kind: str, pattern: str, possible: Column, valid: Callable[[Column], Column]) -> Column:
    found = F.filter(matches(text, pattern), lambda m: valid(m["value"]))
    spans = F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return F.when(possible, spans).otherwise(F.array().cast(_SPANS))


def _tokens(text: Column) -> Column:
    """Each token's core with its place, and the word before the token."""

    def trimmed(match: Column) -> Column:
        lead = F.char_length(F.regexp_extract(match["value"], r"^[^\p{L}\p{N}+(]*+", 0))
        tail = F.char_length(F.regexp_extract(match["value"], r"(?<![^\p{L}\p{N}])[^\p{L}\p{N}]++$", 0))
        word = F.regexp_extract(match["gap"], r"(?<!\S)\S++(?=\s*+$)", 0)
        return F.struct(match["value"].alias("value"), word.alias("word"), match["start"].alias("at"), lead.alias("lead"), tail.alias("tail"))

    def core(token: Column) -> Column:
        length = F.char_length(token["value"]) - token["lead"] - token["tail"]
        start = token["at"] + token["lead"]
        return F.struct(
            token["value"].substr(token["lead"] + 1, length).alias("core"),
            F.lower(token["word"]).alias("word_before"),
            start.alias("start"),
            (start + length).alias("end"),
        )

    return F.transform(F.transform(matches(text, TOKEN), trimmed), core)


def _with_seeds(tokens: Column, known: Column) -> Column:
    """``tokens`` with whether each overlaps one of the ``known`` findings.

    It does if the findings that start before its end reach beyond its start. All
    are put in order of these places for that.
    """
    kind = f"array<struct<at:int,reach:int,token:{_TOKEN}>>"
    ends = F.transform(tokens, lambda t: F.struct(t["end"], F.lit(0), t)).cast(kind)
    starts = F.transform(known, lambda k: F.struct(k["start"], k["end"], F.lit(None).cast(_TOKEN))).cast(kind)

    def marked(places: Column, reached: Column) -> Column:
        seed = lambda p, k: F.struct(p["token"].alias("token"), (reached[k] > p["token"]["start"]).alias("seed"))
        return F.filter(F.transform(places, seed), lambda p: p["token"].isNotNull())

    ordered = F.array_sort(F.concat(ends, starts))
    return once(ordered, lambda o: once(before_each(F.transform(o, lambda p: p["reach"]), F.greatest), lambda reached: marked(o, reached)))


def with_known_forms(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``doc`` (a struct of ``keep``), two hashes of the text that stand for it, its ``known`` findings and ``tokens``."""
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(F.struct(*[docs[c] for c in keep]).alias("doc") if keep else F.lit(0).alias("doc"), text.alias("text"))
    return rows.select(
        "doc",
        F.struct(F.xxhash64("text").alias("a"), F.hash("text").alias("b")).alias("text_key"),
        known_forms(F.col("text")).alias("known"),
        F.when(F.col("text").rlike("[0-9]"), _tokens(F.col("text"))).alias("tokens"),
    )


def graph(found: DataFrame) -> DataFrame:
    """One row for each token of each different text: its core, patterns and place, and whether it is a seed."""
    marked = F.explode(_with_seeds(F.col("tokens"), F.col("known"))).alias("marked")
    rows = found.filter(F.size("tokens") > 0).select("text_key", marked).select("text_key", "marked.seed", "marked.token.*")
    rows = rows.filter(F.col("seed") | ((F.col("end") - F.col("start") >= LEAST_LENGTH) & ~fails_check(F.col("core"))))
    # Numbers of one kind have as many digits in each place; cards and dates say nothing about them.
    number = ~F.col("seed") & ~F.col("core").rlike(r"\p{L}")
    shape = F.when(number, F.regexp_replace("core", "[0-9]", "9")).otherwise(
        F.regexp_replace("core", "[A-Za-z0-9]*[0-9][A-Za-z0-9]*", "#")
    )
    return rows.select(
        "text_key",
        "start",
        "end",
        "seed",
        F.xxhash64("core").alias("instance"),
        F.concat(F.lit("before "), "word_before").alias("context"),
        F.concat(F.lit("shape "), shape).alias("shape"),
    )


def trusted_tokens(tokens: DataFrame) -> DataFrame:
    """The ``instance`` values that the rounds over patterns and tokens come to trust, without the seeds."""
    pairs = tokens.select("instance", "seed", F.explode(F.array("context", "shape")).alias("pattern"))
    edges = stored(pairs.groupBy("instance", "pattern").agg(F.max("seed").alias("seed")), "pattern-graph")
    trust = edges.groupBy("instance").agg(F.max("seed").cast("double").alias("trust"))
    trust = stored(trust, "trust")
    seeds = stored(trust.filter("trust = 1").select("instance"), "seed-tokens")
    for _ in range(ROUNDS):
        patterns = edges.join(trust, "instance").groupBy("pattern").agg(
            (F.sum("trust") / (F.count("*") + PRIOR)).alias("pattern_trust")
        )
        scored = edges.join(stored(patterns, "pattern-trust"), "pattern").groupBy("instance")
        trust = stored(
            scored.agg(F.when(F.max("seed"), 1.0).otherwise(F.avg("pattern_trust")).alias("trust")), "trust"
        )
    return trust.filter(F.col("trust") >= TRUSTED).join(seeds, "instance", "left_anti").select("instance")


def discovered(found: DataFrame) -> DataFrame:
    """For each text with trusted tokens these further findings (``others``)."""
    tokens = stored(graph(found), "tokens")
    trusted = stored(trusted_tokens(tokens), "trusted-tokens")
    span = F.struct(F.lit(OTHER).alias("kind"), F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"))
    own = tokens.filter("not seed").join(trusted, "instance").groupBy("text_key")
    return stored(own.agg(F.sort_array(F.collect_set(span)).alias("others")), "other-findings")


def _with_others(found: DataFrame, others: DataFrame) -> DataFrame:
    none = F.array().cast(_SPANS)
    return found.join(others, "text_key", "left").withColumn("spans", F.concat("known", F.coalesce("others", none)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def findings_report(docs: DataFrame) -> DataFrame:
    """Counts of each known form, a digest of their places, and the places of all findings, for every row."""
    found = stored(with_known_forms(docs, ["doc_id"]), "known-findings")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return _with_others(found, discovered(found)).select(
        "doc.doc_id", *[count(k) for k in KINDS], F.sha2(_listed(F.col("known")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )


def redacted_text(text: Column, spans: Column) -> Column:
    """``text`` with ``<kind>`` in place of each finding; of overlapping findings the first one gives its name."""

    def new(ordered: Column, reached: Column) -> Column:
        cut = lambda s, k: F.struct(reached[k].alias("start"), s["start"].alias("end"), s["kind"].alias("kind"))
        return F.filter(F.transform(ordered, cut), lambda c: c["end"] >= c["start"])

    def written(cuts: Column) -> Column:
        # Places are counted from the block's own start, as finding one takes time in proportion to it.
        first = cuts[0]["start"]
        near = text.substr(first + 1, F.element_at(cuts, -1)["end"] - first)
        piece = lambda near, c: F.concat(near.substr(c["start"] - first + 1, c["end"] - c["start"]), F.lit("<"), c["kind"], F.lit(">"))
        return once(near, lambda near: F.array_join(F.transform(cuts, lambda c: piece(near, c)), ""))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    reached = lambda o: before_each(F.transform(o, lambda s: s["end"]), F.greatest)
    cuts = once(ordered, lambda o: once(reached(o), lambda r: new(o, r)))
    start = F.array_join(once(cuts, lambda c: blocks(c, lambda part: once(part, written))), "")
    end = F.array_max(F.transform(spans, lambda s: s["end"]))
    return F.concat(start, text.substr(end + 1, F.char_length(text)))


def redacted_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with all findings replaced in ``text``; every other column and the order of columns stay."""
    others = discovered(stored(with_known_forms(docs, []).select("text_key", "known", "tokens"), "known-findings"))
    found = _with_others(with_known_forms(docs, docs.columns).select("doc", "text_key", "known"), others)
    text = F.when(F.size("spans") > 0, redacted_text(F.col("doc.text"), F.col("spans"))).otherwise(F.col("doc.text"))
    return found.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])

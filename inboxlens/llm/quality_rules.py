"""Quality rules whose thresholds come from the documents themselves.

One pass counts words, symbols, repeated lines and repeated passages of every
whole text. Mergeable quantile sketches of the derived ratios, one for each
language and source, give every group its own limits: a document is rejected
where a ratio lies far outside the usual range of its group. That range is the
narrowest one with half of the group's documents, so junk doesn't widen it while
it is the smaller part. The fewer documents a group has, the more the range of
its language counts. Two fixed rules
hold everywhere: a text needs ``MIN_WORDS`` words, and repeated eight-word
windows may cover at most ``MAX_REPEATED_PERCENT`` percent of them.

Null texts count as empty and fail the first rule. Null languages and sources
form groups of their own. An empty table gives an empty result. Spark's sketches leave
out values at random, so a verdict very close to a limit can differ between runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.columnar import text_buffers, with_text_values, word_hashes, words
from inboxlens.llm.storage import stored

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

# Size parameter of the sketches: about 1.3% rank error.
SKETCH_K = 200
# The usual range of a language counts as much as so many documents of the group itself.
LANGUAGE_WEIGHT = 10
# Ranks between which the narrowest half is sought, in equal steps.
STEPS = 8
# How many widths of the usual range beyond its ends are still accepted.
FENCE = 6.0
# Ratios that have limits, with the smallest width of the usual range to assume.
SPREADS = {"symbols_per_word": 0.03, "upper_share": 0.03, "duplicate_line_share": 0.05, "word_length": 0.4}
# Further different lines that every text is assumed to have.
LINES_ASSUMED = 5

SYMBOLS = b"#*$%&|<>"
STAT_FIELDS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_lines bigint, n_upper bigint, n_letters bigint"
)


def _byte_set(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOL = _byte_set(SYMBOLS)
_SPACE = _byte_set(b" \t\n\x0b\x0c\r")
_UPPER = _byte_set(bytes(range(65, 91)))
_LETTER = _UPPER | _byte_set(bytes(range(97, 123)))
_WORD_CHAR = ~_SPACE & ((np.arange(256) & 0xC0) != 0x80)


def _count(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each text's bytes."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def repeated_words(hashed: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each text the number of words inside a window of ``WINDOW`` words that it holds at least twice."""
    out = np.zeros(len(ends) - 1, np.int64)
    many = len(hashed) - WINDOW + 1
    if many <= 0:
        return out
    windows = np.zeros(many, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(WINDOW):
            windows = (windows ^ hashed[k : k + many]) * np.uint64(0x9E3779B97F4A7C15)
            windows ^= windows >> np.uint64(29)
    for i, (a, b) in enumerate(zip(ends[:-1].tolist(), (ends[1:] - WINDOW + 1).tolist())):
        if b - a < 2:
            continue
        own = windows[a:b]
        ordered = np.sort(own)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            starts = np.flatnonzero(np.isin(own, twice))
            edge = np.zeros(b - a + WINDOW, np.int64)
            edge[starts] += 1
            edge[starts + WINDOW] -= 1  # each start is listed once, so plain indexing adds up
            out[i] = np.count_nonzero(np.cumsum(edge))
    return out


def repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text its lines that hold a word, and how many of them equal an earlier one."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    flat = lists.flatten()
    owner = pc.list_parent_indices(lists).to_numpy().astype(np.int64)
    full = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(flat)), 0).to_numpy(zero_copy_only=False)
    codes = flat.dictionary_encode().indices.to_numpy().astype(np.int64)[full]
    owner = owner[full]
    different = np.unique(owner * (len(flat) + 1) + codes) // (len(flat) + 1)
    n = np.bincount(owner, minlength=len(texts))
    return n, n - np.bincount(different, minlength=len(texts))


def text_stats(texts: pa.Array) -> list[pa.Array]:
    """The columns ``STAT_FIELDS`` for a batch of whole texts."""
    data, offsets = text_buffers(texts)
    flat, ends = words(texts)
    lines, copies = repeated_lines(texts)
    columns = [
        np.diff(ends),
        _count(_WORD_CHAR[data], offsets),
        _count(_SYMBOL[data], offsets),
        copies,
        repeated_words(word_hashes(flat), ends),
        lines,
        _count(_UPPER[data], offsets),
        _count(_LETTER[data], offsets),
    ]
    return [pa.array(c.astype(np.int64)) for c in columns]


def with_stats(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``doc`` (a struct of ``keep``) and ``STAT_FIELDS``."""
    return with_text_values(docs, keep, text_stats, STAT_FIELDS)


def base_failed() -> Column:
    """Whether the two fixed rules reject the row."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)


def _ratios() -> dict[str, Column]:
    of = lambda top, bottom: F.col(top) / F.greatest(F.col(bottom), F.lit(1))
    return {
        "symbols_per_word": of("n_symbols", "n_words"),
        "upper_share": of("n_upper", "n_letters"),
        # One repeated line in a text of a few lines is no pattern yet.
        "duplicate_line_share": F.col("n_dup_lines") / (F.col("n_lines") + LINES_ASSUMED),
        "word_length": of("word_chars", "n_words"),
    }


def narrowest_half(sketch: str) -> Column:
    """``low`` and ``high`` of the narrowest range that holds half of a sketch's values."""
    at = [F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(k / STEPS)) for k in range(STEPS + 1)]
    halves = [F.struct((b - a).alias("width"), a.alias("low"), b.alias("high")) for a, b in zip(at, at[STEPS // 2 :])]
    return F.array_min(F.array(*halves))


def limits(stats: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each ratio for every language and source.

    ``stats`` has the columns of ``with_stats`` with ``lang`` and ``source``
    inside ``doc``. Sketches are built inside each task and merged, first by
    source and then by language.
    """
    rows = stats.filter(~base_failed()).select(
        F.col("doc.lang").alias("lang"), F.col("doc.source").alias("source"), *[c.alias(n) for n, c in _ratios().items()]
    )
    groups = stored(
        rows.groupBy("lang", "source").agg(
            F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(n, SKETCH_K).alias(n) for n in SPREADS]
        ),
        "quality-sketches",
    )
    languages = groups.groupBy("lang").agg(*[F.kll_merge_agg_double(n).alias(n) for n in SPREADS])
    languages = languages.select("lang", *[narrowest_half(n).alias(f"all_{n}") for n in SPREADS])
    own = groups.select("lang", "source", "n", *[narrowest_half(n).alias(n) for n in SPREADS])
    both = own.alias("g").join(languages.alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang")))
    share = F.col("n") / (F.col("n") + LANGUAGE_WEIGHT)
    out = []
    for name, least in SPREADS.items():
        low, high = (F.col(name)[end] * share + F.col(f"all_{name}")[end] * (1 - share) for end in ("low", "high"))
        spread = F.greatest(high - low, F.lit(least)) * FENCE
        out += [(low - spread).alias(f"low_{name}"), (high + spread).alias(f"high_{name}")]
    return stored(both.select("g.lang", "g.source", *out), "quality-limits")


def judged(stats: DataFrame, group_limits: DataFrame) -> DataFrame:
    """``stats`` with ``base_failed`` and ``kept``: no fixed rule fails and every ratio is usual for the group."""
    other = group_limits.select(
        F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), F.struct(*group_limits.columns[2:]).alias("limit")
    )
    joined = stats.join(
        other,
        F.col("doc.lang").eqNullSafe(F.col("limit_lang")) & F.col("doc.source").eqNullSafe(F.col("limit_source")),
        "left",
    )
    usual = F.lit(True)
    for name, ratio in _ratios().items():
        usual = usual & F.coalesce(ratio.between(F.col(f"limit.low_{name}"), F.col(f"limit.high_{name}")), F.lit(True))
    return joined.select(*stats.columns, base_failed().alias("base_failed"), (~base_failed() & usual).alias("kept"))


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document: ``doc_id``, ``STAT_FIELDS``, ``base_failed``, ``kept``."""
    stats = stored(with_stats(docs, ["doc_id", "lang", "source"]), "quality-stats")
    return judged(stats, limits(stats)).select("doc.doc_id", *stats.columns[1:], "base_failed", "kept")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns.

    The texts are read twice, once for the limits and once for the verdicts,
    and never shuffled.
    """
    group_limits = limits(with_stats(docs, ["lang", "source"]))
    return judged(with_stats(docs, docs.columns), group_limits).filter("kept").select("doc.*")

"""Find passages of benchmark items in whole training texts.

A window is ``WINDOW`` consecutive words of an item; a shorter item is one
window. Words are lower-cased runs of letters, digits and non-ASCII characters.
Each slice of training texts becomes a shard with its own FM-index over the
parts made of benchmark words, and all windows are searched in it at once. A window
that several items share is searched once and stands for all of them. Overlapping
occurrences are merged into spans.

The benchmark is read in blocks of ``BLOCK_BYTES`` by every shard, so neither
table needs to fit in memory, and texts are worked on in slices of bounded size. Null
texts have no words. Items without words or without an id never occur. Repeated rows
are each judged. An empty table of texts gives no rows, an empty benchmark no hits.
Other columns of ``docs`` travel inside a struct, so none can clash with a new one.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.llm import files
from inboxlens.llm.columnar import LOWER, ranges, text_buffers, with_text_values, words
from inboxlens.llm.fm_index import FmIndex
from inboxlens.sources.versioned import fresh_folder

WINDOW = 13
# A document is contaminated if at least one word in this many lies in a benchmark passage.
WORDS_FOR_ONE_HIT = 20
BLOCK_BYTES = 64 << 20
# Texts that are searched at a time, at least: each search goes through the whole benchmark.
SEARCHED_BYTES = 4 << 20

# Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
WORD_BYTES = LOWER.copy()
for _low, _high in ((0x00, 0x2F), (0x5B, 0x60), (0x3A, 0x40), (0x7B, 0x7F)):
    WORD_BYTES[_low : _high + 1] = 32

HIT_FIELDS = "n_words bigint, n_hit bigint, items array<bigint>, spans array<struct<start:bigint,end:bigint>>"


class Phrases(NamedTuple):
    """The different windows of a block, and the items of each group of windows that the same items hold."""

    vocabulary: pa.Array
    flat: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    groups: np.ndarray
    items: np.ndarray
    item_ends: np.ndarray


def distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs (``a[i]``, ``b[i]``), sorted."""
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return a[new], b[new]


def different_windows(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One index of each different window, and for every window the number of the one that it equals.

    Runs of 1, 2, 4, ... words are numbered by their halves. Two such runs, from the
    window's start and up to its end, cover it.
    """
    code, runs, width = np.zeros(len(starts), np.int64), flat, 1
    size = 1 + max(len(flat), int(flat.max(initial=0)))
    while width <= lengths.max(initial=0):
        own = np.flatnonzero((lengths >= width) & (lengths < 2 * width))
        code[own] = runs[starts[own]] * size + runs[starts[own] + lengths[own] - width]
        after = runs[np.minimum(np.arange(len(runs)) + width, len(runs) - 1)]
        runs = np.unique(runs * size + after, return_inverse=True)[1]
        width *= 2
    code = np.unique(code, return_inverse=True)[1]
    return np.unique(code * (WINDOW + 1) + lengths, return_index=True, return_inverse=True)[1:]


def item_groups(window: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window the number of its set of items, then all sets' items and their ``len + 1`` offsets."""
    window, item = distinct_pairs(window, item)
    counts = np.bincount(window)
    ends = np.concatenate([[0], np.cumsum(counts)])
    single = np.flatnonzero(counts == 1)
    alone, groups = np.unique(item[ends[single]], return_inverse=True)
    of = np.zeros(len(counts), np.int64)
    of[single] = groups
    several: dict[bytes, int] = {}
    for k in np.flatnonzero(counts > 1).tolist():
        of[k] = len(alone) + several.setdefault(item[ends[k] : ends[k + 1]].tobytes(), len(several))
    sets = [np.frombuffer(items, item.dtype) for items in several]
    sizes = np.concatenate([np.ones(len(alone), np.int64), np.array([len(x) for x in sets], np.int64)])
    return of, np.concatenate([alone, *sets]), np.concatenate([[0], np.cumsum(sizes)])


@lru_cache(maxsize=1)
def phrases(uri: str) -> Phrases:
    """The windows of one block of benchmark items."""
    store, path = files.opened(uri)
    with store.open_input_file(path) as file:
        table = pq.read_table(file).combine_chunks()
    flat, ends = words(table["text"], WORD_BYTES)
    coded = flat.dictionary_encode()
    counts = np.diff(ends)
    windows = np.where(counts > WINDOW, counts - WINDOW + 1, np.minimum(counts, 1))
    symbols = coded.indices.to_numpy().astype(np.int64) + 1
    starts, lengths = ranges(ends[:-1], windows), np.repeat(np.minimum(counts, WINDOW), windows)
    first, window = different_windows(symbols, starts, lengths)
    groups = item_groups(window, np.repeat(table["item_id"].to_numpy(), windows))
    return Phrases(coded.dictionary, symbols, starts[first], lengths[first], *groups)


def occurrences(flat: pa.Array, ends: np.ndarray, found: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """All places where a window occurs in the shard's words: the first word's index, and the window."""
    none = np.zeros(0, np.int64)
    if not len(found.starts) or not len(flat):
        return none, none
    symbols = pc.fill_null(pc.index_in(flat, value_set=found.vocabulary), -1).to_numpy().astype(np.int64) + 1
    new = np.ones(len(symbols), bool)
    new[1:] = (symbols[1:] > 0) != (symbols[:-1] > 0)
    new[ends[:-1][np.diff(ends) > 0]] = True
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(symbols)))
    kept = (symbols[starts] > 0) & (lengths >= found.lengths.min())
    starts, lengths = starts[kept], lengths[kept]
    if not len(starts):
        return none, none
    # The parts made of benchmark words, each with a 0 behind it.
    source = ranges(starts, lengths + 1)
    text = symbols[np.minimum(source, len(symbols) - 1)]
    text[np.cumsum(lengths + 1) - 1] = 0
    index = FmIndex(text)
    low, high = index.search(found.flat, found.starts, found.lengths)
    places = index.locate(ranges(low, high - low))
    return source[places], np.repeat(np.arange(len(low)), high - low)


def hits(texts: pa.Array, blocks: list[str]) -> list[pa.Array]:
    """The columns ``HIT_FIELDS`` for a shard of whole texts."""
    flat, ends = words(texts, WORD_BYTES)
    edge = np.zeros(len(flat) + 1, np.int64)
    none = np.zeros(0, np.int64)
    pairs = [(none, none)]
    for block in blocks:
        found = phrases(block)
        at, window = occurrences(flat, ends, found)
        edge += np.bincount(at, minlength=len(edge)) - np.bincount(at + found.lengths[window], minlength=len(edge))
        owner = np.searchsorted(ends, at, side="right") - 1
        owner, group = distinct_pairs(owner, found.groups[window])
        sizes = np.diff(found.item_ends)[group]
        pairs.append(distinct_pairs(np.repeat(owner, sizes), found.items[ranges(found.item_ends[group], sizes)]))
    hit = np.cumsum(edge)[:-1] > 0
    owners, items = distinct_pairs(*(np.concatenate(x) for x in zip(*pairs)))
    n_items = np.bincount(owners, minlength=len(texts))
    n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[ends])
    return [
        pa.array(np.diff(ends)),
        pa.array(n_hit),
        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_items)]).astype(np.int32)), pa.array(items)),
        _spans(texts, ends, hit),
    ]


def _spans(texts: pa.Array, ends: np.ndarray, hit: np.ndarray) -> pa.Array:
    """Merged runs of hit words of each text, as code points from its start, end exclusive."""
    data, offsets = text_buffers(texts)
    inside = np.concatenate([[False], WORD_BYTES[data] != 32, [False]])
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    full = np.diff(offsets) > 0
    first[offsets[:-1][full]] |= inside[1:-1][offsets[:-1][full]]
    last[offsets[1:][full] - 1] |= inside[1:-1][offsets[1:][full] - 1]
    flags = np.concatenate([[False], hit, [False]])
    opens, closes = flags[1:-1] & ~flags[:-2], flags[1:-1] & ~flags[2:]
    starts = ends[:-1][np.diff(ends) > 0]
    opens[starts] |= hit[starts]
    closes[ends[1:][np.diff(ends) > 0] - 1] |= hit[ends[1:][np.diff(ends) > 0] - 1]
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    owner = np.searchsorted(ends, np.flatnonzero(opens), side="right") - 1
    from_start = points[offsets[:-1]][owner]
    spans = pa.StructArray.from_arrays(
        [
            pa.array(points[np.flatnonzero(first)[opens]] - from_start),
            pa.array(points[np.flatnonzero(last)[closes] + 1] - from_start),
        ],
        ["start", "end"],
    )
    counts = np.bincount(owner, minlength=len(texts))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), spans)


def with_hits(docs: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``doc`` (a struct of ``keep``) and ``HIT_FIELDS``."""
    items = benchmark.filter("item_id is not null").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    folder = fresh_folder(docs.sparkSession, "benchmark-blocks")
    items.repartition(1 + size // BLOCK_BYTES).write.parquet(folder)
    blocks = files.listed(folder, ".parquet")
    return with_text_values(docs, keep, lambda texts: hits(texts, blocks), HIT_FIELDS, least=SEARCHED_BYTES)


def contaminated() -> Column:
    return (F.col("n_hit") > 0) & (F.col("n_hit") * WORDS_FOR_ONE_HIT >= F.col("n_words"))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every document its words, the hit ones, the items they come from, the spans and the verdict."""
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return with_hits(docs, benchmark, ["doc_id"]).select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        "spans",
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, unchanged."""
    return with_hits(docs, benchmark, docs.columns).filter(~contaminated()).select("doc.*")


def without_passages(text: Column, spans: Column) -> Column:
    """``text`` without its ``spans``, for users who would rather cut passages than drop documents."""
    starts = F.transform(spans, lambda s: s["start"])
    ends = F.transform(spans, lambda s: s["end"])
    kept = F.arrays_zip(
        F.concat(F.array(F.lit(0).cast("bigint")), ends).alias("a"),
        F.concat(starts, F.array(F.char_length(text).cast("bigint"))).alias("b"),
    )
    return F.array_join(F.transform(kept, lambda k: text.substr((k["a"] + 1).cast("int"), (k["b"] - k["a"]).cast("int"))), "")

"""Arrow and numpy helpers that treat a whole batch of texts at once.

A batch of texts is one byte buffer with offsets. The helpers below find words,
hash them and gather variable-length pieces without a Python loop over
characters or words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 64-bit odd multipliers of the sequence hash (one for each word of a shingle) and of its final mix.
SHINGLE_WORDS = 5
_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
    dtype=np.uint64,
)
_MIX = np.uint64(0xBF58476D1CE4E5B9)

# Bytes of texts and other columns that are worked on at a time.
PIECE_BYTES = 8 << 20

# The byte table that lower-cases A-Z only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and their ``len + 1`` offsets; a null counts as an empty text."""
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]
    return data, ends - ends[0]


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A string array over ``data`` whose item i spans ``offsets[i]`` to ``offsets[i + 1]``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))
    )


def words(texts: pa.Array, table: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
    """All words of the batch and the ``len + 1`` offsets of each text's words.

    Words are runs without ASCII white space. ``table`` maps every byte first
    (to lower-case letters, or separators to a space).
    """
    data, offsets = text_buffers(texts)
    if table is not None:
        data = table[data]
    lists = pc.ascii_split_whitespace(string_array(data, offsets))
    flat, ends = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    full = pc.greater(pc.binary_length(flat), 0)
    kept = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return flat.filter(full), kept[ends - ends[0]]


def word_hashes(flat: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word; each different word is hashed once."""
    coded = flat.dictionary_encode()
    distinct = np.array(coded.dictionary.to_pylist(), dtype=object)
    hashed = pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.zeros(0, np.uint64)
    return hashed[coded.indices.to_numpy()]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``starts[i] .. starts[i] + lengths[i] - 1`` of every i, one after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, lengths)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of its five-word shingles.

    A text of fewer words has its whole word sequence as the only shingle; one
    without words has none. A-Z are lower-cased.
    """
    flat, ends = words(texts, LOWER)
    hashed = word_hashes(flat)
    many = len(hashed) - SHINGLE_WORDS + 1
    with np.errstate(over="ignore"):
        if many > 0:
            joined = np.zeros(many, np.uint64)
            for k, factor in enumerate(_MULTIPLIERS):
                joined += hashed[k : k + many] * factor
            joined = (joined ^ (joined >> np.uint64(31))) * _MIX
        out = []
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                out.append(np.unique(joined[a : b - SHINGLE_WORDS + 1]))
            elif b > a:
                few = (hashed[a:b] * _MULTIPLIERS[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                out.append(np.array([few * _MIX], np.uint64))
            else:
                out.append(np.zeros(0, np.uint64))
    return out


def pieces(batch: pa.RecordBatch, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``size`` bytes, so that memory doesn't grow with the length of texts."""
    count = max(1, min(batch.num_rows, -(-batch.nbytes // size)))
    step = max(1, -(-batch.num_rows // count))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def joined_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of at least ``size`` bytes, but for the last."""
    held = []
    for batch in chain(batches, [None]):
        if held and (batch is None or sum(b.nbytes for b in held) >= size):
            whole = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held = []
            yield whole
        if batch is not None and batch.num_rows:
            held.append(batch)


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, least: int = 0
) -> DataFrame:
    """Apply ``function`` to the Arrow batches of ``df``, in slices of bounded size.

    Batches of under ``least`` bytes are joined first, for functions that cost much for each call.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in joined_batches(batches, least) if least else batches:
            for piece in pieces(batch):
                yield function(piece)

    return df.mapInArrow(run, schema)


def with_text_values(
    docs: DataFrame,
    keep: list[str],
    function: Callable[[pa.Array], list[pa.Array]],
    fields: str,
    text: str = "text",
    least: int = 0,
) -> DataFrame:
    """Compute values from each row's text, next to the row itself.

    Returns a column ``doc``, a struct of the columns ``keep`` of ``docs``, and
    the columns ``fields`` that ``function`` makes from the array of texts. As
    the row stays inside its struct, no column of ``docs`` can clash with a new
    one. ``least`` is that of ``map_batches``.
    """
    inside = text in keep
    source = docs.select(F.struct(*[docs[c] for c in keep]).alias("doc"), *([] if inside else [docs[text].alias("text")]))
    schema = f"doc {source.schema['doc'].dataType.simpleString()}, {fields}"
    at = keep.index(text) if inside else -1

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = batch.column(0)
        texts = rows.field(at) if inside else batch.column(1)
        return pa.RecordBatch.from_arrays([rows, *function(texts)], names)

    names = ["doc", *[f.split()[0] for f in fields.split(", ")]]
    return map_batches(source, run, schema, least)

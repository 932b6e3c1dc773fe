"""Conversations as training texts with a loss mask, assembled column by column.

Each turn is an opening mark, its text and a closing mark. A batch's marks and
texts are copied into one preallocated buffer: the lengths of all segments give
their offsets, and every byte's new place follows from those. Conversations are
slices of that buffer.

A mark inside a text gets one more backslash in front of it, which reading takes
away again. Null texts and roles count as empty. Turns come in order of ``turn``,
then role and text; rows without a ``conv_id`` form one conversation. Memory is
bounded by the longest conversation, which is a single value of the result. Repeated
rows are turns of their own, and an empty table gives no conversations. Only the four
columns of turns are read, so others can't clash.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from inboxlens.llm.columnar import map_batches, pieces, ranges, text_buffers

# Opening and closing mark by role; other roles are written out in front of the text.
MARKS = {
    "system": ("<<SYS>> ", " <</SYS>>"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("<s> ", " </s>"),
}
OTHER = ("[ROLE] ", " [/ROLE][TURN] ", " [/TURN]")
LEARNED = "assistant"

_CONTROL = r"<</?SYS>>|\[/?(?:INST|ROLE|TURN)\]|</?s>"
FIELDS = "conv_id bigint, formatted string, loss_spans array<struct<start:bigint,end:bigint>>"


def escape(texts: pa.Array) -> pa.Array:
    """One more backslash in front of each control string."""
    return pc.replace_substring_regex(pc.fill_null(texts, ""), rf"(\\*)({_CONTROL})", r"\\\1\2")


def unescape(text: str) -> str:
    return re.sub(rf"\\(\\*(?:{_CONTROL}))", r"\1", text)


def assembled(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The formatted conversations of whole, sorted conversations (``conv_id``, ``role``, ``text``)."""
    roles = pc.fill_null(batch.column("role"), "")
    coded = roles.dictionary_encode()
    marks = []
    for role, safe in zip(coded.dictionary.to_pylist(), escape(coded.dictionary).to_pylist()):
        opening, closing = MARKS.get(role) or (OTHER[0] + safe + OTHER[1], OTHER[2])
        marks += [opening, closing]
    mark_data, mark_ends = text_buffers(pa.array(marks, pa.string()))
    data, ends = text_buffers(escape(batch.column("text")))
    which = coded.indices.to_numpy().astype(np.int64)
    lengths = np.stack([np.diff(mark_ends)[2 * which], np.diff(ends), np.diff(mark_ends)[2 * which + 1]], 1)
    offsets = np.concatenate([[0], np.cumsum(lengths.ravel())])
    places = offsets[:-1].reshape(-1, 3)
    out = np.empty(int(offsets[-1]), np.uint8)
    out[ranges(places[:, 1], lengths[:, 1])] = data
    for column, mark in ((0, 2 * which), (2, 2 * which + 1)):
        out[ranges(places[:, column], lengths[:, column])] = mark_data[ranges(mark_ends[mark], lengths[:, column])]

    firsts = _first_rows(batch.column("conv_id"))
    starts = np.append(places[firsts, 0], len(out))
    text = pa.StringArray.from_buffers(len(firsts), pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(out))
    points = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    learned = np.flatnonzero(pc.equal(roles, LEARNED).to_numpy(zero_copy_only=False))
    owner = np.searchsorted(firsts, learned, side="right") - 1
    begin = places[learned, 1]
    spans = pa.StructArray.from_arrays(
        [
            pa.array(points[begin] - points[starts[owner]]),
            pa.array(points[begin + lengths[learned, 1]] - points[starts[owner]]),
        ],
        ["start", "end"],
    )
    counts = np.bincount(owner, minlength=len(firsts))
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), spans)
    return pa.RecordBatch.from_arrays([batch.column("conv_id").take(pa.array(firsts)), text, lists], _names(FIELDS))


def _names(fields: str) -> list[str]:
    return re.findall(r"(?:^|, )(\w+) ", fields)


def _first_rows(ids: pa.Array) -> np.ndarray:
    """Indices at which a new conversation begins."""
    known = ids.is_valid().to_numpy(zero_copy_only=False)
    values = ids.fill_null(0).to_numpy()
    new = np.ones(len(ids), bool)
    new[1:] = (values[1:] != values[:-1]) | (known[1:] != known[:-1])
    return np.flatnonzero(new)


def formatted(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: its ``conv_id``, text, and the spans of code points to learn from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []  # batches of the conversation that may go on
        for batch in (p for b in batches for p in pieces(b)):
            last = int(_first_rows(batch.column("conv_id"))[-1]) if batch.num_rows else 0
            same = bool(held) and held[-1].column("conv_id")[-1] == batch.column("conv_id")[0]
            if last == 0 and same:
                held.append(batch)
                continue
            whole = pa.Table.from_batches([*held, batch.slice(0, last)], batch.schema)
            if whole.num_rows:
                yield assembled(whole.combine_chunks().to_batches()[0])
            held = [batch.slice(last)]
        rest = pa.Table.from_batches(held) if held else None
        if rest is not None and rest.num_rows:
            yield assembled(rest.combine_chunks().to_batches()[0])

    turns = conversations.select(
        conversations["conv_id"].cast("bigint").alias("conv_id"), *[conversations[c] for c in ("turn", "role", "text")]
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, FIELDS)


def parsed(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    by_opening = {opening: (role, closing) for role, (opening, closing) in MARKS.items()}
    out, at = [], 0
    while at < len(text):
        if text.startswith(OTHER[0], at):
            middle = text.index(OTHER[1], at)
            role, closing, start = unescape(text[at + len(OTHER[0]) : middle]), OTHER[2], middle + len(OTHER[1])
        else:
            opening = next(o for o in by_opening if text.startswith(o, at))
            role, closing = by_opening[opening]
            start = at + len(opening)
        end = text.index(closing, start)
        out.append((role, unescape(text[start:end])))
        at = end + len(closing)
    return out


def turn_report(chats: DataFrame) -> DataFrame:
    """Turns and learned text of each formatted conversation, read back from its text and spans, as digests."""
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        digest = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            turns = parsed(text)
            learned = [unescape(text[s["start"] : s["end"]]) for s in spans]
            rows.append(
                (len(turns), digest(f"{r}\n{t}\n" for r, t in turns), sum(map(len, learned)), digest(learned), len(text))
            )
        columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)]
        return pa.RecordBatch.from_arrays([batch.column(0), *columns], _names(schema))

    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return map_batches(chats, run, schema)

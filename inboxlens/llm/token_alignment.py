"""Which tokens of two tokenizers cover the same text, and which of them belong together.

Both tokenizers split the same bytes (a space and the text). Offsets where a
token of each ends cut a text into groups; all tokens of one side of a group are
linked with all of the other side. The cuts are found by divide and conquer: a
shared end near the middle of an interval is looked up by bisection, both halves
are treated alike, and an interval without a shared end inside is a group.

Texts are cut into parts first, at places where neither tokenizer can join the
characters, and each different part is aligned once. Documents are worked on in
slices of bounded size. Each slice passes on its different links with their
numbers of documents, Spark adds those up over the whole corpus, and the totals
go back to the slices, so no row is ever made for a single link of a document.

Texts that are null or empty, or that one side's tokens don't spell byte for byte
(such as those with a U+2581, which SentencePiece takes for a space), have no
tokens and get zeros. An empty table gives no rows, and repeated rows are
documents of their own. Other columns are never read, so none can clash. Memory
is bounded by the slice, or by a single text that is longer.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.llm.columnar import joined_batches, pieces, ranges, string_array, text_buffers
from inboxlens.llm.piece_tokens import SPACE
from inboxlens.llm.storage import small_batches, stored
from inboxlens.llm.text_parts import PartTokens

# A link is the number id * SIDE + id of both tokens.
SIDE = 1 << 32
# Bytes of texts that make up a slice; the work on one takes about a hundred times as much memory.
SLICE_BYTES = 4 << 20
# Characters of written groups that a worker remembers before it starts anew.
MAX_WRITTEN = 32 << 20
# New parts that are aligned at once.
NEW_PARTS = 20_000
# Parts that are tokenized as one text, and the part in front of them.
TOGETHER = 40
FIRST_PART = " a"
# Links of a group above which its ids are counted before they are paired.
LONG_GROUP = 4096
WHITE = [9, 10, 11, 12, 13, 32]
WHITE_SIGNS = bytes(WHITE).decode()

NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]
SLICES = (
    "slice bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "places array<int>, times array<int>, place int, link bigint, docs bigint"
)
RESULT = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
    "groups_sha256 string"
)


def shared_groups(ends_a: np.ndarray, ends_b: np.ndarray, *intervals: np.ndarray) -> tuple[np.ndarray, ...]:
    """Groups ``(a0, a1, b0, b1)`` of tokens ``a0:a1`` and ``b0:b1`` between neighbouring shared ends.

    ``intervals`` has the same four bounds of intervals to divide; both sides of
    each end at the same offset. All intervals are treated at once. Of each, only
    the ends ``left:right`` are still unknown, and each is looked up once at
    most, so long intervals without a shared end cost no repeated search.
    """
    a0, a1, b0, b1 = intervals
    left, right, leaves = a0, a1 - 1, []
    while len(a0):
        middle = (left + right) // 2
        cut, partner, away = np.full(len(a0), -1), np.zeros(len(a0), int), np.zeros(len(a0), int)
        looking, distance = np.arange(len(a0)), 0
        while len(looking):
            for side in (-distance, distance):
                at = middle[looking] + side
                inside = (left[looking] <= at) & (at < right[looking]) & (cut[looking] < 0)
                which, at = looking[inside], at[inside]
                found = np.searchsorted(ends_b, ends_a[at])
                shared = ends_b[found] == ends_a[at]
                which = which[shared]
                cut[which], partner[which], away[which] = at[shared], found[shared], distance
            distance += 1
            looking = looking[(cut[looking] < 0) & (distance <= right[looking] - middle[looking])]
        leaf = cut < 0
        leaves.append(np.stack([x[leaf] for x in (a0, a1, b0, b1)]))
        a0, a1, b0, b1, left, right, middle, cut, partner, away = (
            x[~leaf] for x in (a0, a1, b0, b1, left, right, middle, cut, partner, away)
        )
        a0, a1 = np.concatenate([a0, cut + 1]), np.concatenate([cut + 1, a1])
        b0, b1 = np.concatenate([b0, partner + 1]), np.concatenate([partner + 1, b1])
        left, right = (
            np.concatenate([left, np.maximum(cut + 1, middle + away)]),
            np.concatenate([middle - away, right]),
        )
    groups = np.concatenate(leaves, 1) if leaves else np.zeros((4, 0), int)
    return tuple(groups[:, np.argsort(groups[0], kind="stable")])


def byte_values() -> dict[int, int]:
    """The byte of each sign with which byte-level vocabularies write it: printable Latin-1 signs stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {256 + k: b for k, b in enumerate(others)}


class Aligner:
    """Aligned parts of texts, numbered in the order in which they were met."""

    def __init__(self, byte_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self.first = tokenizers.Tokenizer.from_file(byte_file)
        self.first.encode_special_tokens = True
        signs = byte_values()
        written = sorted((i, t) for t, i in self.first.get_vocab(with_added_tokens=False).items())
        self.bytes_a = _byte_table({i: t.translate(signs).encode("latin-1") for i, t in written})
        self.second = model = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        pieces_b = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes_b = _byte_table(
            {i: bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces_b)}
        )
        # The byte-level split always ends before white space that follows another sign. Signs beyond
        # ASCII are known by their last byte, which white space such as U+3000 may share.
        joined = np.ones((256, 256), bool)
        white_ends = {chr(k).encode()[-1] for k in range(128, 0x3001) if chr(k).isspace()}
        joined[np.ix_([*range(33, 127), *({*range(128, 192)} - white_ends)], WHITE)] = False
        for piece in pieces_b:
            for a, b in zip(piece, piece[1:]):
                if b in SPACE + WHITE_SIGNS and a not in SPACE + WHITE_SIGNS:
                    joined[a.encode()[-1], WHITE] = True
        self.joined = joined
        # Every id followed by each of the signs that can come after it.
        many = max(len(ends) for _, ends in (self.bytes_a, self.bytes_b))
        self.written_ids = pa.array([f"{i}{sign}" for sign in ",|;" for i in range(many)], pa.large_string())
        self.many = many
        self.parts = PartTokens(joined, self._add)
        self.numbers = np.zeros((0, 5), np.int64)  # in the order of NUMBERS, and whether the part is spelled wrong
        self.written, self.written_ends = np.zeros(0, np.uint8), np.zeros(1, np.int64)
        self.links, self.times, self.link_ends = (np.zeros(k, np.int64) for k in (0, 0, 1))

    def _tokenized(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides for each of ``texts``, with the number of its text in the upper half."""
        found = ([], [])
        for start in range(0, len(texts), 256):
            some = texts[start : start + 256]
            a = [e.ids for e in self.first.encode_batch_fast(some, add_special_tokens=False)]
            b = self.second.encode([t[1:] for t in some], num_threads=1)  # adds the space itself
            for side, ids in zip(found, (a, b)):
                owner = np.repeat(np.arange(start, start + len(some)), [len(i) for i in ids])
                side.append(owner << 32 | np.fromiter(chain.from_iterable(ids), np.int64, len(owner)))
        return tuple(np.concatenate(side) for side in found)

    def _add(self, texts: list[str]) -> list[list[int]]:
        """Align new parts; the number of each is all that ``parts`` keeps of it."""
        first = len(self.numbers)
        found = [self._aligned(texts[k : k + NEW_PARTS]) for k in range(0, len(texts), NEW_PARTS)]
        for name, *made in zip(("numbers", "written", "written_ends", "links", "times", "link_ends"), *found):
            own = getattr(self, name)
            if name.endswith("_ends"):
                made = [m + before for m, before in zip(made, accumulate((m[-1] for m in made), initial=own[-1]))]
            setattr(self, name, np.concatenate([own, *made]))
        return [[first + k] for k in range(len(texts))]

    def _aligned(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """What is kept of each of ``texts``.

        Parts that may be followed by any other are tokenized many at a time,
        after a first part that is the same for all.
        """
        data, ends = text_buffers(pa.array(texts, pa.large_string()))
        alone = self.joined[data[ends[1:] - 1], 32] | np.array([SPACE in t for t in texts])
        together = np.flatnonzero(~alone)
        runs = [together[k : k + TOGETHER] for k in range(0, len(together), TOGETHER)]
        runs += np.flatnonzero(alone)[:, None].tolist()
        order = np.concatenate(runs).astype(np.int64)
        chunks = [FIRST_PART + "".join([texts[k] for k in run]) for run in runs]
        found = self._tokenized(chunks)

        # All chunks lie side by side; a chunk whose tokens don't spell it is left out with its part.
        spelled, chunk_ends = text_buffers(pa.array(chunks, pa.large_string()))
        right = np.ones(len(chunks), bool)
        for side, (table, table_ends) in zip(found, (self.bytes_a, self.bytes_b)):
            ids, owner = side & 0xFFFFFFFF, side >> 32
            own = np.diff(table_ends)[ids]
            fits = np.bincount(owner, own, len(chunks)) == np.diff(chunk_ends)
            tokens = fits[owner]
            where = ranges(chunk_ends[:-1][fits], np.diff(chunk_ends)[fits])
            same = spelled[where] == table[ranges(table_ends[ids[tokens]], own[tokens])]
            fits[np.searchsorted(chunk_ends, where[~same], side="right") - 1] = False
            right &= fits
        sides = [side[right[side >> 32]] for side in found]
        (ids_a, ends_a), (ids_b, ends_b) = (
            (side & 0xFFFFFFFF, np.cumsum(np.diff(ends)[side & 0xFFFFFFFF]))
            for side, ends in zip(sides, (self.bytes_a[1], self.bytes_b[1]))
        )
        # Where each part lies among the tokens of the chunks that are left.
        in_run = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        good = right[in_run]
        sizes = np.diff(ends)[order] * good
        fillers = np.cumsum(right)[in_run] * len(FIRST_PART)
        part_ends = np.cumsum(sizes) + fillers
        bounds = [np.searchsorted(e, p[good], side="right") for e in (ends_a, ends_b) for p in (part_ends - sizes, part_ends)]
        groups = shared_groups(ends_a, ends_b, *bounds)
        owner = order[good][np.searchsorted(bounds[0], groups[0], side="right") - 1]
        return self._by_part(len(texts), owner, groups, ids_a, ids_b, np.bincount(order[~good], minlength=len(texts)))

    def _by_part(
        self, count: int, owner: np.ndarray, groups: tuple, ids_a: np.ndarray, ids_b: np.ndarray, wrong: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Numbers, written groups and links of ``count`` parts, given the part and the tokens of each group."""
        by_part = np.argsort(owner, kind="stable")
        owner, (a0, a1, b0, b1) = owner[by_part], (g[by_part] for g in groups)
        of_a, of_b = a1 - a0, b1 - b0
        total = lambda values: np.bincount(owner, values, count).astype(np.int64)
        numbers = np.stack([total(of_a), total(of_b), total(np.ones(len(owner))), total(of_a * of_b), wrong], 1)

        # The tokens in written order: those of side a and then those of side b, group by group.
        starts, lengths = (np.stack(pair, 1).ravel() for pair in ((a0, b0 + len(ids_a)), (of_a, of_b)))
        ids = np.concatenate([ids_a, ids_b])[ranges(starts, lengths)]
        sign = np.zeros(len(ids), np.int64)
        last = np.cumsum(lengths) - 1
        sign[last[::2]], sign[last[1::2]] = 1, 2
        text, text_ends = text_buffers(self.written_ids.take(pa.array(sign * self.many + ids)))
        group_ends = np.concatenate([[0], text_ends[last[1::2] + 1]])
        written_ends = group_ends[np.searchsorted(owner, np.arange(count), side="right")]

        # Long groups repeat their ids, so those are counted first.
        product = of_a * of_b
        small = product <= LONG_GROUP
        pair = np.repeat(np.flatnonzero(small), product[small])
        at = ranges(np.zeros(int(small.sum()), np.int64), product[small])
        links = [ids_a[a0[pair] + at // of_b[pair]] * SIDE + ids_b[b0[pair] + at % of_b[pair]]]
        times, holder = [np.ones(len(pair), np.int64)], [owner[pair]]
        for k in np.flatnonzero(~small):
            (a, m), (b, n) = (np.unique(i, return_counts=True) for i in (ids_a[a0[k] : a1[k]], ids_b[b0[k] : b1[k]]))
            links.append((a[:, None] * SIDE + b).ravel())
            times.append((m[:, None] * n).ravel())
            holder.append(np.full(len(links[-1]), owner[k]))
        links, times, holder = map(np.concatenate, (links, times, holder))
        by_part = np.argsort(holder, kind="stable")
        link_ends = np.searchsorted(holder[by_part], np.arange(count), side="right")

        return numbers, text, written_ends, links[by_part], times[by_part], link_ends

    def _forget(self) -> None:
        """Drop parts that ``parts`` doesn't remember; those came last."""
        if len(self.written) > MAX_WRITTEN:
            self.parts.known.clear()
        known = len(self.parts.known)
        self.numbers = self.numbers[:known]
        self.written_ends, self.link_ends = self.written_ends[: known + 1], self.link_ends[: known + 1]
        self.written = self.written[: self.written_ends[-1]]
        self.links, self.times = self.links[: self.link_ends[-1]], self.times[: self.link_ends[-1]]

    def align(self, doc_ids: pa.Array, texts: pa.Array, number: int) -> Iterator[pa.RecordBatch]:
        """Rows of slice ``number``: one for each document, then one for each different link."""
        self._forget()
        texts = pc.fill_null(texts, "")
        spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(" ", texts, ""))
        order, bounds = self.parts.encode(spaced)
        numbers = self.numbers[order]
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
        wrong = np.bincount(owner, numbers[:, 4], len(texts)) > 0
        totals = [pa.array(np.where(wrong, 0, _sums(column, bounds))) for column in numbers[:, :4].T]
        written = string_array(self.written, self.written_ends).take(pa.array(order))
        digests = _digests(written, bounds, wrong | (np.diff(bounds) == 0))

        kept = ~wrong[owner]
        order, owner = order[kept], owner[kept]
        many = np.diff(self.link_ends)[order]
        at = ranges(self.link_ends[:-1][order], many)
        links, place = np.unique(self.links[at], return_inverse=True)
        # One entry for each document and different link of it, with the number of times.
        entries, which = np.unique(np.repeat(owner, many) * len(links) + place, return_inverse=True)
        times = np.bincount(which, self.times[at], len(entries)).astype(np.int64)
        of, place = np.divmod(entries, max(len(links), 1))
        lists = np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)
        as_lists = lambda values: pa.ListArray.from_arrays(pa.array(lists), pa.array(values.astype(np.int32)))
        documents = [doc_ids, *totals, digests, as_lists(place), as_lists(times)]
        yield _rows(number, len(texts), documents, 0)
        counts = pa.array(np.bincount(place.astype(np.int64), minlength=len(links)))
        yield _rows(number, len(links), [pa.array(np.arange(len(links), dtype=np.int32)), pa.array(links), counts], 8)


def _byte_table(values: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ids 0, 1, 2 ... one after another, and their offsets."""
    parts = [values.get(i, b"") for i in range(max(values) + 1)]
    return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _digests(written: pa.Array, bounds: np.ndarray, empty: np.ndarray) -> pa.Array:
    """SHA-256 of each document's written groups, without the last separator."""
    _, offsets, data = written.buffers()
    ends = np.frombuffer(offsets, np.int64)[: len(written) + 1][bounds]
    view = memoryview(data) if data is not None else memoryview(b"")
    digest = lambda k: hashlib.sha256(view[ends[k] : ends[k + 1] - 1]).hexdigest()
    return pa.array(["" if none else digest(k) for k, none in enumerate(empty)], pa.string())


def _rows(number: int, count: int, columns: list[pa.Array], first: int) -> pa.RecordBatch:
    """A batch with the fields of ``SLICES`` that holds ``columns`` from the given one on; the others are null."""
    filled = {_SCHEMA[1 + first + k].name: c for k, c in enumerate(columns)}
    filled["slice"] = pa.array(np.full(count, number, np.int64))
    return pa.RecordBatch.from_arrays([filled.get(f.name, pa.nulls(count, f.type)) for f in _SCHEMA], schema=_SCHEMA)


_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
_SCHEMA = pa.schema([(f.split()[0], _TYPES[f.split()[1]]) for f in SLICES.split(", ")])


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The aligner of two tokenizer files, built once for each Python worker."""
    return Aligner(byte_file, piece_file)


def sliced_links(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Aligned documents and the different links of each slice of them, with the columns ``SLICES``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in joined_batches(batches, SLICE_BYTES):
            for piece in pieces(batch, SLICE_BYTES):
                yield from aligner(byte_file, piece_file).align(piece.column(0), piece.column(1), number)
                number += 1

    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(run, SLICES)


def _totals(documents: pa.Table, links: pa.Table) -> pa.Table:
    """Documents of one slice with the corpus-wide counts of their links."""
    documents = documents.combine_chunks()
    counts, best = np.zeros((2, links.num_rows), np.int64)
    place = links["place"].to_numpy()
    counts[place], best[place] = links["count"].to_numpy(), links["best"].to_numpy()
    flat = lambda c: np.asarray(pc.list_flatten(documents[c]).to_numpy(), np.int64)
    place, times = flat("places"), flat("times")
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(documents["places"]).to_numpy())]).astype(np.int64)
    own = {"n_best": _sums(best[place] * times, bounds), "count_sum": _sums(counts[place] * times, bounds)}
    names = [f.split()[0] for f in RESULT.split(", ")]
    return pa.table({n: pa.array(own[n]) if n in own else documents[n] for n in names})


def aligned_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Tokens, groups and links of every document, and how common its links are in the whole corpus.

    ``byte_file`` is a byte-level ``tokenizers`` file (side a), ``piece_file`` a
    SentencePiece model (side b). A link's count is the number of documents that
    hold it. ``count_sum`` adds up the counts of a document's links, and
    ``n_best`` is the number of links whose count no other link of the same
    token of side a exceeds.
    """
    with small_batches(docs.sparkSession):
        slices = stored(sliced_links(docs, byte_file, piece_file), "aligned-slices")
    links = slices.where("link is not null").select(F.col("slice").alias("held_by"), "place", "link", "docs")
    counts = links.groupBy("link").agg(F.sum("docs").alias("count"))
    # A token has at most as many partners as the other vocabulary has entries.
    of_token = Window.partitionBy(F.floor(F.col("link") / SIDE))
    ranked = counts.withColumn("best", (F.col("count") == F.max("count").over(of_token)).cast("bigint"))
    known = links.join(ranked, "link").select("held_by", "place", "count", "best")
    documents = slices.where("link is null").drop("place", "link", "docs")
    return documents.groupBy("slice").cogroup(known.groupBy("held_by")).applyInArrow(_totals, RESULT)

"""Near-duplicate documents: all links of Jaccard similarity 0.8 or more over five-word shingles.

Two sets that are similar enough share tokens among their first few in any fixed
order. The order here is rarest first, so those few are seldom shared by
chance. Small sets are light: they are keyed by every pair of their first
tokens, of which two similar sets share at least one. Large sets are heavy: they
are keyed by neighbours, two tokens with none of the set between them in the order.
Similar sets differ in so few tokens that some neighbours are the same in both. Each key
stands for two tokens, so however many documents there are, lists of equal keys hold
hardly any that share a phrase by chance. The boundary between light and heavy is the
size where the expected costs are equal, which depends on how many candidate pairs the
lists of neighbours give.

1. ``profiled`` reads every whole text once: set size, a digest that equal sets
   share, and counts of all shingles in a sketch of fixed size. For the costs it also
   notes the neighbours in a small slice of the hash range, whose lists are counted.
2. ``keyed`` reads the texts again and emits the keys.
3. ``candidates`` scans the lists. A short list gives all its pairs. A long one
   gives each member a link to its first one only, and its members are kept.
4. Candidates are verified on the whole texts, and components follow. Members of
   a kept list that are still in different components are then paired too, so
   no link between components is lost, while a group of thousands of copies
   never makes all its pairs.

Documents without words have no shingles and no links. Null texts count as empty.
Rows that share a ``doc_id`` count as one node; rows without one are returned
with their size alone. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.columnar import map_batches, pieces, shingle_sets
from inboxlens.llm.components import components
from inboxlens.llm.storage import stored

# Similarity 4/5, as whole numbers.
SHARED, OF = 4, 5
# Counters of the shingle sketch, and how many of them travel in one row.
SKETCH = 1 << 20
CHUNK = 1 << 12
# Lists of up to so many members give all their pairs.
SHORT_LIST = 8
# What a candidate pair costs, measured in emitted keys: about 100 bytes are shuffled for it, and 14 for a key.
PAIR_COST = 7
# Lists are counted for neighbours with keys below this, one in 256.
COUNTED_BELOW = np.uint64(1 << 56)
# 64-bit words of parities that stand for a set, and how many of them remain for a first comparison.
PARITY_WORDS = 16
BRIEF_WORDS = 8
# Up to so many document ids (16 bytes each) go to every executor; more are joined by a shuffle.
MAX_BROADCAST_IDS = 2_000_000
# The order of a shingle has its frequency class above so many bits of its hash.
_HASH_BITS = np.uint64(58)
# Bits that keys do without, as each bit of them is shuffled.
_SPARE_BITS = np.uint64(16)


def first_tokens(size: int) -> int:
    """Of how many first tokens two similar sets share one, for a set of ``size``."""
    return size - -(-SHARED * size // OF) + 1


def first_neighbours(size: int) -> int:
    """Among how many first tokens two similar sets have the same neighbours, for a set of ``size``.

    Tokens that both sets have, but no equal neighbours, stand alone between tokens that only
    one has. So before the first equal neighbours there are at most as many shared tokens as
    different ones, and besides those the tokens that only this set has.
    """
    own = first_tokens(size) - 1
    return min(size, own + (size - own) * (OF - SHARED) // SHARED + 2)


def joined_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A key for each two tokens; (a, b) and (b, a) have different ones."""
    with np.errstate(over="ignore"):
        key = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(1))
        return (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def light_below(pairs_per_key: float) -> int:
    """The smallest set size for which neighbours cost less than all pairs of first tokens.

    ``pairs_per_key`` is the mean number of candidate pairs that an entry in a list of
    neighbours leads to.
    """
    scan = 1 + PAIR_COST * pairs_per_key
    size = SHARED
    while math.comb(first_tokens(size) + 1, 2) <= scan * (first_neighbours(size) - 1):
        size += 1
    return size


def pairs_per_key(sets: DataFrame) -> float:
    """The mean number of candidate pairs for each entry in the lists that heavy sets would use.

    These are the shortest lists, as many as a set has neighbours among its first tokens.
    """
    entries = sets.select("digest", F.explode("counted").alias("neighbours")).distinct()
    length = F.least("count", F.lit(SHORT_LIST + 1)).alias("length")
    lists = entries.groupBy("neighbours").count().groupBy(length).agg(F.sum("count").alias("entries")).collect()
    wanted = sum(row.entries for row in lists) * 2 * (OF - SHARED) / OF
    left, pairs = wanted, 0.0
    for row in sorted(lists):
        used = min(left, row.entries)
        pairs += used * ((row.length - 1) / 2 if row.length <= SHORT_LIST else 2)
        left -= used
    return pairs / wanted if wanted else 0.0


def parity_bits(own: np.ndarray, parts: int = 64 * PARITY_WORDS) -> np.ndarray:
    """For each of ``parts`` (a power of two) of the hash range whether a set has an odd number of shingles there."""
    odd = np.bincount(own >> np.uint64(65 - parts.bit_length()), minlength=parts) & 1
    return np.packbits(odd.astype(np.uint8))


def fine_parities(own: np.ndarray) -> bytes | None:
    """Parities of at least four parts for each shingle, where the usual parts are fewer; null for smaller sets."""
    return parity_bits(own, 4 << len(own).bit_length()).tobytes() if len(own) > 16 * PARITY_WORDS else None


def parts_apart(x: bytes, y: bytes) -> int:
    """In how many parts two fine parities differ, in the wider parts of the smaller set."""
    few, many = sorted((np.unpackbits(np.frombuffer(p, np.uint8)) for p in (x, y)), key=len)
    return int((np.bitwise_xor.reduce(many.reshape(len(few), -1), axis=1) != few).sum())


def brief(bits: str) -> Column:
    """The parities ``bits`` in half as many parts, each joined from two."""
    return F.array(*[F.col(bits)[k].bitwiseXOR(F.col(bits)[k + BRIEF_WORDS]) for k in range(BRIEF_WORDS)])


def may_be_similar(n: str, m: str, bits: str, other: str, words: int = PARITY_WORDS) -> Column:
    """False only for sets that can't be similar enough.

    Each part with different parity holds a shingle that only one set has, and
    similar sets have at most a ninth of their summed sizes of those.
    """
    apart = sum(F.bit_count(F.col(bits)[k].bitwiseXOR(F.col(other)[k])) for k in range(words))
    return apart * (OF + SHARED) <= (F.col(n) + F.col(m)) * (OF - SHARED)


def profiled(docs: DataFrame) -> DataFrame:
    """Two kinds of rows: one for each document, and the tasks' chunks of the shingle sketch."""
    schema = "doc_id bigint, n_shingles bigint, digest binary, bits array<bigint>, fine binary, counted array<bigint>, chunk int, counts binary"

    def counted(own: np.ndarray) -> np.ndarray:
        keys = joined_keys(own[1:], own[:-1])
        return keys[keys < COUNTED_BELOW].view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(SKETCH, np.uint32)
        for batch in (p for b in batches for p in pieces(b)):
            sets = shingle_sets(batch.column("text"))
            sketch += np.bincount(np.concatenate(sets) & np.uint64(SKETCH - 1), minlength=SKETCH).astype(np.uint32)
            none = pa.nulls(len(sets))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([parity_bits(s).view(np.int64) for s in sets], pa.list_(pa.int64())),
                    pa.array([fine_parities(s) for s in sets], pa.binary()),
                    pa.array([counted(s) for s in sets], pa.list_(pa.int64())),
                    none.cast(pa.int32()),
                    none.cast(pa.binary()),
                ],
                names,
            )
        chunks = [(k, sketch[k * CHUNK : (k + 1) * CHUNK]) for k in range(SKETCH // CHUNK)]
        chunks = [(k, c.tobytes()) for k, c in chunks if c.any()]
        none = pa.nulls(len(chunks))
        yield pa.RecordBatch.from_arrays(
            [
                none.cast(pa.int64()),
                none.cast(pa.int64()),
                none.cast(pa.binary()),
                none.cast(pa.list_(pa.int64())),
                none.cast(pa.binary()),
                none.cast(pa.list_(pa.int64())),
                pa.array([k for k, _ in chunks], pa.int32()),
                pa.array([c for _, c in chunks], pa.binary()),
            ],
            names,
        )

    names = [f.split()[0] for f in schema.split(", ")]
    return stored(docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"]).mapInArrow(run, schema), "shingles")


def frequency_classes(profile: DataFrame) -> np.ndarray:
    """For each counter of the summed sketch a class from rare to frequent.

    The result has ``SKETCH`` bytes whatever the size of the input.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([c.tobytes() for c in sums.values()], pa.binary())], ["chunk", "counts"]
        )

    chunks = profile.filter("chunk is not null").select("chunk", "counts").repartition("chunk")
    total = np.zeros(SKETCH, np.int64)
    for chunk, counts in chunks.mapInArrow(add, "chunk int, counts binary").collect():
        total[chunk * CHUNK : (chunk + 1) * CHUNK] = np.frombuffer(counts, np.int64)
    classes = np.log2(1 + total / (1 + int(total.sum()) / SKETCH)) * 4
    return np.minimum(classes, 63).astype(np.uint8)


def keyed(docs: DataFrame, classes: np.ndarray, boundary: int) -> DataFrame:
    """The keys of every document: all pairs of first tokens for light sets, neighbours for heavy sets.

    Sets just below the boundary can be similar to heavy ones and have both.
    A task emits equal sets once.
    """
    schema = "key bigint, doc_id bigint, n bigint"

    def keys(own: np.ndarray) -> np.ndarray:
        order = classes[own & np.uint64(SKETCH - 1)].astype(np.uint64) << _HASH_BITS | own >> np.uint64(64 - int(_HASH_BITS))
        size, out = len(own), [np.zeros(0, np.uint64)]
        first = own[np.argsort(order)[: first_neighbours(size)]]
        if size < boundary and size >= SHARED:
            a, b = np.triu_indices(min(size, first_tokens(size) + 1), 1)
            out.append(joined_keys(first[a], first[b]))
        if OF * size >= SHARED * boundary:
            out.append(joined_keys(first[1:], first[:-1]))
        return np.concatenate(out) >> _SPARE_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in (p for b in batches for p in pieces(b)):
            rows = []
            for doc, own in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"))):
                digest = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
                if doc is not None and digest not in seen:
                    seen.add(digest)
                    rows.append((doc, len(own), keys(own)))
            lengths = [len(k) for _, _, k in rows]
            flat = np.concatenate([np.zeros(0, np.uint64), *(k for _, _, k in rows)])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(flat.view(np.int64)),
                    pa.array(np.repeat(np.array([d for d, _, _ in rows], np.int64), lengths)),
                    pa.array(np.repeat(np.array([n for _, n, _ in rows], np.int64), lengths)),
                ],
                ["key", "doc_id", "n"],
            )

    return docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"]).mapInArrow(run, schema)


def _pairs(key: np.ndarray, doc: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
    """Output columns for whole lists, sorted by key and size."""
    new = np.concatenate([[True], key[1:] != key[:-1]]) if len(key) else np.zeros(0, bool)
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(key)))
    length = np.repeat(lengths, lengths)
    place = np.arange(len(key)) - np.repeat(starts, lengths)
    left, right = [], []
    for step in range(1, SHORT_LIST):
        at = np.flatnonzero((length <= SHORT_LIST) & (place >= step))
        left.append(at - step)
        right.append(at)
    member = np.flatnonzero(length > SHORT_LIST)
    later = member[place[member] > 0]
    left += [later - place[later], later - 1]  # the first of the list, and the one before
    right += [later, later]
    left, right = np.concatenate(left), np.concatenate(right)
    return _rows(key, doc, n, left, right, member)


def _rows(key, doc, n, left, right, member) -> list[np.ndarray]:
    """Output columns for the pairs ``left`` and ``right`` that can be similar, and for each ``member`` of a long list."""
    near = (OF * n[left] >= SHARED * n[right]) & (doc[left] != doc[right])
    low, high = np.minimum(doc[left], doc[right])[near], np.maximum(doc[left], doc[right])[near]
    pairs = np.unique(np.stack([low, high], 1), axis=0)
    none = np.zeros(len(member), np.int64)
    return [
        np.concatenate([pairs[:, 0], doc[member]]),
        np.concatenate([pairs[:, 1], none]),
        np.concatenate([np.zeros(len(pairs), np.int64), key[member]]),
        np.concatenate([np.zeros(len(pairs), np.int64), n[member]]),
        np.arange(len(pairs) + len(member)) >= len(pairs),
    ]


def candidates(keys: DataFrame) -> DataFrame:
    """Scan the lists: candidate pairs (``a``, ``b``), and where ``listed`` the members ``a`` of long lists.

    Only the first members of a list are held at any time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3  # of the list that may go on: all members, or two if it is long
        long = False
        for batch in batches:
            columns = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            key = columns[0]
            if not len(key):
                continue
            if long:  # the held members are written already; they only lead their list on
                same = int(np.searchsorted(key != key[0], True)) if (key != key[0]).any() else len(key)
                new = np.arange(2, same)
                own = _rows(*columns, np.concatenate([new * 0, new - 1]), np.concatenate([new, new]), new)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in own], names)
                if same == len(key):
                    held = [np.array([c[0], c[-1]]) for c in columns]
                    continue
                columns = [c[same:] for c in columns]
                key = columns[0]
            last = int(np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))[-1])
            long = len(key) - last > SHORT_LIST
            cut = len(key) if long else last
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _pairs(*[c[:cut] for c in columns])], names)
            held = [np.array([c[last], c[-1]]) if long else c[last:] for c in columns]
        if not long:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _pairs(*held)], names)

    names = ["a", "b", "key", "n", "listed"]
    ordered = keys.repartition("key").sortWithinPartitions("key", "n", "doc_id")
    return stored(ordered.mapInArrow(run, "a bigint, b bigint, key bigint, n bigint, listed boolean"), "candidates")


def in_pairs(table: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ``doc_id`` occurs in ``pairs``, so that the others' wide columns aren't shuffled."""
    wanted = stored(pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "doc_id"), "pair-documents")
    if wanted.count() <= MAX_BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    return table.join(wanted, "doc_id", "left_semi")


def briefly_possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that sizes and half of the parities don't rule out, which are few of them."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n"), brief("bits").alias("brief_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("m"), brief("bits").alias("brief_b"))
    near = may_be_similar("n", "m", "brief_a", "brief_b", BRIEF_WORDS)
    return pairs.join(left, "a").join(right, "b").filter(near).select("a", "b")


def possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that sizes and all parities don't rule out."""
    pairs = stored(pairs, "possible-pairs")
    sets = in_pairs(sets, pairs)
    left = sets.selectExpr("doc_id a", "n_shingles n", "bits bits_a", "fine fine_a")
    right = sets.selectExpr("doc_id b", "n_shingles m", "bits bits_b", "fine fine_b")
    both = pairs.join(left, "a").join(right, "b").filter(may_be_similar("n", "m", "bits_a", "bits_b"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept = [
            x is None or y is None or parts_apart(x, y) * (OF + SHARED) <= size * (OF - SHARED)
            for size, x, y in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4)))
        ]
        return pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    sized = both.select("a", "b", (F.col("n") + F.col("m")).alias("size"), "fine_a", "fine_b")
    return map_batches(sized, run, "a bigint, b bigint").distinct()


def verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose whole texts are similar enough, by an exact count."""
    pairs = stored(pairs, "pairs")
    texts = in_pairs(docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"]), pairs)
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets, at = [], []
        for column in (batch.column(2), batch.column(3)):
            coded = column.dictionary_encode()  # the first one of a list comes many times
            sets.append(shingle_sets(coded.dictionary))
            at.append(coded.indices.fill_null(-1).to_pylist())
        similar = []
        for i, j in zip(*at):
            x, y = (sets[0][i], sets[1][j]) if i >= 0 and j >= 0 else ((), ())
            shared = len(np.intersect1d(x, y, assume_unique=True)) if len(x) and len(y) else 0
            similar.append(shared > 0 and OF * shared >= SHARED * (len(x) + len(y) - shared))
        return pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(similar, pa.bool_()))

    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return stored(map_batches(joined, run, "a bigint, b bigint").distinct(), "similar-pairs")


def _between_components(found: DataFrame, known: DataFrame, sets: DataFrame, one_list: bool) -> DataFrame:
    """Pairs of members of one long list that are in different components so far.

    With ``one_list`` each document counts in the first of its lists alone.
    """
    members = found.filter("listed").join(known, F.col("a") == F.col("node"), "left")
    members = stored(members.select("key", "a", "n", F.coalesce("component", "a").alias("component")), "list-members")
    mixed = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    open_ = members.join(stored(mixed.select("key"), "mixed-lists"), "key")
    if one_list:
        open_ = open_.groupBy("a", "n", "component").agg(F.min("key").alias("key"))
    open_ = stored(open_.join(sets.select(F.col("doc_id").alias("a"), "bits"), "a"), "open-lists")
    other = open_.select(
        "key", F.col("a").alias("b"), F.col("n").alias("m"), F.col("component").alias("other"), F.col("bits").alias("other_bits")
    )
    near = (F.col("component") < F.col("other")) & may_be_similar("n", "m", "bits", "other_bits")
    return open_.join(other, "key").filter(near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links."""
    profile = profiled(docs)
    sets = profile.filter("chunk is null").select("doc_id", "n_shingles", "digest", "bits", "fine", "counted")
    usable = sets.filter("n_shingles > 0 and doc_id is not null")
    firsts = stored(usable.groupBy("digest").agg(F.min("doc_id").alias("b")), "equal-sets")
    equal = usable.join(firsts, "digest").filter("doc_id > b").select(F.col("doc_id").alias("a"), "b")
    found = candidates(keyed(docs, frequency_classes(profile), light_below(pairs_per_key(sets))))
    near = briefly_possible(found.filter("not listed").select("a", "b").distinct(), sets)
    links = stored(equal.union(verified(docs, possible(near, sets))), "links")
    known = stored(components(links), "components")
    # One list of each document joins most of what is still apart, which leaves few lists to pair in full.
    for one_list in (True, False):
        more = verified(docs, possible(_between_components(found, known, sets, one_list), sets))
        if more.limit(1).count():
            before = known.select(F.col("node").alias("a"), F.col("component").alias("b"))
            known = stored(components(before.union(more)), "components")
    return sets.join(known, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each component the row with the smallest ``doc_id`` stays, unchanged.

    Of several rows with that id one stays. Rows without an id all stay.
    """
    groups = stored(near_duplicates(docs), "near-duplicates")
    gone = stored(groups.filter("doc_id > component_id").select(F.col("doc_id").alias("gone")).distinct(), "duplicates")
    kept = docs.join(gone, docs["doc_id"] == F.col("gone"), "left_anti")
    repeated = stored(groups.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    if not repeated.limit(1).count():
        return kept
    once = kept.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    several = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns)
    return once.union(several.dropDuplicates(["doc_id"]))

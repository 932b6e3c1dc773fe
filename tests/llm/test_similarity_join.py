"""Components against a comparison of all pairs of texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from inboxlens.llm import similarity_join

SCHEMA = "doc_id bigint, text string, component string"


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(docs):
    sets = [(d, plain_set(t)) for d, t in docs if d is not None]
    root = {d: d for d, _ in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {(d, len(plain_set(t)), None if d is None else find(d)) for d, t in docs}


def made_up(rng):
    """Texts of all sizes with chains of small changes, groups of copies, and a passage that many share."""
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(4))
    passage = " ".join(word() for _ in range(30))
    docs = [(None, "a b c d e f"), (None, None), (1, ""), (2, None), (3, " \n"), (4, "one two"), (5, "One  TWO\n"), (6, "one")]
    at = 100
    for size in (4, 5, 6, 8, 9, 12, 20, 25, 40, 60, 120, 400):
        for copies in (1, 3, 14):
            words = [word() for _ in range(size)]
            for _ in range(copies):
                docs.append((at, " ".join(words)))
                at += 1
                if rng.random() < 0.7:
                    words[rng.choice([0, -1, rng.randrange(size)])] = word()
                if rng.random() < 0.3:
                    words.append(word())
    for _ in range(30):
        docs.append((at, " ".join([passage, *(word() for _ in range(rng.choice([3, 6, 9, 12])))])))
        at += 1
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_all_pairs(spark, seed):
    docs = made_up(random.Random(seed))
    table = spark.createDataFrame([(*d, "clash") for d in docs], SCHEMA).repartition(3)
    got = similarity_join.near_duplicates(table).collect()
    assert len(got) == len(docs)
    assert {tuple(r) for r in got} == plain_components(docs)


@pytest.mark.parametrize("boundary", [4, 45, 150])
def test_components_do_not_depend_on_the_boundary(spark, monkeypatch, boundary):
    docs = made_up(random.Random(4))
    monkeypatch.setattr(similarity_join, "light_below", lambda pairs: boundary)
    got = similarity_join.near_duplicates(spark.createDataFrame([(*d, "clash") for d in docs], SCHEMA))
    assert {tuple(r) for r in got.collect()} == plain_components(docs)


def test_boundary_follows_the_lists(spark):
    def boundary(lists, length):
        rows = [(b"%d %d" % (i, j), [i]) for i in range(lists) for j in range(length)]
        return similarity_join.light_below(similarity_join.pairs_per_key(spark.createDataFrame(rows, "digest binary, counted array<bigint>")))

    sizes = [boundary(60, 1), boundary(60, 3), boundary(60, 8)]
    assert sizes == sorted(set(sizes))


def test_one_document_of_each_group_stays(spark):
    docs = made_up(random.Random(3)) + [(7, "x y z x y z"), (7, "x y z x y z")]
    table = spark.createDataFrame([(*d, "clash") for d in docs], SCHEMA)
    kept = similarity_join.one_of_each_group(table)
    assert kept.columns == table.columns
    want = [None, None, *sorted({c for _, _, c in plain_components(docs) if c is not None})]
    assert sorted((r.doc_id for r in kept.collect()), key=lambda d: (d is not None, d)) == want


def test_empty_table(spark):
    assert similarity_join.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fine_parities_never_rule_out_similar_sets():
    rng = np.random.default_rng(5)
    for size in (300, 1020, 2040, 5000):
        own = np.unique(rng.integers(0, 1 << 64, size, np.uint64))
        for changed in (0, size // 10, size // 2):
            other = np.unique(np.concatenate([own[changed:], rng.integers(0, 1 << 64, changed + 30, np.uint64)]))
            x, y = similarity_join.fine_parities(own), similarity_join.fine_parities(other)
            if x and y:
                assert similarity_join.parts_apart(x, y) <= len(np.setxor1d(own, other))


def test_phrases_shared_by_chance_give_no_candidates(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    phrases = [" ".join(word() for _ in range(5)) for _ in range(12)]
    # Made-up texts of their own words, each with six of twelve phrases.
    docs = [(i, " ".join(" ".join([p, *(word() for _ in range(8))]) for p in rng.sample(phrases, 6)), "clash") for i in range(60)]
    classes = np.zeros(similarity_join.SKETCH, np.uint8)  # as when all counters are equally full
    keys = similarity_join.keyed(spark.createDataFrame(docs, SCHEMA), classes, 4)
    assert similarity_join.candidates(keys).count() == 0


def test_similar_sets_have_equal_neighbours_among_their_first_tokens():
    def neighbours(own):
        first = own[: similarity_join.first_neighbours(len(own))]
        return set(zip(first, first[1:]))

    rng = random.Random(7)
    compared = 0
    for _ in range(20_000):
        union = range(rng.randrange(4, 60))
        crowded = union[: rng.choice([len(union), len(union) // 2, len(union) // 3]) or 1]  # differences come early
        gone = {k: rng.random() < 0.5 for k in rng.sample(crowded, min(len(crowded), rng.randint(1, max(1, len(union) // 5))))}
        x, y = [k for k in union if gone.get(k) is not True], [k for k in union if gone.get(k) is not False]
        if 5 * (len(union) - len(gone)) >= 4 * len(union):
            compared += 1
            assert neighbours(x) & neighbours(y)
    assert compared > 10_000

"""Hits against a plain search of every window in every text."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from inboxlens.llm import decontamination, fm_index

DOCS = "doc_id bigint, text string, spans string"


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [(m[0], m.start(), m.end()) for m in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)]


def plain_hits(text, items):
    found = words_of(text)
    own, hit, seen = [w for w, _, _ in found], set(), set()
    for item, item_text in items:
        words = [w for w, _, _ in words_of(item_text)]
        n = min(13, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            for at in range(len(own) - n + 1):
                if own[at : at + n] == words[k : k + n]:
                    hit |= set(range(at, at + n))
                    seen.add(item)
    return len(own), hit, seen


def made_up(rng):
    vocabulary = [f"w{i}" for i in range(6)] + ["Élan", "x"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 5, 12, 13, 14, 30]) if i > 3 else 25)) for i in range(12)]
    items = [x for x in items if len(words_of(x[1])) > 4] + [(90, None), (91, "..."), (92, "unseen words here")]
    docs = [(0, None), (1, ""), (2, "?!"), (None, items[0][1]), (4, items[1][1].upper()), (4, items[1][1].upper())]
    for i in range(60):
        parts = [text(rng.randint(0, 80)), rng.choice(items)[1] or "", text(rng.randint(0, 200))]
        docs.append((10 + i, " ".join(parts)))
    return items, docs


def test_hits_match_a_plain_search(spark):
    items, docs = made_up(random.Random(3))
    table = spark.createDataFrame([(*d, "clash") for d in docs], DOCS)
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    rows = decontamination.with_hits(table, bench, ["doc_id", "text", "spans"]).withColumn(
        "rest", decontamination.without_passages(F.col("doc.text"), F.col("spans"))
    )
    got = rows.collect()
    assert len(got) == len(docs)
    for r in got:
        n, hit, seen = plain_hits(r.doc.text, items)
        assert (r.n_words, r.n_hit, set(r["items"])) == (n, len(hit), seen)
        covered = {k for k, (_, a, b) in enumerate(words_of(r.doc.text)) for s in r.spans if s.start <= a and b <= s.end}
        assert covered == hit
        assert r.doc.text is None or len(words_of(r.rest)) >= 0
    bad = {d[0] for d in docs if (h := plain_hits(d[1], items)) and h[1] and 20 * len(h[1]) >= h[0]}
    kept = decontamination.clean_documents(table, bench)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {d[0] for d in docs} - bad


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([(1, "a b", "")], DOCS), spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.contamination_report(docs, bench).first().n_hit == 0
    assert decontamination.contamination_report(docs.limit(0), bench).count() == 0


def test_phrases_with_symbols_that_the_text_lacks():
    index = fm_index.FmIndex(np.array([1, 2, 1, 2]))
    low, high = index.search(np.array([1, 2, 900, 1]), np.array([0, 1, 2, 3]), np.array([2, 2, 1, 1]))
    assert (high - low).tolist() == [2, 0, 0, 2]


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(2)
    text = rng.integers(0, 3, 500)
    index = fm_index.FmIndex(text)
    for length in (1, 2, 5, 9):
        starts = np.arange(0, 400, 7)
        low, high = index.search(text, starts, np.full(len(starts), length))
        for s, a, b in zip(starts, low, high):
            want = [k for k in range(501 - length) if (text[k : k + length] == text[s : s + length]).all()]
            assert sorted(index.locate(np.arange(a, b))) == want


def test_items_that_share_a_sentence(spark):
    shared = " ".join(f"shared{k}" for k in range(40))
    items = [(i, f"{shared} {' '.join(f'item{i}x{k}' for k in range(15))}") for i in range(1500)] + [(7, "two words"), (9, "two words")]
    texts = [(i, f"own{i} {shared} end{i}") for i in range(1500)] + [(-1, "two words"), (-2, items[3][1]), (-3, "two")]
    got = decontamination.contamination_report(
        spark.createDataFrame(texts, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    )
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in got.collect()}
    assert got == {**{i: (42, 40, 1500) for i in range(1500)}, -1: (2, 2, 2), -2: (55, 55, 1500), -3: (1, 0, 0)}

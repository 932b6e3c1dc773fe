"""Counts against a plain recount, fixed rules at their limits, and odd tables."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from inboxlens.llm import quality_rules

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string"


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(inside),
    )


def made_up_texts():
    rng = random.Random(5)
    vocabulary = ["one", "two", "drei", "élan", "x|y", "###", "A&B", "ñ"]
    texts = [None, "", " \t\n\x0b", "a", "a " * 40, "line\nline\n\nline ", "   ", "one\ttwo\r\nthree\x0cfour"]
    for _ in range(60):
        n = rng.choice([5, 19, 20, 21, 60, 300])
        texts.append("".join(rng.choice(vocabulary[: rng.choice([2, 8])]) + rng.choice("  \n\t") for _ in range(n)))
    return texts


def test_counts_match_a_plain_recount(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, None, "s", "clash") for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in quality_rules.quality_report(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = plain_counts(text)
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        failed = want[0] < 20 or 100 * want[4] > 30 * want[0]
        assert r.base_failed == failed
        assert not (failed and r.kept)


def test_unusual_documents_of_a_group_go_and_ordinary_ones_stay(spark):
    # Invented prose; one document in twenty has symbols after every word.
    rng = random.Random(1)
    rows = []
    for i in range(400):
        junk = i % 20 == 0
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) + "***" * junk for _ in range(80)]
        rows.append((i, " ".join(words), "en", f"s{i % 2}", "kept too"))
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = quality_rules.good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(400) if i % 20}


def prose(rng, bars=0, junk=False):
    """Invented prose, with so many table bars among its 80 words or with symbols after every word."""
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) + "***" * junk for _ in range(80)]
    return " ".join(w + "|" * (i < bars) for i, w in enumerate(words))


@pytest.mark.parametrize("size", [40, 499, 501])
def test_verdicts_do_not_turn_with_the_size_of_a_source(spark, size):
    # One source writes tables, and a third of another one is junk; a larger plain one sets the language's range.
    rng = random.Random(2)
    rows = [(i, prose(rng), "en", "plain", "fine") for i in range(5 * size)]
    rows += [(i, prose(rng, bars=rng.randint(36, 44)), "en", "tables", "fine") for i in range(size)]
    rows += [(i, prose(rng, junk=i % 3 == 0), "en", "mixed", "fine" if i % 3 else "junk") for i in range(size)]
    kept = quality_rules.good_documents(spark.createDataFrame(rows, SCHEMA)).groupBy("source", "n_words").count().collect()
    clean = size - len(range(0, size, 3))
    assert {tuple(r) for r in kept} == {("plain", "fine", 5 * size), ("tables", "fine", size), ("mixed", "fine", clean)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert quality_rules.quality_report(docs).count() == 0
    assert quality_rules.good_documents(docs).count() == 0


def test_repeated_rows_and_null_columns_stay(spark):
    row = (None, " ".join(f"word{i}" for i in range(40)), None, None, None)
    docs = spark.createDataFrame([row, row], SCHEMA)
    assert quality_rules.good_documents(docs).filter(F.col("doc_id").isNull()).count() == 2

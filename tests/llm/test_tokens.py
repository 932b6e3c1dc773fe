"""Token ids against the tokenizer libraries on whole texts, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import struct
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers

from inboxlens.llm import jobs, piece_tokens, token_files, word_packing

# Made-up texts with odd white space, control strings, signs outside the vocabularies and long runs.
ODD = [
    None,
    "",
    " ",
    "  a  b ",
    "a▁b ▁",
    "\n\n x\n\t",
    "日本語 😀 é é",
    "a" * 3000,
    "<s> </s> <|endoftext|>x<|STARTOFTEXT|> it's 'S",
    "12,345.67 " * 50,
    "\x00nul",
]


@pytest.fixture(scope="module")
def docs(spark, sf001):
    odd = spark.createDataFrame([(-1 - i, t, "x") for i, t in enumerate(ODD)], "doc_id bigint, text string, ids string")
    return spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").unionByName(odd, True)


def test_piece_ids_equal_the_library(docs):
    model_file = jobs.tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    want = set()
    for r in docs.select("doc_id", "text").collect():
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        digest = hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        want.add((r.doc_id, len(ids), digest, hashlib.sha256(library.decode(ids).encode()).hexdigest()))
    assert {tuple(r) for r in piece_tokens.round_trip(docs, model_file).collect()} == want


def test_token_files_hold_the_library_ids_in_document_order(spark, docs, tmp_path):
    file = jobs.tokenizer_file("word_bpe_49k.json")
    folder = f"file://{tmp_path}/tokens"
    token_files.write_tokens(docs, folder, file, 1)
    library, start, want = tokenizers.Tokenizer.from_file(file), 0, []
    for r in docs.select("doc_id", "text").orderBy("doc_id").collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 1]
        want.append((r.doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)), ids))
        start += len(ids)
    assert sorted(tuple(r) for r in token_files.read_tokens(spark, folder).collect()) == sorted(want)


def test_token_files_of_an_empty_table_and_of_rows_without_ids(spark, tmp_path):
    for name, rows in (("none", []), ("nulls", [(None, "a b"), (None, "a b"), (3, None)])):
        folder = f"file://{tmp_path}/{name}"
        docs = spark.createDataFrame(rows, "doc_id bigint, text string")
        token_files.write_tokens(docs, folder, jobs.tokenizer_file("word_bpe_49k.json"), 1)
        back = token_files.read_tokens(spark, folder).collect()
        assert sorted((r.doc_id is None, r.n_tokens) for r in back) == sorted((r[0] is None, 1 if r[1] is None else 3) for r in rows)


@pytest.mark.parametrize("top", [1, 2, 300, 49408, 1 << 32, 1 << 63])
def test_packing_round_trip(top):
    rng = np.random.default_rng(top % 1000)
    for n in (0, 1, word_packing.BLOCK - 1, word_packing.BLOCK + 1, 20_000):
        ids = rng.integers(0, top, n, np.uint64)
        ids[n // 2 : n // 2 + 300] = 0
        words, blocks = word_packing.pack(ids)
        assert (word_packing.unpack(words, blocks, n) == ids).all()

"""Alignment of two tokenizers against a plain version that compares all token ends of whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import sentencepiece
import tokenizers

from inboxlens.llm.token_alignment import aligned_tokens, byte_values, shared_groups

BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made-up texts: control strings, runs, other scripts, white space of all kinds, and a sign that stands for a space.
TEXTS = [
    None, "", " ", "  two  spaces ", "Hello world", "Hello world", "hello, World's end 12345 67", "<|endoftext|> </s> <s>",
    "=" * 300 + " " * 70 + "x", "中文文本没有空格。" * 30, "é à ñ  　 x  y", "a▁b", "tab\tnew\r\n\r\nline \x00 \x1c z",
    "😀👩‍👩‍👧 café naïve", "word " * 4000, "0123456789abcdef" * 200,
]


def split(tokens: list[int], ends: list[int], cuts: set[int]) -> list[list[int]]:
    groups = [[]]
    for token, end in zip(tokens, ends):
        groups[-1].append(token)
        if end in cuts:
            groups.append([])
    return groups[:-1]


def plain(rows: list[tuple[int, str | None]]) -> dict[int, tuple]:
    first = tokenizers.Tokenizer.from_file(BYTE_FILE)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    signs = byte_values()

    def piece_bytes(i: int) -> bytes:
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    found = []
    for doc_id, text in rows:
        whole = f" {text or ''}"
        a, b = first.encode(whole, add_special_tokens=False).ids, second.encode(text or "")
        of_a = [first.id_to_token(i).translate(signs).encode("latin-1") for i in a]
        of_b = [piece_bytes(i) for i in b]
        groups = []
        if text and b"".join(of_a) == b"".join(of_b) == whole.encode():
            ends_a, ends_b = (list(accumulate(map(len, parts))) for parts in (of_a, of_b))
            shared = set(ends_a) & set(ends_b)
            groups = list(zip(split(a, ends_a, shared), split(b, ends_b, shared)))
        found.append((doc_id, groups))
    held = [Counter((x, y) for a, b in groups for x in a for y in b) for _, groups in found]
    counts = Counter(link for links in held for link in links)
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    out = {}
    for (doc_id, groups), links in zip(found, held):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out[doc_id] = (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links.values()),
            sum(m for link, m in links.items() if counts[link] == best[link[0]]),
            sum(m * counts[link] for link, m in links.items()),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        )
    return out


def result(docs) -> dict[int, tuple]:
    rows = aligned_tokens(docs, BYTE_FILE, PIECE_FILE).collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_equals_plain_version(spark):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id int, text string, link string, slice int")
    assert result(docs.repartition(5)) == plain(rows)


def test_documents_of_the_tables(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    assert result(docs) == plain([(r["doc_id"], r["text"]) for r in docs.collect()])


def test_empty_table(spark):
    assert aligned_tokens(spark.createDataFrame([], "doc_id long, text string"), BYTE_FILE, PIECE_FILE).count() == 0


def test_groups_lie_between_all_shared_ends():
    draw = random.Random(3)
    for _ in range(500):
        size = draw.randint(1, 40)
        a, b = (np.array(sorted({size, *draw.sample(range(1, size + 1), draw.randint(0, size))})) for _ in range(2))
        shared = np.intersect1d(a, b)
        whole = [np.array([k]) for k in (0, len(a), 0, len(b))]
        a0, a1, b0, b1 = shared_groups(a, b, *whole)
        assert a[a1 - 1].tolist() == b[b1 - 1].tolist() == shared.tolist()
        assert a0.tolist() == [0, *a1[:-1]] and b0.tolist() == [0, *b1[:-1]]

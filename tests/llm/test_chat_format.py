"""Formatted conversations read back exactly, marks inside texts included."""

from __future__ import annotations

import hashlib
import random

from inboxlens.llm import chat_format

SCHEMA = "conv_id bigint, turn bigint, role string, text string, formatted string"


def made_up():
    """Invented turns with marks, backslashes and odd roles in them."""
    rng = random.Random(4)
    bits = ["ok", " ", "\\", "<s>", "</s>", "[INST]", " [/INST]", "[/TURN]", "<<SYS>>", "é😀", "\n", "[ROLE]", "<", "s>"]
    rows = [(None, 0, "user", "a"), (None, None, None, None), (1, 1, "assistant", ""), (1, 0, "user", None)]
    for conv in range(2, 60):
        for turn in range(rng.choice([1, 2, 7])):
            role = rng.choice(["user", "assistant", "assistant", "system", "tool", "", "odd <s> [/ROLE]\\"])
            rows.append((conv, turn, role, "".join(rng.choice(bits) for _ in range(rng.randint(0, 12)))))
    rows += [(99, k, "assistant", f"turn {k}") for k in range(12_000)]
    rng.shuffle(rows)
    return rows


def test_conversations_read_back_exactly(spark):
    rows = made_up()
    chats = chat_format.formatted(spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA))
    got = {r.conv_id: r for r in chat_format.turn_report(chats).collect()}
    want: dict = {}
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1])):
        want.setdefault(conv, []).append((role or "", text or ""))
    assert got.keys() == want.keys()
    for conv, turns in want.items():
        learned = "".join(t for r, t in turns if r == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_no_conversations(spark):
    assert chat_format.turn_report(chat_format.formatted(spark.createDataFrame([], SCHEMA))).count() == 0

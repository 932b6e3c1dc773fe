"""Repairs against a search through all edits. The chats are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import product

from inboxlens.llm.chat_repair import Repair, repaired_turns, repairs

FULL = {"u": "user", "a": "assistant"}


def all_repairs(rows: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, letters and lines of the cheapest repair, from every way to edit the rows with up to two inserts at each place."""
    options, seen = [], set()
    for role, text in rows:
        own = [("D", 2, "", None)]
        said = text.strip(" \t\n\v\f\r")
        if said and (role, text) not in seen:
            extra = 0 if said[-1] in ".!?" else 5
            own.append(("K", extra, role[:1] or "?", f"{role}:{text}"))
            own += [("R", 1 + extra, r, f"{name}:{text}") for r, name in FULL.items()]
        seen.add((role, text))
        options.append(own)
    inserts = [()] + [tuple(("I", 5, r, f"{FULL[r]}:") for r in rs) for rs in ("u", "a", "ua", "au")]
    found = []
    for chosen in product(*options):
        for added in product(inserts, repeat=len(rows) + 1):
            if sum(map(len, added)) > 2:
                continue
            edits = [*added[0]]
            for edit, more in zip(chosen, added[1:]):
                edits += [edit, *more]
            if re.fullmatch("(s?(ua)+)?", "".join(e[2] for e in edits)):
                found.append((sum(e[1] for e in edits), "".join(e[0] for e in edits), [e[3] for e in edits if e[3] is not None]))
    return min(found, key=lambda f: f[:2])


def test_cheapest_of_all_edits():
    draw = random.Random(11)
    for _ in range(250):
        rows = [
            (draw.choice(["user", "assistant", "system", "tool", ""]), draw.choice(["One.", "Two!", "Three?", "cut", " \n", "", "x. \t"]))
            for _ in range(draw.randint(0, 4))
        ]
        repair = Repair()
        for k, row in enumerate(rows):
            repair.add(k, *row)
        cost, audit, lines = all_repairs(rows)
        found = repair.result()
        assert found[5:7] == (cost, audit), rows
        assert found[8] == hashlib.sha256("\n".join(lines).encode()).hexdigest(), rows


def test_long_conversation_is_repaired_quickly():
    repair = Repair()
    for k in range(30_000):
        repair.add(k, "user" if k % 3 else "assistant", "Same." if k % 5 == 0 else f"{k}.")
    gaps, blank, duplicate, *_, cost, audit, roles, _ = repair.result()
    assert (gaps, blank) == (0, 0) and duplicate == 30_000 / 5 - 2 and len(audit) == len(roles) >= 30_000
    assert re.fullmatch("(ua)+", roles.replace("-", ""))


def test_odd_rows_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", "Yes."), (1, None, "system", "Be kind."),
        (2, None, None, None), (2, None, "user", ""), (None, 1, "user", "Who?"), (3, 5, "assistant", "word " * 50_000 + "."),
    ]
    schema = "conv_id int, turn int, role string, text string"
    chats = spark.createDataFrame(rows, schema).selectExpr("*", "role as audit", "turn as cost")
    found = repairs(chats)
    got = {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for r in found.collect()}
    assert got == {
        1: (2, 0, 1, 0, 1, 2, "KKDK"),
        2: (0, 2, 0, 0, 1, 4, "DD"),
        None: (0, 0, 0, 0, 0, 2, "D"),
        3: (0, 0, 0, 0, 0, 2, "D"),
    }
    turns = sorted((r["conv_id"], r["place"], r["role"], r["text"]) for r in repaired_turns(chats, found).collect())
    assert turns == [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Yes.")]
    assert repairs(spark.createDataFrame([], schema)).count() == 0


def test_digests_fit_the_repaired_turns_of_the_table(spark, sf0001):
    chats = spark.read.parquet(os.path.join(sf0001, "conversations.parquet")).where("crc32(text) % 4 > 0")
    found = repairs(chats)
    lines = {}
    for r in repaired_turns(chats, found).orderBy("conv_id", "place").collect():
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    digest = lambda own: hashlib.sha256("\n".join(own).encode()).hexdigest()
    assert all(r["repaired_sha256"] == digest(lines.get(r["conv_id"], [])) for r in found.collect())

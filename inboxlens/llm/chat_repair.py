"""The cheapest repair of conversations whose turns break the order of roles.

Training needs an optional system turn followed by pairs of a user and an
assistant turn:

    chat  -> (empty) | pairs | system pairs
    pairs -> pair | pairs pair
    pair  -> user assistant

An LR parser for this grammar is run with repairs. At each turn every stack top
branches into all allowed edits, and tops in the same parser state are merged:
the one with the least cost stays, of equal ones the one whose edits come first
in the alphabet. Tops share what lies below them, so the stacks form a graph
whose size is the number of turns, not of possible repairs.

Edits are written as letters: (K)eep a turn, (R)erole it to user or assistant,
(D)elete it, or (I)nsert an empty one. Blank and repeated turns must go. A turn
that doesn't end like a sentence costs extra unless it is deleted.

Turns come in order of ``turn`` (nulls first), then role and text, so repeated
turns stand side by side. A null role or text counts as empty, and rows without
a ``conv_id`` form one conversation. An empty table gives no rows. Only the four
columns of conversations are read, so others can't clash. Turns stream through a
task; of each, it keeps the edit and a digest, never the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.llm.columnar import pieces

REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
SPACES = " \t\n\v\f\r"
NAMES = {"u": "user", "a": "assistant"}
# Parser state after each role; a state is named after the last role, and "a" means that all pairs are complete.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
COMPLETE = ("", "a")
ORDER = ["turn", "role", "text"]
FIELDS = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, roles string, repaired_sha256 string"
)


class Top(NamedTuple):
    """A stack top: the edits up to here as a chain, their cost, and a digest of the repaired turns.

    ``rank`` orders tops as their edits are ordered in the alphabet, without spelling them out.
    """

    cost: int
    rank: str
    edits: tuple | None
    digest: Any
    started: bool

    def after(self, edit: str, cost: int, role: str = "", line: str | None = None) -> "Top":
        """This top after one more edit, which leaves a turn of ``role`` written as ``line``, or none."""
        digest = self.digest
        if line is not None:
            digest = digest.copy()
            digest.update(("\n" * self.started + line).encode())
        started = self.started or line is not None
        return Top(self.cost + cost, self.rank + edit, (self.edits, edit, role or "-"), digest, started)


def _offer(tops: dict[str, tuple], state: str | None, top: Top, *edit) -> None:
    """Let ``top`` with one more edit take ``state`` if it is cheaper, or as cheap and earlier in the alphabet."""
    if state is None:
        return
    key = (top.cost + edit[1], top.rank + edit[0])
    if state not in tops or key < tops[state][0]:
        tops[state] = (key, top, edit)


def _with_inserts(tops: dict[str, Top]) -> dict[str, Top]:
    """Also the tops that inserted turns lead to."""
    changed = True
    while changed:
        changed = False
        for state, top in list(tops.items()):
            for role, following in NEXT[state].items():
                if role in NAMES:
                    key = (top.cost + INSERT, top.rank + "I")
                    if following not in tops or key < tops[following][:2]:
                        tops[following] = top.after("I", INSERT, role, f"{NAMES[role]}:")
                        changed = True
    return tops


def _ranked(tops: dict[str, Top]) -> dict[str, Top]:
    """The same tops with short ranks. One whose edits go on from another's by inserts alone keeps that relation."""
    out, before, short = {}, None, ""
    for place, (state, top) in enumerate(sorted(tops.items(), key=lambda x: x[1].rank)):
        goes_on = before is not None and top.rank.startswith(before)
        short = short + top.rank[len(before) :] if goes_on else chr(ord("a") + place)
        before = top.rank
        out[state] = top._replace(rank=short)
    return out


class Repair:
    """The repair of one conversation, turn by turn."""

    def __init__(self):
        self.tops = _ranked(_with_inserts({"": Top(0, "", None, hashlib.sha256(), False)}))
        self.seen: set[bytes] = set()
        self.turns: list[int] = []  # first, last, and number of different ones
        self.last_role: str | None = None
        self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, role: str, text: str) -> None:
        """The next turn."""
        if turn is not None:
            first, last, count = self.turns or (turn, None, 0)
            self.turns = [first, turn, count + (turn != last)]
        initial = role[:1]
        if self.last_role is not None:
            self.illegal += self.last_role + initial not in ("su", "ua", "au")
        self.last_role = initial

        said = text.rstrip(SPACES)
        same = hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()
        must_go, extra = True, 0
        if not said:
            self.blank += 1
        elif same in self.seen:
            self.duplicate += 1
        else:
            must_go = False
            if said[-1] not in ".!?":
                self.truncated += 1
                extra = UNFINISHED
        self.seen.add(same)

        offers: dict[str, tuple] = {}
        for state, top in self.tops.items():
            _offer(offers, state, top, "D", DELETE)
            if not must_go:
                _offer(offers, NEXT[state].get(initial), top, "K", extra, initial, f"{role}:{text}")
                for other, name in NAMES.items():
                    _offer(offers, NEXT[state].get(other), top, "R", REROLE + extra, other, f"{name}:{text}")
        self.tops = _ranked(_with_inserts({state: top.after(*edit) for state, (_, top, edit) in offers.items()}))

    def result(self) -> tuple:
        """The values of ``FIELDS`` after ``conv_id``."""
        best = min((self.tops[s] for s in COMPLETE if s in self.tops), key=lambda t: t[:2])
        edits, chain = [], best.edits
        while chain:
            chain, edit, role = chain
            edits.append((edit, role))
        audit, roles = ("".join(column)[::-1] for column in zip(*edits)) if edits else ("", "")
        gaps = self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0
        faults = (self.blank, self.duplicate, self.truncated, self.illegal)
        return gaps, *faults, best.cost, audit, roles, best.digest.hexdigest()


def repairs(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``audit`` has the letters of the edits in order, ``roles`` the initial of the
    role that each leaves (``-`` for a deleted turn), and ``repaired_sha256`` the
    digest of the repaired ``role:text`` lines. ``gaps`` counts missing numbers
    between the first and last ``turn``, ``illegal`` neighbours whose roles don't
    follow one another.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, repair = None, None
        for piece in (p for b in batches for p in pieces(b)):
            done = []
            for conv_id, *turn in zip(*[c.to_pylist() for c in piece.columns]):
                if repair is None or conv_id != current:
                    if repair is not None:
                        done.append((current, *repair.result()))
                    current, repair = conv_id, Repair()
                repair.add(*turn)
            yield _batch(done)
        if repair is not None:
            yield _batch([(current, *repair.result())])

    ordered = _turns(conversations).repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
    return ordered.mapInArrow(run, FIELDS)


_TYPES = [pa.int64()] * 7 + [pa.string()] * 3
_NAMES = [f.split()[0] for f in FIELDS.split(", ")]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_TYPES)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], _NAMES)


def _turns(conversations: DataFrame) -> DataFrame:
    text = lambda c: F.coalesce(conversations[c], F.lit("")).alias(c)
    numbers = [conversations[c].cast("bigint").alias(c) for c in ("conv_id", "turn")]
    return conversations.select(*numbers, text("role"), text("text"))


def repaired_turns(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of all conversations after the repairs ``found``: ``conv_id``, ``place`` from 0, ``role``, ``text``."""
    edits = found.select("conv_id", F.posexplode(F.split("audit", "")).alias("edit_no", "edit"), "roles").where("edit <> ''")
    in_order = Window.partitionBy("conv_id").orderBy("edit_no")
    used = F.sum((F.col("edit") != "I").cast("long")).over(in_order)
    edits = edits.select(
        F.col("conv_id").alias("of"),
        "edit_no",
        "edit",
        F.when(F.col("edit") != "I", used).alias("row_no"),
        F.expr("substring(roles, edit_no + 1, 1)").alias("initial"),
    ).where("edit <> 'D'")
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*ORDER))
    rows = _turns(conversations).withColumn("number", number.cast("long"))
    joined = edits.join(rows, F.col("of").eqNullSafe(F.col("conv_id")) & (F.col("row_no") == F.col("number")), "left")
    given = F.when(F.col("initial") == "u", NAMES["u"]).otherwise(NAMES["a"])
    place = F.row_number().over(Window.partitionBy("of").orderBy("edit_no")) - 1
    return joined.select(
        F.col("of").alias("conv_id"),
        place.alias("place"),
        F.when(F.col("edit") == "K", F.col("role")).otherwise(given).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )

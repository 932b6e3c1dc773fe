"""Exact SentencePiece BPE token ids from a table of each prefix's last token.

Byte-pair encoding gives every prefix of a text one encoding, so it is enough
to know the last token of each prefix: an automaton reports the vocabulary
pieces that end at a position, and the one whose left neighbour (the last token
of the shorter prefix) would not have merged into it is the token. Walking the
table backwards from the end yields the ids.

No merge crosses two characters that no vocabulary piece holds side by side, so
texts are cut there and each different part is encoded once.

Null texts count as empty and have only the begin and end ids. Control strings
such as ``<s>`` inside a text are ordinary characters. Repeated rows are each encoded,
and an empty table gives no rows. Other columns travel inside a struct, so none can
clash. Memory is bounded by the longest text, whose ids are a single value of the result.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.columnar import map_batches, with_text_values
from inboxlens.llm.text_parts import PartTokens

SPACE = "▁"
# Remembered verdicts on token pairs, for each Python worker.
MAX_PAIRS = 1_000_000
_NEVER = 1 << 60


class PieceTable:
    """Vocabulary, merge order and pair verdicts of one SentencePiece BPE model."""

    def __init__(self, model_file: str):
        self.library = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        self.piece = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.id = {p: i for i, p in enumerate(self.piece) if not special(i)}
        self.byte = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.begin, self.end = model.bos_id(), model.eos_id()
        # Merges with a higher score come first; single characters are there from the start.
        self.order = {i: -1.0 if len(p) == 1 else -model.get_score(i) for p, i in self.id.items()}
        low = min(self.order.values())
        self.order = {i: low - 1 if len(self.piece[i]) == 1 else o for i, o in self.order.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in sorted(self.id.items(), key=lambda x: len(x[0])):
            if len(piece) == 1 or self._merge(piece, i):
                self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.size = [len(p) for p in self.piece]
        self.pairs: dict[int, bool] = {}
        # Byte pairs at the border of two characters that some piece holds side by side.
        joined = np.zeros((256, 256), bool)
        for piece in self.id:
            for a, b in zip(piece, piece[1:]):
                # A space and the sign written for it are the same to the model.
                ends = [a.encode()[-1], *([32] if a == SPACE else [])]
                starts = [b.encode()[0], *([32] if b == SPACE else [])]
                joined[np.ix_(ends, starts)] = True
        self.parts = PartTokens(joined, lambda parts: [self.encode(p) for p in parts])

    def _merge(self, piece: str, made: int) -> bool:
        """Merge the characters of ``piece`` in order; whether that gives the piece itself, and from which halves."""
        parts = [self.id.get(c) for c in piece]
        if None in parts:
            return False
        while len(parts) > 1:
            joined = [self.id.get(self.piece[a] + self.piece[b]) for a, b in zip(parts, parts[1:])]
            found = [(self.order[m], k) for k, m in enumerate(joined) if m is not None]
            if not found:
                return False
            at = min(found)[1]
            if len(parts) == 2:
                self.halves[made] = (parts[0], parts[1])
            parts[at : at + 2] = [joined[at]]
        return True

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are never merged across their border.

        Goes back in time from the finished tokens: at each step the one made
        later is taken apart, and the two symbols then at the border must not
        have had a merge that came before those that consumed them.
        """
        order, piece = self.order, self.piece
        left_gone = right_gone = _NEVER
        while True:
            joined = self.id.get(piece[left] + piece[right])
            if joined is not None and order[joined] < left_gone and order[joined] <= right_gone:
                return False
            if order[left] > order[right]:
                left_gone, left = order[left], self.halves[left][1]
            elif right in self.halves:
                right_gone, right = order[right], self.halves[right][0]
            else:
                return True

    def encode(self, text: str) -> list[int]:
        """Ids of ``text``."""
        text = text.replace(" ", SPACE)
        last: list[int | None] = [None] * (len(text) + 1)
        pairs, size = self.pairs, self.size
        for end, token in self.automaton.iter(text):
            end += 1
            if last[end] is not None:
                continue
            before = last[end - size[token]]
            if before is not None:  # else the text or an unknown character ends there
                key = before << 32 | token
                apart = pairs.get(key)
                if apart is None:
                    if len(pairs) >= MAX_PAIRS:
                        pairs.clear()
                    apart = pairs[key] = self.stay_apart(before, token)
                if not apart:
                    continue
            last[end] = token
        out, at = [], len(text)
        while at:
            token = last[at]
            if token is None:
                out += [self.byte[b] for b in reversed(text[at - 1].encode())]
                at -= 1
            else:
                out.append(token)
                at -= size[token]
        return out[::-1]

    def encode_batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts with begin and end ids, and the ``len + 1`` offsets of each text's ids."""
        texts = pc.fill_null(texts, "")
        spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(" ", texts, ""))
        ids, ends = self.parts.encode(spaced)
        place = np.arange(len(ids)) + 1 + 2 * np.repeat(np.arange(len(texts)), np.diff(ends))
        bounds = ends + 2 * np.arange(len(texts) + 1)
        out = np.empty(int(bounds[-1]), np.int32)
        out[place], out[bounds[:-1]], out[bounds[1:] - 1] = ids, self.begin, self.end
        return out, bounds


@lru_cache(maxsize=2)
def piece_table(model_file: str) -> PieceTable:
    """The table of a model file, built once for each Python worker."""
    return PieceTable(model_file)


def encode(docs: DataFrame, model_file: str, keep: list[str]) -> DataFrame:
    """Columns ``doc`` (a struct of ``keep``) and ``ids``, the token ids of each whole text with begin and end ids."""

    def run(texts: pa.Array) -> list[pa.Array]:
        ids, bounds = piece_table(model_file).encode_batch(texts)
        return [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))]

    return with_text_values(docs, keep, run, "ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``ids_sha256``, the digest of the ids as little-endian 32-bit integers, and ``decoded`` text."""
    schema = f"doc {encoded.schema['doc'].dataType.simpleString()}, n_tokens bigint, ids_sha256 string, decoded string"

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column(1)
        bounds = lists.offsets.to_numpy()
        ids = lists.values.to_numpy()
        each = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        library = piece_table(model_file).library
        columns = [
            pa.array(np.diff(bounds).astype(np.int64)),
            pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in each], pa.string()),
            pa.array([library.decode(x.tolist()) for x in each], pa.string()),
        ]
        return pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc", "n_tokens", "ids_sha256", "decoded"])

    return map_batches(encoded, run, schema)


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every text, decode the ids again, and return the digests of both for each ``doc_id``."""
    back = decode(encode(docs, model_file, ["doc_id"]), model_file)
    return back.select("doc.doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))

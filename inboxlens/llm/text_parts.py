"""Tokenize a batch of texts by its different parts.

Where two neighbouring characters can never share a token, a text may be cut
without changing its tokens. A batch holds most of its parts many times, so
each different one is tokenized once, and the most common ones once for each
Python worker.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from inboxlens.llm.columnar import ranges, string_array, text_buffers

# Parts whose ids a worker remembers.
MAX_KNOWN = 200_000


class PartTokens:
    """Token ids of whole texts from a tokenizer of parts.

    ``joined[a, b]`` says whether a character that ends in byte ``a`` and one
    that starts with byte ``b`` may share a token. ``tokenize`` gives the ids of
    each of a list of parts.
    """

    def __init__(self, joined: np.ndarray, tokenize: Callable[[list[str]], list[Sequence[int]]]):
        self.joined = joined
        self.tokenize = tokenize
        self.known: dict[str, Sequence[int]] = {}

    def _ids(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        new = [p for p in parts if p not in self.known]
        fresh = dict(zip(new, self.tokenize(new)))
        if len(self.known) < MAX_KNOWN:
            self.known |= fresh
        ids, counts = array("i"), array("q")
        for part in parts:
            own = fresh.get(part)
            if own is None:
                own = self.known[part]
            ids.extend(own)
            counts.append(len(own))
        return np.frombuffer(ids, np.int32), np.frombuffer(counts, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the ``len + 1`` offsets of each text's ids. A null counts as an empty text."""
        data, offsets = text_buffers(pc.fill_null(texts, ""))
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        cut = (data & 0xC0) != 0x80
        cut[1:] &= ~self.joined[data[:-1], data[1:]]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        coded = string_array(data, np.append(starts, len(data))).dictionary_encode()
        flat, lengths = self._ids(coded.dictionary.to_pylist())
        which = coded.indices.to_numpy()
        own = lengths[which]
        ids = flat[ranges((np.cumsum(lengths) - lengths)[which], own)]
        return ids, np.concatenate([[0], np.cumsum(own)])[np.searchsorted(starts, offsets)]

"""Simple-8b coding of token ids: as many ids in each 64-bit word as its width allows.

The top four bits of a word select how many ids of which width the other sixty
hold. An id of more than sixty bits is escaped: a word with selector 0 comes
first and the id fills the next word. Ids are packed in blocks of ``BLOCK``;
the first word of every block is known, so all blocks are packed and unpacked
side by side.
"""

from __future__ import annotations

import numpy as np

BLOCK = 4096
# Ids in a word and bits for each, by selector. Selector 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def _selectors(ids: np.ndarray) -> np.ndarray:
    """The selector of a word that starts at each id: the one that packs most of the ids from there on."""
    level = np.ones(len(ids), np.uint8)  # the narrowest selector that holds the id; one more than the last: escape
    for width in WIDTHS[1:]:
        level += ids >= np.uint64(1 << int(width))
    widest = {1: level}  # by n: the largest level among n ids

    def of(n: int) -> np.ndarray:
        if n not in widest:
            first, rest = of(n - n // 2), of(n // 2)
            both = first.copy()
            shift = n - n // 2
            np.maximum(both[:-shift], rest[shift:], out=both[:-shift])
            widest[n] = both
        return widest[n]

    chosen = np.zeros(len(ids), np.int8)
    for selector in range(len(COUNTS) - 1, 0, -1):
        chosen[of(int(COUNTS[selector])) <= selector] = selector
    return chosen


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that hold ``ids`` and the number of words of each block."""
    ids = ids.astype(np.uint64)
    if not len(ids):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    chosen = _selectors(ids)
    at = np.arange(0, len(ids), BLOCK)
    ends = np.minimum(at + BLOCK, len(ids))
    block = np.arange(len(at))
    starts, owners = [], []
    while len(at):
        starts.append(at)
        owners.append(block)
        at = at + COUNTS[chosen[at]]
        more = at < ends
        at, ends, block = at[more], ends[more], block[more]
    starts, owners = np.concatenate(starts), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    starts, owners = starts[order], owners[order]
    kinds = chosen[starts]
    sizes = np.where(kinds == 0, 2, 1)
    place = np.cumsum(sizes) - sizes
    words = np.zeros(int(sizes.sum()), np.uint64)
    ends = np.minimum((owners + 1) * BLOCK, len(ids))
    for selector in np.unique(kinds):
        own = np.flatnonzero(kinds == selector)
        if selector == 0:
            words[place[own] + 1] = ids[starts[own]]
            continue
        word = np.full(len(own), np.uint64(int(selector) << 60))
        for k in range(COUNTS[selector]):
            index = starts[own] + k
            inside = index < ends[own]  # a block's last word may have room left
            word |= np.where(inside, ids[np.minimum(index, len(ids) - 1)], np.uint64(0)) << np.uint64(k * WIDTHS[selector])
        words[place[own]] = word
    return words, np.bincount(owners, weights=sizes).astype(np.int64)


def unpack(words: np.ndarray, block_words: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids that ``pack`` put into ``words``."""
    out = np.zeros(count, np.uint64)
    if not count:
        return out
    kinds = (words >> np.uint64(60)).astype(np.int64)
    block = np.repeat(np.arange(len(block_words)), block_words)
    escaped = _escaped(kinds, words, block_words)
    kinds[escaped] = 0
    heads = np.ones(len(words), bool)
    heads[escaped] = False
    own = np.where(heads, COUNTS[kinds], 0)
    before = np.cumsum(own) - own
    first = np.concatenate([[0], np.cumsum(block_words)[:-1]])
    starts = before - before[first][block] + block * BLOCK
    ends = np.minimum((block + 1) * BLOCK, count)
    out[starts[escaped - 1]] = words[escaped]
    for selector in range(1, len(COUNTS)):
        at = np.flatnonzero(heads & (kinds == selector))
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(COUNTS[selector] if len(at) else 0):
            index = starts[at] + k
            inside = index < ends[at]
            out[index[inside]] = (words[at[inside]] >> np.uint64(k * WIDTHS[selector])) & mask
    return out


def _escaped(kinds: np.ndarray, words: np.ndarray, block_words: np.ndarray) -> np.ndarray:
    """Places of the words that are whole ids. An escaped id may look like a word, so they are found in order."""
    found, after = [], -1
    for at in np.flatnonzero(words == 0).tolist():
        if at > after:
            found.append(at + 1)
            after = at + 1
    return np.array(found, np.int64)

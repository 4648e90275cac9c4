"""Re-Pair grammar compression of token ids: frequent neighbours become new symbols."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_MANY, _SHIFT = 100_000, 44


@dataclass
class Grammar:
    """A compressed run of documents.

    Symbol ``base + r`` stands for the pair ``rules[r]``.  ``levels`` has the
    number of rules after each pass; rules only use symbols of earlier passes.
    ``ends`` has the end of each document in ``symbols``, so any of them can be
    expanded by itself; ``lengths`` says how many ids each rule stands for.
    """

    base: int
    symbols: np.ndarray
    ends: np.ndarray
    rules: np.ndarray
    levels: np.ndarray
    lengths: np.ndarray

    def _spelled(self, symbols: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Ids of some symbols in a row; those of rule ``r`` begin at ``starts[r]`` of ``ids``."""
        pairs = symbols >= self.base
        rule = np.where(pairs, symbols, self.base) - self.base
        size = np.where(pairs, self.lengths[rule], 1) if len(self.rules) else np.ones(len(symbols), np.int64)
        out = np.repeat(symbols, size)
        inner = np.flatnonzero(np.repeat(pairs, size))
        shift = starts[rule[pairs]] - (np.cumsum(size) - size)[pairs]
        out[inner] = ids[inner + np.repeat(shift, size[pairs])]
        return out

    @cached_property
    def _rule_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each rule's ids begin, and the ids of all rules in a row."""
        ends = np.cumsum(self.lengths)
        ids, done = np.empty(ends[-1] if len(ends) else 0, np.uint32), 0
        for level in self.levels:
            ids[ends[done] - self.lengths[done]:ends[level - 1]] = self._spelled(self.rules[done:level].ravel(), ends - self.lengths, ids)
            done = level
        return ends - self.lengths, ids

    def expand(self, first: int = 0, last: int | None = None) -> np.ndarray:
        """Ids of the documents first..last-1 (all by default)."""
        last = len(self.ends) if last is None else last
        if last <= first:
            return np.empty(0, np.uint32)
        return self._spelled(self.symbols[self.ends[first - 1] if first else 0:self.ends[last - 1]], *self._rule_ids)

    def token_counts(self) -> np.ndarray:
        """Number of ids of each document, from the expansion lengths alone."""
        each = np.ones(len(self.symbols), np.int64)
        pairs = self.symbols >= self.base
        each[pairs] = self.lengths[self.symbols[pairs] - self.base]
        total = np.concatenate(([0], np.cumsum(each)))
        return np.diff(total[np.concatenate(([0], self.ends))])


def compress(ids: np.ndarray, ends: np.ndarray, base: int, min_uses: int = 4) -> Grammar:
    """Build the grammar of ``ids``, whose documents end at ``ends``; all ids lie below ``base``.

    Each pass counts the pairs of neighbours and replaces the frequent ones,
    the most frequent first where they overlap, until no pair is used
    ``min_uses`` times.  A pair that is rare once stays rare, so after the first
    pass only places with a frequent pair or a new symbol are looked at.  No
    pair crosses the end of a document.
    """
    seq = ids.astype(np.uint32)
    final = np.zeros(len(seq), bool)
    final[ends[ends > 0] - 1] = True
    rules, levels, total = [], [], 0
    at = np.flatnonzero(~final)
    ranks, look = np.zeros(len(seq) + 2, np.int64), np.zeros(len(seq), bool)
    while True:
        pair = (seq[at].astype(np.uint64) << np.uint64(32)) | seq[at + 1]
        if len(at) > _MANY:  # a rough count leaves most rare pairs out of the exact one
            slot = ((pair * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(_SHIFT)).astype(np.int64)
            often = np.bincount(slot)[slot] >= min_uses
            at, pair = at[often], pair[often]
        value, which, uses = np.unique(pair, return_inverse=True, return_counts=True)
        frequent = np.flatnonzero(uses >= min_uses)
        order = np.lexsort((value[frequent] * np.uint64(0x9E3779B97F4A7C15), uses[frequent]))
        rank = np.zeros(len(value), np.int64)
        rank[frequent[order]] = np.arange(1, len(order) + 1)
        while True:
            ranks[at + 1] = rank[which]
            best = (rank[which] > ranks[at]) & (rank[which] >= ranks[at + 2])
            placed = np.bincount(which[best], minlength=len(value))
            if (placed >= min_uses).any() or not placed.any():
                break
            rank[np.argmax(np.where(placed, rank, 0))] = 0  # overlaps leave it too few places, so it makes room for others
        ranks[at + 1] = 0
        best &= placed[which] >= min_uses
        hit = at[best]
        if not len(hit):
            break
        used = np.flatnonzero(placed >= min_uses)
        number = np.zeros(len(value), np.uint32)
        number[used] = np.arange(base + total, base + total + len(used), dtype=np.uint32)
        rules.append(np.stack([value[used] >> np.uint64(32), value[used] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32))
        total += len(used)
        levels.append(total)
        seq[hit] = number[which[best]]
        final[hit] = final[hit + 1]
        gone = hit + 1
        seq, final = np.delete(seq, gone), np.delete(final, gone)
        look[at[uses[which] >= min_uses]] = look[hit] = look[hit[hit > 0] - 1] = True
        look[gone] = False
        at = np.flatnonzero(look[:len(seq) + len(gone)])
        look[at] = False
        at -= np.searchsorted(gone, at)
        at = at[~final[at]]
    every = np.concatenate(rules) if rules else np.empty((0, 2), np.uint32)
    lengths = np.ones(base + total, np.int64)
    done = 0
    for level in levels:
        lengths[base + done:base + level] = lengths[every[done:level]].sum(axis=1)
        done = level
    # documents without ids end where the one before them ends
    filled = np.concatenate(([0], np.flatnonzero(final) + 1))
    nonempty = np.cumsum(np.diff(np.concatenate(([0], ends))) > 0)
    return Grammar(base, seq, filled[nonempty], every, np.array(levels, np.int64), lengths[base:])

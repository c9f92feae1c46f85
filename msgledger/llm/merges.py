"""Byte-pair merging of many short symbol sequences at once.

A merge-type vocabulary turns a word into tokens by an agenda: of all adjacent
symbol pairs that form a known piece, the best-ranked one is merged first, the
leftmost of equals, until no pair is left.  :class:`PairMerges` runs that agenda for
whole arrays of words together; words over ``LONG`` symbols use a heap, so a single
endless word costs n log n rather than n squared.
"""

from __future__ import annotations

import heapq

import numpy as np

LONG = 48                      # symbols above which a word gets a heap of its own
NO_RANK = np.int32(2**31 - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class PairMerges:
    """Ranked merges: ``left[i], right[i]`` become ``merged[i]``; a smaller ``rank[i]`` goes first."""

    def __init__(self, left, right, merged, rank):
        keys = (np.asarray(left, np.uint64) << np.uint64(32)) | np.asarray(right, np.uint64)
        self.bits = max(8, int(np.ceil(np.log2(max(1, len(keys)) * 4))))
        size = 1 << self.bits
        self.keys = np.full(size, np.uint64(2**64 - 1))
        self.rank = np.full(size, NO_RANK, np.int32)
        self.merged = np.zeros(size, np.int32)
        rank, merged = np.asarray(rank, np.int32), np.asarray(merged, np.int32)
        slot, todo = self._slot(keys), np.arange(len(keys))
        while len(todo):                                  # open addressing, all keys a step at a time
            free = self.keys[slot[todo]] == np.uint64(2**64 - 1)
            taken = todo[free]
            _, first = np.unique(slot[taken], return_index=True)
            put = taken[first]
            self.keys[slot[put]], self.rank[slot[put]], self.merged[slot[put]] = keys[put], rank[put], merged[put]
            placed = np.zeros(len(keys), bool)
            placed[put] = True
            todo = todo[~placed[todo]]
            slot[todo] = (slot[todo] + 1) & (size - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _MIX) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Table slot of each pair; a pair without a merge gets a slot whose rank is ``NO_RANK``."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        slot = self._slot(keys)
        held = self.keys[slot]
        more = np.flatnonzero((held != keys) & (held != np.uint64(2**64 - 1)))
        while len(more):
            slot[more] = (slot[more] + 1) & ((1 << self.bits) - 1)
            held = self.keys[slot[more]]
            more = more[(held != keys[more]) & (held != np.uint64(2**64 - 1))]
        return slot

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every word of the flat ``symbols``; returns the flat result and its lengths."""
        starts = np.cumsum(lengths) - lengths
        counts = lengths.astype(np.int64).copy()
        out = symbols.astype(np.int32).copy()             # each word's result stays at its old start
        order = np.argsort(np.minimum(lengths, LONG + 1), kind="stable")
        edges = np.searchsorted(lengths[order], np.arange(LONG + 2))
        for n in range(2, LONG + 1):
            for at in range(edges[n], edges[n + 1], 16384):
                words = order[at:min(at + 16384, edges[n + 1])]
                counts[words] = self._columns(out, starts[words], n)
        for word in order[edges[LONG + 1]:]:
            s = starts[word]
            ids = self.agenda(out[s:s + lengths[word]].tolist())
            out[s:s + len(ids)] = ids
            counts[word] = len(ids)
        keep = np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)
        return out[keep], counts

    def _columns(self, out: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
        """Words of one length, a column each; every step merges one pair in each word left."""
        sym = out[starts + np.arange(n)[:, None]]
        slots = self.find(sym[:-1].ravel(), sym[1:].ravel()).reshape(n - 1, -1)
        rank, into = self.rank[slots], self.merged[slots]
        counts, live = np.full(len(starts), n), np.arange(len(starts))
        while True:
            best = rank.min(axis=0)
            done = best == NO_RANK
            if done.any():
                ended = np.flatnonzero(done)
                out[starts[live[ended]] + np.arange(len(sym))[:, None]] = sym[:, ended]
                counts[live[ended]] = len(sym)
                left = np.flatnonzero(~done)
                if not len(left):
                    return counts
                live, sym, rank, into, best = live[left], sym[:, left], rank[:, left], into[:, left], best[left]
            at = (rank == best).argmax(axis=0)
            cols = np.arange(len(live))
            sym[at, cols] = into[at, cols]
            for i in range(1, len(sym) - 1):              # close the gap right of the merged pair
                sym[i] = np.where(at < i, sym[i + 1], sym[i])
            for i in range(len(rank) - 1):
                moved = at <= i
                rank[i] = np.where(moved, rank[i + 1], rank[i])
                into[i] = np.where(moved, into[i + 1], into[i])
            sym, rank, into = sym[:-1], rank[:-1], into[:-1]
            if not len(rank):
                out[starts[live]] = sym[0]
                counts[live] = 1
                return counts
            for cols_of, pos in ((np.flatnonzero(at > 0), at - 1), (np.flatnonzero(at < len(rank)), at)):
                p = pos[cols_of]
                slot = self.find(sym[p, cols_of], sym[p + 1, cols_of])
                rank[p, cols_of], into[p, cols_of] = self.rank[slot], self.merged[slot]

    def agenda(self, word: list[int]) -> list[int]:
        """One word of any length, merged in order of rank from a heap of adjacent pairs."""
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        slots = self.find(np.array(word[:-1]), np.array(word[1:]))
        heap = [(int(r), i, word[i], word[i + 1], int(m))
                for i, (r, m) in enumerate(zip(self.rank[slots], self.merged[slots])) if r != NO_RANK]
        heapq.heapify(heap)

        def offer(i: int, j: int) -> None:
            slot = self.find(np.array([word[i]]), np.array([word[j]]))[0]
            if self.rank[slot] != NO_RANK:
                heapq.heappush(heap, (int(self.rank[slot]), i, word[i], word[j], int(self.merged[slot])))

        while heap:
            _, i, a, b, merged = heapq.heappop(heap)
            j = after[i]
            if word[i] != a or j >= len(word) or word[j] != b:
                continue                                   # one of the two has been merged meanwhile
            word[i], word[j], after[i] = merged, -1, after[j]
            if after[i] < len(word):
                before[after[i]] = i
                offer(i, after[i])
            if before[i] >= 0:
                offer(before[i], i)
        return [x for x in word if x >= 0]

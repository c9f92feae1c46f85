"""Vector helpers for text held as flat arrays: spans of an array and their contents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

BATCH = (1 << 20) - (1 << 15)          # bytes of text worked on at a time
_BASE = 0x9E3779B97F4A7C15            # odd, so it has an inverse modulo 2**64
_UP, _DOWN = np.ones(1, np.uint64), np.ones(1, np.uint64)
WHITE = np.zeros(256, bool)           # ASCII white space, by byte
WHITE[[9, 10, 11, 12, 13, 32]] = True


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers and inverse powers up to n, kept between calls."""
    global _UP, _DOWN
    while len(_UP) < n:
        size = np.uint64(len(_UP))
        step_up = np.uint64(pow(_BASE, int(size), 2**64))
        step_down = np.uint64(pow(pow(_BASE, -1, 2**64), int(size), 2**64))
        _UP = np.concatenate([_UP, _UP * step_up])
        _DOWN = np.concatenate([_DOWN, _DOWN * step_down])
    return _UP, _DOWN


def span_keys(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key of each span ``values[start:end]``; equal spans have equal keys."""
    up, down = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:len(values)], out=total[1:])
    keys = (total[ends] - total[starts]) * down[starts]
    keys ^= keys >> np.uint64(32)
    return keys * np.uint64(0xD6E8FEB86659FD93)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(code of each key, position of the first key with each code)."""
    codes, uniques = pd.factorize(keys)
    first = np.empty(len(uniques), np.int64)
    first[codes[::-1]] = np.arange(len(keys) - 1, -1, -1)
    return codes, first


def take_spans(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The chosen spans' values, one after the other."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return values[np.arange(int(lengths.sum())) + np.repeat(shift, lengths)]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each row's start (one more at the end); null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def marked_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of marked bytes; none reaches over a row's end."""
    outside = np.append(~inside, True)
    begins = inside.copy()
    begins[1:] &= outside[:-2]
    edge = offsets[:-1][offsets[:-1] < len(inside)]
    begins[edge] |= inside[edge]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, starts
    stop = np.flatnonzero(outside)
    ends = stop[np.searchsorted(stop, starts)]
    return starts, np.minimum(ends, offsets[np.searchsorted(offsets, starts, "right")])


def text_array(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The chosen spans of UTF-8 bytes as a text column."""
    ends = np.append(0, np.cumsum(lengths)).astype(np.int64)
    return pa.LargeStringArray.from_buffers(
        len(lengths), pa.py_buffer(ends), pa.py_buffer(take_spans(data, starts, lengths)))


def by_size(batches: Iterable[pa.RecordBatch], column: str = "text",
            most: int = BATCH) -> Iterator[pa.RecordBatch]:
    """Regroup rows so that a batch holds about ``most`` bytes of text; a longer text stands alone."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pa.compute.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = int(ends[at - 1]) if at else 0
            to = max(int(np.searchsorted(ends, before + most - size, "right")), at + (not held))
            if to > at:
                held.append(batch.slice(at, to - at))
                size += int(ends[to - 1]) - before
                at = to
            if at < batch.num_rows:
                yield _joined(held)
                held, size = [], 0
    if held:
        yield _joined(held)


def short_parts(column: pa.Array, most: int = BATCH) -> list[pa.Array]:
    """A column's only text in parts of about ``most`` bytes, each a column of one text.

    It is cut before single spaces between two other characters, where word vocabularies and
    byte-level ones let no token reach over; without one a part gets as long as it has to.
    """
    data = text_bytes(column)[0]
    parts, at = [], 0
    while at < len(data):
        end = at + most
        while end < len(data) - 1:
            near = data[end - 1:end + 4097]
            white = WHITE[near]
            found = np.flatnonzero((near[1:-1] == 32) & ~white[:-2] & ~white[2:])
            if len(found):
                end += int(found[0])
                break
            end += 4096
        else:
            end = len(data)
        parts.append(pa.array([data[at:end].tobytes().decode()], pa.string()))
        at = end
    return parts


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


class Remembered:
    """Results (runs of integers) kept by 64-bit key, forgotten together when they reach ``most``."""

    def __init__(self, most: int = 6_000_000):
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = self.counts = np.zeros(0, np.int64)
        self.values = np.zeros(0, np.int32)

    def get(self, keys: np.ndarray, make) -> tuple[np.ndarray, np.ndarray]:
        """(values one after the other, count per key); ``make(positions)`` gives the missing ones alike."""
        if len(self.values) + len(self.keys) > self.most:
            self._forget()
        new = np.flatnonzero(~self._held(keys)[1])
        if len(new):
            values, counts = make(new)
            starts = len(self.values) + np.cumsum(counts) - counts
            order = np.argsort(all_keys := np.concatenate([self.keys, keys[new]]))
            self.keys = all_keys[order]
            self.starts = np.concatenate([self.starts, starts])[order]
            self.counts = np.concatenate([self.counts, counts])[order]
            self.values = np.concatenate([self.values, values.astype(np.int32)])
        at, _ = self._held(keys)
        return take_spans(self.values, self.starts[at], self.counts[at]), self.counts[at]

    def _held(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys

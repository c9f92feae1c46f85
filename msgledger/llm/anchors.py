"""Sampling of suffixes so that equal passages are sampled at equal places."""

from __future__ import annotations

import numpy as np

GRAM = 20                      # bytes that decide where a suffix is sampled
_CHUNK = 1 << 17


def _mixed(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes from every position on."""
    one = data.astype(np.uint64)
    two = one[:-1] | one[1:] << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    eight = four[:-4] | four[4:] << np.uint64(32)
    n = len(data) - GRAM + 1
    h = eight[:n] * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    h += eight[8:n + 8]
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h += four[16:n + 16]
    h *= np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(29))


def sampled_suffixes(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, hash of the GRAM bytes there), in order, for texts laid end to end.

    Of every ``window`` bytes inside a text, the place with the smallest hash is sampled,
    the first of equals.  Where two texts share ``window`` bytes, both are sampled at the
    same place of them.
    """
    reach = window - GRAM + 1                                # places that a window chooses from
    low = np.uint64((1 << 18) - 1)
    found, hashes = [], []
    for at in range(0, max(len(data) - window + 1, 0), _CHUNK):
        part = data[at:at + _CHUNK + window - 1]
        h = _mixed(part)
        least = (h & ~low) | np.arange(len(h), dtype=np.uint64)
        span = 1
        while span < reach:
            step = min(span, reach - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        starts = np.arange(at, at + len(least))
        inside = np.searchsorted(offsets, starts[[0, -1]], "right")
        keep = np.ones(len(least), bool)                     # windows that run over a text's end choose nothing
        for end in offsets[inside[0]:inside[1] + 1].tolist():
            keep[max(0, end - window + 1 - at):max(0, end - at)] = False
        place = np.unique((least[keep] & low).astype(np.int64))
        found.append(place + at)
        hashes.append(h[place])
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    place, first = np.unique(np.concatenate(found), return_index=True)
    return place, np.concatenate(hashes)[first]

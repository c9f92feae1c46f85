"""Token ids of lower-casing word vocabularies (BPE with word ends), by distinct word.

White space is dropped by such a tokenizer, so every word between white space is encoded
on its own and the ids of a text are those of its words in order.  Plain words (ASCII and
the Latin-1 letters, without apostrophes or ``<``) are merged here, many at once; all
others go to the tokenizers library, which also checks one whole text of each batch.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")   # Spark runs one task per core

from tokenizers import Tokenizer

from msgledger.llm.merges import PairMerges
from msgledger.llm.spans import (BATCH, WHITE, Remembered, distinct, marked_spans, short_parts, span_keys, take_spans,
                                 text_bytes)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LETTER, DIGIT, SYMBOL, OTHER = 1, 2, 3, 0
KIND = np.full(256, OTHER, np.uint8)       # of a byte in a plain word; white space never occurs in one
KIND[33:127] = SYMBOL
KIND[48:58] = DIGIT
KIND[97:123] = KIND[65:91] = LETTER
KIND[[39, 60]] = OTHER                     # apostrophes start contractions, < special tokens


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words between ASCII white space; none reaches over a row's end."""
    return marked_spans(~WHITE[data], offsets)


class WordEncoder:
    """Ids as the tokenizers library gives them, without added special tokens."""

    def __init__(self, tokenizer_file: str):
        self.library = Tokenizer.from_file(tokenizer_file)
        model = json.loads(self.library.to_str())["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != "</w>":
            raise ValueError(f"{tokenizer_file}: not a BPE vocabulary with word ends")
        vocab = model["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = PairMerges([vocab[a] for a, _ in pairs], [vocab[b] for _, b in pairs],
                                 [vocab[a + b] for a, b in pairs], np.arange(len(pairs)))
        shown = byte_characters()
        self.inner = np.array([vocab[c] for c in shown], np.int32)
        self.last = np.array([vocab[c + "</w>"] for c in shown], np.int32)
        self.known = Remembered()

    def ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column one after the other, and the number of each row."""
        if len(column) == 1 and column.nbytes > 2 * BATCH:       # a long text, whose parts are encoded on their own
            parts = [self.ids(part)[0] for part in short_parts(column)]
            return np.concatenate(parts), np.array([sum(map(len, parts))])
        written, offsets = text_bytes(column)
        data = LOWER[written]
        starts, ends = word_spans(data, offsets)
        # Special tokens begin with < and are told by their case.
        for word in np.unique(np.searchsorted(starts, np.flatnonzero(written == 60), "right") - 1).tolist():
            data[starts[word]:ends[word]] = written[starts[word]:ends[word]]
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(column), np.int64)
        keys = span_keys(data, starts, ends)
        word, first = distinct(keys)
        found, counts = self.known.get(
            keys[first], lambda new: self._encode(data, starts[first[new]], (ends - starts)[first[new]]))
        per_word = counts[word]
        ids = take_spans(found, (np.cumsum(counts) - counts)[word], per_word)
        before = np.append(0, np.cumsum(per_word))
        counts = np.diff(before[np.searchsorted(starts, offsets)])
        self._compare(column, ids, counts)
        return ids, counts

    def _compare(self, column: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        some = np.flatnonzero(counts >= 20)
        if len(some):
            i = some[counts[some].argmin()]
            at = int(counts[:i].sum())
            if self.library.encode(column[int(i)].as_py(), add_special_tokens=False).ids != ids[at:at + counts[i]].tolist():
                raise ValueError("merging gives other ids than the tokenizers library")

    def _encode(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of single lower-case words."""
        flat = take_spans(data, starts, lengths)
        word = np.repeat(np.arange(len(starts)), lengths)
        kind = KIND[flat]
        lead = np.flatnonzero(flat[:-1] == 0xC3)            # the letters from U+00C0 to U+00FF
        mark = flat[lead + 1]
        lead, mark = lead[(mark != 0x97) & (mark != 0xB7)], mark[(mark != 0x97) & (mark != 0xB7)]
        kind[lead] = kind[lead + 1] = LETTER
        flat[lead + 1] = np.where(mark < 0x9F, mark | 0x20, mark)
        plain = np.bincount(word, kind == OTHER, len(starts)) == 0
        use = plain[word]
        flat, kind, word = flat[use], kind[use], word[use]
        begins = np.ones(len(flat), bool)
        begins[1:] = (word[1:] != word[:-1]) | (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)
        units = np.flatnonzero(begins)
        symbols = self.inner[flat]
        final = np.append(units, len(flat))[1:] - 1
        symbols[final] = self.last[flat[final]]
        ids, per_unit = self.merges.apply(symbols, np.diff(units, append=len(flat)))
        counts = np.bincount(word[units], per_unit, len(starts)).astype(np.int64)
        odd = np.flatnonzero(~plain)
        if not len(odd):
            return ids, counts
        texts = [data[a:a + n].tobytes().decode() for a, n in zip(starts[odd].tolist(), lengths[odd].tolist())]
        rest = [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        counts[odd] = [len(x) for x in rest]
        out = np.empty(int(counts.sum()), np.int32)
        from_library = np.repeat(~plain, counts)
        out[~from_library], out[from_library] = ids, [i for x in rest for i in x]
        return out, counts


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)

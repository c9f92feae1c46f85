"""Encoding and decoding with SentencePiece vocabularies of the merge type."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from msgledger.llm.merges import PairMerges
from msgledger.llm.spans import Remembered, by_size, distinct, span_keys, take_spans

SPACE = 0x2581                 # the mark that stands for a space inside pieces
CODE_POINTS = 0x110000


class PieceEncoder:
    """Encodes texts by merging adjacent symbols in order of piece score.

    No piece of such a vocabulary has a space mark after another character, so a text
    falls into independent parts at its spaces; each different part is merged once and
    remembered.  :meth:`encode` compares its ids with the library's: every text's decoded
    form, and one whole encoding per batch.
    """

    def __init__(self, model_file: str):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = lib.get_piece_size()
        special = [i for i in range(size) if lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i)]
        ids = {lib.id_to_piece(i): i for i in sorted(set(range(size)) - set(special))}
        if any(lib.is_unused(i) for i in range(size)) or any(chr(SPACE) in p.lstrip(chr(SPACE)) for p in ids):
            raise ValueError(f"{model_file}: pieces reach over spaces or are unused")
        self.size = size
        self.known = Remembered()
        self.byte_ids = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        # A character that is no piece itself keeps an id past the vocabulary until the end.
        self.symbol = np.arange(size, size + CODE_POINTS, dtype=np.int32)
        self.alone = np.ones(CODE_POINTS, bool)
        left, right, merged = [], [], []
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
                continue
            self.alone[[ord(c) for c in piece]] = False
            for cut in range(1, len(piece)):
                parts = [ids.get(p, size + ord(p) if len(p) == 1 else None) for p in (piece[:cut], piece[cut:])]
                if None not in parts:
                    left.append(parts[0]), right.append(parts[1]), merged.append(i)
        scores = np.array([lib.get_score(i) for i in range(size)])
        rank = np.unique(-scores, return_inverse=True)[1]
        self.merges = PairMerges(left, right, merged, rank[merged] if merged else [])

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other and the number of each text."""
        plain = self.library.normalize(texts) if texts else []
        sizes = np.fromiter(map(len, plain), np.int64, len(plain))
        codes = np.frombuffer("".join(plain).encode("utf-32-le"), np.uint32)
        if not len(codes):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        mark, alone = codes == SPACE, self.alone[codes]
        begins = alone.copy()
        begins[0] = True
        begins[1:] |= (mark[1:] & ~mark[:-1]) | alone[:-1]
        ends_of_text = np.cumsum(sizes)
        begins[(ends_of_text - sizes)[sizes > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(codes))
        keys = span_keys(codes, starts, ends)
        part, first = distinct(keys)

        def merge(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            lengths = (ends - starts)[first[new]]
            return self._with_bytes(*self.merges.apply(
                self.symbol[take_spans(codes, starts[first[new]], lengths)], lengths))

        found, counts = self.known.get(keys[first], merge)
        per_part = counts[part]
        ids = take_spans(found, (np.cumsum(counts) - counts)[part], per_part)
        before = np.append(0, np.cumsum(per_part))
        upto = before[np.searchsorted(starts, ends_of_text)]
        return ids, np.diff(upto, prepend=0)

    def _with_bytes(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters outside the vocabulary become the pieces of their UTF-8 bytes."""
        odd = np.flatnonzero(ids >= self.size)
        if not len(odd):
            return ids, counts
        raw = [chr(c).encode() for c in (ids[odd] - self.size).tolist()]
        each = np.ones(len(ids), np.int64)
        each[odd] = [len(b) for b in raw]
        out = np.repeat(ids, each)
        out[np.repeat(ids >= self.size, each)] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        word = np.repeat(np.arange(len(counts)), counts)
        return out, np.bincount(word, each, len(counts)).astype(np.int64)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[str]]:
        """Ids of every text and what the library decodes from them."""
        flat, counts = self.ids(texts)
        flat, ends = flat.tolist(), np.cumsum(counts).tolist()
        ids = [flat[a:b] for a, b in zip([0, *ends], ends)]
        decoded = self.library.decode(ids) if ids else []
        if texts:
            shortest = min(range(len(texts)), key=lambda i: (len(texts[i]) < 200, len(texts[i])))
            if self.library.encode(texts[shortest]) != ids[shortest]:
                raise ValueError("merging gives other ids than the sentencepiece library")
        for i in [i for i, (a, b) in enumerate(zip(texts, decoded)) if a != b]:
            ids[i] = self.library.encode(texts[i])         # not reversible: the library has the say
            decoded[i] = self.library.decode(ids[i])
        return ids, decoded


@lru_cache(maxsize=2)
def encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encode_pieces(docs: DataFrame, model_file: str, keep_ids: bool = True, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Token ids of every whole text, with an end id, and the text decoded from them.

    Returns the id column, ``n_tokens``, ``ids_sha256`` (decimal ids joined by one space),
    ``decoded_sha256`` and, with ``keep_ids``, ``ids`` and ``decoded``.  A null or empty
    text has the end id alone.  Repeated rows are encoded each; other columns are ignored.
    """
    schema = f"`{id_column}` long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if keep_ids:
        schema += ", ids array<int>, decoded string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(model_file)
        end = codec.library.eos_id()
        shown = [f" {i}" for i in range(codec.size)]
        for batch in by_size(batches):
            ids, decoded = codec.encode(batch["text"].fill_null("").to_pylist())
            for one in ids:
                one.append(end)
            out = [batch["id"], pa.array([len(x) for x in ids], pa.int64()),
                   pa.array([hashlib.sha256("".join(map(shown.__getitem__, x))[1:].encode()).hexdigest()
                             for x in ids]),
                   pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded])]
            if keep_ids:
                out += [pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(out, names=names)

    names = [id_column, "n_tokens", "ids_sha256", "decoded_sha256", *(["ids", "decoded"] if keep_ids else [])]
    return docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text")).mapInArrow(
        run, schema)


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Piece counts and digests of every document, by the 32,000-piece vocabulary."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(spark.read.parquet(f"{root}/documents.parquet"), model_file, keep_ids=False)

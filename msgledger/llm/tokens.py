"""Token counts of whole texts, by a public tokenizer's own library."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")   # Spark runs one task per core

from tokenizers import Tokenizer

from msgledger.llm.spans import BATCH, WHITE, Remembered, by_size, distinct, short_parts, span_keys, text_bytes
from msgledger.llm.words import word_spans

CONTEXT = 2048             # tokens above which a document is reported as over the limit


def spaced_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parts that begin at a single space between two other characters, or at a row's start.

    Byte-level vocabularies attach such a space to the word after it, so no token
    reaches over it.
    """
    white = np.append(WHITE[data], True)
    begins = np.zeros(len(data), bool)
    begins[1:] = (data[1:] == 32) & ~white[:-2] & ~white[2:]
    starts = np.union1d(np.flatnonzero(begins), offsets[:-1][np.diff(offsets) > 0])
    return starts, np.append(starts[1:], len(data))[:len(starts)]


class TokenCounter:
    """Lengths of encoded texts; parts between safe boundaries are encoded once and remembered."""

    def __init__(self, tokenizer_file: str):
        self.pieces = self.library = None
        if tokenizer_file.endswith(".model"):
            self.pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file)
            return
        self.library = Tokenizer.from_file(tokenizer_file)
        self.library.no_truncation()
        self.library.no_padding()
        ends_words = json.loads(self.library.to_str())["model"].get("end_of_word_suffix")
        self.spans = word_spans if ends_words else spaced_spans
        self.known = Remembered()

    def lengths(self, column: pa.Array) -> np.ndarray:
        """Number of tokens of each row; null counts as empty."""
        if self.pieces:
            texts = column.fill_null("").to_pylist()
            return np.array([len(x) for x in self.pieces.encode(texts, num_threads=1)], np.int64)
        if len(column) == 1 and column.nbytes > 2 * BATCH:
            return sum(self.lengths(part) for part in short_parts(column))
        data, offsets = text_bytes(column)
        starts, ends = self.spans(data, offsets)
        if not len(starts):
            return np.zeros(len(column), np.int64)
        keys = span_keys(data, starts, ends)
        part, first = distinct(keys)

        def encode(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            raw = data.tobytes()
            texts = [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            found = np.empty(len(texts), np.int32)
            for at in range(0, len(texts), 4096):
                some = self.library.encode_batch_fast(texts[at:at + 4096], add_special_tokens=False)
                found[at:at + 4096] = [len(e) for e in some]
            return found, np.ones(len(texts), np.int64)

        each = self.known.get(keys[first], encode)[0][part]
        before = np.append(0, np.cumsum(each, dtype=np.int64))
        return np.diff(before[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=2)
def counter(tokenizer_file: str) -> TokenCounter:
    return TokenCounter(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = CONTEXT, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``n_bytes``, ``n_tokens`` and ``over_limit`` of every whole text, without added special tokens.

    Only lengths leave the Arrow function.  Rows are regrouped into batches of equal
    bytes, and longer texts are cut into parts of that size where no token can reach over
    (for SentencePiece models they stay whole).  A null text counts as empty; repeated rows
    are counted each; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer_file)
        for batch in by_size(batches):
            size = np.diff(text_bytes(batch["text"])[1])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(size), pa.array(count.lengths(batch["text"]))],
                names=[id_column, "n_bytes", "n_tokens"])

    counted = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text")).mapInArrow(
        run, f"`{id_column}` long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts of every document by the 49,408-word lower-casing vocabulary."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file)

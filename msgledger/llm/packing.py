"""Packing of tokenized documents into training sequences of one length."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.llm.spans import by_size
from msgledger.llm.words import word_encoder
from msgledger.session import checkpointed

WINDOW = 2048          # tokens of a sequence
OPEN_WINDOWS = 128     # windows a partition keeps open at a time
END_ID = 1             # closes every document
MERGED = 1 << 62       # sequence ids from here on hold what partitions had left over
MERGE_BITS = 6         # windows left over by 2**6 neighbouring partitions are merged in one task
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """A fixed number of part-filled windows, found by the space they have left."""

    def __init__(self, most: int | None, size: int = WINDOW):
        self.most, self.size, self.made = most, size, 0
        self.free: list[tuple[int, int]] = []           # (space left, window), sorted
        self.held: dict[int, list[tuple]] = {}          # pieces of the open windows

    def place(self, length: int, piece: tuple) -> list[tuple]:
        """Put a piece into the fullest window that fits it; returns the pieces of a window this closes.

        A window closes when it is full, or, when none fits and no more may be open, as the fullest.
        """
        done = []
        at = bisect_left(self.free, (length, -1))
        if at < len(self.free):
            space, window = self.free.pop(at)
        else:
            if self.most and len(self.free) >= self.most:
                done = self.held.pop(self.free.pop(0)[1])
            space, window = self.size, self.made
            self.made += 1
        self.held.setdefault(window, []).append((*piece, window, self.size - space))
        if space == length:
            return done + self.held.pop(window)
        insort(self.free, (space - length, window))
        return done


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, window: int = WINDOW, open_windows: int = OPEN_WINDOWS,
                   id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """Cut and pack every document's tokens, with an end id, into sequences of ``window`` tokens.

    One row per piece: its document, ``start`` and ``length`` there, ``ids_crc32``, the
    document's ``doc_tokens``, and its ``sequence_id`` and ``offset``; with ``keep_ids``
    the ids too.  A document is cut only where it is longer than a window.  Each partition
    packs its documents as they come with ``open_windows`` windows open; the windows left
    at the end are packed anew across partitions.  A null or empty text is its end id
    alone; repeated rows are packed each; other columns are ignored.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    names = [part.split()[0] for part in PIECE.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows = word_encoder(tokenizer_file), OpenWindows(open_windows, window)
        first = TaskContext.get().partitionId() << 33

        def rows(pieces: list[tuple], unfilled: bool) -> pa.RecordBatch:
            columns = list(zip(*pieces)) if pieces else [[]] * 8
            arrays = [pa.array(columns[i], pa.int64()) for i in (0, 1, 2, 3, 4)]
            arrays += [pa.array([first | w for w in columns[6]], pa.int64()), pa.array(columns[7], pa.int64()),
                       pa.array([unfilled] * len(pieces), pa.bool_())]
            if keep_ids:
                arrays.append(pa.array(columns[5], pa.list_(pa.int32())))
            return pa.RecordBatch.from_arrays(arrays, names=[*names, "unfilled", *(["ids"] if keep_ids else [])])

        for batch in by_size(batches):
            flat, counts = encoder.ids(batch["text"])
            total = counts + 1
            ends = np.cumsum(total)
            ids = np.full(int(ends[-1]), END_ID, "<u4")
            inside = np.ones(len(ids), bool)
            inside[ends - 1] = False
            ids[inside] = flat
            done = []
            for doc, end, n in zip(batch["doc_id"].to_pylist(), ends.tolist(), total.tolist()):
                for start in range(0, n, window):
                    own = ids[end - n + start:min(end - n + start + window, end)]
                    done += windows.place(len(own), (doc, start, len(own), zlib.crc32(own.tobytes()), n,
                                                     own.astype(np.int32) if keep_ids else None))
            yield rows(done, False)
        yield rows([piece for held in windows.held.values() for piece in held], True)

    schema = PIECE + ", unfilled boolean" + (", ids array<int>" if keep_ids else "")
    packed = checkpointed(docs.select(docs[id_column].cast("long").alias("doc_id"),
                                      docs[text_column].alias("text")).mapInArrow(run, schema))
    group = F.shiftright("sequence_id", 33 + MERGE_BITS)
    merged = packed.filter("unfilled").groupBy(group.alias("merge")).applyInPandas(
        lambda key, pdf: merge_leftovers(key[0], pdf, window), packed.schema)
    result = packed.filter("not unfilled").unionByName(merged).drop("unfilled")
    return result if id_column == "doc_id" else result.withColumnRenamed("doc_id", id_column)


def merge_leftovers(group: int, pieces: pd.DataFrame, window: int = WINDOW) -> pd.DataFrame:
    """Pack the pieces of unfilled windows of neighbouring partitions together, longest first."""
    pieces = pieces.sort_values(["length", "doc_id", "start", "sequence_id", "offset"],
                                ascending=[False, True, True, True, True]).reset_index(drop=True)
    windows = OpenWindows(None, window)
    placed = [done for i, n in enumerate(pieces["length"].tolist()) for done in windows.place(n, (i,))]
    placed += [piece for held in windows.held.values() for piece in held]
    order, sequence, offset = (np.array(c, np.int64) for c in zip(*placed))
    return pieces.iloc[order].assign(sequence_id=MERGED | (int(group) << 33) | sequence, offset=offset)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens of the 49,408-word vocabulary."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))

"""Tables that a stream appends to batch by batch, and the merging of their small files.

Every batch lies in a folder of its own, ``batches/<number>-<attempt>``.  Merging writes the
rows of consecutive batches into ``merged/<first>-<last>-<attempt>``.  A folder counts once
Spark's ``_SUCCESS`` mark is in it, so a write that was stopped is never read, and its next
attempt starts afresh.  Readers take the widest merged folder from each batch on and single
batches where there is none: they see every row once at any moment, also while files are merged.

No folder is ever changed or removed here, so running readers keep theirs.  ``superseded``
names what nobody has to read any more, for the clean-up that the storage uses.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FILE_BYTES = 128 << 20         # of a merged file, about


@dataclass(frozen=True, order=True)
class Part:
    """A folder with the rows of the batches ``first`` to ``last``."""

    first: int
    last: int
    merged: bool
    path: str


def _parts(spark: SparkSession, table: str) -> tuple[list[Part], list[str]]:
    """(complete parts, folders of stopped writes)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(table).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    complete, stopped = [], []
    for kind in ("batches", "merged"):
        top = path(f"{table}/{kind}")
        for status in fs.listStatus(top) if fs.exists(top) else []:
            name = status.getPath().getName()
            numbers = name.split("-")
            folder = f"{table}/{kind}/{name}"
            if fs.exists(path(f"{folder}/_SUCCESS")):
                merged = kind == "merged"
                complete.append(Part(int(numbers[0]), int(numbers[merged]), merged, folder))
            else:
                stopped.append(folder)
    return complete, stopped


def _current(parts: list[Part]) -> list[Part]:
    """The parts that readers take: from each batch on the one that reaches furthest."""
    chosen: list[Part] = []
    for part in sorted(parts, key=lambda p: (p.first, -p.last, not p.merged, p.path)):
        if not chosen or part.first > chosen[-1].last:
            chosen.append(part)
    return chosen


def append_batches(table: str):
    """A ``foreachBatch`` writer that appends each batch once, also where the stream repeats it after a restart."""
    def write(batch: DataFrame, number: int) -> None:
        complete, _ = _parts(batch.sparkSession, table)
        if not any(p.first <= number <= p.last for p in complete):
            batch.write.parquet(f"{table}/batches/{number}-{uuid.uuid4().hex}")
    return write


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All rows appended so far, each once."""
    paths = [p.path for p in _current(_parts(spark, table)[0])]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_files(spark: SparkSession, table: str, schema: StructType, file_bytes: int = FILE_BYTES) -> bool:
    """Merge the batches that are still single into files of about ``file_bytes``; False where none is.

    Merged parts that are no larger than what follows them, or smaller than a file, are merged
    again.  So the parts left at least double in size from the newest to the oldest: their number
    grows with the logarithm of the data, and a row is rewritten as often at most.  The stream
    and readers may go on meanwhile.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(table).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    current = _current(_parts(spark, table)[0])
    taken: list[Part] = []
    total = 0
    while current:
        size = int(fs.getContentSummary(path(current[-1].path)).getLength())
        if current[-1].merged and (not taken or size > max(total, file_bytes)):
            break
        taken.append(current.pop())
        total += size
    if not taken:
        return False
    rows = spark.read.schema(schema).parquet(*(p.path for p in taken))
    rows.coalesce(max(1, math.ceil(total / file_bytes))).write.parquet(
        f"{table}/merged/{taken[-1].first}-{taken[0].last}-{uuid.uuid4().hex}")
    return True


def superseded(spark: SparkSession, table: str) -> list[str]:
    """Folders that new readers no longer take: merged ones, repeated ones and those of stopped writes."""
    complete, stopped = _parts(spark, table)
    return sorted({p.path for p in complete} - {p.path for p in _current(complete)} | set(stopped))

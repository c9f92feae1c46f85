"""Different kinds of Parquet files in a table, told apart by their footers in one distributed job."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILES_PER_TASK = 256


def open_store(path: str) -> tuple[pa.fs.FileSystem, str] | None:
    """The file system of a path as tasks reach it without Spark, and the path there; None where they cannot."""
    try:
        return pa.fs.FileSystem.from_uri(re.sub("^file:/*", "file:///", path))
    except (pa.ArrowException, OSError, ValueError):
        return None


def footer_text(path: str) -> str:
    """Columns and types as the file's footer has them; the path itself where only Spark can open it."""
    store = open_store(path)
    if store is None:
        return path
    with store[0].open_input_file(store[1]) as file:
        schema = pq.ParquetFile(file).schema
    return "\n".join(f"{c.path} {c.physical_type} {c.logical_type}" for c in map(schema.column, range(len(schema))))


def file_kinds(spark: SparkSession, files: list[str]) -> list[str]:
    """One file for each different footer among ``files``.

    The footers are read by tasks.  A file in a store that only Spark opens counts as a kind of its own.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [footer_text(path) for path in batch["path"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array(texts, pa.string())], names=["path", "footer"])

    parts = -(-len(files) // FILES_PER_TASK)
    paths: DataFrame = spark.createDataFrame([(f,) for f in files], "path string").repartition(parts)
    kinds = paths.mapInArrow(read, "path string, footer string").groupBy("footer").agg(F.min("path").alias("path"))
    return [r.path for r in kinds.collect()]

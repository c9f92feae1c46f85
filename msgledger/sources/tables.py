"""Reading the raw tables with their declared schemas."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from msgledger.session import file_system
from msgledger.sources.footers import file_kinds
from msgledger.sources.schemas import RAW_TABLES, SCHEMAS


SCHEMAS_AT_ONCE = 16
RUNS_FOLDER, BEGUN, COMPLETE = "_runs", "-begun", "-complete"


class SchemaMismatch(ValueError):
    """A table file whose columns or types differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _describe_mismatch(declared: StructType, found: StructType) -> list[str]:
    problems = []
    found_types = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in found_types:
            problems.append(f"missing column {field.name}")
        elif found_types[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    extra = sorted(set(found_types) - {f.name for f in declared.fields})
    problems.extend(f"undeclared column {name}" for name in extra)
    return problems


def check_schema(spark: SparkSession, root: str, name: str) -> None:
    """Compare every file's footer with the declared schema; raise on any difference.

    Spark takes a table's schema from one of its files and reads columns that others lack
    as NULL.  So one job compares all footers, and Spark is asked for the schema of one file
    of each kind: once for a sound table, whatever its number of files.
    """
    table = spark.read.parquet(table_path(root, name))
    files = table.inputFiles()
    if len(files) == 1:
        found = [("", table.schema)]
    else:
        with ThreadPoolExecutor(SCHEMAS_AT_ONCE) as pool:
            kinds = file_kinds(spark, files)
            found = list(zip((f" ({file})" for file in kinds), pool.map(lambda f: spark.read.parquet(f).schema, kinds)))
    for file, schema in found:
        problems = _describe_mismatch(SCHEMAS[name], schema)
        if problems:
            raise SchemaMismatch(f"table {name}: " + "; ".join(problems) + file)


def read_table(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Read one raw table with its declared schema (footer check, then a typed scan)."""
    if validate:
        check_schema(spark, root, name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class UnfinishedSnapshot(ValueError):
    """A folder whose tables do not belong together, because the run that writes them did not end."""


@contextmanager
def writing_tables(spark: SparkSession, out: str) -> Iterator[None]:
    """Marks a run that writes several tables into ``out``: one file before the first, another after the last.

    A run that fails or is stopped in between leaves the first mark alone, and ``Tables``
    refuses the folder.
    """
    fs, folder = file_system(spark, f"{out}/{RUNS_FOLDER}")
    run = uuid.uuid4().hex

    def mark(kind: str) -> None:
        fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, run + kind)).close()

    mark(BEGUN)
    yield
    mark(COMPLETE)


def check_finished(spark: SparkSession, root: str) -> None:
    """Raise if a run began to write tables into ``root`` and did not complete them.

    Folders that other systems deliver have no marks and pass.
    """
    fs, folder = file_system(spark, f"{root}/{RUNS_FOLDER}")
    marks = {s.getPath().getName() for s in fs.listStatus(folder)} if fs.exists(folder) else set()
    open_runs = [m for m in marks if m.endswith(BEGUN) and m.removesuffix(BEGUN) + COMPLETE not in marks]
    if open_runs:
        raise UnfinishedSnapshot(f"{root} holds tables of a run that did not complete; run the job again into a new folder")


class Tables:
    """Lazily opened raw tables under one snapshot folder, which must be complete."""

    def __init__(self, spark: SparkSession, root: str, validate: bool = True):
        check_finished(spark, root)
        self.spark = spark
        self.root = root
        self.validate = validate
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.validate)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """Row count, NULL first-column count and distinct first-column count of one table."""
    key = df.columns[0]
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
    ).select(F.lit(name).alias("table_name"), "rows", "null_keys", "distinct_keys")


def load_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read every raw table with its declared schema and profile it, one row per table.

    A file whose columns or types differ from the declaration raises
    :class:`SchemaMismatch` naming the table before any data is scanned.
    """
    tables = Tables(spark, root)
    profiles = [table_profile(name, tables[name]) for name in RAW_TABLES]
    return reduce(DataFrame.unionByName, profiles)


LOAD_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {SCHEMAS[name].fieldNames()[0]} IS NULL) AS null_keys, "
    f"count(DISTINCT {SCHEMAS[name].fieldNames()[0]}) AS distinct_keys FROM {name}"
    for name in RAW_TABLES)

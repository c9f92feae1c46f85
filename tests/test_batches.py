"""Tables appended batch by batch: merged files, restarts, and writes that were stopped."""

import os

from msgledger.sources.schemas import SCHEMAS
from msgledger.sources.tables import Tables
from msgledger.streaming import batches, ingest
from tests.helpers import assert_matches_sql, spark_rows

SCHEMA = SCHEMAS["message_usages"]


def data_files(df) -> int:
    return len(df.inputFiles())


def test_merged_usage_keeps_every_row_and_few_files(spark, odd_dir, scratch_dir):
    usage = Tables(spark, odd_dir).message_usages
    landing, table, checkpoint = (f"{scratch_dir}/{n}" for n in ("land", "table", "checkpoint"))
    stream = lambda: ingest.run_to_completion(ingest.start_usage_append(spark, landing, table, checkpoint, 1))
    read = lambda: batches.read_batches(spark, table, SCHEMA)
    assert read().count() == 0 and not batches.merge_files(spark, table, SCHEMA)

    first, second = usage.randomSplit([0.5, 0.5], seed=3)
    first.repartition(4).write.parquet(landing)
    stream()
    before = read()                                       # a reader that began before the files are merged
    assert data_files(before) >= 4
    assert batches.merge_files(spark, table, SCHEMA)
    assert data_files(read()) == 1 and spark_rows(before) == spark_rows(read())
    assert not batches.merge_files(spark, table, SCHEMA)

    second.repartition(5).write.mode("append").parquet(landing)
    stream()
    assert data_files(read()) > 5
    # Made up: what a merge leaves that was stopped before its end.
    stopped = f"{table}/merged/0-8-stopped"
    read().limit(3).write.parquet(stopped)
    os.remove(f"{stopped}/_SUCCESS")
    assert spark_rows(read()) == spark_rows(usage)
    assert batches.merge_files(spark, table, SCHEMA)
    assert data_files(read()) == 1 and spark_rows(read()) == spark_rows(usage)
    left = batches.superseded(spark, table)
    assert stopped in left and len(left) == 11            # nine batches, the first merge and the stopped one
    assert_matches_sql(ingest.usage_by_month(read()), ingest.USAGE_BY_MONTH_SQL, odd_dir)


def test_a_repeated_batch_is_not_appended_again(spark, scratch_dir):
    rows = spark.range(10).coalesce(1)
    table, write = f"{scratch_dir}/t", batches.append_batches(f"{scratch_dir}/t")
    for number in (0, 1, 1, 2):
        write(rows, number)
    assert batches.read_batches(spark, table, rows.schema).count() == 30
    batches.merge_files(spark, table, rows.schema)
    write(rows, 2)                                        # a restart after the merge repeats its last batch
    write(rows, 3)
    assert batches.read_batches(spark, table, rows.schema).count() == 40


def test_large_parts_are_not_merged_again(spark, scratch_dir):
    table, write = f"{scratch_dir}/t", batches.append_batches(f"{scratch_dir}/t")
    write(spark.range(200_000), 0)
    assert batches.merge_files(spark, table, spark.range(1).schema, file_bytes=10_000)
    large = set(batches.read_batches(spark, table, spark.range(1).schema).inputFiles())
    for number in range(1, 6):
        write(spark.range(50), number)
        assert batches.merge_files(spark, table, spark.range(1).schema, file_bytes=10_000)
    rows = batches.read_batches(spark, table, spark.range(1).schema)
    assert large < set(rows.inputFiles()) and data_files(rows) == len(large) + 1 and rows.count() == 200_250

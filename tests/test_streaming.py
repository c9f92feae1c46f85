"""Streaming ingest: whole-table results, and stop/restart over arriving files."""

import pytest
from pyspark.sql import functions as F

from msgledger.sources.tables import Tables
from msgledger.streaming import ingest
from tests.helpers import assert_matches_sql, spark_rows

CASES = [
    (ingest.confirm_users_stream, ingest.CONFIRM_USERS_STREAM_SQL),
    (ingest.stream_usage_dedup, ingest.USAGE_DEDUP_SQL),
    (ingest.stream_hourly_message_counts, ingest.HOURLY_MESSAGE_COUNTS_SQL),
    (ingest.stream_sender_daily_units, ingest.SENDER_DAILY_UNITS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_whole_table_matches_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, root), sql, root)


def _land(df, folder, parts):
    """Write rows into a landing folder as several files, one Spark write per call."""
    df.repartition(parts).write.mode("append").parquet(folder)


def test_usage_dedup_survives_restart(spark, odd_dir, scratch_dir):
    usage = Tables(spark, odd_dir).message_usages
    first, second = usage.randomSplit([0.5, 0.5], seed=7)
    landing, table, ck = f"{scratch_dir}/land", f"{scratch_dir}/table", f"{scratch_dir}/ck"
    _land(first, landing, 3)
    ingest.run_to_completion(ingest.start_usage_dedup(spark, landing, table, ck, 1))
    # The second delivery repeats the first one's rows as well as adding new ones.
    _land(second.unionByName(first), f"{landing}", 2)
    ingest.run_to_completion(ingest.start_usage_dedup(spark, landing, table, ck, 1))
    ingest.run_to_completion(ingest.start_usage_dedup(spark, landing, table, ck, 1))
    got = ingest.deduplicated_usage(spark, table)
    assert spark_rows(got) == spark_rows(usage.distinct())


def test_confirm_users_restart_adds_no_duplicates(spark, odd_dir, scratch_dir):
    users = Tables(spark, odd_dir).portal_users
    early = users.where(F.col("registered_at") < "2024-01-01")
    late = users.where(F.col("registered_at") >= "2024-01-01")
    landing, table, ck = f"{scratch_dir}/land", f"{scratch_dir}/table", f"{scratch_dir}/ck"
    _land(early, landing, 2)
    ingest.run_to_completion(ingest.start_confirm_users(spark, landing, table, ck))
    _land(late, landing, 3)
    ingest.run_to_completion(ingest.start_confirm_users(spark, landing, table, ck, 1))
    ingest.run_to_completion(ingest.start_confirm_users(spark, landing, table, ck))
    got = spark.read.parquet(table)
    assert got.count() == users.count()
    assert got.select("user_id").distinct().count() == users.count()
    assert got.where(~F.col("email_confirmed_and_activated")).count() == 0


def test_hourly_counts_accept_late_rows_within_watermark(spark, scratch_dir):
    # Made-up messages for the test: a batch that moves the watermark, then late rows.
    schema = ingest.SCHEMAS["messages"]
    row = lambda mid, ts, who: (mid, who, ts, ts, "Standard", "s", 1, 1, None, 1)
    batch1 = spark.createDataFrame(
        [row("a", "2024-01-30 10:15:00", "x@a.test"), row("b", "2024-01-30 10:45:00", "X@A.test ")],
        "message_id string, sender_address string, date string, received_at string, "
        "message_type string, subject string, message_context_id long, "
        "message_instruction_id long, esign_message_context_id long, message_setting_id long")
    cast = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    batch1 = batch1.select(*cast)
    batch2 = spark.createDataFrame(
        [row("c", "2024-01-11 10:05:00", "y@a.test"), row("d", "2024-01-05 08:00:00", "z@a.test")],
        batch1.schema.simpleString().replace("struct<", "").rstrip(">").replace(":", " ")
        .replace("timestamp_ntz", "string")).select(*cast)
    landing, table, ck = f"{scratch_dir}/land", f"{scratch_dir}/table", f"{scratch_dir}/ck"
    _land(batch1, landing, 1)
    ingest.run_to_completion(ingest.start_hourly_counts(spark, landing, table, ck))
    _land(batch2, landing, 1)
    ingest.run_to_completion(ingest.start_hourly_counts(spark, landing, table, ck))
    ingest.run_to_completion(ingest.start_hourly_counts(spark, landing, table, ck))
    got = {(r.window_start.isoformat(), r.messages, r.senders)
           for r in ingest.hourly_counts_table(spark, table).collect()}
    # 19 days late counts; 25 days late is past the 20-day watermark and is dropped.
    assert got == {("2024-01-30T10:00:00", 2, 1), ("2024-01-11T10:00:00", 1, 1)}


def test_sender_daily_units_restart_counts_once(spark, odd_dir, scratch_dir):
    t = Tables(spark, odd_dir)
    first, second = t.message_usages.randomSplit([0.6, 0.4], seed=3)
    landing, table, ck = f"{scratch_dir}/land", f"{scratch_dir}/table", f"{scratch_dir}/ck"
    _land(first, landing, 2)
    ingest.run_to_completion(ingest.start_sender_daily_units(spark, landing, t.messages, table, ck, 1))
    _land(second, landing, 2)
    ingest.run_to_completion(ingest.start_sender_daily_units(spark, landing, t.messages, table, ck, 1))
    ingest.run_to_completion(ingest.start_sender_daily_units(spark, landing, t.messages, table, ck))
    assert_matches_sql(ingest.sender_daily_units_table(spark, table),
                       ingest.SENDER_DAILY_UNITS_SQL, odd_dir)


def test_dedup_reads_only_the_days_of_its_batch(spark, scratch_dir):
    # Made-up usage rows on three days, one with no date, written as the deduplicated table.
    from datetime import datetime as dt
    rows = [("m1", dt(2024, 1, 1, 8), 1, False), ("m2", dt(2024, 1, 2, 9), 2, False),
            ("m3", dt(2024, 1, 3, 10), 3, True), ("m4", None, 4, False)]
    usage = spark.createDataFrame(rows, "message_id string, created_date timestamp_ntz, "
                                        "units_sent int, is_rejected boolean")
    table = f"{scratch_dir}/dedup"
    writer = ingest.dedup_batch_writer(table)
    writer(usage, 0)
    fresh = usage.where("message_id = 'm2'").withColumn("day", F.to_date("created_date"))
    held = ingest.held_days(fresh, table)
    plan = held._jdf.queryExecution().executedPlan().toString()
    pruning = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "day#" in pruning and "= 2024-01-02" in pruning
    assert {r.message_id for r in held.collect()} == {"m2"}
    undated = usage.where("message_id = 'm4'").withColumn("day", F.to_date("created_date"))
    assert {r.message_id for r in ingest.held_days(undated, table).collect()} == {"m4"}
    assert ingest.held_days(fresh.where("false"), table) is None
    # A replayed batch adds nothing.
    writer(usage, 1)
    assert spark.read.parquet(table).count() == 4


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_hourly_windows_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:20:01' AS date")
        windows = rows.select(F.window(ingest._as_event_time("date"), "1 hour").alias("w"))
        found = windows.select(ingest._from_event_time("w.start").cast("string")).first()[0]
        assert found == "2024-03-10 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

"""Structured Streaming ingest of arriving users, usage records and messages.

Each job reads Parquet files as they land, keeps its progress in a checkpoint
folder, and writes to a table folder; stopping and restarting a job with the
same checkpoint neither loses nor repeats rows.

* ``confirm_users_stream`` is stateless: a projection into the exactly-once
  file sink.
* ``stream_usage_dedup`` drops redelivered rows without a state store: each
  micro-batch anti-joins against the day partitions of the table it writes.
* ``stream_hourly_message_counts`` aggregates hourly windows under a 20-day
  watermark in update mode; every micro-batch writes the groups it changed into
  its own ``batch_id`` partition, so a replayed batch overwrites itself, and the
  table's answer is the newest version of each group.
* ``stream_sender_daily_units`` keeps no state at all: each micro-batch appends
  its own partial sums to its ``batch_id`` partition and the table's answer is the
  sum of the partials, so late rows of any age still count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from msgledger.functions.text import fold_address
from msgledger.session import output_dir
from msgledger.sources.schemas import SCHEMAS
from msgledger.sources.tables import Tables, table_path
from msgledger.streaming.batches import append_batches

LATENESS = "20 days"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, one file as a glob on itself."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, name: str, source: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, source))


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


# -- arriving users -------------------------------------------------------------

def confirmed_arrivals(users: DataFrame) -> DataFrame:
    """Arriving portal users, each confirmed and activated, other columns unchanged."""
    return users.withColumn("email_confirmed_and_activated", F.lit(True))


def start_confirm_users(spark: SparkSession, source: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that writes every arriving user, confirmed, into ``table``."""
    return (confirmed_arrivals(read_stream(spark, "portal_users", source, max_files_per_trigger))
            .writeStream.format("parquet").outputMode("append")
            .option("path", table).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def confirm_users_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the portal users into a confirmed-users table and return the table."""
    out = output_dir(spark, root, out_dir, "confirm-users")
    run_to_completion(start_confirm_users(spark, table_path(root, "portal_users"),
                                          f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table").select(
        "user_id", "identity_id", "address", "registered_at", "email_confirmed_and_activated")


# -- usage deduplication --------------------------------------------------------

USAGE_COLUMNS = ["message_id", "created_date", "units_sent", "is_rejected"]


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def held_days(fresh: DataFrame, table: str) -> DataFrame | None:
    """The rows of the day-partitioned ``table`` on the days ``fresh`` carries; None if none.

    The days are read first (one small aggregate) so the filter on the partition
    column is a literal set, which prunes partitions before any file is listed.
    """
    days = [r.day for r in fresh.select("day").distinct().collect()]
    if not days:
        return None
    known = [d for d in days if d is not None]
    in_days = F.col("day").isin(known) if known else F.lit(False)
    if len(known) < len(days):
        in_days = in_days | F.col("day").isNull()
    return fresh.sparkSession.read.schema(fresh.schema).parquet(table).where(in_days)


def dedup_batch_writer(table: str):
    """foreachBatch sink appending only usage rows the table does not hold yet.

    The table is partitioned by the day of ``created_date``; a redelivered copy has
    the same day, so each batch is compared only with the partitions of the days it
    carries.  Those days are read first (one small aggregate: a batch holds at most
    one row per calendar day of its span) and filter the table's partitions
    before any file is listed; the anti join alone would not prune, so every batch
    would read the whole table.  Rows equal in all four columns, NULL equal to
    NULL, are the same row.  A replayed batch finds its own rows already written
    and adds nothing, so no state store is needed.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = (batch.dropDuplicates(USAGE_COLUMNS)
                 .withColumn("day", F.to_date("created_date")))
        if _table_exists(spark, table):
            held = held_days(fresh, table)
            if held is None:
                return
            same = [fresh[c].eqNullSafe(held[c]) for c in USAGE_COLUMNS + ["day"]]
            cond = same[0]
            for c in same[1:]:
                cond = cond & c
            fresh = fresh.join(held, cond, "left_anti")
        # Dealt out by day, so a day gets as many files as its rows need, not one from every task.
        fresh.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(table)
    return write


def start_usage_dedup(spark: SparkSession, source: str, table: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that writes each distinct usage row once into ``table``."""
    usage = read_stream(spark, "message_usages", source, max_files_per_trigger)
    return (usage.writeStream.foreachBatch(dedup_batch_writer(table))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def deduplicated_usage(spark: SparkSession, table: str) -> DataFrame:
    """The deduplicated usage table, in the raw table's columns."""
    return spark.read.parquet(table).select(*USAGE_COLUMNS)


def stream_usage_dedup(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the usage records into a deduplicated usage table and return the table."""
    out = output_dir(spark, root, out_dir, "usage-dedup")
    run_to_completion(start_usage_dedup(spark, table_path(root, "message_usages"),
                                        f"{out}/table", f"{out}/checkpoint"))
    return deduplicated_usage(spark, f"{out}/table")


# -- hourly message counts ------------------------------------------------------

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _as_event_time(col: str) -> Column:
    """A zone-free wall-clock timestamp as the instant that many microseconds after the epoch.

    It is put together from the day and the time of day, so no session zone takes part:
    neither half-hour offsets nor skipped hours move a window.
    """
    return F.timestamp_micros(F.expr(
        f"unix_date(to_date({col})) * 86400000000L + hour({col}) * 3600000000L + minute({col}) * 60000000L"
        f" + CAST(extract(SECOND FROM {col}) * 1000000 AS BIGINT)"))


def _from_event_time(col: str) -> Column:
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({col}), {EPOCH})")


def _batch_writer(table: str):
    """foreachBatch sink writing each batch to its own partition, replacing it on replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
    return write


def start_hourly_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        lateness: str = LATENESS) -> StreamingQuery:
    """Start the hourly per-type, per-sender message counts under a watermark."""
    messages = (read_stream(spark, "messages", source, max_files_per_trigger)
                .where(F.col("date").isNotNull())
                .withColumn("event_time", _as_event_time("date"))
                .withWatermark("event_time", lateness))
    counts = (messages.groupBy(F.window("event_time", "1 hour").alias("w"), "message_type",
                               fold_address("sender_address").alias("sender"))
              .agg(F.count(F.lit(1)).alias("messages"))
              .select(_from_event_time("w.start").alias("window_start"),
                      "message_type", "sender", "messages"))
    return (counts.writeStream.outputMode("update").foreachBatch(_batch_writer(table))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def hourly_counts_table(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of every (hour, type, sender) group, rolled up to (hour, type)."""
    newest = F.max_by(F.col("messages"), F.col("batch_id"))
    latest = (spark.read.parquet(table)
              .groupBy("window_start", "message_type", "sender")
              .agg(newest.alias("messages")))
    return (latest.groupBy("window_start", "message_type")
            .agg(F.sum("messages").cast("long").alias("messages"),
                 F.count("sender").alias("senders")))


def stream_hourly_message_counts(spark: SparkSession, root: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Stream the messages into hourly counts that accept rows up to 20 days late."""
    out = output_dir(spark, root, out_dir, "hourly-counts")
    run_to_completion(start_hourly_counts(spark, table_path(root, "messages"),
                                          f"{out}/table", f"{out}/checkpoint"))
    return hourly_counts_table(spark, f"{out}/table")


HOURLY_MESSAGE_COUNTS_SQL = """
SELECT date_trunc('hour', date) AS window_start, message_type, count(*) AS messages,
       count(DISTINCT lower(rtrim(sender_address))) AS senders
FROM messages WHERE date IS NOT NULL GROUP BY 1, 2
"""


# -- running units per sender and day -------------------------------------------

def start_sender_daily_units(spark: SparkSession, source: str, messages: DataFrame, table: str,
                             checkpoint: str,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream of per-batch partial sums of accepted units per sender and day.

    Usage rows join the static messages table inside each micro-batch.
    """
    senders = messages.select("message_id", fold_address("sender_address").alias("sender"))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.where(F.col("is_rejected") == F.lit(False))
         .groupBy("message_id", F.to_date("created_date").alias("day"))
         .agg(F.sum(F.coalesce("units_sent", F.lit(0))).alias("units"),
              F.count(F.lit(1)).alias("rows"))
         .join(senders, "message_id")
         .where(F.col("sender").isNotNull())
         .groupBy("sender", "day")
         .agg(F.sum("units").alias("units"), F.sum("rows").alias("rows"))
         .write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}"))

    usage = read_stream(spark, "message_usages", source, max_files_per_trigger)
    return (usage.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def sender_daily_units_table(spark: SparkSession, table: str) -> DataFrame:
    """Units and rows per (sender, day): the sum of every batch's partial sums."""
    return (spark.read.parquet(table).groupBy("sender", "day")
            .agg(F.sum("units").cast("long").alias("units"),
                 F.sum("rows").cast("long").alias("rows")))


def stream_sender_daily_units(spark: SparkSession, root: str,
                              out_dir: str | None = None) -> DataFrame:
    """Stream the usage records into running accepted units per sender and day."""
    out = output_dir(spark, root, out_dir, "sender-daily-units")
    messages = Tables(spark, root).messages
    run_to_completion(start_sender_daily_units(spark, table_path(root, "message_usages"),
                                               messages, f"{out}/table", f"{out}/checkpoint"))
    return sender_daily_units_table(spark, f"{out}/table")


SENDER_DAILY_UNITS_SQL = """
SELECT lower(rtrim(m.sender_address)) AS sender, CAST(u.created_date AS DATE) AS day,
       CAST(sum(coalesce(u.units_sent, 0)) AS BIGINT) AS units, count(*) AS rows
FROM message_usages u JOIN messages m ON m.message_id = u.message_id
WHERE u.is_rejected = false AND m.sender_address IS NOT NULL
GROUP BY 1, 2
"""

CONFIRM_USERS_STREAM_SQL = """
SELECT user_id, identity_id, address, registered_at, true AS email_confirmed_and_activated
FROM portal_users
"""

USAGE_DEDUP_SQL = "SELECT DISTINCT message_id, created_date, units_sent, is_rejected FROM message_usages"


# -- usage appended batch by batch ----------------------------------------------

def start_usage_append(spark: SparkSession, source: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that appends every usage row, repeated ones too, to a table of batches."""
    return (read_stream(spark, "message_usages", source, max_files_per_trigger)
            .writeStream.foreachBatch(append_batches(table))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def usage_by_month(usage: DataFrame) -> DataFrame:
    """Rows and units of usage per calendar month."""
    return (usage.groupBy(F.year("created_date").alias("year"), F.month("created_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("units_sent"), F.lit(0)).cast("long").alias("units")))


USAGE_BY_MONTH_SQL = """
SELECT CAST(year(created_date) AS INTEGER) AS year, CAST(month(created_date) AS INTEGER) AS month,
       count(*) AS rows, CAST(coalesce(sum(units_sent), 0) AS BIGINT) AS units
FROM message_usages GROUP BY 1, 2
"""

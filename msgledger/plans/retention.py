"""Cascading retention purge of old messages and everything they point to.

The cutoff is midnight ``retention_days`` days before the run's midnight.  A
message is doomed when its send date is before the cutoff (a NULL date never
is), its destinations are doomed with it, and every side record a doomed message
or destination points to is removed, even when a surviving row shares it.  Usage
rows go by their own ``created_date``.

All key sets come from the input snapshot, so the removals are independent of
each other and the surviving tables are plain anti-joins and filters.  The
removal log is built in one pass per table: each doomed row emits one
(table, key) pair per side table it points to, and a single distinct removes the
sharing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from msgledger.functions.periods import AS_OF, RETENTION_DAYS, purge_cutoff, ts_lit
from msgledger.operators.mutations import delete_using, delete_where
from msgledger.session import WorkSets, checkpointed, output_dir
from msgledger.sources.schemas import SCHEMAS
from msgledger.sources.tables import Tables, writing_tables

# Side tables a message points to, by the pointer column of the messages table.
MESSAGE_SIDE_TABLES = (
    ("message_contexts", "message_context_id"),
    ("message_instructions", "message_instruction_id"),
    ("esign_message_contexts", "esign_message_context_id"),
    ("message_settings", "message_setting_id"),
)
# Side tables a destination points to, by the pointer column of the destinations table.
DESTINATION_SIDE_TABLES = (
    ("destination_contexts", "destination_context_id"),
    ("esign_destination_contexts", "esign_destination_context_id"),
    ("smtp_logs", "smtp_log_id"),
    ("smtp_histories", "smtp_history_id"),
    ("large_attachment_headers", "attachment_header_id"),
)


def doomed(col: str, cutoff: datetime) -> Column:
    """Strictly before the cutoff; a NULL date survives."""
    return F.coalesce(F.col(col) < ts_lit(cutoff), F.lit(False))


def doomed_messages(messages: DataFrame, cutoff: datetime) -> DataFrame:
    return messages.where(doomed("date", cutoff))


def doomed_destinations(destinations: DataFrame, messages: DataFrame, cutoff: datetime) -> DataFrame:
    return destinations.join(doomed_messages(messages, cutoff).select("message_id"),
                             "message_id", "left_semi")


def _pairs(df: DataFrame, entries: list[tuple[str, Column]]) -> DataFrame:
    """One (table_name, record_key) row per entry and input row; NULL keys dropped."""
    structs = [F.struct(F.lit(name).alias("table_name"), key.cast("string").alias("record_key"))
               for name, key in entries]
    return (df.select(F.explode(F.array(*structs)).alias("p"))
            .select("p.table_name", "p.record_key")
            .where(F.col("record_key").isNotNull()))


def doomed_key_sets(messages: DataFrame, destinations: DataFrame,
                    cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """(doomed messages, doomed destinations), each with its id and side-table pointers."""
    dm = doomed_messages(messages, cutoff).select(
        "message_id", *[col for _, col in MESSAGE_SIDE_TABLES])
    dd = destinations.join(dm.select("message_id"), "message_id", "left_semi").select(
        "destination_id", *[col for _, col in DESTINATION_SIDE_TABLES])
    return dm, dd


def removal_log_from_sets(dm: DataFrame, dd: DataFrame, usages: DataFrame,
                          cutoff: datetime) -> DataFrame:
    """The removal log from already collected doomed key sets."""
    msg_pairs = _pairs(dm, [("messages", F.col("message_id")),
                            ("message_application_settings", F.col("message_id"))]
                       + [(name, F.col(col)) for name, col in MESSAGE_SIDE_TABLES])
    dest_pairs = _pairs(dd, [("destinations", F.col("destination_id"))]
                        + [(name, F.col(col)) for name, col in DESTINATION_SIDE_TABLES])
    keyed = (msg_pairs.unionByName(dest_pairs).distinct()
             .withColumn("removed_rows", F.lit(1).cast("long")))
    usage_rows = (usages.where(doomed("created_date", cutoff))
                  .groupBy(F.lit("message_usages").alias("table_name"),
                           F.col("message_id").alias("record_key"))
                  .agg(F.count(F.lit(1)).alias("removed_rows")))
    return keyed.unionByName(usage_rows)


def removal_log(messages: DataFrame, destinations: DataFrame, usages: DataFrame,
                cutoff: datetime) -> DataFrame:
    """Every record the purge removes: (table_name, record_key, removed_rows)."""
    dm, dd = doomed_key_sets(messages, destinations, cutoff)
    return removal_log_from_sets(dm, dd, usages, cutoff)


def surviving_tables(messages: DataFrame, destinations: DataFrame, usages: DataFrame,
                     cutoff: datetime, doomed_ids: DataFrame | None = None) -> dict[str, DataFrame]:
    """The messages, destinations and message_usages snapshots after the purge."""
    gone = doomed_ids if doomed_ids is not None else \
        doomed_messages(messages, cutoff).select("message_id")
    return {
        "messages": delete_where(messages, F.col("date") < ts_lit(cutoff)),
        "destinations": delete_using(destinations, gone, "message_id"),
        "message_usages": delete_where(usages, F.col("created_date") < ts_lit(cutoff)),
    }


def retention_purge(spark: SparkSession, root: str, as_of: datetime = AS_OF,
                    retention_days: int = RETENTION_DAYS, out_dir: str | None = None) -> DataFrame:
    """Purge messages past the retention horizon; write survivors and the removal log.

    The doomed message and destination key sets are taken from the input once and
    stored; the four writes (messages, destinations and message_usages
    snapshots, and ``removed_records``) all derive from them.  The output folder
    can itself be purged again, and then nothing is removed.  Returns the log.
    """
    t = Tables(spark, root)
    out = output_dir(spark, root, out_dir, "retention-purge")
    cutoff = purge_cutoff(as_of, retention_days)
    dm, dd = doomed_key_sets(t.messages, t.destinations, cutoff)
    sets = WorkSets(spark, "doomed")
    dm, dd = sets.store(dm), sets.store(dd)
    survivors = surviving_tables(t.messages, t.destinations, t.message_usages, cutoff,
                                 doomed_ids=dm.select("message_id"))
    with writing_tables(spark, out):
        for name, df in survivors.items():
            df.write.mode("errorifexists").parquet(f"{out}/{name}.parquet")
        removal_log_from_sets(dm, dd, t.message_usages, cutoff) \
            .write.mode("errorifexists").parquet(f"{out}/removed_records.parquet")
    return spark.read.parquet(f"{out}/removed_records.parquet")


def archive_expiring_messages(spark: SparkSession, root: str, as_of: datetime = AS_OF,
                              retention_days: int = RETENTION_DAYS, archive_dir: str | None = None) -> DataFrame:
    """Archive by month what the purge removes of messages, destinations and usage, whole rows.

    A row that the archive holds already is not added again, however often a run is
    repeated or cut short; of repeated usage rows each one is kept.  Returns archived rows,
    messages and units per table and month, as read back.
    """
    t = Tables(spark, root)
    archive = output_dir(spark, root, archive_dir, "archive")
    cutoff = purge_cutoff(as_of, retention_days)
    months = checkpointed(doomed_messages(t.messages, cutoff).groupBy("message_id").agg(F.min("date").alias("__month")))
    expiring = {
        "messages": doomed_messages(t.messages, cutoff).withColumn("__month", F.col("date")),
        "destinations": t.destinations.join(months, "message_id"),
        "message_usages": t.message_usages.where(doomed("created_date", cutoff)).withColumn(
            "__month", F.col("created_date")),
    }
    report = []
    for name, rows in expiring.items():
        path = f"{archive}/{name}"
        columns = SCHEMAS[name].fields
        kept = StructType([*columns, StructField("year", IntegerType()), StructField("month", IntegerType())])
        rows = rows.select(*[c.name for c in columns], F.year("__month").alias("year"), F.month("__month").alias("month"))
        # An append of no rows makes a new archive readable.
        rows.limit(0).write.mode("append").partitionBy("year", "month").parquet(path)
        month = F.col("year") * 12 + F.col("month")
        since = rows.agg(F.min(month)).first()[0]
        if since is not None:
            # Older months of the archive cannot hold any of these rows, so they are not read.
            held = spark.read.schema(kept).parquet(path).where(month >= since)
            fresh = checkpointed(rows.exceptAll(held))
            # Rebalancing splits large months and merges small ones into files of an even size.
            fresh.hint("rebalance", "year", "month").write.mode("append").partitionBy("year", "month").parquet(path)
        units = F.sum(F.coalesce("units_sent", F.lit(0))) if name == "message_usages" else F.lit(None).cast("long")
        report.append(spark.read.schema(kept).parquet(path).groupBy("year", "month").agg(
            F.count(F.lit(1)).alias("archived_rows"), F.count_distinct("message_id").alias("messages"),
            units.alias("units")).select(F.lit(name).alias("table_name"), "year", "month", "archived_rows", "messages", "units"))
    return report[0].unionByName(report[1]).unionByName(report[2])


ARCHIVE_EXPIRING_MESSAGES_SQL = """
WITH old AS (SELECT * FROM messages WHERE date < TIMESTAMP '2024-01-21 00:00:00'),
rows AS (
  SELECT 'messages' AS table_name, date AS d, message_id, NULL AS units FROM old
  UNION ALL SELECT 'destinations', old.date, message_id, NULL FROM destinations JOIN old USING (message_id)
  UNION ALL SELECT 'message_usages', created_date, message_id, coalesce(units_sent, 0) FROM message_usages
  WHERE created_date < TIMESTAMP '2024-01-21 00:00:00')
SELECT table_name, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS archived_rows,
       count(DISTINCT message_id) AS messages, CAST(sum(units) AS BIGINT) AS units
FROM rows GROUP BY ALL
"""


def _side_sql(alias: str, table: str, col: str) -> str:
    return (f"SELECT DISTINCT '{table}' AS table_name, CAST({col} AS VARCHAR) AS record_key, "
            f"CAST(1 AS BIGINT) AS removed_rows FROM {alias} WHERE {col} IS NOT NULL")


RETENTION_PURGE_SQL = (
    "WITH dm AS (SELECT * FROM messages WHERE date < TIMESTAMP '2024-01-21 00:00:00'), "
    "dd AS (SELECT * FROM destinations WHERE message_id IN (SELECT message_id FROM dm)) "
    + " UNION ALL ".join(
        [_side_sql("dm", "messages", "message_id"),
         _side_sql("dm", "message_application_settings", "message_id")]
        + [_side_sql("dm", name, col) for name, col in MESSAGE_SIDE_TABLES]
        + [_side_sql("dd", "destinations", "destination_id")]
        + [_side_sql("dd", name, col) for name, col in DESTINATION_SIDE_TABLES]
        + ["SELECT 'message_usages', message_id, count(*) FROM message_usages "
           "WHERE created_date < TIMESTAMP '2024-01-21 00:00:00' GROUP BY message_id"]))


def build_purge_usage_orphans(messages: DataFrame, usages: DataFrame, cutoff: datetime) -> DataFrame:
    kept = (usages.where(~doomed("created_date", cutoff))
            .groupBy("message_id")
            .agg(F.count(F.lit(1)).alias("kept_rows"),
                 F.sum(F.coalesce("units_sent", F.lit(0))).cast("long").alias("kept_units")))
    return kept.join(doomed_messages(messages, cutoff).select("message_id"), "message_id", "left_semi")


def purge_usage_orphans(spark: SparkSession, root: str, as_of: datetime = AS_OF,
                        retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Usage rows the purge keeps although their message is removed, per message."""
    t = Tables(spark, root)
    return build_purge_usage_orphans(t.messages, t.message_usages,
                                     purge_cutoff(as_of, retention_days))


PURGE_USAGE_ORPHANS_SQL = """
SELECT u.message_id, count(*) AS kept_rows, CAST(sum(coalesce(u.units_sent, 0)) AS BIGINT) AS kept_units
FROM message_usages u
WHERE u.created_date >= TIMESTAMP '2024-01-21 00:00:00'
  AND u.message_id IN (SELECT message_id FROM messages WHERE date < TIMESTAMP '2024-01-21 00:00:00')
GROUP BY u.message_id
"""


def build_purge_shared_settings(messages: DataFrame, cutoff: datetime) -> DataFrame:
    gone = doomed("date", cutoff)
    return (messages.where(F.col("message_setting_id").isNotNull())
            .groupBy("message_setting_id")
            .agg(F.count_if(gone).alias("doomed_messages"),
                 F.count_if(~gone).alias("surviving_messages"))
            .where((F.col("doomed_messages") > 0) & (F.col("surviving_messages") > 0)))


def purge_shared_settings(spark: SparkSession, root: str, as_of: datetime = AS_OF,
                          retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Setting records the purge deletes although surviving messages still point to them."""
    return build_purge_shared_settings(Tables(spark, root).messages,
                                       purge_cutoff(as_of, retention_days))


PURGE_SHARED_SETTINGS_SQL = """
SELECT message_setting_id,
       count(*) FILTER (WHERE date < TIMESTAMP '2024-01-21 00:00:00') AS doomed_messages,
       count(*) FILTER (WHERE date >= TIMESTAMP '2024-01-21 00:00:00' OR date IS NULL) AS surviving_messages
FROM messages WHERE message_setting_id IS NOT NULL
GROUP BY 1
HAVING doomed_messages > 0 AND surviving_messages > 0
"""


def survivors_schema_check(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read a purge output folder back with the declared schemas."""
    return {name: spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
            for name in ("messages", "destinations", "message_usages")}


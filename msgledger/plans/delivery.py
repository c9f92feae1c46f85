"""Delivery analytics over messages and their destinations.

One bulk message can own a tenth of all destinations.  Every job here therefore
reduces destinations per ``message_id`` (and per status where needed) before it
joins messages: map-side partial aggregation turns the hot message into a handful
of rows per task, so no join or final aggregate receives it whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgledger.functions.text import fold_address, mail_domain
from msgledger.sources.tables import Tables

# Delivery statuses that count as reaching the recipient, and as failing to.
DELIVERED = ("Delivered", "Opened")
BOUNCED = ("Bounced", "Failed")


def destinations_per_message(destinations: DataFrame) -> DataFrame:
    """Destination, delivered and bounced counts per message_id."""
    return destinations.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("destinations"),
        F.count_if(F.col("status").isin(*DELIVERED)).alias("delivered"),
        F.count_if(F.col("status").isin(*BOUNCED)).alias("bounced"))


def build_daily_message_volume(messages: DataFrame, destinations: DataFrame) -> DataFrame:
    per_message = destinations.groupBy("message_id").agg(F.count(F.lit(1)).alias("dests"))
    sent = (messages.where(F.col("date").isNotNull())
            .select("message_id", F.to_date("date").alias("day"), "message_type",
                    fold_address("sender_address").alias("sender")))
    per_sender = (sent.join(per_message, "message_id", "left")
                  .groupBy("day", "message_type", "sender")
                  .agg(F.count(F.lit(1)).alias("messages"),
                       F.sum(F.coalesce("dests", F.lit(0))).alias("destinations")))
    return (per_sender.groupBy("day", "message_type")
            .agg(F.sum("messages").cast("long").alias("messages"),
                 F.count("sender").alias("senders"),
                 F.sum("destinations").cast("long").alias("destinations")))


def daily_message_volume(spark: SparkSession, root: str) -> DataFrame:
    """Messages, distinct folded senders and destinations per send day and message type."""
    t = Tables(spark, root)
    return build_daily_message_volume(t.messages, t.destinations)


DAILY_MESSAGE_VOLUME_SQL = """
WITH d AS (SELECT message_id, count(*) AS n FROM destinations GROUP BY message_id)
SELECT CAST(m.date AS DATE) AS day, m.message_type, count(*) AS messages,
       count(DISTINCT lower(rtrim(m.sender_address))) AS senders,
       CAST(coalesce(sum(d.n), 0) AS BIGINT) AS destinations
FROM messages m LEFT JOIN d ON d.message_id = m.message_id
WHERE m.date IS NOT NULL
GROUP BY 1, 2
"""


def build_delivery_status_summary(destinations: DataFrame, messages: DataFrame) -> DataFrame:
    per_message = destinations.groupBy("message_id", "status").agg(F.count(F.lit(1)).alias("n"))
    counts = (per_message.join(messages.select("message_id", "message_type"), "message_id")
              .groupBy("message_type", "status")
              .agg(F.sum("n").cast("long").alias("destinations")))
    # The share window runs over the (type, status) counts, a result of a few dozen rows.
    per_type = Window.partitionBy("message_type")
    return counts.withColumn(
        "share", F.col("destinations") / F.sum("destinations").over(per_type))


def delivery_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Destinations per message type and delivery status, with each status's share of its type."""
    t = Tables(spark, root)
    return build_delivery_status_summary(t.destinations, t.messages)


DELIVERY_STATUS_SUMMARY_SQL = """
WITH c AS (
  SELECT m.message_type, d.status, count(*) AS destinations
  FROM destinations d JOIN messages m ON m.message_id = d.message_id
  GROUP BY 1, 2
)
SELECT message_type, status, destinations,
       destinations::DOUBLE / sum(destinations) OVER (PARTITION BY message_type) AS share
FROM c
"""


def build_fanout_distribution(messages: DataFrame, destinations: DataFrame) -> DataFrame:
    per_message = destinations.groupBy("message_id").agg(F.count(F.lit(1)).alias("n"))
    return (messages.select("message_id").join(per_message, "message_id", "left")
            .groupBy(F.coalesce("n", F.lit(0)).cast("long").alias("fanout"))
            .agg(F.count(F.lit(1)).alias("messages")))


def fanout_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many messages have each number of destinations, zero included."""
    t = Tables(spark, root)
    return build_fanout_distribution(t.messages, t.destinations)


FANOUT_DISTRIBUTION_SQL = """
WITH d AS (SELECT message_id, count(*) AS n FROM destinations GROUP BY message_id)
SELECT CAST(coalesce(d.n, 0) AS BIGINT) AS fanout, count(*) AS messages
FROM messages m LEFT JOIN d ON d.message_id = m.message_id
GROUP BY 1
"""


def build_largest_mailings(messages: DataFrame, destinations: DataFrame, k: int = 20) -> DataFrame:
    top = (destinations_per_message(destinations)
           .join(messages.select("message_id", "sender_address", "date"), "message_id")
           .orderBy(F.desc("destinations"), F.asc("message_id"))
           .limit(k))
    order = Window.orderBy(F.desc("destinations"), F.asc("message_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "message_id",
                      "sender_address", "date", "destinations", "delivered", "bounced")


def largest_mailings(spark: SparkSession, root: str) -> DataFrame:
    """The twenty messages with the most destinations, with delivered and bounced counts."""
    t = Tables(spark, root)
    return build_largest_mailings(t.messages, t.destinations)


LARGEST_MAILINGS_SQL = """
WITH d AS (
  SELECT message_id, count(*) AS destinations,
         count(*) FILTER (WHERE status IN ('Delivered', 'Opened')) AS delivered,
         count(*) FILTER (WHERE status IN ('Bounced', 'Failed')) AS bounced
  FROM destinations GROUP BY message_id
)
SELECT CAST(row_number() OVER (ORDER BY d.destinations DESC, d.message_id ASC) AS INTEGER) AS rank,
       d.message_id, m.sender_address, m.date, d.destinations, d.delivered, d.bounced
FROM d JOIN messages m ON m.message_id = d.message_id
QUALIFY rank <= 20
"""


def build_recipient_domains(destinations: DataFrame) -> DataFrame:
    return (destinations.groupBy(mail_domain("recipient_address").alias("domain"))
            .agg(F.count(F.lit(1)).alias("destinations"),
                 F.count_if(F.col("status").isin(*BOUNCED)).alias("bounced")))


def recipient_domains(spark: SparkSession, root: str) -> DataFrame:
    """Destinations and bounces per recipient mail domain (no domain: one NULL group)."""
    return build_recipient_domains(Tables(spark, root).destinations)


RECIPIENT_DOMAINS_SQL = """
SELECT CASE WHEN strpos(recipient_address, '@') > 0
            THEN lower(trim(regexp_extract(recipient_address, '@([^@]*)$', 1))) END AS domain,
       count(*) AS destinations,
       count(*) FILTER (WHERE status IN ('Bounced', 'Failed')) AS bounced
FROM destinations GROUP BY 1
"""


def build_late_messages(messages: DataFrame, threshold_hours: int = 24) -> DataFrame:
    delay_us = F.timestamp_diff("MICROSECOND", F.col("date"), F.col("received_at"))
    return (messages
            .where(F.col("date").isNotNull()
                   & (F.col("received_at") > F.col("date") + F.make_dt_interval(
                       hours=F.lit(threshold_hours))))
            .select("message_id", "date", "received_at",
                    (delay_us / F.lit(3_600_000_000.0)).alias("delay_hours")))


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages ingested more than a day after they were sent, with the delay in hours."""
    return build_late_messages(Tables(spark, root).messages)


LATE_MESSAGES_SQL = """
SELECT message_id, date, received_at,
       epoch_us(received_at - date) / 3600000000.0 AS delay_hours
FROM messages
WHERE date IS NOT NULL AND received_at > date + INTERVAL 24 HOUR
"""


def build_orphan_destinations(destinations: DataFrame, messages: DataFrame) -> DataFrame:
    return (destinations.groupBy("message_id").agg(F.count(F.lit(1)).alias("destinations"))
            .join(messages.select("message_id"), "message_id", "left_anti"))


def orphan_destinations(spark: SparkSession, root: str) -> DataFrame:
    """Destination counts per message_id that matches no message."""
    t = Tables(spark, root)
    return build_orphan_destinations(t.destinations, t.messages)


ORPHAN_DESTINATIONS_SQL = """
SELECT message_id, count(*) AS destinations FROM destinations d
WHERE NOT EXISTS (SELECT 1 FROM messages m WHERE m.message_id = d.message_id)
GROUP BY message_id
"""

"""Usage reporting: what each user, sender and account sent and was billed for.

Usage records carry their own ``created_date``; the report month is always taken
on that date, not on the message's send date.  Usage is first reduced per
message (one row per message and period), then joined to its message, so the
join never sees repeated usage rows and a bulk sender collapses to one row per
task before any shuffle on the sender.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgledger.functions.periods import AS_OF, in_window, report_window
from msgledger.functions.text import fold_address
from msgledger.sources.tables import Tables


def accepted_usage(usages: DataFrame, start: datetime | None = None,
                   end: datetime | None = None) -> DataFrame:
    """Usage rows that bill: ``is_rejected`` false (true and NULL are out).

    With bounds, only rows whose own ``created_date`` lies inside them.
    """
    cond = F.col("is_rejected") == F.lit(False)
    if start is not None:
        cond = cond & in_window(F.col("created_date"), start, end)
    else:
        cond = cond & F.col("created_date").isNotNull()
    return usages.where(cond)


def sender_of(messages: DataFrame) -> DataFrame:
    """message_id and the folded sender address of every message."""
    return messages.select("message_id", fold_address("sender_address").alias("sender"))


def units_per_sender(messages: DataFrame, usages: DataFrame, start: datetime,
                     end: datetime) -> DataFrame:
    """Accepted units and distinct messages per folded sender (NULL sender kept as a group)."""
    per_message = (accepted_usage(usages, start, end)
                   .groupBy("message_id")
                   .agg(F.sum(F.coalesce("units_sent", F.lit(0))).alias("units")))
    return (per_message.join(sender_of(messages), "message_id")
            .groupBy("sender")
            .agg(F.sum("units").alias("total_units"),
                 F.count(F.lit(1)).alias("messages")))


def build_usage_by_user(users: DataFrame, accounts: DataFrame, messages: DataFrame,
                        usages: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    start, end = report_window(as_of)
    totals = (units_per_sender(messages, usages, start, end)
              .where(F.col("sender").isNotNull())
              .select(F.col("sender").alias("address_key"), "total_units"))
    listed = (users.select("user_id", "address", F.col("name").alias("user_name"),
                           "customer_id", fold_address("address").alias("address_key"))
              .join(accounts.select("customer_id", F.col("name").alias("account_name")),
                    "customer_id"))
    return (listed.join(totals, "address_key", "left")
            .select("user_id", "address", "user_name",
                    F.coalesce("account_name", F.lit("")).alias("customer_name"),
                    F.coalesce("total_units", F.lit(0)).cast("long").alias("total_units")))


def usage_by_user(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """Accepted units each portal user sent in the report month, zero when none.

    Every user of an existing account is listed; users sharing an address each
    get the address's whole sum.
    """
    t = Tables(spark, root)
    return build_usage_by_user(t.portal_users, t.accounts, t.messages, t.message_usages, as_of)


USAGE_BY_USER_SQL = """
WITH acc AS (
  SELECT lower(rtrim(m.sender_address)) AS k, coalesce(u.units_sent, 0) AS units
  FROM message_usages u JOIN messages m ON m.message_id = u.message_id
  WHERE u.is_rejected = false
    AND u.created_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-01-31 23:59:59'
), tot AS (SELECT k, sum(units) AS total FROM acc WHERE k IS NOT NULL GROUP BY k)
SELECT p.user_id, p.address, p.name AS user_name, coalesce(a.name, '') AS customer_name,
       CAST(coalesce(t.total, 0) AS BIGINT) AS total_units
FROM portal_users p
JOIN accounts a ON a.customer_id = p.customer_id
LEFT JOIN tot t ON t.k = lower(rtrim(p.address))
"""


def build_monthly_volume(messages: DataFrame, usages: DataFrame,
                         as_of: datetime = AS_OF) -> DataFrame:
    start, end = report_window(as_of)
    usage_rows = (usages.where(in_window(F.col("created_date"), start, end))
                  .agg(F.count(F.lit(1)).alias("usage_rows")))
    message_rows = (messages.where(in_window(F.col("date"), start, end))
                    .agg(F.count(F.lit(1)))).scalar()
    return usage_rows.select("usage_rows", message_rows.alias("messages"))


def monthly_volume(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """Usage rows and messages of the report month, rejected usage included; one row."""
    t = Tables(spark, root)
    return build_monthly_volume(t.messages, t.message_usages, as_of)


MONTHLY_VOLUME_SQL = """
SELECT
  (SELECT count(*) FROM message_usages
    WHERE created_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-01-31 23:59:59') AS usage_rows,
  (SELECT count(*) FROM messages
    WHERE date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-01-31 23:59:59') AS messages
"""


def build_top_senders(messages: DataFrame, usages: DataFrame, as_of: datetime = AS_OF,
                      k: int = 10) -> DataFrame:
    start, end = report_window(as_of)
    top = (units_per_sender(messages, usages, start, end)
           .where(F.col("sender").isNotNull())
           .orderBy(F.desc("total_units"), F.asc("sender"))
           .limit(k))
    # The window runs over the k rows the top-k already gathered, never over the table.
    order = Window.orderBy(F.desc("total_units"), F.asc("sender"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "sender", F.col("total_units").cast("long").alias("total_units"),
                      "messages")


def top_senders(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """The ten folded sender addresses with the most accepted units in the report month."""
    t = Tables(spark, root)
    return build_top_senders(t.messages, t.message_usages, as_of)


TOP_SENDERS_SQL = """
WITH acc AS (
  SELECT lower(rtrim(m.sender_address)) AS sender, u.message_id, coalesce(u.units_sent, 0) AS units
  FROM message_usages u JOIN messages m ON m.message_id = u.message_id
  WHERE u.is_rejected = false
    AND u.created_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-01-31 23:59:59'
    AND m.sender_address IS NOT NULL
), g AS (
  SELECT sender, CAST(sum(units) AS BIGINT) AS total_units, count(DISTINCT message_id) AS messages
  FROM acc GROUP BY sender
)
SELECT CAST(row_number() OVER (ORDER BY total_units DESC, sender ASC) AS INTEGER) AS rank,
       sender, total_units, messages
FROM g QUALIFY rank <= 10
"""


def build_unattributed_usage(messages: DataFrame, usages: DataFrame, users: DataFrame,
                             as_of: datetime = AS_OF) -> DataFrame:
    start, end = report_window(as_of)
    known = users.select(fold_address("address").alias("sender")).distinct()
    return (units_per_sender(messages, usages, start, end)
            .join(known, "sender", "left_anti")
            .select("sender", F.col("total_units").cast("long").alias("units"), "messages"))


def unattributed_usage(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """Accepted report-month units from senders that are no portal user (NULL sender one group)."""
    t = Tables(spark, root)
    return build_unattributed_usage(t.messages, t.message_usages, t.portal_users, as_of)


UNATTRIBUTED_USAGE_SQL = """
WITH acc AS (
  SELECT lower(rtrim(m.sender_address)) AS sender, u.message_id, coalesce(u.units_sent, 0) AS units
  FROM message_usages u JOIN messages m ON m.message_id = u.message_id
  WHERE u.is_rejected = false
    AND u.created_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-01-31 23:59:59'
)
SELECT sender, CAST(sum(units) AS BIGINT) AS units, count(DISTINCT message_id) AS messages
FROM acc
WHERE sender IS NULL OR sender NOT IN (SELECT lower(rtrim(address)) FROM portal_users)
GROUP BY sender
"""


def _accepted_per_message_month(usages: DataFrame) -> DataFrame:
    return (accepted_usage(usages)
            .groupBy("message_id",
                     F.year("created_date").alias("year"),
                     F.month("created_date").alias("month"))
            .agg(F.sum(F.coalesce("units_sent", F.lit(0))).alias("units"),
                 F.count(F.lit(1)).alias("usage_rows")))


def build_units_by_customer_month(accounts: DataFrame, users: DataFrame,
                                  messages: DataFrame, usages: DataFrame) -> DataFrame:
    per_sender = (_accepted_per_message_month(usages)
                  .join(sender_of(messages), "message_id")
                  .where(F.col("sender").isNotNull())
                  .groupBy("sender", "year", "month")
                  .agg(F.sum("units").alias("units"), F.sum("usage_rows").alias("usage_rows")))
    owners = (users.select(fold_address("address").alias("sender"), "customer_id")
              .join(accounts.select("customer_id"), "customer_id")
              .distinct())
    return (per_sender.join(owners, "sender")
            .groupBy("customer_id", "year", "month")
            .agg(F.sum("units").cast("long").alias("units"),
                 F.sum("usage_rows").cast("long").alias("usage_rows")))


def units_by_customer_month(spark: SparkSession, root: str) -> DataFrame:
    """Accepted units per account and calendar month, through the sender's portal users."""
    t = Tables(spark, root)
    return build_units_by_customer_month(t.accounts, t.portal_users, t.messages, t.message_usages)


UNITS_BY_CUSTOMER_MONTH_SQL = """
WITH acc AS (
  SELECT lower(rtrim(m.sender_address)) AS sender, year(u.created_date) AS year,
         month(u.created_date) AS month, coalesce(u.units_sent, 0) AS units
  FROM message_usages u JOIN messages m ON m.message_id = u.message_id
  WHERE u.is_rejected = false AND u.created_date IS NOT NULL
), owners AS (
  SELECT DISTINCT lower(rtrim(p.address)) AS sender, p.customer_id
  FROM portal_users p JOIN accounts a ON a.customer_id = p.customer_id
)
SELECT o.customer_id, CAST(acc.year AS INTEGER) AS year, CAST(acc.month AS INTEGER) AS month,
       CAST(sum(acc.units) AS BIGINT) AS units, count(*) AS usage_rows
FROM acc JOIN owners o ON o.sender = acc.sender
GROUP BY 1, 2, 3
"""


def build_monthly_active_senders(messages: DataFrame, usages: DataFrame) -> DataFrame:
    per_sender = (_accepted_per_message_month(usages)
                  .join(sender_of(messages), "message_id")
                  .where(F.col("sender").isNotNull())
                  .groupBy("year", "month", "sender")
                  .agg(F.sum("units").alias("units")))
    return (per_sender.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("senders"),
                 F.sum("units").cast("long").alias("units"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "senders", "units"))


def monthly_active_senders(spark: SparkSession, root: str) -> DataFrame:
    """Distinct senders with accepted usage, and their units, per calendar month."""
    t = Tables(spark, root)
    return build_monthly_active_senders(t.messages, t.message_usages)


MONTHLY_ACTIVE_SENDERS_SQL = """
SELECT CAST(year(u.created_date) AS INTEGER) AS year, CAST(month(u.created_date) AS INTEGER) AS month,
       count(DISTINCT lower(rtrim(m.sender_address))) AS senders,
       CAST(sum(coalesce(u.units_sent, 0)) AS BIGINT) AS units
FROM message_usages u JOIN messages m ON m.message_id = u.message_id
WHERE u.is_rejected = false AND u.created_date IS NOT NULL AND m.sender_address IS NOT NULL
GROUP BY 1, 2
"""


def build_rejection_rate_by_type(messages: DataFrame, usages: DataFrame,
                                 as_of: datetime = AS_OF) -> DataFrame:
    start, end = report_window(as_of)
    per_message = (usages.where(in_window(F.col("created_date"), start, end))
                   .groupBy("message_id")
                   .agg(F.count(F.lit(1)).alias("usage_rows"),
                        F.count_if(F.col("is_rejected")).alias("rejected"),
                        F.count_if(F.col("is_rejected").isNull()).alias("unknown")))
    by_type = (per_message.join(messages.select("message_id", "message_type"), "message_id")
               .groupBy("message_type")
               .agg(F.sum("usage_rows").cast("long").alias("usage_rows"),
                    F.sum("rejected").cast("long").alias("rejected"),
                    F.sum("unknown").cast("long").alias("unknown")))
    known = F.col("usage_rows") - F.col("unknown")
    return by_type.withColumn(
        "rejected_share",
        F.when(known != 0, F.col("rejected").cast("double") / known))


def rejection_rate_by_type(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """Share of report-month usage rows rejected, per message type."""
    t = Tables(spark, root)
    return build_rejection_rate_by_type(t.messages, t.message_usages, as_of)


REJECTION_RATE_BY_TYPE_SQL = """
WITH g AS (
  SELECT m.message_type, count(*) AS usage_rows,
         count(*) FILTER (WHERE u.is_rejected) AS rejected,
         count(*) FILTER (WHERE u.is_rejected IS NULL) AS unknown
  FROM message_usages u JOIN messages m ON m.message_id = u.message_id
  WHERE u.created_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-01-31 23:59:59'
  GROUP BY m.message_type
)
SELECT message_type, usage_rows, rejected, unknown,
       CASE WHEN usage_rows - unknown <> 0 THEN rejected::DOUBLE / (usage_rows - unknown) END AS rejected_share
FROM g
"""


def accepted_units_per_sender_day(messages: DataFrame, usages: DataFrame) -> DataFrame:
    """Accepted units per folded sender and calendar day of the usage record.

    Usage is summed per message and day before the join to its message, and per
    sender and day after it, so a bulk sender ends as one row per day.
    """
    per_message_day = (accepted_usage(usages)
                       .groupBy("message_id", F.to_date("created_date").alias("day"))
                       .agg(F.sum(F.coalesce("units_sent", F.lit(0))).alias("units")))
    return (per_message_day.join(sender_of(messages), "message_id")
            .where(F.col("sender").isNotNull())
            .groupBy("sender", "day").agg(F.sum("units").alias("units")))


def build_billing_reconciliation(periods: DataFrame, users: DataFrame, messages: DataFrame,
                                 usages: DataFrame) -> DataFrame:
    """Each live billing period's recorded units beside the accepted units its user sent.

    A period covers the calendar days from its start date's day through its end
    date's day; the user's sends are those from the user's folded address (users
    sharing an address each see the address's whole sum).  Periods are expanded
    into the months they touch and joined with the daily sums on (sender, month),
    so each period meets at most a month of days and no sender's history is
    paired with all of its periods.  A period meeting no sends keeps one row
    through the outer joins and gets zero.
    """
    daily = accepted_units_per_sender_day(messages, usages).select(
        F.col("sender").alias("d_sender"), F.trunc("day", "month").alias("d_month"), "day", "units")
    start_day, end_day = F.to_date("start_date"), F.to_date("end_date")
    months = F.when(end_day >= start_day, F.sequence(
        F.trunc(start_day, "month"), F.trunc(end_day, "month"), F.expr("INTERVAL 1 MONTH")))
    period_cols = ["plan_usage_id", "user_id", "start_date", "end_date", "recorded_units"]
    expanded = (periods.where(~F.coalesce(F.col("is_deleted"), F.lit(False)))
                .join(users.select("user_id", fold_address("address").alias("sender")), "user_id")
                .select("plan_usage_id", "user_id", "start_date", "end_date",
                        F.col("units_sent").alias("recorded_units"), "sender",
                        start_day.alias("start_day"), end_day.alias("end_day"),
                        F.explode_outer(months).alias("month")))
    covered = ((F.col("sender") == F.col("d_sender")) & (F.col("month") == F.col("d_month"))
               & F.col("day").between(F.col("start_day"), F.col("end_day")))
    totals = (expanded.join(daily, covered, "left")
              .groupBy(*period_cols)
              .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("accepted_units")))
    return totals.withColumn(
        "unrecorded_units", (F.col("accepted_units") - F.col("recorded_units")).cast("long"))


def billing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Units recorded on each live billing period against the accepted units actually sent."""
    t = Tables(spark, root)
    return build_billing_reconciliation(t.plan_usage, t.portal_users, t.messages, t.message_usages)


BILLING_RECONCILIATION_SQL = """
WITH sent AS (
  SELECT lower(rtrim(m.sender_address)) AS k, CAST(u.created_date AS DATE) AS day,
         sum(coalesce(u.units_sent, 0)) AS units
  FROM message_usages u JOIN messages m ON m.message_id = u.message_id
  WHERE u.is_rejected = false AND m.sender_address IS NOT NULL
  GROUP BY 1, 2
)
SELECT p.plan_usage_id, p.user_id, p.start_date, p.end_date, p.units_sent AS recorded_units,
       CAST(coalesce(sum(s.units), 0) AS BIGINT) AS accepted_units,
       CAST(coalesce(sum(s.units), 0) - p.units_sent AS BIGINT) AS unrecorded_units
FROM plan_usage p
JOIN portal_users pu ON pu.user_id = p.user_id
LEFT JOIN sent s ON s.k = lower(rtrim(pu.address))
  AND s.day BETWEEN CAST(p.start_date AS DATE) AND CAST(p.end_date AS DATE)
WHERE NOT coalesce(p.is_deleted, false)
GROUP BY p.plan_usage_id, p.user_id, p.start_date, p.end_date, p.units_sent
"""

"""Movements over time: unusual sending days of an account, and subscriptions gained and lost."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgledger.functions.periods import AS_OF, add_months, first_of_month, ts_lit
from msgledger.functions.text import fold_address
from msgledger.sources.tables import Tables

MIN_RECIPIENTS = 10      # fewer recipients on a day are no spike
SPIKE_FACTOR = 3         # times the usual number that a spike exceeds
HISTORY_DAYS = 28        # calendar days before a day that say what is usual


def recipients_per_day(messages: DataFrame, destinations: DataFrame) -> DataFrame:
    """Recipients each folded sender reached on each send day."""
    per_message = destinations.groupBy("message_id").agg(F.count(F.lit(1)).alias("recipients"))
    sent = (messages.where(F.col("date").isNotNull() & F.col("sender_address").isNotNull())
            .select("message_id", fold_address("sender_address").alias("sender"),
                    F.to_date("date").alias("day")))
    return sent.join(per_message, "message_id").groupBy("sender", "day").agg(
        F.sum("recipients").alias("recipients"))


def build_sending_spikes(messages: DataFrame, destinations: DataFrame,
                         min_recipients: int = MIN_RECIPIENTS, factor: float = SPIKE_FACTOR,
                         history_days: int = HISTORY_DAYS) -> DataFrame:
    daily = recipients_per_day(messages, destinations)
    # One row per sender and day, so a window holds no more rows than the calendar has days.
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    before = Window.partitionBy("sender").orderBy(number).rangeBetween(-history_days, -1)
    past = F.coalesce(F.sum("recipients").over(before), F.lit(0))
    first_day = daily.agg(F.min("day")).scalar()
    return (daily.withColumn("past", past)
            .where((F.col("recipients") >= min_recipients)
                   & (F.col("recipients") * history_days > F.col("past") * factor)
                   & (F.col("day") >= F.date_add(first_day, history_days)))
            .select("sender", "day", "recipients", (F.col("past") / history_days).alias("usual")))


def sending_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a sender reached far more recipients than in the weeks before.

    The first ``HISTORY_DAYS`` days of the data only serve as history.
    """
    t = Tables(spark, root)
    return build_sending_spikes(t.messages, t.destinations)


SENDING_SPIKES_SQL = """
WITH daily AS (
  SELECT lower(rtrim(m.sender_address, ' ')) AS sender, CAST(m.date AS DATE) AS day, count(*) AS recipients
  FROM messages m JOIN destinations d ON d.message_id = m.message_id
  WHERE m.date IS NOT NULL AND m.sender_address IS NOT NULL GROUP BY 1, 2)
SELECT * FROM (
  SELECT a.sender, a.day, a.recipients,
         coalesce((SELECT sum(b.recipients) FROM daily b
                   WHERE b.sender = a.sender AND b.day BETWEEN a.day - 28 AND a.day - 1), 0) / 28.0 AS usual
  FROM daily a)
WHERE recipients >= 10 AND recipients > 3 * usual AND day >= (SELECT min(day) FROM daily) + 28
"""


def months_in_service(usage: DataFrame, instances: DataFrame, plans: DataFrame,
                      until: datetime) -> DataFrame:
    """Distinct (plan_id, instance, month) that a billing period touches before ``until``."""
    periods = (usage.where(~F.coalesce("is_deleted", F.lit(False)) & (F.col("start_date") <= F.col("end_date"))
                           & (F.col("start_date") < ts_lit(until)))
               .select("customer_plan_instance_id",
                       F.trunc(F.to_date("start_date"), "month").alias("first"),
                       F.least(F.trunc(F.to_date("end_date"), "month"),
                               F.lit(add_months(until, -1).date())).alias("last")))
    owned = (periods.join(instances.select("customer_plan_instance_id", "customer_plan_id"),
                          "customer_plan_instance_id")
             .join(plans.select("customer_plan_id", "plan_id"), "customer_plan_id"))
    return owned.select("plan_id", "customer_plan_instance_id", F.explode(
        F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")).distinct()


def build_subscription_movements(usage: DataFrame, instances: DataFrame, plans: DataFrame,
                                 as_of: datetime = AS_OF) -> DataFrame:
    until = first_of_month(as_of)
    served = months_in_service(usage, instances, plans, until)
    own = Window.partitionBy("plan_id", "customer_plan_instance_id").orderBy("month")
    near = served.select("plan_id", "month", F.lag("month").over(own).alias("before"),
                         F.lead("month").over(own).alias("after"))
    following = F.add_months("month", 1)
    started = F.col("before").isNull()
    returned = F.coalesce(F.col("before") < F.add_months("month", -1), F.lit(False))
    lapsed = F.coalesce(F.col("after") > following, F.lit(True)) & (following < F.lit(until.date()))

    def event(month, **flags):
        return F.struct(month.alias("month"), *[F.coalesce(flags.get(n, F.lit(False)), F.lit(False)).cast("int").alias(n)
                                                for n in ("in_service", "started", "returned", "lapsed")])

    events = near.select("plan_id", F.explode(F.array(
        event(F.col("month"), in_service=F.lit(True), started=started, returned=returned),
        event(following, lapsed=lapsed))).alias("e")).where("e.in_service + e.lapsed > 0")
    return events.groupBy(F.col("e.month").alias("month"), "plan_id").agg(
        *[F.sum(f"e.{n}").alias(n) for n in ("in_service", "started", "returned", "lapsed")])


def subscription_movements(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """Plan instances in service, started, returned and lapsed per complete month and plan."""
    t = Tables(spark, root)
    return build_subscription_movements(t.plan_usage, t.plan_instances, t.customer_plans, as_of)


SUBSCRIPTION_MOVEMENTS_SQL = """
WITH months AS (SELECT unnest(generate_series(
    (SELECT date_trunc('month', min(start_date)) FROM plan_usage), TIMESTAMP '2024-01-01', INTERVAL 1 MONTH)) AS m),
served AS (
  SELECT DISTINCT CAST(m AS DATE) AS month, c.plan_id, i.customer_plan_instance_id AS id
  FROM months JOIN plan_usage u ON u.start_date < m + INTERVAL 1 MONTH AND u.end_date >= m AND u.start_date <= u.end_date
  JOIN plan_instances i USING (customer_plan_instance_id) JOIN customer_plans c USING (customer_plan_id)
  WHERE u.is_deleted IS NOT TRUE),
here AS (
  SELECT month, plan_id, 1 AS in_service,
    NOT EXISTS (SELECT 1 FROM served p WHERE p.id = s.id AND p.plan_id IS NOT DISTINCT FROM s.plan_id AND p.month < s.month) AS started,
    EXISTS (SELECT 1 FROM served p WHERE p.id = s.id AND p.plan_id IS NOT DISTINCT FROM s.plan_id
            AND p.month = s.month - INTERVAL 1 MONTH) AS stayed, 0 AS lapsed
  FROM served s
  UNION ALL
  SELECT CAST(month + INTERVAL 1 MONTH AS DATE), plan_id, 0, false, true, 1 FROM served s
  WHERE month < DATE '2024-01-01' AND NOT EXISTS (
    SELECT 1 FROM served n WHERE n.id = s.id AND n.plan_id IS NOT DISTINCT FROM s.plan_id
    AND n.month = s.month + INTERVAL 1 MONTH))
SELECT month, plan_id, CAST(sum(in_service) AS BIGINT) AS in_service, count(*) FILTER (WHERE started) AS started,
       count(*) FILTER (WHERE NOT started AND NOT stayed) AS returned, CAST(sum(lapsed) AS BIGINT) AS lapsed
FROM here GROUP BY ALL
"""

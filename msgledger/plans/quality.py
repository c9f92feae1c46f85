"""Data-quality checks: redelivered rows, broken references and colliding keys.

These are the conditions the service's jobs silently depend on (a usage row
without its message never bills, a period without its user is never renewed),
reported as tables so they can be watched and repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.functions.text import fold_address
from msgledger.operators.ids import assign_dense_ids
from msgledger.session import WorkSets, output_dir
from msgledger.sources.tables import Tables

USAGE_COLUMNS = ("message_id", "created_date", "units_sent", "is_rejected")


def exists_marker(df: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct values of ``key`` with a true marker column, for left-join existence tests."""
    return df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(name, F.lit(True))


def build_duplicate_usage_rows(usages: DataFrame) -> DataFrame:
    return (usages.groupBy(*USAGE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def duplicate_usage_rows(spark: SparkSession, root: str) -> DataFrame:
    """Usage rows delivered more than once (all four columns equal, NULL equal to NULL)."""
    return build_duplicate_usage_rows(Tables(spark, root).message_usages)


DUPLICATE_USAGE_ROWS_SQL = """
SELECT message_id, created_date, units_sent, is_rejected, count(*) AS copies
FROM message_usages GROUP BY ALL HAVING count(*) >= 2
"""


def classify_usage(usages: DataFrame, messages: DataFrame) -> DataFrame:
    """Usage rows with the first reason they cannot be billed, NULL when they can."""
    known = exists_marker(messages, "message_id", "has_message")
    return (usages.join(known, "message_id", "left")
            .withColumn("reason",
                        F.when(F.col("has_message").isNull(), F.lit("no_message"))
                        .when(F.col("units_sent").isNull(), F.lit("no_units"))
                        .when(F.col("is_rejected").isNull(), F.lit("no_flag")))
            .select(*USAGE_COLUMNS, "reason"))


def build_quarantine(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("reason").isNotNull())
            .groupBy(*USAGE_COLUMNS, "reason")
            .agg(F.count(F.lit(1)).alias("copies")))


def split_usage(usages: DataFrame, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(billable rows as they are, quarantine of distinct bad rows with reason and copies)."""
    classified = classify_usage(usages, messages)
    good = classified.where(F.col("reason").isNull()).select(*USAGE_COLUMNS)
    return good, build_quarantine(classified)


def quarantine_usage_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write billable usage rows and the quarantine to a fresh folder; return the quarantine.

    The classified rows are stored once, so both writes share one scan and
    one join instead of repeating them.
    """
    t = Tables(spark, root)
    out = output_dir(spark, root, out_dir, "usage-quarantine")
    classified = WorkSets(spark, "quarantine").store(classify_usage(t.message_usages, t.messages))
    classified.where(F.col("reason").isNull()).select(*USAGE_COLUMNS) \
        .write.mode("errorifexists").parquet(f"{out}/billable_usage")
    build_quarantine(classified).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


QUARANTINE_USAGE_ROWS_SQL = """
SELECT u.message_id, u.created_date, u.units_sent, u.is_rejected,
       CASE WHEN NOT EXISTS (SELECT 1 FROM messages m WHERE m.message_id = u.message_id) THEN 'no_message'
            WHEN u.units_sent IS NULL THEN 'no_units'
            ELSE 'no_flag' END AS reason,
       count(*) AS copies
FROM message_usages u
WHERE NOT EXISTS (SELECT 1 FROM messages m WHERE m.message_id = u.message_id)
   OR u.units_sent IS NULL OR u.is_rejected IS NULL
GROUP BY ALL
"""


def build_periods_without_parent(usage: DataFrame, instances: DataFrame,
                                 users: DataFrame) -> DataFrame:
    return (usage.select("plan_usage_id", "customer_plan_instance_id", "user_id")
            .join(exists_marker(instances, "customer_plan_instance_id", "has_instance"),
                  "customer_plan_instance_id", "left")
            .join(exists_marker(users, "user_id", "has_user"), "user_id", "left")
            .select("plan_usage_id",
                    F.col("has_instance").isNull().alias("missing_instance"),
                    F.col("has_user").isNull().alias("missing_user"))
            .where(F.col("missing_instance") | F.col("missing_user")))


def periods_without_parent(spark: SparkSession, root: str) -> DataFrame:
    """Billing periods whose plan instance or user does not exist, saying which."""
    t = Tables(spark, root)
    return build_periods_without_parent(t.plan_usage, t.plan_instances, t.portal_users)


PERIODS_WITHOUT_PARENT_SQL = """
SELECT plan_usage_id, missing_instance, missing_user FROM (
  SELECT pu.plan_usage_id,
         NOT EXISTS (SELECT 1 FROM plan_instances i
                     WHERE i.customer_plan_instance_id = pu.customer_plan_instance_id) AS missing_instance,
         NOT EXISTS (SELECT 1 FROM portal_users u WHERE u.user_id = pu.user_id) AS missing_user
  FROM plan_usage pu)
WHERE missing_instance OR missing_user
"""


def build_users_without_account(users: DataFrame, accounts: DataFrame) -> DataFrame:
    return (users.select("user_id", "customer_id")
            .join(exists_marker(accounts, "customer_id", "has_account"), "customer_id", "left")
            .where(F.col("has_account").isNull())
            .select("user_id", "customer_id",
                    F.when(F.col("customer_id").isNull(), F.lit("no_customer"))
                    .otherwise(F.lit("unknown_customer")).alias("reason")))


def users_without_account(spark: SparkSession, root: str) -> DataFrame:
    """Portal users left out of the usage report: no customer, or an unknown one."""
    t = Tables(spark, root)
    return build_users_without_account(t.portal_users, t.accounts)


USERS_WITHOUT_ACCOUNT_SQL = """
SELECT user_id, customer_id,
       CASE WHEN customer_id IS NULL THEN 'no_customer' ELSE 'unknown_customer' END AS reason
FROM portal_users p
WHERE customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.customer_id = p.customer_id)
"""


def build_address_collisions(users: DataFrame) -> DataFrame:
    keyed = users.select(fold_address("address").alias("address_key"), "user_id")
    shared = (keyed.groupBy("address_key").agg(F.count(F.lit(1)).alias("users"))
              .where(F.col("users") >= 2))
    # Only addresses already known to be shared collect their ids, and the list
    # is the reported value itself.
    return (keyed.join(shared, "address_key")
            .groupBy("address_key", "users")
            .agg(F.sort_array(F.collect_list("user_id")).alias("user_ids")))


def address_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Folded addresses held by two or more portal users, with their ids."""
    return build_address_collisions(Tables(spark, root).portal_users)


ADDRESS_COLLISIONS_SQL = """
SELECT lower(rtrim(address)) AS address_key, count(*) AS users, list(user_id ORDER BY user_id) AS user_ids
FROM portal_users GROUP BY 1 HAVING count(*) >= 2
"""


def not_deleted(col: str = "is_deleted"):
    """``is_deleted`` not true: NULL counts as not deleted."""
    return ~F.coalesce(F.col(col), F.lit(False))


def build_multiple_current_periods(usage: DataFrame) -> DataFrame:
    return (usage.where(F.col("is_current") & not_deleted())
            .groupBy("customer_plan_instance_id", "user_id")
            .agg(F.count(F.lit(1)).alias("periods"),
                 F.min("start_date").alias("first_start"),
                 F.max("start_date").alias("last_start"))
            .where(F.col("periods") >= 2))


def multiple_current_periods(spark: SparkSession, root: str) -> DataFrame:
    """(instance, user) pairs with more than one current, undeleted billing period."""
    return build_multiple_current_periods(Tables(spark, root).plan_usage)


MULTIPLE_CURRENT_PERIODS_SQL = """
SELECT customer_plan_instance_id, user_id, count(*) AS periods,
       min(start_date) AS first_start, max(start_date) AS last_start
FROM plan_usage WHERE is_current AND NOT coalesce(is_deleted, false)
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def build_period_gaps(usage: DataFrame) -> DataFrame:
    """Each period paired with its predecessor on the same instance and user, where time is uncovered.

    A window partitioned by instance and user would move a whole user's history
    into one task.  Instead every live period gets its dense rank in the order
    (instance, user, start_date, plan_usage_id), computed over range buckets, and
    is joined to the period ranked just before it; the pair counts only when both
    belong to the same instance and user.  The join key is unique on both sides.
    """
    keys = ["customer_plan_instance_id", "user_id"]
    live = usage.where(not_deleted()).select(*keys, "plan_usage_id", "start_date", "end_date")
    ranked = assign_dense_ids(live, [*keys, "start_date", "plan_usage_id"], "seq")
    previous = ranked.select((F.col("seq") + 1).alias("seq"),
                             *[F.col(k).alias(f"previous_{k}") for k in keys],
                             F.col("plan_usage_id").alias("previous_id"),
                             F.col("end_date").alias("previous_end"))
    same_owner = [F.col(k).eqNullSafe(F.col(f"previous_{k}")) for k in keys]
    return (ranked.join(previous, "seq")
            .where(same_owner[0] & same_owner[1])
            .select("plan_usage_id", "previous_id",
                    (F.timestamp_diff("SECOND", F.col("previous_end"), F.col("start_date"))
                     - F.lit(1)).cast("long").alias("gap_seconds"))
            .where(F.col("gap_seconds") > 0))


def period_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive periods of a user on one instance that leave uncovered time between them."""
    return build_period_gaps(Tables(spark, root).plan_usage)


PERIOD_GAPS_SQL = """
WITH o AS (
  SELECT plan_usage_id, start_date,
         lag(plan_usage_id) OVER w AS previous_id, lag(end_date) OVER w AS previous_end
  FROM plan_usage WHERE NOT coalesce(is_deleted, false)
  WINDOW w AS (PARTITION BY customer_plan_instance_id, user_id ORDER BY start_date, plan_usage_id)
)
SELECT plan_usage_id, previous_id,
       CAST((epoch_us(start_date) - epoch_us(previous_end)) // 1000000 - 1 AS BIGINT) AS gap_seconds
FROM o WHERE previous_id IS NOT NULL
  AND (epoch_us(start_date) - epoch_us(previous_end)) // 1000000 - 1 > 0
"""

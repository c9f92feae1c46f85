"""Merging portal users who registered more than once under one address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.functions.text import fold_address
from msgledger.session import output_dir
from msgledger.sources.schemas import SCHEMAS
from msgledger.sources.tables import Tables, read_table, table_path, writing_tables

FILLED = ("name", "customer_id", "email_confirmed")     # taken from the others where the survivor has none


def merge_users(users: DataFrame) -> DataFrame:
    """One row per address: the earliest registration, its gaps filled from the later ones.

    Addresses compare in lower case without trailing blanks; users without an address stay
    as they are.  Only aggregates that combine before the shuffle are used, so an address
    with very many users needs no more room than any other.
    """
    place = F.struct(F.col("registered_at").isNull(), "registered_at", "user_id")
    held = users.where("address IS NOT NULL")
    kept = held.groupBy(fold_address("address").alias("address_key")).agg(
        F.min_by(F.struct(*users.columns), place).alias("first"),
        *[F.min_by(c, F.when(F.col(c).isNotNull(), place)).alias(c) for c in FILLED])
    merged = kept.select(*[F.col(c) if c in FILLED else F.col(f"first.{c}").alias(c) for c in users.columns])
    return merged.unionByName(users.where("address IS NULL"))


def merge_duplicate_users(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge users by address and hand their billing periods to the surviving user.

    Writes the ``portal_users`` and ``plan_usage`` snapshots and ``merged_users``, which maps
    each merged user to the survivor.  Returns one row per surviving user with the number of
    users merged into it and of its billing periods.
    """
    t = Tables(spark, root)
    out = output_dir(spark, root, out_dir, "merge-users")
    with writing_tables(spark, out):
        merge_users(t.portal_users).write.mode("errorifexists").parquet(table_path(out, "portal_users"))
        survivors = read_table(spark, out, "portal_users")

        # Written tables stand on one side of each join, so that Spark can split a hot key on the other.
        links = (t.portal_users.select("user_id", fold_address("address").alias("address_key"))
                 .join(survivors.select(fold_address("address").alias("address_key"),
                                        F.col("user_id").alias("surviving_id")), "address_key")
                 .where("user_id <> surviving_id").select("user_id", "surviving_id"))
        links.write.mode("errorifexists").parquet(table_path(out, "merged_users"))
        links = spark.read.schema("user_id long, surviving_id long").parquet(table_path(out, "merged_users"))

        moved = t.plan_usage.join(links, "user_id", "left").withColumn(
            "user_id", F.coalesce("surviving_id", "user_id"))
        moved.select(*SCHEMAS["plan_usage"].fieldNames()).write.mode("errorifexists").parquet(table_path(out, "plan_usage"))
    periods = read_table(spark, out, "plan_usage").groupBy("user_id").agg(F.count(F.lit(1)).alias("periods"))
    merged = links.groupBy(F.col("surviving_id").alias("user_id")).agg(F.count(F.lit(1)).alias("merged_users"))
    return (survivors.join(merged, "user_id", "left").join(periods, "user_id", "left")
            .select("user_id", "address", *FILLED, F.coalesce("merged_users", F.lit(0)).alias("merged_users"),
                    F.coalesce("periods", F.lit(0)).alias("periods")))


MERGE_DUPLICATE_USERS_SQL = """
WITH ranked AS (
  SELECT *, lower(rtrim(address, ' ')) AS k,
         row_number() OVER (PARTITION BY lower(rtrim(address, ' ')) ORDER BY registered_at, user_id) AS n
  FROM portal_users),
people AS (
  SELECT k, min(user_id) FILTER (WHERE n = 1) AS user_id, min(address) FILTER (WHERE n = 1) AS address,
         arg_min(name, n) FILTER (WHERE name IS NOT NULL) AS name,
         arg_min(customer_id, n) FILTER (WHERE customer_id IS NOT NULL) AS customer_id,
         arg_min(email_confirmed, n) FILTER (WHERE email_confirmed IS NOT NULL) AS email_confirmed,
         count(*) - 1 AS merged_users
  FROM ranked GROUP BY k)
SELECT user_id, address, name, customer_id, email_confirmed, merged_users,
       (SELECT count(*) FROM plan_usage u JOIN ranked r ON r.user_id = u.user_id WHERE r.k = people.k) AS periods
FROM people
"""

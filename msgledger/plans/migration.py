"""Flat-to-split plan migration.

Legacy customer plans are flat: one row per purchase, with its own active flag.
The split shape has one plan per (customer, catalogue plan) and one instance per
legacy row.  The legacy migration walked the rows in (customer, plan) order with a
cursor; here the same result comes from set operations:

1. group legacy rows by (customer_id, plan_id); a NULL in either makes a group
   of one row;
2. one new plan per group, from its first row in (customer_id, plan_id,
   customer_plan_id) order: Active if that row is active, else Cancelled;
3. one new instance per legacy row, deactivated when its group's plan is Cancelled;
4. legacy usage re-keyed from the legacy row to its new instance.

The first row per group is a min-over-struct aggregate, so a customer with a very
large share of plans is combined map-side.  The groups are stored before the legacy
rows join them: Spark splits the rows of a very large group only where no aggregate
stands on the other side.  New ids come from the distributed dense
allocator, never from a single-partition row number.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.operators.ids import assign_dense_ids, max_id
from msgledger.operators.mutations import append, get_or_create
from msgledger.plans.plan_reports import plan_status_row
from msgledger.session import WorkSets, output_dir
from msgledger.sources.tables import Tables, writing_tables

ADDED_NOTE = "Plan Added"
ACTIVE_STATUS, CANCELLED_STATUS = "Active", "Cancelled"


def group_key() -> F.Column:
    """(customer_id, plan_id) for complete keys; a row with a NULL part is its own group."""
    alone = F.col("customer_id").isNull() | F.col("plan_id").isNull()
    return F.struct(
        F.when(~alone, F.col("customer_id")).alias("customer_id"),
        F.when(~alone, F.col("plan_id")).alias("plan_id"),
        F.when(alone, F.col("customer_plan_id")).alias("alone_id"))


def legacy_groups(legacy: DataFrame) -> DataFrame:
    """One row per migration group with its first legacy row and size."""
    first = F.min(F.struct("customer_id", "plan_id", "customer_plan_id", "allowed_renewals",
                           "is_active", "create_date", "created_by"))
    return (legacy.groupBy(group_key().alias("group"))
            .agg(first.alias("f"), F.count(F.lit(1)).alias("group_rows"))
            .select("group",
                    F.col("f.customer_plan_id").alias("first_row_id"),
                    F.col("f.customer_id").alias("customer_id"),
                    F.col("f.plan_id").alias("plan_id"),
                    F.col("f.allowed_renewals").alias("allowed_renewals"),
                    F.when(F.col("f.is_active"), F.lit(ACTIVE_STATUS))
                    .otherwise(F.lit(CANCELLED_STATUS)).alias("status"),
                    F.col("f.create_date").alias("start_date"),
                    F.col("f.created_by").alias("created_by"),
                    F.lit(ADDED_NOTE).alias("notes"),
                    F.lit(None).cast("timestamp_ntz").alias("termination_date"),
                    "group_rows"))


def migration_plan_groups(spark: SparkSession, root: str) -> DataFrame:
    """The plans a migration into an empty target creates, one per group."""
    return legacy_groups(Tables(spark, root).customer_plans).drop("group")


_GROUPED_LEGACY_SQL = """
WITH g AS (
  SELECT *,
         CASE WHEN customer_id IS NULL OR plan_id IS NULL THEN NULL ELSE customer_id END AS gc,
         CASE WHEN customer_id IS NULL OR plan_id IS NULL THEN NULL ELSE plan_id END AS gp,
         CASE WHEN customer_id IS NULL OR plan_id IS NULL THEN customer_plan_id END AS ga
  FROM customer_plans
), f AS (
  SELECT *, first_value(customer_plan_id) OVER w AS first_row_id,
         first_value(is_active) OVER w AS first_active,
         count(*) OVER (PARTITION BY gc, gp, ga) AS group_rows
  FROM g WINDOW w AS (PARTITION BY gc, gp, ga ORDER BY customer_plan_id)
)
"""

MIGRATION_PLAN_GROUPS_SQL = _GROUPED_LEGACY_SQL + """
SELECT customer_plan_id AS first_row_id, customer_id, plan_id, allowed_renewals,
       CASE WHEN is_active THEN 'Active' ELSE 'Cancelled' END AS status,
       create_date AS start_date, created_by, 'Plan Added' AS notes,
       CAST(NULL AS TIMESTAMP) AS termination_date, group_rows
FROM f WHERE customer_plan_id = first_row_id
"""


def legacy_instances(legacy: DataFrame, groups: DataFrame) -> DataFrame:
    """One instance per legacy row, inactive when its group's plan is Cancelled."""
    plan_of_group = groups.select("group", "first_row_id", F.col("status").alias("plan_status"))
    return (legacy.withColumn("group", group_key())
            .join(plan_of_group, "group")
            .select(F.col("customer_plan_id").alias("legacy_id"), "first_row_id",
                    "customer_id", "plan_id", "create_date", "created_by",
                    F.when(F.col("plan_status") == CANCELLED_STATUS, F.lit(False))
                    .otherwise(F.col("is_active")).alias("is_active")))


def migration_instances(spark: SparkSession, root: str) -> DataFrame:
    """The instances a migration creates, one per legacy row."""
    legacy = Tables(spark, root).customer_plans
    groups = WorkSets(spark, "migration").store(legacy_groups(legacy))
    return legacy_instances(legacy, groups).select(
        "legacy_id", "first_row_id", "create_date", "created_by", "is_active")


MIGRATION_INSTANCES_SQL = _GROUPED_LEGACY_SQL + """
SELECT customer_plan_id AS legacy_id, first_row_id, create_date, created_by,
       CASE WHEN first_active THEN is_active ELSE false END AS is_active
FROM f
"""


def migrate(legacy: DataFrame, legacy_usage: DataFrame, statuses: DataFrame,
            target: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The target's customer_plans, plan_instances and plan_usage after a migration into it.

    ``legacy_usage`` has the columns of plan_usage, with ``customer_plan_id``, the legacy
    row it bills, for the instance; usage of no legacy row is left out.  A legacy row joins
    the target's plan of its customer and catalogue plan (the lowest id if several); the
    others get new plans, one per group.  Instances of Cancelled plans become inactive, those
    the target held before too.  ``statuses`` is the one row of plan status ids.

    ``id_mapping`` tells the origin of everything added: (table_name, new_id, legacy_id),
    where usage rows name the legacy plan they billed.
    """
    sets = WorkSets(legacy.sparkSession, "migration")
    groups = sets.store(legacy_groups(legacy))
    active, cancelled = (F.lit(statuses.select(c).scalar()) for c in ("active_id", "cancelled_id"))
    wanted = groups.select(
        "first_row_id", "customer_id", "plan_id", "allowed_renewals", "notes", "start_date", "termination_date",
        F.when(F.col("status") == ACTIVE_STATUS, active).otherwise(cancelled).alias("status_lookup_id"),
        (F.col("status") == ACTIVE_STATUS).alias("is_active"), F.col("start_date").alias("create_date"),
        "created_by", F.col("start_date").alias("modified_date"), F.col("created_by").alias("modified_by"))
    plans, placed = get_or_create(target["customer_plans"], wanted, ["customer_id", "plan_id"],
                                  "customer_plan_id", ["customer_id", "plan_id", "first_row_id"])
    placed = sets.store(placed.select("first_row_id", "customer_plan_id"))
    plan_of_group = groups.select("group", "first_row_id").join(placed, "first_row_id").select("group", "customer_plan_id")
    rows = (legacy.withColumn("group", group_key()).withColumnRenamed("customer_plan_id", "legacy_id").join(plan_of_group, "group")
            .select("legacy_id", "customer_plan_id", "is_active", "create_date", "created_by",
                    F.col("create_date").alias("modified_date"), F.col("created_by").alias("modified_by")))
    new = sets.store(assign_dense_ids(rows, ["legacy_id"], "customer_plan_instance_id",
                                      base=max_id(target["plan_instances"], "customer_plan_instance_id")))
    closed = plans.where(F.col("status_lookup_id") == cancelled).select("customer_plan_id", F.lit(True).alias("closed"))
    instances = append(target["plan_instances"], new.drop("legacy_id")).join(closed, "customer_plan_id", "left")
    instances = instances.withColumn("is_active", F.when(F.col("closed"), F.lit(False)).otherwise(F.col("is_active")))
    billed = legacy_usage.withColumnRenamed("customer_plan_id", "legacy_id").join(
        new.select("legacy_id", "customer_plan_instance_id"), "legacy_id")

    def mapped(table: str, rows: DataFrame, new_id: str, legacy_id: str) -> DataFrame:
        return rows.select(F.lit(table).alias("table_name"), F.col(new_id).alias("new_id"),
                           F.col(legacy_id).alias("legacy_id"))

    created = placed.join(target["customer_plans"].select("customer_plan_id"), "customer_plan_id", "left_anti")
    return {
        "customer_plans": plans,
        "plan_instances": instances.select(*target["plan_instances"].columns),
        "plan_usage": append(target["plan_usage"], billed.drop("legacy_id")),
        "id_mapping": mapped("customer_plans", created, "customer_plan_id", "first_row_id")
        .unionByName(mapped("plan_instances", new, "customer_plan_instance_id", "legacy_id"))
        .unionByName(mapped("plan_usage", billed, "plan_usage_id", "legacy_id")),
    }


def usage_by_plan(usage: DataFrame, instances: DataFrame) -> DataFrame:
    """Billing periods keyed by the customer plan that their instance belongs to."""
    return usage.join(instances.select("customer_plan_instance_id", "customer_plan_id"),
                      "customer_plan_instance_id").drop("customer_plan_instance_id")


def write_migration(spark: SparkSession, result: Mapping[str, DataFrame], out: str) -> None:
    with writing_tables(spark, out):
        for name, df in result.items():
            df.write.mode("errorifexists").parquet(f"{out}/{name}.parquet")


def migrate_plans(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Migrate flat legacy plans into an empty target; write its three tables and the id mapping.

    The snapshot's customer_plans are read as the flat legacy table and its
    billing periods, keyed through their instance's customer plan, as the legacy
    usage.  The written tables have their declared columns, so every other job can
    read them.  Returns the mapping of every written row: (table_name, new_id, legacy_id).
    """
    t = Tables(spark, root)
    out = output_dir(spark, root, out_dir, "plan-migration")
    names = ("customer_plans", "plan_instances", "plan_usage")
    result = migrate(t.customer_plans, usage_by_plan(t.plan_usage, t.plan_instances), plan_status_row(t.lookups),
                     {name: t[name].limit(0) for name in names})
    write_migration(spark, result, out)
    return spark.read.parquet(f"{out}/id_mapping.parquet")


def migrate_into_target(legacy: DataFrame, legacy_usage: DataFrame, statuses: DataFrame,
                        target: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Migrate into a target that holds plans, write it to ``out``, and describe every instance there.

    ``source_id`` is the legacy plan of a new instance (``is_new``), else the instance's own
    id; ``plan_source_id`` the reused plan's id or the first legacy row of a new one; then the
    plan's status, whether the instance is active, and its billing periods with their units.
    """
    spark = legacy.sparkSession
    write_migration(spark, migrate(legacy, legacy_usage, statuses, target), out)
    done = Tables(spark, out)
    mapping = spark.read.parquet(f"{out}/id_mapping.parquet")

    def origin(table: str, new_id: str, name: str) -> DataFrame:
        return mapping.where(F.col("table_name") == table).select(F.col("new_id").alias(new_id),
                                                                  F.col("legacy_id").alias(name))

    periods = done.plan_usage.groupBy("customer_plan_instance_id").agg(
        F.count(F.lit(1)).alias("periods"), F.sum("units_sent").alias("units"))
    return (done.plan_instances.select("customer_plan_instance_id", "customer_plan_id", "is_active")
            .join(done.customer_plans.select("customer_plan_id", "status_lookup_id"), "customer_plan_id", "left")
            .join(origin("plan_instances", "customer_plan_instance_id", "from_row"), "customer_plan_instance_id", "left")
            .join(origin("customer_plans", "customer_plan_id", "from_plan"), "customer_plan_id", "left")
            .join(periods, "customer_plan_instance_id", "left")
            .select(F.coalesce("from_row", "customer_plan_instance_id").alias("source_id"),
                    F.col("from_row").isNotNull().alias("is_new"),
                    F.coalesce("from_plan", "customer_plan_id").alias("plan_source_id"), "status_lookup_id",
                    "is_active", F.coalesce("periods", F.lit(0)).cast("long").alias("periods"),
                    F.coalesce("units", F.lit(0)).cast("long").alias("units")))

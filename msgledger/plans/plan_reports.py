"""Plan catalogue, customer plan and billing period reports.

The catalogue and the lookup enumeration are small dimension tables; their joins
are left to Spark's size-checked automatic broadcast rather than forced, so a
catalogue that grows past the threshold falls back to a shuffle join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.functions.periods import AS_OF
from msgledger.functions.text import fold_address
from msgledger.plans.quality import not_deleted
from msgledger.sources.tables import Tables

# The lookup category holding customer plan statuses, and the statuses the jobs use.
PLAN_STATUS_CATEGORY = "CustomerPlanStatus"
ACTIVE, TO_BE_ACTIVATED, CANCELLED, SUSPENDED = "Active", "ToBeActivated", "Cancelled", "Suspended"

# Catalogue period lengths and renewal type, in their compare form.
MONTHLY_RANGES = ("monthly", "month")
YEARLY_RANGES = ("yearly", "year")
RENEWING_RANGE = "monthly"
AUTO_RENEWAL = "auto"


def normalize_catalog(catalog: DataFrame) -> DataFrame:
    """Catalogue plans with folded range and renewal type and the flags renewal tests on."""
    range_key = fold_address("range")
    renewal_key = fold_address("renewal_type")
    return catalog.select(
        "plan_id",
        range_key.alias("range_key"),
        renewal_key.alias("renewal_key"),
        F.coalesce((range_key == RENEWING_RANGE) & (renewal_key == AUTO_RENEWAL),
                   F.lit(False)).alias("monthly_renewable"),
        F.coalesce(range_key.isin(*MONTHLY_RANGES), F.lit(False)).alias("closes_monthly"),
        F.coalesce(range_key.isin(*YEARLY_RANGES), F.lit(False)).alias("yearly"))


def normalized_plan_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The plan catalogue with range and renewal type folded as the renewal jobs compare them."""
    return normalize_catalog(Tables(spark, root).plan_catalog)


NORMALIZED_PLAN_CATALOG_SQL = """
SELECT plan_id, lower(rtrim(range)) AS range_key, lower(rtrim(renewal_type)) AS renewal_key,
       coalesce(lower(rtrim(range)) = 'monthly' AND lower(rtrim(renewal_type)) = 'auto', false) AS monthly_renewable,
       coalesce(lower(rtrim(range)) IN ('monthly', 'month'), false) AS closes_monthly,
       coalesce(lower(rtrim(range)) IN ('yearly', 'year'), false) AS yearly
FROM plan_catalog
"""


def plan_status_row(lookups: DataFrame) -> DataFrame:
    """One row: the highest lookup id of each plan status the renewal jobs use."""
    statuses = lookups.where(F.col("category") == PLAN_STATUS_CATEGORY)
    value = F.lower(F.col("value"))

    def highest(name: str):
        return F.max(F.when(value == name.lower(), F.col("lookup_id")))

    return statuses.agg(highest(ACTIVE).alias("active_id"),
                        highest(TO_BE_ACTIVATED).alias("to_be_activated_id"),
                        highest(CANCELLED).alias("cancelled_id"))


def plan_status_ids(spark: SparkSession, root: str) -> DataFrame:
    """The lookup ids of the Active, ToBeActivated and Cancelled plan statuses, as one row."""
    return plan_status_row(Tables(spark, root).lookups)


PLAN_STATUS_IDS_SQL = """
SELECT max(lookup_id) FILTER (WHERE lower(value) = 'active') AS active_id,
       max(lookup_id) FILTER (WHERE lower(value) = 'tobeactivated') AS to_be_activated_id,
       max(lookup_id) FILTER (WHERE lower(value) = 'cancelled') AS cancelled_id
FROM lookups WHERE category = 'CustomerPlanStatus'
"""


def with_status(plans: DataFrame, lookups: DataFrame) -> DataFrame:
    """Customer plans with ``status``, the lookup value of their status id (NULL if unknown)."""
    names = lookups.select(F.col("lookup_id").alias("status_lookup_id"),
                           F.col("value").alias("status"))
    return plans.join(names, "status_lookup_id", "left")


def build_plan_status_counts(plans: DataFrame, lookups: DataFrame,
                             catalog: DataFrame) -> DataFrame:
    ranges = catalog.select("plan_id", fold_address("range").alias("range_key"))
    return (with_status(plans, lookups).join(ranges, "plan_id", "left")
            .groupBy("status", "range_key")
            .agg(F.count(F.lit(1)).alias("plans"),
                 F.count("allowed_renewals").alias("with_cap")))


def plan_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customer plans per status and folded catalogue period length."""
    t = Tables(spark, root)
    return build_plan_status_counts(t.customer_plans, t.lookups, t.plan_catalog)


PLAN_STATUS_COUNTS_SQL = """
SELECT l.value AS status, lower(rtrim(c.range)) AS range_key, count(*) AS plans,
       count(cp.allowed_renewals) AS with_cap
FROM customer_plans cp
LEFT JOIN lookups l ON l.lookup_id = cp.status_lookup_id
LEFT JOIN plan_catalog c ON c.plan_id = cp.plan_id
GROUP BY 1, 2
"""


def build_account_plan_portfolio(plans: DataFrame, lookups: DataFrame) -> DataFrame:
    status = F.lower(F.col("status"))

    def count_of(name: str):
        return F.count_if(status == name.lower())

    return (with_status(plans.where(F.col("customer_id").isNotNull()), lookups)
            .groupBy("customer_id")
            .agg(count_of(ACTIVE).alias("active"),
                 count_of(TO_BE_ACTIVATED).alias("to_be_activated"),
                 count_of(CANCELLED).alias("cancelled"),
                 count_of(SUSPENDED).alias("suspended"),
                 F.count(F.lit(1)).alias("total")))


def account_plan_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Per account, its customer plans pivoted into one count column per status."""
    t = Tables(spark, root)
    return build_account_plan_portfolio(t.customer_plans, t.lookups)


ACCOUNT_PLAN_PORTFOLIO_SQL = """
SELECT cp.customer_id,
       count(*) FILTER (WHERE lower(l.value) = 'active') AS active,
       count(*) FILTER (WHERE lower(l.value) = 'tobeactivated') AS to_be_activated,
       count(*) FILTER (WHERE lower(l.value) = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE lower(l.value) = 'suspended') AS suspended,
       count(*) AS total
FROM customer_plans cp LEFT JOIN lookups l ON l.lookup_id = cp.status_lookup_id
WHERE cp.customer_id IS NOT NULL
GROUP BY 1
"""


def build_terminations_by_month(plans: DataFrame, lookups: DataFrame) -> DataFrame:
    return (with_status(plans.where(F.col("termination_date").isNotNull()), lookups)
            .groupBy(F.year("termination_date").alias("year"),
                     F.month("termination_date").alias("month"), "status")
            .agg(F.count(F.lit(1)).alias("plans")))


def terminations_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Customer plans reaching their termination date, per calendar month and status."""
    t = Tables(spark, root)
    return build_terminations_by_month(t.customer_plans, t.lookups)


TERMINATIONS_BY_MONTH_SQL = """
SELECT CAST(year(cp.termination_date) AS INTEGER) AS year,
       CAST(month(cp.termination_date) AS INTEGER) AS month, l.value AS status, count(*) AS plans
FROM customer_plans cp LEFT JOIN lookups l ON l.lookup_id = cp.status_lookup_id
WHERE cp.termination_date IS NOT NULL
GROUP BY 1, 2, 3
"""


def periods_with_plan(usage: DataFrame, instances: DataFrame, plans: DataFrame,
                      plan_columns: tuple[str, ...] = ()) -> DataFrame:
    """Billing periods joined to their instance and customer plan; orphans drop out."""
    inst = instances.select("customer_plan_instance_id", "customer_plan_id")
    cp = plans.select("customer_plan_id", *plan_columns)
    return usage.join(inst, "customer_plan_instance_id").join(cp, "customer_plan_id")


def build_renewal_cap_reached(usage: DataFrame, instances: DataFrame,
                              plans: DataFrame) -> DataFrame:
    count = F.coalesce("renewal_count", F.lit(0))
    return (periods_with_plan(usage.where(F.col("is_current")), instances, plans,
                              ("allowed_renewals",))
            .where(F.col("allowed_renewals").isNotNull() & (F.col("allowed_renewals") <= count))
            .select("plan_usage_id", "customer_plan_id", "allowed_renewals",
                    count.alias("renewal_count")))


def renewal_cap_reached(spark: SparkSession, root: str) -> DataFrame:
    """Current periods whose plan has used up its allowed renewals."""
    t = Tables(spark, root)
    return build_renewal_cap_reached(t.plan_usage, t.plan_instances, t.customer_plans)


RENEWAL_CAP_REACHED_SQL = """
SELECT pu.plan_usage_id, cp.customer_plan_id, cp.allowed_renewals,
       coalesce(pu.renewal_count, 0) AS renewal_count
FROM plan_usage pu
JOIN plan_instances i ON i.customer_plan_instance_id = pu.customer_plan_instance_id
JOIN customer_plans cp ON cp.customer_plan_id = i.customer_plan_id
WHERE pu.is_current AND cp.allowed_renewals IS NOT NULL
  AND cp.allowed_renewals <= coalesce(pu.renewal_count, 0)
"""


def build_period_overage(usage: DataFrame, instances: DataFrame, plans: DataFrame,
                         catalog: DataFrame) -> DataFrame:
    included = catalog.select("plan_id", "included_units")
    return (periods_with_plan(usage.where(not_deleted()), instances, plans, ("plan_id",))
            .join(included, "plan_id")
            .where(F.col("units_sent") > F.col("included_units"))
            .select("plan_usage_id", "plan_id", "units_sent", "included_units",
                    (F.col("units_sent") - F.col("included_units")).alias("overage")))


def period_overage(spark: SparkSession, root: str) -> DataFrame:
    """Billing periods whose units exceed what their catalogue plan includes."""
    t = Tables(spark, root)
    return build_period_overage(t.plan_usage, t.plan_instances, t.customer_plans, t.plan_catalog)


PERIOD_OVERAGE_SQL = """
SELECT pu.plan_usage_id, cp.plan_id, pu.units_sent, c.included_units,
       pu.units_sent - c.included_units AS overage
FROM plan_usage pu
JOIN plan_instances i ON i.customer_plan_instance_id = pu.customer_plan_instance_id
JOIN customer_plans cp ON cp.customer_plan_id = i.customer_plan_id
JOIN plan_catalog c ON c.plan_id = cp.plan_id
WHERE NOT coalesce(pu.is_deleted, false) AND pu.units_sent > c.included_units
"""


def build_plan_units_by_customer_month(usage: DataFrame, instances: DataFrame,
                                       plans: DataFrame) -> DataFrame:
    per_user = (periods_with_plan(usage.where(not_deleted()), instances, plans, ("customer_id",))
                .where(F.col("customer_id").isNotNull())
                .groupBy("customer_id", "year", "month", "user_id")
                .agg(F.sum("units_sent").alias("units"), F.count(F.lit(1)).alias("periods")))
    return (per_user.groupBy("customer_id", "year", "month")
            .agg(F.sum("units").cast("long").alias("units"),
                 F.sum("periods").cast("long").alias("periods"),
                 F.count("user_id").alias("users")))


def plan_units_by_customer_month(spark: SparkSession, root: str) -> DataFrame:
    """Billed plan units, periods and distinct users per account and billing month."""
    t = Tables(spark, root)
    return build_plan_units_by_customer_month(t.plan_usage, t.plan_instances, t.customer_plans)


PLAN_UNITS_BY_CUSTOMER_MONTH_SQL = """
SELECT cp.customer_id, pu.year, pu.month, CAST(sum(pu.units_sent) AS BIGINT) AS units,
       count(*) AS periods, count(DISTINCT pu.user_id) AS users
FROM plan_usage pu
JOIN plan_instances i ON i.customer_plan_instance_id = pu.customer_plan_instance_id
JOIN customer_plans cp ON cp.customer_plan_id = i.customer_plan_id
WHERE NOT coalesce(pu.is_deleted, false) AND cp.customer_id IS NOT NULL
GROUP BY 1, 2, 3
"""


def newest_pending(usage: DataFrame, year: int, month: int) -> DataFrame:
    """Per user, the newest non-current period of the month (latest create, then highest id).

    A max over a struct is an ordinary aggregate, so it combines map-side and a
    user with very many pending rows never lands whole in one task.
    """
    newest = F.max(F.struct("create_date", "plan_usage_id", "customer_plan_instance_id"))
    return (usage.where(~F.col("is_current") & (F.col("year") == year) & (F.col("month") == month))
            .groupBy("user_id").agg(newest.alias("n"))
            .select("user_id", "n.plan_usage_id", "n.customer_plan_instance_id", "n.create_date"))


def newest_pending_period(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """Each user's most recently created pending billing period of ``as_of``'s month."""
    return newest_pending(Tables(spark, root).plan_usage, as_of.year, as_of.month)


NEWEST_PENDING_PERIOD_SQL = """
SELECT user_id, plan_usage_id, customer_plan_instance_id, create_date FROM plan_usage
WHERE NOT is_current AND year = 2024 AND month = 2
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY create_date DESC, plan_usage_id DESC) = 1
"""

"""Plan lifecycle: status transitions and billing-period rollover.

A renewal run turns one snapshot of ``customer_plans`` and ``plan_usage`` into the
next.  Its work sets (plan changes starting this month, expired periods due for
closing) are taken from the *input* snapshot, so none of the run's own updates
feeds back into them; status transitions, by contrast, are chained, and the plan
changes see the transitioned statuses.

Every billing period is joined once to its instance, customer plan, catalogue plan
and user (``period_context``) and stored with what the flags take from them.  The
closed, opened and newly created periods are all derived from this work set, so the
five-table join runs once per run.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.functions.periods import (AS_OF, MONTH_START, add_months, first_of_month,
                                         last_day, ts_lit)
from msgledger.functions.text import append_note
from msgledger.operators.ids import assign_dense_ids, max_id
from msgledger.operators.mutations import changed_rows, remember, update_where
from msgledger.plans.plan_reports import (ACTIVE, AUTO_RENEWAL, MONTHLY_RANGES,
                                          PLAN_STATUS_CATEGORY, RENEWING_RANGE, YEARLY_RANGES,
                                          normalize_catalog, plan_status_row)
from msgledger.session import WorkSets, output_dir
from msgledger.sources.schemas import SCHEMAS
from msgledger.sources.tables import Tables, writing_tables

RENEWAL_SERVICE = "RenewalService"
ACTIVATED_NOTE = ";Activated by renewal service"
CANCELLED_NOTE = ";Cancelled by renewal service"
MONTH_END_NOTE = ";IsCurrent set to 0 on month end"
MONTH_START_NOTE = ";IsCurrent set to 1 on month start"
YEARLY_END_NOTE = ";IsCurrent set to 0 on yearly plan end"
RENEWED_NOTE = "Plan Renewed"
PLAN_STARTED_NOTE = " ; Plan Started"

USAGE_COLUMNS = SCHEMAS["plan_usage"].fieldNames()
PLAN_COLUMNS = SCHEMAS["customer_plans"].fieldNames()


# -- status transitions -----------------------------------------------------

def transition(plans: DataFrame, lookups: DataFrame, month_start: datetime = MONTH_START,
               as_of: datetime = AS_OF) -> DataFrame:
    """Activate every ToBeActivated plan, then cancel Active plans whose termination has come.

    The status ids come from a one-row aggregate of the lookups, read once as a
    scalar subquery into a struct column; the plans are never joined.
    """
    ids = plan_status_row(lookups)
    staged = plans.withColumn("__ids", ids.select(F.struct(*ids.columns)).scalar())
    active, to_be_activated, cancelled_id = (
        F.col(f"__ids.{c}") for c in ("active_id", "to_be_activated_id", "cancelled_id"))
    stamp = {"modified_by": F.lit(RENEWAL_SERVICE), "modified_date": ts_lit(as_of)}
    activated = update_where(
        staged, F.col("status_lookup_id") == to_be_activated,
        {"status_lookup_id": active,
         "notes": append_note("notes", ACTIVATED_NOTE), **stamp})
    cancelled = update_where(
        activated,
        (F.col("status_lookup_id") == active)
        & (F.col("termination_date") <= ts_lit(month_start)),
        {"status_lookup_id": cancelled_id,
         "notes": append_note("notes", CANCELLED_NOTE), **stamp})
    return cancelled.drop("__ids")


def transition_plans(spark: SparkSession, root: str, month_start: datetime = MONTH_START,
                     as_of: datetime = AS_OF) -> DataFrame:
    """Customer plans after the renewal run's activation and cancellation steps."""
    t = Tables(spark, root)
    return transition(t.customer_plans, t.lookups, month_start, as_of)


# -- the joined context of every billing period -----------------------------

def period_context(usage: DataFrame, instances: DataFrame, plans: DataFrame,
                   catalog: DataFrame, users: DataFrame, lookups: DataFrame) -> DataFrame:
    """Billing periods with their parents' renewal attributes and existence flags.

    Every input period is kept (left joins); a missing parent shows as a false
    flag.  Instance, customer plan and catalogue attributes are joined among
    themselves first, so the large periods table is shuffled once on its instance
    and once on its user.  The users are stored before the join: Spark splits the
    periods of a very large user only where no aggregate stands on the other side.
    """
    status_names = (lookups.where(F.col("category") == PLAN_STATUS_CATEGORY)
                    .select(F.col("lookup_id").alias("status_lookup_id"),
                            F.lower("value").alias("status_key")))
    cp = (plans.join(status_names, "status_lookup_id", "left")
          .select("customer_plan_id", "plan_id", "allowed_renewals", "status_key",
                  F.col("is_active").alias("plan_is_active"), F.lit(True).alias("has_plan")))
    cat = (normalize_catalog(catalog).select("plan_id", "range_key", "renewal_key")
           .withColumn("has_catalog", F.lit(True)))
    per_instance = (instances.select("customer_plan_instance_id", "customer_plan_id",
                                     F.lit(True).alias("has_instance"))
                    .join(cp, "customer_plan_id", "left")
                    .join(cat, "plan_id", "left"))
    known_users = WorkSets(users.sparkSession, "users").store(
        users.select("user_id").distinct().withColumn("has_user", F.lit(True)))
    ctx = (usage.join(per_instance, "customer_plan_instance_id", "left")
           .join(known_users, "user_id", "left"))
    return ctx.withColumns({c: F.coalesce(F.col(c), F.lit(False))
                            for c in ("has_instance", "has_plan", "has_catalog", "has_user")})


def cap_allows(count: Column | None = None) -> Column:
    """The plan's renewal cap permits one more renewal (no cap, or cap above the count)."""
    count = F.coalesce(F.col("renewal_count"), F.lit(0)) if count is None else count
    return F.col("allowed_renewals").isNull() | (F.col("allowed_renewals") > count)


def plan_change_flag(month_start: datetime) -> Column:
    """Pending, undeleted period starting this month or later on an Active customer plan."""
    return (F.coalesce(F.col("is_deleted") == F.lit(False), F.lit(False))
            & ~F.col("is_current")
            & (F.col("start_date") >= ts_lit(month_start))
            & F.col("has_instance") & F.col("has_plan")
            & F.coalesce(F.col("status_key") == ACTIVE.lower(), F.lit(False)))


def monthly_flags(ctx: DataFrame, month_start: datetime) -> DataFrame:
    """The periods with ``is_change``, ``is_due`` and ``renews`` for the monthly run.

    Only expired periods are joined with the users who change plan, so the stored periods are
    read again but not shuffled whole.
    """
    expired = (F.col("is_current") & (F.col("end_date") < ts_lit(month_start))
               & F.col("has_instance") & F.col("has_plan") & F.col("has_catalog") & F.col("has_user")
               & F.col("range_key").isin(*MONTHLY_RANGES))
    renewable = (F.col("range_key") == RENEWING_RANGE) & (F.col("renewal_key") == AUTO_RENEWAL) & cap_allows()
    periods = WorkSets(ctx.sparkSession, "monthly-flags").store(ctx.select(
        *USAGE_COLUMNS, plan_change_flag(month_start).alias("is_change"),
        F.coalesce(expired, F.lit(False)).alias("expired"), F.coalesce(renewable, F.lit(False)).alias("renewable")))
    changing_users = periods.where("is_change").select("user_id")
    columns = [*USAGE_COLUMNS, "is_change"]
    ending = periods.where("expired")
    due = ending.join(changing_users, "user_id", "left_anti").select(
        *columns, F.lit(True).alias("is_due"), F.col("renewable").alias("renews"))
    others = periods.where(~F.col("expired")).unionByName(ending.join(changing_users, "user_id", "left_semi"))
    return due.unionByName(others.select(*columns, F.lit(False).alias("is_due"), F.lit(False).alias("renews")))


def build_renewal_plan_changes(t: Tables, month_start: datetime = MONTH_START,
                               as_of: datetime = AS_OF) -> DataFrame:
    plans = transition(t.customer_plans, t.lookups, month_start, as_of)
    ctx = period_context(t.plan_usage, t.plan_instances, plans, t.plan_catalog,
                         t.portal_users, t.lookups)
    return ctx.where(plan_change_flag(month_start)).select("plan_usage_id", "user_id")


def renewal_plan_changes(spark: SparkSession, root: str, month_start: datetime = MONTH_START,
                         as_of: datetime = AS_OF) -> DataFrame:
    """Pending periods that start a plan change and the monthly run will make current."""
    return build_renewal_plan_changes(Tables(spark, root), month_start, as_of)


def build_renewal_due_periods(t: Tables, month_start: datetime = MONTH_START,
                              as_of: datetime = AS_OF) -> DataFrame:
    plans = transition(t.customer_plans, t.lookups, month_start, as_of)
    ctx = period_context(t.plan_usage, t.plan_instances, plans, t.plan_catalog,
                         t.portal_users, t.lookups)
    return monthly_flags(ctx, month_start).where("is_due").select("plan_usage_id", "renews")


def renewal_due_periods(spark: SparkSession, root: str, month_start: datetime = MONTH_START,
                        as_of: datetime = AS_OF) -> DataFrame:
    """Expired current monthly periods the run will close, with whether each earns a successor."""
    return build_renewal_due_periods(Tables(spark, root), month_start, as_of)


RENEWAL_CONTEXT_SQL = """
WITH cp AS (
  SELECT c.customer_plan_id, c.plan_id, c.allowed_renewals,
         CASE WHEN c.status_lookup_id = ids.tba THEN ids.act ELSE c.status_lookup_id END AS s1,
         c.termination_date
  FROM customer_plans c, (
    SELECT max(lookup_id) FILTER (WHERE lower(value) = 'active') AS act,
           max(lookup_id) FILTER (WHERE lower(value) = 'tobeactivated') AS tba,
           max(lookup_id) FILTER (WHERE lower(value) = 'cancelled') AS can
    FROM lookups WHERE category = 'CustomerPlanStatus') ids
), cp2 AS (
  SELECT cp.*, CASE WHEN s1 = ids.act AND termination_date <= TIMESTAMP '2024-02-01 00:00:00'
                    THEN ids.can ELSE s1 END AS status_lookup_id
  FROM cp, (
    SELECT max(lookup_id) FILTER (WHERE lower(value) = 'active') AS act,
           max(lookup_id) FILTER (WHERE lower(value) = 'cancelled') AS can
    FROM lookups WHERE category = 'CustomerPlanStatus') ids
), changes AS (
  SELECT pu.plan_usage_id, pu.user_id
  FROM plan_usage pu
  JOIN plan_instances i ON i.customer_plan_instance_id = pu.customer_plan_instance_id
  JOIN cp2 ON cp2.customer_plan_id = i.customer_plan_id
  JOIN lookups l ON l.lookup_id = cp2.status_lookup_id AND l.category = 'CustomerPlanStatus'
  WHERE pu.is_deleted = false AND NOT pu.is_current
    AND pu.start_date >= TIMESTAMP '2024-02-01 00:00:00' AND lower(l.value) = 'active'
), due AS (
  SELECT pu.plan_usage_id,
         lower(rtrim(c.range)) = 'monthly' AND coalesce(lower(rtrim(c.renewal_type)) = 'auto', false)
         AND (cp2.allowed_renewals IS NULL OR cp2.allowed_renewals > coalesce(pu.renewal_count, 0)) AS renews
  FROM plan_usage pu
  JOIN plan_instances i ON i.customer_plan_instance_id = pu.customer_plan_instance_id
  JOIN cp2 ON cp2.customer_plan_id = i.customer_plan_id
  JOIN plan_catalog c ON c.plan_id = cp2.plan_id
  WHERE pu.is_current AND pu.end_date < TIMESTAMP '2024-02-01 00:00:00'
    AND EXISTS (SELECT 1 FROM portal_users u WHERE u.user_id = pu.user_id)
    AND NOT EXISTS (SELECT 1 FROM changes ch WHERE ch.user_id = pu.user_id)
    AND lower(rtrim(c.range)) IN ('monthly', 'month')
)
"""

RENEWAL_PLAN_CHANGES_SQL = RENEWAL_CONTEXT_SQL + "SELECT plan_usage_id, user_id FROM changes"
RENEWAL_DUE_PERIODS_SQL = RENEWAL_CONTEXT_SQL + "SELECT plan_usage_id, renews FROM due"


# -- successors ---------------------------------------------------------------

def _with_successor_ids(successors: DataFrame, input_usage: DataFrame) -> DataFrame:
    """Successor ids: the input's largest plan_usage_id plus the rank of the source id."""
    base = max_id(input_usage, "plan_usage_id")
    return assign_dense_ids(successors, ["source_id"], "plan_usage_id", base=base)


def _successor_rows(due: DataFrame, start: datetime, end: datetime, created: datetime,
                    modified: datetime, renewed: datetime) -> DataFrame:
    return due.select(
        F.col("plan_usage_id").alias("source_id"),
        "customer_plan_instance_id", "user_id",
        ts_lit(start).alias("start_date"), ts_lit(end).alias("end_date"),
        ts_lit(renewed).alias("renew_date"),
        F.lit(start.year).alias("year"), F.lit(start.month).alias("month"),
        F.lit(True).alias("is_current"), F.lit(True).alias("is_in_use"),
        F.lit(False).alias("is_deleted"),
        (F.coalesce(F.col("renewal_count"), F.lit(0)) + 1).alias("renewal_count"),
        F.lit(0).alias("units_sent"), F.lit(RENEWED_NOTE).alias("change_notes"),
        ts_lit(created).alias("create_date"), ts_lit(modified).alias("modified_date"))


def _typed_usage(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in SCHEMAS["plan_usage"].fields])


class RenewalRun:
    """The outputs of one renewal run, all derived from one work set."""

    def __init__(self, customer_plans: DataFrame, flags: DataFrame, updated: DataFrame, successors: DataFrame):
        self.customer_plans = customer_plans
        self.flags = flags
        self.updated = updated                 # the input's periods, with their old values beside them
        self.successors = successors
        self.plan_usage = _typed_usage(updated).unionByName(successors)

    def stats(self) -> DataFrame:
        """closed, renewed and opened counts of the run."""
        return self.flags.agg(F.count_if("is_due").alias("closed"),
                              F.count_if("renews").alias("renewed"),
                              F.count_if("is_change").alias("opened"))


def monthly_renewal_run(usage: DataFrame, instances: DataFrame, plans: DataFrame,
                        catalog: DataFrame, users: DataFrame, lookups: DataFrame,
                        month_start: datetime = MONTH_START, as_of: datetime = AS_OF) -> RenewalRun:
    """Transition statuses, then close due periods, add successors and open plan changes."""
    next_plans = transition(plans, lookups, month_start, as_of)
    ctx = period_context(usage, instances, next_plans, catalog, users, lookups)
    flags = monthly_flags(ctx, month_start)
    stamp = ts_lit(as_of)
    updated = update_where(remember(flags), F.col("is_due"), {
        "is_current": F.lit(False), "modified_date": stamp,
        "change_notes": append_note("change_notes", MONTH_END_NOTE)})
    updated = update_where(updated, F.col("is_change"), {
        "is_current": F.lit(True), "modified_date": stamp,
        "change_notes": append_note("change_notes", MONTH_START_NOTE)})
    start = first_of_month(month_start)
    successors = _with_successor_ids(
        _successor_rows(flags.where("renews"), start, last_day(start), as_of, month_start, start),
        usage)
    return RenewalRun(next_plans, flags, updated, _typed_usage(successors))


def write_snapshot(df: DataFrame, path: str) -> None:
    """One write of a whole table to a new location; an existing path is an error."""
    df.write.mode("errorifexists").parquet(path)


def monthly_renewal(spark: SparkSession, root: str, month_start: datetime = MONTH_START,
                    as_of: datetime = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Run the monthly renewal and write the next customer_plans and plan_usage snapshots.

    Returns the written plan_usage snapshot.  The output folder is always new, so
    no input path can be overwritten.
    """
    t = Tables(spark, root)
    out = output_dir(spark, root, out_dir, "monthly-renewal")
    run = monthly_renewal_run(t.plan_usage, t.plan_instances, t.customer_plans, t.plan_catalog,
                              t.portal_users, t.lookups, month_start, as_of)
    with writing_tables(spark, out):
        write_snapshot(run.customer_plans, f"{out}/customer_plans.parquet")
        write_snapshot(run.plan_usage, f"{out}/plan_usage.parquet")
    return spark.read.schema(SCHEMAS["plan_usage"]).parquet(f"{out}/plan_usage.parquet")


def renewal_write_back(spark: SparkSession, root: str, month_start: datetime = MONTH_START,
                       as_of: datetime = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Run the monthly renewal and write only the records it added or changed, whole, for each table.

    The database applies them by their first column.  Beside a table's columns a record has
    ``change``, 'insert' or 'update', and for an update its ``changed_columns``.  Returns these
    for all records written.
    """
    t = Tables(spark, root)
    out = output_dir(spark, root, out_dir, "renewal-write-back")
    run = monthly_renewal_run(t.plan_usage, t.plan_instances, t.customer_plans, t.plan_catalog,
                              t.portal_users, t.lookups, month_start, as_of)
    update, insert = F.lit("update").alias("change"), F.lit("insert").alias("change")
    plans = changed_rows(transition(remember(t.customer_plans), t.lookups, month_start, as_of), PLAN_COLUMNS)
    periods = changed_rows(run.updated, USAGE_COLUMNS)
    added = run.successors.select("*", insert, F.lit(None).cast("array<string>").alias("changed_columns"))
    written = {"customer_plans": plans.select("*", update), "plan_usage": periods.select("*", update).unionByName(added)}
    results = []
    with writing_tables(spark, out):
        for name, records in written.items():
            write_snapshot(records, f"{out}/{name}.parquet")
            results.append(spark.read.schema(records.schema).parquet(f"{out}/{name}.parquet").select(
                F.lit(name).alias("table_name"), F.col(records.columns[0]).alias("record_id"), "change", "changed_columns"))
    return results[0].unionByName(results[1])


def renewal_projection(spark: SparkSession, root: str, first_month: datetime = datetime(2024, 3, 1),
                       runs: int = 3, out_dir: str | None = None) -> DataFrame:
    """Chain monthly runs, each on the snapshots the previous one wrote; report each run.

    Run k processes the month ``first_month`` + k - 1 with the clock at 09:30 on its
    first day.  closed, renewed and opened come from the run's flags,
    current_after from the snapshot it wrote.
    """
    t = Tables(spark, root)
    out = output_dir(spark, root, out_dir, "renewal-projection")
    plans, usage = t.customer_plans, t.plan_usage
    reports = []
    for k in range(1, runs + 1):
        month_start = add_months(first_month, k - 1)
        as_of = month_start + timedelta(hours=9, minutes=30)
        run = monthly_renewal_run(usage, t.plan_instances, plans, t.plan_catalog,
                                  t.portal_users, t.lookups, month_start, as_of)
        with writing_tables(spark, f"{out}/run{k}"):
            write_snapshot(run.customer_plans, f"{out}/run{k}/customer_plans.parquet")
            write_snapshot(run.plan_usage, f"{out}/run{k}/plan_usage.parquet")
        plans = spark.read.schema(SCHEMAS["customer_plans"]).parquet(
            f"{out}/run{k}/customer_plans.parquet")
        usage = spark.read.schema(SCHEMAS["plan_usage"]).parquet(f"{out}/run{k}/plan_usage.parquet")
        current = usage.agg(F.count_if("is_current")).scalar()
        reports.append(run.stats().select(
            F.lit(k).cast("int").alias("run"), ts_lit(month_start).alias("month_start"),
            "closed", "renewed", "opened", current.alias("current_after")))
    result = reports[0]
    for report in reports[1:]:
        result = result.unionByName(report)
    return result


# -- yearly renewal -------------------------------------------------------------

def yearly_renewal_run(usage: DataFrame, instances: DataFrame, plans: DataFrame,
                       catalog: DataFrame, users: DataFrame, lookups: DataFrame,
                       as_of: datetime = AS_OF, term_months: int = 1) -> RenewalRun:
    """Close expired current yearly periods and add auto-renewed successors.

    ``term_months=1`` keeps the one-month period the service opens on a yearly
    renewal; 12 gives a whole year.
    """
    ctx = period_context(usage, instances, plans, catalog, users, lookups)
    due = (F.col("is_current") & (F.col("end_date") < ts_lit(as_of))
           & F.col("has_instance") & F.col("has_plan") & F.col("has_catalog") & F.col("has_user")
           & F.coalesce(F.col("range_key").isin(*YEARLY_RANGES), F.lit(False)))
    renews = F.coalesce(F.col("renewal_key") == AUTO_RENEWAL, F.lit(False)) & cap_allows()
    flags = WorkSets(usage.sparkSession, "yearly-flags").store(
        ctx.withColumn("is_due", due).withColumn("renews", F.col("is_due") & renews)
        .select(*USAGE_COLUMNS, F.lit(False).alias("is_change"), "is_due", "renews"))
    closed = update_where(remember(flags), F.col("is_due"), {
        "is_current": F.lit(False), "modified_date": ts_lit(as_of),
        "change_notes": append_note("change_notes", YEARLY_END_NOTE)})
    start = first_of_month(as_of)
    end = last_day(add_months(start, term_months - 1))
    successors = _with_successor_ids(
        _successor_rows(flags.where("renews"), start, end, as_of, as_of, as_of), usage)
    return RenewalRun(plans, flags, closed, _typed_usage(successors))


def renew_yearly(spark: SparkSession, root: str, as_of: datetime = AS_OF, term_months: int = 1,
                 out_dir: str | None = None) -> DataFrame:
    """Run the yearly renewal, write the next plan_usage snapshot in one write, return it."""
    t = Tables(spark, root)
    out = output_dir(spark, root, out_dir, "yearly-renewal")
    run = yearly_renewal_run(t.plan_usage, t.plan_instances, t.customer_plans,
                             t.plan_catalog, t.portal_users, t.lookups, as_of, term_months)
    write_snapshot(run.plan_usage, f"{out}/plan_usage.parquet")
    return spark.read.schema(SCHEMAS["plan_usage"]).parquet(f"{out}/plan_usage.parquet")


# -- legacy-shape renewals ----------------------------------------------------

LEGACY_COLUMNS = ["customer_plan_id", "user_id", "start_date", "end_date", "year", "month",
                  "is_current", "renewal_count", "units_sent", "change_notes",
                  "source_plan_usage_id", "is_successor"]


def legacy_usage(usage: DataFrame, instances: DataFrame) -> DataFrame:
    """Billing periods in the legacy shape: keyed by customer plan instead of instance.

    Periods whose instance does not exist have no customer plan and are left out.
    """
    inst = instances.select("customer_plan_instance_id", "customer_plan_id")
    return (usage.join(inst, "customer_plan_instance_id")
            .select("customer_plan_id", "user_id", "start_date", "end_date", "renew_date",
                    "year", "month", "is_current", "is_in_use", "renewal_count", "units_sent",
                    "change_notes", "create_date", "modified_date",
                    F.col("plan_usage_id").alias("source_plan_usage_id"),
                    F.lit(False).alias("is_successor")))


def _legacy_plan_attributes(plans: DataFrame, catalog: DataFrame) -> DataFrame:
    cat = normalize_catalog(catalog).select("plan_id", "range_key", "renewal_key")
    return (plans.select("customer_plan_id", "plan_id", "allowed_renewals",
                         F.col("is_active").alias("plan_is_active"))
            .join(cat, "plan_id"))


def _legacy_successors(candidates: DataFrame, start: datetime, end: datetime, as_of: datetime,
                       renewal_count: Column, in_use: bool = True) -> DataFrame:
    stamp = ts_lit(as_of)
    return candidates.select(
        "customer_plan_id", "user_id", ts_lit(start).alias("start_date"),
        ts_lit(end).alias("end_date"), stamp.alias("renew_date"),
        F.lit(as_of.year).alias("year"), F.lit(as_of.month).alias("month"),
        F.lit(True).alias("is_current"), F.lit(in_use).alias("is_in_use"),
        renewal_count.alias("renewal_count"), F.lit(0).alias("units_sent"),
        F.lit(RENEWED_NOTE).alias("change_notes"), stamp.alias("create_date"),
        stamp.alias("modified_date"), "source_plan_usage_id",
        F.lit(True).alias("is_successor"))


def renew_simple_usage(usage: DataFrame, instances: DataFrame, plans: DataFrame,
                       catalog: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Uncapped legacy rollover, then close every period of the month before ``as_of``'s."""
    legacy = legacy_usage(usage, instances)
    attrs = _legacy_plan_attributes(plans, catalog)
    candidates = (legacy.where("is_current").join(attrs, "customer_plan_id")
                  .where(F.col("plan_is_active")
                         & (F.col("renewal_key") == AUTO_RENEWAL)
                         & (F.col("range_key") == RENEWING_RANGE)))
    start = first_of_month(as_of)
    successors = _legacy_successors(candidates, start, last_day(start, 0, 0, 0), as_of,
                                    F.lit(1), in_use=True)
    prior = add_months(start, -1)
    closed = update_where(legacy, (F.col("year") == prior.year) & (F.col("month") == prior.month),
                          {"is_current": F.lit(False)})
    return closed.unionByName(successors.select(*closed.columns))


def renew_simple(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """Renew every current period of an active auto-renewing monthly plan; close last month."""
    t = Tables(spark, root)
    return renew_simple_usage(t.plan_usage, t.plan_instances, t.customer_plans, t.plan_catalog,
                              as_of).select(*LEGACY_COLUMNS)


RENEW_SIMPLE_SQL = """
WITH legacy AS (
  SELECT i.customer_plan_id, pu.user_id, pu.start_date, pu.end_date, pu.year, pu.month,
         pu.is_current, pu.renewal_count, pu.units_sent, pu.change_notes,
         pu.plan_usage_id AS source_plan_usage_id
  FROM plan_usage pu JOIN plan_instances i ON i.customer_plan_instance_id = pu.customer_plan_instance_id
), cand AS (
  SELECT l.* FROM legacy l
  JOIN customer_plans cp ON cp.customer_plan_id = l.customer_plan_id
  JOIN plan_catalog c ON c.plan_id = cp.plan_id
  WHERE l.is_current AND cp.is_active AND lower(rtrim(c.renewal_type)) = 'auto'
    AND lower(rtrim(c.range)) = 'monthly'
)
SELECT customer_plan_id, user_id, start_date, end_date, year, month,
       CASE WHEN year = 2024 AND month = 1 THEN false ELSE is_current END AS is_current,
       renewal_count, units_sent, change_notes, source_plan_usage_id, false AS is_successor
FROM legacy
UNION ALL
SELECT customer_plan_id, user_id, TIMESTAMP '2024-02-01 00:00:00', TIMESTAMP '2024-02-29 00:00:00',
       2024, 2, true, 1, 0, 'Plan Renewed', source_plan_usage_id, true
FROM cand
"""


def renew_legacy_usage(usage: DataFrame, instances: DataFrame, plans: DataFrame,
                       catalog: DataFrame, users: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Legacy rollover by month number, then promotion of each user's newest pending period.

    1. Candidates: current legacy periods of a monthly plan whose user exists.
    2. A successor for each candidate with an auto-renewing plan, a renewal cap that
       allows it, and a month other than the target month (``as_of``'s).
    3. Current periods of the month before, of a candidate's user and plan, close
       and leave use.
    4. Among pending periods of the target month, each user's newest (latest
       create date, then highest id) is found; that user's pending target-month
       periods on the same customer plan become current, in use and noted.
    """
    legacy = legacy_usage(usage, instances)
    attrs = _legacy_plan_attributes(plans, catalog)
    known_users = users.select("user_id").distinct()
    candidates = (legacy.where("is_current").join(attrs, "customer_plan_id")
                  .join(known_users, "user_id", "left_semi")
                  .where(F.col("range_key") == RENEWING_RANGE))
    start = first_of_month(as_of)
    renewing = candidates.where((F.col("renewal_key") == AUTO_RENEWAL)
                                & cap_allows()
                                & (F.col("month") != as_of.month))
    successors = _legacy_successors(
        renewing, start, last_day(start), as_of,
        F.coalesce(F.col("renewal_count"), F.lit(0)) + 1, in_use=True)
    prior = add_months(start, -1)
    pairs = candidates.select("customer_plan_id", "user_id").distinct().withColumn("cand", F.lit(True))
    stamp = ts_lit(as_of)
    marked = legacy.join(pairs, ["customer_plan_id", "user_id"], "left")
    closed = update_where(
        marked,
        F.col("cand").isNotNull() & F.col("is_current")
        & (F.col("year") == prior.year) & (F.col("month") == prior.month),
        {"is_current": F.lit(False), "is_in_use": F.lit(False), "modified_date": stamp}
    ).drop("cand")
    pending = closed.where(~F.col("is_current") & (F.col("year") == as_of.year)
                           & (F.col("month") == as_of.month))
    newest = (pending.groupBy("user_id")
              .agg(F.max(F.struct("create_date", "source_plan_usage_id", "customer_plan_id"))
                   .alias("n"))
              .select("user_id", F.col("n.customer_plan_id").alias("customer_plan_id"),
                      F.lit(True).alias("newest")))
    promoted = update_where(
        closed.join(newest, ["user_id", "customer_plan_id"], "left"),
        F.col("newest").isNotNull() & ~F.col("is_current")
        & (F.col("year") == as_of.year) & (F.col("month") == as_of.month),
        {"is_current": F.lit(True), "is_in_use": F.lit(True), "modified_date": stamp,
         "change_notes": append_note("change_notes", PLAN_STARTED_NOTE)}
    ).drop("newest")
    return promoted.unionByName(successors.select(*promoted.columns))


def renew_legacy(spark: SparkSession, root: str, as_of: datetime = AS_OF,
                 out_dir: str | None = None) -> DataFrame:
    """Run the legacy-shape renewal, write its snapshot in one write, and return it."""
    t = Tables(spark, root)
    out = output_dir(spark, root, out_dir, "legacy-renewal")
    result = renew_legacy_usage(t.plan_usage, t.plan_instances, t.customer_plans, t.plan_catalog,
                                t.portal_users, as_of)
    write_snapshot(result, f"{out}/legacy_usage.parquet")
    return spark.read.parquet(f"{out}/legacy_usage.parquet").select(*LEGACY_COLUMNS, "is_in_use")


TRANSITION_PLANS_SQL = """
WITH ids AS (
  SELECT max(lookup_id) FILTER (WHERE lower(value) = 'active') AS act,
         max(lookup_id) FILTER (WHERE lower(value) = 'tobeactivated') AS tba,
         max(lookup_id) FILTER (WHERE lower(value) = 'cancelled') AS can
  FROM lookups WHERE category = 'CustomerPlanStatus'
), s AS (
  SELECT c.*, c.status_lookup_id = ids.tba AS step1,
         coalesce(CASE WHEN c.status_lookup_id = ids.tba THEN ids.act ELSE c.status_lookup_id END = ids.act
                  AND c.termination_date <= TIMESTAMP '2024-02-01 00:00:00', false) AS step2,
         ids.act, ids.can
  FROM customer_plans c, ids
)
SELECT customer_plan_id, customer_id, plan_id,
       CASE WHEN step2 THEN can WHEN step1 THEN act ELSE status_lookup_id END AS status_lookup_id,
       is_active, allowed_renewals,
       CASE WHEN step1 AND step2 THEN notes || ';Activated by renewal service;Cancelled by renewal service'
            WHEN step1 THEN notes || ';Activated by renewal service'
            WHEN step2 THEN notes || ';Cancelled by renewal service'
            ELSE notes END AS notes,
       start_date, termination_date, create_date, created_by,
       CASE WHEN step1 OR step2 THEN TIMESTAMP '2024-02-20 09:30:00' ELSE modified_date END AS modified_date,
       CASE WHEN step1 OR step2 THEN 'RenewalService' ELSE modified_by END AS modified_by
FROM s
"""

MONTHLY_RENEWAL_SQL = RENEWAL_CONTEXT_SQL + """
SELECT pu.plan_usage_id, pu.customer_plan_instance_id, pu.user_id, pu.start_date, pu.end_date,
       pu.renew_date, pu.year, pu.month,
       CASE WHEN d.plan_usage_id IS NOT NULL THEN false
            WHEN ch.plan_usage_id IS NOT NULL THEN true ELSE pu.is_current END AS is_current,
       pu.is_in_use, pu.is_deleted, pu.renewal_count, pu.units_sent,
       CASE WHEN d.plan_usage_id IS NOT NULL THEN pu.change_notes || ';IsCurrent set to 0 on month end'
            WHEN ch.plan_usage_id IS NOT NULL THEN pu.change_notes || ';IsCurrent set to 1 on month start'
            ELSE pu.change_notes END AS change_notes,
       pu.create_date,
       CASE WHEN d.plan_usage_id IS NOT NULL OR ch.plan_usage_id IS NOT NULL
            THEN TIMESTAMP '2024-02-20 09:30:00' ELSE pu.modified_date END AS modified_date
FROM plan_usage pu
LEFT JOIN due d ON d.plan_usage_id = pu.plan_usage_id
LEFT JOIN changes ch ON ch.plan_usage_id = pu.plan_usage_id
UNION ALL
SELECT (SELECT max(plan_usage_id) FROM plan_usage) + row_number() OVER (ORDER BY pu.plan_usage_id),
       pu.customer_plan_instance_id, pu.user_id, TIMESTAMP '2024-02-01 00:00:00',
       TIMESTAMP '2024-02-29 23:59:59', TIMESTAMP '2024-02-01 00:00:00', 2024, 2, true, true, false,
       coalesce(pu.renewal_count, 0) + 1, 0, 'Plan Renewed', TIMESTAMP '2024-02-20 09:30:00',
       TIMESTAMP '2024-02-01 00:00:00'
FROM plan_usage pu JOIN due d ON d.plan_usage_id = pu.plan_usage_id
WHERE d.renews
"""


def _changes_sql(name: str, after: str, columns: list[str]) -> str:
    """The records of ``after`` that the table lacks or holds with other values."""
    names = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in sorted(columns))
    key = columns[0]
    return f"""
SELECT '{name}' AS table_name, a.{key} AS record_id,
       CASE WHEN b.{key} IS NULL THEN 'insert' ELSE 'update' END AS change,
       CASE WHEN b.{key} IS NOT NULL THEN list_filter([{names}], lambda x: x IS NOT NULL) END AS changed_columns
FROM ({after}) a LEFT JOIN {name} b ON a.{key} = b.{key}
WHERE b.{key} IS NULL OR len(list_filter([{names}], lambda x: x IS NOT NULL)) > 0
"""


RENEWAL_WRITE_BACK_SQL = (_changes_sql("customer_plans", TRANSITION_PLANS_SQL, PLAN_COLUMNS) + "UNION ALL"
                          + _changes_sql("plan_usage", MONTHLY_RENEWAL_SQL, USAGE_COLUMNS))

RENEW_YEARLY_SQL = """
WITH due AS (
  SELECT pu.plan_usage_id,
         coalesce(lower(rtrim(c.renewal_type)) = 'auto', false)
         AND (cp.allowed_renewals IS NULL OR cp.allowed_renewals > coalesce(pu.renewal_count, 0)) AS renews
  FROM plan_usage pu
  JOIN plan_instances i ON i.customer_plan_instance_id = pu.customer_plan_instance_id
  JOIN customer_plans cp ON cp.customer_plan_id = i.customer_plan_id
  JOIN plan_catalog c ON c.plan_id = cp.plan_id
  WHERE pu.is_current AND pu.end_date < TIMESTAMP '2024-02-20 09:30:00'
    AND EXISTS (SELECT 1 FROM portal_users u WHERE u.user_id = pu.user_id)
    AND lower(rtrim(c.range)) IN ('yearly', 'year')
)
SELECT pu.plan_usage_id, pu.customer_plan_instance_id, pu.user_id, pu.start_date, pu.end_date,
       pu.renew_date, pu.year, pu.month,
       CASE WHEN d.plan_usage_id IS NOT NULL THEN false ELSE pu.is_current END AS is_current,
       pu.is_in_use, pu.is_deleted, pu.renewal_count, pu.units_sent,
       CASE WHEN d.plan_usage_id IS NOT NULL THEN pu.change_notes || ';IsCurrent set to 0 on yearly plan end'
            ELSE pu.change_notes END AS change_notes,
       pu.create_date,
       CASE WHEN d.plan_usage_id IS NOT NULL THEN TIMESTAMP '2024-02-20 09:30:00'
            ELSE pu.modified_date END AS modified_date
FROM plan_usage pu LEFT JOIN due d ON d.plan_usage_id = pu.plan_usage_id
UNION ALL
SELECT (SELECT max(plan_usage_id) FROM plan_usage) + row_number() OVER (ORDER BY pu.plan_usage_id),
       pu.customer_plan_instance_id, pu.user_id, TIMESTAMP '2024-02-01 00:00:00',
       TIMESTAMP '2024-02-29 23:59:59', TIMESTAMP '2024-02-20 09:30:00', 2024, 2, true, true, false,
       coalesce(pu.renewal_count, 0) + 1, 0, 'Plan Renewed', TIMESTAMP '2024-02-20 09:30:00',
       TIMESTAMP '2024-02-20 09:30:00'
FROM plan_usage pu JOIN due d ON d.plan_usage_id = pu.plan_usage_id
WHERE d.renews
"""


RENEW_LEGACY_SQL = """
WITH legacy AS (
  SELECT i.customer_plan_id, pu.user_id, pu.start_date, pu.end_date, pu.year, pu.month, pu.is_current,
         pu.is_in_use, pu.renewal_count, pu.units_sent, pu.change_notes, pu.create_date,
         pu.plan_usage_id AS source_plan_usage_id
  FROM plan_usage pu JOIN plan_instances i ON i.customer_plan_instance_id = pu.customer_plan_instance_id
), attrs AS (
  SELECT cp.customer_plan_id, cp.allowed_renewals, lower(rtrim(c.range)) AS rk,
         lower(rtrim(c.renewal_type)) AS tk
  FROM customer_plans cp JOIN plan_catalog c ON c.plan_id = cp.plan_id
), cand AS (
  SELECT l.*, a.allowed_renewals, a.tk FROM legacy l JOIN attrs a ON a.customer_plan_id = l.customer_plan_id
  WHERE l.is_current AND a.rk = 'monthly' AND l.user_id IN (SELECT user_id FROM portal_users)
), pairs AS (SELECT DISTINCT customer_plan_id, user_id FROM cand),
closed AS (
  SELECT l.customer_plan_id, l.user_id, l.start_date, l.end_date, l.year, l.month,
         CASE WHEN p.user_id IS NOT NULL AND l.is_current AND l.year = 2024 AND l.month = 1
              THEN false ELSE l.is_current END AS is_current,
         CASE WHEN p.user_id IS NOT NULL AND l.is_current AND l.year = 2024 AND l.month = 1
              THEN false ELSE l.is_in_use END AS is_in_use,
         l.renewal_count, l.units_sent, l.change_notes, l.create_date, l.source_plan_usage_id
  FROM legacy l LEFT JOIN pairs p ON p.customer_plan_id = l.customer_plan_id AND p.user_id = l.user_id
), newest AS (
  SELECT user_id, customer_plan_id FROM closed
  WHERE NOT is_current AND year = 2024 AND month = 2
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY create_date DESC, source_plan_usage_id DESC) = 1
), promoted AS (
  SELECT c.*, n.user_id IS NOT NULL AND NOT c.is_current AND c.year = 2024 AND c.month = 2 AS hit
  FROM closed c LEFT JOIN newest n ON n.user_id = c.user_id AND n.customer_plan_id = c.customer_plan_id
)
SELECT customer_plan_id, user_id, start_date, end_date, year, month,
       CASE WHEN hit THEN true ELSE is_current END AS is_current, renewal_count, units_sent,
       CASE WHEN hit THEN change_notes || ' ; Plan Started' ELSE change_notes END AS change_notes,
       source_plan_usage_id, false AS is_successor,
       CASE WHEN hit THEN true ELSE is_in_use END AS is_in_use
FROM promoted
UNION ALL
SELECT customer_plan_id, user_id, TIMESTAMP '2024-02-01 00:00:00', TIMESTAMP '2024-02-29 23:59:59', 2024, 2,
       true, coalesce(renewal_count, 0) + 1, 0, 'Plan Renewed', source_plan_usage_id, true, true
FROM cand
WHERE tk = 'auto' AND (allowed_renewals IS NULL OR allowed_renewals > coalesce(renewal_count, 0))
  AND month <> 2
"""

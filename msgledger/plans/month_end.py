"""The month end in one run: report, renewals and purge, each on what the step before left."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.functions.periods import AS_OF, MONTH_START, purge_cutoff
from msgledger.operators.mutations import added_log, count_changes, remember, update_log
from msgledger.plans.renewal import (PLAN_COLUMNS, USAGE_COLUMNS, monthly_renewal_run, transition, write_snapshot,
                                     yearly_renewal_run)
from msgledger.plans.reporting import usage_by_user
from msgledger.plans.retention import surviving_tables
from msgledger.session import output_dir
from msgledger.sources.tables import Tables, read_table, table_path, writing_tables

CHANGED_TABLES = ("customer_plans", "plan_usage", "messages", "destinations", "message_usages")


def table_changes(name: str, before: DataFrame, after: DataFrame, changes: DataFrame | None) -> DataFrame:
    """A table's rows before and after, and the counted ``changes``; without them rows were only removed.

    Counting the rows of a whole table reads no column of it.
    """
    rows = before.agg(F.count(F.lit(1)).alias("rows_before")).withColumn(
        "rows_after", after.agg(F.count(F.lit(1))).scalar())
    if changes is None:
        none = F.lit(0).cast("long")
        counts = {"added": none, "changed": none, "removed": F.col("rows_before") - F.col("rows_after")}
    else:
        rows = rows.withColumn("counts", changes.select(F.struct("*")).scalar())
        counts = {name: F.col("counts")[name] for name in ("added", "changed", "removed")}
    return rows.withColumns(counts).select(F.lit(name).alias("table_name"), "rows_before", "added", "changed", "removed", "rows_after")


def month_end_run(spark: SparkSession, root: str, month_start: datetime = MONTH_START, as_of: datetime = AS_OF,
                  out_dir: str | None = None) -> DataFrame:
    """Write the usage report, then renew monthly and yearly periods, then purge; report the changes.

    The report comes first because the purge removes messages it counts.  The final tables
    lie in the output folder, what the monthly renewal left in its subfolder ``renewed``.  The
    changes are counted from the records that the steps changed; no table is compared as a whole.
    """
    t = Tables(spark, root)
    out = output_dir(spark, root, out_dir, "month-end")
    with writing_tables(spark, out):
        write_snapshot(usage_by_user(spark, root, as_of), table_path(out, "usage_by_user"))

        monthly = monthly_renewal_run(t.plan_usage, t.plan_instances, t.customer_plans, t.plan_catalog,
                                      t.portal_users, t.lookups, month_start, as_of)
        write_snapshot(monthly.customer_plans, table_path(out, "customer_plans"))
        write_snapshot(monthly.plan_usage, table_path(f"{out}/renewed", "plan_usage"))
        yearly = yearly_renewal_run(
            read_table(spark, f"{out}/renewed", "plan_usage"), t.plan_instances, read_table(spark, out, "customer_plans"),
            t.plan_catalog, t.portal_users, t.lookups, as_of)
        write_snapshot(yearly.plan_usage, table_path(out, "plan_usage"))

        for name, rows in surviving_tables(t.messages, t.destinations, t.message_usages, purge_cutoff(as_of)).items():
            write_snapshot(rows, table_path(out, name))

    transitions = update_log(transition(remember(t.customer_plans), t.lookups, month_start, as_of), PLAN_COLUMNS)
    periods = [log for run in (monthly, yearly) for log in (update_log(run.updated, USAGE_COLUMNS), added_log(run.successors))]
    changes = {"customer_plans": count_changes(transitions, PLAN_COLUMNS[:1]),
               "plan_usage": count_changes(reduce(DataFrame.unionByName, periods), USAGE_COLUMNS[:1])}
    final = Tables(spark, out)
    return reduce(DataFrame.unionByName, [table_changes(name, t[name], final[name], changes.get(name))
                                          for name in CHANGED_TABLES])

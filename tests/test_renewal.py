"""Renewal jobs against SQL statements of the expected snapshots, plus run properties."""

import pytest
from pyspark.sql import functions as F

from msgledger.operators.mutations import changed_rows, remember, update_where
from msgledger.plans import renewal
from msgledger.sources.tables import Tables
from tests.helpers import assert_matches_sql, spark_rows

CASES = [
    (renewal.transition_plans, renewal.TRANSITION_PLANS_SQL),
    (renewal.renewal_plan_changes, renewal.RENEWAL_PLAN_CHANGES_SQL),
    (renewal.renewal_due_periods, renewal.RENEWAL_DUE_PERIODS_SQL),
    (renewal.monthly_renewal, renewal.MONTHLY_RENEWAL_SQL),
    (renewal.renew_yearly, renewal.RENEW_YEARLY_SQL),
    (renewal.renew_simple, renewal.RENEW_SIMPLE_SQL),
    (renewal.renew_legacy, renewal.RENEW_LEGACY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, root), sql, root)


def test_monthly_run_keeps_every_row_and_adds_unique_ids(spark, sf_small):
    before = Tables(spark, sf_small).plan_usage
    after = renewal.monthly_renewal(spark, sf_small)
    due = renewal.renewal_due_periods(spark, sf_small)
    renewed = due.where("renews").count()
    assert after.count() == before.count() + renewed
    assert after.select("plan_usage_id").distinct().count() == after.count()


def test_projection_chains_runs(spark, sf_small):
    rows = renewal.renewal_projection(spark, sf_small).orderBy("run").collect()
    assert [r.run for r in rows] == [1, 2, 3]
    assert all(r.current_after >= 0 for r in rows)


def test_legacy_renewal_promotes_newest_pending(spark, odd_dir):
    out = renewal.renew_legacy(spark, odd_dir)
    successors = out.where("is_successor")
    assert successors.where(F.col("month") != 2).count() == 0
    assert out.where(~F.col("is_successor")).count() == out.select("source_plan_usage_id").where(
        ~F.col("is_successor")).distinct().count()


@pytest.mark.parametrize("folder", ["sf_small", "sf_medium"])
def test_written_back_records_turn_the_input_into_the_renewals_output(spark, request, scratch_dir, folder):
    root = request.getfixturevalue(folder)
    assert_matches_sql(renewal.renewal_write_back(spark, root, out_dir=f"{scratch_dir}/w"), renewal.RENEWAL_WRITE_BACK_SQL, root)
    renewal.monthly_renewal(spark, root, out_dir=f"{scratch_dir}/m")
    before, after = Tables(spark, root), Tables(spark, f"{scratch_dir}/m")
    for name in ("customer_plans", "plan_usage"):
        written = spark.read.parquet(f"{scratch_dir}/w/{name}.parquet").select(*before[name].columns)
        assert 0 < written.count() < before[name].count()
        applied = before[name].join(written, before[name].columns[0], "left_anti").unionByName(written)
        assert spark_rows(applied) == spark_rows(after[name])


def test_changed_rows_ignore_values_set_to_what_they_were(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, "b", 5), (3, None, 7)], "id long, note string, n int")
    updated = update_where(remember(rows), F.col("id") < 3, {"note": F.lit("a"), "n": F.lit(None).cast("int")})
    assert [tuple(r) for r in changed_rows(updated, rows.columns).collect()] == [(2, "a", None, ["n", "note"])]

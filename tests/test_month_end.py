"""Runs over many tables: month end, archive, merged users, masked copies, and trends."""

import pytest
from pyspark.sql import functions as F

from msgledger.plans import masking, merging, month_end, renewal, retention, trends
from msgledger.plans.reporting import usage_by_user
from msgledger.sources.tables import Tables
from tests.helpers import assert_matches_sql, spark_rows

CASES = [
    (trends.sending_spikes, trends.SENDING_SPIKES_SQL),
    (trends.subscription_movements, trends.SUBSCRIPTION_MOVEMENTS_SQL),
    (merging.merge_duplicate_users, merging.MERGE_DUPLICATE_USERS_SQL),
    (retention.archive_expiring_messages, retention.ARCHIVE_EXPIRING_MESSAGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "sf_medium"])
def test_matches_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, root), sql, root)


def test_archive_and_survivors_are_the_input_and_a_rerun_adds_nothing(spark, odd_dir, scratch_dir):
    archive = f"{scratch_dir}/archive"
    first = spark_rows(retention.archive_expiring_messages(spark, odd_dir, archive_dir=archive))
    assert first == spark_rows(retention.archive_expiring_messages(spark, odd_dir, archive_dir=archive))
    retention.retention_purge(spark, odd_dir, out_dir=f"{scratch_dir}/left")
    for name, left in retention.survivors_schema_check(spark, f"{scratch_dir}/left").items():
        archived = spark.read.parquet(f"{archive}/{name}").select(*left.columns)
        assert spark_rows(archived) + spark_rows(left) == spark_rows(Tables(spark, odd_dir)[name]), name


def test_merged_users_share_no_address_and_a_rerun_merges_nothing(spark, sf_medium, scratch_dir):
    once = merging.merge_duplicate_users(spark, sf_medium, out_dir=f"{scratch_dir}/a")
    assert once.agg(F.sum("merged_users")).first()[0] > 0
    again = merging.merge_users(Tables(spark, f"{scratch_dir}/a").portal_users)
    assert spark_rows(again) == spark_rows(Tables(spark, f"{scratch_dir}/a").portal_users)


def test_masked_copy_reports_the_same_units_and_shows_no_address(spark, sf_small, scratch_dir):
    got = masking.mask_snapshot(spark, sf_small, out_dir=scratch_dir + "/m")
    plain = usage_by_user(spark, sf_small)
    assert spark_rows(got.select("user_id", "total_units")) == spark_rows(plain.select("user_id", "total_units"))
    for name in masking.MASKED_TABLES:
        copy, table = spark.read.parquet(f"{scratch_dir}/m/{name}.parquet"), Tables(spark, sf_small)[name]
        assert copy.count() == table.count() and copy.schema == table.schema
        for column, kind in copy.dtypes:
            assert kind != "string" or copy.where(F.col(column).contains("@")).count() == 0, (name, column)


def test_month_end_counts_what_each_job_changes(spark, sf_small, scratch_dir):
    rows = {r.table_name: r for r in month_end.month_end_run(spark, sf_small, out_dir=scratch_dir + "/e").collect()}
    assert set(rows) == set(month_end.CHANGED_TABLES)
    for name, r in rows.items():
        before = spark_rows(Tables(spark, sf_small)[name])
        after = spark_rows(Tables(spark, scratch_dir + "/e")[name])
        assert (r.rows_before, r.rows_after) == (before.total(), after.total())
        key = (lambda row: row) if name == "message_usages" else (lambda row: row[0])
        old, new = {key(x) for x in before}, {key(x) for x in after}
        assert r.added == sum(n for x, n in after.items() if key(x) not in old)
        assert r.removed == sum(n for x, n in before.items() if key(x) not in new)
        assert r.changed == sum(n for x, n in (after - before).items() if key(x) in old)
    assert rows["plan_usage"].added > 0 and rows["messages"].removed > 0
    assert spark_rows(spark.read.parquet(scratch_dir + "/e/usage_by_user.parquet")) == spark_rows(usage_by_user(spark, sf_small))


def test_projection_reports_what_each_run_wrote(spark, sf_small, scratch_dir):
    rows = renewal.renewal_projection(spark, sf_small, out_dir=scratch_dir + "/p").orderBy("run").collect()
    before = {r.plan_usage_id: r for r in Tables(spark, sf_small).plan_usage.collect()}
    for r in rows:
        after = {x.plan_usage_id: x for x in Tables(spark, f"{scratch_dir}/p/run{r.run}").plan_usage.collect()}
        turned = [(before[i].is_current, after[i].is_current) for i in before]
        noted = [i for i in before if before[i].change_notes is not None and after[i].change_notes != before[i].change_notes]
        assert r.renewed == len(set(after) - set(before))
        assert r.current_after == sum(bool(x.is_current) for x in after.values())
        assert r.closed >= turned.count((True, False)) and r.opened >= turned.count((False, True))
        assert r.closed + r.opened >= len(noted)
        assert r.current_after == sum(bool(x.is_current) for x in before.values()) + r.renewed \
            - turned.count((True, False)) + turned.count((False, True)) + turned.count((None, True))
        before = after

"""Work sets, marks of complete snapshots, and change logs."""

import os

import pytest
from pyspark.sql import functions as F

from msgledger.operators.graph import connected_components
from msgledger.operators.mutations import added_log, count_changes, remember, update_log, update_where
from msgledger.plans import migration, renewal
from msgledger.session import WorkSets
from msgledger.sources.tables import Tables, UnfinishedSnapshot, writing_tables
from tests.helpers import spark_rows


def plan_of(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_a_work_set_is_read_by_columns_until_it_is_dropped(spark):
    sets = WorkSets(spark, "test")
    rows = spark.range(5).select("id", F.col("id").cast("string").alias("text"), F.lit(None).cast("int").alias("n"))
    first, second = sets.store(rows), sets.store(rows.limit(0))
    assert spark_rows(first) == spark_rows(rows) and first.dtypes == rows.dtypes and second.count() == 0
    assert "ReadSchema: struct<id:bigint>" in plan_of(first.select("id"))
    folders = [os.path.dirname(s.inputFiles()[0].removeprefix("file:")) for s in (first, sets.store(rows))]
    sets.keep(first)
    assert [os.path.isdir(f) for f in folders] == [True, False]


def test_tables_of_a_stopped_run_are_refused(spark, sf_small, scratch_dir):
    with pytest.raises(RuntimeError, match="stopped"):
        with writing_tables(spark, scratch_dir):
            Tables(spark, sf_small).lookups.write.parquet(f"{scratch_dir}/lookups.parquet")
            raise RuntimeError("stopped")
    with pytest.raises(UnfinishedSnapshot, match="did not complete"):
        Tables(spark, scratch_dir)


def test_a_complete_run_is_read_until_another_one_stops(spark, sf_small, scratch_dir):
    with writing_tables(spark, scratch_dir):
        Tables(spark, sf_small).lookups.write.parquet(f"{scratch_dir}/lookups.parquet")
    assert Tables(spark, scratch_dir).lookups.count() == Tables(spark, sf_small).lookups.count()
    with pytest.raises(RuntimeError):
        with writing_tables(spark, scratch_dir):
            raise RuntimeError
    with pytest.raises(UnfinishedSnapshot):
        Tables(spark, scratch_dir)


def test_a_row_changed_twice_counts_once_and_one_changed_back_not_at_all(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, "a"), (4, "a")], "id long, note string")
    once = update_where(remember(rows), F.col("id").isin(1, 2, 4), {"note": F.lit("b")})
    after = once.select("id", "note").unionByName(spark.createDataFrame([(9, "new")], "id long, note string"))
    twice = update_where(remember(after), F.col("id").isin(1, 2, 9), {
        "note": F.when(F.col("id") == 2, F.lit("a")).otherwise(F.lit("c"))})
    log = (update_log(once, rows.columns).unionByName(added_log(after.where("id = 9")))
           .unionByName(update_log(twice, rows.columns)))
    # Changed: 1 and both rows of 4; 2 is as it was; 9 is new, whatever happened to it since.
    assert tuple(count_changes(log, ["id"]).first()) == (1, 3, 0)
    assert tuple(count_changes(log.limit(0), ["id"]).first()) == (0, 0, 0)


def test_components_are_the_same_with_and_without_hubs(spark):
    links = spark.createDataFrame([(0, n) for n in range(1, 40)] + [(n, n + 1) for n in range(50, 70)] + [(39, 100)],
                                  "a long, b long")
    assert spark_rows(connected_components(links, hub_edges=0)) == spark_rows(connected_components(links))


@pytest.fixture()
def skew_settings(spark):
    """Broadcasts off and thresholds so low that a test's hot key counts as one."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_rows_of_a_very_large_plan_group_are_split(spark, sf_small, skew_settings):
    plans = Tables(spark, sf_small).customer_plans
    hot = plans.limit(1).drop("customer_plan_id").join(
        spark.range(10**6, 10**6 + 60000, numPartitions=8).withColumnRenamed("id", "customer_plan_id")).select(*plans.columns)
    legacy = plans.unionByName(hot)
    groups = WorkSets(spark, "test").store(migration.legacy_groups(legacy))
    instances = migration.legacy_instances(legacy, groups)
    assert len(instances.collect()) == legacy.count()
    assert "skew=true" in plan_of(instances)


def test_renewal_flags_read_the_joined_periods_once(spark, sf_small):
    due = renewal.renewal_due_periods(spark, sf_small)
    assert "plan_usage.parquet" not in plan_of(due) and "plan_instances.parquet" not in plan_of(due)

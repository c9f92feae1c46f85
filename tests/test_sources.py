"""Reading raw tables with declared schemas."""

import os
import shutil
import uuid

import pytest

from msgledger.sources import footers, tables
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_profiles_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_matches_sql(tables.load_raw_tables(spark, root), tables.LOAD_RAW_TABLES_SQL, root)


def test_timestamps_read_without_zone(spark, sf_small):
    df = tables.read_table(spark, sf_small, "messages")
    assert df.schema["date"].dataType.simpleString() == "timestamp_ntz"


def test_type_mismatch_names_the_table(spark, sf_small, scratch_dir):
    for name in tables.RAW_TABLES:
        shutil.copy(os.path.join(sf_small, f"{name}.parquet"), scratch_dir)
    # A made-up lookups file whose code column has the wrong type.
    os.remove(os.path.join(scratch_dir, "lookups.parquet"))
    bad = tables.read_table(spark, sf_small, "lookups").selectExpr(
        "lookup_id", "lookup_category_id", "CAST(category_code AS STRING) AS category_code",
        "category", "value", "description", "is_active", "create_date")
    bad.coalesce(1).write.parquet(os.path.join(scratch_dir, "lookups.parquet"))
    with pytest.raises(tables.SchemaMismatch, match="table lookups: column category_code"):
        tables.load_raw_tables(spark, scratch_dir)


def test_missing_column_names_the_table(spark, sf_small, scratch_dir):
    tables.read_table(spark, sf_small, "accounts").drop("name").write.parquet(
        os.path.join(scratch_dir, "accounts.parquet"))
    with pytest.raises(tables.SchemaMismatch, match="table accounts: missing column name"):
        tables.read_table(spark, scratch_dir, "accounts")


def jobs_of(spark, action) -> int:
    """Number of Spark jobs that ``action`` starts."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        action()
    finally:
        spark.sparkContext.setJobGroup("", "")
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_number_of_files_does_not_change_the_number_of_jobs(spark, sf_small, scratch_dir):
    users = tables.read_table(spark, sf_small, "portal_users")
    for folder, files in (("few", 3), ("many", 24)):
        users.repartition(files).write.parquet(f"{scratch_dir}/{folder}/portal_users.parquet")
    few, many = (jobs_of(spark, lambda f=f: tables.check_schema(spark, f"{scratch_dir}/{f}", "portal_users")) for f in ("few", "many"))
    assert 0 < many == few


def test_one_odd_file_among_many_fails_by_name(spark, sf_small, scratch_dir):
    path = f"{scratch_dir}/accounts.parquet"
    accounts = tables.read_table(spark, sf_small, "accounts")
    accounts.repartition(9).write.parquet(path)
    tables.check_schema(spark, scratch_dir, "accounts")
    accounts.drop("name").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(tables.SchemaMismatch, match="table accounts: missing column name .*part-"):
        tables.check_schema(spark, scratch_dir, "accounts")


def test_files_that_only_spark_opens_are_kinds_of_their_own():
    assert footers.footer_text("viewfs://store/a/part-0.parquet") == "viewfs://store/a/part-0.parquet"

"""Subscriptions, the run manifest and report exports."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.fs
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from msgledger.plans import reporting, subscriptions
from tests.helpers import assert_matches_sql, spark_rows

CASES = [
    (subscriptions.subscription_recipients, subscriptions.SUBSCRIPTION_RECIPIENTS_SQL),
    (subscriptions.recipients_per_report, subscriptions.RECIPIENTS_PER_REPORT_SQL),
    (subscriptions.report_manifest, subscriptions.REPORT_MANIFEST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, root), sql, root)


def test_legacy_date_text_pads_the_day():
    from datetime import datetime
    assert subscriptions.legacy_date_text(datetime(2024, 2, 1)) == "Feb  1 2024 "
    assert subscriptions.legacy_date_text(datetime(2024, 1, 31, 23, 59, 59)) == "Jan 31 2024 "


def test_mail_body_has_two_lines_with_network_line_ends(spark, sf_small):
    bodies = {r.report_name: r.body for r in subscriptions.report_manifest(spark, sf_small).collect()}
    assert bodies["MonthlyUserReport"] == (
        "This is an automated message.\r\nAttached is the Monthly User Report.Please view the attachment.")
    assert bodies["ESignReport"] == (
        "This is an automated message.\r\nAttached is the ESign Report from Jan  1 2024  to Jan 31 2024 ")


def test_unknown_token_fails(spark):
    # Made-up subscription rows for the test.
    subs = spark.createDataFrame(
        [(1, 7, "CertifiedReport", "LAST_WEEK", "7", "C", "a@x.test", True, None)],
        "subscription_id long, customer_id long, report_name string, date_param string, "
        "param string, param_type string, recipients string, is_active boolean, "
        "created_date timestamp_ntz")
    with pytest.raises(Exception, match="unknown report window token"):
        subscriptions.build_report_manifest(subs).collect()


def test_tsv_round_trip_equals_usage_report(spark, odd_dir, scratch_dir):
    out = f"{scratch_dir}/tsv"
    back = subscriptions.export_usage_tsv(spark, odd_dir, out_dir=out)
    assert os.path.isfile(f"{out}/MonthlyUserReport_January2024.csv")
    with open(f"{out}/MonthlyUserReport_January2024.csv", encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n").split("\t") == [
            "user_id", "address", "user_name", "customer_name", "total_units"]
    assert spark_rows(back) == spark_rows(reporting.usage_by_user(spark, odd_dir))


def test_xml_round_trip_keeps_text(spark, odd_dir, scratch_dir):
    back = subscriptions.export_report_xml(spark, odd_dir, out_dir=f"{scratch_dir}/xml")
    t_subs = subscriptions.Tables(spark, odd_dir).report_subscriptions
    manifest = subscriptions.build_report_manifest(t_subs)
    t = subscriptions.Tables(spark, odd_dir)
    expected = subscriptions.message_extract(manifest, t_subs, t.portal_users, t.messages,
                                             t.message_usages)
    assert spark_rows(back) == spark_rows(expected.select(*back.columns))


def test_every_subscription_gets_its_named_file(spark, odd_dir, scratch_dir):
    manifest = subscriptions.export_reports(spark, odd_dir, out_dir=f"{scratch_dir}/rep").collect()
    wanted = {r.subscription_id: r.file_name for r in subscriptions.report_manifest(spark, odd_dir).collect()}
    assert {r.subscription_id: r.file_name for r in manifest} == wanted
    folders = [f for f in os.listdir(f"{scratch_dir}/rep") if not f.startswith("_")]
    assert sorted(folders) == sorted(map(str, wanted))
    assert {r.rows == 0 for r in manifest} == {True, False}
    for row in manifest:
        path = row.path.replace("file:", "")
        assert [f for f in os.listdir(os.path.dirname(path)) if not f.startswith(".")] == [row.file_name]
        if row.format == "tsv":
            back = spark.read.options(**subscriptions.TSV_READ_OPTIONS).csv(path)
        else:
            back = spark.read.format("xml").option("rowTag", subscriptions.XML_ROW_TAG).load(path)
        assert back.count() == row.rows


def test_both_window_bounds_reach_the_message_scan(spark, sf_small):
    t = subscriptions.Tables(spark, sf_small)
    manifest = subscriptions.build_report_manifest(t.report_subscriptions)
    plan = subscriptions.message_extract(manifest, t.report_subscriptions, t.portal_users, t.messages,
                                         t.message_usages)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date,2024-01-01" in plan and "LessThan(date,2024-02-01" in plan


def test_tab_separated_values_keep_line_breaks(spark, scratch_dir):
    # Made-up values with every character that could end a field or a line.
    values = ["a\nb", "c\rd", "e\r\nf", "tab\there", 'quote " here', " blanks ", "", None, "\\"]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v string").repartition(1)
    rows.write.options(**subscriptions.TSV_OPTIONS).csv(f"{scratch_dir}/t")
    back = spark.read.options(**subscriptions.TSV_READ_OPTIONS).schema("id long, v string").csv(f"{scratch_dir}/t")
    assert {r.id: r.v for r in back.collect()} == dict(enumerate(values))


def test_publishing_again_changes_nothing(tmp_path):
    store = pa.fs.LocalFileSystem()
    (tmp_path / "s" / "subscription_id=1").mkdir(parents=True)
    (tmp_path / "s" / "subscription_id=1" / "part-0.csv").write_text("rows")
    for _ in range(2):                                   # as when a task is lost after its renames
        for number in (1, 2):
            subscriptions.publish_attachment(store, f"{tmp_path}/s/subscription_id={number}", f"{tmp_path}/{number}/r.csv", b"none")
    assert [(tmp_path / str(n) / "r.csv").read_text() for n in (1, 2)] == ["rows", "none"]


def test_attachments_need_a_store_that_tasks_open(spark, sf_small):
    manifest = subscriptions.report_manifest(spark, sf_small)
    with pytest.raises(ValueError, match="attachments cannot be published"):
        subscriptions._publish_attachments(manifest, "viewfs://store/a/_tsv", "viewfs://store/a", "")


@pytest.mark.parametrize("kind", ["csv", "xml"])
def test_attachments_equal_written_files_without_a_file_writer_for_each(spark, scratch_dir, monkeypatch, kind):
    # Made-up values with characters that each format has to escape or keep.
    values = ["a\nb", "e\r\nf", "tab\there", 'quote " here', " blanks ", "", None, "\\", "<a> & ]]>", "</rows>", "\u00e9\U0001f600"]
    rows = spark.createDataFrame([(i, v, datetime(2024, 1, 2, 3, 4, 5, i)) for i, v in enumerate(values)],
                                 "subscription_id long, v string, at timestamp_ntz")
    options = subscriptions.TSV_OPTIONS if kind == "csv" else subscriptions.XML_OPTIONS
    # The last subscription has no rows.
    wanted = {len(values): {"csv": b"v\tat\n", "xml": b"<rows>\n</rows>\n"}[kind]}
    for number in range(len(values)):
        plain = f"{scratch_dir}/plain/{number}"
        (rows.where(F.col("subscription_id") == number).drop("subscription_id").coalesce(1)
         .write.format(kind).options(**options).save(plain))
        wanted[number] = b"".join(part.read_bytes() for part in Path(plain).glob("part-*"))

    def refuse(*_):
        raise AssertionError("a file writer for each subscription")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", refuse)
    manifest = spark.range(len(values) + 1).select(F.col("id").alias("subscription_id"), F.lit("r").alias("file_name"))
    write = {"csv": subscriptions._write_tsv, "xml": subscriptions._write_xml}[kind]
    write(manifest, rows, f"{scratch_dir}/out")
    found = {int(f.parent.name): f.read_bytes() for f in Path(scratch_dir, "out").glob("*/*")}
    assert found == wanted

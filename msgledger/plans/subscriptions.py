"""Report subscriptions: recipients, the run manifest, and the scoped extracts.

Each subscription names a report, a window token, a scope (a customer id or a
user address) and a delimited recipient list.  The manifest resolves every
subscription's window, subject, body and attachment name in one projection over
all subscriptions; the extracts are one join between the manifest and the data,
dealt out by subscription to tasks that write each one's attachment, without any
loop on the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from msgledger.functions.periods import (AS_OF, midnight, month_abbr, month_name,
                                         report_window, ts_lit)
from msgledger.functions.text import fold_address
from msgledger.plans.reporting import build_usage_by_user
from msgledger.session import WorkSets, output_dir, shuffle_partitions
from msgledger.sources.footers import open_store
from msgledger.sources.tables import Tables

# The only window token the service schedules with.
PREVIOUS_MONTH = "PREVIOUS_MONTH"

MONTHLY_USER_REPORT = "MonthlyUserReport"
# Reports mailed as XML attachments: report name, subject, file name and the
# message type their extract covers.
XML_REPORTS = (
    ("CertifiedReport", "Certified Report ", "CertifiedReport.xml", "Certified"),
    ("ESignReport", "ESign Report ", "ESignReport.xml", "ESign"),
    ("SecureReport", "Secure Report ", "SecureReport.xml", "Secure"),
)
AUTOMATED_INTRO = "This is an automated message.\r\n"
MONTHLY_BODY = AUTOMATED_INTRO + "Attached is the Monthly User Report.Please view the attachment."

SCOPE_CUSTOMER, SCOPE_USER = "C", "U"


def recipient_list(subscriptions: DataFrame) -> DataFrame:
    """One row per kept recipient: items split on ';', trimmed, empty ones dropped."""
    items = F.filter(F.transform(F.split("recipients", ";"), lambda x: F.trim(x)),
                     lambda x: x != F.lit(""))
    return (subscriptions.select("subscription_id", F.posexplode(items).alias("pos", "address"))
            .select("subscription_id", (F.col("pos") + 1).cast("int").alias("position"),
                    "address", F.lower("address").alias("address_key")))


def subscription_recipients(spark: SparkSession, root: str) -> DataFrame:
    """Every recipient address of every report subscription, in list order."""
    return recipient_list(Tables(spark, root).report_subscriptions)


SUBSCRIPTION_RECIPIENTS_SQL = """
WITH items AS (
  SELECT subscription_id, trim(unnest(string_split(recipients, ';'))) AS address,
         generate_subscripts(string_split(recipients, ';'), 1) AS raw_pos
  FROM report_subscriptions
)
SELECT subscription_id,
       CAST(row_number() OVER (PARTITION BY subscription_id ORDER BY raw_pos) AS INTEGER) AS position,
       address, lower(address) AS address_key
FROM items WHERE address <> ''
"""


def build_recipients_per_report(subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    active = subscriptions.where(F.col("is_active"))
    portal = (users.select(F.lower(F.trim("address")).alias("address_key")).distinct()
              .withColumn("is_portal", F.lit(True)))
    distinct_recipients = (recipient_list(active)
                           .join(active.select("subscription_id", "report_name"), "subscription_id")
                           .select("report_name", "address_key").distinct()
                           .join(portal, "address_key", "left")
                           .groupBy("report_name")
                           .agg(F.count(F.lit(1)).alias("recipients"),
                                F.count_if(F.col("is_portal").isNotNull()).alias("portal_recipients")))
    counts = active.groupBy("report_name").agg(F.count(F.lit(1)).alias("subscriptions"))
    return (counts.join(distinct_recipients, "report_name", "left")
            .select("report_name", "subscriptions",
                    F.coalesce("recipients", F.lit(0)).alias("recipients"),
                    F.coalesce("portal_recipients", F.lit(0)).alias("portal_recipients")))


def recipients_per_report(spark: SparkSession, root: str) -> DataFrame:
    """Active subscriptions, distinct recipients and portal-user recipients per report."""
    t = Tables(spark, root)
    return build_recipients_per_report(t.report_subscriptions, t.portal_users)


RECIPIENTS_PER_REPORT_SQL = """
WITH act AS (SELECT * FROM report_subscriptions WHERE is_active),
items AS (
  SELECT report_name, lower(trim(unnest(string_split(recipients, ';')))) AS address_key FROM act
), r AS (
  SELECT report_name, count(DISTINCT address_key) AS recipients,
         count(DISTINCT address_key) FILTER (
           WHERE address_key IN (SELECT lower(trim(address)) FROM portal_users)) AS portal_recipients
  FROM items WHERE address_key <> '' GROUP BY report_name
)
SELECT a.report_name, count(*) AS subscriptions, coalesce(max(r.recipients), 0) AS recipients,
       coalesce(max(r.portal_recipients), 0) AS portal_recipients
FROM act a LEFT JOIN r ON r.report_name = a.report_name
GROUP BY a.report_name
"""


def legacy_date_text(value: datetime) -> str:
    """``Mon dd yyyy `` with the day padded by blanks, as the mail bodies print a bound."""
    return f"{month_abbr(value)} {value.day:>2} {value.year} "


def build_report_manifest(subscriptions: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Window, subject, body, file name and format of every subscription's next run.

    The window depends only on the token and the run's midnight, so it enters
    the plan as literals; an unknown token or report name fails the job.
    """
    start, end = report_window(midnight(as_of))
    token_ok = F.upper("date_param") == PREVIOUS_MONTH
    window_start = F.when(token_ok, ts_lit(start)).otherwise(
        F.raise_error(F.concat(F.lit("unknown report window token: "), F.col("date_param"))))
    span = f"from {legacy_date_text(start)} to {legacy_date_text(end)}"
    name = F.col("report_name")
    subject: Column = F.when(name == MONTHLY_USER_REPORT,
                             F.lit(f"Monthly User Report for {month_name(start)} {start.year}"))
    body: Column = F.when(name == MONTHLY_USER_REPORT, F.lit(MONTHLY_BODY))
    file_name: Column = F.when(name == MONTHLY_USER_REPORT,
                               F.lit(f"MonthlyUserReport_{month_name(start)}{start.year}.csv"))
    for report, report_subject, report_file, _ in XML_REPORTS:
        label = report_subject.strip()
        subject = subject.when(name == report, F.lit(report_subject))
        body = body.when(name == report, F.lit(f"{AUTOMATED_INTRO}Attached is the {label} {span}"))
        file_name = file_name.when(name == report, F.lit(report_file))
    unknown = F.raise_error(F.concat(F.lit("unknown report: "), name))
    return subscriptions.select(
        "subscription_id", "report_name",
        window_start.alias("from_date"), ts_lit(end).alias("to_date"),
        F.lit(start.strftime("%m/%d/%Y")).alias("from_text"),
        F.lit(end.strftime("%m/%d/%Y")).alias("to_text"),
        subject.otherwise(unknown).alias("subject"),
        body.otherwise(unknown).alias("body"),
        file_name.otherwise(unknown).alias("file_name"),
        F.when(name == MONTHLY_USER_REPORT, F.lit("tsv")).otherwise(F.lit("xml")).alias("format"))


def report_manifest(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """The next run of every report subscription: window, texts and attachment name."""
    return build_report_manifest(Tables(spark, root).report_subscriptions, as_of)


REPORT_MANIFEST_SQL = """
SELECT subscription_id, report_name,
       TIMESTAMP '2024-01-01 00:00:00' AS from_date, TIMESTAMP '2024-01-31 23:59:59' AS to_date,
       '01/01/2024' AS from_text, '01/31/2024' AS to_text,
       CASE report_name WHEN 'MonthlyUserReport' THEN 'Monthly User Report for January 2024'
                        WHEN 'CertifiedReport' THEN 'Certified Report '
                        WHEN 'ESignReport' THEN 'ESign Report '
                        WHEN 'SecureReport' THEN 'Secure Report ' END AS subject,
       CASE report_name
         WHEN 'MonthlyUserReport'
           THEN 'This is an automated message.' || chr(13) || chr(10) || 'Attached is the Monthly User Report.Please view the attachment.'
         ELSE 'This is an automated message.' || chr(13) || chr(10) || 'Attached is the '
              || replace(replace(report_name, 'Report', ' Report'), 'E Sign', 'ESign')
              || ' from Jan  1 2024  to Jan 31 2024 ' END AS body,
       CASE report_name WHEN 'MonthlyUserReport' THEN 'MonthlyUserReport_January2024.csv'
                        ELSE report_name || '.xml' END AS file_name,
       CASE report_name WHEN 'MonthlyUserReport' THEN 'tsv' ELSE 'xml' END AS format
FROM report_subscriptions
"""


# -- extracts -------------------------------------------------------------------

def scope_senders(manifest: DataFrame, subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """(subscription_id, sender) pairs: the folded addresses each subscription covers.

    A user scope covers its own address; a customer scope covers the addresses of
    every portal user of that customer.
    """
    subs = subscriptions.select("subscription_id", "param", "param_type")
    by_user = (subs.where(F.col("param_type") == SCOPE_USER)
               .select("subscription_id", fold_address("param").alias("sender")))
    by_customer = (subs.where(F.col("param_type") == SCOPE_CUSTOMER)
                   .select("subscription_id",
                           F.expr("try_cast(trim(param) AS BIGINT)").alias("customer_id"))
                   .join(users.select("customer_id", fold_address("address").alias("sender")),
                         "customer_id")
                   .select("subscription_id", "sender"))
    return (by_user.unionByName(by_customer).distinct()
            .join(manifest.select("subscription_id"), "subscription_id", "left_semi"))


def message_extract(manifest: DataFrame, subscriptions: DataFrame, users: DataFrame,
                    messages: DataFrame, usages: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Rows of the XML reports: the scope's messages of the report's type in its window.

    The window covers whole calendar days, both ends included.  It is the same for
    every subscription of a run, so it reaches the scan as two constants.
    """
    types = F.create_map(*[x for report, _, _, mtype in XML_REPORTS
                           for x in (F.lit(report), F.lit(mtype))])
    xml_subs = (manifest.where(F.col("format") == "xml")
                .select("subscription_id", types[F.col("report_name")].alias("message_type")))
    first, last = (midnight(day) for day in report_window(midnight(as_of)))
    in_window = (F.col("date") >= ts_lit(first)) & (F.col("date") < ts_lit(last + timedelta(days=1)))
    scopes = scope_senders(xml_subs, subscriptions, users).join(xml_subs, "subscription_id")
    scoped = (messages.where(in_window)
              .select("message_id", "sender_address", "date", "message_type", "subject",
                      fold_address("sender_address").alias("sender"))
              .join(scopes, ["sender", "message_type"]))
    units = (usages.where(F.col("is_rejected") == F.lit(False))
             .join(scoped.select("message_id"), "message_id", "left_semi")
             .groupBy("message_id").agg(F.sum(F.coalesce("units_sent", F.lit(0))).alias("units")))
    return (scoped.join(units, "message_id", "left")
            .select("subscription_id", "message_id", "sender_address", "date", "message_type",
                    "subject", F.coalesce("units", F.lit(0)).cast("long").alias("units")))


def usage_extract(manifest: DataFrame, subscriptions: DataFrame, users: DataFrame,
                  accounts: DataFrame, messages: DataFrame, usages: DataFrame,
                  as_of: datetime) -> DataFrame:
    """Rows of the monthly user reports: the usage report restricted to each scope."""
    monthly = manifest.where(F.col("format") == "tsv").select("subscription_id")
    report = build_usage_by_user(users, accounts, messages, usages, as_of)
    senders = scope_senders(monthly, subscriptions, users)
    return (report.withColumn("sender", fold_address("address"))
            .join(senders, "sender").drop("sender")
            .select("subscription_id", "user_id", "address", "user_name", "customer_name",
                    "total_units"))


TSV_OPTIONS = {"sep": "\t", "header": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
# On read, a quoted empty field is an empty string and an unquoted one is NULL;
# the NULL marker is set to a character the data never holds so the two differ.
# Values may hold line breaks, so lines and records are told apart by the quotes.
TSV_READ_OPTIONS = {**TSV_OPTIONS, "nullValue": "\u0000", "multiLine": "true"}
XML_ROW_TAG, XML_ROOT_TAG = "row", "rows"
XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
# Timestamps are written to the microsecond, so an extract loses no precision.
XML_OPTIONS = {"rowTag": XML_ROW_TAG, "rootTag": XML_ROOT_TAG,
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

USAGE_REPORT_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("address", StringType()),
    StructField("user_name", StringType()), StructField("customer_name", StringType()),
    StructField("total_units", LongType()),
])


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _publish_single_part(spark: SparkSession, staging: str, target: str, suffix: str) -> None:
    """Move the one part file a single-partition write produced to its attachment name."""
    fs, staging_path = _hadoop_fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path)
             if s.getPath().getName().startswith("part-") and s.getPath().getName().endswith(suffix)]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    target_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    if not fs.rename(parts[0], target_path):
        raise RuntimeError(f"could not publish {target}")
    fs.delete(staging_path, True)


def export_usage_tsv(spark: SparkSession, root: str, as_of: datetime = AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Write the report-month usage report as one named tab-separated file; read it back.

    The report is computed in parallel; only the final write runs as one task,
    because the attachment is a single file.  Values are written and read with
    blanks preserved.
    """
    t = Tables(spark, root)
    out = output_dir(spark, root, out_dir, "usage-report")
    start, _ = report_window(as_of)
    target = f"{out}/MonthlyUserReport_{month_name(start)}{start.year}.csv"
    report = build_usage_by_user(t.portal_users, t.accounts, t.messages, t.message_usages, as_of)
    report.repartition(1) \
        .write.options(**TSV_OPTIONS).mode("errorifexists").csv(f"{out}/_staging")
    _publish_single_part(spark, f"{out}/_staging", target, ".csv")
    return spark.read.options(**TSV_READ_OPTIONS).schema(USAGE_REPORT_SCHEMA).csv(target)


def _by_subscription(rows: DataFrame) -> DataFrame:
    """All rows of a subscription in one task, so each subscription gets exactly one file.

    A subscription's attachment is one file and a file has one writer, so a large
    subscription is written by one task; the extract itself is computed in parallel.
    The number of tasks is fixed: merged by their few bytes, one would write most files.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), "subscription_id")


def publish_attachment(store, folder: str, target: str, empty: bytes) -> None:
    """Move the one part file in ``folder`` to ``target``, or write ``empty`` where it has none.

    Doing it again after it was done, or half done, changes nothing.
    """
    found = store.get_file_info(pa.fs.FileSelector(folder, allow_not_found=True))
    parts = [f.path for f in found if f.base_name.startswith("part-")]
    if len(parts) > 1:
        raise RuntimeError(f"{folder} has {len(parts)} files")
    store.create_dir(target.rpartition("/")[0])
    if parts:
        store.move(parts[0], target)
    elif store.get_file_info(target).type == pa.fs.FileType.NotFound:
        with store.open_output_stream(target) as file:
            file.write(empty)


ATTACHMENT_BUFFER = 64 * 1024


def _attachment_rows(manifest: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``text`` of every extract row and, behind those of its subscription, each ``file_name`` of the manifest."""
    missing = F.lit(None).cast("string")
    ends = manifest.select("subscription_id", "file_name", missing.alias("text"))
    rows = texts.select("subscription_id", missing.alias("file_name"), "text").unionByName(ends)
    return _by_subscription(rows).sortWithinPartitions("subscription_id", F.col("file_name").asc_nulls_first())


def _publish_attachments(rows: DataFrame, staging: str, out: str, empty: str, head: str = "", tail: str = "") -> None:
    """Write every subscription's attachment ``<out>/<subscription>/<file name>`` from ``_attachment_rows``.

    An attachment holds ``head``, its texts and ``tail``; that of a subscription without rows holds
    ``empty`` alone.  Opening one of Spark's file writers for each subscription costs far more than
    writing its few rows.  So each task writes one attachment after the other and moves it to its
    name when it is whole; the driver touches none, however many subscriptions there are.  ``out``
    must lie in a store that Python's Arrow library opens: a shared folder, HDFS or an object store.
    """
    if open_store(out) is None:
        raise ValueError(f"attachments cannot be published in {out}; give a folder, HDFS or object store path")
    store, held = open_store(f"{staging}-{uuid.uuid4().hex[:12]}")
    store.create_dir(held)

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = open_store(out)
        folder, part = f"{held}/{uuid.uuid4().hex}", None     # a repeated task gets a folder of its own
        store.create_dir(folder)
        for batch in batches:
            for number, name, text in zip(*(batch[c].to_pylist() for c in ("subscription_id", "file_name", "text"))):
                if name is None:
                    if part is None:
                        part = store.open_output_stream(f"{folder}/part-0", buffer_size=ATTACHMENT_BUFFER)
                        part.write(head.encode())
                    part.write(text.encode())
                    continue
                if part is not None:
                    part.write(tail.encode())
                    part.close()
                    part = None
                publish_attachment(store, folder, f"{top}/{number}/{name}", empty.encode())
            yield batch.select(["subscription_id"])

    rows.mapInArrow(publish, "subscription_id long").agg(F.count("*")).collect()
    store.delete_dir(held)


def _extract_row(rows: DataFrame) -> Column:
    return F.struct(*[c for c in rows.columns if c != "subscription_id"])


def _write_tsv(manifest: DataFrame, rows: DataFrame, out: str) -> None:
    texts = rows.select("subscription_id", F.concat(F.to_csv(_extract_row(rows), TSV_OPTIONS), F.lit("\n")).alias("text"))
    header = "\t".join(c for c in rows.columns if c != "subscription_id") + "\n"
    _publish_attachments(_attachment_rows(manifest, texts), f"{out}/_tsv", out, header, head=header)


def _write_xml(manifest: DataFrame, rows: DataFrame, out: str) -> None:
    # Each row is formatted inside a root element, which indents it, and then taken out of it.
    first, last = f"<{XML_ROOT_TAG}>\n", f"</{XML_ROOT_TAG}>"
    whole = F.to_xml(F.struct(_extract_row(rows).alias(XML_ROW_TAG)), {**XML_OPTIONS, "rowTag": XML_ROOT_TAG})
    text = F.substring(whole, F.lit(len(first) + 1), F.length(whole) - len(first) - len(last))
    _publish_attachments(_attachment_rows(manifest, rows.select("subscription_id", text.alias("text"))),
                         f"{out}/_xml", out, f"{first}{last}\n", head=XML_DECLARATION + first, tail=last)


def export_reports(spark: SparkSession, root: str, as_of: datetime = AS_OF,
                   out_dir: str | None = None) -> DataFrame:
    """Write every subscription's extract as ``<subscription>/<file name>``; return the manifest.

    Monthly user reports go out tab-separated with a header, the message reports
    as XML without one.  Every subscription of the manifest gets its file, active or
    not, with or without rows; the manifest row carries its ``path`` and its ``rows``.
    """
    t = Tables(spark, root)
    out = output_dir(spark, root, out_dir, "report-exports")
    subs = t.report_subscriptions
    # The manifest is one row per subscription and deterministic, so it is recomputed.
    manifest = build_report_manifest(subs, as_of)
    # Each extract is computed once, for its write and for the row counts, which read one column of it.
    sets = WorkSets(spark, "extracts")
    tsv_rows = sets.store(usage_extract(manifest, subs, t.portal_users, t.accounts, t.messages,
                                        t.message_usages, as_of))
    xml_rows = sets.store(message_extract(manifest, subs, t.portal_users, t.messages,
                                          t.message_usages, as_of))
    _write_tsv(manifest.where(F.col("format") == "tsv"), tsv_rows, out)
    _write_xml(manifest.where(F.col("format") == "xml"), xml_rows, out)
    counts = (tsv_rows.select("subscription_id").unionByName(xml_rows.select("subscription_id"))
              .groupBy("subscription_id").agg(F.count(F.lit(1)).alias("rows")))
    return (manifest.join(counts, "subscription_id", "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
            .withColumn("path", F.concat_ws("/", F.lit(out), F.col("subscription_id"), F.col("file_name"))))


XML_EXTRACT_SCHEMA = StructType([
    StructField("message_id", StringType()), StructField("sender_address", StringType()),
    StructField("date", StringType()), StructField("message_type", StringType()),
    StructField("subject", StringType()), StructField("units", LongType()),
])


def export_report_xml(spark: SparkSession, root: str, as_of: datetime = AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """Write the XML reports' extracts, one element per row, and return them as read back.

    Text is written whole (no header, no truncation) and read back with its
    surrounding blanks kept.
    """
    t = Tables(spark, root)
    out = output_dir(spark, root, out_dir, "report-xml")
    subs = t.report_subscriptions
    manifest = build_report_manifest(subs, as_of)
    rows = message_extract(manifest, subs, t.portal_users, t.messages, t.message_usages, as_of)
    _write_xml(manifest.where(F.col("format") == "xml"), rows, out)
    return (spark.read.format("xml").option("rowTag", XML_ROW_TAG)
            .option("ignoreSurroundingSpaces", "false")
            .schema(XML_EXTRACT_SCHEMA).load(f"{out}/*/*.xml")
            .withColumn("subscription_id", F.element_at(F.split(F.input_file_name(), "/"), -2).cast("long"))
            .withColumn("date", F.to_timestamp_ntz("date"))
            .select("subscription_id", "message_id", "sender_address", "date", "message_type",
                    "subject", "units"))

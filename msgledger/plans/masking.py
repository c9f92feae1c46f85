"""A copy of the tables for analysts, without mail addresses and names."""

from __future__ import annotations

import secrets
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.functions.periods import AS_OF
from msgledger.functions.text import fold_address
from msgledger.plans.reporting import usage_by_user
from msgledger.session import output_dir
from msgledger.sources.tables import Tables, table_path, writing_tables

MASKED_TABLES = ("accounts", "portal_users", "messages", "message_usages", "destinations", "report_subscriptions")


def token(value: str | Column, secret: str) -> Column:
    """A keyed hash of an address; equal addresses, however typed, share it, and NULL stays NULL."""
    inner = F.sha2(F.concat(F.lit(secret), fold_address(value)).cast("binary"), 256)
    return F.sha2(F.concat(F.lit(secret), inner).cast("binary"), 256)


def masked(secret: str) -> dict[str, dict[str, Column]]:
    """The replaced columns of each table."""
    nothing = F.lit(None).cast("string")
    items = F.transform(F.split("recipients", ";"), lambda x: F.when(F.trim(x) == "", F.lit("")).otherwise(token(F.trim(x), secret)))
    return {
        "accounts": {"name": nothing},
        "portal_users": {"address": token("address", secret), "user_name": token("user_name", secret), "name": nothing},
        "messages": {"sender_address": token("sender_address", secret), "subject": nothing},
        "destinations": {"recipient_address": token("recipient_address", secret)},
        "report_subscriptions": {
            "recipients": F.array_join(items, ";"),
            "param": F.when(fold_address("param_type") == "u", token("param", secret)).otherwise(F.col("param"))},
    }


def mask_snapshot(spark: SparkSession, root: str, as_of: datetime = AS_OF, secret: str | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Write the masked copy and return the monthly usage per user as it reports it.

    Without a ``secret`` each run draws its own, and its tokens match no other run's.  Reports
    join addresses by their tokens, so their sums are those of the original tables.
    """
    t = Tables(spark, root)
    out = output_dir(spark, root, out_dir, "masked")
    columns = masked(secret or secrets.token_hex(32))
    with writing_tables(spark, out):
        for name in MASKED_TABLES:
            t[name].withColumns(columns.get(name, {})).write.mode("errorifexists").parquet(table_path(out, name))
    return usage_by_user(spark, out, as_of).select("user_id", "address", "total_units")

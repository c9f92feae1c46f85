"""Reference-data loads, schema evolution and the enrichment of arriving users.

Seeds are small by nature (a handful of roles, lookup values or configuration
pairs), but the tables they land in are not: every guard is an anti join against
the target, never a collect of the target to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from msgledger.functions.periods import AS_OF, ts_lit
from msgledger.functions.text import fold_address
from msgledger.operators.mutations import add_columns, append, insert_missing, update_where
from msgledger.session import output_dir
from msgledger.sources.tables import Tables, read_table, table_path

# The lookup category the manager backfill tags its rows with, and its values.
MANAGER_TYPE_CATEGORY = "ManagerType"
MANAGER_TYPE_ENTRIES = (
    ("AccountManager", "Customer or Provider Account Manager"),
    ("PortalAdminUser", "Portal Administrator"),
)
CATEGORY_CODE_STEP = 10
ACCOUNT_MANAGER = "AccountManager"
ACCOUNT_MANAGER_NOTE = "Account Manager added"

# Parameters that every core application has from this release on.
CORE_APPLICATIONS = ("CoreMail21", "CoreMail22")
CORE_VERSION = "2.0.0"
CORE_PARAMETERS = {
    "LargeFileDownloadExpiration": "14",
    "LargeFileDownloadReminder": "7",
    "FileSizeLimitTrialUser": "100",
    "FileSizeLimitPayingUser": "102400",
    "LargeFileDownloadUrl": "http://largemail.example/files/{key}",
    "XLargeMailHdr": "X-LargeMail",
}
PORTAL_ROLES = ("DistributorAdmin", "ServiceProviderAdmin", "Distributor", "ResellerAdmin", "Reseller")

# Arrivals of the portal's newest intake: users registered from this moment on.
ARRIVALS_FROM = datetime(2024, 1, 1)

# Columns the portal user table gained, with the value existing rows take:
# NULL for the nullable ones, the declared default for the NOT NULL flag.
def user_evolution() -> dict[str, Column]:
    return {
        "first_name": F.lit(None).cast("string"),
        "last_name": F.lit(None).cast("string"),
        "email_confirmed_and_activated": F.lit(False),
        "active_portal_user": F.lit(None).cast("boolean"),
    }


def seed_lookup_category(lookups: DataFrame, category: str = MANAGER_TYPE_CATEGORY,
                         entries: Sequence[tuple[str, str]] = MANAGER_TYPE_ENTRIES,
                         as_of: datetime = AS_OF) -> DataFrame:
    """Append a new lookup category coded ten above the highest code, with its values.

    There is no guard: every call adds another category.  The new rows take ids
    after the largest lookup id, in entry order, and all share the new category id.
    """
    spark = lookups.sparkSession
    entry_schema = StructType([StructField("position", LongType()),
                               StructField("value", StringType()),
                               StructField("description", StringType())])
    entry_df = spark.createDataFrame(
        [(i + 1, value, description) for i, (value, description) in enumerate(entries)],
        entry_schema)
    top_id, top_category, top_code = (
        lookups.agg(F.max(c)).scalar()
        for c in ("lookup_id", "lookup_category_id", "category_code"))
    rows = entry_df.select(
        (F.coalesce(top_id, F.lit(0)) + F.col("position")).alias("lookup_id"),
        (F.coalesce(top_category, F.lit(0)) + 1).alias("lookup_category_id"),
        (top_code + CATEGORY_CODE_STEP).cast("int").alias("category_code"),
        F.lit(category).alias("category"), "value", "description",
        F.lit(True).alias("is_active"), ts_lit(as_of).alias("create_date"))
    return append(lookups, rows)


def seed_lookups(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """The lookups with the manager-type category and its two values appended."""
    return seed_lookup_category(Tables(spark, root).lookups, as_of=as_of)


SEED_LOOKUPS_SQL = """
SELECT lookup_id, lookup_category_id, category_code, category, value, description, is_active, create_date
FROM lookups
UNION ALL
SELECT t.top_id + e.pos, t.top_cat + 1, CAST(t.top_code + 10 AS INTEGER), 'ManagerType', e.v, e.d, true,
       TIMESTAMP '2024-02-20 09:30:00'
FROM (SELECT coalesce(max(lookup_id), 0) AS top_id, coalesce(max(lookup_category_id), 0) AS top_cat,
             max(category_code) AS top_code FROM lookups) t,
     (VALUES (1, 'AccountManager', 'Customer or Provider Account Manager'),
             (2, 'PortalAdminUser', 'Portal Administrator')) e(pos, v, d)
"""


def manager_type_id(lookups: DataFrame, manager_type: str = ACCOUNT_MANAGER) -> DataFrame:
    """One row: the lookup id of the manager type (highest id if seeded twice)."""
    return (lookups.where((F.col("category") == MANAGER_TYPE_CATEGORY)
                          & (F.lower("value") == manager_type.lower()))
            .agg(F.max("lookup_id").alias("type_lookup_id")))


def backfill_manager_details(managers: DataFrame, links: DataFrame, lookups: DataFrame,
                             manager_type: str = ACCOUNT_MANAGER) -> DataFrame:
    """Manager details from the manager and customer-manager backups, tagged with a type.

    Id and names come from the manager, provider, customer, audit columns and both
    flags from the link row; each matching (manager, link) pair gives one row, with
    no duplicate guard.
    """
    type_id = manager_type_id(lookups, manager_type).scalar()
    return (managers.select(F.col("manager_id"), "first_name", "last_name")
            .join(links, "manager_id")
            .select("manager_id", F.lit(ACCOUNT_MANAGER_NOTE).alias("notes"),
                    "first_name", "last_name", type_id.alias("type_lookup_id"),
                    "provider_id", "customer_id",
                    "created_by", "create_date", "modified_by", "modified_date",
                    "is_primary_contact", "is_active"))


def evolve(users: DataFrame) -> DataFrame:
    """Portal users with the added columns; columns already present are left as they are."""
    return add_columns(users, user_evolution())


def evolve_users(spark: SparkSession, root: str) -> DataFrame:
    """Portal users after the schema change: all their columns and the added ones."""
    return evolve(Tables(spark, root).portal_users)


EVOLVE_USERS_SQL = """
SELECT *, CAST(NULL AS VARCHAR) AS first_name, CAST(NULL AS VARCHAR) AS last_name,
       false AS email_confirmed_and_activated, CAST(NULL AS BOOLEAN) AS active_portal_user
FROM portal_users
"""


def confirm_arrivals(users: DataFrame, arrived: Column) -> DataFrame:
    """Set the confirmed-and-activated flag on every arriving row (after evolving the table)."""
    return update_where(evolve(users), arrived, {"email_confirmed_and_activated": F.lit(True)})


def confirm_new_users(spark: SparkSession, root: str,
                      arrivals_from: datetime = ARRIVALS_FROM) -> DataFrame:
    """Portal users with every arrival since ``arrivals_from`` confirmed and activated."""
    users = Tables(spark, root).portal_users
    return confirm_arrivals(users, F.col("registered_at") >= ts_lit(arrivals_from)).select(
        "user_id", "registered_at", "email_confirmed_and_activated")


CONFIRM_NEW_USERS_SQL = """
SELECT user_id, registered_at, coalesce(registered_at >= TIMESTAMP '2024-01-01 00:00:00', false)
       AS email_confirmed_and_activated
FROM portal_users
"""


def folded(name: str) -> Column:
    return fold_address(F.col(name))


def config_pairs(spark: SparkSession, names: str, values: str, sep: str = ",") -> DataFrame:
    """Pair two delimited lists by position, trimming every item.

    Unequal lengths are an error rather than a silent merge of surplus values.
    """
    name_items = [n.strip() for n in names.split(sep)]
    value_items = [v.strip() for v in values.split(sep)]
    if len(name_items) != len(value_items):
        raise ValueError(f"{len(name_items)} names but {len(value_items)} values")
    return spark.createDataFrame(
        [(i, n, v) for i, (n, v) in enumerate(zip(name_items, value_items))],
        "position long, name string, value string")


def seed_config(target: DataFrame, applications: Sequence[str], version: str, pairs: DataFrame,
                as_of: datetime = AS_OF) -> DataFrame:
    """Add every missing (application, version, name) configuration pair.

    Keys compare in lower case without trailing blanks; an existing value stays, even
    NULL, and of a name listed twice the first pair counts.
    """
    rows = pairs.select(
        F.explode(F.array(*[F.lit(a) for a in applications])).alias("application"),
        F.lit(version).alias("version"), "name", "value",
        ts_lit(as_of).alias("created_date"), "position")
    merged = insert_missing(target.withColumn("position", F.lit(None).cast("long")),
                            rows, ["application", "version", "name"], ["position"], fold=folded)
    return merged.drop("position")


def seed_config_run(spark: SparkSession, root: str, applications: Sequence[str] = CORE_APPLICATIONS,
                    version: str = CORE_VERSION, names: str = ",".join(CORE_PARAMETERS),
                    values: str = ",".join(CORE_PARAMETERS.values()), as_of: datetime = AS_OF,
                    out_dir: str | None = None) -> DataFrame:
    """Give each core application the release's parameters it lacks; write and return the snapshot."""
    pairs = config_pairs(spark, names, values)
    out = output_dir(spark, root, out_dir, "seed-config")
    path = table_path(out, "configuration_parameters")
    seed_config(Tables(spark, root).configuration_parameters, applications, version, pairs,
                as_of).write.mode("errorifexists").parquet(path)
    return read_table(spark, out, "configuration_parameters")


SEED_CONFIG_SQL = """
SELECT * FROM configuration_parameters
UNION ALL
SELECT a.application, '2.0.0', p.name, p.value, TIMESTAMP '2024-02-20 09:30:00'
FROM (VALUES ('CoreMail21'), ('CoreMail22')) a(application),
     (VALUES ('LargeFileDownloadExpiration', '14'), ('LargeFileDownloadReminder', '7'),
             ('FileSizeLimitTrialUser', '100'), ('FileSizeLimitPayingUser', '102400'),
             ('LargeFileDownloadUrl', 'http://largemail.example/files/{key}'),
             ('XLargeMailHdr', 'X-LargeMail')) p(name, value)
WHERE NOT EXISTS (SELECT 1 FROM configuration_parameters c
                  WHERE lower(rtrim(c.application, ' ')) = lower(a.application)
                    AND rtrim(c.version, ' ') = '2.0.0' AND lower(rtrim(c.name, ' ')) = lower(p.name))
"""


def seed_roles(target: DataFrame, names: Sequence[str],
               ids: Sequence[str | None] | None = None) -> DataFrame:
    """Add roles whose name is missing; a role without an explicit id gets a new UUID.

    Names compare in lower case without trailing blanks.
    """
    spark = target.sparkSession
    given = list(ids) if ids is not None else [None] * len(names)
    rows = spark.createDataFrame(
        [(i, role_id, name) for i, (role_id, name) in enumerate(zip(given, names))],
        "position long, given_id string, name string")
    rows = rows.select(F.coalesce("given_id", F.expr("uuid()")).alias("role_id"), "name",
                       F.upper("name").alias("normalized_name"), "position")
    merged = insert_missing(target.withColumn("position", F.lit(None).cast("long")),
                            rows, ["name"], ["position"], fold=folded)
    return merged.drop("position")


def seed_roles_run(spark: SparkSession, root: str, names: Sequence[str] = PORTAL_ROLES,
                   out_dir: str | None = None) -> DataFrame:
    """Add the portal roles that no role is named after; write and return the snapshot."""
    out = output_dir(spark, root, out_dir, "seed-roles")
    seed_roles(Tables(spark, root).asp_net_roles, names).write.mode("errorifexists").parquet(
        table_path(out, "asp_net_roles"))
    return read_table(spark, out, "asp_net_roles")


MANAGER_SCHEMA = StructType([
    StructField("manager_id", LongType()), StructField("first_name", StringType()),
    StructField("last_name", StringType()),
])

LINK_SCHEMA = StructType([
    StructField("manager_id", LongType()), StructField("provider_id", LongType()),
    StructField("customer_id", LongType()), StructField("created_by", StringType()),
    StructField("create_date", TimestampNTZType()), StructField("modified_by", StringType()),
    StructField("modified_date", TimestampNTZType()),
    StructField("is_primary_contact", BooleanType()), StructField("is_active", BooleanType()),
])

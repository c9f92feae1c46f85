"""Retention purge, migration and seeding: SQL statements plus conservation properties."""

import pytest
from pyspark.sql import functions as F

from msgledger.plans import migration, retention, seeding
from msgledger.sources.schemas import SCHEMAS
from msgledger.sources.tables import Tables
from tests.helpers import assert_matches_sql, spark_rows

CASES = [
    (retention.retention_purge, retention.RETENTION_PURGE_SQL),
    (retention.purge_usage_orphans, retention.PURGE_USAGE_ORPHANS_SQL),
    (retention.purge_shared_settings, retention.PURGE_SHARED_SETTINGS_SQL),
    (migration.migration_plan_groups, migration.MIGRATION_PLAN_GROUPS_SQL),
    (migration.migration_instances, migration.MIGRATION_INSTANCES_SQL),
    (seeding.seed_lookups, seeding.SEED_LOOKUPS_SQL),
    (seeding.evolve_users, seeding.EVOLVE_USERS_SQL),
    (seeding.confirm_new_users, seeding.CONFIRM_NEW_USERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, root), sql, root)


def test_purge_keeps_plus_removes_equal_input_and_rerun_removes_nothing(spark, odd_dir, scratch_dir):
    out = f"{scratch_dir}/purge"
    log = retention.retention_purge(spark, odd_dir, out_dir=out)
    before = Tables(spark, odd_dir)
    after = retention.survivors_schema_check(spark, out)
    removed = {r.table_name: r.n for r in
               log.groupBy("table_name").agg(F.sum("removed_rows").alias("n")).collect()}
    assert after["messages"].count() + removed["messages"] == before.messages.count()
    assert after["destinations"].count() + removed.get("destinations", 0) == before.destinations.count()
    assert after["message_usages"].count() + removed["message_usages"] == before.message_usages.count()
    again = retention.retention_purge(spark, out, out_dir=f"{scratch_dir}/again")
    assert again.count() == 0


def test_migration_conserves_rows_and_units(spark, odd_dir, scratch_dir):
    mapping = migration.migrate_plans(spark, odd_dir, out_dir=f"{scratch_dir}/mig")
    t = Tables(spark, odd_dir)
    counts = {r.table_name: r.n for r in mapping.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert counts["plan_instances"] == t.customer_plans.count()
    assert counts["customer_plans"] == migration.migration_plan_groups(spark, odd_dir).count()
    ids = mapping.where("table_name = 'plan_instances'")
    assert ids.select("new_id").distinct().count() == ids.count()
    matched = t.plan_usage.join(t.plan_instances, "customer_plan_instance_id", "left_semi")
    legacy_ids = {r[0] for r in t.customer_plans.select("customer_plan_id").collect()}
    assert {r.legacy_id for r in mapping.collect()} <= legacy_ids
    owner = {r.plan_usage_id: r.customer_plan_id for r in t.plan_usage.join(t.plan_instances, "customer_plan_instance_id")
             .select("plan_usage_id", "customer_plan_id").collect()}
    assert all(owner[r.new_id] is not None for r in mapping.where("table_name = 'plan_usage'").collect())
    written = Tables(spark, f"{scratch_dir}/mig")       # fails where columns differ from the declared ones
    assert written.customer_plans.count() == counts["customer_plans"]
    assert written.plan_instances.join(written.customer_plans, "customer_plan_id", "left_anti").count() == 0
    moved = written.plan_usage
    assert moved.agg(F.sum("units_sent")).first()[0] == matched.agg(F.sum("units_sent")).first()[0]


def test_dense_ids_do_not_depend_on_partitioning(spark):
    from msgledger.operators.ids import assign_dense_ids
    rows = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k"))
    a = assign_dense_ids(rows.repartition(3), ["k"], "new_id", base=10, buckets=4)
    b = assign_dense_ids(rows.repartition(7), ["k"], "new_id", base=10, buckets=5)
    pairs_a = {(r.k, r.new_id) for r in a.collect()}
    pairs_b = {(r.k, r.new_id) for r in b.collect()}
    assert pairs_a == pairs_b == {(k, k + 11) for k in range(500)}


def test_dense_ids_rank_without_a_second_shuffle(spark):
    from msgledger.operators.ids import assign_dense_ids
    rows = spark.range(0, 300).select((F.col("id") % 30).alias("g"), F.col("id").alias("u"))
    ranked = assign_dense_ids(rows, ["g", "u"], "new_id", buckets=6)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    # The rows stay where they are; only the buckets' offsets are sent out.
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
    got = sorted((r.g, r.u, r.new_id) for r in ranked.collect())
    assert [r[2] for r in got] == list(range(1, 301))
    empty = assign_dense_ids(rows.where("u < 0"), ["g", "u"], "new_id")
    assert empty.count() == 0 and "new_id" in empty.columns


def test_seed_config_adds_only_missing_pairs(spark):
    # Made-up configuration rows for the test.
    target = spark.createDataFrame(
        [("Portal", "1.0", "Timeout", "30", None)], SCHEMAS["configuration_parameters"])
    apps = ["portal", "Mailer"]
    pairs = seeding.config_pairs(spark, " timeout, Retries ,Retries", "60, 3 , 5")
    out = seeding.seed_config(target, apps, "1.0", pairs)
    got = {(r.application.lower(), r.name.lower(), r.value) for r in out.collect()}
    assert got == {("portal", "timeout", "30"), ("portal", "retries", "3"),
                   ("mailer", "timeout", "60"), ("mailer", "retries", "3")}
    again = seeding.seed_config(out, apps, "1.0", pairs)
    assert again.count() == out.count()
    with pytest.raises(ValueError):
        seeding.config_pairs(spark, "a,b", "1")


def test_seed_roles_is_idempotent(spark):
    target = spark.createDataFrame([("r1", "Admin", "ADMIN")], SCHEMAS["asp_net_roles"])
    out = seeding.seed_roles(target, ["admin", "PortalAdmin", "Support"], ["x", None, "s1"])
    assert sorted(r.name for r in out.collect()) == ["Admin", "PortalAdmin", "Support"]
    assert out.where("name = 'PortalAdmin'").first().role_id
    assert seeding.seed_roles(out, ["Support"]).count() == 3


def test_settings_runs_write_snapshots_that_a_rerun_leaves_alone(spark, odd_dir, scratch_dir):
    assert_matches_sql(seeding.seed_config_run(spark, odd_dir, out_dir=f"{scratch_dir}/a"), seeding.SEED_CONFIG_SQL, odd_dir)
    once = spark_rows(Tables(spark, f"{scratch_dir}/a").configuration_parameters)
    assert spark_rows(seeding.seed_config_run(spark, f"{scratch_dir}/a", out_dir=f"{scratch_dir}/b")) == once
    before = spark_rows(Tables(spark, odd_dir).asp_net_roles)
    roles = seeding.seed_roles_run(spark, odd_dir, out_dir=f"{scratch_dir}/c")
    added = spark_rows(roles) - before
    held = {(name or "").rstrip(" ").lower() for _, name, _ in before}
    assert not before - spark_rows(roles)
    assert sorted(name for _, name, _ in added) == sorted(n for n in seeding.PORTAL_ROLES if n.lower() not in held)
    assert all(len(role_id) == 36 and upper == name.upper() for role_id, name, upper in added)
    assert spark_rows(seeding.seed_roles_run(spark, f"{scratch_dir}/c", out_dir=f"{scratch_dir}/d")) == spark_rows(roles)


def test_get_or_create_reuses_existing_keys(spark):
    from msgledger.operators.mutations import get_or_create
    # Made-up plans for the test: (customer, plan) keys, one already in the target.
    target = spark.createDataFrame([(5, 1, 10, "old")], "id long, customer_id long, plan_id long, note string")
    parents = spark.createDataFrame(
        [(1, 10, "a"), (2, 20, "b"), (None, 10, "c")], "customer_id long, plan_id long, note string")
    new_target, mapped = get_or_create(target, parents, ["customer_id", "plan_id"], "id",
                                       ["customer_id", "plan_id", "note"])
    ids = {(r.customer_id, r.plan_id): r.id for r in mapped.collect()}
    assert ids[(1, 10)] == 5
    assert sorted([ids[(2, 20)], ids[(None, 10)]]) == [6, 7]
    assert new_target.count() == 3


def test_jobs_refuse_to_write_over_their_input(spark, odd_dir):
    from msgledger.plans import renewal
    with pytest.raises(ValueError, match="is the input folder"):
        renewal.monthly_renewal(spark, odd_dir, out_dir=odd_dir)


def test_migration_reuses_plans_of_its_target(spark, sf_small, scratch_dir):
    t = Tables(spark, sf_small)
    plan = t.customer_plans.where("customer_id is not null").orderBy("customer_plan_id").limit(1)
    statuses = migration.plan_status_row(t.lookups)
    target = {"customer_plans": plan, "plan_usage": t.plan_usage.limit(0), "plan_instances": t.plan_instances.limit(0)}
    legacy = plan.withColumn("customer_plan_id", F.lit(10**6).cast("long"))
    again = migration.migrate_into_target(legacy, migration.usage_by_plan(t.plan_usage.limit(0), t.plan_instances),
                                          statuses, target, f"{scratch_dir}/into").collect()
    assert [(r.source_id, r.is_new, r.plan_source_id) for r in again] == [(10**6, True, plan.first().customer_plan_id)]
    assert Tables(spark, f"{scratch_dir}/into").customer_plans.count() == 1


def test_one_odd_file_of_a_table_is_found(spark, sf_small, scratch_dir):
    from msgledger.sources.tables import SchemaMismatch, read_table
    accounts = Tables(spark, sf_small).accounts
    for order in (0, 1):
        path = f"{scratch_dir}/two{order}/accounts.parquet"
        for i in (0, 1):
            part = accounts.drop("name") if i == order else accounts
            part.coalesce(1).write.mode("append").parquet(path)
        with pytest.raises(SchemaMismatch, match="accounts"):
            read_table(spark, f"{scratch_dir}/two{order}", "accounts")

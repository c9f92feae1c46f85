"""Sketches against exact answers, graph components against union-find, models on held-out data."""

import duckdb
import pytest
from pyspark.sql import functions as F

from msgledger.operators.graph import connected_components
from msgledger.plans import communities, models
from msgledger.sources.tables import Tables

FOLDERS = ["sf_small", "odd_dir"]


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("folder", FOLDERS)
def test_components_match_union_find(spark, request, folder):
    root = request.getfixturevalue(folder)
    t = Tables(spark, root)
    pairs = [(r.a, r.b) for r in communities.address_links(t.messages, t.destinations).collect()]
    expected = _union_find(pairs)
    got = {r.address: (r.component, r.size) for r in communities.address_components(spark, root).collect()}
    assert got == expected


def test_components_of_a_long_chain(spark):
    # A path graph needs many label hops; the star rounds must still finish.
    n = 300
    links = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(n)], "a string, b string")
    got = connected_components(links).collect()
    assert {r.component for r in got} == {"n0000"} and {r.size for r in got} == {n + 1}


def test_components_of_random_graphs_match_union_find(spark):
    # Many small random graphs side by side, with disjoint node names: leaves shared
    # by two low nodes, self loops, repeated edges in both directions, NULL ends.
    import random
    rnd = random.Random(11)
    pairs = []
    for g in range(40):
        size = rnd.randint(1, 12)
        for _ in range(rnd.randint(0, 2 * size)):
            a, b = rnd.randrange(size), rnd.randrange(size)
            pairs.append((f"g{g:02d}-{a:02d}", f"g{g:02d}-{b:02d}"))
    pairs += [("v-1", "v-3"), ("v-2", "v-3"), ("v-2", "v-3"), ("v-3", "v-1"), ("w-1", "w-1")]
    with_nulls = pairs + [("x-1", None), (None, "x-2"), (None, None)]
    links = spark.createDataFrame(with_nulls, "a string, b string")
    got = {r.node: (r.component, r.size) for r in connected_components(links).collect()}
    assert got == _union_find(pairs)


def test_bounce_classifier_learns_a_planted_signal(spark):
    # Made-up deliveries for the test: one recipient domain bounces far more often.
    import random
    rnd = random.Random(5)
    msgs, dests = [], []
    for m in range(400):
        mid = f"m{m}"
        msgs.append((mid, f"s{m % 13}@a.test", "Standard"))
        for d in range(5):
            bad = rnd.random() < 0.5
            domain = "bad.test" if bad else "good.test"
            bounced = rnd.random() < (0.8 if bad else 0.1)
            dests.append((m * 10 + d, mid, f"r{d}@{domain}", "Bounced" if bounced else "Delivered"))
    messages = spark.createDataFrame(msgs, "message_id string, sender_address string, message_type string") \
        .withColumn("date", F.lit("2024-01-05 10:00:00").cast("timestamp_ntz")).withColumn("subject", F.lit("x"))
    destinations = spark.createDataFrame(
        dests, "destination_id long, message_id string, recipient_address string, status string")
    scored = models.train_and_score(models.destination_features(destinations, messages))
    assert scored.count() == len(dests)
    assert models.holdout_auc(scored) > 0.75


def test_bounce_classifier_scores_every_destination(spark, odd_dir):
    scored = models.bounce_classifier(spark, odd_dir)
    assert scored.count() == Tables(spark, odd_dir).destinations.count()
    assert scored.where((F.col("bounce_probability") < 0) | (F.col("bounce_probability") > 1)).count() == 0


def test_cancellation_risk_learns_a_planted_signal(spark, odd_dir):
    # Made-up plans for the test: those of catalogue plan 2 are mostly cancelled.
    import random
    rnd = random.Random(8)
    t = Tables(spark, odd_dir)
    lookups = spark.createDataFrame([(1, "CustomerPlanStatus", "Active"), (2, "CustomerPlanStatus", "Cancelled"),
                                     (3, "Other", "Active")], "lookup_id long, category string, value string")
    plans = spark.createDataFrame(
        [(i, i, 1 + i % 2, 2 if rnd.random() < (0.8 if i % 2 else 0.1) else 1, None) for i in range(600)],
        "customer_plan_id long, customer_id long, plan_id long, status_lookup_id long, allowed_renewals int")
    scored = models.score_cancellations(models.plan_features(
        plans, t.plan_instances.limit(0), t.plan_usage.limit(0), t.plan_catalog.limit(0), lookups))
    held = {r.customer_plan_id: r.cancellation_probability for r in scored.where("held_out").collect()}
    assert scored.count() == 600 and held
    assert all((p > 0.5) == (i % 2 == 1) for i, p in held.items())


def test_cancellation_risk_scores_every_active_plan_once(spark, sf_small):
    scored = models.cancellation_risk(spark, sf_small)
    t = Tables(spark, sf_small)
    active = t.lookups.where("category = 'CustomerPlanStatus' and value = 'Active'").first().lookup_id
    assert scored.count() == scored.select("customer_plan_id").distinct().count() \
        == t.customer_plans.where(F.col("status_lookup_id") == active).count()
    assert scored.where("cancellation_probability not between 0 and 1").count() == 0


def test_forecast_extends_a_linear_trend(spark):
    # Made-up monthly history: account 1 grows by 10 a month, account 2 has a gap month.
    hist = spark.createDataFrame(
        [(1, 2023, 10, 10), (1, 2023, 11, 20), (1, 2023, 12, 30), (1, 2024, 1, 40),
         (2, 2023, 12, 6), (2, 2024, 1, 6)],
        "customer_id long, year int, month int, units long")
    got = {r.customer_id: r for r in models.fit_trends(hist).collect()}
    assert (got[1].forecast_year, got[1].forecast_month) == (2024, 2)
    assert got[1].forecast_units == pytest.approx(50.0)
    assert got[2].forecast_units == pytest.approx(6.0)
    assert got[1].history_months == 4


def test_forecast_runs_on_tables(spark, odd_dir):
    out = models.monthly_units_forecast(spark, odd_dir)
    assert out.where(F.col("forecast_units") < 0).count() == 0
    assert out.select("customer_id").distinct().count() == out.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_forecast_matches_numpy_least_squares(spark, request, folder):
    import numpy as np
    from msgledger.plans.reporting import build_units_by_customer_month
    t = Tables(spark, request.getfixturevalue(folder))
    history = build_units_by_customer_month(t.accounts, t.portal_users, t.messages, t.message_usages)
    rows = [(r.customer_id, r.year * 12 + r.month - 1, r.units) for r in history.collect()]
    last_m = max(m for _, m, _ in rows)
    per_account = {}
    for cid, m, units in rows:
        per_account.setdefault(cid, {})[m] = units
    got = {r.customer_id: r for r in models.fit_trends(history).collect()}
    assert set(got) == set(per_account)
    for cid, months in per_account.items():
        xs = np.arange(min(months) - last_m, 1, dtype=float)
        ys = np.array([months.get(int(x) + last_m, 0) for x in xs], dtype=float)
        slope, intercept = np.polyfit(xs, ys, 1) if len(xs) > 1 else (0.0, ys[0])
        r = got[cid]
        assert r.history_months == len(xs) and r.last_units == ys[-1]
        assert r.trend_per_month == pytest.approx(slope, rel=1e-6, abs=1e-6)
        assert r.forecast_units == pytest.approx(max(intercept + slope, 0.0), rel=1e-6, abs=1e-6)
        assert (r.forecast_year * 12 + r.forecast_month - 1) == last_m + 1


def test_join_per_key_splits_heavy_keys(spark):
    from msgledger.operators.skew import join_per_key
    rows = spark.range(0, 3000).select(
        F.when(F.col("id") < 2000, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("key"),
        "id")
    per_key = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    out = join_per_key(rows, per_key, "key", "n", max_heavy=10)
    assert out.count() == 3000
    assert out.where("key = 'hot'").select("n").distinct().collect()[0].n == 2000
    text = out.sparkSession._jvm.PythonSQLUtils.explainString(out._jdf.queryExecution(), "formatted")
    assert "BroadcastHashJoin" in text


def test_join_per_key_keeps_keys_with_null_weight(spark):
    from msgledger.operators.skew import join_per_key
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, id int")
    per_key = spark.createDataFrame([("a", 2, "x"), ("b", None, "y")], "key string, n long, v string")
    inner = {(r.id, r.v) for r in join_per_key(rows, per_key, "key", "n").collect()}
    assert inner == {(1, "x"), (2, "x"), (3, "y")}
    left = {(r.id, r.v) for r in join_per_key(rows, per_key, "key", "n", how="left").collect()}
    assert left == {(1, "x"), (2, "x"), (3, "y"), (4, None)}
    empty = per_key.where("n > 100")
    assert join_per_key(rows, empty, "key", "n", how="left").count() == 4


def test_forecast_leaves_out_the_month_under_way(spark):
    from datetime import datetime
    rows = spark.createDataFrame([(1, 2023, 12, 10), (1, 2024, 1, 20), (1, 2024, 2, 3)],
                                 "customer_id long, year int, month int, units long")
    got = models.fit_trends(models.complete_months(rows, datetime(2024, 2, 20))).first()
    assert (got.forecast_month, round(got.forecast_units)) == (2, 30)


def test_pending_destinations_are_scored_but_not_learned_from(spark, sf_small):
    from msgledger.sources.tables import Tables
    t = Tables(spark, sf_small)
    features = models.destination_features(t.destinations, t.messages).join(
        t.destinations.select("destination_id", "status"), "destination_id")
    assert features.where("(status = 'Pending') != (label is null)").count() == 0

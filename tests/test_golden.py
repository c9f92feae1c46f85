"""Worked cases for the boundaries, NULLs and quirks of the jobs, on rows built here.

All rows below are made up for the tests.
"""

from datetime import datetime as dt

from pyspark.sql import functions as F

from msgledger.plans import quality, renewal, reporting, retention
from msgledger.sources.schemas import SCHEMAS


def frame(spark, name, rows):
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


def test_report_window_bounds_and_address_folding(spark):
    messages = frame(spark, "messages", [
        {"message_id": "m1", "sender_address": "USER@X.test  ", "message_type": "Standard"},
        {"message_id": "m2", "sender_address": "user@x.test", "message_type": "Standard"},
    ])
    usages = frame(spark, "message_usages", [
        {"message_id": "m1", "created_date": dt(2024, 1, 1, 0, 0, 0), "units_sent": 1, "is_rejected": False},
        {"message_id": "m1", "created_date": dt(2024, 1, 31, 23, 59, 59), "units_sent": 2, "is_rejected": False},
        {"message_id": "m2", "created_date": dt(2024, 1, 31, 23, 59, 59, 500000), "units_sent": 4, "is_rejected": False},
        {"message_id": "m2", "created_date": dt(2024, 1, 15), "units_sent": 8, "is_rejected": None},
        {"message_id": "m2", "created_date": dt(2024, 1, 15), "units_sent": None, "is_rejected": False},
        {"message_id": "m9", "created_date": dt(2024, 1, 15), "units_sent": 16, "is_rejected": False},
    ])
    users = frame(spark, "portal_users", [
        {"user_id": 1, "address": "User@x.test", "name": "U", "customer_id": 7},
        {"user_id": 2, "address": "user@x.test ", "name": None, "customer_id": 7},
        {"user_id": 3, "address": "other@x.test", "customer_id": 8},
        {"user_id": 4, "address": "lost@x.test", "customer_id": None},
    ])
    accounts = frame(spark, "accounts", [{"customer_id": 7, "name": None}, {"customer_id": 8, "name": "B"}])
    got = {r.user_id: (r.customer_name, r.total_units) for r in
           reporting.build_usage_by_user(users, accounts, messages, usages).collect()}
    # Both users share the folded address and each gets its whole sum: 1 + 2 + 0 (NULL units).
    assert got == {1: ("", 3), 2: ("", 3), 3: ("B", 0)}


def test_purge_keeps_null_dates_and_purges_usage_by_its_own_date(spark):
    cutoff = dt(2024, 1, 21)
    messages = frame(spark, "messages", [
        {"message_id": "old", "date": dt(2024, 1, 20, 23, 59, 59), "message_context_id": 1, "message_setting_id": 5},
        {"message_id": "new", "date": cutoff, "message_context_id": 2, "message_setting_id": 5},
        {"message_id": "undated", "date": None, "message_context_id": 3, "message_setting_id": 6},
    ])
    destinations = frame(spark, "destinations", [
        {"destination_id": 10, "message_id": "old", "destination_context_id": 100, "smtp_log_id": 1000},
        {"destination_id": 11, "message_id": "new", "destination_context_id": 101, "smtp_log_id": 1001},
    ])
    usages = frame(spark, "message_usages", [
        {"message_id": "new", "created_date": dt(2024, 1, 2), "units_sent": 1},
        {"message_id": "old", "created_date": dt(2024, 1, 25), "units_sent": 1},
    ])
    log = {(r.table_name, r.record_key) for r in
           retention.removal_log(messages, destinations, usages, cutoff).collect()}
    assert ("messages", "old") in log and ("messages", "undated") not in log
    assert ("message_settings", "5") in log           # shared with a survivor, still removed
    assert ("destinations", "10") in log and ("destinations", "11") not in log
    assert ("message_usages", "new") in log and ("message_usages", "old") not in log
    kept = retention.surviving_tables(messages, destinations, usages, cutoff)
    assert sorted(r.message_id for r in kept["messages"].collect()) == ["new", "undated"]


def test_transition_activates_then_cancels_in_one_run(spark):
    lookups = frame(spark, "lookups", [
        {"lookup_id": 1, "category": "CustomerPlanStatus", "value": "Active"},
        {"lookup_id": 2, "category": "CustomerPlanStatus", "value": "ToBeActivated"},
        {"lookup_id": 3, "category": "CustomerPlanStatus", "value": "Cancelled"},
        {"lookup_id": 5, "category": "Other", "value": "Active"},
    ])
    plans = frame(spark, "customer_plans", [
        {"customer_plan_id": 1, "status_lookup_id": 2, "notes": "n", "termination_date": dt(2024, 2, 1)},
        {"customer_plan_id": 2, "status_lookup_id": 2, "notes": None, "termination_date": None},
        {"customer_plan_id": 3, "status_lookup_id": 1, "notes": "x", "termination_date": dt(2024, 2, 2)},
        {"customer_plan_id": 4, "status_lookup_id": 5, "notes": "o", "termination_date": dt(2024, 1, 1)},
    ])
    got = {r.customer_plan_id: (r.status_lookup_id, r.notes, r.modified_by)
           for r in renewal.transition(plans, lookups).collect()}
    assert got[1] == (3, "n;Activated by renewal service;Cancelled by renewal service", "RenewalService")
    assert got[2] == (1, None, "RenewalService")
    assert got[3] == (1, "x", None)
    assert got[4] == (5, "o", None)


def test_monthly_run_quirks(spark):
    lookups = frame(spark, "lookups", [
        {"lookup_id": 1, "category": "CustomerPlanStatus", "value": "Active"},
        {"lookup_id": 2, "category": "CustomerPlanStatus", "value": "ToBeActivated"},
        {"lookup_id": 3, "category": "CustomerPlanStatus", "value": "Cancelled"},
    ])
    catalog = frame(spark, "plan_catalog", [
        {"plan_id": 1, "range": "MONTHLY ", "renewal_type": "auto"},
        {"plan_id": 2, "range": "Month", "renewal_type": "Auto"},
    ])
    plans = frame(spark, "customer_plans", [
        {"customer_plan_id": 1, "plan_id": 1, "status_lookup_id": 1, "allowed_renewals": None},
        {"customer_plan_id": 2, "plan_id": 2, "status_lookup_id": 1, "allowed_renewals": None},
        {"customer_plan_id": 3, "plan_id": 1, "status_lookup_id": 1, "allowed_renewals": 2},
    ])
    instances = frame(spark, "plan_instances", [
        {"customer_plan_instance_id": 10, "customer_plan_id": 1},
        {"customer_plan_instance_id": 20, "customer_plan_id": 2},
        {"customer_plan_instance_id": 30, "customer_plan_id": 3},
    ])
    users = frame(spark, "portal_users", [{"user_id": u} for u in (1, 2, 3, 4)])
    jan = dict(start_date=dt(2024, 1, 1), end_date=dt(2024, 1, 31, 23, 59, 59), is_current=True,
               is_deleted=False, year=2024, month=1)
    usage = frame(spark, "plan_usage", [
        {"plan_usage_id": 1, "customer_plan_instance_id": 10, "user_id": 1, "renewal_count": None,
         "change_notes": None, **jan},                                  # renews; NULL note stays NULL
        {"plan_usage_id": 2, "customer_plan_instance_id": 20, "user_id": 2, "change_notes": "m", **jan},  # 'month': closed only
        {"plan_usage_id": 3, "customer_plan_instance_id": 30, "user_id": 3, "renewal_count": 2,
         "change_notes": "c", **jan},                                   # cap used up: closed only
        {"plan_usage_id": 4, "customer_plan_instance_id": 10, "user_id": 4, "change_notes": "e", **jan},  # exempt by change
        {"plan_usage_id": 5, "customer_plan_instance_id": 10, "user_id": 4, "change_notes": "p",
         "start_date": dt(2024, 3, 1), "end_date": dt(2024, 3, 31, 23, 59, 59), "is_current": False,
         "is_deleted": False, "year": 2024, "month": 3},
    ])
    run = renewal.monthly_renewal_run(usage, instances, plans, catalog, users, lookups)
    out = {r.plan_usage_id: r for r in run.plan_usage.collect()}
    assert out[1].is_current is False and out[1].change_notes is None
    assert out[2].change_notes == "m;IsCurrent set to 0 on month end"
    assert out[3].is_current is False
    assert out[4].is_current is True and out[4].change_notes == "e"
    assert out[5].is_current is True and out[5].change_notes == "p;IsCurrent set to 1 on month start"
    successors = [r for k, r in out.items() if k > 5]
    assert len(successors) == 1
    s = successors[0]
    assert (s.plan_usage_id, s.customer_plan_instance_id, s.user_id, s.renewal_count) == (6, 10, 1, 1)
    assert (s.start_date, s.end_date, s.month, s.change_notes) == (
        dt(2024, 2, 1), dt(2024, 2, 29, 23, 59, 59), 2, "Plan Renewed")


def test_period_gaps_of_a_hot_user_match_a_brute_force(spark):
    # One (instance, user) pair holds most periods, so its history spans many
    # range buckets; starts tie, some rows are deleted and some have no flag.
    import random
    from datetime import timedelta
    rnd = random.Random(3)
    rows = []
    for i in range(1, 401):
        owner = (1, 7) if i <= 300 else (rnd.randint(2, 5), rnd.randint(1, 3))
        start = dt(2023, 1, 1) + timedelta(days=rnd.randint(0, 200))
        rows.append({"plan_usage_id": i, "customer_plan_instance_id": owner[0], "user_id": owner[1],
                     "start_date": start, "end_date": start + timedelta(days=rnd.randint(0, 40)),
                     "is_deleted": rnd.choice([False, False, True, None])})
    live = sorted((r for r in rows if not r["is_deleted"]),
                  key=lambda r: (r["customer_plan_instance_id"], r["user_id"],
                                 r["start_date"], r["plan_usage_id"]))
    expected = set()
    for prev, cur in zip(live, live[1:]):
        if (prev["customer_plan_instance_id"], prev["user_id"]) == \
                (cur["customer_plan_instance_id"], cur["user_id"]):
            gap = int((cur["start_date"] - prev["end_date"]).total_seconds()) - 1
            if gap > 0:
                expected.add((cur["plan_usage_id"], prev["plan_usage_id"], gap))
    got = quality.build_period_gaps(frame(spark, "plan_usage", rows))
    assert {tuple(r) for r in got.collect()} == expected
    assert expected


def test_billing_reconciliation_on_odd_periods(spark):
    # Two users share one address up to case and trailing blanks; one period spans
    # three months, one ends before it starts, one is deleted; usage has rejected
    # rows, an unknown flag and NULL units.
    users = frame(spark, "portal_users", [
        {"user_id": 1, "address": "A@x.test ", "identity_id": "i1", "user_name": "a",
         "registered_at": dt(2023, 1, 1)},
        {"user_id": 2, "address": "a@x.test", "identity_id": "i2", "user_name": "b",
         "registered_at": dt(2023, 1, 1)},
        {"user_id": 3, "address": "c@x.test", "identity_id": "i3", "user_name": "c",
         "registered_at": dt(2023, 1, 1)}])
    messages = frame(spark, "messages", [
        {"message_id": f"m{i}", "sender_address": s, "received_at": dt(2024, 1, 1),
         "message_type": "Standard", "message_context_id": 1, "message_setting_id": 1}
        for i, s in enumerate(["a@X.test", "a@x.test  ", "b@x.test", None])])
    sends = [("m0", dt(2024, 1, 31, 23, 59, 59), 5, False), ("m0", dt(2024, 2, 1), 7, False),
             ("m1", dt(2024, 2, 29, 23, 0), 11, False), ("m1", dt(2024, 3, 1), 13, False),
             ("m1", dt(2024, 2, 10), 17, True), ("m1", dt(2024, 2, 11), 19, None),
             ("m0", dt(2024, 2, 12), None, False), ("m2", dt(2024, 2, 13), 23, False),
             ("m3", dt(2024, 2, 14), 29, False), ("m9", dt(2024, 2, 15), 31, False)]
    usages = frame(spark, "message_usages", [
        {"message_id": m, "created_date": c, "units_sent": u, "is_rejected": r} for m, c, u, r in sends])
    periods = [(10, 1, dt(2024, 2, 1), dt(2024, 2, 29, 23, 59, 59), 20, False),
               (11, 2, dt(2024, 1, 15), dt(2024, 3, 10), 0, None),
               (12, 3, dt(2024, 2, 1), dt(2024, 2, 29), 4, False),
               (13, 1, dt(2024, 3, 1), dt(2024, 2, 1), 0, False),
               (14, 1, dt(2024, 2, 1), dt(2024, 2, 29), 9, True),
               (15, 99, dt(2024, 2, 1), dt(2024, 2, 29), 1, False)]
    usage = frame(spark, "plan_usage", [
        {"plan_usage_id": p, "user_id": u, "start_date": s, "end_date": e, "units_sent": n,
         "is_deleted": d, "customer_plan_instance_id": 1, "is_current": True, "is_in_use": True,
         "month": 2, "year": 2024, "renew_date": s, "create_date": s, "modified_date": s}
        for p, u, s, e, n, d in periods])
    got = {r.plan_usage_id: (r.recorded_units, r.accepted_units, r.unrecorded_units)
           for r in reporting.build_billing_reconciliation(usage, users, messages, usages).collect()}
    senders = {"m0": "a@x.test", "m1": "a@x.test", "m2": "b@x.test"}
    address = {1: "a@x.test", 2: "a@x.test", 3: "c@x.test"}
    expected = {}
    for p, u, s, e, n, d in periods:
        if d or u not in address:
            continue
        total = sum(units or 0 for m, c, units, rejected in sends
                    if rejected is False and senders.get(m) == address[u]
                    and s.date() <= c.date() <= e.date())
        expected[p] = (n, total, total - n)
    assert got == expected
    assert got[10] == (20, 18, -2) and got[11] == (0, 36, 36) and got[13] == (0, 0, 0)

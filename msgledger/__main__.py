"""Command line: run one job over a snapshot folder.

    python -m msgledger list
    python -m msgledger run usage_by_user /data/snapshot --out /data/reports/usage --master local[8]

``run`` writes the job's result as Parquet to ``--out`` (a new folder), or shows
the first rows when no ``--out`` is given.
"""

from __future__ import annotations

import argparse
import importlib

from msgledger.session import build_session, size_shuffles

# Job name -> module that defines the job function of that name.
JOB_MODULES = {
    "msgledger.sources.tables": ["load_raw_tables"],
    "msgledger.plans.reporting": ["usage_by_user", "monthly_volume", "top_senders",
                                  "unattributed_usage", "units_by_customer_month",
                                  "monthly_active_senders", "rejection_rate_by_type",
                                  "billing_reconciliation"],
    "msgledger.plans.delivery": ["daily_message_volume", "delivery_status_summary",
                                 "fanout_distribution", "largest_mailings", "recipient_domains",
                                 "late_messages", "orphan_destinations"],
    "msgledger.plans.quality": ["duplicate_usage_rows", "quarantine_usage_rows",
                                "periods_without_parent", "users_without_account",
                                "address_collisions", "multiple_current_periods", "period_gaps"],
    "msgledger.plans.plan_reports": ["normalized_plan_catalog", "plan_status_ids",
                                     "plan_status_counts", "account_plan_portfolio",
                                     "terminations_by_month", "renewal_cap_reached",
                                     "period_overage", "plan_units_by_customer_month",
                                     "newest_pending_period"],
    "msgledger.plans.renewal": ["transition_plans", "renewal_plan_changes", "renewal_due_periods",
                                "monthly_renewal", "renew_yearly", "renew_legacy", "renew_simple",
                                "renewal_projection", "renewal_write_back"],
    "msgledger.plans.month_end": ["month_end_run"],
    "msgledger.plans.merging": ["merge_duplicate_users"],
    "msgledger.plans.masking": ["mask_snapshot"],
    "msgledger.plans.trends": ["sending_spikes", "subscription_movements"],
    "msgledger.plans.retention": ["retention_purge", "purge_usage_orphans", "purge_shared_settings",
                                  "archive_expiring_messages"],
    "msgledger.plans.migration": ["migrate_plans", "migration_plan_groups", "migration_instances"],
    "msgledger.plans.seeding": ["seed_lookups", "evolve_users", "confirm_new_users", "seed_config_run",
                                "seed_roles_run"],
    "msgledger.plans.subscriptions": ["subscription_recipients", "recipients_per_report",
                                      "report_manifest", "export_reports", "export_usage_tsv",
                                      "export_report_xml"],
    "msgledger.plans.sketches": ["approx_recipients_by_sender", "approx_daily_senders",
                                 "approx_units_quantiles", "heavy_senders"],
    "msgledger.plans.communities": ["address_components"],
    "msgledger.plans.models": ["bounce_classifier", "monthly_units_forecast", "cancellation_risk"],
    "msgledger.streaming.ingest": ["confirm_users_stream", "stream_usage_dedup",
                                   "stream_hourly_message_counts", "stream_sender_daily_units"],
}


def job(name: str):
    for module, names in JOB_MODULES.items():
        if name in names:
            return getattr(importlib.import_module(module), name)
    raise SystemExit(f"unknown job {name}; see 'python -m msgledger list'")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="msgledger")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding <table>.parquet for each raw table")
    run.add_argument("--out", help="new folder for the result, written as Parquet")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    run.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    if args.command == "list":
        for names in JOB_MODULES.values():
            for name in names:
                print(name)
        return
    spark = build_session(master=args.master)
    size_shuffles(spark, args.tables)
    result = job(args.job)(spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

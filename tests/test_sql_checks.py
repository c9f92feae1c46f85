"""Each query against an independently written DuckDB statement of its result."""

import pytest

from msgledger.plans import delivery, plan_reports, quality, reporting
from tests.helpers import assert_matches_sql

CASES = [
    (reporting.usage_by_user, reporting.USAGE_BY_USER_SQL),
    (reporting.monthly_volume, reporting.MONTHLY_VOLUME_SQL),
    (reporting.top_senders, reporting.TOP_SENDERS_SQL),
    (reporting.unattributed_usage, reporting.UNATTRIBUTED_USAGE_SQL),
    (reporting.units_by_customer_month, reporting.UNITS_BY_CUSTOMER_MONTH_SQL),
    (reporting.monthly_active_senders, reporting.MONTHLY_ACTIVE_SENDERS_SQL),
    (reporting.rejection_rate_by_type, reporting.REJECTION_RATE_BY_TYPE_SQL),
    (reporting.billing_reconciliation, reporting.BILLING_RECONCILIATION_SQL),
    (delivery.daily_message_volume, delivery.DAILY_MESSAGE_VOLUME_SQL),
    (delivery.delivery_status_summary, delivery.DELIVERY_STATUS_SUMMARY_SQL),
    (delivery.fanout_distribution, delivery.FANOUT_DISTRIBUTION_SQL),
    (delivery.largest_mailings, delivery.LARGEST_MAILINGS_SQL),
    (delivery.recipient_domains, delivery.RECIPIENT_DOMAINS_SQL),
    (delivery.late_messages, delivery.LATE_MESSAGES_SQL),
    (delivery.orphan_destinations, delivery.ORPHAN_DESTINATIONS_SQL),
    (quality.duplicate_usage_rows, quality.DUPLICATE_USAGE_ROWS_SQL),
    (quality.quarantine_usage_rows, quality.QUARANTINE_USAGE_ROWS_SQL),
    (quality.periods_without_parent, quality.PERIODS_WITHOUT_PARENT_SQL),
    (quality.users_without_account, quality.USERS_WITHOUT_ACCOUNT_SQL),
    (quality.address_collisions, quality.ADDRESS_COLLISIONS_SQL),
    (quality.multiple_current_periods, quality.MULTIPLE_CURRENT_PERIODS_SQL),
    (quality.period_gaps, quality.PERIOD_GAPS_SQL),
    (plan_reports.normalized_plan_catalog, plan_reports.NORMALIZED_PLAN_CATALOG_SQL),
    (plan_reports.plan_status_ids, plan_reports.PLAN_STATUS_IDS_SQL),
    (plan_reports.plan_status_counts, plan_reports.PLAN_STATUS_COUNTS_SQL),
    (plan_reports.account_plan_portfolio, plan_reports.ACCOUNT_PLAN_PORTFOLIO_SQL),
    (plan_reports.terminations_by_month, plan_reports.TERMINATIONS_BY_MONTH_SQL),
    (plan_reports.renewal_cap_reached, plan_reports.RENEWAL_CAP_REACHED_SQL),
    (plan_reports.period_overage, plan_reports.PERIOD_OVERAGE_SQL),
    (plan_reports.plan_units_by_customer_month, plan_reports.PLAN_UNITS_BY_CUSTOMER_MONTH_SQL),
    (plan_reports.newest_pending_period, plan_reports.NEWEST_PENDING_PERIOD_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, root), sql, root)

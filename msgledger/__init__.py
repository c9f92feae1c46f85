"""Spark jobs for the database of a subscription messaging service.

The package reads Parquet snapshots of accounts, portal users, messages, usage
records, destinations, plans and billing periods, and expresses the service's
reporting, plan renewal, retention purge, migration, seeding and ingest jobs as
DataFrame transformations.  Jobs never mutate their inputs: each returns the next
snapshot, and the few that write do so to a fresh location.
"""

from msgledger.session import build_session, size_shuffles, work_dir

__all__ = ["build_session", "size_shuffles", "work_dir"]

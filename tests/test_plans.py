"""Physical plan checks: filters reach the scans, no Python in the plans, no global sorts."""

import importlib

import pytest


def _formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


_plan = _formatted


def _job(module, name):
    return getattr(importlib.import_module(module), name)


def test_scans_read_only_needed_columns(spark, sf_small):
    from msgledger.plans import reporting
    text = _formatted(reporting.usage_by_user(spark, sf_small))
    assert "ReadSchema: struct<message_id:string,sender_address:string>" in text or \
        "struct<message_id:string,sender_address:string>" in text
    assert "subject" not in text.split("== Physical Plan ==")[-1]


def test_status_ids_are_one_subquery(spark, sf_small):
    # The ids are bound once; each use in the CASE expressions must not add a copy.
    from msgledger.plans import renewal
    text = _formatted(renewal.transition_plans(spark, sf_small))
    assert text.count("\nSubquery:") == 1

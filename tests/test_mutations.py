"""Snapshot mutation operators: SQL NULL semantics and row-count properties."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from msgledger.operators import mutations

ROWS = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)),
                          st.one_of(st.none(), st.sampled_from(["a", "B", "a "]))),
                min_size=0, max_size=12)
SCHEMA = "k int, note string"


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_update_keeps_rows_and_null_conditions_keep_values(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = mutations.update_where(df, F.col("k") > 2, {"note": F.lit("x"), "k": F.col("k") + 10})
    got = sorted(map(tuple, out.collect()), key=repr)
    want = sorted([((k + 10, "x") if k is not None and k > 2 else (k, n)) for k, n in rows], key=repr)
    assert got == want


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_delete_where_keeps_null_cases(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = mutations.delete_where(df, F.col("k") < 3)
    assert out.count() == sum(1 for k, _ in rows if k is None or k >= 3)


@settings(max_examples=10, deadline=None)
@given(ROWS, ROWS)
def test_insert_missing_is_idempotent(spark, target_rows, new_rows):
    target = spark.createDataFrame(target_rows, SCHEMA).where(F.col("note").isNotNull())
    rows = spark.createDataFrame(new_rows, SCHEMA).where(F.col("note").isNotNull())
    fold = lambda c: F.lower(F.rtrim(F.col(c)))
    once = mutations.insert_missing(target, rows, ["note"], ["k"], fold=fold)
    twice = mutations.insert_missing(once, rows, ["note"], ["k"], fold=fold)
    assert once.count() == twice.count()
    keys = {(n.rstrip().lower()) for _, n in target_rows + new_rows if n is not None}
    existing = [n for _, n in target_rows if n is not None]
    assert once.count() == len(existing) + len(keys - {n.rstrip().lower() for n in existing})


def test_update_from_applies_once_per_row(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    source = spark.createDataFrame([(1,), (1,), (3,)], "k int")
    out = mutations.update_from(target, source, ["k"], {"note": F.concat("note", F.lit("!"))})
    assert sorted(map(tuple, out.collect())) == [(1, "a!"), (2, "b")]


def test_append_fills_defaults_and_rejects_unknown_columns(spark):
    import pytest
    target = spark.createDataFrame([(1, "a")], SCHEMA)
    out = mutations.append(target, spark.createDataFrame([(2,)], "k int"), {"note": F.lit("d")})
    assert sorted(map(tuple, out.collect())) == [(1, "a"), (2, "d")]
    with pytest.raises(ValueError):
        mutations.append(target, spark.createDataFrame([(2, 3)], "k int, extra int"))

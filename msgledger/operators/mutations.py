"""Table mutations expressed as transformations from one snapshot to the next.

Parquet snapshots are immutable, so an UPDATE, DELETE or INSERT becomes a
DataFrame that describes the table after the statement.  All assignments of one
update see the old values, as in SQL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgledger.operators.ids import assign_dense_ids, max_id

_MARK, _BEFORE = "__matched", "__before"
COPIES = "__copies"            # of a row in a change log: 1 where it was added, -1 where it was taken away


def append(target: DataFrame, rows: DataFrame, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """INSERT: bag union by column name; columns the rows omit take ``defaults`` or NULL."""
    missing = {name: value for name, value in (defaults or {}).items() if name not in rows.columns}
    if missing:
        rows = rows.withColumns(missing)
    extra = [c for c in rows.columns if c not in target.columns]
    if extra:
        raise ValueError(f"rows carry columns the target lacks: {extra}")
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                          if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in target.schema.fields])
    return target.unionByName(typed)


def update_where(target: DataFrame, cond: Column, sets: Mapping[str, Column]) -> DataFrame:
    """UPDATE ... WHERE: rows where ``cond`` is true take ``sets``; NULL conditions keep old values."""
    hit = F.coalesce(cond, F.lit(False))
    return target.withColumns({name: F.when(hit, value).otherwise(F.col(name))
                               for name, value in sets.items()})


def update_from(target: DataFrame, source: DataFrame, on: Sequence[str],
                sets: Mapping[str, Column], cond: Column | None = None) -> DataFrame:
    """UPDATE ... FROM a join: each target row with a match is updated once.

    The source is reduced to its distinct keys first, so a key matched several
    times neither duplicates target rows nor applies twice.
    """
    keys = source.select(*on).distinct().withColumn(_MARK, F.lit(True))
    joined = target.join(keys, list(on), "left")
    hit = F.col(_MARK).isNotNull() if cond is None else (F.col(_MARK).isNotNull() & cond)
    return update_where(joined, hit, sets).select(*target.columns)


def remember(rows: DataFrame) -> DataFrame:
    """The rows with their present values kept beside them, for ``changed_rows`` after updates."""
    return rows.withColumn(_BEFORE, F.struct(*rows.columns))


def changed_rows(updated: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows whose ``columns`` differ from what was remembered, with the differing names (``changed_columns``).

    Old and new values lie in one row, so nothing is joined or compared across tables.  A column
    set to the value it had does not count; NULL equals NULL.
    """
    names = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(_BEFORE)[c]), F.lit(c)) for c in sorted(columns)]))
    return updated.withColumn("changed_columns", names).where(F.size("changed_columns") > 0).select(*columns, "changed_columns")


def added_log(rows: DataFrame) -> DataFrame:
    """The change log of rows that a step adds."""
    return rows.withColumn(COPIES, F.lit(1))


def update_log(updated: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The change log of updates to remembered rows: each changed row as it was, taken away, and as it is, added."""
    changed = F.lit(False)
    for c in columns:
        changed = changed | ~F.col(c).eqNullSafe(F.col(_BEFORE)[c])
    old = F.struct(*[F.col(_BEFORE)[c].alias(c) for c in columns], F.lit(-1).alias(COPIES))
    new = F.struct(*[F.col(c) for c in columns], F.lit(1).alias(COPIES))
    return updated.where(changed).select(F.inline(F.array(old, new)))


def count_changes(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: how many rows a change log adds, changes and removes in all, by ``keys``.

    The logs of several steps may be put together.  A version of a row that one step made and
    a later one replaced then cancels out, so a row changed twice counts once, and one changed
    back not at all.
    """
    columns = [c for c in log.columns if c != COPIES]
    versions = log.groupBy(*columns).agg(F.sum(COPIES).alias("n")).groupBy(*keys).agg(
        F.sum(F.greatest("n", F.lit(0))).alias("new"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("old"))
    new, old = F.col("new"), F.col("old")

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0)).cast("long")

    return versions.agg(total(F.greatest(new - old, F.lit(0))).alias("added"), total(F.least(new, old)).alias("changed"),
                        total(F.greatest(old - new, F.lit(0))).alias("removed"))


def delete_where(target: DataFrame, cond: Column) -> DataFrame:
    """DELETE ... WHERE: rows where ``cond`` is NULL survive, as in SQL."""
    return target.where(~F.coalesce(cond, F.lit(False)))


def delete_using(target: DataFrame, keys: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """DELETE by a join: remove every target row whose key appears in ``keys``.

    The keys are not made distinct first: an anti join does not need it, and Spark
    splits a hot key's rows only where no aggregate on that key stands on the other side.
    """
    cols = [on] if isinstance(on, str) else list(on)
    return target.join(keys.select(*cols), cols, "left_anti")


def first_per_key(rows: DataFrame, keys: Sequence[Column], order: Sequence[str]) -> DataFrame:
    """The first row of each key in ``order``, as an aggregate that combines map-side."""
    payload = [c for c in rows.columns]
    first = F.min(F.struct(*[F.col(c) for c in order],
                           *[F.col(c).alias(f"v_{c}") for c in payload]))
    key_cols = [k.alias(f"k{i}") for i, k in enumerate(keys)]
    return (rows.groupBy(*key_cols).agg(first.alias("__first"))
            .select(*[F.col(f"__first.v_{c}").alias(c) for c in payload]))


def insert_missing(target: DataFrame, rows: DataFrame, keys: Sequence[str],
                   order: Sequence[str], fold=None,
                   defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """INSERT ... WHERE NOT EXISTS: add rows whose key is absent; the first duplicate wins.

    ``fold`` maps a key column to its compare form (for case-insensitive keys).
    """
    def keyed(df: DataFrame) -> list[Column]:
        return [fold(c) if fold else F.col(c) for c in keys]

    fresh = first_per_key(rows, keyed(rows), order)
    present = target.select(*[k.alias(f"k{i}") for i, k in enumerate(keyed(target))]).distinct()
    probe = fresh.select("*", *[k.alias(f"k{i}") for i, k in enumerate(keyed(fresh))])
    absent = probe.join(present, [f"k{i}" for i in range(len(keys))], "left_anti")
    return append(target, absent.select(*rows.columns), defaults)


def add_columns(target: DataFrame, specs: Mapping[str, Column]) -> DataFrame:
    """ALTER TABLE ADD: new typed columns; a column already present is left as it is."""
    return target.withColumns({name: value for name, value in specs.items()
                               if name not in target.columns})


def get_or_create(target: DataFrame, parents: DataFrame, keys: Sequence[str], id_col: str,
                  order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Reuse the target row with each parent's natural key, or create one.

    ``parents`` holds one row per wanted parent with the ``keys`` columns.  A
    parent whose keys are all non-NULL and present in ``target`` takes the
    smallest existing id with those keys; every other parent (a NULL key part
    never matches) gets a new id after the target's largest, in ``order``.
    Returns (target with the new parents appended, parents with ``id_col``).
    """
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    existing = (target.where(complete).groupBy(*keys)
                .agg(F.min(id_col).alias("__existing_id")))
    probed = parents.join(existing, list(keys), "left")
    reused = (probed.where(F.col("__existing_id").isNotNull())
              .withColumn(id_col, F.col("__existing_id")).drop("__existing_id"))
    fresh = assign_dense_ids(probed.where(F.col("__existing_id").isNull()).drop("__existing_id"),
                             list(order), id_col, base=max_id(target, id_col))
    fresh = fresh.select(*reused.columns)
    created = fresh.select(*[c for c in fresh.columns if c in target.columns])
    return append(target, created), reused.unionByName(fresh)

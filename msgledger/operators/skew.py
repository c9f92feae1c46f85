"""Joins that attach per-key values to rows whose keys may be very unevenly spread.

A key carrying a large share of the rows would land whole in one task of a
shuffle join.  When the per-key table records each key's row count, the keys
holding at least ``1 / max_heavy`` of all rows are provably at most
``max_heavy`` in number, so they can be broadcast; the remaining rows are joined
by an ordinary shuffle, from which the heavy keys have already been removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HEAVY_KEYS = 1000


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, weight: str,
                 max_heavy: int = MAX_HEAVY_KEYS, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``per_key`` (one row per ``key``) on ``key``, ``inner`` or ``left``.

    ``weight`` in ``per_key`` must be the number of ``rows`` rows with that key.
    With ``left``, rows whose key is NULL or unknown are kept with NULL values.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how}")
    total = per_key.agg(F.sum(weight)).scalar()
    # The heavy keys are at most max_heavy rows by construction, so they may be broadcast.
    # A NULL weight (or an empty table) counts as light, so no key is dropped.
    heavy_flag = per_key.withColumn(
        "__heavy", F.coalesce(F.col(weight) * F.lit(max_heavy) >= total, F.lit(False)))
    heavy = heavy_flag.where("__heavy").drop("__heavy")
    light = heavy_flag.where(~F.col("__heavy")).drop("__heavy")
    heavy_rows = rows.join(F.broadcast(heavy), key)
    light_rows = (rows.join(F.broadcast(heavy.select(key)), key, "left_anti")
                  .join(light, key, how))
    return heavy_rows.unionByName(light_rows)

"""Dense key allocation: ``base + rank`` in a total order, without a single-partition sort.

A global ``row_number()`` moves every row to one task.  Instead rows are range
partitioned on the order, which keeps buckets in order; each bucket is counted,
the (few) counts are prefix-summed into offsets, and each row takes its bucket's
offset plus its position inside the bucket.  Buckets are the partitions of a
checkpoint, so the position comes from sorting within the partition, with no
second shuffle.  The result depends only on the order, not on how the input was
partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgledger.session import checkpointed, shuffle_partitions

_BUCKET, _OFFSET, _POSITION = "__bucket", "__offset", "__position"
# monotonically_increasing_id() puts the partition index above the low 33 bits.
_ROW_BITS = 33


def assign_dense_ids(rows: DataFrame, order: Sequence[str], id_col: str, base: int = 0,
                     buckets: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``base`` + 1-based rank of each row in ``order``.

    ``order`` must be a total order (end it with a unique column).  The bucketed
    rows are checkpointed so that bucket membership is fixed before it is counted
    and ranked, whatever the retries; partition ``i`` of the checkpoint is bucket ``i``.
    """
    n = buckets or shuffle_partitions(rows.sparkSession)
    bucketed = checkpointed(rows.repartitionByRange(n, *order)
                            .withColumn(_BUCKET, F.spark_partition_id()))
    position = (F.monotonically_increasing_id()
                - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS))
    ranked = bucketed.sortWithinPartitions(*order).withColumn(_POSITION, position)
    # One row per bucket: small enough to sum up here and to send to every task.
    counts = sorted(tuple(r) for r in bucketed.groupBy(_BUCKET).count().collect())
    before = accumulate((count for _, count in counts), initial=0)
    offsets = F.broadcast(rows.sparkSession.createDataFrame(
        [(bucket, at) for (bucket, _), at in zip(counts, before)], f"{_BUCKET} int, {_OFFSET} long"))
    return (ranked.join(offsets, _BUCKET)
            .withColumn(id_col, F.lit(base) + F.col(_OFFSET) + F.col(_POSITION) + 1)
            .drop(_BUCKET, _OFFSET, _POSITION))


def max_id(df: DataFrame, col: str) -> int:
    """The largest value of an integer key, 0 for an empty table (one scalar to the driver)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0

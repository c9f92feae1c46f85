"""Exact nearest vectors by inner product, accumulated term at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

TOP = 20
SCALE = 64                     # components are counted in 64ths
QUERY_STEP = 20                # every id divisible by it asks
BLOCK = 1 << 20                # components of a block of vectors
QUERIES = 512                  # queries of a block
LARGEST = 1 << 62              # what scaled components and scores of 64 bits are held within


def scaled(column: pa.Array, scale: int = SCALE) -> tuple[np.ndarray, np.ndarray]:
    """(rows that take part, their whole-number vectors, shorter ones filled up with zeros)."""
    column = column.cast(pa.list_(pa.float64()))
    size = np.nan_to_num(pa.compute.list_value_length(column).to_numpy(zero_copy_only=False)).astype(np.int64)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(column)), size)
    bad = np.bincount(row, ~np.isfinite(flat), len(column)) > 0      # a null component reads as NaN
    rows = np.flatnonzero(pa.compute.is_valid(column).to_numpy(zero_copy_only=False) & ~bad)
    out = np.zeros((len(column), int(size.max(initial=0))), np.int64)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
    fine = ~bad[row]
    out[row[fine], place[fine]] = np.clip(np.floor(scale * flat[fine]), -LARGEST, LARGEST)
    return rows, out[rows]


def accumulate(query: np.ndarray, postings: list[tuple[np.ndarray | None, np.ndarray]], scores: np.ndarray) -> None:
    """Add every term of one query into the dense scores; a posting without ids has all rows."""
    scores[:] = 0
    for term in np.flatnonzero(query[:len(postings)]).tolist():
        ids, weights = postings[term]
        if ids is None:
            scores += weights * query[term]
        elif len(ids):
            scores[ids] += weights * query[term]


def best_of_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of the ``top`` best of one block for each query, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    size = min(vectors.shape[1], queries.shape[1])
    bound = int(np.abs(vectors).max(initial=0)) * int(np.abs(queries).max(initial=0)) * max(size, 1)
    kind = np.int32 if bound < 2**31 else np.int64 if bound < 2**63 else object      # Python's integers have no limit
    vectors, queries = np.ascontiguousarray(vectors.T[:size]).astype(kind), queries[:, :size].astype(kind)
    postings = []
    for weights in vectors:
        held = np.flatnonzero(weights)
        postings.append((None, weights) if 2 * len(held) > len(ids) else (held, weights[held]))
    scores, found = np.empty(len(ids), kind), ([], [], [])
    first, last = np.searchsorted(ids, query_ids), np.searchsorted(ids, query_ids, "right")
    for i, one in enumerate(query_ids.tolist()):
        accumulate(queries[i], postings, scores)
        others = np.ones(len(ids), bool)
        others[first[i]:last[i]] = False
        some = np.flatnonzero(others)
        if len(some) > top:
            least = np.partition(scores[some], len(some) - top)[len(some) - top]
            above, equal = some[scores[some] > least], some[scores[some] == least]
            some = np.concatenate([above, equal[:top - len(above)]])     # equal ones are in order of id
        found[0].append(np.full(len(some), one)), found[1].append(ids[some])
        found[2].append(np.clip(scores[some], -LARGEST, LARGEST).astype(np.int64) if kind is object else scores[some].astype(np.int64))
    return tuple(np.concatenate(f) if f else np.zeros(0, np.int64) for f in found)


def nearest(vectors: DataFrame, queries: DataFrame, top: int = TOP, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The ``top`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Components count as ``floor(64 * x)``.  Vectors are dealt into blocks of bounded size;
    every query is scored against every block, and the blocks' best are merged.  Returns
    ``query_id``, ``rank`` from 1, the id and ``score``; ties go to the smaller id.  Null
    vectors, those with null or non-finite components and rows without an id take no part,
    shorter vectors count as filled up with zeros.  Rows with the query's id are never its
    neighbours; of repeated query ids one row asks.  Sums are exact whatever their size;
    components and scores beyond 2**62, which a long may not hold, are given as that.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = scaled(batch["vector"])
            keys = (batch[c].to_numpy()[rows] for c in ("part", "id"))
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, keys), pa.array([v.tobytes() for v in found], pa.binary())], names=["part", "id", "vector"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                arrays = []
                for ids, held in ((row["ids"], row["vectors"]), (row["query_ids"], row["queries"])):
                    width = max(map(len, held), default=0)
                    arrays += [np.array(ids, np.int64), np.frombuffer(b"".join(v.ljust(width, b"\0") for v in held),
                                                                     np.int64).reshape(len(held), -1)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, best_of_block(*arrays, top))],
                                                 names=["query_id", "vec_id", "score"])

    def blocks(rows: DataFrame, parts: int) -> DataFrame:
        dealt = rows.select(F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).alias("part"), "id", "vector")
        return dealt.mapInArrow(pack, "part long, id long, vector binary").groupBy("part")

    held, asking = (rows.select(rows[id_column].cast("long").alias("id"), rows[vector_column].alias("vector")).filter("id is not null")
                    for rows in (vectors, queries))
    asked = (asking
             .groupBy("id").agg(F.min("vector").alias("vector")))
    components, number = held.agg(F.sum(F.greatest(F.size("vector"), F.lit(1))), F.count("*")).first()
    parts = max(1, -(-(components or 0) // BLOCK))
    query_parts = max(1, -(-asked.count() // QUERIES))
    # A block gathers bounded numbers of vectors; queries go to every block, vectors to one.
    stored = blocks(held, parts).agg(F.collect_list(F.struct("id", "vector")).alias("v")).select(
        "part", F.col("v.id").alias("ids"), F.col("v.vector").alias("vectors"))
    asking = blocks(asked, query_parts).agg(F.collect_list(F.struct("id", "vector")).alias("q")).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"),
        F.col("q.id").alias("query_ids"), F.col("q.vector").alias("queries"))
    best = stored.join(asking, "part").drop("part").mapInArrow(score, "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (best.withColumn("rank", rank).filter(F.col("rank") <= top)
            .select("query_id", "rank", F.col("vec_id").alias(id_column), "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))

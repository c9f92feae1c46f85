"""Splitting a corpus into contiguous shards of nearly equal bytes."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from msgledger.session import checkpointed

SHARDS = 8
LEVEL_BITS = 10        # key bits by which one pass splits a range: 1024 sums come back for each
KEY_BITS = 64


class Blocks:
    """Consecutive ranges of text keys as (first key, last key, bytes, largest text, texts)."""

    def __init__(self, rows: list[tuple[int, int, int, int, int]]):
        self.rows = sorted(rows)
        self.upto = [0, *accumulate(r[2] for r in self.rows)]

    def reach(self, start: int, capacity: int) -> int:
        """Index of the block that ``capacity`` more bytes from ``start`` would break; the last cut lies before it."""
        return bisect_right(self.upto, start + capacity) - 1

    def greedy(self, capacity: int, shards: int) -> list[int] | None:
        """Fill shard after shard up to ``capacity``; where each ends, or None if that takes more shards."""
        ends = [0]
        while ends[-1] < len(self.rows):
            if len(ends) > shards:
                return None
            ends.append(self.reach(self.upto[ends[-1]], capacity))
        return ends[1:]

    def capacities(self, shards: int) -> tuple[int, int]:
        """(a bound no partition can beat, the least capacity that whole blocks allow, by binary search)."""
        bound = max([-(-self.upto[-1] // shards), *(r[3] for r in self.rows)])
        low, high = max([bound, *(r[2] for r in self.rows)]), self.upto[-1]
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.greedy(middle, shards) is not None else (middle + 1, high)
        return bound, low

    def undecided(self, shards: int) -> set[int]:
        """Blocks of several texts into which the best cuts may still fall.

        Greedy cuts move up with the capacity, so each lies between the cuts made with the
        two bounds; inside a block of several texts a cut may be anywhere.
        """
        bound, enough = self.capacities(shards)
        found: set[int] = set()
        least = most = 0
        for _ in range(shards):
            first, last = self.reach(least, bound), self.reach(most, enough)
            whole = last >= len(self.rows) or self.rows[last][4] == 1
            least, most = self.upto[first], self.upto[last] if whole else most + enough
            found.update(i for i in range(first, min(last + 1, len(self.rows))) if self.rows[i][4] > 1)
        return found


def shard_ends(texts: DataFrame, shards: int) -> list[int]:
    """Last key of every shard but the last, for the smallest possible largest shard.

    ``texts`` has a ``key`` (long) and ``bytes`` per distinct text.  Sums over key ranges
    come to the driver, at most 1024 for each range split; only ranges that a cut may
    fall into are split again, down to single texts.
    """
    blocks: list[tuple] = []
    part, bits = texts, LEVEL_BITS
    while True:
        found = Blocks(blocks + [tuple(r)[1:] for r in part.groupBy(F.shiftright("key", KEY_BITS - bits)).agg(
            F.min("key"), F.max("key"), F.sum("bytes"), F.max("bytes"), F.count("*")).collect()])
        if not found.rows:
            return []
        undecided = found.undecided(shards)
        if not undecided:
            ends = found.greedy(found.capacities(shards)[1], shards)
            return [found.rows[end - 1][1] for end in ends[:-1]]
        # The bounds only close in, so these blocks are of the last pass and agree in ``bits`` bits each.
        split = sorted({found.rows[i][0] >> (KEY_BITS - bits) for i in undecided})
        part = texts.filter(F.shiftright("key", KEY_BITS - bits).isin(split))
        blocks = [r for i, r in enumerate(found.rows) if i not in undecided]
        bits = min(bits + LEVEL_BITS, KEY_BITS)


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Deal documents into ``shards`` shards whose largest holds as few bytes as possible.

    Documents are ordered by a hash of their text and that order is cut, so equal texts
    share a shard and no two of them are ever parted; a text with more copies than a shard
    should hold makes its shard larger.  A document counts its UTF-8 bytes plus one; a
    null text has no bytes.  Returns the id, ``size``, ``text_crc32``, ``law`` ("bytes"),
    ``shard``, ``slot`` (0, 1, 2, ... within the shard) and ``grown_shard`` (null: shards
    are cut anew for another count).  Repeated rows are dealt each.
    """
    text = docs[text_column]
    rows = checkpointed(docs.select(
        docs[id_column].alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"))).withColumn("row", F.monotonically_increasing_id())
    ends = shard_ends(rows.groupBy("key").agg(F.sum("size").alias("bytes")), shards)
    shard = F.lit(0)
    for end in ends:
        shard = shard + (F.col("key") > end).cast("int")
    # Slots number the rows of each stored partition in turn, so no shard is gathered in one task.
    dealt = rows.withColumn("shard", shard).withColumn("part", F.shiftright("row", 33))
    before = dealt.groupBy("shard", "part").count().select(
        "shard", "part", (F.sum("count").over(W.partitionBy("shard").orderBy("part")) - F.col("count")).alias("before"))
    place = F.row_number().over(W.partitionBy("shard", "part").orderBy("row"))
    return (dealt.withColumn("place", place).join(before, ["shard", "part"])
            .select(F.col("id").alias(id_column), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("before") + F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard")))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard of eight, balanced by bytes, with equal texts together."""
    return shard_documents(spark.read.parquet(f"{root}/documents.parquet"))

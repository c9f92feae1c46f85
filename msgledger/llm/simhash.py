"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.llm.spans import by_size, text_bytes
from msgledger.operators.graph import connected_components
from msgledger.operators.skew import join_per_key
from msgledger.session import checkpointed

SHINGLE = 3            # words of a shingle
MAX_BITS = 3           # fingerprints that differ in no more bits are linked
SEED = 42
HALF = np.uint64(32)
_ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, words: int = SHINGLE) -> int:
    """Each bit is 1 if it is set in over half of the shingles' XXH64 hashes; 0 without a word."""
    found = text.translate(_ASCII_LOWER).split()           # splits at ASCII white space
    if not found:
        return 0
    runs = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id, fp) of every row; the 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            data, offsets = text_bytes(batch["text"])
            raw, ends = data.tobytes(), offsets.tolist()
            found = np.array([fingerprint(raw[a:b], words) for a, b in zip(ends, ends[1:])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found.view(np.int64))], names=["id", "fp"])

    return docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text")).mapInArrow(
        run, "id long, fp long")


def probes(fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, key) of each fingerprint's two halves and of the halves with one set bit cleared.

    Two fingerprints within three bits differ by one bit at most in one half.  There one
    of the two has the bit and meets the other once it is cleared, so half of the Hamming
    ball is enough.  The lowest bit of a key tells the halves apart.
    """
    at, keys = [], []
    for side, half in enumerate((fp >> HALF, fp & np.uint64(0xFFFFFFFF))):
        at.append(np.arange(len(fp)))
        keys.append((half << np.uint64(1)) | np.uint64(side))
        for bit in range(32):
            one = np.uint64(1 << bit)
            has = np.flatnonzero(half & one)
            at.append(has)
            keys.append(((half[has] ^ one) << np.uint64(1)) | np.uint64(side))
    return np.concatenate(at), np.concatenate(keys)


def linked(fp: np.ndarray, bits: int) -> np.ndarray:
    """For distinct fingerprints, the position of an earlier linked one, or the own position for a group's first.

    A search from each reached fingerprint looks only at those not reached yet, so a dense
    group of near copies costs about one pass, not all of its pairs.
    """
    parent, rest = np.arange(len(fp)), np.arange(len(fp))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = np.bitwise_count(fp[rest] ^ fp[one]) <= bits
            parent[rest[near]] = one
            queue.extend(rest[near].tolist())
            rest = rest[~near]
    return parent


def near_links(distinct_fps: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the ``rep`` of distinct fingerprints ``fp`` that connect all within ``bits`` (3 at most)."""
    if not 0 <= bits <= 3:
        raise ValueError("two halves with one changed bit each cover 3 differing bits at most")

    def enumerate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 20000):
                part = batch.slice(at, 20000)
                fp, rep = (part[c].to_numpy() for c in ("fp", "rep"))
                row, keys = probes(fp.view(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(fp[row]), pa.array(rep[row])], names=["key", "fp", "rep"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, fp, rep in whole_groups(batches):
            edges = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            size = np.diff(edges, append=len(key))
            side = (key & np.uint64(1)).astype(bool)
            own = np.where(side, fp & np.uint64(0xFFFFFFFF), fp >> HALF) == key >> np.uint64(1)
            live = (size > 1) & np.logical_or.reduceat(own, edges)       # without an own half: found elsewhere
            two = edges[live & (size == 2)]
            two = two[np.bitwise_count(fp[two] ^ fp[two + 1]) <= bits]
            a, b = [rep[two]], [rep[two + 1]]
            for start, n in zip(edges[live & (size > 2)].tolist(), size[live & (size > 2)].tolist()):
                parent = linked(fp[start:start + n], bits)
                child = np.flatnonzero(parent != np.arange(n))
                a.append(rep[start + parent[child]])
                b.append(rep[start + child])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return (distinct_fps.select("fp", "rep").mapInArrow(enumerate_keys, "key long, fp long, rep long")
            .repartition("key").sortWithinPartitions("key").mapInArrow(verify, "a long, b long"))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sorted (key, fp, rep) rows in parts that never cut a key's rows."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        part = [batch["key"].to_numpy().view(np.uint64), batch["fp"].to_numpy().view(np.uint64), batch["rep"].to_numpy()]
        cut = int(np.flatnonzero(part[0] == part[0][-1])[0])
        if cut or (held and held[-1][0][-1] != part[0][0]):
            yield tuple(np.concatenate(c) for c in zip(*held, [c[:cut] for c in part]))
            held = []
        held.append([c[cut:] for c in part])
    if held:
        yield tuple(np.concatenate(c) for c in zip(*held))


def near_duplicates(docs: DataFrame, words: int = SHINGLE, bits: int = MAX_BITS, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Every row's ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id linked to it.

    Texts are lower-cased in A-Z and cut into runs of ``words`` words, repeats included;
    shorter texts count whole.  Rows link at ``bits`` differing fingerprint bits or fewer,
    and links carry on from text to text.  Null and empty texts share fingerprint zero.
    Equal fingerprints are one node, so copies never multiply.  A row without an id belongs to
    the group of a row with its fingerprint, or to none.
    """
    rows = checkpointed(fingerprints(docs, words, id_column, text_column))
    nodes = checkpointed(rows.groupBy("fp").agg(F.min("id").alias("rep"), F.count("*").alias("copies")))
    found = connected_components(near_links(nodes.filter("rep is not null"), bits)).select(F.col("node").alias("rep"), "component")
    classes = checkpointed(nodes.join(found, "rep", "left").select(
        "fp", "copies", F.coalesce("component", "rep").alias("component_id")))
    return join_per_key(rows, classes, "fp", "copies").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, words: int = SHINGLE, bits: int = MAX_BITS, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that have the smallest id of their near-duplicate group or no id, all columns unchanged."""
    kept = near_duplicates(docs, words, bits, id_column).filter(F.col(id_column) == F.col("component_id"))
    return docs.join(kept.select(id_column).distinct(), id_column, "left_semi").select(docs.columns).unionByName(
        docs.filter(docs[id_column].isNull()))


def grouped_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))

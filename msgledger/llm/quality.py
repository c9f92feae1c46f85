"""Quality filter: text rules, then a model of word and character n-grams learned from labelled rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.llm.spans import WHITE, by_size, distinct, span_keys, text_bytes
from msgledger.llm.words import word_spans

MIN_WORDS = 50             # fewer words fail the rules
MOST_REPEATED = 50         # percent of words in repeated three-word windows above which the rules fail
KEEP_FROM = 0.5            # probability of good quality from which a text is kept
SAMPLE_PER_CLASS = 1000    # labelled rows of each class the model is fitted on, at most
CALIBRATION_SHARE = 4      # every fourth of them calibrates the probabilities instead
BUCKET_BITS = 12           # hashed features of each kind: 4096

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
_A, _B, _C = (np.uint64(x) for x in (0x9FB21C651E98DF25, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F))


def per_row(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of the values between each row's edges."""
    return np.diff(np.append(0, np.cumsum(flags))[edges])


class TextRows:
    """Words and lines of a batch of texts, and what is counted over them."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_bytes(column)
        self.starts, self.ends = word_spans(self.data, self.offsets)
        self.words = span_keys(self.data, self.starts, self.ends)
        self.edges = np.searchsorted(self.starts, self.offsets)       # each row's first word
        self.row = np.repeat(np.arange(len(column)), np.diff(self.edges)).astype(np.uint64)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, key) of every run of ``size`` words inside a row."""
        first = np.flatnonzero(self.row[:len(self.row) - size + 1] == self.row[size - 1:]) if len(self.row) >= size \
            else np.zeros(0, np.int64)
        key = self.words[first]
        for i in range(1, size):
            key = (key ^ (key >> np.uint64(29))) * _A + self.words[first + i]
        return first, key

    def counts(self) -> dict[str, np.ndarray]:
        inside = ~WHITE[self.data]
        first, key = self.windows(3)
        code, _ = distinct(key * _B + self.row[first] * _C)
        again = first[np.bincount(code, minlength=1)[code] > 1] if len(code) else first
        repeated = np.zeros(len(self.words), bool)
        for i in range(3):
            repeated[again + i] = True
        return {
            "n_words": np.diff(self.edges),
            "word_chars": per_row(inside & ((self.data & 0xC0) != 0x80), self.offsets),
            "n_symbols": per_row(SYMBOLS[self.data], self.offsets),
            "n_dup_lines": self.repeated_lines(),
            "n_repeat_words": per_row(repeated, self.edges),
        }

    def repeated_lines(self) -> np.ndarray:
        """Per row, the lines with a word that equal an earlier line of it."""
        if not len(self.data):
            return np.zeros(len(self.offsets) - 1, np.int64)
        breaks = np.flatnonzero(self.data == 10)
        starts = np.union1d(self.offsets[:-1][np.diff(self.offsets) > 0], breaks + 1)
        starts = starts[starts < len(self.data)]
        ends = np.append(starts[1:], len(self.data))
        ends = ends - (self.data[ends - 1] == 10)
        worded = np.searchsorted(self.starts, ends) > np.searchsorted(self.starts, starts)
        starts, ends = starts[worded], ends[worded]
        row = np.searchsorted(self.offsets, starts, "right") - 1
        code, first = distinct(span_keys(self.data, starts, ends) * _B + row.astype(np.uint64) * _C)
        later = np.ones(len(code), bool)
        later[first] = False
        return np.bincount(row, later, len(self.offsets) - 1).astype(np.int64)

    def features(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Hashed features by kind as (bucket of each occurrence, rows' edges): words, word pairs, characters."""
        shift = np.uint64(64 - BUCKET_BITS)
        pair_at, pairs = self.windows(2)
        chars = self.data.astype(np.uint32)
        grams = chars[:-2] | (chars[1:-1] << 8) | (chars[2:] << 16) if len(chars) > 2 else chars[:0]
        inner = np.ones(len(grams), bool)                 # no gram reaches over a row's end
        for back in (1, 2):
            at = self.offsets[1:-1] - back
            inner[at[(at >= 0) & (at < len(grams))]] = False
        gram_at = np.flatnonzero(inner)
        gram_keys = (grams[gram_at] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
        return [((self.words >> shift).astype(np.int64), self.edges),
                ((pairs >> shift).astype(np.int64), np.searchsorted(pair_at, self.edges)),
                (gram_keys.astype(np.int64), np.searchsorted(gram_at, self.offsets))]


@dataclass
class QualityModel:
    """Weights by feature kind and hashed bucket, an intercept, and a calibrated slope and offset."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def probability(self, rows: TextRows) -> np.ndarray:
        total = np.full(len(rows.offsets) - 1, self.bias)
        for weight, (bucket, edges) in zip(self.weights, rows.features()):
            total += per_row(weight[bucket], edges) / np.maximum(np.diff(edges), 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * total + self.offset, -50, 50)))


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                per_class: int = SAMPLE_PER_CLASS) -> QualityModel | None:
    """Logistic regression on at most ``per_class`` labelled texts of each quality, drawn by a hash of their id.

    Returns None where one of the two classes has no text.  Ids labelled both ways and null labels are left out.
    """
    known = (labels.filter(F.col("quality").isin(0, 1)).groupBy(labels["doc_id"].alias("labelled"))
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).filter("quality = other"))
    numbers = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    order = F.xxhash64("labelled")
    drawn = [known.filter(F.col("quality") == q).orderBy(order, "labelled").limit(per_class) for q in (0, 1)]
    sample = F.broadcast(drawn[0].union(drawn[1]).select("labelled", "quality"))          # 2 * per_class ids
    chosen = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).join(
        sample, F.col("id") == F.col("labelled"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            kinds = TextRows(batch["text"]).features()
            values, buckets = [], []
            for i in range(batch.num_rows):
                found = [np.unique(b[e[i]:e[i + 1]], return_counts=True) for b, e in kinds]
                buckets.append(np.concatenate([(k << BUCKET_BITS) + b for k, (b, _) in enumerate(found)]).astype(np.int32))
                values.append(np.concatenate([c / max(1, c.sum()) for _, c in found]).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch["id"].cast(pa.int64()), batch["quality"].cast(pa.int32()), pa.array(buckets, pa.list_(pa.int32())),
                 pa.array(values, pa.list_(pa.float32()))], names=["id", "quality", "bucket", "value"])

    rows = chosen.select("id", "text", "quality").mapInArrow(
        extract, "id long, quality int, bucket array<int>, value array<float>").toPandas()
    rows = rows.sort_values("id", kind="stable").drop_duplicates("id")
    if rows["quality"].nunique() < 2:
        return None
    intercept = 3 << BUCKET_BITS
    x = SparseRows([np.append(b, np.int32(intercept)) for b in rows["bucket"]],
                   [np.append(v, np.float32(1)) for v in rows["value"]], intercept + 1)
    return train(x, rows["quality"].to_numpy(np.float32), numbers)


class SparseRows:
    """Rows of which only the values other than 0 are held; every row has one."""

    dtype = np.dtype(np.float32)

    def __init__(self, buckets: list[np.ndarray], values: list[np.ndarray], width: int):
        self.size = np.array([len(b) for b in buckets])
        self.start = np.cumsum(self.size) - self.size
        self.bucket, self.value = np.concatenate(buckets), np.concatenate(values)
        self.shape = len(buckets), width

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.value * weights[self.bucket], self.start)

    @property
    def T(self) -> Turned:
        return Turned(self)


@dataclass
class Turned:
    """The transpose of sparse rows, for products with one value a row."""

    rows: SparseRows

    def __matmul__(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows.bucket, self.rows.value * np.repeat(values, self.rows.size),
                           self.rows.shape[1]).astype(np.float32)


def train(x: SparseRows, y: np.ndarray, numbers: dict[int, int]) -> QualityModel:
    """Fit on most rows, calibrate on the rest, weighted to the label table's share of each class."""
    held = np.zeros(len(y), bool)
    for q in (0, 1):
        held[np.flatnonzero(y == q)[CALIBRATION_SHARE - 1::CALIBRATION_SHARE]] = True
    fit = ~held
    scale = np.ones(x.shape[1], np.float32)              # evens out frequent and rare features
    scale[:-1] = 1 / np.sqrt((x.T @ np.ones(len(y), np.float32))[:-1] / len(y) + 1e-5)
    x.value = x.value * scale[x.bucket]
    even = np.where(y == 1, 0.5 / (y[fit] == 1).sum(), 0.5 / (y[fit] == 0).sum()) * fit
    weight = descend(x, y, even, 1e-4, 300)
    rest = held if len(set(y[held])) == 2 else fit
    share = np.where(y == 1, numbers[1] / (y[rest] == 1).sum(), numbers[0] / (y[rest] == 0).sum()) / sum(numbers.values())
    score = np.column_stack([x @ weight, np.ones(len(y))])
    slope, offset = descend(score, y, share * rest, 1e-3, 2000)
    weight = weight * scale
    return QualityModel(weight[:-1].reshape(3, -1).astype(np.float64), float(weight[-1]), float(slope), float(offset))


def descend(x: np.ndarray | SparseRows, y: np.ndarray, share: np.ndarray, penalty: float, steps: int) -> np.ndarray:
    """Logistic regression by accelerated gradient steps over all rows, each weighted by its share."""
    share = share.astype(x.dtype)
    probe = np.ones(x.shape[1], x.dtype)
    for _ in range(20):                                  # largest curvature, by power iteration
        probe = x.T @ (share * (x @ probe))
        top = float(np.linalg.norm(probe))
        probe /= max(top, 1e-30)
    rate = 1 / (top / 4 + penalty)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -50, 50)))
        new = ahead - x.dtype.type(rate) * (x.T @ (share * (p - y).astype(x.dtype)) + x.dtype.type(penalty) * ahead)
        ahead, w = new + x.dtype.type((step - 1) / (step + 2)) * (new - w), new
    return w


def judge(model: QualityModel | None, column: pa.Array) -> dict[str, np.ndarray]:
    """Counts, rule verdict, probability and final verdict of each text."""
    rows = TextRows(column)
    out = rows.counts()
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MOST_REPEATED * out["n_words"])
    out["quality"] = model.probability(rows) if model else np.ones(len(column))
    out["kept"] = ~out["base_failed"] & (out["quality"] >= KEEP_FROM)
    return out


def quality_verdicts(docs: DataFrame, model: QualityModel | None, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Per text: word, symbol and repetition counts, ``base_failed``, ``kept`` and the probability ``quality``.

    Words are runs without ASCII white space.  The rules fail texts of under 50 words or
    with over half of their words in repeated three-word windows; the model decides on the
    others against a fixed probability.  A null text has no words and fails; repeated rows
    are judged each; without a model only the rules decide.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            found = judge(model, batch["text"])
            yield pa.RecordBatch.from_arrays([batch["id"], *(pa.array(found[n]) for n in names)],
                                             names=[id_column, *names])

    return docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text")).mapInArrow(
        run, f"`{id_column}` long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
             "n_repeat_words long, base_failed boolean, kept boolean, quality double")


def keep_good_texts(docs: DataFrame, model: QualityModel | None, text_column: str = "text",
                    also: Callable[[pa.Array], np.ndarray] | None = None) -> DataFrame:
    """The rows of ``docs`` that pass, all columns unchanged.

    ``also`` is a further test of the texts that pass, made in the same pass over the rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text_column):
            kept = batch.filter(pa.array(judge(model, batch[text_column])["kept"]))
            yield kept.filter(pa.array(also(kept[text_column]))) if also and kept.num_rows else kept

    return docs.mapInArrow(run, docs.schema)


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts on every document, by a model of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return quality_verdicts(docs, fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet")))

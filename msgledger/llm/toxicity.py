"""Toxicity of whole texts by a recurrent network over words and their characters.

Every word enters the network as how much more often labelled toxic texts have it than clean
ones, and the same for the characters it is made of, by runs of three to six bytes.  The
network reads all overlapping windows of a text; its most toxic window decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.llm.language import held_out
from msgledger.llm.quality import descend
from msgledger.llm.recurrent import Adam, Network, sigmoid
from msgledger.llm.spans import by_size, distinct, marked_spans, span_keys, take_spans, text_bytes
from msgledger.llm.words import LOWER

TOXIC_FROM = 0.3           # score from which a text counts as toxic
SAMPLE_PER_CLASS = 1000    # labelled texts of each class the network is fitted on, at most
LONGEST = 1 << 16          # bytes of the longest text it is fitted on
WINDOW, STEP = 64, 32      # words of a window, and from one to the next
GRAMS = (3, 4, 5, 6)       # bytes of the runs of characters that are looked at, a word's first with the space before it
BUCKET_BITS = 18           # hashed words and runs of each length: 262,144
FOLDS = 5                  # parts of the sample; a text's inputs are counted on the others
ROUNDS, STEPS, BATCH = 3, 60, 128      # of training, steps in each and windows in a step
COUNTED = 200              # texts whose words are counted at a time
CHUNK = 2048               # windows read at a time

LETTER = np.zeros(256, bool)       # ASCII letters and the bytes of all other characters
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


class SpokenWords:
    """The words of a batch of texts: runs of letters, in lower case up to U+00FF."""

    def __init__(self, column: pa.Array):
        data, offsets = text_bytes(column)
        data = LOWER[data]
        lead = np.flatnonzero(data[:-1] == 0xC3)
        capital = lead[(data[lead + 1] < 0x9F) & (data[lead + 1] != 0x97)]
        data[capital + 1] |= 0x20
        starts, ends = marked_spans(LETTER[data], offsets)
        self.edges = np.searchsorted(starts, offsets)            # each text's first word
        keys = span_keys(data, starts, ends)
        self.word, first = distinct(keys)                        # number of the different word at each place
        self.keys = keys[first]
        sizes = (ends - starts)[first] + 1
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        flat = take_spans(np.append(np.uint8(32), data), starts[first], sizes)
        flat[self.starts] = 32                                   # the different words, each after a space
        self.flat = flat.astype(np.uint64)

    def buckets(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """By kind of input (words, then runs by length): (different word, bucket) of all its parts."""
        shift = np.uint64(64 - BUCKET_BITS)
        yield np.arange(len(self.keys)), (self.keys >> shift).astype(np.int64)
        word = np.repeat(np.arange(len(self.keys)), self.ends - self.starts)
        run = np.zeros(len(self.flat), np.uint64)
        for i in range(max(GRAMS)):
            run[:len(run) - i] |= self.flat[i:] << np.uint64(8 * i)
            if i + 1 in GRAMS:
                at = np.flatnonzero(np.arange(len(run)) + i < self.ends[word])
                yield word[at], ((run[at] * np.uint64(0x9E3779B97F4A7C15)) >> shift).astype(np.int64)

    def inputs(self, evidence: np.ndarray) -> np.ndarray:
        """What the network is told of each different word: its own evidence and the strongest of its runs by length."""
        out = np.zeros((len(self.keys), 1 + len(GRAMS)), np.float32)
        for kind, (word, bucket) in enumerate(self.buckets()):
            if len(word):
                first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
                out[word[first], kind] = np.maximum.reduceat(evidence[kind][bucket], first)
        return out


def windows(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, words) of all windows; a text's last one ends with it, and only a shorter text has a shorter one."""
    size = np.diff(edges)
    number = np.where(size > 0, 1 + -(-np.maximum(size - WINDOW, 0) // STEP), 0)
    text = np.repeat(np.arange(len(size)), number)
    place = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    first = np.minimum(place * STEP, np.maximum(size[text] - WINDOW, 0))
    return text, edges[text] + first, np.minimum(size[text], WINDOW)


def read(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place of each word, whether there is one) of windows, a column each."""
    place = np.arange(WINDOW)[:, None]
    return np.minimum(first + place, first + size - 1), place < size


def window_logits(network: Network, inputs: np.ndarray, word: np.ndarray | None, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Logits of windows in order; ``word`` has the row of ``inputs`` at each place, if that is not the place itself."""
    out = [np.zeros(0)]
    for at in range(0, len(first), CHUNK):
        index, live = read(first[at:at + CHUNK], size[at:at + CHUNK])
        low = int(index[0, 0])
        out.append(network.logits(inputs[low:int(index.max()) + 1], index - low, live) if word is None else
                   network.logits(inputs, word[index], live))
    return np.concatenate(out)


@dataclass
class ToxicityModel:
    """Evidence by kind of input and bucket, the network, and a calibrated slope and offset."""

    evidence: np.ndarray
    network: Network
    slope: float = 1.0
    offset: float = 0.0

    def civil(self, column: pa.Array, toxic_from: float = TOXIC_FROM) -> np.ndarray:
        """Whether each text scores below ``toxic_from``."""
        return self.scores(column) < toxic_from

    def scores(self, column: pa.Array) -> np.ndarray:
        """From 0 to 1; 0 for texts without a letter."""
        words = SpokenWords(column)
        text, first, size = windows(words.edges)
        top = np.full(len(column), -np.inf)
        np.maximum.at(top, text, window_logits(self.network, words.inputs(self.evidence), words.word, first, size))
        return np.where(np.isfinite(top), sigmoid(self.slope * np.where(np.isfinite(top), top, 0) + self.offset), 0.0)


def in_order(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def evidence(words: SpokenWords, toxic: np.ndarray, use: np.ndarray) -> np.ndarray:
    """Log-odds of every bucket: in how many of the toxic texts it occurs, against the clean ones; 0 where never seen."""
    text = np.repeat(np.arange(len(toxic)), np.diff(words.edges))
    texts = np.array([(use & ~toxic).sum(), (use & toxic).sum()], float)
    text, word = np.divmod(in_order(text[use[text]] * len(words.keys) + words.word[use[text]]), len(words.keys))
    cuts = np.searchsorted(text, np.arange(0, len(toxic) + COUNTED, COUNTED)).tolist()
    out = np.zeros((1 + len(GRAMS), 1 << BUCKET_BITS), np.float32)
    for kind, (part, bucket) in enumerate(words.buckets()):
        edges = np.searchsorted(part, np.arange(len(words.keys) + 1))
        found = np.zeros((2, 1 << BUCKET_BITS))
        for a, b in zip(cuts, cuts[1:]):
            first, number = edges[word[a:b]], np.diff(edges)[word[a:b]]
            at = np.repeat(first - (np.cumsum(number) - number), number) + np.arange(int(number.sum()))
            seen, place = np.divmod(in_order(bucket[at] * len(toxic) + np.repeat(text[a:b], number)), len(toxic))
            for c in (0, 1):
                found[c] += np.bincount(seen[toxic[place] == c], minlength=1 << BUCKET_BITS)
        clean, bad = ((n + t / texts.sum()) / t for n, t in zip(found, texts))
        out[kind] = np.log(bad / clean)
    return out


def train(column: pa.Array, toxic: np.ndarray, numbers: dict[int, int], seed: int = 0) -> ToxicityModel:
    """Fit the network on each text's most toxic window, found anew in every round.

    Inputs of a text are counted on the other folds, so the network sees them as on new texts.
    """
    words, fold = SpokenWords(column), np.arange(len(toxic)) % FOLDS
    inputs = np.empty((len(words.word), 1 + len(GRAMS)), np.float32)              # of the word at each place
    for f in range(FOLDS):
        own = np.repeat(fold == f, np.diff(words.edges))
        inputs[own] = words.inputs(evidence(words, toxic, fold != f))[words.word[own]]
    text, first, size = windows(words.edges)
    model, rng = ToxicityModel(np.zeros(0), Network(inputs.shape[1], seed=seed)), np.random.default_rng(seed)
    adam = Adam(model.network.weights, 0.01, 1e-4)
    strength = np.append(0, np.cumsum(np.maximum(inputs, 0).sum(axis=1)))
    rank = strength[first + size] - strength[first]
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    for _ in range(ROUNDS):
        order = np.lexsort((rank, text))
        top = order[np.append(text[order][1:] != text[order][:-1], True)]
        odds = share[text[top]] / share[text[top]].sum()         # both classes are drawn equally often
        for some in rng.choice(top, (STEPS, BATCH), p=odds):
            index, live = read(first[some], size[some])
            _, slopes = model.network.gradients(inputs[index.ravel()], np.arange(index.size).reshape(index.shape), live,
                                                toxic[text[some]].astype(np.float32), np.full(BATCH, 1 / BATCH, np.float32))
            adam.step(slopes)
        rank = window_logits(model.network, inputs, None, first, size)
    best = np.full(len(toxic), -np.inf)
    np.maximum.at(best, text, rank)
    said = np.isfinite(best)
    share = np.where(toxic, numbers[1] / toxic.sum(), numbers[0] / (~toxic).sum()) / sum(numbers.values())
    score = np.column_stack([np.where(said, best, 0), np.ones(len(toxic))])
    model.slope, model.offset = map(float, descend(score, toxic.astype(float), share * said, 1e-3, 2000))
    model.evidence = evidence(words, toxic, np.ones(len(toxic), bool))
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 per_class: int = SAMPLE_PER_CLASS, longest: int = LONGEST) -> ToxicityModel | None:
    """Fit on at most ``per_class`` texts labelled toxic and as many clean ones, of ``longest`` bytes at most.

    They are drawn by a hash of their id, held-out ids excluded.  Ids labelled both ways and null
    labels are left out.  Returns None where one of the two classes has no text with a letter.
    """
    known = (labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy(F.col("doc_id").alias("labelled"))
             .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other")).filter("toxic = other"))
    numbers = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    drawn = [known.filter(F.col("toxic") == c).orderBy(F.xxhash64("labelled"), "labelled").limit(per_class) for c in (0, 1)]
    sample = F.broadcast(drawn[0].union(drawn[1]).select("labelled", "toxic"))            # 2 * per_class ids
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).filter(
        F.octet_length("text") <= longest).join(sample, F.col("id") == F.col("labelled")).select("id", "toxic", "text")
    table = texts.toArrow().sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()
    if not table.num_rows:
        return None
    column, toxic = table["text"].chunk(0), table["toxic"].to_numpy() == 1
    spoken = np.diff(SpokenWords(column).edges) > 0
    if len(set(toxic[spoken])) < 2:
        return None
    return train(column.filter(pa.array(spoken)), toxic[spoken], numbers)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``score`` of every whole text, from 0 to 1: how likely it would be labelled toxic.

    Null texts, those without a letter and, without a model, all texts score 0; repeated rows
    are scored each; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            score = model.scores(batch["text"]) if model else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(score, pa.float64())], names=[id_column, "score"])

    return docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text")).mapInArrow(
        run, f"`{id_column}` long, score double")


def keep_civil_texts(docs: DataFrame, model: ToxicityModel | None, text_column: str = "text",
                     toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``docs`` that score below ``toxic_from``, all columns unchanged."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text_column):
            yield batch.filter(pa.array(model.civil(batch[text_column], toxic_from)))

    return docs.mapInArrow(run, docs.schema) if model else docs


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones outside the held-out quarter."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = score_toxicity(docs, fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                        F.when(F.col("score") >= TOXIC_FROM, 1).otherwise(0).alias("predicted"))

"""Language identification of whole texts, word by word, with spans of mixed languages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.llm.spans import WHITE, by_size, text_bytes
from msgledger.llm.words import LOWER, word_spans

SAMPLE_PER_LANGUAGE = 1500     # texts of each language the word model is fitted on, about
GRAM_BITS = 15                 # hashed byte trigrams: 32,768
SWITCH = 12.0                  # log-probability that a change of language has to gain
SCRIPT_SHARE = 0.01            # of a language's letters that a script must have to be one of its own
UNKNOWN = "und"
HELD_OUT = 2                   # remainder of ids that models are never fitted on

# First and last code point of the scripts told apart; letters elsewhere count as one more.
SCRIPTS = [("Latin", 0x41, 0x24F), ("Greek", 0x370, 0x3FF), ("Cyrillic", 0x400, 0x52F), ("Armenian", 0x530, 0x58F),
           ("Hebrew", 0x590, 0x5FF), ("Arabic", 0x600, 0x77F), ("Devanagari", 0x900, 0x97F), ("Bengali", 0x980, 0x9FF),
           ("Tamil", 0xB80, 0xBFF), ("Thai", 0xE00, 0xE7F), ("Georgian", 0x10A0, 0x10FF), ("Kana", 0x3040, 0x30FF),
           ("Han", 0x4E00, 0x9FFF), ("Hangul", 0xAC00, 0xD7A3)]


@lru_cache(maxsize=1)
def letter_scripts() -> np.ndarray:
    """Script number (from 1) of every letter, 0 for other characters."""
    table = np.zeros(0x110000, np.uint8)
    table[[c for c in range(0x110000) if chr(c).isalpha()]] = len(SCRIPTS) + 1
    for number, (_, first, last) in enumerate(SCRIPTS, 1):
        table[first:last + 1][table[first:last + 1] > 0] = number
    return table


class LetterRows:
    """Words of a batch of texts with their letters, scripts and hashed trigrams."""

    def __init__(self, column: pa.Array):
        data, self.offsets = text_bytes(column)
        self.data = data
        self.starts, self.ends = word_spans(data, self.offsets)
        self.edges = np.searchsorted(self.starts, self.offsets)
        script = letter_scripts()[:128][np.minimum(data, 127)] * (data < 128)
        wide = np.flatnonzero(data >= 0xC2)                  # first bytes of longer characters
        if len(wide):
            follow = [np.take(data, wide + i, mode="clip").astype(np.int64) & 63 for i in (1, 2, 3)]
            lead = data[wide].astype(np.int64)
            code = np.where(lead < 0xE0, (lead & 31) << 6 | follow[0],
                            np.where(lead < 0xF0, (lead & 15) << 12 | follow[0] << 6 | follow[1],
                                     (lead & 7) << 18 | follow[0] << 12 | follow[1] << 6 | follow[2]))
            script[wide] = letter_scripts()[np.minimum(code, 0x10FFFF)]
        self.letter_at = np.flatnonzero(script)
        self.letter_script = script[self.letter_at]
        first = np.searchsorted(self.letter_at, self.starts)
        self.letters = np.searchsorted(self.letter_at, self.ends) - first
        # A word goes by the script of its first letter.
        self.script = np.where(self.letters > 0, np.append(self.letter_script, 0)[np.minimum(first, len(self.letter_at))], 0)

    def grams(self) -> np.ndarray:
        """Bucket of the trigram around each byte; a word's neighbours count as spaces."""
        low = LOWER[self.data].astype(np.uint32)
        before, after = np.roll(low, 1), np.roll(low, -1)
        before[self.starts] = 32
        after[self.ends - 1] = 32
        return ((before << 16 | low << 8 | after) * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)


@dataclass
class LanguageModel:
    """Log-probabilities of trigrams by language, and the scripts each language is written in."""

    languages: list[str]
    grams: np.ndarray            # language x bucket
    allowed: np.ndarray          # script x language

    def word_scores(self, rows: LetterRows) -> np.ndarray:
        """Log-probability of each word by language; languages of other scripts are out of question."""
        grams, scores = rows.grams(), np.empty((len(rows.starts), len(self.languages)))
        for i, weights in enumerate(self.grams):
            total = np.append(0, np.cumsum(weights[grams], dtype=np.float64))
            scores[:, i] = total[rows.ends] - total[rows.starts]
        scores[rows.script == 0] = 0                          # numbers and signs say nothing
        scores[~self.allowed[rows.script]] -= 10 * SWITCH
        return scores

    def label(self, rows: LetterRows, scores: np.ndarray | None = None) -> np.ndarray:
        """The language number of each word on the best path through its text."""
        scores = self.word_scores(rows) if scores is None else scores
        texts = np.flatnonzero(np.diff(rows.edges))
        out = np.zeros(len(scores), np.int64)
        if not len(texts):
            return out
        first, size = rows.edges[texts], np.diff(rows.edges)[texts]
        main = np.add.reduceat(scores, first).argmax(axis=1)
        out[:] = np.repeat(main, size)
        # A path leaves the main language for k stretches at the price of k - 1 switches or more, and of one for k = 1.
        # So where no run of words gains over half a switch by another language, the main one holds throughout.
        gain = np.cumsum(scores - scores[np.arange(len(scores)), out][:, None], axis=0)
        gain = np.vstack([np.zeros(gain.shape[1]), gain])
        drop = np.repeat(np.arange(len(texts)), size)[:, None] * (2 * np.abs(gain).max() + 1)
        low = np.minimum.accumulate(gain[:-1] - drop, axis=0) + drop
        mixed = np.maximum.reduceat((gain[1:] - low).max(axis=1), first) > SWITCH / 2
        mixed = np.flatnonzero(mixed)
        if len(mixed):
            path(scores, first[mixed], size[mixed], out)
        return out


def path(scores: np.ndarray, first: np.ndarray, size: np.ndarray, out: np.ndarray) -> None:
    """Viterbi with one penalty for every switch, a word at a time over all given texts; fills ``out``."""
    order = np.argsort(-size, kind="stable")
    first, size = first[order], size[order]
    active = np.searchsorted(-size, -np.arange(size[0]))      # texts with more than t words
    best = scores[first].copy()
    came = np.empty(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for t in range(1, int(size[0])):
        n = active[t]
        top = best[:n].argmax(axis=1)
        switched = best[np.arange(n), top][:, None] - SWITCH
        stay = best[:n] >= switched
        came[first[:n] + t] = np.where(stay, own, top[:, None])
        best[:n] = np.where(stay, best[:n], switched) + scores[first[:n] + t]
    state = best.argmax(axis=1)
    for t in range(int(size[0]) - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        out[at] = state[:n]
        if t:
            state[:n] = came[at, state[:n]]


def held_out(column) -> object:
    """Whether a row belongs to the quarter of ids, by CRC-32 of their digits, kept for measuring."""
    return F.crc32(column.cast("string").cast("binary")) % 4 == HELD_OUT


def fit_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
                  most: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Count the trigrams of about ``most`` texts a language, held-out ids excluded.

    A language's texts take part where a hash of their id falls into the share that gives
    ``most`` of them, or all where it has fewer.  Returns None where no text has a language.
    """
    known = docs.filter(docs[lang_column].isNotNull() & docs[text_column].isNotNull() & ~held_out(docs[id_column])).select(
        docs[id_column].alias("id"), docs[lang_column].alias("lang"), docs[text_column].alias("text"))
    # One row per language, of which the model holds weights for each; so it may be sent to every task.
    sizes = F.broadcast(known.groupBy("lang").agg(F.count(F.lit(1)).alias("size")))
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    sample = known.join(sizes, "lang").filter(place * F.col("size") < 1_000_000 * most).select("id", "lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            rows = LetterRows(batch["text"])
            grams, names = rows.grams(), np.array(batch["lang"].to_pylist())
            inside = ~WHITE[rows.data]
            for lang in sorted(set(names)):
                own = np.repeat(names == lang, np.diff(rows.offsets))
                seen = np.bincount(grams[own & inside], minlength=1 << GRAM_BITS)
                scripts = np.bincount(rows.letter_script[own[rows.letter_at]], minlength=len(SCRIPTS) + 2)
                both = np.concatenate([seen, scripts])
                at = np.flatnonzero(both)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([str(lang)] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(both[at], pa.int64())],
                    names=["lang", "bucket", "n"])

    found = (sample.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket")
             .agg(F.sum("n").alias("n")).toPandas())
    if found.empty:
        return None
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), (1 << GRAM_BITS) + len(SCRIPTS) + 2))
    counts[np.searchsorted(languages, found["lang"]), found["bucket"]] = found["n"]
    grams, scripts = counts[:, :1 << GRAM_BITS] + 0.5, counts[:, 1 << GRAM_BITS:]
    allowed = (scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1) >= SCRIPT_SHARE).T
    allowed[~allowed.any(axis=1)] = True                      # a script that no language uses excludes none
    return LanguageModel(languages, np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32), allowed)


def main_language(model: LanguageModel | None, column: pa.Array) -> tuple[list[str], np.ndarray, LetterRows, np.ndarray]:
    """(main language, its share of the letters) of each text, with the words and their labels."""
    rows = LetterRows(column)
    n = len(column)
    if model is None:
        return [UNKNOWN] * n, np.zeros(n), rows, np.zeros(len(rows.starts), np.int64)
    label = model.label(rows)
    text = np.repeat(np.arange(n), np.diff(rows.edges))
    width = len(model.languages)
    letters = np.bincount(text * width + label, rows.letters, n * width).reshape(n, width)
    total, top = letters.sum(axis=1), letters.argmax(axis=1)
    names = [model.languages[i] if any_letter else UNKNOWN for i, any_letter in zip(top.tolist(), (total > 0).tolist())]
    return names, letters.max(axis=1) / np.maximum(total, 1), rows, label


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id",
                       text_column: str = "text", keep_spans: bool = False) -> DataFrame:
    """``lang_pred`` and ``score`` of every whole text, and with ``keep_spans`` its spans by language.

    ``score`` is the share of the letters that lie in spans of ``lang_pred``.  A span has
    ``start`` and ``end`` in UTF-8 bytes and runs over words of one language.  Texts that
    are null or have no letter get ``und`` and 0; repeated rows are labelled each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            names, share, rows, label = main_language(model, batch["text"])
            out = [batch["id"], pa.array(names, pa.string()), pa.array(share)]
            if keep_spans:
                out.append(pa.array(spans(model, rows, label), kind))
            yield pa.RecordBatch.from_arrays(out, names=[id_column, "lang_pred", "score", *(["spans"] if keep_spans else [])])

    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
    schema = f"`{id_column}` long, lang_pred string, score double"
    return docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text")).mapInArrow(
        run, schema + (", spans array<struct<start:int,end:int,lang:string>>" if keep_spans else ""))


def spans(model: LanguageModel | None, rows: LetterRows, label: np.ndarray) -> list[list[dict]]:
    """Runs of words with one label, by text."""
    out: list[list[dict]] = [[] for _ in range(len(rows.offsets) - 1)]
    if model is None or not len(label):
        return out
    text = np.repeat(np.arange(len(out)), np.diff(rows.edges))
    begins = np.flatnonzero(np.append(True, (label[1:] != label[:-1]) | (text[1:] != text[:-1])))
    for a, b in zip(begins.tolist(), np.append(begins[1:], len(label)).tolist()):
        zero = rows.offsets[text[a]]
        out[text[a]].append({"start": int(rows.starts[a] - zero), "end": int(rows.ends[b - 1] - zero),
                             "lang": model.languages[label[a]]})
    return out


def in_known_languages(model: LanguageModel, column: pa.Array) -> np.ndarray:
    """Whether each text has letters and reads more like its languages than like any trigrams, all equally likely."""
    rows = LetterRows(column)
    scores = model.word_scores(rows)
    own = scores[np.arange(len(scores)), model.label(rows, scores)]
    any_trigrams = (rows.ends - rows.starts) * (rows.script > 0) * -np.log(1 << GRAM_BITS)
    return np.diff(np.append(0, np.cumsum(own - any_trigrams))[rows.edges]) > 0


def keep_known_languages(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` in one or several of the learned languages, all columns unchanged.

    Texts that are null, have no letter or are in other languages go; without a model all stay.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text_column):
            yield batch.filter(pa.array(in_known_languages(model, batch[text_column])))

    return docs.mapInArrow(run, docs.schema) if model else docs


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from those outside the held-out quarter."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = identify_languages(docs, fit_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

"""Stretches of words that repeat with one period, found from equal minimizers at several scales.

A stretch of period p says the same p words at least three times in a row.  At the scale of
p, runs of about p words are hashed and every window keeps its smallest hash.  Windows one
period apart inside a stretch read alike, so they keep the same run of words, and no other
place between them can have it: two equal minima that follow each other at a distance of p
lead to every stretch.  From there it is extended word by word.  Periods of a few words are
too short for this and are found by comparing each word with the one p places on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgledger.llm.spans import by_size, distinct, span_keys, take_spans, text_array, text_bytes
from msgledger.llm.words import word_spans

LEAST_WORDS = 24           # words of a stretch, at least
LEAST_TIMES = 3            # periods in a stretch, at least
SCANNED = LEAST_WORDS // LEAST_TIMES       # periods up to here are found by direct comparison
RUN = "struct<start: long, length: long, period: long>"


def lag_stretches(words: np.ndarray, lag: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of the longest stretches of places whose word comes again ``lag`` places on."""
    same = np.zeros(max(len(words) - lag, 0) + 2, np.int8)
    same[1:-1] = words[lag:] == words[:len(words) - lag] if len(words) > lag else 0
    turns = np.flatnonzero(np.diff(same))
    return turns[::2], turns[1::2]


def window_minima(words: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, distance) of minimizers that come again next at a distance of ``least`` to ``most`` words.

    Runs of ``most`` words are hashed.  A stretch of three periods p has 2p - most + 1 or more
    places whose run and the one p places on lie inside it, which is what a window spans.
    """
    number = len(words) - most + 1
    if number < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.arange(number)
    runs = span_keys(words, first, first + most)
    low = np.uint64((1 << 32) - 1)
    best, span, window = (runs & ~low) | first.astype(np.uint64), 1, min(2 * least - most + 1, number)
    while span < window:
        step = min(span, window - span)
        best = np.minimum(best[:-step], best[step:])
        span += step
    place = np.flatnonzero(np.bincount((best & low).astype(np.int64), minlength=number))
    order = np.argsort(runs[place], kind="stable")
    place, key = place[order], runs[place[order]]
    distance = np.diff(place)
    use = (key[1:] == key[:-1]) & (distance >= least) & (distance <= most)
    return place[:-1][use], distance[use]


def extended(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` of places whose word comes again ``lag`` places on."""
    start, end = at, at
    step = 64
    while n := min(step, len(words) - lag - end):
        same = words[end:end + n] == words[end + lag:end + lag + n]
        if not same.all():
            end += int(same.argmin())
            break
        end, step = end + n, 2 * step
    step = 64
    while n := min(step, start):
        same = (words[start - n:start] == words[start - n + lag:start + lag])[::-1]
        if not same.all():
            start -= int(same.argmin())
            break
        start, step = start - n, 2 * step
    return start, end


def periodic_runs(words: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, length, smallest period) of every periodic stretch, by first word and period.

    ``words`` has a number for each word of several texts, ``edges`` each text's first word and
    the end.  Stretches have ``LEAST_WORDS`` words and ``LEAST_TIMES`` periods at least, lie in
    one text, and no word beside them keeps the period.
    """
    size = np.diff(edges)
    # One word that occurs nowhere else after each text keeps stretches apart.
    own = np.insert(words.astype(np.int64), edges[1:], -1 - np.arange(len(size)))
    found = []
    for lag in range(1, SCANNED + 1):
        starts, ends = lag_stretches(own, lag)
        long = ends - starts >= LEAST_WORDS - lag
        found.append(np.column_stack([starts[long], ends[long] + lag, np.full(long.sum(), lag)]))
    first = edges[:-1] + np.arange(len(size))                    # each text's place among ``own``
    least = SCANNED + 1
    while len(texts := np.flatnonzero(size >= LEAST_TIMES * least)):
        most = max(least, least * 3 // 2)
        part = take_spans(own, first[texts], size[texts] + 1)
        shift = np.append(0, np.cumsum(size[texts] + 1))
        place, lag = window_minima(part, least, most)
        order = np.lexsort((place, lag))
        done = (0, 0)
        rows = []
        for at, p in zip(place[order].tolist(), lag[order].tolist()):
            if p == done[0] and at < done[1]:
                continue                                         # inside the stretch found last
            start, end = extended(part, at, p)
            done = (p, end)
            if end - start + p >= LEAST_TIMES * p:
                rows.append((start, end + p, p))
        if rows:
            rows = np.array(rows)
            text = np.searchsorted(shift, rows[:, 0], "right") - 1
            rows[:, :2] += (first[texts[text]] - shift[text])[:, None]
            found.append(rows)
        least = most + 1
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = np.append(False, (runs[1:, :2] == runs[:-1, :2]).all(axis=1))[:len(runs)]
    runs = runs[~again]                                          # a multiple of the smallest period
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(first, runs[:, 0], "right") - 1
    return runs[:, 0] - text, runs[:, 1] - runs[:, 0], runs[:, 2]


def collapse_periodic(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every text's ``runs`` of words that repeat with one period, and the text ``collapsed`` to their first period.

    Words are what stands between ASCII white space, numbered from 0.  A run has its first word
    (``start``), its ``length`` in words and its smallest ``period``; it is as long as the period
    holds, 24 words and three periods at least.  ``collapsed`` joins the words by one space,
    without those that lie in a run after its first period.  A null text has no words; repeated
    rows are treated each; other columns are ignored.  A text is searched whole, in about
    50 times its size of memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            data, offsets = text_bytes(batch["text"])
            starts, ends = word_spans(data, offsets)
            edges = np.searchsorted(starts, offsets)
            word, _ = distinct(span_keys(data, starts, ends))
            first, length, period = periodic_runs(word, edges)
            change = (np.bincount(first + period, minlength=len(word) + 1)
                      - np.bincount(first + length, minlength=len(word) + 1))
            kept = np.flatnonzero(np.cumsum(change)[:len(word)] == 0)
            # Each kept word with the byte after it, which becomes the space; a text's last one is cut off.
            flat = take_spans(np.append(data, np.uint8(32)), starts[kept], (ends - starts)[kept] + 1)
            stops = np.append(0, np.cumsum((ends - starts)[kept] + 1))
            flat[stops[1:] - 1] = 32
            cut = stops[np.searchsorted(kept, edges)]
            texts = text_array(flat, cut[:-1], np.maximum(np.diff(cut) - 1, 0))
            text = np.searchsorted(edges, first, "right") - 1
            runs = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(text, np.arange(len(edges))), pa.int32()),
                pa.StructArray.from_arrays([pa.array(first - edges[text]), pa.array(length), pa.array(period)],
                                           names=["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([batch["id"], runs, texts.cast(pa.string())],
                                             names=[id_column, "runs", "collapsed"])

    return docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text")).mapInArrow(
        run, f"`{id_column}` long, runs array<{RUN}>, collapsed string")


def strongest(runs: Column) -> Column:
    """The run that holds its period most often; of equal ones the first.  Null where there is none."""
    return F.aggregate(runs, F.lit(None).cast(RUN), lambda best, run: F.when(
        best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best))


def periodic_documents(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its strongest one, and digests of all runs and of the collapsed text."""
    found = collapse_periodic(docs).withColumn("best", strongest(F.col("runs")))
    line = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(line, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))

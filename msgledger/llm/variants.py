"""Spelling variants: frequent words one letter apart, found by Gram matrices of letter counts.

Words are kept in blocks of one length and one number of letters from each of three groups.
One edit changes these numbers by one at most, so only neighbouring blocks are compared.  The
product of two blocks' letter counts gives all squared distances at once: a changed letter
moves two counts, a letter more or less one.  Pairs that far apart are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgledger.llm.spans import by_size, distinct, marked_spans, span_keys, text_array, text_bytes
from msgledger.llm.words import LOWER
from msgledger.operators.skew import join_per_key
from msgledger.session import checkpointed

LEAST_LETTERS = 6          # of a word that takes part
LEAST_COUNT = 5            # occurrences of a word that takes part
TIMES = 5                  # a word's form occurs at least so many times as often
BLOCK_LETTERS = 1 << 14    # letters of a block of words, about
GROUPS = 3                 # groups of letters that blocks tell apart
STRIP = 256                # words of one block whose distances are held at a time

LETTER = np.zeros(256, bool)               # ASCII letters and the first byte of U+00C0 to U+00FF
LETTER[[*range(65, 91), *range(97, 123), 0xC3]] = True

# Steps from a block to the neighbours it is compared with: letters more or less of each group.
# Of two blocks of one length only one goes to the other; longer words are reached from shorter ones.
ONE_MORE = [(1, 0, 0), (0, 1, 0), (0, 0, 1)]
OTHER_LETTER = [(0, 0, 0), (1, -1, 0), (1, 0, -1), (0, 1, -1)]


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of ASCII letters and of U+00C0 to U+00FF."""
    inside = LETTER[data]
    inside[1:] |= data[:-1] == 0xC3
    return marked_spans(inside, offsets)


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                text_column: str = "text") -> DataFrame:
    """(word, n) of the runs of letters in all texts, lower-cased in A-Z."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            data, offsets = text_bytes(batch["text"])
            data = LOWER[data]
            starts, ends = letter_runs(data, offsets)
            wide = np.append(0, np.cumsum(data == 0xC3))
            long = ends - starts - (wide[ends] - wide[starts]) >= least_letters
            starts, ends = starts[long], ends[long]
            code, first = distinct(span_keys(data, starts, ends))
            words = text_array(data, starts[first], (ends - starts)[first]).cast(pa.string())
            yield pa.RecordBatch.from_arrays([words, pa.array(np.bincount(code, minlength=len(first)))], names=["word", "n"])

    found = docs.select(docs[text_column].alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def with_groups(words: DataFrame) -> DataFrame:
    """The words with their number of letters from each group (``a``, ``b``, ``c``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = np.frombuffer("".join(texts := batch["word"].to_pylist()).encode("utf-32-le"), "<u4")
            ends = np.cumsum([0, *map(len, texts)])
            held = [pa.array(np.diff(np.append(0, np.cumsum(code % GROUPS == g))[ends]).astype(np.int32)) for g in range(GROUPS)]
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], *held], names=["word", "n", "a", "b", "c"])

    return words.mapInArrow(run, "word string, n long, a int, b int, c int")


def one_edit_apart(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether each word of ``x`` becomes that of ``y``, as long or one letter longer, by one edit."""
    n = x.shape[1]
    if n == y.shape[1]:
        return (x != y).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(x == y[:, :n], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((x == y[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= n


def near_pairs(x: np.ndarray, y: np.ndarray, same_block: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words of two blocks that are one edit apart; each pair of one block once."""
    used, code = np.unique(np.concatenate([x.ravel(), y.ravel()]), return_inverse=True)

    def counts(code: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        row = np.repeat(np.arange(shape[0]), shape[1])
        return np.bincount(row * len(used) + code, minlength=shape[0] * len(used)).reshape(shape[0], -1).astype(np.float32)

    one, two = counts(code[:x.size], x.shape), counts(code[x.size:], y.shape)
    # |a - b|^2 = |a|^2 + |b|^2 - 2ab, as one product.
    left = np.column_stack([-2 * one, (one * one).sum(axis=1), np.ones(len(one), np.float32)])
    right = np.column_stack([two, np.ones(len(two), np.float32), (two * two).sum(axis=1)]).T.copy()
    wanted = 2 if x.shape[1] == y.shape[1] else 1
    found = [np.zeros((2, 0), np.int64)]
    for at in range(0, len(x), STRIP):
        i, j = np.divmod(np.flatnonzero(left[at:at + STRIP] @ right == wanted), len(y))
        i += at
        if same_block:
            i, j = i[i < j], j[i < j]
        use = one_edit_apart(x[i], y[j])
        found.append(np.stack([i[use], j[use]]))
    return tuple(np.concatenate(found, axis=1))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, n): every word beside each word one edit from it, with the latter's count."""
    signature = ["a", "b", "c"]
    grouped = checkpointed(with_groups(words))
    size = F.sum(F.col("a") + F.col("b") + F.col("c"))
    # One row for each block: its letters' groups and its number among those with the same ones.
    tiles = checkpointed(grouped.groupBy(*signature).agg(
        F.ceil(size / BLOCK_LETTERS).cast("int").alias("tiles"), F.count("*").alias("words")))
    numbers = lambda: F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    steps = F.array(*(F.struct(*(F.lit(s).alias(k) for s, k in zip(step, signature))) for step in ONE_MORE + OTHER_LETTER))
    one = tiles.select(*signature, numbers().alias("tile")).withColumn("step", F.explode(steps))
    two = tiles.select(*(F.col(k).alias(f"{k}2") for k in signature), numbers().alias("tile2"))
    pairs = checkpointed(one.join(two, [F.col(k) + F.col("step")[k] == F.col(f"{k}2") for k in signature]).filter(
        "a != a2 or b != b2 or c != c2 or tile <= tile2").drop("step").withColumn("pair", F.monotonically_increasing_id()))
    kind = F.struct(*signature).alias("kind")
    dealt = join_per_key(grouped.select(kind, "word", "n"), tiles.select(kind, "tiles", "words"), "kind", "words")
    blocks = checkpointed(dealt.groupBy("kind", F.pmod(F.xxhash64("word"), "tiles").cast("int").alias("tile")).agg(
        F.sort_array(F.collect_list(F.struct("word", "n"))).alias("held")).select("kind.*", "tile", "held"))   # BLOCK_LETTERS bounds it
    sides = blocks.join(pairs.select("pair", *signature, "tile"), [*signature, "tile"]).select(
        "pair", F.lit(0).alias("side"), "held").unionByName(
        blocks.join(pairs.select("pair", *(F.col(f"{k}2").alias(k) for k in [*signature, "tile"])), [*signature, "tile"]).select(
            "pair", F.lit(1).alias("side"), "held"))

    def compare(table: pa.Table) -> pa.Table:
        if table.num_rows < 2:                                   # no word fell into the other block
            return pa.table([[], [], []], schema=pa.schema([("word", pa.string()), ("near", pa.string()), ("n", pa.int64())]))
        table = table.combine_chunks().sort_by("side")
        (x, nx), (y, ny) = ((held.field("word").to_pylist(), held.field("n").to_numpy())
                            for held in (table["held"].chunk(0)[i].values for i in (0, 1)))
        i, j = near_pairs(letters(x), letters(y), x[0] == y[0])
        x, y = np.array(x, object), np.array(y, object)
        return pa.table([pa.array(np.concatenate([x[i], y[j]]), pa.string()), pa.array(np.concatenate([y[j], x[i]]), pa.string()),
                         pa.array(np.concatenate([ny[j], nx[i]]), pa.int64())], names=["word", "near", "n"])

    return sides.groupBy("pair").applyInArrow(compare, "word string, near string, n long")


def group_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """Each word's ``form``, ``root``, ``n``, ``n_near`` and ``form_n``, for distinct words with their count ``n``.

    Near words differ by one inserted, deleted or replaced letter.  A word's form is its near
    word of largest count (of equals the first in code-point order), where that is ``times`` its
    own count or more; its root is the last form reached from it, or the word itself.
    """
    words = checkpointed(words)
    best = F.min(F.struct((-F.col("n")).alias("less"), F.col("near"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.less") >= times * F.col("n")
    rows = checkpointed(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")))
    # Every pass doubles the forms stepped over; counts grow with each form, so the paths end.
    roots = rows.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = checkpointed(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of 6 letters or more that the documents use 5 times or more."""
    return group_variants(count_words(docs))

"""Removal of passages that an earlier document already has, by merging sorted suffixes.

Every text's suffixes are sampled where equal passages are sampled alike (``anchors``).
Documents are grouped into runs of bounded size.  A run first exchanges short hashes of
its suffixes to learn which may occur elsewhere; only those are sorted, front-coded and
exchanged.  Each merging task combines the sorted runs with a loser tree that keeps the
common prefixes it has seen, and tells the runs which passages have an earlier owner.

Suffixes that begin like many others, as a common line's do, are not gathered in one task:
there each run sends a short key and its smallest document for every window around them,
and the windows are spread over all tasks.
"""

from __future__ import annotations

import hashlib
import math
import pickle
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.llm.anchors import GRAM, sampled_suffixes
from msgledger.llm.spans import distinct, span_keys, text_bytes
from msgledger.session import checkpointed

PASSAGE = 50                   # bytes from which a repeated passage is removed
RUN_BYTES = 4 << 20            # text of a run; larger runs exchange fewer, longer messages
COMMON = 255                   # suffixes that begin alike, from which their windows are exchanged one by one
COPIES_SHARE = 16              # copies that fill this fraction of a run are handled before the runs
ROW_BYTES = 100                # what a row takes besides its text


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that agree in their first ``known`` bytes."""
    n = min(len(a), len(b))
    rest = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (rest.bit_length() + 7) // 8


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of (prefix shared with the run's last string, string, ...) into one such run.

    A tree node remembers how far its loser agrees with the last string put out.  Of two
    strings the one that agrees further comes first without a look at either; only equally
    far ones are compared, from there on.
    """
    size = 1 << max(0, (len(runs) - 1).bit_length())
    runs = [*runs, *(iter(()) for _ in range(size - len(runs)))]
    head: list[tuple | None] = [next(run, None) for run in runs]
    agree = [0 if h else -1 for h in head]                # -1: the run is used up and always loses
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        if agree[a] != agree[b]:
            return (a, b) if agree[a] > agree[b] else (b, a)
        if agree[a] < 0:
            return a, b
        x, y = head[a][1], head[b][1]
        same = common_prefix(x, y, agree[a])
        first, second = (b, a) if y[same:same + 1] < x[same:same + 1] else (a, b)
        agree[second] = same
        return first, second

    won = [0] * size + list(range(size))                  # the tree's leaves are the runs
    for node in range(size - 1, 0, -1):
        won[node], losers[node] = play(won[2 * node], won[2 * node + 1])
    top = won[1]
    while agree[top] >= 0:
        yield (agree[top], *head[top][1:])
        head[top] = next(runs[top], None)
        agree[top] = head[top][0] if head[top] else -1
        node = (top + size) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2


class Run:
    """The different texts of one run, by document id, with their sampled suffixes."""

    def __init__(self, ids: np.ndarray, column: pa.Array, window: int):
        data, offsets = text_bytes(column)
        keys = span_keys(data, offsets[:-1], offsets[1:])
        order = np.lexsort((ids, keys))
        same = np.append(False, (keys[order][1:] == keys[order][:-1]))
        first_of = np.empty(len(ids), np.int64)           # the text's row with the smallest id
        first_of[order] = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))] if len(order) else order
        self.copy = ids > ids[first_of]
        self.ids, self.data, self.offsets, self.window = ids, data, offsets, window
        place, hashes = sampled_suffixes(data, offsets, window)
        row = np.searchsorted(offsets, place, "right") - 1
        use = ~self.copy[row]
        self.place, self.hashes, self.row = place[use], hashes[use], row[use]
        self.reach = window - GRAM                        # bytes before a suffix that a window may begin at
        self.start = np.maximum(offsets[self.row], self.place - self.reach)
        self.end = np.minimum(offsets[self.row + 1], self.place + window)

    def contexts(self, use: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(key of each chosen suffix's surroundings, code, first suffix of each code by document id)."""
        where = np.flatnonzero(use)
        keys = span_keys(self.data, self.start[where], self.end[where])
        keys ^= (self.place[where] - self.start[where]).astype(np.uint64)
        order = np.argsort(self.ids[self.row[where]], kind="stable")
        code, first = distinct(keys[order])
        back = np.empty(len(order), np.int64)
        back[order] = code
        return keys, back, where[order[first]]

    def offsets_of_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """(fewest, most) bytes before each suffix that a window around it may begin at; none where fewest is more."""
        return np.maximum(0, self.window - (self.end - self.place)), np.minimum(self.reach, self.place - self.start)

    def tasks(self, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """(merging task, 39 further hash bits) of every suffix."""
        low = self.hashes & np.uint64((1 << 24) - 1)
        mixed = (low | (self.hashes >> np.uint64(40) << np.uint64(24))) % np.uint64(parts)
        return mixed.astype(np.int64), self.hashes >> np.uint64(25)


def _packed(values: np.ndarray) -> bytes:
    """Six bytes of each number."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _unpacked(raw: bytes) -> np.ndarray:
    out = np.zeros((len(raw) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(raw, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def hash_messages(run: Run, parts: int) -> list[tuple[int, bytes]]:
    """For each merging task the run's different suffix hashes, with their number up to COMMON and a mark where
    two of its documents share one."""
    part, bits = run.tasks(parts)
    order = np.lexsort((run.row, bits, part))
    part, bits, row = part[order], bits[order], run.row[order]
    edges = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (bits[1:] != bits[:-1]))[:len(part)])
    last = np.append(edges[1:], len(part))[:len(edges)] - 1
    number = np.minimum(last - edges + 1, COMMON).astype(np.uint64)
    marked = bits[edges] << np.uint64(9) | number << np.uint64(1) | (row[edges] != row[last]).astype(np.uint64)
    cut = np.flatnonzero(np.append(True, np.diff(part[edges]) != 0)[:len(edges)]).tolist()
    return [(int(part[edges[a]]), _packed(marked[a:b])) for a, b in zip(cut, [*cut[1:], len(edges)])]


def repeated_hashes(messages: list[bytes]) -> list[bytes]:
    """Of each run's hashes those that two documents have, in one run or in several, marked where they are common."""
    marked = [_unpacked(m) for m in messages]
    bits = np.concatenate(marked)
    code, _ = distinct(bits >> np.uint64(9))
    often = np.bincount(code, 1 + (bits & np.uint64(1)).astype(np.int64)) > 1
    common = np.bincount(code, (bits >> np.uint64(1) & np.uint64(255)).astype(np.int64)) >= COMMON
    told = bits >> np.uint64(9) << np.uint64(1) | common[code].astype(np.uint64)
    found, at = often[code], np.cumsum([0, *map(len, marked)])
    return [_packed(told[a:b][found[a:b]]) for a, b in zip(at, at[1:])]


def told_suffixes(run: Run, repeated: dict[int, bytes], parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the run's suffixes are repeated but not common, and which are common."""
    part, bits = run.tasks(parts)
    told = np.concatenate([_unpacked(raw) | np.uint64(p) << np.uint64(40) for p, raw in repeated.items()]
                          or [np.zeros(0, np.uint64)])
    own = bits << np.uint64(1) | part.astype(np.uint64) << np.uint64(40)
    return np.isin(own, told), np.isin(own | np.uint64(1), told)


WINDOW = np.dtype([("key", "<u8"), ("doc", "<i8")])


def window_messages(run: Run, common: np.ndarray, parts: int) -> dict[int, bytes]:
    """For each merging task the windows around the run's common suffixes, each once with its smallest document.

    The lowest bit of a window's key tells whether several documents of the run have it.
    """
    if not common.any():
        return {}
    place = run.place[common]
    near, far = (x[common] for x in run.offsets_of_windows())
    some = near <= far
    n = len(run.data) + 1
    change = (np.bincount((place - far)[some], minlength=n) - np.bincount((place - near)[some] + 1, minlength=n))
    starts = np.flatnonzero(np.cumsum(change) > 0)
    keys = span_keys(run.data, starts, starts + run.window) | np.uint64(1)
    docs = run.ids[np.searchsorted(run.offsets, starts, "right") - 1]
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    edges = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    last = np.append(edges[1:], len(keys))[:len(edges)] - 1
    out = np.empty(len(edges), WINDOW)
    out["key"] = keys[edges] ^ (docs[edges] == docs[last]).astype(np.uint64)
    out["doc"] = docs[edges]
    part = (keys[edges] >> np.uint64(20)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    task, first = np.unique(part[order], return_index=True)
    return dict(zip(task.tolist(), (x.tobytes() for x in np.split(out[order], first[1:]))))


def window_owners(messages: list[bytes]) -> list[bytes]:
    """Of each run's windows those that an earlier document has, here or in the run, with the smallest one."""
    sent = [np.frombuffer(m, WINDOW) for m in messages]
    held = np.concatenate(sent or [np.zeros(0, WINDOW)])
    code, first = distinct(held["key"] | np.uint64(1))
    least = held["doc"][first]
    np.minimum.at(least, code, held["doc"])
    found = (least[code] < held["doc"]) | (held["key"] & np.uint64(1)).astype(bool)
    told = np.empty(len(held), WINDOW)
    told["key"], told["doc"] = held["key"] | np.uint64(1), least[code]
    at = np.cumsum([0, *map(len, sent)])
    return [told[a:b][found[a:b]].tobytes() for a, b in zip(at, at[1:])]


def owned_windows(run: Run, told: np.ndarray) -> np.ndarray:
    """Starts of the run's windows that are among ``told`` and have an earlier owner there."""
    told = told[np.argsort(told["key"], kind="stable")]
    likely = np.zeros(1 << 20, bool)                      # by the first bits of a key; most windows end here
    likely[told["key"] >> np.uint64(44)] = True
    found = [np.zeros(0, np.int64)]
    for at in range(0, len(run.data) - run.window + 1 if len(told) else 0, 1 << 18):
        part = run.data[at:at + (1 << 18) + run.window - 1]
        starts = np.arange(len(part) - run.window + 1)
        keys = span_keys(part, starts, starts + run.window) | np.uint64(1)
        starts = starts[likely[keys >> np.uint64(44)]]
        where = np.minimum(np.searchsorted(told["key"], keys[starts]), len(told) - 1)
        row = np.searchsorted(run.offsets, starts + at, "right") - 1
        found.append((starts + at)[(told["key"][where] == keys[starts]) & (run.ids[row] > told["doc"][where])
                                   & (starts + at + run.window <= run.offsets[row + 1])])
    return np.concatenate(found)


def suffix_messages(run: Run, shared: np.ndarray, parts: int) -> dict[int, bytes]:
    """For each merging task the run's ``shared`` suffixes, one for each different surrounding, front-coded in order."""
    part, _ = run.tasks(parts)
    keys, _, chosen = run.contexts(shared)
    raw = run.data.tobytes()
    context = np.zeros(len(run.place), np.uint64)
    context[np.flatnonzero(shared)] = keys
    by_task = defaultdict(list)
    for task, key, doc, start, place, end in zip(*(x[chosen].tolist() for x in (
            part, context, run.ids[run.row], run.start, run.place, run.end))):
        by_task[task].append((raw[place:end], raw[start:place], doc, key))
    out = {}
    for task, entries in by_task.items():
        entries.sort()
        before, prefix = b"", bytearray()
        for entry in entries:
            prefix.append(common_prefix(before, entry[0], 0))
            before = entry[0]
        right, left, docs, own = zip(*entries)
        out[task] = pickle.dumps((
            bytes(prefix), bytes(map(len, right)), b"".join(s[p:] for s, p in zip(right, prefix)),
            bytes(map(len, left)), b"".join(left), np.array(docs).tobytes(), np.array(own, np.uint64).tobytes()), 5)
    return out


def decoded(message: bytes, run: int) -> Iterator[tuple]:
    """(shared prefix, suffix, bytes before it, document, key, run) of a front-coded message."""
    prefix, sizes, rest, left_sizes, left, docs, keys = pickle.loads(message)
    before, at, left_at = b"", 0, 0
    for same, size, n, doc, key in zip(prefix, sizes, left_sizes, np.frombuffer(docs, np.int64).tolist(),
                                       np.frombuffer(keys, np.uint64).tolist()):
        before = before[:same] + rest[at:at + size - same]
        at += size - same
        yield same, before, left[left_at:left_at + n], doc, key, run
        left_at += n


def owners(messages: list[tuple[int, bytes]], window: int) -> dict[int, list[tuple[int, int, int, int]]]:
    """By run, (key, first, last, owner): windows that begin ``first`` to ``last`` bytes before a suffix and
    also occur in the earlier document ``owner``."""
    found: dict[int, list] = defaultdict(list)
    group: list[tuple] = []
    for entry in merge_runs([decoded(raw, run) for run, raw in messages]):
        if entry[0] < GRAM and group:
            _settle(group, window, found)
            group = []
        group.append(entry)
    if group:
        _settle(group, window, found)
    return found


def _settle(group: list[tuple], window: int, found: dict[int, list]) -> None:
    """Find the smallest document for every window around suffixes that begin alike."""
    if len(group) == 1:
        return
    first: dict[tuple[bytes, bytes], int] = {}
    for _, right, left, doc, _, _ in group:
        first[right, left] = min(doc, first.get((right, left), doc))
    owned: dict[tuple[bytes, bytes], list] = {}
    if len(first) == 1:
        (right, left), doc = next(iter(first.items()))
        owned[right, left] = [(max(0, window - len(right)), min(window - GRAM, len(left)), doc)]
    else:
        least: dict[tuple[int, bytes], int] = {}
        windows = {c: [(a, c[1][len(c[1]) - a:] + c[0][:window - a])
                       for a in range(max(0, window - len(c[0])), min(window - GRAM, len(c[1])) + 1)] for c in first}
        for context, doc in first.items():
            for w in windows[context]:
                if least.get(w, doc) >= doc:
                    least[w] = doc
        for context, own in windows.items():
            spans: list[tuple[int, int, int]] = []
            for w in own:
                if spans and spans[-1][2] == least[w]:
                    spans[-1] = (spans[-1][0], w[0], least[w])
                else:
                    spans.append((w[0], w[0], least[w]))
            owned[context] = spans
    for _, right, left, doc, key, run in group:
        found[run] += [(key, a, b, owner) for a, b, owner in owned[right, left] if owner < doc and a <= b]


def cut_run(run: Run, answers: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Whether each byte of the run's texts lies in a passage that an earlier document has.

    ``answers`` has (key, first, last, owner) of windows owned outside the run's own first
    document of each surrounding, ``windows`` (key, owner) of those around common suffixes.
    """
    keys, code, first = run.contexts(np.ones(len(run.place), bool))
    doc, place = run.ids[run.row], run.place
    near, far = run.offsets_of_windows()
    later = doc > doc[first[code]] if len(code) else np.zeros(0, bool)
    single = owned_windows(run, windows)
    starts = [single, (place - far)[later & (near <= far)]]
    ends = [single + run.window, (place - near + run.window)[later & (near <= far)]]
    if len(answers):
        order = np.argsort(keys, kind="stable")
        held = keys[order]
        key = answers["key"]
        a, b = np.searchsorted(held, key), np.searchsorted(held, key, "right")
        which = np.repeat(np.arange(len(key)), b - a)
        at = order[np.arange(len(which)) + np.repeat(a - (np.cumsum(b - a) - (b - a)), b - a)]
        use = doc[at] > answers["owner"][which]
        at, which = at[use], which[use]
        starts.append(place[at] - answers["last"][which])
        ends.append(place[at] - answers["first"][which] + run.window)
    n = len(run.data)
    change = np.bincount(np.concatenate(starts), minlength=n + 1) - np.bincount(np.concatenate(ends), minlength=n + 1)
    removed = np.cumsum(change)[:n] > 0
    whole = np.repeat(run.copy & (np.diff(run.offsets) >= run.window), np.diff(run.offsets))
    return removed | whole


ANSWER = np.dtype([("key", "<u8"), ("first", "u1"), ("last", "u1"), ("owner", "<i8")])


def copies_apart(keyed: DataFrame, run_bytes: int) -> tuple[DataFrame, DataFrame, int]:
    """(rows for the runs, copies of an earlier row, bytes of the former) of rows with ``id``, ``text`` and ``digest``.

    All copies of a text would meet in one run.  Where they fill a noticeable part of it, only
    the rows with the text's smallest id stay; smaller groups of copies are left to the runs.
    """
    texts = checkpointed(keyed.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min("id").alias("first"), F.max(F.octet_length("text") + ROW_BYTES).alias("bytes")))
    filled = F.col("copies") * F.col("bytes")
    many = (F.col("copies") > 1) & (filled * COPIES_SHARE >= run_bytes)
    size = texts.agg(F.sum(F.when(many, F.col("bytes")).otherwise(filled))).first()[0]
    # At most COPIES_SHARE texts for every run_bytes of the corpus, so they may go to every task.
    split = keyed.join(F.broadcast(texts.filter(many).select("digest", "first")), "digest", "left")
    return split.filter("first is null or id <= first").drop("first"), split.filter("id > first"), size or 0


def remove_repeats(docs: DataFrame, window: int = PASSAGE, run_bytes: int = RUN_BYTES, id_column: str = "doc_id",
                   text_column: str = "text", keep_rows: bool = False) -> DataFrame:
    """Remove every byte covered by ``window`` bytes that also start in a document with a smaller id.

    Matches are judged on the texts as given, overlaps count, and none reaches over a
    text's end.  Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept_sha256`` of the remaining bytes; with ``keep_rows`` the rows of
    ``docs`` with the shortened text instead, where characters cut in half are dropped
    too.  A null text is empty; rows that share an id do not remove one another's bytes.
    Rows without an id keep their whole text and remove nothing elsewhere.
    """
    if not GRAM < window < 256:
        raise ValueError(f"passages have {GRAM + 1} to 255 bytes")
    unknown, docs = docs.filter(docs[id_column].isNull()), docs.filter(docs[id_column].isNotNull())
    others = [c for c in docs.columns if c not in (id_column, text_column)] if keep_rows else []
    text = F.coalesce(docs[text_column], F.lit(""))
    keyed = docs.select(docs[id_column].cast("long").alias("id"), text.alias("text"), F.sha2(text, 256).alias("digest"),
                        *([F.struct(*(docs[c] for c in others)).alias("others")] if others else []))
    rest, copies, size = copies_apart(keyed, run_bytes)
    runs = max(1, math.ceil(size / run_bytes))
    parts = max(1, runs // 2)
    dealt = rest.withColumn("run", F.pmod(F.xxhash64("digest"), F.lit(runs))).drop("digest").repartition("run")
    grouped = dealt.groupBy("run")

    def load(table: pa.Table) -> Run:
        table = table.combine_chunks()
        return Run(table["id"].to_numpy(), pa.concat_arrays(table["text"].chunks) if table.num_rows else
                   pa.array([], pa.string()), window)

    def rows_of(run: int, messages: list[tuple[int, bytes]], windows: dict[int, bytes] | None = None) -> pa.Table:
        part, raw = zip(*messages) if messages else ((), ())
        rows = {"part": pa.array(part, pa.int64()), "run": pa.array([run] * len(part), pa.int64()),
                "message": pa.array(raw, pa.binary())}
        return pa.table(rows if windows is None else rows | {"windows": pa.array(map(windows.get, part), pa.binary())})

    def send_hashes(key: tuple, table: pa.Table) -> pa.Table:
        return rows_of(key[0].as_py(), hash_messages(load(table), parts))

    def compare_hashes(key: tuple, table: pa.Table) -> pa.Table:
        found = repeated_hashes(table["message"].to_pylist())
        return pa.table([table["part"], table["run"], pa.array(found, pa.binary())], names=["part", "run", "message"])

    def send_suffixes(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        if not table.num_rows:
            return rows_of(0, [], {})
        run = load(table)
        shared, common = told_suffixes(run, dict(zip(told["part"].to_pylist(), told["message"].to_pylist())), parts)
        whole, single = suffix_messages(run, shared, parts), window_messages(run, common, parts)
        return rows_of(key[0].as_py(), [(p, whole.get(p)) for p in whole.keys() | single.keys()], single)

    def merge_suffixes(key: tuple, table: pa.Table) -> pa.Table:
        runs = table["run"].to_pylist()
        found = owners([(r, m) for r, m in zip(runs, table["message"].to_pylist()) if m], window)
        single = window_owners([m or b"" for m in table["windows"].to_pylist()])
        return pa.table([table["run"], pa.array([np.array(found.get(r, []), ANSWER).tobytes() for r in runs], pa.binary()),
                         pa.array(single, pa.binary())], names=["run", "answers", "windows"])

    def cut(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        run = load(table)
        answers = np.frombuffer(b"".join(told["answers"].to_pylist()), ANSWER)
        windows = np.frombuffer(b"".join(told["windows"].to_pylist()), WINDOW)
        return result(table, run, cut_run(run, answers, windows))

    def result(table: pa.Table, run: Run, removed: np.ndarray) -> pa.Table:
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        inner = run.offsets[:-1][run.offsets[:-1] < len(removed)]
        begins[inner] = removed[inner]
        count = lambda flags: np.diff(np.append(0, np.cumsum(flags))[run.offsets])
        kept, left = run.data[~removed].tobytes(), np.append(0, np.cumsum(~removed))[run.offsets].tolist()
        texts = [kept[a:b] for a, b in zip(left, left[1:])]
        if keep_rows:
            return pa.table([table["id"], pa.array([t.decode("utf-8", "ignore") for t in texts], pa.string()),
                             *([table["others"]] if others else [])], names=["id", "text", *(["others"] if others else [])])
        return pa.table([table["id"], pa.array(np.diff(run.offsets)), pa.array(count(removed)), pa.array(count(begins)),
                         pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())], names=columns)

    message = "part long, run long, message binary"
    columns = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    # All steps read the same exchange of texts.
    repeated = grouped.applyInArrow(send_hashes, message).groupBy("part").applyInArrow(compare_hashes, message)
    suffixes = grouped.cogroup(repeated.groupBy("run")).applyInArrow(send_suffixes, f"{message}, windows binary")
    answers = suffixes.groupBy("part").applyInArrow(merge_suffixes, "run long, answers binary, windows binary")
    if keep_rows:
        kind = docs.select(*others).schema if others else None
        schema = dealt.select("id", "text", *(["others"] if others else [])).schema
        done = grouped.cogroup(answers.groupBy("run")).applyInArrow(cut, schema).unionByName(copies.select(
            "id", F.when(F.octet_length("text") < window, F.col("text")).otherwise("").alias("text"),
            *(["others"] if others else [])))
        picked = {id_column: F.col("id").cast(docs.schema[id_column].dataType), text_column: F.col("text"),
                  **{f.name: F.col("others")[f.name] for f in (kind or [])}}
        return done.select(*(picked[c].alias(c) for c in docs.columns)).unionByName(
            unknown.withColumn(text_column, F.coalesce(text_column, F.lit(""))))
    size = F.octet_length("text").cast("long")
    gone = F.when(size < window, F.lit(0)).otherwise(size)
    done = grouped.cogroup(answers.groupBy("run")).applyInArrow(
        cut, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string").unionByName(copies.select(
            "id", size.alias("n_bytes"), gone.cast("long").alias("n_removed"), F.when(gone > 0, 1).otherwise(0).cast("long").alias("n_spans"),
            F.sha2(F.when(gone > 0, "").otherwise(F.col("text")), 256).alias("kept_sha256")))
    text = F.coalesce(unknown[text_column], F.lit(""))
    return done.unionByName(unknown.select(
        F.lit(None).cast("long").alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
        F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
        F.sha2(text, 256).alias("kept_sha256"))).withColumnRenamed("id", id_column)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of 50 bytes that an earlier one has are removed."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))

"""Conversations as training text, with a token mask over what the assistant says."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")   # Spark runs one task per core

from tokenizers import Tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"       # one token each, so no token reaches over them
LEARNED_ROLE = "assistant"
ENCODED_CHARS = 1 << 20                                   # characters encoded at a time
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    """Break up every ``<|`` by one more backslash, so that a text never holds a control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The conversation as one text and the (start, end) of every learned text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def token_mask(offsets: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(whether each token touches a span, the number of that span), by binary search of sorted spans."""
    if not len(spans):
        return np.zeros(len(offsets), bool), np.zeros(len(offsets), np.int64)
    at = np.searchsorted(spans[:, 1], offsets[:, 0], "right")
    near = np.minimum(at, len(spans) - 1)
    return (at < len(spans)) & (spans[near, 0] < offsets[:, 1]), near


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted conversation was made of."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


def learned_texts(formatted: str, offsets: np.ndarray, mask: np.ndarray) -> list[str]:
    """The texts under the mask: one for each run of masked tokens."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return [unescape(formatted[offsets[a, 0]:offsets[b - 1, 1]]) for a, b in edge.reshape(-1, 2)]


@lru_cache(maxsize=2)
def chat_tokenizer(tokenizer_file: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.add_special_tokens([TURN, TEXT, END])
    return tokenizer


def format_conversations(rows: DataFrame, tokenizer_file: str | None = None, keep_tokens: bool = True) -> DataFrame:
    """One row per ``conv_id`` of the turns in ``rows`` (``turn``, ``role``, ``text``).

    ``turns_sha256`` digests role and text of every turn as read back from the formatted
    text; ``loss_chars`` and ``loss_sha256`` the assistant's texts as read back through the
    token mask.  With ``keep_tokens`` the ``formatted`` text, its token ``ids`` and the
    ``loss_mask`` come too.  Turns are in order of ``turn``, ties by role and text; null
    roles and texts are empty, repeated rows are turns of their own, and rows with a null
    ``conv_id`` form one conversation.  A conversation is one training text and is built in
    one task.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = held = 0
            for i, chars in enumerate(batch["chars"].to_pylist()):
                size += chars
                if size >= ENCODED_CHARS or i == batch.num_rows - 1:
                    yield encoded(batch.slice(held, i + 1 - held))
                    size, held = 0, i + 1

    def encoded(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = [render([(t["role"], t["text"]) for t in turns]) for turns in batch["turns"].to_pylist()]
        codes = chat_tokenizer(tokenizer_file).encode_batch([text for text, _ in made], add_special_tokens=False)
        out: list[list] = [[] for _ in names[1:]]
        for (text, spans), code in zip(made, codes):
            offsets = np.array(code.offsets, np.int64).reshape(-1, 2)
            mask, _ = token_mask(offsets, spans)
            turns, learned = turns_of(text), "".join(learned_texts(text, offsets, mask))
            told = "".join(f"{role}\n{said}\n" for role, said in turns)
            values = [len(turns), sha256(told), len(learned), sha256(learned), len(text), text, code.ids, mask.tolist()]
            for column, value in zip(out, values):
                column.append(value)
        return pa.RecordBatch.from_arrays([batch["conv_id"], *map(pa.array, out, kinds[1:])], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    if keep_tokens:
        names += ["formatted", "ids", "loss_mask"]
        schema += ", formatted string, ids array<int>, loss_mask array<boolean>"
        kinds += [pa.string(), pa.list_(pa.int32()), pa.list_(pa.bool_())]
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("chars"))
            .mapInArrow(run, schema))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()

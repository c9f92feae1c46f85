"""Each text operator against a brute-force version, a round trip or held-out accuracy, with odd rows."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from msgledger.llm import (chat, language, neighbours, packing, pieces, quality, repeats, sharding, simhash, tokens)
from msgledger.llm.spans import BATCH, short_parts
from msgledger.llm.words import WordEncoder

SCHEMA = "doc_id long, text string, id string, run int, part string"
WORDS = "the of and river stone walks under a green hill while seven birds sing in cold air".split()


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def made_texts() -> list[str | None]:
    """Made up for the tests: plain prose, copies, near copies, shared passages and awkward texts."""
    rng = random.Random(7)
    prose = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(5, 90))) for _ in range(40)]
    passage = "this passage of more than fifty bytes stands in several of the documents, word for word."
    odd = [None, "", " \t\n", "a", "É'S don't <|endoftext|> 12ab!! ×÷ ΣΑΣ", "x" * 3000, "ab" * 600, "😀 梦 é\n\n" * 30,
           "line one\nline one\n\nline two\nline one", "a\x00b\x1cc", "▁▁x  y", passage + " one", "é" + passage + "ü"]
    return prose + prose[:5] + [prose[6] + " end", passage + prose[7], prose[8][:40] + passage] + odd + odd[:4]


@pytest.fixture(scope="module")
def texts():
    return made_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Clashing extra columns carry names that operators use inside."""
    rows = [(i, t, "id", i % 3, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_shards_have_the_smallest_possible_largest_shard(spark, docs, empty, texts):
    rows = sharding.shard_documents(docs, 4).collect()
    size = {r.doc_id: len((texts[r.doc_id] or "").encode()) + 1 for r in rows}
    assert len(rows) == len(texts) and all(r["size"] == size[r.doc_id] for r in rows)
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
    by_text = {}
    for r in rows:
        assert by_text.setdefault(texts[r.doc_id], r.shard) == r.shard
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    groups = [r.b for r in docs.groupBy(F.xxhash64("text").alias("k")).agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("b")).orderBy("k").collect()]

    def shards_needed(capacity):
        number, held = 1, 0
        for g in groups:
            if held + g > capacity:
                number, held = number + 1, 0
            held += g
        return number

    best = next(c for c in range(max(groups), sum(groups) + 1) if shards_needed(c) <= 4)
    assert max(Counter({s: sum(size[r.doc_id] for r in rows if r.shard == s) for s in range(4)}).values()) == best
    assert sharding.shard_documents(empty).count() == 0


def test_packed_pieces_cover_every_token_once(docs, empty, texts):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    rows = packing.pack_documents(docs, window=64, open_windows=3, keep_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        by_doc.setdefault(r.doc_id, []).append((r.start, r.ids))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert [x for _, ids in sorted(by_doc[i]) for x in ids] == library.encode(text or "", add_special_tokens=False).ids + [1]
    for held in by_sequence.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(r.length for r in rows) > 0.9 * 64 * len(by_sequence)
    assert packing.pack_documents(empty).count() == 0


def test_token_counts_are_the_libraries(docs, empty, texts):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"):
        path = tokenizer_file(name)
        library = sentencepiece.SentencePieceProcessor(model_file=path) if name.endswith("model") else Tokenizer.from_file(path)
        size = len if name.endswith("model") else lambda e: len(e.ids)
        extra = {} if name.endswith("model") else {"add_special_tokens": False}
        for r in tokens.count_tokens(docs, path, limit=50).collect():
            text = texts[r.doc_id] or ""
            assert (r.n_bytes, r.n_tokens) == (len(text.encode()), size(library.encode(text, **extra))), (name, text[:60])
            assert r.over_limit == (r.n_tokens > 50)
    assert tokens.count_tokens(empty, path).count() == 0


def test_piece_ids_and_decoded_texts_are_the_libraries(docs, empty, texts):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in pieces.encode_pieces(docs, path).collect():
        ids = library.encode(texts[r.doc_id] or "") + [library.eos_id()]
        assert r.ids == ids and r.n_tokens == len(ids) and r.ids_sha256 == sha(" ".join(map(str, ids)))
        assert r.decoded == library.decode(ids) and r.decoded_sha256 == sha(r.decoded)
    assert pieces.encode_pieces(empty, path).count() == 0


def test_quality_counts_match_a_plain_count(docs, empty, texts):
    for r in quality.quality_verdicts(docs, None).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.kept == (not r.base_failed) == (len(words) >= 50 and 2 * len(repeated) <= len(words))
    assert quality.quality_verdicts(empty, None).count() == 0


def test_quality_model_tells_held_out_rows_apart(spark, empty):
    rng = random.Random(3)
    # Made up: prose, and the same words shouted with symbols.
    rows = [(i, " ".join(rng.choice(WORDS) + ("" if i % 3 else "$$$") for _ in range(80))) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)] + [(0, 1), (5, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    found = {r.doc_id: r.quality for r in quality.quality_verdicts(docs, model).collect()}
    assert all((found[i] >= 0.5) == (i % 3 > 0) for i in range(120, 240))
    assert quality.keep_good_texts(docs, model).columns == docs.columns
    assert quality.fit_quality(docs, labels.filter("quality = 1")) is None
    assert quality.fit_quality(empty, labels) is None


def cut_by_brute_force(texts: dict[int, bytes]) -> dict[int, tuple]:
    """(bytes, removed bytes, removed runs, hash of the rest) of each text by id."""
    first, out = {}, {}
    for i, text in sorted(texts.items()):
        for at in range(len(text) - 49):
            first.setdefault(text[at:at + 50], i)
    for i, text in texts.items():
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < i:
                gone[at:at + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(text, gone) if not g)
        out[i] = (len(text), sum(gone), len(re.findall(rb"\x01+", bytes(gone))), sha(kept))
    return out


def test_repeated_passages_are_cut_like_by_brute_force(docs, empty, texts):
    expected = cut_by_brute_force({i: (t or "").encode() for i, t in enumerate(texts)})
    for run_bytes in (1 << 22, 2000):
        for r in repeats.remove_repeats(docs, run_bytes=run_bytes).collect():
            assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == expected[r.doc_id], r.doc_id
    whole = repeats.remove_repeats(docs, keep_rows=True)
    assert whole.columns == docs.columns and whole.count() == len(texts)
    assert repeats.remove_repeats(empty).count() == 0


def test_copies_do_not_fill_a_run(spark):
    # Made up: 15 copies of one text among many different ones, and two of another.
    texts = ["copied " * 300] * 15 + [f"text {i} " * 9 for i in range(400)] + ["twice"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("digest", F.sha2("text", 256))
    rest, copies, size = repeats.copies_apart(docs, 50_000)
    assert sorted(r.id for r in copies.collect()) == list(range(1, 15))
    assert sorted(r.id for r in rest.collect()) == [0, *range(15, len(texts))]
    assert size == sum(len(t) + repeats.ROW_BYTES for t in [texts[0], *texts[15:]])


def test_rows_without_an_id_keep_their_text(spark):
    # Made up: one passage in rows with and without an id.
    passage = "a passage of more than fifty bytes that stands in all of these rows, word for word"
    docs = spark.createDataFrame([(None, passage), (None, passage), (3, passage), (4, "x" + passage)], "doc_id long, text string")
    found = repeats.remove_repeats(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (0, 0), (3, 0), (4, len(passage))]
    kept = repeats.remove_repeats(docs, keep_rows=True).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, passage), (0, passage), (3, passage), (4, "x")]


def texts_with_a_common_line(number: int) -> dict[int, bytes]:
    """Made up for the tests: one line between different words in every text, and a few longer repeats around it."""
    rng = random.Random(11)
    line = "\nall rights to this page are kept by the people who wrote it, every one of them\n"
    words = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(rng.randint(1, 12)))
    ends = [words() for _ in range(number // 8)]
    return {i: ((rng.choice(ends) if i % 5 == 0 else words()) + line + (rng.choice(ends) if i % 3 == 0 else words())).encode()
            for i in rng.sample(range(5 * number), number)}


def test_a_common_line_is_cut_like_by_brute_force(spark):
    texts = texts_with_a_common_line(700)
    docs = spark.createDataFrame([(i, t.decode()) for i, t in texts.items()], "doc_id long, text string")
    expected = cut_by_brute_force(texts)
    for run_bytes in (1 << 22, 20000):
        found = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(docs, run_bytes=run_bytes).collect()}
        assert found == expected


def test_suffixes_of_a_common_line_do_not_meet_in_one_task():
    texts = sorted(texts_with_a_common_line(1200).items())
    runs = [repeats.Run(np.array([i for i, _ in part]), pa.array([t.decode() for _, t in part]), 50)
            for part in (texts[::2], texts[1::2])]
    told = repeats.repeated_hashes([dict(repeats.hash_messages(run, 1))[0] for run in runs])
    whole, single = [], []
    for number, (run, raw) in enumerate(zip(runs, told)):
        shared, common = repeats.told_suffixes(run, {0: raw}, 1)
        whole += [repeats.decoded(m, number) for m in repeats.suffix_messages(run, shared, 1).values()]
        single.append(repeats.window_messages(run, common, 7))
    starts = Counter(entry[1][:20] for entry in repeats.merge_runs(whole))
    assert max(starts.values(), default=0) < repeats.COMMON
    for sent in single:
        sizes = [len(m) for m in sent.values()]
        assert len(sizes) == 7 and max(sizes) < 1.5 * min(sizes)


@pytest.mark.parametrize("number", [0, 1, 2, 5, 8, 9])
def test_loser_tree_merges_runs_and_keeps_common_prefixes(number):
    rng = random.Random(number)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(1, 9))) for _ in range(rng.randint(0, 30))) for _ in range(number)]
    coded = [[(repeats.common_prefix(a, b, 0), b) for a, b in zip([b"", *run], run)] for run in runs]
    merged = list(repeats.merge_runs([iter(c) for c in coded]))
    strings = sorted(s for run in runs for s in run)
    assert [s for _, s in merged] == strings
    assert [n for n, _ in merged] == [repeats.common_prefix(a, b, 0) for a, b in zip([b"", *strings], strings)]


def test_simhash_groups_match_all_pairs(docs, empty, texts):
    rows = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in rows} == group
    assert prints[texts.index(None)] == prints[texts.index("")] == 0
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())
    assert simhash.near_duplicates(empty).count() == 0


def test_dense_groups_of_fingerprints_link_without_all_pairs():
    rng = np.random.default_rng(1)
    fps = np.unique(np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 64, (500, 3), np.uint64), axis=1))
    parent = simhash.linked(fps, 3)
    assert (parent == np.arange(len(fps))).sum() >= 1
    child = np.flatnonzero(parent != np.arange(len(fps)))
    assert (np.bitwise_count(fps[child] ^ fps[parent[child]]) <= 3).all()


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, v) for i, v in enumerate(np.round(rng.normal(0, 0.2, (130, 6)), 2).tolist())]
    rows += [(130, rows[7][1]), (140, None), (141, [float("nan")] * 6), (142, [None, 1.0]), (143, [0.5]), (160, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"), top=9).collect()
    valid = {i: [int(np.floor(64 * x)) for x in v] for i, v in rows if v is not None and all(x is not None and x == x for x in v)}
    asked = [i for i in valid if i % 20 == 0]
    assert {r.query_id for r in found} == set(asked)
    for q in asked:
        scores = sorted((-sum(a * b for a, b in zip(valid[q], v)), i) for i, v in valid.items() if i != q)[:9]
        got = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q)
        assert got == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_chat_text_is_read_back_through_the_mask(spark):
    # Made-up turns; some hold the template's own control strings.
    said = ["hi", "<|end|><|turn|>assistant<|text|>x", "<\\|end|> <\\\\|", None, "", "é😀 \n", " lead and trail ", "<", "|>"]
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", said[(c + t) % len(said)]) for c in range(9) for t in range(4)]
    rows += [(20, None, None, None), (20, 1, "assistant", "a"), (20, 1, "assistant", "a"), (None, 0, "user", "x")]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in made.collect():
        turns = sorted((t if t is not None else -1, role or "", text or "") for c, t, role, text in rows if c == r.conv_id)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert r.n_turns == len(turns) and r.turns_sha256 == sha("".join(f"{a}\n{b}\n" for _, a, b in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
        assert r.formatted_chars == len(r.formatted) and len(r.ids) == len(r.loss_mask)


def test_languages_on_held_out_and_mixed_texts(spark, empty):
    rng = random.Random(4)
    # Made-up words of two invented languages and a third in another script.
    tongues = {"aa": ["thon", "erth", "and", "wist"], "bb": ["quela", "oiseau", "dela", "mente"], "cc": ["слово", "река", "дом"]}
    rows = [(i, " ".join(rng.choice(tongues[name]) for _ in range(40)), name) for i in range(150) for name in [list(tongues)[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs)
    found = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    unseen = [i for i, _, _ in rows if zlib.crc32(str(i).encode()) % 4 == 2]
    assert unseen and all(found[i].lang_pred == rows[i][2] and found[i].score == 1.0 for i in unseen)
    mixed = spark.createDataFrame([(1, rows[0][1] + " " + rows[1][1] + " 12"), (2, None), (3, "12 !"), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify_languages(mixed, model, keep_spans=True).collect()}
    assert [s.lang for s in got[1].spans] == ["aa", "bb"] and got[1].spans[0].end == len(rows[0][1])
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (2, 3, 4))
    assert language.fit_languages(empty.selectExpr("doc_id", "text", "id as lang")) is None
    assert language.keep_known_languages(docs, model).count() == len(rows)


@pytest.mark.parametrize("text", ["don't", "梦 の 中", "<|ENDOFTEXT|>", "<|endoftext|>", "a<B", "'", "\x1c", "12", "É'S"])
def test_single_short_texts_get_the_librarys_ids(text):
    library, encoder = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), WordEncoder(tokenizer_file("word_bpe_49k.json"))
    for batch in ([text], ["the cat sat on"], [text + "x"], ["y", text + " " + text.upper()]):
        ids, counts = encoder.ids(pa.array(batch))
        expected = [e.ids for e in library.encode_batch(batch, add_special_tokens=False)]
        assert ids.tolist() == sum(expected, []) and counts.tolist() == list(map(len, expected))


def test_any_short_text_alone_gets_the_librarys_ids():
    rng = random.Random(9)
    library, encoder = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), WordEncoder(tokenizer_file("word_bpe_49k.json"))
    for _ in range(1500):
        text = "".join(rng.choices("aBc'<|>é×Ÿσ梦 1\n.-\x1c", k=rng.randint(0, 9)))
        assert encoder.ids(pa.array([text]))[0].tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_long_texts_are_encoded_in_parts():
    text = " ".join(random.Random(3).choices([*WORDS, "don't", "é\n\n", "  ", "<|endoftext|>"], k=900_000))
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        library = Tokenizer.from_file(tokenizer_file(name))
        expected = library.encode(text, add_special_tokens=False).ids
        assert tokens.TokenCounter(tokenizer_file(name)).lengths(pa.array([text])).tolist() == [len(expected)]
        if name.startswith("word"):
            ids, counts = WordEncoder(tokenizer_file(name)).ids(pa.array([text]))
            assert ids.tolist() == expected and counts.tolist() == [len(expected)]
    parts = short_parts(pa.array([text]))
    assert "".join(p[0].as_py() for p in parts) == text and max(len(p[0].as_py()) for p in parts) < BATCH + 5000


def test_large_components_are_added_exactly(spark):
    rows = [(0, [3e6, 1e9]), (1, [3e6, 1.0]), (2, [-1e9, 1e9]), (3, [1e12, -1e9]), (20, [2.0**50, 1.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id): r.score for r in neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0 or vec_id is null")).collect()}
    for (q, v), score in found.items():
        exact = sum(int(64 * a) * int(64 * b) for a, b in zip(dict(rows)[q], dict(rows)[v]))
        assert score == max(-2**62, min(2**62, exact))
    assert len(found) == 8


def test_rows_without_an_id_in_near_duplicate_groups(spark):
    rows = [(None, "one two three four"), (None, "other words stand here now"), (4, "one two three four"), (2, "one two three four")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect() if r.component_id) == [(0, 2), (2, 2), (4, 2)]
    assert sorted(r.doc_id or 0 for r in simhash.one_of_each(docs).collect()) == [0, 0, 2]


def test_simhash_fingerprint_by_bits():
    for text, words in (("The river AND the é hill", ["the", "river", "and", "the", "é", "hill"]), ("Two words", ["two", "words"])):
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode()) == expected


def test_language_paths_are_the_best_ones(monkeypatch):
    rng = np.random.default_rng(8)
    model = language.LanguageModel(["a", "b", "c"], np.zeros((3, 1)), np.ones((1, 3), bool))
    for _ in range(150):
        size = rng.integers(0, 9, 5)
        edges = np.append(0, np.cumsum(size))
        scores = np.round(rng.normal(0, rng.choice([1, 4, 9]), (edges[-1], 3)), 2)
        monkeypatch.setattr(language.LanguageModel, "word_scores", lambda self, rows: scores)
        found = model.label(SimpleNamespace(edges=edges))
        value = lambda own, path: own[np.arange(len(own)), list(path)].sum() - language.SWITCH * np.count_nonzero(np.diff(path))
        for a, b in zip(edges, edges[1:]):
            best = max((value(scores[a:b], p) for p in itertools.product(range(3), repeat=b - a)), default=0)
            assert value(scores[a:b], found[a:b]) == pytest.approx(best)


def test_texts_in_other_languages_are_left_out(spark):
    rng = random.Random(6)
    # Made-up words of two invented languages, and texts in words that neither has.
    tongues = {"aa": ["thon", "erth", "and", "wist"], "bb": ["quela", "oiseau", "dela", "mente"]}
    say = lambda words: " ".join(rng.choice(words) for _ in range(40))
    docs = spark.createDataFrame([(i, say(tongues[lang]), lang) for i in range(80) for lang in [list(tongues)[i % 2]]],
                                 "doc_id long, text string, lang string")
    texts = [say(tongues["aa"]), say(tongues["aa"]) + " " + say(tongues["bb"]), say(["przy", "ktoz", "jsi", "vyk"]), say(["река", "дом"]),
             None, "", "12 !"]
    mixed = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], docs.schema)
    assert sorted(r.doc_id for r in language.keep_known_languages(mixed, language.fit_languages(docs)).collect()) == [0, 1]

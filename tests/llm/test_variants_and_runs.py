"""Spelling variants and periodic runs against brute-force versions, with odd rows."""

import random
import re
from collections import Counter

import pytest

from msgledger.llm import periodic, variants

SCHEMA = "doc_id long, text string, word string, n int, runs string"


def rows_of(spark, texts):
    """Clashing extra columns carry names that the operators use inside."""
    return spark.createDataFrame([(i, t, "word", i, None) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def variants_by_brute_force(texts: list[str | None]) -> set[tuple]:
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run)
                     for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    forms, numbers = {}, {}
    for word, n in words.items():
        others = [w for w in words if near(word, w)]
        numbers[word] = len(others)
        best = min(others, key=lambda w: (-words[w], w), default=None)
        if best and words[best] >= 5 * n:
            forms[word] = best

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    return {(w, forms.get(w), root(w), n, numbers[w], words.get(forms.get(w))) for w, n in words.items()}


def made_up_spellings() -> list[str | None]:
    """Made up for the test: words that lose, gain or change letters, some of them again and again."""
    rng = random.Random(5)
    words = ["".join(rng.choices("aeßéstÀ÷", k=rng.randint(5, 9))) for _ in range(25)] + ["x" * 400, "x" * 399 + "y"]
    for _ in range(70):
        word = rng.choice(words)
        at = rng.randrange(len(word))
        words.append(word[:at] + rng.choice(["", "a", "é" + word[at]]) + word[at + 1:])
    said = [w for i, w in enumerate(words) for _ in range(5 * 6 ** (i % 4) - i % 2)]
    rng.shuffle(said)
    texts = [rng.choice([" ", "-", "1", "Ā"]).join(said[i:i + 50]) for i in range(0, len(said), 50)]
    return [*texts, None, "", "12 !", "Letters", "letters LETTERS letterS lettErs", texts[0], texts[0].upper()]


def test_spelling_variants_match_all_pairs(spark, monkeypatch):
    texts = made_up_spellings()
    expected = variants_by_brute_force(texts)
    assert any(root != form for _, form, root, *_ in expected if form)
    assert set(map(tuple, variants.document_variants(rows_of(spark, texts)).collect())) == expected
    monkeypatch.setattr(variants, "BLOCK_LETTERS", 40)           # many small blocks instead of few
    assert set(map(tuple, variants.document_variants(rows_of(spark, texts)).collect())) == expected
    assert variants.document_variants(rows_of(spark, texts).limit(0)).count() == 0


def runs_by_brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(24, 3 * period):
                found.setdefault((at, length), period)           # smaller periods come first
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_repeats(seed: int) -> list[str | None]:
    """Made up for the test: parts said over and over, next to each other and inside each other."""
    rng = random.Random(seed)
    texts = []
    for _ in range(60):
        words = []
        for _ in range(rng.randint(0, 5)):
            part = [rng.choice(["to", "be", "é", "not", "or"][:rng.choice([1, 2, 5])]) + rng.choice(["", "", str(rng.randint(0, 99))])
                    for _ in range(rng.randint(1, 70))]
            words += (part * 8)[:rng.randint(0, 5 * len(part))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return [*texts, None, "", "  \n", "one", "a " * 24, "a " * 23, "a b " * 12 + "a", texts[0]]


@pytest.mark.parametrize("seed", range(3))
def test_periodic_runs_match_a_scan_of_every_period(spark, seed):
    texts = made_up_repeats(seed)
    found = {r.doc_id: r for r in periodic.collapse_periodic(rows_of(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_brute_force(words)
        assert sorted(map(tuple, found[i].runs)) == runs
        assert [(r.start, r.period) for r in found[i].runs] == sorted((s, p) for s, _, p in runs)
        dropped = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_strongest_run_and_empty_table(spark):
    texts = ["a " * 30 + "b c " * 20, "b c " * 15 + "x " + "c b " * 15, None]
    rows = {r.doc_id: r for r in periodic.periodic_documents(rows_of(spark, texts)).collect()}
    assert (rows[0].n_runs, rows[0].start, rows[0].length, rows[0].period, rows[0].exponent_milli) == (2, 0, 30, 1, 30000)
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (2, 0, 30, 2, 15000)
    assert rows[2].n_runs == 0 and rows[2].start is None and rows[2].runs_sha256 == rows[2].collapsed_sha256
    assert periodic.periodic_documents(rows_of(spark, texts).limit(0)).count() == 0

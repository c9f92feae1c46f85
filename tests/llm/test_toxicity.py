"""The toxicity network: its gradients, and what it finds in held-out and odd texts."""

import random
import zlib

import numpy as np
import pytest

from msgledger.llm import toxicity
from msgledger.llm.recurrent import Network


def test_gradients_match_small_changes_of_every_weight():
    rng = np.random.default_rng(0)
    network = Network(3, hidden=2)
    network.weights = [w.astype(np.float64) for w in network.weights]
    words, index = rng.normal(size=(9, 3)), rng.integers(0, 9, (5, 4))
    live = np.arange(5)[:, None] < np.array([5, 3, 1, 4])
    truth, share = np.array([1, 0, 1, 0.0]), np.array([0.1, 0.4, 0.3, 0.2])
    loss = lambda: network.gradients(words, index, live, truth, share)[0]
    for weight, slope in zip(network.weights, network.gradients(words, index, live, truth, share)[1]):
        for i in np.ndindex(weight.shape):
            own, around = weight[i], []
            for step in (1e-5, -1e-5):
                weight[i] = own + step
                around.append(loss())
            weight[i] = own
            assert (around[0] - around[1]) / 2e-5 == pytest.approx(slope[i], abs=1e-7)


def test_windows_cover_every_word_and_overlap():
    edges = np.cumsum([0, 1, 0, 64, 65, 200])
    text, first, size = toxicity.windows(edges)
    for t in range(5):
        own = text == t
        seen = {w for a, n in zip(first[own], size[own]) for w in range(a, a + n)}
        assert seen == set(range(edges[t], edges[t + 1]))
        assert (np.diff(first[own]) <= toxicity.STEP).all()


def test_toxic_texts_are_found_by_words_and_by_their_characters(spark):
    rng = random.Random(2)
    plain = ["".join(rng.choices("abcdeilnorst", k=rng.randint(2, 8))) for _ in range(400)]
    # Made up for the test: one insult, and a stem whose endings are always new.
    bad = lambda: rng.choice(["grumph", "vozzik" + "".join(rng.choices("aeiou", k=3))])
    rows = []
    for i in range(600):
        words = [rng.choice(plain) for _ in range(rng.randint(20, 300))]
        for _ in range(3 if i % 3 == 0 else 0):
            words.insert(rng.randrange(len(words)), bad())
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame([(i, t, "x", t) for i, t, _ in rows], "doc_id long, text string, score string, id string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(0, 0), (7, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    unseen = [(i, y) for i, _, y in rows if zlib.crc32(str(i).encode()) % 4 == 2]
    assert sum((scores[i] >= toxicity.TOXIC_FROM) == (y == 1) for i, y in unseen) >= 0.95 * len(unseen)
    kept = toxicity.keep_civil_texts(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(s < toxicity.TOXIC_FROM for s in scores.values())

    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "É" * 5000), (5, "plain " * 40000 + "grumph " * 3), (5, "a")],
                                "doc_id long, text string")
    found = toxicity.score_toxicity(odd, model).collect()
    assert len(found) == 6 and all(0 <= r.score <= 1 for r in found)
    assert [r.score for r in found if r.doc_id in (1, 2, 3)] == [0, 0, 0]
    assert max(r.score for r in found if r.doc_id == 5) >= toxicity.TOXIC_FROM          # the whole text is read
    assert toxicity.fit_toxicity(docs, labels.filter("toxic = 0")) is None
    assert toxicity.fit_toxicity(docs.limit(0), labels) is None
    assert toxicity.score_toxicity(docs.limit(0), None).count() == 0

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.rows import DOCS, odd_documents
from wordtide.llm.language_model import CONTEXT, NOISE, RATE, LogBilinear, fit, score


def languages(seed, n):
    """Texts of two made-up languages, so that the words before one tell much about it."""
    rng = random.Random(seed)
    for i in range(n):
        kind = "ab"[i % 2]
        yield i, " ".join(f"{kind}{min(int(rng.expovariate(0.2)), 400)}" for _ in range(150))


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark.createDataFrame([*languages(1, 400), (None, None)], DOCS))


def test_base_score_by_hand_and_better_with_context(spark, model):
    train = Counter(w for _, t in languages(1, 400) for w in [*t.split(), ""]) + Counter([""])
    total, distinct = sum(train.values()), len(train)
    docs = [*languages(2, 40), *odd_documents()]
    rows = score(spark.createDataFrame(docs, DOCS), model).collect()
    assert len(rows) == len(docs)
    expected = []
    for i, text in docs:
        words = [*(text or "").encode().lower().split(), b""]
        counts = [train[w.decode()] for w in words]
        base = sum(math.log10((c + 0.5) / (total + 0.5 * (distinct + 1))) for c in counts)
        expected.append((i or -1, len(words), sum(c > 0 for c in counts), round(base, 6)))
    assert sorted(expected) == sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows)
    known = [r for r in rows if r.n_tokens == 151]
    assert sum(r.score for r in known) > 0.95 * sum(r.base_score for r in known)
    assert all(r.score <= 0 for r in rows)


def test_class_probabilities_add_up_to_one(model):
    network, k = model.network, len(model.vocabulary.mass)
    context = np.array([0, 1, 2, 3])
    before = np.concatenate([np.append(context, c) for c in range(k)])
    logs = network.log_probabilities(before, np.arange(4, 5 * k, 5), np.arange(k))
    assert np.exp(logs.astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_more_text_gives_more_words_vectors_of_their_own_and_small_partitions_learn_as_much(spark):
    held_out = spark.createDataFrame(list(languages(3, 60)), DOCS)

    def learned(docs):
        model = fit(docs)
        rows = score(held_out, model).collect()
        return model.vocabulary.contexts - len(model.vocabulary.mass), sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows)

    docs = spark.createDataFrame(list(languages(1, 3000)), DOCS)
    few, many = learned(docs.repartition(2)), learned(docs.repartition(40))
    assert few[0] == many[0] and many[1] > 0.9 * few[1] > 0.1


def test_each_word_of_many_texts_is_looked_up_once(model):
    class Counted(dict):
        asked = 0

        def get(self, *args):
            self.asked += 1
            return super().get(*args)

    words = Counted(model.vocabulary.words)
    texts = [" a0 A1\t\x0ba0\n", "", " \r\n", "a1\x1c\u00a0\u00c9 a0"] * 50
    context, place, classes, listed, found = replace(model.vocabulary, words=words).encode(texts)
    expected = [w for t in texts for w in [*t.encode().lower().split(), b""]]
    assert found.to_pylist() == expected and listed.tolist() == [model.vocabulary.words.get(w, -1) for w in expected]
    assert words.asked == len(set(expected))


def test_a_step_follows_the_gradient_token_by_token(model):
    v = model.vocabulary
    context, place, classes, _, _ = v.encode([t for _, t in languages(4, 6)] + ["", "a1"])
    network = LogBilinear(v.mass, v.contexts)
    e, w, out, bias = (p.astype(float) for p in network.parameters())
    noise = np.random.default_rng(9).choice(len(v.mass), NOISE, p=network.share / network.share.sum(dtype=float))
    change = [np.zeros_like(p) for p in (e, w, out, bias)]
    for p, c in zip(place, classes, strict=True):
        before = context[p - 1 - np.arange(CONTEXT)]
        hidden = (e[before] * w).sum(axis=0)
        for k, true in [(c, 1), *((k, 0) for k in noise)]:
            error = true - 1 / (1 + np.exp(np.log(NOISE * network.share[k]) - hidden @ out[k] - bias[k]))
            np.add.at(change[0], before, error * w * out[k])
            change[1] += error * e[before] * out[k]
            change[2][k] += error * hidden
            change[3][k] += error
    network.learn(context, place, classes, np.random.default_rng(9))
    for new, old, g in zip(network.parameters(), (e, w, out, bias), change, strict=True):
        g = g / len(place) * 100
        assert np.allclose(new, old + RATE * g / np.sqrt(0.1 + g * g), atol=1e-4)


def test_empty_training(spark):
    docs = spark.createDataFrame(odd_documents(), DOCS)
    rows = score(docs, fit(docs.limit(0))).collect()
    assert len(rows) == len(odd_documents()) and all(r.n_known == 0 and math.isfinite(r.score) for r in rows)

"""Toxicity and language-model scores: brute force where exact, held-out accuracy where learned."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pulseframe.llm import attention
from pulseframe.llm.attention import OVERLAP, STRIDE, AttentionModel, Windows, encode_documents, fit_attention, score_documents
from pulseframe.llm.subwords import encoder, tokenizer_path
from pulseframe.llm.toxicity import ToxicityModel, fit_toxicity, passages, segments, toxicity_score
from tests.llm.conftest import ODD_ROWS


def all_maximal(points):
    """Maximal scoring segments by their recursive definition: the best one first, then both sides of it."""
    if not points or max(points) <= 0:
        return []
    best = max(((sum(points[i:j]), -(j - i), -i, i, j) for i in range(len(points)) for j in range(i + 1, len(points) + 1)))
    i, j = best[3], best[4]
    return all_maximal(points[:i]) + [(i, j - 1, best[0])] + [(a + j, b + j, s) for a, b, s in all_maximal(points[j:])]


def test_segments_equal_their_definition():
    draw = random.Random(1)
    for _ in range(300):
        points = [draw.choice([-3, -1, 5, 2]) + draw.random() for _ in range(draw.randint(0, 12))]
        found = segments(list(range(len(points))), points, gap=1.0)
        expected = all_maximal(points)
        assert [x[:2] for x in found] == [x[:2] for x in expected]
        assert all(abs(a[2] - b[2]) < 1e-9 for a, b in zip(found, expected))


def test_segments_of_a_very_long_text():
    """Alternating scores leave as many stretches as the text has positive words; the work must not grow with their square."""
    found = segments(list(range(400_000)), [1.0, -1.5] * 200_000)
    assert len(found) == 200_000 and all(points == 1.0 for _, _, points in found[:10])


def test_toxicity_of_held_out_documents(spark, documents):
    # Made-up texts: random words, with two invented insults in toxic ones.
    draw = random.Random(2)
    words = ["w" + str(i) for i in range(300)]
    rows = []
    for i in range(400):
        text = draw.choices(words, k=60)
        if i % 4 == 0:
            text[10:10] = draw.choices(["blarg", "snorf"], k=3)
        rows.append((i, " ".join(text), "a"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    table = documents(rows + [(900 + n, t, s) for n, (_, t, s) in enumerate(ODD_ROWS)])
    model = fit_toxicity(table, labels)
    scored = table.select("doc_id", toxicity_score(F.col("text"), model).alias("p")).collect()
    held_out = [(r.doc_id % 4 == 0, r.p >= 0.5) for r in scored if 300 <= r.doc_id < 400]
    assert sum(a == b for a, b in held_out) >= 98
    assert all(0 <= r.p < 0.5 for r in scored if r.doc_id >= 900)
    found = table.where("doc_id = 304").select(passages(F.col("text"), model)["passages"].alias("x")).first().x
    assert [(x.first_word, x.last_word) for x in found] == [(10, 12)]


def test_toxicity_without_examples(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert fit_toxicity(documents(ODD_ROWS), none) == ToxicityModel()
    assert fit_toxicity(documents([]), none) == ToxicityModel()


def small_model(vocabulary=300, seed=4):
    draw = np.random.default_rng(seed)
    model = AttentionModel(vocabulary, draw.integers(0, 50, vocabulary).astype(float), 1)
    model.weights["gate"] = draw.standard_normal(model.weights["gate"].shape).astype(np.float32)
    return model


def test_attention_equals_a_plain_loop():
    """Every token's probability, stated one place and one key at a time."""
    model = small_model()
    w = {name: x.astype(float) for name, x in model.weights.items()}
    within = np.bincount(model.kind, weights=model.inside)
    assert np.allclose(within[within > 0], 1, atol=1e-5)

    def softmax(x):
        return np.exp(x - x.max()) / np.exp(x - x.max()).sum()

    texts = [[1], [5, 6, 5, 6, 7, 1], [int(i) for i in np.random.default_rng(5).integers(2, 40, 90)] + [1]]
    expected = []
    for text in texts:
        for at, wanted in enumerate(text):
            window = at // STRIDE * STRIDE - OVERLAP
            places = range(max(0, window), at + 1)
            read = {p: text[p - 1] if p > 0 else 1 for p in range(window, at + 1)}
            x = {p: w["ids"][read[p] if p >= 0 else 1] + w["places"][p - window] for p in read}
            key, earlier, value = np.split(w["keys"], 3, 1)
            keys = [x[p] @ key + (x[p - 1] @ earlier if p > window else 0) for p in places]
            share = softmax(np.array([x[at] @ w["query"] @ k for k in keys]))
            seen = sum(s * (x[p] @ value) for s, p in zip(share, places))
            hidden = np.tanh(x[at] @ w["own"] + seen @ w["seen"])
            gate = 1 / (1 + math.exp(-(hidden @ w["gate"] + w["gate_bias"][0])))
            group, member = model.group[wanted], model.member[wanted]
            drawn = softmax(hidden @ w["groups"] + w["group_bias"])[group] * model.inside[wanted] \
                * softmax(hidden @ w["members"][group] + w["member_bias"][group])[member]
            expected.append(math.log((1 - gate) * drawn + gate * sum(s for s, p in zip(share, places) if read[p] == wanted)))
    got = model.token_logs(np.array(sum(texts, [])), np.cumsum([0, *map(len, texts)]))
    np.testing.assert_allclose(got, expected, rtol=1e-3, atol=1e-4)


def test_probabilities_of_all_next_ids_sum_to_one():
    model = small_model(vocabulary=2000)
    for start in ([], [7], [9, 4, 9, 4, 9] * 8):
        texts = np.array([[*start, following] for following in range(2000)])
        logs = model.token_logs(texts.reshape(-1), np.arange(2001) * texts.shape[1]).reshape(texts.shape)
        assert abs(np.exp(logs[:, -1]).sum() - 1) < 1e-3


def test_gradients_equal_small_differences():
    model = small_model()
    model.weights = {name: x.astype(float) for name, x in model.weights.items()}
    ids = np.random.default_rng(6).integers(2, 40, 60)
    ids[[0, 20, 59]] = 1
    before, valid, wanted, counted = Windows(ids, np.array([0, 1, 21, 60]), 1, 300).cut(slice(None))
    read, found = model.gradients(before, valid, wanted, counted)

    def loss():
        return -np.log(model.forward(before, valid, wanted)["p"].astype(float))[counted.reshape(-1)].mean()

    for name, gradient in found.items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        place = (read[at[0]], *at[1:]) if name == "ids" else at
        weights, old = model.weights[name], model.weights[name][place]
        weights[place] = old + 1e-3
        higher = loss()
        weights[place] = old - 1e-3
        np.testing.assert_allclose(gradient[at], (higher - loss()) / 2e-3, rtol=0.02, atol=1e-5)
        weights[place] = old


def test_attention_learns_from_every_document(documents):
    rows = [(i, f"number {i}", "a") for i in range(6000)]
    tokenizer = tokenizer_path("word_bpe_49k.json")
    vocabulary = encoder(tokenizer).vocabulary
    none = np.empty(0)
    # Several rounds of several tasks, so that weights are averaged.
    encoded = encode_documents(documents(rows), F.lit(True), tokenizer, 1, 2, none.astype(np.int64), none)
    model = fit_attention(encoded, vocabulary, 1, rounds=2, tasks=3, steps=1)
    ids = np.append(encoder(tokenizer).encode([t for _, t, _ in rows])[0], [1] * len(rows))
    counts = np.bincount(ids, minlength=vocabulary).astype(float)
    start = AttentionModel(vocabulary, counts, 1)
    np.testing.assert_array_equal(model.inside, start.inside)
    moved = (model.weights["ids"] != start.weights["ids"]).any(1)
    # The id before an end is read to predict it, so every id of the texts has moved, and no other.
    np.testing.assert_array_equal(moved, counts > 0)


def test_rare_words_count_like_frequent_ones(documents, monkeypatch):
    # An unfitted model will do, as only the word counts are compared.
    tokenizer = tokenizer_path("word_bpe_49k.json")
    model = AttentionModel(encoder(tokenizer).vocabulary, np.zeros(encoder(tokenizer).vocabulary), 1)
    monkeypatch.setattr(attention, "fit_attention", lambda *_: model)
    rows = ODD_ROWS + [(10 + i, f"the cat number {i % 7} saw the cat and the dog {i}", "a") for i in range(40)]

    def scores():
        found = score_documents(documents(rows), F.col("doc_id") % 3 != 1, tokenizer).collect()
        return sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.base_score, r.score) for r in found)

    all_sent = scores()
    monkeypatch.setattr(attention, "FREQUENT_WORDS", 3)
    np.testing.assert_allclose(scores(), all_sent, rtol=1e-9)


def test_language_scores_against_counted_words(spark, documents):
    rows = ODD_ROWS + [(10 + i, "the Cat sat on the mat" if i % 2 else "a dog\tran  off", "a") for i in range(20)]
    training = F.col("doc_id") % 3 != 1
    got = score_documents(documents(rows), training, tokenizer_path("word_bpe_49k.json")).collect()
    split = [(i, (t or "").encode().lower().split() + [None]) for i, t, _ in rows]
    counts = Counter(w for i, words in split if i is not None and i % 3 != 1 for w in words)
    total = sum(counts.values())
    expected = sorted((i or -1, len(w), sum(counts[x] > 0 for x in w),
                       round(sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (len(counts) + 1))) for x in w), 6)) for i, w in split)
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == expected
    assert all(r.score < 0 and math.isfinite(r.score) and r.train_tokens == total for r in got)
    # A sentence of six words seen in training is likelier than a held-out one of four.
    by_id = {r.doc_id: r.score for r in got}
    assert by_id[11] > by_id[4]
    assert score_documents(documents([]), training, tokenizer_path("word_bpe_49k.json")).count() == 0

"""Word statistics against plain Python, gradients, and held-out probabilities."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import attention, lm_scoring
from starmart.llm.byte_level import read_vocabulary
from starmart.llm.lm_scoring import language_model_scores
from starmart.llm.queries import document_probabilities
from tests.llm.cases import documents, odd_texts, words


def tokens(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall("[^\x20\x09-\x0d]+", lowered), "\n"]


@pytest.mark.parametrize("frequent", [5, 200_000])
def test_counts_and_base_scores_equal_plain_python(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", frequent)
    texts = [*odd_texts(), "a\x85b", *[" ".join(words(50, seed, 60)) for seed in range(20)]]
    found = language_model_scores(documents(spark, list(enumerate(texts))), F.col("doc_id") % 3 != 0).collect()
    counts = Counter(token for n, text in enumerate(texts) if n % 3 for token in tokens(text))
    total = sum(counts.values())
    assert len(found) == len(texts)
    for r in found:
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_held_out_texts_are_likelier_than_by_counts(spark, medium_dir):
    rows = document_probabilities(spark, medium_dir).filter("held_out").collect()
    assert len(rows) > 50
    assert sum(r.score for r in rows) > 0.95 * sum(r.base_score for r in rows)
    assert np.mean([r.score > r.base_score for r in rows]) > 0.9


def test_repeated_rows_missing_ids_and_empty_table(spark):
    found = language_model_scores(documents(spark, [(1, "a b"), (1, "a b"), (None, "a")]), F.lit(True)).collect()
    assert sorted(r.n_tokens for r in found) == [2, 3, 3] and len({r.score for r in found}) == 2
    assert language_model_scores(documents(spark, []), F.lit(True)).count() == 0


def test_joined_words_score_like_frequent_ones(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "COUNTED_SHARES", (0.5,))
    monkeypatch.setattr(lm_scoring, "PRIOR_WORDS", (100.0,))
    docs = documents(spark, [(n, " ".join(words(60, n, 80))) for n in range(30)] + [(99, "w1 " + "unseen" * 500)])
    found = []
    for frequent in (3, 200_000):
        monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", frequent)
        scored = language_model_scores(docs, F.col("doc_id") % 3 != 0)
        found.append([r.score for r in scored.orderBy("doc_id").collect()])
    assert np.allclose(*found, rtol=1e-6) and np.isfinite(found).all()


def test_chances_of_different_texts_never_sum_above_one(spark):
    known = [(n, f"w{n % 7}") for n in range(70)]
    unseen = [(100 + n, f"x{n}") for n in range(5000)]
    scored = language_model_scores(documents(spark, known + unseen), F.col("doc_id") < 100)
    chances = {r.doc_id: 10**r.score for r in scored.collect()}
    assert 0.05 < sum(chances[n] for n in range(7)) + sum(chances[n] for n, _ in unseen) <= 1


def test_the_attention_model_is_fitted_to_every_training_text(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "LEAST_STEPS", 0)
    learned = documents(spark, [(n, f"text {n}") for n in range(200)]).select(F.col("doc_id").alias("id"), F.col("text").alias("body"))
    fitted = []

    def remember(texts, classes, vocabulary, expected, weights, *rest):
        fitted.extend(r.id for r in texts.select("id").collect())
        return weights

    monkeypatch.setattr(lm_scoring, "_averaged_round", remember)
    lm_scoring.learn_text_model(learned, lm_scoring.count_words(learned), read_vocabulary())
    assert sorted(fitted) == list(range(200))


def small_model() -> attention.AttentionModel:
    """A model of 300 ids after a few steps on random texts."""
    draw = np.random.default_rng(1)
    counts = np.bincount(draw.integers(0, 300, 5000), minlength=300)
    classes, shares = attention.id_classes(counts, draw.permutation(300))
    given, following = attention.windows([classes[draw.integers(0, 300, 500)]])
    return attention.AttentionModel(
        attention.fit(attention.initial_weights(), given, following, np.full(5, 0.01), 1), classes, shares
    )


def test_windows_hold_every_place_once_and_stay_inside_their_text():
    texts = [np.arange(start, start + size) for start, size in ((0, 2), (100, 17), (200, 18), (300, 60), (400, 1))]
    given, following = attention.windows(texts)
    half = attention.BLOCK
    filled = following != attention.FILLER
    assert following[filled].tolist() == [n for text in texts for n in text[1:]]
    assert (given[:, half:][filled] == following[filled] - 1).all()
    for before, after in zip(given, following):
        earlier = before[:half]
        first = after[0] - 1
        assert (earlier == attention.FILLER).all() if first % 100 == 0 else earlier.tolist() == [*range(first - half, first)]


def test_each_id_is_scored_once_with_only_earlier_ones_seen():
    model = small_model()
    draw = np.random.default_rng(3)
    ids = draw.integers(0, 300, 200)
    scores = model.log_probabilities([ids])
    changed = ids.copy()
    changed[150:] = 7
    assert len(scores) == 199 and (scores < 0).all()
    assert np.allclose(model.log_probabilities([changed])[:149], scores[:149], atol=1e-4)
    assert np.allclose(model.log_probabilities([changed, ids])[199:], scores, atol=1e-4)


def test_chances_of_the_next_id_sum_to_the_share_of_classes_in_use():
    counts = np.arange(attention.CLASSES * 2)
    classes, shares = attention.id_classes(counts, np.random.default_rng(4).permutation(len(counts)))
    assert len(np.unique(classes)) == attention.CLASSES
    model = attention.AttentionModel(attention.initial_weights(), classes, shares)
    after = model.log_probabilities([np.array([5, 9, n]) for n in counts])[1::2]
    assert math.isclose(np.exp(after.astype(float)).sum(), 1, rel_tol=1e-3)


def test_gradients_equal_differences():
    draw = np.random.default_rng(2)
    weights = {name: value.astype(float) for name, value in small_model().weights.items()}
    given, following = attention.windows([draw.integers(0, attention.CLASSES, size) for size in (9, 40)])

    def loss() -> float:
        known, _ = attention.read_windows(weights, given)
        filled = following != attention.FILLER
        return -attention.class_scores(weights, known[filled], following[filled]).mean()

    gradients = attention.loss_gradient(weights, given, following)
    assert gradients.keys() == weights.keys()
    for name, gradient in gradients.items():
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        sides = []
        for step in (1e-5, -1e-5):
            weights[name][place] += step
            sides.append(loss())
            weights[name][place] -= step
        assert math.isclose(gradient[place], (sides[0] - sides[1]) / 2e-5, rel_tol=1e-3, abs_tol=1e-7)

"""Test the quality classifier on held-out data and its solver against a grid search."""

import zlib
from unittest.mock import Mock

import numpy as np
import pytest

from rowfold.llm import queries
from rowfold.llm.classifier import QualityTrainer, log_count_ratios, ngram_features
from rowfold.llm.linear import fit_hinge, fit_sigmoid, sigmoid
from tests.llm.texts import (
    documents,
    make_df,
    generate_words,
    text_of,
    with_conflicting_columns,
)
from tests.results import collect_by_key, collect_rows, table

LABELS_SCHEMA = "doc_id bigint, label int"

# Every third text is a synthetic low-quality example.
TEXTS = [
    ("!! " if seed % 3 == 0 else " ").join(generate_words(seed, 40))
    for seed in range(90)
]
TRAINING_LABELS = [(seed, int(seed % 3 > 0)) for seed in range(60)]


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(40, 2))
    is_positive = features @ [1, -0.5] + rng.normal(0.3, 0.6, 40) > 0

    def objective(models):
        margins = np.where(is_positive, 1, -1) * (
            models[:, :2] @ features.T + models[:, 2:]
        )
        return (models**2).sum(axis=1) / 2 + 0.5 * np.maximum(1 - margins, 0).sum(
            axis=1
        )

    vectors = [(np.arange(2), row) for row in features]
    weights, bias = fit_hinge(
        vectors, is_positive, 2, cost=0.5, tolerance=1e-6, most_passes=5000
    )
    grid = np.stack(np.meshgrid(*[np.linspace(-2, 2, 61)] * 3), axis=-1).reshape(-1, 3)
    assert objective(np.array([[*weights, bias]]))[0] <= objective(grid).min() + 1e-6


def test_calibration_recovers_known_sigmoid_and_clamps_negative_slope():
    rng = np.random.default_rng(2)
    margins = rng.normal(size=20_000)
    is_positive = rng.random(20_000) < sigmoid(3 * margins - 1)
    assert fit_sigmoid(margins, is_positive) == pytest.approx((3, -1), abs=0.15)
    assert fit_sigmoid(-margins, is_positive)[0] == 0


@pytest.fixture(scope="module")
def model(spark):
    labels_df = make_df(
        spark,
        [*TRAINING_LABELS, (0, 1), (1, None), (70, None), (None, 0)],
        LABELS_SCHEMA,
    )
    docs_df = with_conflicting_columns(documents(spark, TEXTS), "label good draw")
    return QualityTrainer(sample_rows=45).fit(docs_df, labels_df)


def test_log_count_ratios_use_all_labelled_texts(model):
    counts = np.zeros((2, 1 << 18))
    for doc_id, label in TRAINING_LABELS:
        counts[label, ngram_features(TEXTS[doc_id].encode(), 18)] += 1
    assert np.allclose(model.ratios, log_count_ratios(counts, 1.0))


def test_fit_is_independent_of_partitioning_and_join_strategy(
    spark, model, monkeypatch
):
    monkeypatch.setattr("rowfold.llm.classifier._MOST_BROADCAST_LABELS", 0)
    docs_df = documents(spark, TEXTS).repartition(3)
    refit_model = QualityTrainer(sample_rows=45).fit(
        docs_df, make_df(spark, TRAINING_LABELS, LABELS_SCHEMA)
    )
    assert (
        np.array_equal(refit_model.weights, model.weights)
        and refit_model.bias == model.bias
    )


@pytest.mark.parametrize(
    ("rows", "size", "fitted"), [(40, 10**6, 40), (10**6, 300, 30)]
)
def test_training_sample_respects_row_and_byte_limits(
    spark, monkeypatch, rows, size, fitted
):
    fit_spy = Mock(wraps=fit_hinge)
    monkeypatch.setattr("rowfold.llm.classifier.fit_hinge", fit_spy)
    docs_df = documents(spark, (f"text {n % 500:05d}" for n in range(1000)))
    labels_df = make_df(spark, ((n, n % 2) for n in range(1000)), LABELS_SCHEMA)
    QualityTrainer(sample_rows=rows, sample_bytes=size).fit(docs_df, labels_df)
    assert max(len(call.args[0]) for call in fit_spy.call_args_list) == fitted


def test_filters_unseen_low_quality_texts_and_preserves_columns(spark, model):
    docs_df = with_conflicting_columns(documents(spark, TEXTS), "score").filter(
        "doc_id >= 60"
    )
    assert collect_rows(model.keep(docs_df, 0.7)) == collect_rows(
        docs_df.filter("doc_id % 3 > 0")
    )


def test_scores_null_blank_and_long_texts(spark, model):
    long_text = text_of(generate_words(99, 100) * 2000)
    texts = [None, "", " ", long_text, long_text, f"{long_text} {TEXTS[0]}"]
    docs_df = documents(spark, texts, [None, 1, 2, 3, 3, 4])
    scores = [
        row["score"]
        for row in collect_rows(model.score(with_conflicting_columns(docs_df, "score")))
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2] and scores[3] == scores[4] > scores[5]


@pytest.mark.parametrize(
    ("texts", "known", "score"), [([], [], 0.5), (TEXTS, TRAINING_LABELS[1:3], 0.75)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, texts, known, score):
    model = QualityTrainer().fit(
        documents(spark, texts), make_df(spark, known, LABELS_SCHEMA)
    )
    scored = collect_rows(model.score(documents(spark, TEXTS[:2])))
    assert [row["score"] for row in scored] == pytest.approx([score] * 2)
    assert model.keep(documents(spark, TEXTS), 0.9).count() == len(TEXTS)


def test_query_is_accurate_on_held_out_labels(spark, generated):
    scored = collect_by_key(queries.quality_classifier(spark, generated), "doc_id")
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.7)
    held_out = [
        row for row in table(generated, "labels") if scored[row["doc_id"]]["held_out"]
    ]
    for quality in (0, 1):
        predicted = [
            scored[h["doc_id"]]["predicted"]
            for h in held_out
            if h["quality"] == quality
        ]
        assert predicted.count(quality) >= 0.9 * len(predicted)

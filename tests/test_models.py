"""Tests for trained models against NumPy reference implementations and held-out data."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.compare import run_sql
from tests.rows import at, make_candle_rows, collect_sorted, frame, collect_dicts, write
from tickloom.jobs import models as jobs
from tickloom.models.clusters import assign_clusters
from tickloom.models.forecasts import fit_profitability_classifier
from tickloom.models.wording import prepare_labelled_comments
from tickloom.plans import models, patterns_sql
from tickloom.sources import schemas
from tickloom.sources.inputs import table_path

ORDER = ["pair", "window_start"]


def reference_patterns(data_dir: str, candles_query: str) -> pd.DataFrame:
    return (
        run_sql(data_dir, patterns_sql.patterns(candles_query))
        .to_pandas()
        .sort_values(ORDER)
    )


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(ORDER)


def reference_roc_auc(labels, scores) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    positives = int(np.sum(labels))
    return (
        (ranks[np.asarray(labels)].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(ranks) - positives)
    )


@pytest.fixture(scope="module")
def ridge_forecast(sample_dir) -> np.ndarray:
    train, test = (
        reference_patterns(sample_dir, query)
        for query in (patterns_sql.TRAIN_CANDLES, patterns_sql.TEST_CANDLES)
    )
    x = np.vstack(train.vector).astype(float)
    y = train.outcome_pct.to_numpy()
    centred = x - x.mean(axis=0)
    weights = np.linalg.solve(
        centred.T @ centred / len(x) + 0.01 * np.eye(12), centred.T @ y / len(x)
    )
    return (np.vstack(test.vector) - x.mean(axis=0)) @ weights + y.mean()


def test_forecast_matches_closed_form_ridge_solution(spark, sample_dir, ridge_forecast):
    predicted = to_sorted_pandas(
        models.outcome_regression(spark, sample_dir)
    ).predicted_pct
    np.testing.assert_allclose(predicted, ridge_forecast, rtol=0, atol=2e-6)


def test_classifier_auc_is_comparable_to_ridge_baseline(
    spark, sample_dir, ridge_forecast, tmp_path
):
    evaluation = jobs.train_profit_model(
        spark, table_path(sample_dir, "candles"), str(tmp_path)
    )
    predictions = to_sorted_pandas(evaluation.predictions)
    auc = reference_roc_auc(predictions.profitable, predictions.probability)
    assert auc >= reference_roc_auc(predictions.profitable, ridge_forecast) - 0.03
    assert evaluation.report.first().estimated_auc == pytest.approx(auc, abs=1e-3)
    assert collect_sorted(
        models.profitable_pattern_classifier(spark, sample_dir)
    ) == collect_sorted(evaluation.predictions)


def test_classifier_converges_to_near_zero_gradient(spark, sample_dir):
    training_data = run_sql(sample_dir, patterns_sql.BUILD_PATTERN_INDEX).select(
        ["vector", "outcome_pct"]
    )
    model = fit_profitability_classifier(
        spark.createDataFrame(training_data), 0.1, penalty=0.002
    )
    vectors = np.vstack(training_data["vector"].to_pylist())
    weights = np.array(model.weights)
    errors = 1 / (1 + np.exp(-vectors @ weights - model.intercept)) - (
        training_data["outcome_pct"].to_numpy() > 0.1
    )
    assert np.abs(errors @ vectors / len(errors) + 0.002 * weights).max() < 1e-5


def test_models_return_neutral_predictions_without_training_patterns(spark, tmp_path):
    history = write(
        tmp_path / "c.parquet",
        schemas.STORED_CANDLES,
        make_candle_rows([100] * 351 + list(range(100, 249))),
    )
    assert (
        collect_sorted(
            jobs.train_outcome_model(spark, history, f"{tmp_path}/a").predictions,
            "predicted_pct",
        )
        == [(0,)] * 30
    )
    assert (
        collect_sorted(
            jobs.train_profit_model(spark, history, f"{tmp_path}/b").predictions,
            "probability",
        )
        == [(0.5,)] * 30
    )


def test_clusters_match_reference_k_means(spark, sample_dir):
    patterns_pdf = reference_patterns(sample_dir, patterns_sql.USABLE_CANDLES)
    vectors = np.vstack(patterns_pdf.vector).astype(float)
    centroids = vectors[[j * len(vectors) // 16 for j in range(16)]]
    for _ in range(10):
        assignments = (
            np.square(vectors[:, None, :] - centroids).sum(axis=2).argmin(axis=1)
        )
        centroids = np.array(
            [vectors[assignments == j].mean(axis=0) for j in range(16)]
        )

    clusters = collect_dicts(models.pattern_clusters(spark, sample_dir))
    assert len(clusters) == 16
    for cluster in clusters:
        members = patterns_pdf[assignments == cluster["cluster_id"]]
        assert (cluster["patterns"], cluster["pairs"]) == (
            len(members),
            members.pair.nunique(),
        )
        assert cluster["centre"] == pytest.approx(
            centroids[cluster["cluster_id"]], abs=1e-7
        )
        assert cluster["mean_outcome_pct"] == pytest.approx(members.outcome_pct.mean())
        assert cluster["profitable_share"] == pytest.approx(
            (members.outcome_pct > 0.1).mean()
        )


def test_centroid_ties_resolve_to_lowest_cluster_id(spark):
    rows = [
        ("A", at(60 * i), None, vector)
        for i, vector in enumerate([[1.0, -1.0], [-1.0, 1.0]])
    ]
    assert collect_sorted(
        assign_clusters(frame(spark, schemas.PATTERNS, rows), iterations=2),
        "cluster_id",
    ) == [(0,), (8,)]


def test_sentiment_classifier_beats_majority_class_baseline_on_held_out_data(
    spark, sample_dir
):
    comments = models.sentiment_classifier(spark, sample_dir)
    held_out = collect_sorted(
        comments.where("NOT is_train AND label <> 'Unknown'"), "label", "predicted"
    )
    majority_count = Counter(label for label, _ in held_out).most_common(1)[0][1]
    assert sum(
        label == predicted for label, predicted in held_out
    ) > majority_count + 0.2 * len(held_out)
    assert set(collect_sorted(comments, "predicted")) == {
        ("Bullish",),
        ("Bearish",),
        ("Neutral",),
    }


def test_sentiment_model_has_no_label_or_temporal_leakage(spark, tmp_path):
    # These comments are synthetic test data.
    texts = {
        0: "Sentiment: Bearish\nA-USD sank",
        10: "SENTIMENT: up\nDéjà vu",
        70: "Sentiment: Neutral\ncalm",
    }
    texts |= {70.000001: "Sentiment: Bullish\ncalm", 100: "Sentiment: Bullish\nsank"}
    rows = [
        (i, "A-USD", at(second), text) for i, (second, text) in enumerate(texts.items())
    ]
    prepared = collect_sorted(
        prepare_labelled_comments(frame(spark, schemas.NARRATIVES, rows)),
        "ts",
        "is_train",
        "words",
    )
    assert [row[1] for row in prepared] == [True, False, True, False, False]
    assert [row[2] for row in prepared] == [
        ["sank"],
        ["déjà", "vu"],
        ["calm"],
        ["calm"],
        ["sank"],
    ]

    evaluation = jobs.train_sentiment_model(
        spark, write(tmp_path / "n.parquet", schemas.NARRATIVES, rows), tmp_path
    )
    assert [
        row[1] for row in collect_sorted(evaluation.predictions, "ts", "predicted")[3:]
    ] == ["Neutral", "Bearish"]
    assert collect_sorted(evaluation.report) == [(2, 0.0)]

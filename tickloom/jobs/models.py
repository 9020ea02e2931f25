"""Training jobs. Each saves its model, scores with the reloaded copy and reports metrics on held-out data."""

import uuid
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tickloom.functions.numbers import double
from tickloom.models import forecasts, wording
from tickloom.models.clusters import assign_clusters, describe_clusters
from tickloom.models.forecasts import LinearModel
from tickloom.operators.patterns import PATTERN_KEY, TrainTestSplit
from tickloom.session import checkpoint
from tickloom.settings import MatchingConfig, PatternConfig
from tickloom.sources import schemas
from tickloom.sources.candle_store import PatternTable, read_candle_files
from tickloom.sources.inputs import Location, read_source
from tickloom.sources.tables import SnapshotTable, export_json

_CLUSTERED_SCHEMA = "pair STRING, window_start TIMESTAMP, cluster_id INT, vector ARRAY<FLOAT>, outcome_pct DOUBLE"


@dataclass(frozen=True)
class Evaluation:
    predictions: DataFrame
    report: DataFrame


def _save_and_reload(
    spark: SparkSession, output: str, model: LinearModel, cutoff: Column
) -> LinearModel:
    weights_sql = f"CAST(array({', '.join(map(double, model.weights))}) AS ARRAY<DOUBLE>) AS weights"
    model_df = spark.sql(
        f"SELECT {double(model.intercept)} AS intercept, {weights_sql}, {double(model.baseline)} AS baseline"
    )
    saved_row = export_json(
        model_df.withColumn("cutoff", cutoff), f"{output}/model"
    ).first()
    return LinearModel(
        saved_row.intercept, tuple(saved_row.weights), saved_row.baseline
    )


def train_outcome_model(
    spark: SparkSession,
    candles: str,
    output: str,
    penalty: float = 0.01,
    shape: PatternConfig = PatternConfig(),
) -> Evaluation:
    """Train a regressor on pattern outcomes, and compare its test MSE with a baseline that predicts the mean."""
    split = TrainTestSplit(read_candle_files(spark, candles), shape)
    model = _save_and_reload(
        spark,
        output,
        forecasts.fit_outcome_regressor(split.train_patterns, penalty),
        split.cutoff,
    )
    predictions = split.test_patterns.select(
        *PATTERN_KEY, "outcome_pct", model.score().alias("predicted_pct")
    )
    metrics = predictions.selectExpr(
        "count(*) AS test_patterns",
        "avg(pow(outcome_pct - predicted_pct, 2)) AS mean_squared_error",
        f"avg(pow(outcome_pct - {double(model.baseline)}, 2)) AS baseline_mean_squared_error",
    )
    return Evaluation(predictions, export_json(metrics, f"{output}/report"))


def train_profit_model(
    spark: SparkSession,
    candles: str,
    output: str,
    min_gain_pct: float = MatchingConfig.min_gain_pct,
    shape: PatternConfig = PatternConfig(),
) -> Evaluation:
    """Train a classifier to predict the probability that a pattern is profitable, and report its test ROC AUC."""
    split = TrainTestSplit(read_candle_files(spark, candles), shape)
    model = _save_and_reload(
        spark,
        output,
        forecasts.fit_profitability_classifier(split.train_patterns, min_gain_pct),
        split.cutoff,
    )
    label = expr(forecasts.is_profitable(min_gain_pct)).alias("profitable")
    predictions = split.test_patterns.select(
        *PATTERN_KEY, label, model.probability().alias("probability")
    )
    return Evaluation(
        predictions,
        export_json(forecasts.area_under_roc(predictions), f"{output}/report"),
    )


def train_sentiment_model(
    spark: SparkSession, narratives: Location, output: str
) -> Evaluation:
    """Train a sentiment classifier on the text of earlier comments, and report its accuracy on later ones."""
    comments = checkpoint(
        wording.prepare_labelled_comments(
            read_source(spark, narratives, schemas.NARRATIVES)
        )
    )
    labels = wording.get_training_labels(comments)
    model = None
    if labels:
        path = f"{output}/weights/{uuid.uuid4().hex}"
        wording.fit_sentiment_classifier(comments, labels).save(path)
        metadata = spark.sql("SELECT :path AS path", {"path": path}).withColumn(
            "labels", lit(labels)
        )
        path, labels = export_json(metadata, f"{output}/model").first()
        model = NaiveBayesModel.load(path)
    predictions = wording.predict_sentiment(comments, model, labels).drop("words")
    held_out = predictions.filter("NOT is_train AND label <> 'Unknown'")
    accuracy = held_out.selectExpr(
        "count(*) AS held_out_comments", "avg(int(predicted = label)) AS accuracy"
    )
    return Evaluation(predictions, export_json(accuracy, f"{output}/report"))


def cluster_patterns(
    spark: SparkSession,
    index: str,
    output: str,
    clusters: int = 16,
    iterations: int = 10,
    min_gain_pct: float = MatchingConfig.min_gain_pct,
) -> DataFrame:
    """Write the cluster assignment of every indexed pattern, and return a summary of each cluster."""
    patterns = (
        PatternTable(spark, index)
        .require()
        .select(*PATTERN_KEY, "vector", "outcome_pct")
    )
    table = SnapshotTable(spark, output, _CLUSTERED_SCHEMA)
    table.replace(assign_clusters(patterns, clusters, iterations))
    sample_row = patterns.select("vector").first()
    return describe_clusters(
        table.read(), len(sample_row.vector) if sample_row else 1, min_gain_pct
    )

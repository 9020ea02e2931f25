"""Queries that train a model and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import models
from tickloom.jobs.index import build_index
from tickloom.session import new_working_dir
from tickloom.sources.inputs import table_path


def pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the price patterns and summarize each cluster's forward outcomes."""
    work_dir = new_working_dir(spark, "clusters")
    build_index(spark, table_path(data_dir, "candles"), f"{work_dir}/index")
    return models.cluster_patterns(spark, f"{work_dir}/index", f"{work_dir}/clusters")


def outcome_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression on the training patterns and predict each test pattern's outcome."""
    work_dir = new_working_dir(spark, "outcome-model")
    return models.train_outcome_model(
        spark, table_path(data_dir, "candles"), work_dir
    ).predictions


def profitable_pattern_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier on the training patterns and predict each test pattern's probability of a subsequent gain."""
    work_dir = new_working_dir(spark, "profit-model")
    return models.train_profit_model(
        spark, table_path(data_dir, "candles"), work_dir
    ).predictions


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each comment's sentiment using only its text."""
    work_dir = new_working_dir(spark, "sentiment-model")
    return models.train_sentiment_model(
        spark, table_path(data_dir, "narratives"), work_dir
    ).predictions

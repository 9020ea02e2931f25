"""Text-based sentiment classification for comments whose sentiment line cannot be parsed."""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, get, lit

from tickloom.operators.commentary import with_sentiment
from tickloom.operators.decisions import get_latest_revisions

NUM_HASH_FEATURES = 2**14
TRAIN_PERCENT = 70
DEFAULT_SENTIMENT = "Neutral"


def prepare_labelled_comments(narratives: DataFrame) -> DataFrame:
    """Return the latest revision of each comment with its ``label``, ``is_train`` flag and tokenised ``words``.

    The training set is the labelled comments from the early part of the time range. Lines that mention
    sentiment are removed to prevent label leakage. The pair's name is also removed.
    """
    time_range = narratives.selectExpr(
        "struct(min(unix_micros(ts)) AS first, max(unix_micros(ts)) AS last)"
    ).scalar()
    in_train_period = f"(unix_micros(ts) - span.first) * 100BD <= (span.last - span.first) * {TRAIN_PERCENT}BD"
    lines_sql = r"filter(split(lower(narrative), r'\n'), line -> NOT contains(line, 'sentiment'))"
    comments = with_sentiment(get_latest_revisions(narratives)).withColumn(
        "span", time_range
    )
    return comments.selectExpr(
        "pair",
        "ts",
        "sentiment AS label",
        f"sentiment <> 'Unknown' AND {in_train_period} AS is_train",
        rf"regexp_extract_all(replace(array_join({lines_sql}, ' '), lower(pair), ' '), r'\p{{L}}+', 0) AS words",
    )


def _with_features(comments: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    ).transform(comments)


def get_training_labels(comments: DataFrame) -> list[str]:
    """Return the distinct training labels in class index order."""
    return (
        comments.filter("is_train")
        .selectExpr("sort_array(collect_set(label))")
        .first()[0]
    )


def fit_sentiment_classifier(comments: DataFrame, labels: list[str]) -> NaiveBayesModel:
    """Fit Naive Bayes on hashed words. Training only sums counts, so it is single-pass and deterministic."""
    label_index = array_position(lit(labels), col("label")) - 1
    return NaiveBayes().fit(
        _with_features(comments.filter("is_train")).select(
            "features", label_index.alias("label")
        )
    )


def predict_sentiment(
    comments: DataFrame, model: NaiveBayesModel | None, labels: list[str]
) -> DataFrame:
    """Add the ``predicted`` sentiment, defaulting to neutral if there is no model."""
    if model is None:
        return comments.withColumn("predicted", lit(DEFAULT_SENTIMENT))
    predictions = (
        model.setRawPredictionCol("")
        .setProbabilityCol("")
        .transform(_with_features(comments))
    )
    return predictions.select(
        *comments.columns, get(lit(labels), expr("int(prediction)")).alias("predicted")
    )

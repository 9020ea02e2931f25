"""Linear models that predict pattern outcomes, as low-cost alternatives to nearest-neighbour search."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr, lit

from tickloom.functions import vectors
from tickloom.functions.numbers import double

# Partial sums are merged in nondeterministic order, so weights are rounded to keep reruns reproducible.
WEIGHT_DECIMALS = 7
# Training stops when the relative loss improvement falls below this value, regardless of the iteration count.
TOLERANCE = 1e-7


@dataclass(frozen=True)
class LinearModel:
    """A linear model over pattern vectors. ``baseline`` is the mean label of the training patterns."""

    intercept: float = 0.0
    weights: tuple[float, ...] = ()
    baseline: float = 0.0

    def score(self) -> Column:
        return (
            vectors.dot_product("vector", self.weights) + self.intercept
            if self.weights
            else lit(self.intercept)
        )

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.score()))


def _prepare_training_data(patterns: DataFrame, label_sql: str) -> DataFrame:
    return patterns.select(
        array_to_vector("vector").alias("features"),
        expr(f"double({label_sql}) AS label"),
    )


def _to_linear_model(
    model: LinearRegressionModel | LogisticRegressionModel, baseline: float
) -> LinearModel:
    weights = tuple(
        round(float(weight), WEIGHT_DECIMALS) for weight in model.coefficients.toArray()
    )
    return LinearModel(round(model.intercept, WEIGHT_DECIMALS), weights, baseline)


def fit_outcome_regressor(patterns: DataFrame, penalty: float = 0.01) -> LinearModel:
    """Fit a ridge regression, minimising mean squared error plus ``penalty`` times the sum of squared weights."""
    mean, stddev = patterns.selectExpr(
        "coalesce(avg(outcome_pct), 0D)", "stddev_pop(outcome_pct)"
    ).first()
    if not stddev:
        return LinearModel(mean, (), mean)
    # MLlib divides the penalty by the label's standard deviation.
    ridge = LinearRegression(
        solver="normal", standardization=False, regParam=penalty * stddev
    )
    return _to_linear_model(
        ridge.fit(_prepare_training_data(patterns, "outcome_pct")), mean
    )


def is_profitable(min_gain_pct: float) -> str:
    return f"outcome_pct > {double(min_gain_pct)}"


def fit_profitability_classifier(
    patterns: DataFrame, min_gain_pct: float, penalty: float = 0.002
) -> LinearModel:
    """Fit a logistic regression for gains above ``min_gain_pct``. With no training data, the model predicts 0.5."""
    label_sql = is_profitable(min_gain_pct)
    total, positives = patterns.selectExpr("count(*)", f"count_if({label_sql})").first()
    if positives in (0, total):
        return LinearModel(
            math.log((positives + 1) / (total - positives + 1)),
            (),
            positives / max(total, 1),
        )
    logistic = LogisticRegression(
        standardization=False, regParam=penalty, maxIter=2**31 - 1, tol=TOLERANCE
    )
    return _to_linear_model(
        logistic.fit(_prepare_training_data(patterns, label_sql)), positives / total
    )


def area_under_roc(predictions: DataFrame, num_bins: int = 10_000) -> DataFrame:
    """Return one row with the ROC AUC of ``probability`` against ``profitable``, null if either class is missing.

    The result is approximate, since probabilities in the same histogram bin are treated as ties.
    """
    histogram = predictions.groupBy(
        expr(f"floor(probability * {num_bins}) AS bin")
    ).agg(
        expr("double(count_if(profitable)) AS gains"),
        expr("double(count_if(NOT profitable)) AS others"),
    )
    ranked = histogram.selectExpr(
        "*", "sum(others) OVER (ORDER BY bin) - others / 2 AS outranked"
    )
    return ranked.selectExpr(
        "try_divide(sum(gains * outranked), sum(gains) * sum(others)) AS estimated_auc"
    )

"""Regression models that are fitted with Spark ML and applied as plain column expressions."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, cos, exp, lit, radians, sin, zeroifnull

from civicflow.sources.scratch import materialize

# Default boundary between the training and holdout periods.
DEFAULT_CUTOFF = datetime(2025, 10, 3, tzinfo=UTC)

# Floating-point sums across partitions vary in their last digits between runs. Rounding the
# coefficients keeps predictions reproducible.
_SIGNIFICANT_DIGITS = 5


def fit_linear(
    training_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    ridge: float = 1e-4,
) -> Column:
    """Fit a ridge regression and return its prediction of ``label`` as a column.

    Null features are treated as 0. The prediction is 0 if there are no training rows.
    """
    examples_df = _build_training_examples(training_df, features, label)
    min_label, max_label = examples_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lit(min_label or 0.0)
    model = LinearRegression(
        solver="normal", regParam=ridge * (max_label - min_label)
    ).fit(examples_df)
    return _weighted_sum(features, model.coefficients, model.intercept)


def fit_logistic(
    training_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    ridge: float = 1e-4,
) -> Column:
    """Fit a logistic regression and return the probability that ``label`` is true as a column.

    Null features are treated as 0. The probability is 0 if there are no training rows.
    """
    examples_df = _build_training_examples(training_df, features, label)
    min_label, max_label = examples_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lit(min_label or 0.0)
    model = LogisticRegression(regParam=ridge, maxIter=25).fit(examples_df)
    return 1 / (1 + exp(-_weighted_sum(features, model.coefficients, model.intercept)))


def daily_fourier_features(hour: Column, harmonics: int = 2) -> list[Column]:
    """Return Fourier terms for the hour of day. Two harmonics can fit morning and evening peaks."""
    angles = [radians(hour * 15 * (harmonic + 1)) for harmonic in range(harmonics)]
    return [trig_fn(angle) for angle in angles for trig_fn in (sin, cos)]


def _build_training_examples(
    training_df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    feature_array = array(*(zeroifnull(feature).cast("double") for feature in features))
    examples_df = training_df.select(
        feature_array.alias("values"), label.cast("double").alias("label")
    )
    return materialize(examples_df).select(
        array_to_vector(col("values")).alias("features"), "label"
    )


def _weighted_sum(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    terms = (
        zeroifnull(feature) * _round_coefficient(weight)
        for feature, weight in zip(features, weights)
    )
    return sum(terms, lit(_round_coefficient(intercept)))


def _round_coefficient(coefficient: float) -> float:
    return float(f"{coefficient:.{_SIGNIFICANT_DIGITS}g}")

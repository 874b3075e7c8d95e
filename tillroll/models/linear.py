"""Linear models, trained with MLlib and applied as plain column expressions.

Features and labels are SQL expressions, so predictions work on any DataFrame with the same columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans.scratch import checkpoint


def predicted_probability(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression and return P(label), or a smoothed base rate for single-class data."""
    examples = _build_weighted_examples(train_df, features, label)
    num_examples, num_positives = (
        examples.selectExpr("sum(weight)", "sum(weight * label)").fillna(0).first()
    )
    if num_positives in (0, num_examples):
        return F.lit((num_positives + 1) / (num_examples + 2))
    estimator = LogisticRegression(
        weightCol="weight", regParam=_compute_ridge_penalty(num_examples), tol=1e-5
    )
    return 1 / (1 + F.exp(-_build_margin_expr(estimator.fit(examples), features)))


def predicted_value(train_df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a linear regression and return its prediction, or null if the label has no variance."""
    examples = _build_weighted_examples(train_df, features, label)
    num_examples, has_variance = examples.selectExpr(
        "sum(weight)", "min(label) < max(label)"
    ).first()
    if not has_variance:
        return F.lit(None).cast("double")
    estimator = LinearRegression(
        weightCol="weight", regParam=_compute_ridge_penalty(num_examples)
    )
    return _build_margin_expr(estimator.fit(examples), features)


def _build_weighted_examples(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Deduplicate training examples, weighting each by its number of occurrences."""
    feature_cols = [f"x{i}" for i in range(len(features))]
    feature_exprs = [
        f"double({feature}) AS {name}" for feature, name in zip(features, feature_cols)
    ]
    examples = df.selectExpr(*feature_exprs, f"double({label}) AS label")
    weighted = examples.groupBy(*examples.columns).agg(F.expr("count(*) AS weight"))
    vector = array_to_vector(F.array(*feature_cols)).alias("features")
    return checkpoint(weighted.select(vector, "label", "weight"))


def _compute_ridge_penalty(num_examples: int) -> float:
    """Return an L2 penalty equivalent to ten examples, stabilizing small fits but not biasing large ones."""
    return 10 / num_examples


def _build_margin_expr(
    model: LogisticRegressionModel | LinearRegressionModel, features: Sequence[str]
) -> Column:
    weights = model.coefficients.toArray().tolist()
    terms = (
        f"{weight!r}D * double({feature})" for weight, feature in zip(weights, features)
    )
    return F.expr(" + ".join(terms)) + model.intercept

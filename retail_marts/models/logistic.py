"""Logistic regression, returned as a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from retail_marts.functions.frames import create_local_df, persisted, union_by_name


def fit_logistic(
    examples: DataFrame, features: Sequence[Column], positives: Column, trials: Column
) -> Column:
    """Fit a logistic regression on `positives` out of `trials` per row and return a probability expression.

    Iteratively reweighted least squares (IRLS) converges in a few passes over the data. Neutral
    pseudo-observations act as a weak prior, which keeps the coefficients finite with a single class,
    a constant feature or empty input.
    """
    observed = examples.select(
        array(*(feature.cast("double") for feature in features)).alias("values"),
        (positives / trials).alias("label"),
        trials.cast("double").alias("weight"),
    )
    prior_vectors = [
        [float(axis == index) for index in range(len(features))]
        for axis in range(-1, len(features))
    ]
    prior = create_local_df(
        examples.sparkSession,
        [(vector, 0.5, 0.5) for vector in prior_vectors],
        observed.schema,
    )
    train_df = union_by_name(observed, prior).select(
        array_to_vector(col("values")).alias("features"), "label", "weight"
    )
    with persisted(train_df):
        model = GeneralizedLinearRegression(
            family="binomial", weightCol="weight", tol=1e-4
        ).fit(train_df)

    # Round off floating-point noise from the task aggregation order so that scores are reproducible.
    coefficients = [round(float(coef), 8) for coef in model.coefficients]
    terms = (
        coef * feature.cast("double")
        for coef, feature in zip(coefficients, features, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, 8)))))

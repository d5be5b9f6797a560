"""Logistic regression on pre-aggregated training examples."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, expr, lit

from dimhist.sources.scratch import materialize


def fit_logistic_regression(
    label_counts: DataFrame, features: Sequence[Column]
) -> Column:
    """Fit a model and return the predicted probability as an expression over the same ``features``.

    ``label_counts`` has one row per combination of feature values, with label weights ``n_yes`` and
    ``n_no``. Pre-aggregating is lossless and lets the optimizer iterate over a few rows instead of
    every example. If only one class is present, the result is the smoothed positive rate.
    """
    feature_vector = array_to_vector(
        array(*(feature.cast("double") for feature in features))
    )
    weighted_labels = expr(
        "posexplode(array(double(n_no), double(n_yes))) AS (label, weight)"
    )
    training_df = materialize(
        label_counts.select(feature_vector.alias("features"), weighted_labels).where(
            "weight > 0"
        )
    )
    weight_by_label = dict(training_df.groupBy("label").sum("weight").collect())
    total_weight = sum(weight_by_label.values())
    if len(weight_by_label) < 2:
        return lit((weight_by_label.get(1, 0.0) + 0.5) / (total_weight + 1))

    # The L2 penalty is equivalent to a standard normal prior on each standardized coefficient.
    model = LogisticRegression(
        weightCol="weight", regParam=1 / total_weight, tol=1e-5
    ).fit(training_df)
    terms = (
        feature.cast("double") * float(coefficient)
        for feature, coefficient in zip(features, model.coefficients)
    )
    log_odds = sum(terms, lit(model.intercept))
    # Round for reproducibility: the last digits depend on the summation order across tasks.
    return F.round(1 / (1 + exp(-log_odds)), 6)

"""Estimation of a positive measure, such as pay, from hierarchical group medians."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, expr, grouping_id, lit, log

from dimhist.operators.joins import join_null_safe
from dimhist.operators.summaries import summarize_frequencies
from dimhist.sources.scratch import materialize

# The finest groups are small and noisy, and one bad value can be their median, so shrink them towards the
# parent group. A group of n rows has weight n^2 / (n^2 + _PRIOR_WEIGHT): 3% with one row, 77% with ten.
_PRIOR_WEIGHT = 30
# Histogram bins per unit on the natural log scale.
_STEPS = 1000


def estimate_by_group_median(
    training_df: DataFrame,
    target_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Return ``target_df`` with an estimate of ``value_col``, null only if ``training_df`` has no values.

    The estimate is based on the median of the training rows that match the longest prefix of
    ``group_cols``, ordered from most to least informative. The median minimizes absolute error and is
    robust to outliers in a raw feed. The training data is scanned once to build a histogram.
    """
    log_bin = F.round(log(value_col) * _STEPS).cast("int").alias("_step")
    histogram = training_df.groupBy(*group_cols, log_bin).agg(
        expr("count(*) AS _count")
    )
    prefix_length = (len(group_cols) - bit_count(grouping_id())).alias("_length")
    prefixes = [list(group_cols[:size]) for size in range(len(group_cols), -1, -1)]
    groups = histogram.groupingSets(
        [[*prefix, "_step"] for prefix in prefixes], *group_cols, "_step"
    )
    medians = summarize_frequencies(
        groups.agg(prefix_length, expr("sum(_count) AS _count")),
        ["_length", *group_cols],
        "_step",
        "_count",
    )
    medians = materialize(medians)

    estimates = target_df.withColumn("_parent", lit(None).cast("double"))
    for prefix in prefixes[1:-1]:
        level_medians = medians.where(f"_length = {len(prefix)}").select(
            *prefix, "median"
        )
        estimates = join_null_safe(estimates, level_medians, prefix, "left")
        estimates = estimates.withColumn("_parent", coalesce("_parent", "median")).drop(
            "median"
        )
    global_median = medians.where("_length = 0").select("median").scalar()
    estimates = estimates.withColumn("_parent", coalesce("_parent", global_median))
    leaf_medians = medians.where(f"_length = {len(group_cols)}").select(
        *group_cols, "median", "n_values"
    )
    adjustment = f"nvl((median - _parent) * pow(n_values, 2) / (pow(n_values, 2) + {_PRIOR_WEIGHT}), 0)"
    estimate = expr(f"exp((_parent + {adjustment}) / {_STEPS})").alias(output_col)
    return join_null_safe(estimates, leaf_medians, group_cols, "left").select(
        *target_df.columns, estimate
    )

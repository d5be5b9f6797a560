"""Predict each member's probability of getting a new version soon. The sum estimates dimension growth."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    floor,
    log1p,
    months_between,
)

from dimhist.functions.columns import all_not_null
from dimhist.functions.dates import add_months, interval_contains, moment
from dimhist.models.logistic import fit_logistic_regression


def predict_change_risk(
    dimension: DataFrame, keys: Sequence[str], cutoff: date, months: int
) -> DataFrame:
    """Return each member known at ``cutoff`` with its ``risk`` of getting a new version within ``months``.

    The model trains on features from ``months`` earlier, whose labels are known by the cutoff. To avoid
    leakage it uses no later data and no attributes, since Type 1 values are overwritten retroactively.
    ``n_versions`` is as of the cutoff; ``changed`` is the actual outcome, as far as the stored history shows.
    """
    training_df = _build_member_features(
        dimension, keys, add_months(cutoff, -months), cutoff, months
    )
    label_counts = training_df.groupBy("n_versions", "_age", "_recent", "_lapsed").agg(
        expr("count_if(changed) AS n_yes"), expr("count_if(NOT changed) AS n_no")
    )
    # Counts grow as the dimension ages but rates do not, so rates generalize to the later cutoff.
    change_rate = expr(f"ln((n_versions - 0.5) / (_age + {months}))")
    risk = fit_logistic_regression(
        label_counts, [change_rate, log1p("_recent"), col("_lapsed")]
    )
    members = _build_member_features(
        dimension, keys, cutoff, add_months(cutoff, months), months
    )
    return members.select(*keys, "n_versions", "changed", risk.alias("risk"))


def _build_member_features(
    dimension: DataFrame, keys: Sequence[str], cutoff: date, horizon: date, months: int
) -> DataFrame:
    """Compute each member's features as of ``cutoff`` and label whether it ``changed`` by ``horizon``."""
    begin, as_of = col("begin_date"), moment(cutoff)
    is_known = begin <= as_of
    lookback_start = moment(add_months(cutoff, -months))
    members = (
        dimension.where(all_not_null(keys) & (begin <= moment(horizon)))
        .groupBy(*keys)
        .agg(
            count_if(is_known).alias("n_versions"),
            floor(months_between(as_of, F.min(begin))).alias("_age"),
            (
                count_if(is_known & (begin > lookback_start))
                - (F.min(begin) > lookback_start).cast("int")
            ).alias("_recent"),
            (~bool_or(interval_contains(begin, col("end_date"), as_of))).alias(
                "_lapsed"
            ),
            bool_or(~is_known).alias("changed"),
        )
    )
    return members.where("n_versions > 0")

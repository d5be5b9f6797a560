"""Anomaly detection for extracts before they are loaded.

Each run is profiled by its size, its unknown member rate and, per attribute, the null rate, the rate
of change against the dimension and, for numeric types, the median. The baseline is the median and
median absolute deviation across the runs themselves, which is robust to a minority of faulty runs.
Deviations explained by sampling noise in a small run are not flagged.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    log,
    median,
    percentile_approx,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from dimhist.functions.columns import pack_struct
from dimhist.functions.compare import differs
from dimhist.operators.facts import look_up
from dimhist.operators.staging import with_snapshot_date, stage
from dimhist.sources.scratch import materialize
from dimhist.spec import DimensionSpec

# The median absolute deviation of a normal distribution, in standard deviations.
_NORMAL_MAD = 0.6745
# Lower bounds on the standard deviation of ratio and log-scale metrics, for when runs barely vary.
_MIN_RATIO_STDDEV = 0.02
_MIN_LOG_STDDEV = 0.08


def detect_anomalous_runs(
    feed: DataFrame,
    dimension: DataFrame,
    spec: DimensionSpec,
    date_col: str,
    last_load: date,
    threshold: float = 5.0,
) -> DataFrame:
    """Return one row per run date in ``date_col``, with ``n_members``, ``score`` and ``flagged``.

    ``score`` is the run's largest absolute z-score, and ``reasons`` lists the metrics above
    ``threshold``, highest first. A run dated on or before ``last_load`` is flagged as
    ``date_passed`` regardless of its score: it needs a backfill and must not be loaded.
    """
    # Each window partition holds only one row per run date.
    metric_window = Window.partitionBy("measure")
    ratio_noise = f"greatest(sqrt((usual * (1 - usual) + 1 / n_members) / n_members), {_MIN_RATIO_STDDEV})"
    log_noise = f"greatest(1 / sqrt(IF(measure = 'size', exp(usual), n_members)), {_MIN_LOG_STDDEV})"
    scored = (
        _compute_run_metrics(feed, dimension, spec, date_col)
        .withColumn("usual", median("value").over(metric_window))
        .withColumn(
            "spread",
            median(expr("abs(value - usual)")).over(metric_window) / _NORMAL_MAD,
        )
        .withColumn(
            "z",
            expr(
                f"abs(value - usual) / greatest(spread, IF(is_share, {ratio_noise}, {log_noise}))"
            ),
        )
    )
    outliers = f"sort_array(collect_list(IF(z > {threshold}, struct(z, measure), NULL)), false)"
    is_late = f"snapshot_date <= DATE '{last_load}'"
    return scored.groupBy("snapshot_date", "n_members").agg(
        expr("round(max(z), 2) AS score"),
        expr(f"max(z) > {threshold} OR {is_late} AS flagged"),
        expr(
            f"concat_ws(',', IF({is_late}, 'date_passed', NULL), {outliers}.measure) AS reasons"
        ),
    )


def _compute_run_metrics(
    feed: DataFrame, dimension: DataFrame, spec: DimensionSpec, date_col: str
) -> DataFrame:
    """Return one row per run and metric (``measure``), counting each member once per run."""
    staged = stage(
        with_snapshot_date(feed, date_col),
        spec,
        dimension.schema,
        per=["snapshot_date"],
    )
    snapshot_time = col("snapshot_date").cast(dimension.schema["begin_date"].dataType)
    records = staged.select(
        *spec.keys,
        "snapshot_date",
        snapshot_time.alias("_time"),
        pack_struct(spec.attributes).alias("_now"),
    )
    # Compare against the dimension, because the previous run may itself be faulty.
    joined = look_up(
        materialize(records), dimension, spec.keys, "_time", spec.attributes
    )
    is_known = isnotnull("applies")

    def compute_ratio(condition: Column) -> Column:
        return avg(condition.cast("int"))

    ratio_metrics = {"unknown_members": compute_ratio(~is_known)}
    log_metrics = {"size": log(count("*"))}
    for field in spec.fields:
        value = col("_now")[field.target]
        ratio_metrics[f"null:{field.target}"] = compute_ratio(value.isNull())
        is_changed = differs("applies", "_now", [field], dimension.schema)
        ratio_metrics[f"changed:{field.target}"] = compute_ratio(
            when(is_known, is_changed)
        )
        if isinstance(dimension.schema[field.target].dataType, NumericType):
            finite_value = when(
                F.abs(value.cast("double")) < float("inf"), value.cast("double")
            )
            log_metrics[f"median:{field.target}"] = asinh(
                percentile_approx(finite_value, 0.5, 1000)
            )
    metrics = (
        struct(
            lit(name).alias("measure"),
            lit(name in ratio_metrics).alias("is_share"),
            value.alias("value"),
        )
        for name, value in (ratio_metrics | log_metrics).items()
    )
    per_run = joined.groupBy("snapshot_date").agg(
        expr("count(*) AS n_members"), array(*metrics).alias("_all")
    )
    return per_run.select("snapshot_date", "n_members", inline("_all"))

"""Query and reporting views over a dimension's history."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from dimhist.functions.columns import pack_struct, quoted
from dimhist.functions.compare import differs
from dimhist.operators.sequences import last_row, last_non_null, lag_row
from dimhist.operators.upkeep import group_member_histories
from dimhist.spec import DimensionSpec


def filter_by_values(df: DataFrame, **values: Any) -> DataFrame:
    """Filter rows by equality on the given columns. The predicates are pushed down to the file scan."""
    for name, value in values.items():
        df = df.where(col(name) == value)
    return df


def preview_dimension(
    dimension: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows by natural key and version. Each task emits only its local top N."""
    return dimension.orderBy(*keys, "version", "key").limit(limit)


def cluster_by_natural_key(dimension: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by natural key and sort each member's versions, without a global sort.

    A member gains at most one version per load, so its history always fits in one partition.
    """
    return dimension.repartition(*keys).sortWithinPartitions(*keys, "version", "key")


def with_previous_values(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Add structs with the Type 2 values of each version (``_now``) and the previous version (``_before``)."""
    type2_columns = [field.target for field in spec.type2]
    return (
        group_member_histories(dimension, spec.keys)
        .scan(_before=lag_row(type2_columns))
        .rows.withColumn("_now", pack_struct(type2_columns))
    )


def build_change_log(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return one row per version and changed Type 2 ``attribute``, with the old and new values as strings."""
    change_structs = [
        struct(
            lit(field.target).alias("attribute"),
            expr(f"string(_before.{quoted(field.target)}) AS old_value"),
            expr(f"string(_now.{quoted(field.target)}) AS new_value"),
            differs("_before", "_now", [field], dimension.schema).alias("_changed"),
        )
        for field in spec.type2
    ]
    successors = with_previous_values(dimension, spec).where("_before IS NOT NULL")
    change_log = successors.select(
        "key",
        *spec.keys,
        expr("begin_date AS changed_at"),
        inline(array(*change_structs)),
    )
    return change_log.where("_changed").drop("_changed")


def with_current_and_prior(
    dimension: DataFrame,
    keys: Sequence[str],
    attribute: str,
    current_columns: Sequence[str],
) -> DataFrame:
    """Each version with the member's latest values and the value that ``attribute`` had before.

    Adds ``current_<name>`` for each of ``latest``, ``prior_<attribute>``, and ``<attribute>_since``
    for when the present value was taken on.
    """
    value_sql = quoted(attribute)
    previous_value_sql = f"_before.{quoted(attribute)}"
    change_point_sql = f"IF(_before IS NULL OR NOT {previous_value_sql} <=> {value_sql}, struct(begin_date, {previous_value_sql} AS prior), NULL)"
    versions = (
        group_member_histories(dimension, keys)
        .scan(_before=lag_row([attribute]), _latest=last_row(current_columns))
        .scan(_stay=last_non_null(expr(change_point_sql)))
        .rows
    )
    return versions.select(
        *dimension.columns,
        col("_stay.begin_date").alias(f"{attribute}_since"),
        col("_stay.prior").alias(f"prior_{attribute}"),
        *(col("_latest")[name].alias(f"current_{name}") for name in current_columns),
    )


def compute_load_stats(dimension: DataFrame) -> DataFrame:
    """Derive new, versioned and closed row counts per load date from the validity dates, plus the open row total."""
    events = dimension.selectExpr(
        "version",
        "posexplode(array(date(begin_date), date(end_date))) AS (ends, load_date)",
    )
    daily_counts = (
        events.where("load_date IS NOT NULL")
        .groupBy("load_date")
        .agg(
            expr("count_if(ends = 0 AND version <=> 1) AS n_new"),
            expr("count_if(ends = 0 AND NOT version <=> 1) AS n_versioned"),
            expr("count_if(ends = 1) AS n_closed"),
        )
    )
    # An unpartitioned window is safe here: there is at most one row per calendar day.
    running_open_count = F.sum(expr("n_new + n_versioned - n_closed")).over(
        Window.orderBy("load_date")
    )
    return daily_counts.withColumn("n_open", running_open_count)

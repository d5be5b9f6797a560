"""Building a dimension's full history from timestamped records, without an existing dimension table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when

from dimhist.functions.columns import pack_struct, quoted
from dimhist.layout import expected_most_recent_flag
from dimhist.operators.merge import action
from dimhist.operators.numbering import assign_surrogate_keys
from dimhist.operators.sequences import (
    lead_row,
    group_and_order,
    last_non_null,
    lag_row,
    running_sum,
)
from dimhist.operators.staging import stage
from dimhist.spec import DimensionSpec


def build_history(records: DataFrame, spec: DimensionSpec, time_col: str) -> DataFrame:
    """Return the versions produced by loading ``records`` in ``time_col`` order, without surrogate keys.

    ``time_col`` is a date or timestamp column; records where it is null are ignored. A member may
    have any number of records.
    """
    timestamped = records.where(isnotnull(time_col))
    staged = stage(timestamped, spec, per=[time_col])
    member_keys = timestamped.select(
        *(col(f.source).alias(f.target) for f in spec.key_fields)
    )
    observations = staged.select(
        *spec.keys,
        col(time_col).alias("_at"),
        pack_struct(spec.attributes).alias("_now"),
    )
    is_new_version = expr("_action IN ('new', 'type2')")
    revisions = (
        group_and_order(observations, spec.keys, ["_at"], sized_like=member_keys)
        .scan(_before=lag_row(["_now"]))
        .with_columns(_action=action(spec, staged.schema, "_before._now", "_now"))
        .where(expr("_action != 'unchanged'"))
        .scan(
            version=running_sum(is_new_version.cast("int")),
            begin_date=last_non_null(when(is_new_version, col("_at"))),
            _next=lead_row(["_at", "_action"]),
        )
    )
    time_type = (
        "timestamp"
        if dict(records.dtypes)[time_col] == "timestamp"
        else "timestamp_ntz"
    )
    versions = revisions.rows.where(
        "_next IS NULL OR _next._action = 'type2'"
    ).selectExpr(
        *map(quoted, spec.keys),
        "_now.*",
        f"CAST(begin_date AS {time_type})",
        f"CAST(_next._at AS {time_type}) AS end_date",
        "CAST(version AS int)",
    )
    return versions.withColumn("most_recent", expected_most_recent_flag())


def build_dimension(
    records: DataFrame, spec: DimensionSpec, time_col: str
) -> DataFrame:
    """Run ``build_history`` and assign surrogate keys from 1, in the same order as incremental loads would."""
    return assign_surrogate_keys(
        build_history(records, spec, time_col), ["begin_date", *spec.keys]
    )

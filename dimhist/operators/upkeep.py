"""Audit, repair and compact stored dimension history.

A member's versions are ordered by ``(begin_date, key)``. Rows with a null in the natural key are
not assigned to any member here, so they are never compared with one another.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, isnotnull, lit

from dimhist.functions.columns import all_not_null, matching_labels, pack_struct
from dimhist.functions.compare import differs
from dimhist.layout import HISTORY_ORDER, expected_most_recent_flag
from dimhist.operators.sequences import (
    OrderedGroups,
    last_row,
    lead_row,
    group_and_order,
    last_non_null,
    lag_row,
    running_sum,
)
from dimhist.sources.scratch import materialize
from dimhist.spec import DimensionSpec


def group_member_histories(dimension: DataFrame, keys: Sequence[str]) -> OrderedGroups:
    """Group versions by member, in chronological order."""
    return group_and_order(dimension.where(all_not_null(keys)), keys, HISTORY_ORDER)


def audit(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return one row per version and detected ``problem``. A valid dimension produces no rows.

    Row-level checks are null_key, backward, empty and flag. Checks against adjacent versions are
    overlap, gap, version (wrong version number) and no_change.
    """
    type2_cols = [field.target for field in spec.type2]
    with_adjacent = group_member_histories(dimension, spec.keys).scan(
        _before=lag_row(["version", *type2_cols]), _after=lead_row(["begin_date"])
    )
    has_natural_key = all_not_null(spec.keys)
    df = with_adjacent.rows.unionByName(
        dimension.where(~has_natural_key), allowMissingColumns=True
    )
    checks = {
        "null_key": ~has_natural_key,
        "backward": expr("end_date < begin_date"),
        "empty": expr("end_date = begin_date"),
        "flag": ~expected_most_recent_flag().eqNullSafe(col("most_recent")),
        "overlap": expr(
            "_after IS NOT NULL AND nvl(end_date > _after.begin_date, true)"
        ),
        "gap": expr("end_date < _after.begin_date"),
        "version": has_natural_key
        & expr("NOT version <=> nvl(_before.version, 0) + 1L"),
        "no_change": isnotnull("_before")
        & ~differs("_before", "_now", spec.type2, dimension.schema),
    }
    problem = explode(matching_labels(checks)).alias("problem")
    return df.withColumn("_now", pack_struct(type2_cols)).select(
        "key", *spec.keys, problem
    )


def repair_history(dimension: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebuild end dates, version numbers and flags from the begin dates, which are assumed correct.

    A member's last version keeps its end date unless that precedes its begin date.
    """
    numbered = group_member_histories(dimension, keys).scan(
        _place=running_sum(lit(1)), _after=lead_row(["begin_date"])
    )
    end_date_expr = (
        "coalesce(_after.begin_date, IF(end_date < begin_date, begin_date, end_date))"
    )
    version = col("_place").cast(dimension.schema["version"].dataType)
    repaired = numbered.rows.withColumns(
        {"end_date": expr(end_date_expr), "version": version}
    )
    repaired = repaired.withColumn("most_recent", expected_most_recent_flag()).select(
        *dimension.columns
    )
    return repaired.unionByName(dimension.where(~all_not_null(keys)))


def overwrite_type1_history(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Propagate each member's latest Type 1 values to all its versions, which regular loads do not do."""
    type1_cols = [field.target for field in spec.type1]
    df = (
        group_member_histories(dimension, spec.keys)
        .scan(_latest=last_row(type1_cols))
        .rows
    )
    updated = df.withColumns(
        {name: col("_latest")[name] for name in type1_cols}
    ).select(*dimension.columns)
    return updated.unionByName(dimension.where(~all_not_null(spec.keys)))


def compact_versions(
    dimension: DataFrame, spec: DimensionSpec
) -> tuple[DataFrame, DataFrame]:
    """Merge contiguous versions that have the same Type 2 values.

    Each run of such versions keeps its first key and begin date, and takes other values from its last
    row. Returns the compacted dimension, with each run's ``n_rows``, and a mapping from every
    ``old_key`` to its ``surviving_key`` for updating foreign keys in fact tables.
    """
    compare_cols = ["begin_date", "end_date", *(field.target for field in spec.type2)]

    def can_merge(earlier: str, later: str) -> Column:
        is_contiguous = expr(f"nvl({earlier}.end_date = {later}.begin_date, false)")
        return is_contiguous & ~differs(earlier, later, spec.type2, dimension.schema)

    runs = (
        group_member_histories(dimension, spec.keys)
        .scan(
            _before=lag_row(compare_cols),
            _after=lead_row(compare_cols),
            _place=running_sum(lit(1)),
        )
        .with_columns(_now=pack_struct(compare_cols))
        .with_columns(
            _starts=~can_merge("_before", "_now"), _ends=~can_merge("_now", "_after")
        )
        .scan(
            _run=running_sum(expr("int(_starts)")),
            _first=last_non_null(
                expr("IF(_starts, struct(key, begin_date, _place), NULL)")
            ),
        )
        .rows.select(*dimension.columns, "_place", "_ends", "_run", "_first")
    )
    null_key_rows = dimension.where(~all_not_null(spec.keys)).selectExpr(
        "*", "1L AS _place", "true AS _ends", "1L AS _run"
    )
    null_key_rows = null_key_rows.withColumn(
        "_first", pack_struct(["key", "begin_date", "_place"])
    )
    labelled = materialize(runs.unionByName(null_key_rows))

    compacted = labelled.where("_ends").withColumns(
        {
            "key": col("_first.key"),
            "begin_date": col("_first.begin_date"),
            "version": col("_run").cast(dimension.schema["version"].dataType),
            "n_rows": expr("_place - _first._place + 1"),
        }
    )
    key_map = labelled.selectExpr("key AS old_key", "_first.key AS surviving_key")
    return compacted.select(*dimension.columns, "n_rows"), key_map

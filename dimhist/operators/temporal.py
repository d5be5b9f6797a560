"""Point-in-time and time-range queries on a dimension."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, max_by, when

from dimhist.functions.columns import (
    all_not_null,
    concat_matching_labels,
    pack_struct,
    quoted,
)
from dimhist.functions.compare import differs
from dimhist.functions.dates import interval_contains, date_array, moment
from dimhist.layout import HISTORY_ORDER, is_open
from dimhist.operators.dedupe import dedupe
from dimhist.operators.joins import join_old_and_new
from dimhist.operators.periods import build_periods
from dimhist.spec import DimensionSpec


def as_of(dimension: DataFrame, keys: Sequence[str], as_of_time: date) -> DataFrame:
    """Return each member's version in effect at ``as_of_time``, a datetime or a date (taken as midnight)."""
    is_effective = interval_contains(
        col("begin_date"), col("end_date"), moment(as_of_time)
    )
    return dedupe(
        dimension.where(all_not_null(keys) & is_effective), keys, HISTORY_ORDER
    )


def current(dimension: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each member's latest open row, with ``first_begin`` and ``n_versions`` over its full history."""
    latest_open = max_by(
        pack_struct(dimension.columns), when(is_open(), pack_struct(HISTORY_ORDER))
    )
    members = (
        dimension.where(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            latest_open.alias("_row"),
            expr("min(begin_date) AS first_begin"),
            expr("count(*) AS n_versions"),
        )
    )
    return members.where("_row IS NOT NULL").select(
        "_row.*", "first_begin", "n_versions"
    )


def as_of_dates(
    dimension: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    dates: Sequence[date],
    date_col: str,
) -> DataFrame:
    """Evaluate ``as_of`` for multiple dates with a single shuffle, returning each date in ``date_col``."""
    periods = build_periods(dimension, keys, columns).where("applies IS NOT NULL")
    snapshots = periods.withColumn(date_col, explode(date_array(dates)))
    snapshots = snapshots.where(
        interval_contains(col("valid_from"), col("valid_to"), col(date_col))
    )
    return snapshots.select(
        date_col, *keys, *(col("applies")[column].alias(column) for column in columns)
    )


def compute_net_changes(
    dimension: DataFrame, spec: DimensionSpec, start: date, end: date
) -> DataFrame:
    """Return the members added, ended or changed between ``start`` and ``end``, ignoring intermediate versions.

    ``old_key`` and ``new_key`` identify the versions at the two points in time, and ``changed_columns``
    lists the Type 2 attributes that differ.
    """
    pairs = join_old_and_new(
        as_of(dimension, spec.keys, start), as_of(dimension, spec.keys, end), spec.keys
    )
    changed = concat_matching_labels(
        {f.target: differs("_old", "_new", [f], dimension.schema) for f in spec.type2}
    )
    return pairs.select(
        *(
            expr(f"coalesce(_new, _old).{quoted(name)}").alias(name)
            for name in spec.keys
        ),
        expr(
            "CASE WHEN _old IS NULL THEN 'added' WHEN _new IS NULL THEN 'ended' ELSE 'changed' END AS change"
        ),
        expr("_old.key AS old_key"),
        expr("_new.key AS new_key"),
        when(all_not_null(["_old", "_new"]), changed).alias("changed_columns"),
    ).where("NOT changed_columns <=> ''")


def count_days_per_year(
    dimension: DataFrame, keys: Sequence[str], columns: Sequence[str], cutoff: date
) -> DataFrame:
    """Count the ``days`` per ``year`` before ``cutoff`` whose start falls in each validity period of ``columns``.

    Weighting by ``days`` gives the same result as a daily snapshot of the dimension, without building one.
    """
    periods = build_periods(dimension, keys, columns).selectExpr(
        *map(quoted, keys),
        "applies",
        "date_add(date(valid_from - INTERVAL 1 MICROSECOND), 1) AS _first",
        f"date(least(valid_to, TIMESTAMP_NTZ '{cutoff}') - INTERVAL 1 MICROSECOND) AS _last",
    )
    yearly = periods.where("applies IS NOT NULL AND _first <= _last").withColumn(
        "year", expr("explode(sequence(year(_first), year(_last)))")
    )
    days_expr = "datediff(least(_last, make_date(year, 12, 31)), greatest(_first, make_date(year, 1, 1))) + 1 AS days"
    return yearly.selectExpr(
        *map(quoted, keys),
        *(f"applies.{quoted(name)}" for name in columns),
        "year",
        days_expr,
    )

"""Skew-tolerant window functions.

A regular window sorts each group in one task, which stalls a job when one member holds a third of all
rows. This module range-partitions such groups into slices of consecutive rows. The window runs within
each slice, and one summary row per slice carries state across slice boundaries. Without hot keys the
query plan is the same as for a regular window.

    group_and_order(dimension, ["account"], ["begin_date", "key"]).scan(before=lag_row(["city"])).rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from dimhist.functions.columns import pack_struct
from dimhist.operators.joins import join_null_safe
from dimhist.operators.skew import find_hot_keys
from dimhist.sources.scratch import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowScan:
    """A window function and the logic to merge its partial results across the slices of a group."""

    within: Callable[
        [WindowSpec], Column
    ]  # Computes the partial result within one slice.
    summary: Callable[[Column], Column]  # Aggregates one slice, given the sort key.
    across: Callable[
        [Column, WindowSpec], Column
    ]  # Computes a slice's carry-over value from the summaries.
    combine: Callable[[Column, Column], Column] = (
        coalesce  # Merges ``within`` and ``across``.
    )


def lag_row(columns: Sequence[str]) -> WindowScan:
    """Build a scan for the previous row's ``columns`` as a struct; null on the first row."""
    row = pack_struct(columns)
    return WindowScan(
        lag(row).over,
        lambda sort_key: max_by(row, sort_key),
        lambda s, w: lag(s).over(w),
    )


def lead_row(columns: Sequence[str]) -> WindowScan:
    """Build a scan for the next row's ``columns`` as a struct; null on the last row."""
    row = pack_struct(columns)
    return WindowScan(
        lead(row).over,
        lambda sort_key: min_by(row, sort_key),
        lambda s, w: lead(s).over(w),
    )


def last_row(columns: Sequence[str]) -> WindowScan:
    """Build a scan for the ``columns`` of the group's last row as a struct."""
    row = pack_struct(columns)
    return WindowScan(
        lambda w: last(row).over(_unbounded_frame(w)),
        lambda sort_key: max_by(row, sort_key),
        lambda s, w: last(s).over(_unbounded_frame(w)),
        lambda within, across: coalesce(across, within),
    )


def last_non_null(value: Column) -> WindowScan:
    """Build a forward-fill scan: the last non-null value up to and including the current row."""
    return WindowScan(
        lambda w: last(value, ignorenulls=True).over(_cumulative_frame(w, 0)),
        lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        lambda s, w: last(s, ignorenulls=True).over(_cumulative_frame(w, -1)),
    )


def running_sum(value: Column) -> WindowScan:
    """Build a scan for the cumulative sum of a non-null value, including the current row."""
    return WindowScan(
        lambda w: F.sum(value).over(_cumulative_frame(w, 0)),
        lambda _: F.sum(value),
        lambda s, w: F.sum(s).over(_cumulative_frame(w, -1)),
        lambda within, across: within + coalesce(across, lit(0)),
    )


def running_max(value: Column) -> WindowScan:
    """Build a scan for the cumulative maximum, including the current row."""
    return WindowScan(
        lambda w: F.max(value).over(_cumulative_frame(w, 0)),
        lambda _: F.max(value),
        lambda s, w: F.max(s).over(_cumulative_frame(w, -1)),
        greatest,
    )


def total(value: Column) -> WindowScan:
    """Build a scan for the sum of a value over the whole group."""
    return WindowScan(
        lambda w: F.sum(value).over(_unbounded_frame(w)),
        lambda _: F.sum(value),
        lambda s, w: F.sum(s).over(_unbounded_frame(w)),
        lambda within, across: coalesce(across, within),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame grouped and ordered for window scans. Consecutive scans share one shuffle."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _sliced: bool = False

    @property
    def rows(self) -> DataFrame:
        """The DataFrame, including the columns added by scans."""
        return self._rows.drop(_SLICE_COLUMN) if self._sliced else self._rows

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows for both the result and subsequent scans."""
        return replace(self, _rows=self._rows.where(condition))

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add columns for later scans to use."""
        return replace(self, _rows=self._rows.withColumns(columns))

    def scan(self, **scans: WindowScan) -> OrderedGroups:
        """Add one column per scan."""
        partition_cols = [*self._keys, _SLICE_COLUMN] if self._sliced else self._keys
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        df = self._rows.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )
        if self._sliced:
            # Safe to broadcast: at most five summaries per shuffle partition, regardless of data size.
            df = join_null_safe(
                df, broadcast(self._across_slices(scans)), partition_cols, "left"
            )
            combined = {
                n: s.combine(col(n), col("_across")[n]) for n, s in scans.items()
            }
            df = df.withColumns(combined).drop("_across")
        return replace(self, _rows=df)

    def _across_slices(self, scans: dict[str, WindowScan]) -> DataFrame:
        summaries = (
            self._rows.where(col(_SLICE_COLUMN).isNotNull())
            .groupBy(*self._keys, _SLICE_COLUMN)
            .agg(
                *(
                    scan.summary(pack_struct(self._order)).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        slice_window = Window.partitionBy(*self._keys).orderBy(_SLICE_COLUMN)
        across = (
            scan.across(col(name), slice_window).alias(name)
            for name, scan in scans.items()
        )
        return summaries.select(
            *self._keys, _SLICE_COLUMN, struct(*across).alias("_across")
        )


def group_and_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sized_like: DataFrame | None = None,
) -> OrderedGroups:
    """Group ``df`` by ``keys`` (null is a valid key) and sort ascending by ``order_by``, which must have no ties.

    A group ordered only by a date has at most one row per day, so it is never sliced.
    Otherwise hot keys are detected in ``sized_like`` (default: ``df``), which should be cheaper to
    read than ``df`` and have similar row counts per key.
    """
    if len(order_by) == 1 and dict(df.dtypes)[order_by[0]] == "date":
        return OrderedGroups(df, keys, order_by)
    hot_keys = find_hot_keys(df if sized_like is None else sized_like, keys)
    if hot_keys is None:
        return OrderedGroups(df, keys, order_by)

    # Range boundaries come from a sample, so materialize the slices to keep them stable across reads.
    partitioned = df.where(hot_keys.is_hot).repartitionByRange(
        hot_keys.pieces, *keys, *order_by
    )
    sliced = materialize(partitioned.withColumn(_SLICE_COLUMN, spark_partition_id()))
    return OrderedGroups(
        sliced.unionByName(df.where(~hot_keys.is_hot), allowMissingColumns=True),
        keys,
        order_by,
        True,
    )


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

"""Track member presence across a feed's snapshots, since the dimension does not record absence.

The analysis starts by aggregating the feed to one row per member, with an array of the snapshot numbers
it appears in. The array size is bounded by the number of snapshots, regardless of the member's row count.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, from_json, get, lit

from dimhist.functions.columns import all_not_null, pack_struct, quoted
from dimhist.functions.dates import date_array
from dimhist.layout import filter_open_rows
from dimhist.operators.joins import join_salted
from dimhist.operators.sizing import (
    repartition_by_keys,
    split_by_hot_keys,
    estimate_task_count,
)
from dimhist.operators.staging import with_snapshot_date


@dataclass(frozen=True)
class Snapshots:
    """Feed rows with parseable run dates, each tagged with a 1-based chronological ``snapshot`` number."""

    rows: DataFrame
    dates: Sequence[date]

    @classmethod
    def of(cls, feed: DataFrame, run_date_col: str) -> Snapshots:
        """Number a feed's snapshots using the M/d/yyyy date strings in ``run_date_col``."""
        # A date has at most four string representations, which bounds the data collected and broadcast.
        date_by_text = dict(
            with_snapshot_date(
                feed.select(col(run_date_col).alias("text"), run_date_col).distinct(),
                run_date_col,
            ).collect()
        )
        dates = sorted(set(date_by_text.values()))
        number_by_date = {day: index for index, day in enumerate(dates, 1)}
        snapshot_map = from_json(
            lit(
                json.dumps(
                    {text: number_by_date[day] for text, day in date_by_text.items()}
                )
            ),
            "map<string,int>",
        )
        snapshot_lookup = feed.sparkSession.range(0, 1, numPartitions=1).select(
            explode(snapshot_map).alias(run_date_col, "snapshot")
        )
        return cls(
            feed.join(broadcast(snapshot_lookup), run_date_col).drop(run_date_col),
            dates,
        )

    @property
    def count(self) -> int:
        """The snapshot count, which is also the latest snapshot number."""
        return len(self.dates)

    def date_of(self, snapshot_number: Column) -> Column:
        """Return the date for a snapshot number, or null if there is no such snapshot."""
        return get(date_array(self.dates), snapshot_number - 1)

    def attendance(self, keys: Sequence[str]) -> DataFrame:
        """Return one row per member with ``seen``, the sorted snapshot numbers it appears in."""
        grouped = self.rows.groupBy(*keys)
        if self.count >= 64:
            return grouped.agg(expr("sort_array(collect_set(snapshot)) AS seen"))
        # Aggregating a bitmask is about twice as fast as collect_set.
        seen_sql = (
            f"filter(sequence(1, {self.count}), n -> getbit(_bits, n) = 1) AS seen"
        )
        return grouped.agg(expr("bit_or(shiftleft(1L, snapshot)) AS _bits")).select(
            *keys, expr(seen_sql)
        )


def find_presence_intervals(snapshots: Snapshots, keys: Sequence[str]) -> DataFrame:
    """Return one row per run of consecutive snapshots containing a member; ``gone_on`` is the first missed date."""
    return _number_presence_intervals(snapshots.attendance(keys)).select(
        *keys,
        "spell",
        snapshots.date_of(col("first")).alias("first_seen"),
        snapshots.date_of(col("last")).alias("last_seen"),
        expr("last - first + 1 AS n_snapshots"),
        snapshots.date_of(expr("last + 1")).alias("gone_on"),
    )


def compute_headcounts(
    snapshots: Snapshots, keys: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Count present, new, returning and newly absent members per snapshot and ``group_cols``, a subset of ``keys``."""
    snapshot_range_sql = (
        f"explode(sequence(first, least(last + 1, {snapshots.count}))) AS snapshot"
    )
    return (
        _number_presence_intervals(snapshots.attendance(keys))
        .selectExpr("*", snapshot_range_sql)
        .groupBy(snapshots.date_of(col("snapshot")).alias("snapshot_date"), *group_cols)
        .agg(
            expr("count_if(snapshot <= last) AS headcount"),
            expr("count_if(snapshot = first AND spell = 1) AS n_new"),
            expr("count_if(snapshot = first AND spell > 1) AS n_returned"),
            expr("count_if(snapshot > last) AS n_left"),
        )
    )


def find_membership_events(
    presence: DataFrame, keys: Sequence[str], latest_snapshot: int
) -> DataFrame:
    """Return one row per ``snapshot`` where a member appears (``joins`` is true) or disappears (false).

    The first snapshot produces no events. Members with a null in the key are excluded.
    """
    events_sql = "inline(array(struct(first AS snapshot, true AS joins), struct(last + 1 AS snapshot, false AS joins)))"
    events = _number_presence_intervals(presence.where(all_not_null(keys))).selectExpr(
        *map(quoted, keys), events_sql
    )
    return events.where(f"snapshot BETWEEN 2 AND {latest_snapshot}")


def match_unique_successors(
    events: DataFrame, member: Column, match_keys: Sequence[Column]
) -> DataFrame:
    """Pair a ``leaver`` with a ``joiner`` when a match key links them one-to-one within a snapshot.

    ``events`` is the output of ``find_membership_events``. All ``match_keys`` must have the same type,
    and nulls never match. Matching uses counts, so a frequent key does not cause a join explosion.
    """
    match_cols = {
        f"_signature_{index}": match_key for index, match_key in enumerate(match_keys)
    }
    keyed_events = events.withColumns({"_member": member, **match_cols})
    keyed_events = keyed_events.unpivot(
        ["snapshot", "joins", "_member"], list(match_cols), "_rule", "_signature"
    )
    groups = (
        keyed_events.where("_signature IS NOT NULL")
        .groupBy("snapshot", "_rule", "_signature")
        .agg(
            expr("count_if(joins) = 1 AND count_if(NOT joins) = 1 AS _sole"),
            expr("min(IF(joins, NULL, _member)) AS leaver"),
            expr("min(IF(joins, _member, NULL)) AS joiner"),
        )
    )
    return groups.where("_sole").select("snapshot", "leaver", "joiner")


def find_key_changes(
    presence: DataFrame,
    keys: Sequence[str],
    latest_snapshot: int,
    mutable_cols: Sequence[str],
) -> DataFrame:
    """Use ``match_unique_successors`` to pair members whose keys differ only in one of ``mutable_cols``."""

    def mask_key_column(column: str) -> Column:
        return pack_struct(keys).withField(
            column, expr(f"IF(false, {quoted(column)}, NULL)")
        )

    return match_unique_successors(
        find_membership_events(presence, keys, latest_snapshot),
        pack_struct(keys),
        [mask_key_column(name) for name in mutable_cols],
    )


def find_stale_open_rows(
    dimension: DataFrame, snapshots: Snapshots, keys: Sequence[str]
) -> DataFrame:
    """Return the open rows of members missing from the latest snapshot, with ``last_seen`` and ``n_missed``."""
    last_seen = snapshots.rows.groupBy(*keys).agg(expr("max(snapshot) AS _last"))
    open_rows = join_salted(
        filter_open_rows(dimension), last_seen, keys, "left"
    ).withColumns(
        {
            "last_seen": snapshots.date_of(col("_last")),
            "n_missed": expr(f"{snapshots.count} - nvl(_last, 0)"),
        }
    )
    return open_rows.where(f"NOT _last <=> {snapshots.count}").drop("_last")


def diff_snapshot_row_counts(snapshots: Snapshots) -> DataFrame:
    """Return rows whose count in a snapshot (``n_after``) differs from the previous snapshot (``n_before``)."""
    data_cols = [name for name in snapshots.rows.columns if name != "snapshot"]
    splits = [snapshots.rows]
    if num_tasks := estimate_task_count(snapshots.rows):
        # Map-side aggregation would buffer nearly all of a task's input, so use it only for hot keys.
        regular_rows, hot_rows = split_by_hot_keys(snapshots.rows, data_cols, num_tasks)
        splits = [repartition_by_keys(regular_rows, data_cols, num_tasks), hot_rows]
    row_counts = reduce(
        DataFrame.union,
        (_count_rows_per_snapshot(df, data_cols, snapshots.count) for df in splits),
    )
    exploded = row_counts.selectExpr("*", "posexplode(_counts) AS (_index, n_after)")
    changed = exploded.withColumn("n_before", expr("get(_counts, _index - 1)")).where(
        "n_before != n_after"
    )
    snapshot_date = snapshots.date_of(col("_index") + 1).alias("snapshot_date")
    return changed.select(snapshot_date, *data_cols, "n_before", "n_after")


def _count_rows_per_snapshot(
    df: DataFrame, data_cols: Sequence[str], num_snapshots: int
) -> DataFrame:
    """Group by ``data_cols`` and return ``_counts``, an array of row counts per snapshot."""
    if num_snapshots < 64:
        # One counter per snapshot needs a single shuffle. With more snapshots, count sparsely first.
        counts_sql = ", ".join(
            f"count_if(snapshot = {number})"
            for number in range(1, max(num_snapshots, 1) + 1)
        )
        return df.groupBy(*data_cols).agg(expr(f"array({counts_sql}) AS _counts"))
    sparse_counts = (
        df.groupBy(*data_cols, "snapshot")
        .agg(expr("count(*) AS _rows"))
        .groupBy(*data_cols)
    )
    return sparse_counts.agg(
        expr("map_from_entries(collect_list(struct(snapshot, _rows))) AS _rows")
    ).withColumn(
        "_counts",
        expr(f"transform(sequence(1, {num_snapshots}), n -> nvl(_rows[n], 0))"),
    )


def _number_presence_intervals(presence: DataFrame) -> DataFrame:
    """Return one row per member and interval number (``spell``), with its ``first`` and ``last`` snapshot numbers."""
    starts_sql = "filter(seen, (n, i) -> NOT get(seen, i - 1) <=> n - 1)"
    ends_sql = "filter(seen, (n, i) -> NOT get(seen, i + 1) <=> n + 1)"
    intervals = presence.selectExpr(
        "*",
        f"posexplode(map_from_arrays({starts_sql}, {ends_sql})) AS (_index, first, last)",
    )
    return intervals.withColumn("spell", expr("_index + 1")).drop("seen", "_index")

"""Resolve the effective version of a member at any point in time, even when stored intervals overlap.

Of the versions valid at a given time, the one with the greatest ``(begin_date, key)`` is effective.
Resolving this once per member turns its history into contiguous, non-overlapping periods.
Facts can then be matched by time alone, instead of being compared with every version.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from dimhist.functions.columns import all_not_null, pack_struct, quoted
from dimhist.operators.joins import join_null_safe, split_by_match
from dimhist.operators.sequences import lead_row, group_and_order, running_sum
from dimhist.sources.scratch import materialize

# Session config key for the maximum number of versions per member to collect into one array.
SHORT_HISTORY_ROWS_CONF = "spark.dimhist.shortHistoryRows"

_DEFAULT_SHORT_HISTORY_ROWS = 100
# True if a version's validity interval is non-empty.
_NON_EMPTY_INTERVAL_SQL = "_version.begin_date IS NOT NULL AND nvl(_version.end_date > _version.begin_date, true)"


def build_periods(
    dimension: DataFrame, keys: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Split each member's timeline into rows of ``keys``, ``valid_from``, ``valid_to`` and ``applies``.

    ``applies`` is a struct of the version's ``begin_date``, ``key``, ``end_date`` and ``columns``,
    or null when no version is effective. A member's first period has no start and its last has no
    end. Rows with a null in the natural key are excluded.
    """
    version_struct = pack_struct(
        dict.fromkeys(["begin_date", "key", "end_date", *columns])
    )
    versions = dimension.where(all_not_null(keys)).select(
        *keys, version_struct.alias("_version")
    )
    short_histories, long_histories = split_by_history_length(versions, keys)
    periods = _periods_from_lists(short_histories, keys)
    if long_histories is None:
        return periods
    periods = periods.unionByName(_periods_from_blocks(long_histories, keys))
    return periods.unionByName(
        _periods_before_first_version(long_histories, keys), allowMissingColumns=True
    )


def split_by_history_length(
    versions: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split versions into short and long histories by exact count per member; the latter is None if empty."""
    max_versions = int(
        versions.sparkSession.conf.get(
            SHORT_HISTORY_ROWS_CONF, str(_DEFAULT_SHORT_HISTORY_ROWS)
        )
    )
    version_counts = versions.groupBy(*keys).agg(expr("count(*) AS _size"))
    long_history_keys = materialize(
        version_counts.where(f"_size > {max_versions}").drop("_size")
    )
    if long_history_keys.isEmpty():
        return versions, None
    long_histories, short_histories = split_by_match(versions, long_history_keys, keys)
    return short_histories, materialize(long_histories)


def _periods_from_lists(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build periods for short histories by collecting the versions and checking each at every boundary."""
    collected = versions.groupBy(*keys).agg(
        expr(f"collect_list(IF({_NON_EMPTY_INTERVAL_SQL}, _version, NULL)) AS _all")
    )
    boundaries_sql = "sort_array(array_distinct(concat(array(NULL), _all.begin_date, _all.end_date)))"
    valid_versions_sql = (
        "filter(_all, v -> v.begin_date <= edge AND nvl(v.end_date > edge, true))"
    )
    period_sql = f"struct(edge AS valid_from, get(_edges, i + 1) AS valid_to, array_max({valid_versions_sql}) AS applies)"
    return collected.withColumn("_edges", expr(boundaries_sql)).selectExpr(
        *map(quoted, keys), f"inline(transform(_edges, (edge, i) -> {period_sql}))"
    )


def _periods_before_first_version(
    versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the period before each member's first version."""
    return versions.groupBy(*keys).agg(
        expr(
            f"min(IF({_NON_EMPTY_INTERVAL_SQL}, _version.begin_date, NULL)) AS valid_to"
        )
    )


def _periods_from_blocks(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build periods for histories of any length and overlap depth, using O(n log n) rows.

    A member's interval boundaries are indexed chronologically, so each version covers an index
    range. As in a segment tree, the range is decomposed into aligned blocks of size 1, 2, 4, ...,
    with at most two of each size. Each block keeps its greatest version, and each period takes the
    maximum over the few blocks that contain its index.
    """
    quoted_keys = [quoted(name) for name in keys]
    interval_cols = ["_version.begin_date", "_version.end_date"]
    deduplicated = (
        versions.where(_NON_EMPTY_INTERVAL_SQL)
        .groupBy(*keys, *interval_cols)
        .agg(expr("max(_version) AS _version"))
    )
    boundaries = deduplicated.select(*keys, "_version").selectExpr(
        "*",
        "posexplode(array(_version.end_date, _version.begin_date)) AS (_begins, _at)",
    )
    boundaries = boundaries.selectExpr(
        "*", "_at IS NULL AS _never", "_version.key AS _key"
    )
    ordered = group_and_order(boundaries, keys, ["_never", "_at", "_begins", "_key"])
    boundaries = materialize(
        ordered.scan(_number=running_sum(lit(1)), _next=lead_row(["_at"])).rows
    )

    index_ranges = boundaries.groupBy(*keys, "_key").agg(
        expr("min(_number) AS _low"),
        expr("max(_number) AS _high"),
        expr("max(_version) AS _version"),
    )
    blocks = (
        index_ranges.selectExpr(
            "*", "explode(sequence(0, length(bin(_high - _low)) - 1)) AS _level"
        )
        .selectExpr(
            "*",
            "shiftright(_low - 1, _level) + 1 AS _first",
            "shiftright(_high, _level) - 1 AS _last",
        )
        .where("_first <= _last")
        .selectExpr(
            *quoted_keys,
            "_version",
            "_level",
            "explode(array_distinct(array(_first, _last))) AS _block",
        )
        .groupBy(*keys, "_level", "_block")
        .agg(expr("max(_version) AS applies"))
    )
    period_starts = boundaries.where(
        "NOT _never AND nvl(_next._at > _at, true)"
    ).selectExpr(
        *quoted_keys,
        "_at AS valid_from",
        "_next._at AS valid_to",
        "_number",
        "explode(sequence(0, length(bin(_number)) - 1)) AS _level",
    )
    period_starts = period_starts.withColumn(
        "_block", expr("shiftright(_number, _level)")
    )
    candidates = join_null_safe(
        period_starts, blocks, [*keys, "_level", "_block"], "left"
    )
    return candidates.groupBy(*keys, "valid_from", "valid_to").agg(
        expr("max(applies) AS applies")
    )

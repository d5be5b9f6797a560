"""Compute exact profiles of a raw feed to help choose its natural key and attribute types.

Distinct counts use a two-stage aggregation, so no task has to collect all of a group's values.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    dense_rank,
    explode,
    expr,
    inline,
    lag,
    lit,
    pmod,
    struct,
    when,
)

from dimhist.functions.columns import (
    null_safe_hash,
    concat_matching_labels,
    pack_struct,
    quoted,
)
from dimhist.functions.dates import parse_run_date
from dimhist.operators.dedupe import dedupe
from dimhist.operators.joins import split_by_duplicate_key
from dimhist.operators.sizing import (
    repartition_by_keys,
    split_by_hot_keys,
    estimate_task_count,
)
from dimhist.operators.staging import with_snapshot_date
from dimhist.sources.scratch import materialize

# Buckets are hash-partitioned across tasks, so many are needed per task to avoid skew.
_BUCKETS_PER_TASK = 256


def profile_run_dates(feed: DataFrame, run_date_col: str) -> DataFrame:
    """Return each run date string with its ``n_rows`` and, if parseable, ``snapshot_date`` and ``load_order``."""
    date_counts = feed.groupBy(run_date_col).agg(expr("count(*) AS n_rows"))
    date_counts = materialize(
        date_counts.withColumn("snapshot_date", parse_run_date(col(run_date_col)))
    )
    # Rank only parseable strings: there are at most four per date, while invalid ones are unbounded.
    load_order = dense_rank().over(Window.orderBy("snapshot_date"))
    valid_dates = date_counts.where("snapshot_date IS NOT NULL").withColumn(
        "load_order", load_order
    )
    return valid_dates.unionByName(
        date_counts.where("snapshot_date IS NULL"), allowMissingColumns=True
    )


def profile_columns(feed: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute row, null, blank and distinct counts and maximum length for each non-grouping column, per group."""
    value_cols = [name for name in feed.columns if name not in group_cols]
    as_strings = feed.selectExpr(
        *map(quoted, group_cols),
        *(f"CAST({quoted(name)} AS string)" for name in value_cols),
    )
    unpivoted = as_strings.unpivot(
        list(group_cols), value_cols, "column_name", "_value"
    )
    value_counts = unpivoted.groupBy(*group_cols, "column_name", "_value").agg(
        expr("count(*) AS _rows")
    )
    return value_counts.groupBy(*group_cols, "column_name").agg(
        expr("sum(_rows) AS n_rows"),
        expr("sum(IF(_value IS NULL, _rows, 0)) AS n_null"),
        expr("sum(IF(trim(_value) = '', _rows, 0)) AS n_blank"),
        expr("count(_value) AS n_distinct"),
        expr("max(length(_value)) AS max_length"),
    )


def find_duplicate_keys(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``n_rows``, ``n_variants`` and conflicting columns."""
    duplicates, _ = split_by_duplicate_key(feed, keys)
    variants = duplicates.groupBy(*feed.columns).agg(expr("count(*) AS _rows"))
    conflict_conditions = {
        name: expr(f"min(struct({quoted(name)})) != max(struct({quoted(name)}))")
        for name in feed.columns
        if name not in keys
    }
    key_stats = variants.groupBy(*keys).agg(
        expr("sum(_rows) AS n_rows"),
        expr("count(*) AS n_variants"),
        concat_matching_labels(conflict_conditions).alias("conflicts"),
    )
    return key_stats.where("n_rows > 1")


def evaluate_candidate_keys(
    feed: DataFrame,
    base_cols: Sequence[str],
    extra_cols: Sequence[str],
    snapshot_col: str,
) -> DataFrame:
    """Count the distinct rows that collide under each candidate key: ``base_cols`` plus a subset of ``extra_cols``.

    Rows collide only within the same snapshot, identified by ``snapshot_col``. Every group is contained
    in a group of the base key, so one shuffle on that key serves all candidates.
    """
    base_group_cols = [snapshot_col, *base_cols]
    subsets = [
        subset
        for size in range(len(extra_cols) + 1)
        for subset in combinations(extra_cols, size)
    ]
    candidates = {",".join([*base_cols, *subset]): subset for subset in subsets}
    candidate_expr = explode(lit(list(candidates))).alias("candidate")
    extra_key_exprs = [
        when(
            col("candidate").isin(
                [name for name in candidates if extra_col in candidates[name]]
            ),
            col(extra_col),
        )
        for extra_col in extra_cols
    ]

    def compute_group_sizes(df: DataFrame) -> DataFrame:
        # Most rows are already unique on the base key, so just count them as one group each.
        masked_cols = (
            when(~col("_alone"), col(quoted(name))).alias(name) for name in feed.columns
        )
        deduplicated = df.groupBy("_bucket", "_alone", *masked_cols).agg(
            expr("count(*) AS _rows")
        )
        return (
            deduplicated.select("*", candidate_expr)
            .groupBy(
                "_bucket", "_alone", "candidate", *base_group_cols, *extra_key_exprs
            )
            .agg(
                expr("max(IF(_alone, _rows, 1)) AS _groups"), expr("count(*) AS _size")
            )
            .select("candidate", "_groups", "_size")
        )

    num_tasks = estimate_task_count(feed)
    bucket = pmod(
        null_safe_hash(base_group_cols), lit(_BUCKETS_PER_TASK * (num_tasks or 1))
    )
    regular_rows, hot_rows = split_by_hot_keys(
        feed.withColumn("_bucket", bucket), base_group_cols, num_tasks
    )
    is_unique = (
        count("*").over(
            Window.partitionBy(
                null_safe_hash(base_group_cols), "_bucket", *base_group_cols
            )
        )
        == 1
    )
    zero_counts = feed.sparkSession.range(1).select(
        candidate_expr, expr("0L AS _groups"), expr("0L AS _size")
    )
    return (
        compute_group_sizes(
            repartition_by_keys(regular_rows, ["_bucket"], num_tasks).withColumn(
                "_alone", is_unique
            )
        )
        .union(compute_group_sizes(hot_rows.withColumn("_alone", lit(False))))
        .union(zero_counts)
        .groupBy("candidate")
        .agg(
            expr("sum(_groups) AS n_groups"),
            expr("count_if(_size > 1) AS n_clashing"),
            expr("sum(_groups * (_size - 1)) AS n_lost"),
            expr("max(_size) AS largest_group"),
        )
    )


def profile_volatility(
    feed: DataFrame, keys: Sequence[str], run_date_col: str
) -> DataFrame:
    """Count comparisons with each member's previous row, changes and reverts, per snapshot and ``attribute``.

    An attribute that reverts frequently is noisy and better modelled as Type 1.
    """
    attributes = [name for name in feed.columns if name not in (*keys, run_date_col)]
    deduplicated = dedupe(
        with_snapshot_date(feed, run_date_col), [*keys, "snapshot_date"], deal_by=keys
    )
    # After deduplication, each member has one row per date.
    member_window = Window.partitionBy(*keys).orderBy("snapshot_date")
    attribute_struct = pack_struct(attributes)
    lagged = deduplicated.select(
        "snapshot_date",
        attribute_struct.alias("_now"),
        lag(attribute_struct).over(member_window).alias("_last"),
        lag(attribute_struct, 2).over(member_window).alias("_older"),
    ).where("_last IS NOT NULL")

    def count_changes(name: str) -> Column:
        current, lag1, lag2 = (
            f"{struct_name}.{quoted(name)}"
            for struct_name in ("_now", "_last", "_older")
        )
        changed_sql = f"NOT {current} <=> {lag1}"
        return struct(
            lit(name).alias("attribute"),
            expr("count(*) AS n_compared"),
            expr(f"count_if({changed_sql}) AS n_changed"),
            expr(
                f"count_if({changed_sql} AND _older IS NOT NULL AND {current} <=> {lag2}) AS n_reverted"
            ),
        )

    change_counts = lagged.groupBy("snapshot_date").agg(
        array(*map(count_changes, attributes)).alias("_tallies")
    )
    return change_counts.select("snapshot_date", inline("_tallies"))

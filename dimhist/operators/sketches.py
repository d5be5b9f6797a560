"""Single-pass approximate statistics for a feed. Only fixed-size sketches are shuffled, never rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)

from dimhist.functions.columns import null_safe_hash, quoted

# Sketches have 2**14 slots, for a standard error of about 0.8%.
_LOG2_SLOTS = 14
# A large scan produces too many sketches to merge in one task, so merge them in this many buckets first.
_MERGE_PARTITIONS = 64


def estimate_member_counts(
    df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return the exact ``n_rows`` and the approximate distinct ``members`` and ``members_to_date`` per date."""
    partial = df.groupBy(date_col, _merger()).agg(
        expr("count(*) AS n_rows"),
        hll_sketch_agg(null_safe_hash(keys), _LOG2_SLOTS).alias("_sketch"),
    )
    daily = partial.groupBy(date_col).agg(
        expr("sum(n_rows) AS n_rows"), hll_union_agg("_sketch").alias("_sketch")
    )
    # The unpartitioned window is safe because there is only one row per date.
    cumulative_sketch = hll_union_agg("_sketch").over(Window.orderBy(date_col))
    return daily.select(
        date_col,
        "n_rows",
        hll_sketch_estimate("_sketch").alias("members"),
        hll_sketch_estimate(cumulative_sketch).alias("members_to_date"),
    )


def estimate_overlaps(
    df: DataFrame, date_col: str, measures: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate the Jaccard index for every pair of dates, with ``date_a`` before ``date_b``.

    Each measure names the columns whose distinct combinations are compared (intersection over
    union). The output size depends only on the number of dates.
    """
    partial = df.groupBy(date_col, _merger()).agg(
        *(
            theta_sketch_agg(null_safe_hash(columns), _LOG2_SLOTS).alias(name)
            for name, columns in measures.items()
        )
    )
    merged = struct(
        *(theta_union_agg(name, _LOG2_SLOTS).alias(name) for name in measures)
    )
    daily = partial.groupBy(date_col).agg(merged.alias("_sketches"))
    # The unpartitioned window is safe because there is only one row per date.
    later_dates = collect_list(date_col).over(
        Window.orderBy(desc(date_col)).rowsBetween(Window.unboundedPreceding, -1)
    )
    left = daily.select(
        col(date_col).alias("date_a"),
        col("_sketches").alias("_a"),
        later_dates.alias("_later"),
    )
    pairs = left.withColumn("date_b", explode("_later")).join(
        daily.toDF("date_b", "_b"), "date_b"
    )

    def estimate_jaccard(name: str) -> Column:
        a, b = col("_a")[name], col("_b")[name]
        intersection_size = theta_sketch_estimate(theta_intersection(a, b))
        union_size = theta_sketch_estimate(theta_union(a, b, _LOG2_SLOTS))
        return least(intersection_size / union_size, lit(1.0)).alias(name)

    return pairs.select("date_a", "date_b", *map(estimate_jaccard, measures))


def estimate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    accuracy: int = 2000,
) -> DataFrame:
    """Return the non-null count ``n_rows`` and the named quantiles per group, within ``1 / accuracy`` in rank."""
    values = df.select(*group_cols, value.alias("_value"))
    aggregated = values.groupBy(*group_cols).agg(
        expr("count(_value) AS n_rows"),
        percentile_approx("_value", list(quantiles.values()), accuracy).alias("_found"),
    )
    quantile_cols = (
        col("_found")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return aggregated.where("n_rows > 0").select(*group_cols, "n_rows", *quantile_cols)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find values, including null, that make up at least ``min_support`` of a column, with estimated ``n_rows``.

    A frequent-items sketch with k counters has an error of at most 3.5 / k of the rows. With the k
    chosen here, no value reaching ``min_support`` is missed and none below half of it is reported.
    """
    num_counters = int(40 / min_support)
    top_k = int(2 / min_support)
    names = [quoted(column) for column in columns]
    sketch_exprs = (
        expr(f"approx_top_k_accumulate(string({name}), {num_counters}) AS {name}")
        for name in names
    )
    combine_exprs = (
        expr(f"approx_top_k_combine({name}, {num_counters}) AS {name}")
        for name in names
    )
    partial = df.groupBy(_merger()).agg(expr("count(*) AS _rows"), *sketch_exprs)
    # Group by a constant so that an empty table, which has no sketch to combine, produces no row.
    merged = partial.groupBy(lit(True)).agg(expr("sum(_rows) AS _rows"), *combine_exprs)
    top_values = merged.selectExpr(
        "_rows",
        *(f"approx_top_k_estimate({name}, {top_k}) AS {name}" for name in names),
    )
    return (
        top_values.unpivot("_rows", list(columns), "column_name", "_top")
        .select("_rows", "column_name", inline("_top").alias("key_value", "n_rows"))
        .where(col("n_rows") >= 0.75 * min_support * col("_rows"))
        .drop("_rows")
    )


def _merger() -> Column:
    return (spark_partition_id() % _MERGE_PARTITIONS).alias("_merger")

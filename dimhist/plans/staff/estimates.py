"""Approximate statistics and predictive models for the staff feed."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, log, trim, when, xxhash64

from dimhist.functions.numbers import to_number
from dimhist.functions.text import folded, levenshtein_similarity
from dimhist.models.member_match import match_members
from dimhist.models.typical_value import estimate_by_group_median
from dimhist.operators.presence import Snapshots
from dimhist.operators.sketches import (
    find_heavy_hitters,
    estimate_member_counts,
    estimate_overlaps,
    estimate_quantiles,
)
from dimhist.operators.staging import with_snapshot_date, snapshot
from dimhist.plans.staff import MEMBER_KEY
from dimhist.plans.tables import read

# Attribute combinations that are likely to stay the same when a person's natural key changes.
_BLOCKING_KEYS = (
    ("first", "last"),
    ("first", "organization"),
    ("first", "gender", "level"),
    ("last", "organization"),
    ("first", "gender", "pay_type"),
    ("first", "gender", "pay_type", "representation"),
    ("organization", "title"),
)
# Bucket boundaries for pay raises (none, small, typical, large), as log ratios of new to old pay.
_PAY_RAISE_BOUNDS = (0.001, 0.02, 0.04, 0.15)


def approx_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct member count of each snapshot, and of the dimension after loading it."""
    return estimate_member_counts(
        _read_dated_employees(spark, data_dir), MEMBER_KEY, "snapshot_date"
    )


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of members and of full rows shared by each pair of snapshots."""
    employees_df = _read_dated_employees(spark, data_dir)
    content_cols = employees_df.drop("snapshot_date").columns
    return estimate_overlaps(
        employees_df,
        "snapshot_date",
        {"member_overlap": MEMBER_KEY, "row_overlap": content_cols},
    )


def approx_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pay quantiles per snapshot and pay type to detect drift before loading."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    return estimate_quantiles(
        _read_dated_employees(spark, data_dir),
        ["snapshot_date", "pay_rate_type"],
        to_number(col("pay_rate")),
        quantiles,
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Find heavy hitters, such as placeholder values, in each natural key column."""
    return find_heavy_hitters(
        read(spark, data_dir, "employees"), MEMBER_KEY, min_support
    )


def pay_rate_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median pay for each position in the latest snapshot, training only on earlier snapshots."""
    position_cols = ["pay_rate_type", "title_description", "organization_level"]
    feed_df = read(spark, data_dir, "employees")
    snapshots = Snapshots.of(feed_df, "run_date")
    train_df = snapshots.rows.where(col("snapshot") < snapshots.count).select(
        *position_cols, _valid_pay_rate().alias("pay")
    )
    latest_positions_df = (
        snapshot(feed_df, "run_date", *snapshots.dates[-1:])
        .select(*position_cols)
        .distinct()
    )
    return estimate_by_group_median(
        train_df, latest_positions_df, position_cols, "pay", "estimated_pay"
    )


def member_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each absent member to the most likely new member, even if name, organization and title all changed."""
    snapshots = Snapshots.of(read(spark, data_dir, "employees"), "run_date")
    match_attributes = {
        "first": folded(col("first_name")),
        "last": folded(col("last_name")),
        "organization": trim("home_organization"),
        "title": when(isnotnull("title_description"), xxhash64("title_description")),
        "unit": col("home_organization_description"),
        "level": col("organization_level"),
        "gender": col("gender"),
        "pay_type": col("pay_rate_type"),
        "representation": col("type_of_representation"),
    }
    return match_members(
        snapshots,
        MEMBER_KEY,
        match_attributes,
        log(_valid_pay_rate()),
        _BLOCKING_KEYS,
        _similarity_features,
    ).select(
        snapshots.date_of(col("snapshot")).alias("snapshot_date"),
        *(col("leaver")[name].alias(f"old_{name}") for name in MEMBER_KEY),
        *(col("joiner")[name].alias(f"new_{name}") for name in MEMBER_KEY),
        "probability",
        "proposed",
    )


def _similarity_features(old: Column, new: Column) -> list[Column]:
    log_pay_ratio = new["measure"] - old["measure"]
    return [
        *(
            levenshtein_similarity(old[name], new[name]) >= 0.75
            for name in ("first", "last")
        ),
        *(
            log_pay_ratio.between(lower, upper)
            for lower, upper in pairwise(_PAY_RAISE_BOUNDS)
        ),
        log_pay_ratio == 0,
        log_pay_ratio.isNull(),
    ]


def _valid_pay_rate() -> Column:
    pay = to_number(col("pay_rate"))
    return when((pay > 0) & (pay < float("inf")), pay)


def _read_dated_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_snapshot_date(read(spark, data_dir, "employees"), "run_date")

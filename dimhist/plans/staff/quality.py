"""Data quality reports on the raw staff feed, including the data loss that loading it would cause."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dimhist.functions.dates import (
    epoch_seconds,
    start_of_day,
    format_start_of_day,
    utc_to_est,
)
from dimhist.operators.identity import find_spelling_variants, find_typo_pairs
from dimhist.operators.migrate import profile_integer_cast
from dimhist.operators.presence import Snapshots
from dimhist.operators.profile import (
    profile_columns,
    find_duplicate_keys,
    evaluate_candidate_keys,
    profile_run_dates,
    profile_volatility,
)
from dimhist.plans.staff import MEMBER_KEY
from dimhist.plans.tables import read


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw run date with its row count, load order and the date representations that loads use."""
    snapshot_date = col("snapshot_date")
    return profile_run_dates(read(spark, data_dir, "employees"), "run_date").select(
        "run_date",
        "n_rows",
        snapshot_date,
        epoch_seconds(snapshot_date).alias("epoch_seconds"),
        format_start_of_day(snapshot_date).alias("begin_text"),
        utc_to_est(start_of_day(snapshot_date)).alias("est_time"),
        "load_order",
    )


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and lengths per column and snapshot."""
    return profile_columns(read(spark, data_dir, "employees"), ["run_date"])


def feed_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what deduplication drops: duplicate member keys per snapshot and their conflicting columns."""
    return find_duplicate_keys(
        read(spark, data_dir, "employees"), [*MEMBER_KEY, "run_date"]
    )


def migration_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data loss from casting pay to an integer, per pay type."""
    return profile_integer_cast(
        read(spark, data_dir, "employees"), "pay_rate", ["pay_rate_type"]
    )


def natural_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct rows that would collide under each candidate natural key."""
    optional_columns = ["home_organization", "title_description", "gender"]
    return evaluate_candidate_keys(
        read(spark, data_dir, "employees"),
        ["last_name", "first_name"],
        optional_columns,
        "run_date",
    )


def attribute_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each attribute changes and reverts between snapshots."""
    return profile_volatility(
        read(spark, data_dir, "employees"), MEMBER_KEY, "run_date"
    )


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that differ only in case, padding or Unicode normalization, each with its preferred spelling."""
    return find_spelling_variants(
        read(spark, data_dir, "employees"), MEMBER_KEY
    ).selectExpr(
        *MEMBER_KEY,
        "n_rows",
        "preferred.last_name AS preferred_last_name",
        "preferred.first_name AS preferred_first_name",
        "preferred.home_organization AS preferred_organization",
    )


def key_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find member pairs that are likely the same person with a one-character typo in the last name."""
    snapshots = Snapshots.of(read(spark, data_dir, "employees"), "run_date")
    return find_typo_pairs(snapshots, MEMBER_KEY, "last_name").selectExpr(
        "first_name",
        "home_organization",
        "a.text AS last_name_a",
        "b.text AS last_name_b",
        "a.n_snapshots AS n_snapshots_a",
        "b.n_snapshots AS n_snapshots_b",
    )

"""Joiners, leavers, returners and transfers across snapshots of the staff feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dimhist.operators.identity import find_identity_chains
from dimhist.operators.presence import (
    Snapshots,
    diff_snapshot_row_counts,
    compute_headcounts,
    find_key_changes,
    find_presence_intervals,
    find_stale_open_rows,
)
from dimhist.plans.staff import MEMBER_KEY
from dimhist.plans.tables import read


def member_presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's intervals of continuous presence in the feed."""
    return find_presence_intervals(_read_snapshots(spark, data_dir), MEMBER_KEY)


def headcount_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount, joiners, returners and leavers per organization and snapshot."""
    return compute_headcounts(
        _read_snapshots(spark, data_dir), MEMBER_KEY, ["home_organization"]
    )


def employee_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers, where a name leaves exactly one organization and joins exactly one in the same snapshot."""
    snapshots = _read_snapshots(spark, data_dir)
    return find_key_changes(
        snapshots.attendance(MEMBER_KEY),
        MEMBER_KEY,
        snapshots.count,
        ["home_organization"],
    ).select(
        snapshots.date_of(col("snapshot")).alias("snapshot_date"),
        "leaver.last_name",
        "leaver.first_name",
        col("leaver.home_organization").alias("from_organization"),
        col("joiner.home_organization").alias("to_organization"),
    )


def employee_identity_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each person to one stable identity across transfers and last name changes."""
    chains_df = find_identity_chains(
        _read_snapshots(spark, data_dir), MEMBER_KEY, ["home_organization", "last_name"]
    )
    return chains_df.selectExpr(
        "node.*",
        "root.last_name AS person_last_name",
        "root.first_name AS person_first_name",
        "root.home_organization AS person_organization",
        "size AS n_members",
    )


def stale_open_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions that are still open although their member has left the feed."""
    dimension_df = read(spark, data_dir, "employee_dim").select(
        "key", *MEMBER_KEY, "end_date"
    )
    return find_stale_open_rows(
        dimension_df, _read_snapshots(spark, data_dir), MEMBER_KEY
    ).drop("end_date")


def snapshot_diff_counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each snapshot against the previous one, counting duplicate rows that a set difference would miss."""
    return diff_snapshot_row_counts(_read_snapshots(spark, data_dir))


def _read_snapshots(spark: SparkSession, data_dir: str) -> Snapshots:
    return Snapshots.of(read(spark, data_dir, "employees"), "run_date")

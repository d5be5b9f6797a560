"""Maintenance jobs for the account dimension: audits, repairs, reconciliation and exports."""

import logging

from pyspark.sql import DataFrame, SparkSession

from dimhist.operators.identity import cluster_by_shared_attributes
from dimhist.operators.reconcile import detect_drift, reconcile
from dimhist.operators.upkeep import (
    audit,
    compact_versions,
    overwrite_type1_history,
    repair_history,
)
from dimhist.plans.accounts import ACCOUNT_KEY, ACCOUNT_DIM_SPEC, NAME_COLUMNS
from dimhist.plans.tables import read, get_results_database
from dimhist.sources.catalog import Warehouse
from dimhist.sources.export import export_sorted
from dimhist.sources.scratch import materialize, new_scratch_path, tidying_up

log = logging.getLogger(__name__)


def dimension_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that fail the dimension's integrity checks, one row per violation."""
    violations_df = audit(read(spark, data_dir, "account_dim"), ACCOUNT_DIM_SPEC)
    return violations_df.replace("null_key", "null_account", "problem")


@tidying_up()
def history_repair(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a copy of the dimension with no gaps or overlaps between an account's versions."""
    repaired_df = repair_history(read(spark, data_dir, "account_dim"), ACCOUNT_KEY)
    return get_results_database(spark, warehouse).write(
        "account_dim_repaired", repaired_df
    )


@tidying_up()
def history_overwrite_type1(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a copy with each account's latest score applied to all its versions, for reports that group by score."""
    overwritten_df = overwrite_type1_history(
        read(spark, data_dir, "account_dim"), ACCOUNT_DIM_SPEC
    )
    return get_results_database(spark, warehouse).write(
        "account_dim_overwritten", overwritten_df
    )


@tidying_up()
def history_compact(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a copy without redundant versions, plus a mapping from old to retained surrogate keys."""
    compacted_df, key_map_df = compact_versions(
        read(spark, data_dir, "account_dim"), ACCOUNT_DIM_SPEC
    )
    database = get_results_database(spark, warehouse)
    database.require_new("account_dim_compacted")
    database.write("account_key_map", key_map_df, replace=True)
    return database.write("account_dim_compacted", compacted_df)


def dimension_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric difference of the live table and its backup, and log whether they match."""
    live_df = read(spark, data_dir, "account_dim")
    backup_df = read(spark, data_dir, "account_dim_backup")
    diff_df = materialize(reconcile(live_df, backup_df, ("live", "backup")))
    if diff_df.isEmpty():
        log.info("account_dim equals its backup")
    else:
        log.warning("account_dim differs from its backup")
    return diff_df


def backup_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, by surrogate key, the changes a restore would lose and any edits made outside a load."""
    return detect_drift(
        read(spark, data_dir, "account_dim_backup"),
        read(spark, data_dir, "account_dim"),
        ACCOUNT_DIM_SPEC,
    )


def history_sorted_export(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    *,
    files: int | None = None
) -> DataFrame:
    """Export the dimension to a new folder, sorted by account and version, with no account split across files."""
    return export_sorted(
        read(spark, data_dir, "account_dim"),
        ACCOUNT_KEY,
        folder or new_scratch_path(spark, "export"),
        files,
    )


def duplicate_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that likely share a holder, linked transitively by a matching name and city in any version."""
    clusters_df = cluster_by_shared_attributes(
        read(spark, data_dir, "account_dim"), "account_number", [*NAME_COLUMNS, "city"]
    )
    return clusters_df.toDF("account_number", "master_account", "n_accounts")

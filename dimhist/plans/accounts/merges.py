"""Jobs that merge the staged snapshot into the account dimension under different specs. No tables are written."""

from pyspark.sql import DataFrame, SparkSession

from dimhist.operators.merge import classify, merge
from dimhist.plans.accounts import (
    ACCOUNT_KEY,
    ACCOUNT_DIM_SPEC,
    DEMOGRAPHIC_COLUMNS,
    NAME_COLUMNS,
    RUN_DATE,
    SCORE_COLUMNS,
)
from dimhist.plans.tables import read
from dimhist.spec import DimensionSpec


def merge_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge with the default spec: the score is overwritten (Type 1) and other changes create a version (Type 2)."""
    return _run_merge(spark, data_dir, ACCOUNT_DIM_SPEC)


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each account under the default spec as new, absent, type2, type1 or unchanged."""
    return classify(
        read(spark, data_dir, "account_dim"),
        read(spark, data_dir, "account_stage"),
        ACCOUNT_DIM_SPEC,
    )


def merge_type1_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all attributes as Type 1: every change overwrites the open row, and no row is closed."""
    return _run_merge(
        spark, data_dir, _build_tracking_spec(type1=ACCOUNT_DIM_SPEC.attributes)
    )


def merge_type2_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all attributes as Type 2: every change, including to the score, creates a new version."""
    return _run_merge(
        spark, data_dir, _build_tracking_spec(type2=ACCOUNT_DIM_SPEC.attributes)
    )


def merge_untracked_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge with names excluded from change detection; they are updated only when a tracked column changes."""
    return _run_merge(
        spark,
        data_dir,
        _build_tracking_spec(
            type2=DEMOGRAPHIC_COLUMNS, type1=SCORE_COLUMNS, untracked=NAME_COLUMNS
        ),
    )


def merge_partial_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge only salary and score; a new version inherits the other columns."""
    return _run_merge(
        spark, data_dir, _build_tracking_spec(type2=["salary"], type1=SCORE_COLUMNS)
    )


def merge_close_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat the source as a full snapshot and close accounts that are missing from it."""
    return _run_merge(spark, data_dir, ACCOUNT_DIM_SPEC, close_absent=True)


def _build_tracking_spec(**attributes: list[str]) -> DimensionSpec:
    """Build a spec that deduplicates to the same rows as the default spec, whichever attributes it loads."""
    return DimensionSpec.of(
        ACCOUNT_KEY,
        rank_by=[*ACCOUNT_DIM_SPEC.rank_by, *ACCOUNT_DIM_SPEC.attributes],
        **attributes
    )


def _run_merge(
    spark: SparkSession, data_dir: str, spec: DimensionSpec, close_absent: bool = False
) -> DataFrame:
    dimension = read(spark, data_dir, "account_dim")
    source = read(spark, data_dir, "account_stage")
    return merge(dimension, source, spec, RUN_DATE, close_absent=close_absent)

"""Change prediction and anomaly detection for upcoming loads of the account dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dimhist.models.change_risk import predict_change_risk
from dimhist.models.run_health import detect_anomalous_runs
from dimhist.plans.accounts import ACCOUNT_KEY, FEED_DIM_SPEC, LAST_LOAD_DATE
from dimhist.plans.tables import read


def account_change_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2014, 5, 26),
    months: int = 6,
) -> DataFrame:
    """Return each account's probability of a new version in the ``months`` after ``cutoff``, and the actual outcome."""
    return predict_change_risk(
        read(spark, data_dir, "account_dim"), ACCOUNT_KEY, cutoff, months
    )


def bad_snapshot_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed run against the others and flag anomalous runs that should not be loaded."""
    feed = read(spark, data_dir, "account_feed")
    dimension = read(spark, data_dir, "account_dim")
    return detect_anomalous_runs(
        feed, dimension, FEED_DIM_SPEC, "run_date", LAST_LOAD_DATE
    )

"""Streaming jobs for the account feed and postings.

Each job processes all available files and returns its output table. Pass the ``folder`` of a
previous run to resume it. ``stream_database`` exposes a folder's tables by name to other readers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, to_date
from pyspark.sql.types import StructType

from dimhist.functions.dates import parse_run_date
from dimhist.operators.facts import look_up_in_periods
from dimhist.operators.joins import matched
from dimhist.operators.periods import build_periods
from dimhist.plans.accounts import ACCOUNT_KEY, FEED_DIM_SPEC
from dimhist.plans.tables import read, stream
from dimhist.sources.scratch import materialize, new_scratch_path
from dimhist.streaming.dimension import DimensionLoadJob
from dimhist.streaming.facts import FactEnrichmentJob, RunningTotalsJob
from dimhist.streaming.feeds import DeliveryMonitorJob, LatestValuesJob

_CITY_TOTALS_SCHEMA = "month_start date, matched boolean, city string, n_postings bigint, total_amount decimal(22,2)"


def stream_dimension_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the account dimension incrementally from the feed, handling late and duplicate extracts."""
    feed = stream(spark, data_dir, "account_feed")
    return DimensionLoadJob(
        feed, folder or new_scratch_path(spark, "stream"), FEED_DIM_SPEC, "run_date"
    ).drain()


def stream_current_accounts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Keep each account's latest values; an older change that comes late never replaces a newer one."""
    feed = stream(spark, data_dir, "account_feed").select(
        *ACCOUNT_KEY, "record_id", *FEED_DIM_SPEC.attributes, "timestamp_test"
    )
    return LatestValuesJob(
        feed,
        folder or new_scratch_path(spark, "stream"),
        ACCOUNT_KEY,
        ["timestamp_test", "record_id"],
    ).drain()


def stream_delivery_monitor(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count duplicates, missing keys, missing or invalid run dates, and late records per arrival date."""
    feed = stream(spark, data_dir, "account_feed").withColumns(
        {
            "received_on": to_date("received_at"),
            "due_on": parse_run_date(col("run_date")),
        }
    )
    checks = {
        "n_keyless": expr("nvl(account_number, '') = ''"),
        "n_undated": expr("due_on IS NULL"),
        "n_late": expr("due_on < received_on"),
    }
    return DeliveryMonitorJob(
        feed,
        folder or new_scratch_path(spark, "stream"),
        "record_id",
        "received_on",
        checks,
    ).drain()


def stream_postings_by_city(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain running posting totals by month and by the account's city at posting time."""
    city_periods_df = materialize(
        build_periods(read(spark, data_dir, "account_dim"), ACCOUNT_KEY, ["city"])
    )

    def compute_increments(batch_df: DataFrame) -> DataFrame:
        matched_periods_df = materialize(
            matched(city_periods_df, batch_df, ACCOUNT_KEY)
        )
        return look_up_in_periods(
            batch_df, matched_periods_df, ACCOUNT_KEY, "posted_at"
        ).selectExpr(
            "trunc(posted_at, 'month') AS month_start",
            "applies IS NOT NULL AS matched",
            "applies.city",
            "1L AS n_postings",
            "nvl(amount, 0) AS total_amount",
        )

    postings = stream(spark, data_dir, "account_postings")
    schema = StructType.fromDDL(_CITY_TOTALS_SCHEMA)
    group_cols = ["month_start", "matched", "city"]
    return RunningTotalsJob(
        postings,
        folder or new_scratch_path(spark, "stream"),
        compute_increments,
        schema,
        group_cols,
    ).drain()


def stream_postings_latest_record(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Enrich postings with the feed's city and salary as of posting time, updating them when late records arrive."""
    job = FactEnrichmentJob(
        stream(spark, data_dir, "account_postings").drop("amount"),
        stream(spark, data_dir, "account_feed").select(
            *ACCOUNT_KEY, "timestamp_test", "record_id", "city", "salary"
        ),
        folder or new_scratch_path(spark, "stream"),
        keys=ACCOUNT_KEY,
        fact_id="posting_id",
        fact_time="posted_at",
        record_time="timestamp_test",
        rank_by=["record_id"],
        shown=[
            "posting_id",
            *ACCOUNT_KEY,
            "record.record_id",
            "record.city",
            "record.salary",
        ],
    )
    return job.drain()

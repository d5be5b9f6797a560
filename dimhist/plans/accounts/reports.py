"""Reports that read the account dimension."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from dimhist.functions.dates import add_months
from dimhist.operators.temporal import (
    as_of,
    as_of_dates,
    current,
    count_days_per_year,
    compute_net_changes,
)
from dimhist.operators.views import (
    build_change_log,
    compute_load_stats,
    with_current_and_prior,
)
from dimhist.plans.accounts import (
    ACCOUNT_KEY,
    ACCOUNT_DIM_SPEC,
    LAST_LOAD_DATE,
    RUN_DATE,
    SCORE_COLUMNS,
)
from dimhist.plans.tables import read


def dimension_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row for each account, with its earliest begin date and version count."""
    return current(read(spark, data_dir, "account_dim"), ACCOUNT_KEY).drop(
        "end_date", "most_recent"
    )


def dimension_as_of(
    spark: SparkSession, data_dir: str, time: datetime = datetime(2014, 6, 26)
) -> DataFrame:
    """Return a point-in-time view of the dimension as of ``time``."""
    return as_of(read(spark, data_dir, "account_dim"), ACCOUNT_KEY, time)


def monthly_city_totals(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2013, 1, 1),
    months: int = 24,
) -> DataFrame:
    """Compute account counts and salary totals per city at the start of each month."""
    month_starts = [add_months(first_month, offset) for offset in range(months)]
    accounts = as_of_dates(
        read(spark, data_dir, "account_dim"),
        ACCOUNT_KEY,
        ["city", "salary"],
        month_starts,
        "month_start",
    )
    return accounts.groupBy("month_start", "city").agg(
        count("*").alias("n_accounts"),
        count("salary").alias("n_salaries"),
        F.sum("salary").alias("total_salary"),
    )


def yearly_city_averages(
    spark: SparkSession, data_dir: str, until: date = RUN_DATE
) -> DataFrame:
    """Compute account-days and mean salary per year and city, weighting each version by its days in effect."""
    yearly_durations = count_days_per_year(
        read(spark, data_dir, "account_dim"), ACCOUNT_KEY, ["city", "salary"], until
    )
    return yearly_durations.groupBy("year", "city").agg(
        expr("sum(days) AS account_days"),
        expr(
            "double(sum(salary * days)) / sum(IF(salary IS NULL, NULL, days)) AS mean_salary"
        ),
    )


def dimension_net_changes(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2014, 1, 1),
    stop: date = LAST_LOAD_DATE,
) -> DataFrame:
    """Return the net changes between ``start`` and ``stop``, excluding changes that were reverted."""
    return compute_net_changes(
        read(spark, data_dir, "account_dim"), ACCOUNT_DIM_SPEC, start, stop
    )


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per Type 2 attribute change, with the account, change time, and old and new values."""
    return build_change_log(read(spark, data_dir, "account_dim"), ACCOUNT_DIM_SPEC)


def history_with_current_and_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version with its city's effective date, the prior city, and the latest city and score."""
    versions = with_current_and_prior(
        read(spark, data_dir, "account_dim"),
        ACCOUNT_KEY,
        "city",
        ["city", *SCORE_COLUMNS],
    )
    return versions.select(
        "key",
        *ACCOUNT_KEY,
        "city",
        "city_since",
        "prior_city",
        "current_city",
        "current_double_test"
    )


def load_history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows inserted and closed by each past load, with a running total of open versions."""
    return compute_load_stats(read(spark, data_dir, "account_dim"))

"""Jobs that join the postings fact table to the account versions in effect at posting time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from dimhist.functions.dates import moment
from dimhist.layout import HISTORY_ORDER
from dimhist.operators.dedupe import dedupe
from dimhist.operators.facts import (
    fill_placeholders,
    build_inferred_members,
    look_up,
    find_restated_keys,
    assign_storage_tiers,
)
from dimhist.operators.joins import join_null_safe
from dimhist.operators.merge import merge
from dimhist.operators.numbering import get_max_surrogate_key
from dimhist.plans.accounts import ACCOUNT_KEY, ACCOUNT_DIM_SPEC, RUN_DATE
from dimhist.plans.tables import read, get_results_database
from dimhist.sources.catalog import Warehouse
from dimhist.sources.scratch import materialize, tidying_up


@tidying_up()
def postings_key_lookup(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write every posting with its account version's surrogate key, or a status explaining the failed lookup."""
    postings, dimension = _read_inputs(spark, data_dir)
    keyed_postings = look_up(postings, dimension, ACCOUNT_KEY, "posted_at").select(
        *postings.columns, col("applies.key").alias("account_key"), "status"
    )
    keyed_postings = keyed_postings.replace(
        "unknown_member", "unknown_account", "status"
    )
    return get_results_database(spark, warehouse).write(
        "account_postings_keyed", keyed_postings
    )


def postings_as_was_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate postings by year and city, using both the city at posting time (as-was) and the latest (as-is)."""
    postings, dimension = _read_inputs(spark, data_dir)
    account_totals = (
        look_up(postings, dimension, ACCOUNT_KEY, "posted_at", ["city"])
        .where("applies IS NOT NULL")
        .groupBy(
            *ACCOUNT_KEY,
            expr("year(posted_at) AS posting_year"),
            expr("applies.city AS city_then")
        )
        .agg(expr("count(*) AS n"), expr("nvl(sum(amount), 0) AS amount"))
    )
    cities = dimension.selectExpr(*ACCOUNT_KEY, *HISTORY_ORDER, "city AS city_now")
    joined = join_null_safe(
        account_totals, dedupe(cities, ACCOUNT_KEY, HISTORY_ORDER), ACCOUNT_KEY
    )
    unpivoted = joined.selectExpr(
        "*", "posexplode(array(city_then, city_now)) AS (as_is, city)"
    )
    return unpivoted.groupBy("posting_year", "city").agg(
        expr("sum(IF(as_is = 0, n, 0)) AS n_as_was"),
        expr("CAST(sum(IF(as_is = 0, amount, 0)) AS decimal(22,2)) AS amount_as_was"),
        expr("sum(IF(as_is = 1, n, 0)) AS n_as_is"),
        expr("CAST(sum(IF(as_is = 1, amount, 0)) AS decimal(22,2)) AS amount_as_is"),
    )


@tidying_up()
def postings_inferred_members(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the dimension with placeholders for accounts found only in postings, and return the new placeholders.

    A rerun in the same warehouse starts from the stored table, so it adds no rows.
    """
    postings, dimension = _read_inputs(spark, data_dir)
    database = get_results_database(spark, warehouse)
    table = "account_dim_with_placeholders"
    if database.has(table):
        dimension = database.read(table)
    placeholders = build_inferred_members(dimension, postings, ACCOUNT_KEY, "posted_at")
    is_new = col("key") > get_max_surrogate_key(dimension)
    return database.write(
        table, dimension.unionByName(placeholders), replace=True
    ).where(is_new)


def merge_into_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge after early-arriving postings, filling their placeholders in place so their surrogate keys stay valid."""
    postings, dimension = _read_inputs(spark, data_dir)
    early_postings = postings.where(col("posted_at") < moment(RUN_DATE))
    source = read(spark, data_dir, "account_stage")
    with_placeholders = dimension.unionByName(
        build_inferred_members(dimension, early_postings, ACCOUNT_KEY, "posted_at")
    )
    return merge(
        materialize(fill_placeholders(with_placeholders, source, ACCOUNT_DIM_SPEC)),
        source,
        ACCOUNT_DIM_SPEC,
        RUN_DATE,
    )


def postings_restate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings whose surrogate key differs between the live dimension and its backup."""
    postings, dimension = _read_inputs(spark, data_dir)
    backup = read(spark, data_dir, "account_dim_backup")
    return find_restated_keys(
        postings.drop("amount"), backup, dimension, ACCOUNT_KEY, "posted_at"
    ).drop("posted_at")


@tidying_up()
def history_archive(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2014, 1, 1),
    *,
    warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the dimension partitioned by storage tier: open, closed and archive (old rows no posting references)."""
    postings, dimension = _read_inputs(spark, data_dir)
    tiered_dimension = assign_storage_tiers(
        dimension, postings, ACCOUNT_KEY, "posted_at", cutoff
    ).withColumnRenamed("n_facts", "n_postings")
    stored_dimension = get_results_database(spark, warehouse).write(
        "account_dim_tiered", tiered_dimension, partition_by=["store"]
    )
    return stored_dimension.select("key", *ACCOUNT_KEY, "n_postings", "store")


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read(spark, data_dir, "account_postings"), read(
        spark, data_dir, "account_dim"
    )

"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, spark_partition_id

from dimhist.layout import as_first_versions
from dimhist.operators.dedupe import dedupe
from dimhist.operators.joins import join_null_safe, split_by_match
from dimhist.operators.merge import classify, merge
from dimhist.operators.numbering import number_rows
from dimhist.operators.replay import replay, replay_states
from dimhist.operators.sequences import group_and_order, lag_row
from dimhist.operators.skew import HOT_GROUP_ROWS_CONF
from dimhist.operators.staging import with_snapshot_date, snapshot
from dimhist.operators.time_joins import as_of_join
from dimhist.operators.views import cluster_by_natural_key
from dimhist.plans.accounts import ACCOUNT_DIM_SPEC, FEED_DIM_SPEC, RUN_DATE, reports
from dimhist.plans.staff import MEMBER_KEY
from dimhist.plans.staff.movement import snapshot_diff_counted
from dimhist.plans.staff.reports import employee_history_browse, employee_lookup
from dimhist.plans.tables import read
from dimhist.spec import DimensionSpec
from tests.support import get_executed_plan, plans_run, settings

# These settings make Spark plan small tables as it would large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    HOT_GROUP_ROWS_CONF: "500",
}
ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which one hot key accounts for a third of the rows."""
    with settings(spark, LARGE_DATA_CONF):
        member_expr = "IF(id % 3 = 0, 'hot', string(id)) AS member"
        yield spark.range(ROWS, numPartitions=8).selectExpr(
            "id AS key", member_expr, "md5(string(id)) AS city"
        )


def max_partition_share(df):
    sizes = [
        size
        for _, size in df.groupBy(spark_partition_id())
        .agg(count_if(F.hash("*") != 0))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_windows_and_row_numbering_distribute_hot_key(skewed):
    assert max_partition_share(skewed.repartition("member")) > 1 / 3
    assert (
        max_partition_share(
            group_and_order(skewed, ["member"], ["key"])
            .scan(before=lag_row(["city"]))
            .rows
        )
        < 0.2
    )
    assert len(number_rows(skewed, ["member", "key"], "n").inputFiles()) == 8


def test_as_of_join_distributes_facts_with_same_timestamp(skewed):
    changes = skewed.selectExpr("member", "key AS since", "city AS value")
    joined = as_of_join(
        skewed.withColumn("time", lit(7)), changes, ["member"], "time", "since", "value"
    )
    assert max_partition_share(joined) < 0.2


def test_merge_distributes_hot_key_without_aqe(spark, skewed):
    dimension = as_first_versions(skewed, lit(date(2020, 1, 1)))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            max_partition_share(
                classify(
                    dimension, skewed, DimensionSpec.of(["member"], type2=["city"])
                )
            )
            < 0.25
        )


def test_salting_distributes_duplicate_rows(spark, skewed):
    duplicates = skewed.select("member")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched, unmatched = split_by_match(
            duplicates, duplicates.distinct(), ["member"]
        )
        assert max_partition_share(matched) < 0.25
        assert (matched.count(), unmatched.count()) == (ROWS, 0)


def test_aqe_skew_join_applies_directly_after_aggregation(skewed):
    joined = join_null_safe(
        skewed, skewed.groupBy("member").count(), ["member"], "left"
    )
    assert "SortMergeJoin(skew=true)" in get_executed_plan(joined)


def test_deduplication_partially_aggregates_before_single_shuffle(spark, small_dir):
    plan = get_executed_plan(dedupe(read(spark, small_dir, "employees"), MEMBER_KEY))
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan.partition("Exchange")[2]


def test_chained_scans_share_one_shuffle(spark, small_dir):
    assert (
        get_executed_plan(
            reports.history_with_current_and_prior(spark, small_dir)
        ).count("Exchange")
        == 1
    )


def test_merge_passes_closed_rows_through_without_shuffle(spark, small_dir):
    merged = merge(
        read(spark, small_dir, "account_dim"),
        read(spark, small_dir, "account_stage"),
        ACCOUNT_DIM_SPEC,
        RUN_DATE,
    )
    root, *_, above_scan, _, scan = (
        get_executed_plan(merged).strip(" +-\n").splitlines()
    )
    assert "PushedFilters: [IsNotNull(end_date)]" in scan
    assert root == "Union" and re.match(r"\+- \*\(\d+\) Filter", above_scan)


def test_merge_and_replay_join_open_rows_once(spark, small_dir):
    dimension, stage, feed = (
        read(spark, small_dir, f"account_{name}") for name in ("dim", "stage", "feed")
    )
    loads = lambda: merge(dimension, stage, ACCOUNT_DIM_SPEC, RUN_DATE), lambda: replay(
        dimension, feed, FEED_DIM_SPEC, "run_date"
    )
    for load in loads:
        with settings(spark, LARGE_DATA_CONF), plans_run(spark) as plans:
            assert "Exchange" not in get_executed_plan(load())
        assert sum("Join" in plan for plan in plans) == 1
        assert not any("LeftAnti" in plan for plan in plans)


def test_clustering_does_not_split_keys_in_partitions_above_advisory_size(spark):
    versions = spark.range(ROWS, numPartitions=8).selectExpr(
        "id AS key", "id % 9000 AS member", "-id AS version"
    )
    with settings(spark, LARGE_DATA_CONF):
        rows = (
            cluster_by_natural_key(versions, ["member"])
            .select("member", spark_partition_id(), "version")
            .collect()
        )
    groups = [
        [row.version for row in group]
        for _, group in groupby(rows, lambda row: row[:2])
    ]
    assert len(groups) == 9000 and all(group == sorted(group) for group in groups)


def test_snapshot_diff_shuffles_each_row_once(spark, small_dir):
    plan = get_executed_plan(snapshot_diff_counted(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert (
        "Generate"
        not in plan.partition("Exchange hashpartitioning")[2].partition(
            "BroadcastQueryStage"
        )[0]
    )


def test_replay_states_need_no_additional_shuffle(spark, small_dir):
    feed = with_snapshot_date(read(spark, small_dir, "account_feed"), "run_date")
    states = replay_states(
        read(spark, small_dir, "account_dim"), feed, FEED_DIM_SPEC, "snapshot_date"
    )
    assert "Exchange" not in get_executed_plan(states.after(date(2015, 3, 26)))


def test_filters_and_limits_are_pushed_down(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        lookup_plan = get_executed_plan(employee_lookup(spark, small_dir))
    assert "EqualTo(first_name,ORVELLA)" in lookup_plan and "gender" not in lookup_plan
    assert "In(run_date" in get_executed_plan(
        snapshot(read(spark, small_dir, "employees"), "run_date", date(2015, 4, 1))
    )
    assert "TakeOrderedAndProject" in get_executed_plan(
        employee_history_browse(spark, small_dir)
    )

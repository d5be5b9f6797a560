"""Tests comparing the operators that replace windows, sorts and self-joins with naive implementations."""

import random
from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, last, lead, lit, row_number, struct

from dimhist.operators.components import connected_components
from dimhist.operators.dedupe import dedupe
from dimhist.operators.history import build_history
from dimhist.operators.identity import find_typo_pairs
from dimhist.operators.numbering import number_rows
from dimhist.operators.periods import SHORT_HISTORY_ROWS_CONF, build_periods
from dimhist.operators.presence import Snapshots, find_presence_intervals
from dimhist.operators.reconcile import reconcile, same_rows
from dimhist.operators.sequences import (
    last_row,
    lead_row,
    group_and_order,
    last_non_null,
    lag_row,
    running_sum,
    total,
)
from dimhist.operators.time_joins import overlap_join
from dimhist.sources.scratch import materialize
from dimhist.spec import DimensionSpec
from tests.support import assert_rows_equal, get_executed_plan, settings, table

START = datetime(2020, 1, 1)


def test_sliced_scans_match_window_functions(spark, hot_groups):
    rng = random.Random(1)
    groups = ["hot"] * 10 + [None] * 5 + list("abcdefghijklmnop")
    rows = [(rng.choice(groups), n, rng.choice([None] * 20 + [n])) for n in range(300)]
    rows = table(
        spark, "member string, place int, rare int", rows + [("alone", 0, None)]
    )
    predicate = expr("place % 100 < 40")

    sliced_df = (
        group_and_order(rows, ["member"], ["place"])
        .scan(
            before=lag_row(["rare"]), last=last_row(["rare"]), whole=total(col("place"))
        )
        .where(predicate)
        .scan(
            after=lead_row(["rare"]),
            known=last_non_null(col("rare")),
            so_far=running_sum(col("place")),
        )
        .rows
    )

    window = Window.partitionBy("member").orderBy("place")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row = struct("rare")
    expected_df = rows.select(
        "*",
        lag(row).over(window),
        last(row).over(full_window),
        F.sum("place").over(full_window),
    )
    expected_df = expected_df.where(predicate).select(
        "*",
        lead(row).over(window),
        last("rare", True).over(window),
        F.sum("place").over(window),
    )
    assert "_slice" in get_executed_plan(sliced_df)
    assert_rows_equal(sliced_df, expected_df)


def test_row_numbers_are_ordered_across_partitions_and_exceed_32_bits(spark):
    df = spark.range(2000).selectExpr(
        "IF(id = 7, NULL, string(id * 7919 % 2000)) AS name"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(df, ["name"], "n", after=2**40)
    assert_rows_equal(
        numbered_df,
        df.select("name", row_number().over(Window.orderBy("name")) + lit(2**40)),
    )


@pytest.mark.parametrize("short_history", ["0", "10", "1000"])
def test_build_periods_selects_latest_covering_version(
    spark, hot_groups, short_history
):
    rng = random.Random(2)
    rows = [(-1, "never", START, START)]
    for key in range(400):
        begin = START + timedelta(rng.randrange(2000))
        duration_days = rng.choice([0, -3, 1, 2, 5, 5, 20, 20, 90, 300])
        end = None if rng.random() < 0.01 else begin + timedelta(duration_days)
        rows.append((key, rng.choice(["hot", "hot", None, f"m{key % 20}"]), begin, end))
    dimension_df = table(
        spark,
        "key bigint, member string, begin_date timestamp_ntz, end_date timestamp_ntz",
        rows,
    )

    expected = []
    for member in {row[1] for row in rows} - {None}:
        valid_versions = [
            (begin, key, end)
            for key, name, begin, end in rows
            if name == member and (not end or end > begin)
        ]
        boundaries = sorted(
            {
                boundary
                for begin, _, end in valid_versions
                for boundary in (begin, end)
                if boundary
            }
        )
        for start, stop in zip([None, *boundaries], [*boundaries, None]):
            covering_versions = [
                v
                for v in valid_versions
                if start and v[0] <= start < (v[2] or datetime.max)
            ]
            expected.append((member, start, stop, max(covering_versions, default=None)))

    with settings(spark, {SHORT_HISTORY_ROWS_CONF: short_history}):
        assert_rows_equal(build_periods(dimension_df, ["member"]), expected)


@pytest.mark.parametrize("short_history", ["5", "1000"])
def test_overlap_join_returns_all_overlapping_pairs(spark, hot_groups, short_history):
    rng = random.Random(6)

    def pick_member():
        return rng.choice(["hot", "hot", None, f"m{rng.randrange(20)}"])

    def pick_time():
        return START + timedelta(rng.randrange(60))

    records = [(pick_member(), rng.randrange(3), pick_time()) for _ in range(150)]
    records = table(spark, "member string, tier int, at timestamp_ntz", records)
    history_df = materialize(
        build_history(records, DimensionSpec.of(["member"], type2=["tier"]), "at")
    )
    rows = [
        (
            key,
            pick_member(),
            pick_time() - timedelta(5),
            rng.choice([None, pick_time(), pick_time()]),
        )
        for key in range(100)
    ]
    dimension_df = table(
        spark,
        "key bigint, member string, begin_date timestamp_ntz, end_date timestamp_ntz",
        rows,
    )

    expected = []
    for (key, name, begin, end), history_row in product(rows, history_df.collect()):
        start = max(begin, history_row.begin_date)
        stop = min(filter(None, [end, history_row.end_date]), default=None)
        if name and name == history_row.member and (stop is None or start < stop):
            expected.append((key, history_row.tier, start, stop))

    with settings(spark, {SHORT_HISTORY_ROWS_CONF: short_history}):
        joined_df = overlap_join(dimension_df, history_df, ["member"])
    assert_rows_equal(
        joined_df.select("key", "tier", "valid_from", "valid_to"), expected
    )


def test_connected_components_of_long_chain_star_and_isolated_node(spark, hot_groups):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1200)),
        (2000, 2000),
        (1500, 1000),
    ]
    nodes_df = table(
        spark,
        "node int",
        [(node,) for node in {node for edge in edges for node in edge}],
    )
    assert_rows_equal(
        connected_components(nodes_df, table(spark, "a int, b int", edges)),
        [
            *((n, 0, 300) for n in chain),
            *((n, 1000, 201) for n in [*range(1000, 1200), 1500]),
            (2000, 2000, 1),
        ],
    )


def test_typo_pairs_match_levenshtein_self_join(spark):
    rng = random.Random(4)
    names = sorted(
        {"".join(rng.choices("abé\U0001f600", k=rng.randrange(6))) for _ in range(300)}
    )
    rows = [(name, "org", f"1/{rng.randint(1, 3)}/2020") for name in names]
    feed_df = table(spark, "name string, org string, run_date string", rows)
    result_df = find_typo_pairs(
        Snapshots.of(feed_df, "run_date"), ["name", "org"], "name"
    )
    all_pairs_df = feed_df.alias("a").join(feed_df.alias("b"), "org")
    expected_df = all_pairs_df.where(
        "a.name < b.name AND a.run_date != b.run_date AND levenshtein(a.name, b.name) = 1"
    )
    assert expected_df.count() > 100
    assert_rows_equal(
        result_df.select("a.text", "b.text"), expected_df.select("a.name", "b.name")
    )


@pytest.mark.parametrize("count", [63, 64, 130])
def test_presence_intervals_over_many_snapshots(spark, count):
    days = [START.date() + timedelta(n) for n in range(count)]
    rows = [("always", f"{day:%m/%d/%Y}") for day in days]
    rows += [("away", f"{day:%m/%d/%Y}") for day in days[:2] + days[-3:]]
    assert_rows_equal(
        find_presence_intervals(
            Snapshots.of(
                table(spark, "name string, run_date string", rows), "run_date"
            ),
            ["name"],
        ),
        [
            ("always", 1, days[0], days[-1], count, None),
            ("away", 1, days[0], days[1], 2, days[2]),
            ("away", 2, days[-3], days[-1], 3, None),
        ],
    )


def test_dedupe_keeps_one_whole_row_with_nulls_lowest_and_nan_highest(spark):
    nan = float("nan")
    rows = [
        (None, None, 9.0),
        (None, 1, None),
        ("a", 1, nan),
        ("a", 1, float("inf")),
        ("b", 1, 9.0),
        ("b", 2, 1.0),
    ]
    rows = table(spark, "id string, first int, second double", rows * 2)
    assert_rows_equal(
        dedupe(rows, ["id"]), [(None, 1, None), ("a", 1, nan), ("b", 2, 1.0)]
    )
    assert_rows_equal(
        dedupe(rows, ["id"], ["second"]),
        [(None, None, 9.0), ("a", 1, nan), ("b", 1, 9.0)],
    )


def test_reconcile_ignores_duplicates_but_same_rows_counts_them(spark):
    schema = "id int, tags map<string,int>"
    shared_row = (None, [("a", 1), ("b", 2)])
    left = table(spark, schema, [shared_row, shared_row, (1, [])])
    right = table(spark, schema, [(None, shared_row[1][::-1]), (1, None)])
    assert_rows_equal(reconcile(left, right), [("left", 1, {}), ("right", 1, None)])
    assert same_rows(left, left)
    assert not same_rows(left.where("id IS NULL"), right.where("id IS NULL"))

"""Tests for how jobs partition feeds that are too large for one task. All staff and account data is synthetic."""

import json
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import input_file_name, udf

from dimhist.errors import LoadRejectedError
from dimhist.jobs.load import first_load
from dimhist.jobs.schedule import scheduled_load
from dimhist.operators.numbering import fill_missing_surrogate_keys, number_rows
from dimhist.operators.sizing import TASK_ROWS_CONF
from dimhist.operators.staging import verify_deduplicated
from dimhist.plans.staff import (
    derived,
    derived_sql,
    estimates,
    loads,
    loads_sql,
    movement,
    movement_sql,
    quality,
    quality_sql,
)
from dimhist.plans.tables import read
from dimhist.sources import scratch
from dimhist.sources.catalog import Warehouse
from dimhist.spec import LoadSpec
from tests.support import (
    HOT_GROUP_CONF,
    SOURCE_SCHEMA,
    SPEC,
    assert_matches_sql,
    assert_rows_equal,
    plans_run,
    settings,
    sql_rows,
    table,
)
from tests.test_jobs import FEED, write_feed
from tests.test_schedule import SPEC_DOCUMENT


@pytest.fixture
def small_tasks(spark, odd_dir):
    """Set the task size to 1/20 of the feed and lower the hot-key threshold to a few rows."""
    with settings(
        spark,
        HOT_GROUP_CONF
        | {TASK_ROWS_CONF: str(read(spark, odd_dir, "employees").count() // 20)},
    ):
        yield


def find_hash_shuffles(plans):
    """Return the key columns and partition count of each hash shuffle in the query plans."""
    matches = re.findall(
        r"Arguments: hashpartitioning\((.*), (\d+)\), ", "\n".join(plans)
    )
    return {
        (re.sub(r"#\d+L?", "", keys), int(num_partitions))
        for keys, num_partitions in matches
    }


def find_resized_shuffle_keys(spark, plans):
    """Return the keys of shuffles that use more partitions than the session default."""
    return {
        keys
        for keys, partitions in find_hash_shuffles(plans)
        if partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
    }


def max_rows_per_file(df):
    """Return the maximum row count written by one task. The DataFrame must be read directly from files."""
    return max(
        count
        for _, count in df.select(input_file_name().alias("file"))
        .groupBy("file")
        .count()
        .collect()
    )


def test_matching_finds_same_pairs_in_small_tasks_without_per_block_shuffle(
    spark, odd_dir, request
):
    with plans_run(spark) as plans:
        expected = (
            estimates.member_match_model(spark, odd_dir).drop("probability").collect()
        )
    assert expected and not any(
        "_line" in keys
        for keys, _ in find_hash_shuffles(plans)
        if "_anchor" not in keys
    )
    request.getfixturevalue("small_tasks")
    with plans_run(spark) as plans:
        assert_rows_equal(
            estimates.member_match_model(spark, odd_dir).drop("probability"), expected
        )
    assert "_anchor" in {keys for keys, _ in find_hash_shuffles(plans)}


def test_natural_key_candidates_scales_partitions_without_join(
    spark, odd_dir, small_tasks
):
    with plans_run(spark) as plans:
        assert_matches_sql(
            quality.natural_key_candidates(spark, odd_dir),
            odd_dir,
            quality_sql.KEY_COLLISIONS,
        )
    assert find_resized_shuffle_keys(spark, plans) == {"_bucket"}
    assert not any("Join" in plan for plan in plans)


def test_person_dimension_shuffles_by_member_and_by_person(spark, odd_dir, small_tasks):
    with plans_run(spark) as plans:
        assert_matches_sql(
            derived.person_dimension_build(spark, odd_dir),
            odd_dir,
            derived_sql.PERSON_HISTORY,
        )
    assert find_resized_shuffle_keys(spark, plans) == {
        "node",
        "person_last_name, person_first_name, person_home_organization",
    }


def test_backup_expiry_scales_partitions_for_deduplication(spark, odd_dir, small_tasks):
    with plans_run(spark) as plans:
        status_counts = Counter(
            row.status for row in loads.backup_expiry(spark, odd_dir).collect()
        )
    assert (status_counts["live"], status_counts["kept"]) == (1, 3)
    assert "last_name, first_name, home_organization" in find_resized_shuffle_keys(
        spark, plans
    )


def test_feed_deduplication_scales_partitions(spark, odd_dir, small_tasks):
    with plans_run(spark) as plans:
        assert_matches_sql(
            loads.employee_feed_dedupe(spark, odd_dir),
            odd_dir,
            loads_sql.DEDUPLICATED_FEED,
        )
    assert find_resized_shuffle_keys(spark, plans) == {
        "last_name, first_name, home_organization, run_date"
    }


def test_feed_migration_scales_partitions(spark, odd_dir, request):
    filler_cols = "double_test", "decimal_test"
    expected = loads.employee_feed_migrate(spark, odd_dir).drop(*filler_cols).collect()
    request.getfixturevalue("small_tasks")
    with plans_run(spark) as plans:
        assert_rows_equal(
            loads.employee_feed_migrate(spark, odd_dir).drop(*filler_cols), expected
        )
    assert find_resized_shuffle_keys(spark, plans) == {
        "last_name, first_name, home_organization, run_date"
    }


def test_rejected_run_reports_counts_without_joining_dimension(spark, tmp_path):
    root = str(tmp_path / "root")
    spec_path = tmp_path / "spec.json"
    spec_path.write_text(json.dumps(SPEC_DOCUMENT))
    with Warehouse.opened(spark, root) as warehouse:
        write_feed(warehouse, FEED)
        first_load(warehouse, LoadSpec.from_file(spec_path), "2/1/2024")
    with plans_run(spark) as plans:
        entry = scheduled_load(spark, root, "2/1/2024", spec_path)
    assert entry[2:] == ("refused", 1, 0, 0, 1)
    assert not any("Join" in plan for plan in plans)


def test_snapshot_diff_scales_partitions(spark, odd_dir, small_tasks):
    with plans_run(spark) as plans:
        assert_matches_sql(
            movement.snapshot_diff_counted(spark, odd_dir),
            odd_dir,
            movement_sql.SNAPSHOT_DIFFERENCES,
        )
    assert len(find_resized_shuffle_keys(spark, plans)) == 1


def test_history_replay_scales_partitions_and_clusters_feed_by_member(
    spark, odd_dir, warehouse
):
    # The replay reads the deduplicated feed, which is much smaller than the raw one.
    version_count = len(sql_rows(odd_dir, loads_sql.STAFF_HISTORY))
    with settings(
        spark, HOT_GROUP_CONF | {TASK_ROWS_CONF: str(version_count // 20)}
    ), plans_run(spark) as plans:
        history_df = loads.employee_history_build(spark, odd_dir, warehouse=warehouse)
    assert_matches_sql(history_df, odd_dir, loads_sql.STAFF_HISTORY)
    assert "first_name, last_name, home_organization" in find_resized_shuffle_keys(
        spark, plans
    )
    typed_df = warehouse.database("landing").read("employees_typed")
    member_files = set(
        typed_df.selectExpr(
            "first_name", "last_name", "home_organization", "input_file_name()"
        ).collect()
    )
    assert len(member_files) == len({row[:3] for row in member_files})


def test_verify_deduplicated_shuffles_only_by_hash(spark):
    spec = replace(SPEC, deduplicated=True)
    source_df = table(
        spark,
        SOURCE_SCHEMA,
        [(member, "Oslo", 1.0, None) for member in ("a", "b", "", None)],
    )
    with plans_run(spark) as plans:
        verify_deduplicated(source_df, spec)
    assert {keys for keys, _ in find_hash_shuffles(plans)} == {"_hash"}
    with pytest.raises(LoadRejectedError, match=r"\(None,\) occurs 2 times"):
        verify_deduplicated(source_df.union(source_df.where("id IS NULL")), spec)


def test_rebuild_deduplicates_and_sorts_members_with_one_shuffle(
    spark, odd_dir, small_tasks
):
    with plans_run(spark) as plans:
        assert_matches_sql(
            loads.replay_history(spark, odd_dir), odd_dir, loads_sql.REPLAYED_HISTORY
        )
    assert "last_name, first_name, home_organization" in find_resized_shuffle_keys(
        spark, plans
    )
    assert "first_name, last_name, home_organization" not in {
        keys for keys, _ in find_hash_shuffles(plans)
    }


def test_rebuild_assigns_surrogate_keys_with_bounded_task_size(spark, odd_dir):
    rows_per_task = len(sql_rows(odd_dir, loads_sql.REPLAYED_HISTORY)) // 30
    with settings(spark, HOT_GROUP_CONF | {TASK_ROWS_CONF: str(rows_per_task)}):
        history_df = loads.replay_history(spark, odd_dir)
    assert_matches_sql(history_df, odd_dir, loads_sql.REPLAYED_HISTORY)
    assert max_rows_per_file(history_df) <= 2 * rows_per_task


@pytest.mark.parametrize("added", [2000, 8000])
def test_surrogate_key_assignment_bounds_task_size_as_input_grows(spark, added):
    df = spark.range(1, added + 11).selectExpr("IF(id <= 10, id, NULL) AS key", "id")
    with settings(spark, {TASK_ROWS_CONF: "100"}):
        keyed_df = fill_missing_surrogate_keys(df, ["id"], 10)
    assert_rows_equal(keyed_df, df.select("id", "id"))
    assert max_rows_per_file(keyed_df) <= 200


def test_number_rows_evaluates_input_once_and_cleans_up_intermediate_results(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    call_count = spark.sparkContext.accumulator(0)

    @udf("long")
    def negate(number):
        call_count.add(1)
        return -number

    with settings(spark, {TASK_ROWS_CONF: "50"}):
        numbered_df = number_rows(
            spark.range(500).select(negate("id").alias("value")), ["value"], "n"
        )
    assert_rows_equal(numbered_df, [(-number, 500 - number) for number in range(500)])
    assert call_count.value == 500
    assert len(list(tmp_path.iterdir())) == 1


def test_stream_deduplication_scales_partitions_for_large_micro_batch(
    spark, odd_dir, small_tasks
):
    with plans_run(spark) as plans:
        assert_matches_sql(
            loads.stream_feed_dedupe(spark, odd_dir),
            odd_dir,
            loads_sql.DATED_DEDUPLICATED_FEED,
        )
    assert find_resized_shuffle_keys(spark, plans) == {
        "last_name, first_name, home_organization, snapshot_date"
    }


def test_volatility_deduplicates_and_compares_members_with_one_shuffle(
    spark, odd_dir, small_tasks
):
    with plans_run(spark) as plans:
        assert_matches_sql(
            quality.attribute_volatility(spark, odd_dir),
            odd_dir,
            quality_sql.ATTRIBUTE_CHANGE_COUNTS,
        )
    member_key = "last_name, first_name, home_organization"
    assert find_resized_shuffle_keys(spark, plans) == {member_key}
    assert sum(keys == member_key for keys, _ in find_hash_shuffles(plans)) == 1

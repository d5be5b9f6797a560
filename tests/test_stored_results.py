"""Tests for the persisted output of account and staff jobs, and for results not expressible in SQL."""

import json
from datetime import date
from statistics import correlation, mean

import pyarrow.parquet as pq
import pytest

from dimhist.errors import TableExistsError, TableMissingError
from dimhist.jobs.dry_run import ACTIONS
from dimhist.operators.merge import classify
from dimhist.operators.upkeep import audit, repair_history
from dimhist.plans.accounts import (
    ACCOUNT_KEY,
    ACCOUNT_DIM_SPEC,
    histories,
    loads,
    postings,
    upkeep,
)
from dimhist.plans.accounts.merges_sql import HYBRID_MERGE
from dimhist.plans.staff import loads as staff
from dimhist.plans.staff import loads_sql as staff_sql
from dimhist.plans.tables import read
from dimhist.sources import scratch
from dimhist.spec import DimensionSpec
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    to_multiset,
    run_with_injected_failure,
)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (staff.employee_dim_migrate, staff_sql.MIGRATED_DIMENSION),
        (staff.employee_feed_migrate, staff_sql.MIGRATED_FEED),
    ],
    ids=["dimension", "feed"],
)
def test_migrations_cast_types_and_add_independent_uniform_random_columns(
    spark, odd_dir, medium_dir, job, sql
):
    random_columns = [("double_test", "double"), ("decimal_test", "decimal(10,2)")]
    for data_dir in (odd_dir, medium_dir):
        migrated = job(spark, data_dir)
        assert_matches_sql(migrated.drop(*dict(random_columns)), data_dir, sql)
    assert (
        migrated.dtypes[migrated.columns.index("pay_rate") + 1 :][:2] == random_columns
    )
    doubles, decimals = zip(
        *migrated.selectExpr("double_test", "double(decimal_test) / 100").collect()
    )
    for values in (doubles, decimals):
        assert 0 <= min(values) < 0.01 and 0.99 < max(values) <= 1
        assert mean(values) == pytest.approx(0.5, abs=0.03)
    assert abs(correlation(doubles, decimals)) < 0.08


def test_feed_jobs_and_initial_load_can_rerun_but_dimension_migration_cannot(
    spark, small_dir, warehouse
):
    for job in (
        staff.employee_feed_dedupe,
        staff.employee_initial_load,
        staff.employee_feed_migrate,
    ):
        assert (
            job(spark, small_dir, warehouse=warehouse).count()
            == job(spark, small_dir, warehouse=warehouse).count()
        )
    staff.employee_dim_migrate(spark, small_dir, warehouse=warehouse)
    with pytest.raises(TableExistsError):
        staff.employee_dim_migrate(spark, small_dir, warehouse=warehouse)


@pytest.mark.parametrize("step", [1, 4, 6])
def test_staff_history_build_and_restore_resume_after_failure(
    spark, odd_dir, warehouse, step
):
    database = warehouse.database("warehouse")
    assert run_with_injected_failure(
        step, staff.employee_history_build, spark, odd_dir, warehouse=warehouse
    )
    history = staff.employee_history_build(spark, odd_dir, warehouse=warehouse)
    assert_matches_sql(history, odd_dir, staff_sql.STAFF_HISTORY)
    backups = [
        f"employee_d_pre_{day}"
        for day in ("10_19_2014", "11_26_2014", "1_1_2016", "4_1_2015")
    ]
    assert database.tables() == ["employee_d", *backups]

    assert run_with_injected_failure(
        step - 1, staff.employee_dim_restore, spark, odd_dir, warehouse=warehouse
    )
    restored = staff.employee_dim_restore(spark, odd_dir, warehouse=warehouse)
    assert_matches_sql(restored, odd_dir, staff_sql.FIRST_TYPED_DIMENSION)
    assert database.tables() == ["employee_d"]


@pytest.mark.parametrize("step", [0, 1, 2, 99])
def test_account_load_is_published_exactly_once_after_retry(
    spark, small_dir, warehouse, step
):
    run_with_injected_failure(
        step, loads.account_load_publish, spark, small_dir, warehouse=warehouse
    )
    loads.account_load_publish(spark, small_dir, warehouse=warehouse)
    database = warehouse.database("warehouse")
    assert database.tables() == ["account_dim", "account_dim_pre_12_26_2014"]
    assert_matches_sql(database.read("account_dim"), small_dir, HYBRID_MERGE)
    assert_rows_equal(
        database.read("account_dim_pre_12_26_2014"),
        read(spark, small_dir, "account_dim"),
    )


def test_rollback_retains_earlier_backups_and_requires_target_backup(
    spark, small_dir, warehouse
):
    histories.rollback_and_reload(spark, small_dir, warehouse=warehouse)
    retained_backups = {
        f"account_dim_pre_{month}_26_2015" for month in (1, 3, 7, 9, 12)
    }
    assert set(warehouse.database("warehouse").tables()) == {
        "account_dim",
        *retained_backups,
    }
    with pytest.raises(TableMissingError):
        histories.rollback_and_reload(spark, small_dir, backups_before=[])


def test_any_load_date_can_be_rolled_back(spark, small_dir):
    begin_dates = histories.rollback_and_reload(
        spark, small_dir, date(2015, 5, 26)
    ).selectExpr("date(begin_date)")
    assert (date(2015, 5, 26),) not in to_multiset(begin_dates) and (
        date(2015, 6, 26),
    ) in to_multiset(begin_dates)


def test_jobs_that_persist_results_clean_up_intermediate_files(
    spark, small_dir, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    jobs = (
        upkeep.history_compact,
        postings.history_archive,
        histories.late_snapshot_backfill,
    )
    for job in (*jobs, postings.postings_key_lookup, staff.employee_initial_load):
        assert job(spark, small_dir, warehouse=warehouse).count() > 0
    assert list(tmp_path.iterdir()) == []


def test_applying_change_set_is_idempotent(spark, odd_dir, warehouse):
    for _ in range(2):
        loads.merge_change_set(spark, odd_dir, warehouse=warehouse)
        assert_matches_sql(
            warehouse.database("warehouse").read("account_dim_copy"),
            odd_dir,
            HYBRID_MERGE,
        )


def test_placeholders_are_added_once(spark, odd_dir, warehouse):
    added = to_multiset(
        postings.postings_inferred_members(spark, odd_dir, warehouse=warehouse)
    )
    assert (
        added
        and postings.postings_inferred_members(
            spark, odd_dir, warehouse=warehouse
        ).isEmpty()
    )
    stored = warehouse.database("warehouse").read("account_dim_with_placeholders")
    assert (
        to_multiset(stored) == to_multiset(read(spark, odd_dir, "account_dim")) + added
    )


def test_archive_partitions_complete_rows_by_storage_tier(spark, odd_dir, warehouse):
    postings.history_archive(spark, odd_dir, warehouse=warehouse)
    stored = warehouse.database("warehouse").read("account_dim_tiered")
    assert {file.split("/")[-2] for file in stored.inputFiles()} == {
        "store=open",
        "store=closed",
        "store=archive",
    }
    assert_rows_equal(
        stored.drop("n_postings", "store"), read(spark, odd_dir, "account_dim")
    )


def test_every_old_key_maps_to_its_compacted_version(spark, medium_dir, warehouse):
    compacted = upkeep.history_compact(spark, medium_dir, warehouse=warehouse)
    key_map = warehouse.database("warehouse").read("account_key_map")
    dimension = read(spark, medium_dir, "account_dim")
    assert compacted.count() < dimension.count()
    assert_rows_equal(key_map.select("old_key"), dimension.select("key"))
    version_counts = (
        dimension.join(key_map, dimension.key == key_map.old_key)
        .groupBy("surviving_key", *ACCOUNT_KEY, "city")
        .count()
    )
    assert_rows_equal(
        version_counts, compacted.select("key", *ACCOUNT_KEY, "city", "n_rows")
    )


def test_history_repair_removes_overlaps_and_is_idempotent(spark, odd_dir):
    repaired = upkeep.history_repair(spark, odd_dir)
    remaining_problems = (
        audit(repaired, ACCOUNT_DIM_SPEC)
        .where("account_number IS NOT NULL")
        .select("problem")
    )
    assert set(to_multiset(remaining_problems)) <= {("empty",), ("no_change",)}
    assert_rows_equal(repair_history(repaired, ACCOUNT_KEY), repaired)


def test_profile_dimension_preserves_attribute_types(spark, odd_dir, warehouse):
    histories.merge_all_types(spark, odd_dir, warehouse=warehouse)
    stored = warehouse.database("warehouse").read("account_profile_dim")
    assert stored.dtypes[2:-4] == read(spark, odd_dir, "account_profiles").dtypes[3:]


def test_export_is_sorted_and_does_not_split_accounts_across_files(
    spark, odd_dir, tmp_path
):
    row_count = upkeep.history_sorted_export(
        spark, odd_dir, str(tmp_path / "export"), files=8
    ).count()
    files = [
        pq.read_table(path).to_pydict()
        for path in sorted(tmp_path.glob("export/*.parquet"))
    ]
    assert len(files) > 1
    assert [position for file in files for position in file["position"]] == list(
        range(1, row_count + 1)
    )
    accounts = [account for file in files for account in set(file["account_number"])]
    assert len(accounts) == len(set(accounts))


def test_dry_run_counts_merge_actions_for_each_valid_spec(spark, odd_dir):
    dimension = read(spark, odd_dir, "account_dim")
    source = read(spark, odd_dir, "account_stage")
    expected = []
    for name, spec_json in read(spark, odd_dir, "load_specs").collect():
        if name.startswith("bad"):
            expected.append((name, False, *[None] * len(ACTIONS)))
            continue
        spec = DimensionSpec.from_document(
            json.loads(spec_json) | {"rankBy": ["timestamp_test", *source.columns]}
        )
        action_counts = to_multiset(classify(dimension, source, spec).select("action"))
        expected.append((name, True, *(action_counts[(action,)] for action in ACTIONS)))
    assert_rows_equal(loads.load_specs_dry_run(spark, odd_dir), expected)


def test_dry_run_marks_only_draft_specs_invalid(spark, small_dir, empty_dir):
    report = loads.load_specs_dry_run(spark, small_dir).collect()
    assert report and all(
        row.valid != row.spec_name.startswith("draft") for row in report
    )
    assert loads.load_specs_dry_run(spark, empty_dir).isEmpty()


def test_preflight_and_reconciliation_log_their_results(
    spark, odd_dir, empty_dir, caplog
):
    caplog.set_level("INFO", "dimhist")
    for data_dir in (odd_dir, empty_dir):
        loads.load_preflight_check(spark, data_dir)
        upkeep.dimension_reconcile(spark, data_dir)
    expected_phrases = ["is refused", "differs from", "may go ahead", "equals its"]
    assert all(
        phrase in message
        for phrase, message in zip(expected_phrases, caplog.messages, strict=True)
    )

"""Tests for spec-driven jobs on catalog tables: output, input validation and failure recovery."""

import json
from dataclasses import replace
from datetime import date, datetime

import pytest

from dimhist.errors import (
    LoadRejectedError,
    RunDateError,
    SpecError,
    TableExistsError,
    TableMissingError,
)
from dimhist.jobs.catch_up import catch_up, replay_feed, withdraw_load
from dimhist.jobs.load import (
    check,
    first_load,
    get_live_table,
    load,
    load_and_publish,
    load_from_file,
    publish,
)
from dimhist.sources import scratch
from dimhist.sources.catalog import SEGMENT_COLUMN
from dimhist.spec import DimensionSpec, LoadSpec, ValidationPolicy
from tests.support import (
    CONTROL_SCHEMA,
    assert_rows_equal,
    to_multiset,
    run_with_injected_failure,
    table,
)

JAN, FEB, MAR, OCT = (datetime(2024, month, 1) for month in (1, 2, 3, 10))
SPEC = LoadSpec(
    "landing",
    "feed",
    "store",
    "dim",
    "next",
    DimensionSpec.of(["id"], type2=["size"]),
    "run_date",
)
FEED = [
    ("a", 1, "1/1/2024"),
    ("b", 1, "01/01/2024"),
    ("a", 2, "2/1/2024"),
    ("a", 3, "3/1/2024"),
    ("c", 3, "3/1/2024"),
    ("a", 2, "10/1/2024"),
    ("d", 4, "10/1/2024"),
    ("e", 5, "2/30/2024"),
]
FIRST_STATE = [(1, "a", 1, JAN, None, 1, "Y"), (2, "b", 1, JAN, None, 1, "Y")]
SECOND_STATE = [
    (1, "a", 1, JAN, FEB, 1, "N"),
    FIRST_STATE[1],
    (3, "a", 2, FEB, None, 2, "Y"),
]
LAST_STATE = [
    *SECOND_STATE[:2],
    (3, "a", 2, FEB, MAR, 2, "N"),
    (4, "a", 3, MAR, OCT, 3, "N"),
    (5, "c", 3, MAR, None, 1, "Y"),
    (6, "a", 2, OCT, None, 4, "Y"),
    (7, "d", 4, OCT, None, 1, "Y"),
]


def write_feed(warehouse, rows, size_type="int"):
    feed_df = table(
        warehouse.spark, f"id string, size {size_type}, run_date string", rows
    )
    warehouse.create_database("landing").write("feed", feed_df, replace=True)


@pytest.fixture
def store(warehouse):
    write_feed(warehouse, FEED)
    assert_rows_equal(first_load(warehouse, SPEC, "1/1/2024"), FIRST_STATE)
    return warehouse.database("store")


def test_load_merges_only_run_date_and_is_published_separately(warehouse, store):
    assert_rows_equal(load(warehouse, SPEC, "2/1/2024"), SECOND_STATE)
    assert_rows_equal(store.read("dim"), FIRST_STATE)
    with pytest.raises(TableExistsError):
        load(warehouse, SPEC, "3/1/2024")
    with pytest.raises(LoadRejectedError):
        publish(warehouse, SPEC, "3/1/2024")
    assert_rows_equal(publish(warehouse, SPEC, "2/1/2024"), SECOND_STATE)
    assert store.tables() == ["dim", "dim_pre_2_1_2024"]


def test_load_from_file_supports_managed_tables_across_databases(
    spark, warehouse, tmp_path
):
    source_db = warehouse.create_database("from_db")
    target_db = warehouse.create_database("to_db")
    source_rows = [("a", 2, 0.5), ("b", 1, 0.7), ("c", 1, 0.5)]
    table(spark, "no string, size int, score double", source_rows).write.saveAsTable(
        f"{source_db.name}.staged"
    )
    schema = f"key int, id string, size int, score double, {CONTROL_SCHEMA.replace('_ntz', '')}"
    dim_df = table(
        spark,
        schema,
        [(key, name, 1, 0.5, JAN, None, 1, "Y") for key, name in enumerate("abz", 1)],
    )
    dim_df.write.saveAsTable(f"{target_db.name}.dim")
    spec_document = {
        "sourceDatabase": "from_db",
        "sourceTable": "staged",
        "targetDatabase": "to_db",
        "targetTable": "dim",
        "outputTable": "out",
        "keys": [{"no": "id"}],
        "fields": [
            {"sourceField": "size", "targetField": "size", "type": "2"},
            {"sourceField": "score", "targetField": "score", "type": "1"},
        ],
    }
    (tmp_path / "spec.json").write_text(json.dumps(spec_document))

    result_df = load_from_file(warehouse, "2/1/2024", tmp_path / "spec.json")

    assert result_df.dtypes == dim_df.dtypes
    assert_rows_equal(
        result_df.drop("begin_date", "end_date"),
        [
            (1, "a", 1, 0.5, 1, "N"),
            (4, "a", 2, 0.5, 2, "Y"),
            (2, "b", 1, 0.7, 1, "Y"),
            (5, "c", 1, 0.5, 1, "Y"),
            (3, "z", 1, 0.5, 1, "Y"),
        ],
    )
    assert_rows_equal(target_db.read("dim"), dim_df)


@pytest.mark.parametrize(
    ("spec", "run_date", "error"),
    [
        (SPEC, "13/45/2024", RunDateError),
        (replace(SPEC, source_table="other"), "2/1/2024", TableMissingError),
        (replace(SPEC, source_database="other"), "2/1/2024", TableMissingError),
        (replace(SPEC, snapshot_column="day"), "2/1/2024", SpecError),
        (
            replace(SPEC, dimension=DimensionSpec.of(["id"], type1=["run_date"])),
            "2/1/2024",
            SpecError,
        ),
        (
            replace(SPEC, on_problems=ValidationPolicy.REFUSE),
            "12/31/2023",
            LoadRejectedError,
        ),
    ],
)
def test_rejected_load_writes_nothing(warehouse, store, spec, run_date, error):
    with pytest.raises(error):
        load(warehouse, spec, run_date)
    assert store.tables() == ["dim"]
    assert store.unused_folders() == []


def test_clean_inputs_pass_validation(warehouse, store):
    assert check(warehouse, SPEC, "2/1/2024").isEmpty()
    assert_rows_equal(
        load(warehouse, replace(SPEC, on_problems=ValidationPolicy.REFUSE), "2/1/2024"),
        SECOND_STATE,
    )


def test_quarantined_members_are_neither_loaded_nor_closed(warehouse, store):
    rows = [("a", 2), ("a", 3), ("b", 2**31), (None, 1), ("c", 1), ("c", 1)]
    write_feed(warehouse, [(*row, "2/1/2024") for row in rows], "bigint")
    spec = replace(SPEC, on_problems=ValidationPolicy.QUARANTINE, close_absent=True)
    assert_rows_equal(
        load(warehouse, spec, "2/1/2024"),
        [*FIRST_STATE, (3, "c", 1, FEB, None, 1, "Y")],
    )
    assert_rows_equal(
        store.read("next_quarantine").drop("run_date", "load_date"),
        [
            ("a", 2, "repeated_key"),
            ("a", 3, "repeated_key"),
            ("b", 2**31, "does_not_fit:size"),
            (None, 1, "null_key"),
        ],
    )


def test_rerun_for_same_date_is_noop(warehouse, store):
    load_and_publish(warehouse, SPEC, "2/1/2024")
    write_feed(warehouse, [("z", 9, "2/1/2024")])
    assert_rows_equal(load_and_publish(warehouse, SPEC, "2/1/2024"), SECOND_STATE)
    assert_rows_equal(store.read("dim_pre_2_1_2024"), FIRST_STATE)


def test_replay_quarantines_invalid_and_stale_run_dates(warehouse, store):
    assert_rows_equal(replay_feed(warehouse, SPEC), LAST_STATE)
    assert_rows_equal(
        store.read("next_quarantine").select("id", "reason"),
        [
            ("a", "run_date_passed"),
            ("b", "run_date_passed"),
            ("e", "unreadable_run_date"),
        ],
    )


@pytest.mark.parametrize("published_as", ["2/1/2024", "10/1/2024"])
def test_published_replay_is_not_reloaded(warehouse, store, published_as):
    replay_feed(warehouse, SPEC)
    publish(warehouse, SPEC, published_as)
    assert_rows_equal(catch_up(warehouse, SPEC), LAST_STATE)
    assert get_live_table(warehouse, SPEC).backups() == [FEB.date()]


def test_quarantine_retains_all_dates_without_duplicates_after_retry(warehouse, store):
    write_feed(
        warehouse, [(None, 1, "2/1/2024"), ("a", 2, "3/1/2024"), (None, 3, "10/1/2024")]
    )
    spec = replace(SPEC, on_problems=ValidationPolicy.QUARANTINE)
    assert run_with_injected_failure(1, catch_up, warehouse, spec)
    catch_up(warehouse, spec, backups_before=[OCT.date()])
    assert_rows_equal(
        store.read("next_quarantine").select("size", "load_date"),
        [(1, FEB.date()), (3, OCT.date())],
    )
    assert get_live_table(warehouse, spec).backups() == [FEB.date(), OCT.date()]


def test_empty_snapshot_requires_allow_empty_to_close_rows_or_publish(warehouse, store):
    closing_spec = replace(SPEC, close_absent=True)
    for job, spec in [
        (load, closing_spec),
        (load_and_publish, SPEC),
        (first_load, replace(SPEC, target_table="new")),
    ]:
        with pytest.raises(LoadRejectedError, match="no rows"):
            job(warehouse, spec, "2/2/2024")
    load(warehouse, SPEC, "2/2/2024")
    with pytest.raises(LoadRejectedError, match="no rows"):
        publish(warehouse, SPEC, "2/2/2024")
    assert get_live_table(warehouse, SPEC).last_load() == JAN.date()
    assert (
        load_and_publish(warehouse, closing_spec, "2/2/2024", allow_empty=True)
        .where("end_date IS NULL")
        .isEmpty()
    )


def test_duplicates_in_source_marked_deduplicated_are_rejected_before_write(
    warehouse, store
):
    write_feed(warehouse, [*FEED, ("a", 9, "02/01/2024")])
    spec = replace(SPEC, dimension=replace(SPEC.dimension, deduplicated=True))
    for job in (
        lambda: load(warehouse, spec, "2/1/2024"),
        lambda: first_load(warehouse, replace(spec, target_table="new"), "2/1/2024"),
        lambda: replay_feed(warehouse, spec),
        lambda: catch_up(warehouse, spec),
    ):
        with pytest.raises(LoadRejectedError, match="not deduplicated"):
            job()
    assert store.tables() == ["dim"]


@pytest.mark.parametrize("step", [0, 2, 3, 4, 8, 99])
def test_catch_up_resumes_after_failure(warehouse, store, step):
    assert run_with_injected_failure(step, catch_up, warehouse, SPEC) == (step != 99)
    assert_rows_equal(catch_up(warehouse, SPEC), LAST_STATE)
    assert store.tables() == [
        "dim",
        "dim_pre_10_1_2024",
        "dim_pre_2_1_2024",
        "dim_pre_3_1_2024",
    ]
    assert_rows_equal(store.read("dim_pre_2_1_2024"), FIRST_STATE)
    assert_rows_equal(store.read("dim_pre_3_1_2024"), SECOND_STATE)


def test_catch_up_and_restore_handle_managed_table_files_moved_by_rename(
    spark, warehouse
):
    write_feed(warehouse, FEED)
    store = warehouse.create_database("store")
    table(
        spark, f"key bigint, id string, size int, {CONTROL_SCHEMA}", SECOND_STATE
    ).write.saveAsTable(f"{store.name}.dim")
    assert_rows_equal(catch_up(warehouse, SPEC, after="2/1/2024"), LAST_STATE)
    get_live_table(warehouse, SPEC).restore()
    assert_rows_equal(store.read("dim"), SECOND_STATE)
    assert store.tables() == ["dim"]


def test_shared_history_files_are_reused_and_retained_after_backup_drop(
    warehouse, store
):
    def get_closed_files(df):
        return {file for file in df.inputFiles() if f"{SEGMENT_COLUMN}=closed" in file}

    shared_history_spec = replace(SPEC, share_history=True)
    second_load_files = get_closed_files(
        load_and_publish(warehouse, shared_history_spec, "2/1/2024")
    )
    final_df = catch_up(warehouse, shared_history_spec)
    assert second_load_files and second_load_files < get_closed_files(final_df)
    assert_rows_equal(final_df, LAST_STATE)
    assert_rows_equal(
        warehouse.spark.table(f"{store.name}.dim_pre_3_1_2024"), SECOND_STATE
    )
    all_closed_files = set().union(
        *(get_closed_files(store.read(name)) for name in store.tables())
    )
    assert_rows_equal(
        warehouse.spark.read.parquet(*all_closed_files),
        [row for row in LAST_STATE if row[4]],
    )

    store.drop("dim_pre_3_1_2024")
    assert [folder.rpartition("/")[2] for folder in store.unused_folders()] == [
        f"{SEGMENT_COLUMN}=open"
    ]
    assert store.free_storage() > 0
    assert_rows_equal(load(warehouse, SPEC, "11/1/2024"), LAST_STATE)


def test_jobs_clean_up_only_their_own_intermediate_results(
    spark, warehouse, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    materialized_df = scratch.materialize(store.read("dim"))
    paths_before = list(tmp_path.iterdir())
    load_and_publish(warehouse, SPEC, "2/1/2024")
    assert_rows_equal(catch_up(warehouse, SPEC), LAST_STATE)
    assert list(tmp_path.iterdir()) == paths_before
    assert_rows_equal(materialized_df, FIRST_STATE)


def test_catch_up_with_fewer_backups_produces_same_dimension(warehouse, store):
    assert_rows_equal(
        catch_up(warehouse, SPEC, backups_before=[MAR.date()]), LAST_STATE
    )
    live_table = get_live_table(warehouse, SPEC)
    assert (live_table.backups(), live_table.last_load()) == (
        [FEB.date(), MAR.date()],
        OCT.date(),
    )


def test_catch_up_applies_full_snapshots_in_date_order(warehouse, store):
    result_df = catch_up(warehouse, replace(SPEC, close_absent=True), skip=[FEB.date()])
    assert_rows_equal(
        result_df.where("id != 'a'").select("id", "end_date"),
        [("b", MAR), ("c", OCT), ("d", None)],
    )


@pytest.mark.parametrize("step", [1, 2, 3, 4, 6, 99])
def test_withdraw_load_resumes_after_failure(warehouse, store, step):
    catch_up(warehouse, SPEC)
    assert run_with_injected_failure(
        step, withdraw_load, warehouse, SPEC, "3/1/2024"
    ) == (step != 99)
    assert_rows_equal(
        withdraw_load(warehouse, SPEC, "3/1/2024"),
        [*SECOND_STATE, (4, "d", 4, OCT, None, 1, "Y")],
    )
    assert store.tables() == ["dim", "dim_pre_10_1_2024", "dim_pre_2_1_2024"]


def test_withdraw_load_requires_backup(warehouse, store):
    state_before = (
        to_multiset(catch_up(warehouse, SPEC, backups_before=[])),
        store.tables(),
    )
    with pytest.raises(TableMissingError):
        withdraw_load(warehouse, SPEC, date(2024, 3, 1))
    assert (to_multiset(store.read("dim")), store.tables()) == state_before

"""Tests for backup expiry, database retirement and member erasure. External files must not be deleted."""

from datetime import date
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest

from dimhist.errors import CopyMismatchError, TableExistsError, TableMissingError
from dimhist.jobs.retention import retire
from dimhist.plans.accounts import retention, retention_sql
from dimhist.plans.sql_parts import valid_date_rows_sql
from dimhist.plans.staff import loads as staff
from dimhist.plans.staff import loads_sql as staff_sql
from dimhist.sources import scratch
from dimhist.sources.catalog import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    sql_rows,
    run_with_injected_failure,
)
from tests.test_tables import (
    FIRST,
    SECOND,
    THIRD,
    read_table_states,
    make_live_table,
    make_state_df,
)

FOURTH_LOAD_DATE = date(2015, 2, 1)


def list_data_files(folder):
    return sorted(map(str, Path(urlparse(folder).path).rglob("*.parquet")))


@pytest.mark.parametrize("step", [0, 1, 99])
def test_expiry_retains_earliest_and_latest_backups_and_unrelated_tables(spark, step):
    live_table = make_live_table(spark, FIRST, SECOND, THIRD, FOURTH_LOAD_DATE)
    live_table.database.write("dim_pre_notes", make_state_df(spark, 9))
    run_with_injected_failure(step, live_table.expire, 1)
    assert all(bytes_freed > 0 for bytes_freed in live_table.expire(1).values())
    assert read_table_states(live_table.database) == {
        "dim": 4,
        "dim_pre_9_1_2014": 0,
        "dim_pre_2_1_2015": 3,
        "dim_pre_notes": 9,
    }
    assert len(list_data_files(live_table.database.location())) == 4
    assert live_table.expire(1) == live_table.expire(5) == {}


def test_expiry_aborts_if_retained_backup_is_unreadable(spark):
    live_table = make_live_table(spark, FIRST, SECOND, THIRD)
    (file,) = live_table.database.read(live_table.backup_name(FIRST)).inputFiles()
    Path(urlparse(file).path).write_text("deliberately corrupted for the test")
    with pytest.raises(Exception, match="(?i)checksum|parquet|read"):
        live_table.expire(1)
    assert live_table.backups() == [FIRST, SECOND, THIRD]
    live_table.database.drop("dim")
    with pytest.raises(TableMissingError):
        live_table.expire(1)


def test_files_from_previous_process_are_listed_but_not_deleted(spark, monkeypatch):
    live_table = make_live_table(spark, FIRST, SECOND, THIRD)
    monkeypatch.setattr(scratch, "_own_folders", set())
    assert live_table.expire(1) == {SECOND: 0}
    assert (
        len(live_table.database.unused_folders()) == 1
        and len(list_data_files(live_table.database.location())) == 4
    )


def test_restore_deletes_files_of_dropped_table_versions(spark):
    live_table = make_live_table(spark, FIRST, SECOND)
    live_table.restore()
    assert len(list_data_files(live_table.database.location())) == 1


def test_staff_backup_expiry_is_idempotent_and_preserves_shared_history(
    spark, odd_dir, warehouse
):
    report = staff.backup_expiry(spark, odd_dir, warehouse=warehouse).collect()
    assert [row.status for row in report] == ["live", "kept", "dropped", "kept", "kept"]
    for row in report:
        members_sql = f"""SELECT DISTINCT last_name, first_name, home_organization FROM ({valid_date_rows_sql("employees")})
            WHERE day >= '2014-07-15' AND day < '{row.backup_date or date.max}'"""
        assert (row.n_open, row.bytes_freed > 0) == (
            len(sql_rows(odd_dir, members_sql)),
            row.status == "dropped",
        )
    assert_matches_sql(
        warehouse.database("warehouse").read("employee_d"),
        odd_dir,
        staff_sql.STAFF_HISTORY,
    )
    assert_rows_equal(
        staff.backup_expiry(spark, odd_dir, warehouse=warehouse),
        [*report[:2], *report[3:]],
    )


def test_retire_resumes_after_failure_at_any_step_and_preserves_external_files(spark):
    for step in count():
        source_db, archive_db = map(
            Warehouse.scratch(spark).create_database, ["old", "archive"]
        )
        folder = source_db.location()
        source_db.write("own", make_state_df(spark, 1))
        make_state_df(spark, 2).write.parquet(f"{folder}/foreign")
        source_db.attach("attached", f"{folder}/foreign")
        failed = run_with_injected_failure(step, retire, source_db, archive_db)
        retire(source_db, archive_db)
        assert not source_db.exists() and read_table_states(archive_db) == {
            "own": 1,
            "attached": 2,
        }
        assert list_data_files(folder) == list_data_files(f"{folder}/foreign") != []
        if not failed:
            break
    assert step >= 4


def test_database_is_not_dropped_with_copy_mismatch_or_managed_table(spark, warehouse):
    source_db, archive_db = map(warehouse.create_database, ["old", "archive"])
    source_db.write(
        "t",
        archive_db.write("t", make_state_df(spark, 1)).union(make_state_df(spark, 1)),
    )
    make_state_df(spark, 2).write.saveAsTable(f"{source_db.name}.managed")
    with pytest.raises(CopyMismatchError):
        retire(source_db, archive_db)
    with pytest.raises(TableExistsError):
        source_db.drop_database()
    assert read_table_states(source_db) == {"t": 1, "managed": 2}


def test_account_database_retirement_is_idempotent(spark, odd_dir, warehouse):
    for _ in range(2):
        result = retention.database_retire(spark, odd_dir, warehouse=warehouse)
        assert_matches_sql(result, odd_dir, retention_sql.TABLES_AFTER_RETIREMENT)


@pytest.mark.parametrize("step", [1, 3, 99])
def test_erased_values_are_absent_from_data_files_after_retry(
    spark, small_dir, warehouse, step
):
    run_with_injected_failure(
        step, retention.departed_accounts_erase, spark, small_dir, warehouse=warehouse
    )
    result = retention.departed_accounts_erase(spark, small_dir, warehouse=warehouse)
    assert_matches_sql(result, small_dir, retention_sql.TABLES_AFTER_ERASURE)
    assert result.where("erased").count() > 0
    assert_rows_equal(
        spark.read.parquet(*list_data_files(warehouse.root)), result.drop("table_name")
    )

"""Tests for catalog tables, live dimension tables and their backups."""

from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from dimhist.errors import (
    DimensionError,
    LoadRejectedError,
    TableExistsError,
    TableMissingError,
)
from dimhist.sources.catalog import Warehouse
from dimhist.sources.live import LiveTable
from dimhist.sources.scratch import materialize, shared_folder
from tests.support import assert_rows_equal, run_with_injected_failure

# In backup table names, these dates sort lexicographically in reverse chronological order.
FIRST = date(2014, 9, 1)
SECOND = date(2014, 11, 26)
THIRD = date(2015, 1, 1)


def make_state_df(spark, state_id):
    return spark.range(state_id, state_id + 1, numPartitions=1)


def read_table_states(database):
    return {name: database.read(name).first().id for name in database.tables()}


def make_live_table(spark, *load_dates):
    live_table = LiveTable(Warehouse.scratch(spark).create_database("db"), "dim")
    live_table.database.write("dim", make_state_df(spark, 0))
    for state_id, load_date in enumerate(load_dates, 1):
        live_table.publish(
            load_date, lambda state_id=state_id: make_state_df(spark, state_id), "next"
        )
    return live_table


@pytest.fixture
def database(warehouse):
    return warehouse.create_database("db")


def test_database_is_created_at_configured_location(spark, tmp_path):
    database = Warehouse(spark, str(tmp_path / "it's here"), "placed_").create_database(
        "db"
    )
    database.write("t", make_state_df(spark, 1))
    assert len(list(tmp_path.glob("it's here/placed_db/t-*/*.parquet"))) == 1
    assert read_table_states(database) == {"t": 1}
    assert database.unused_folders() == []


def test_overwriting_existing_table_requires_replace(spark, database):
    stored_df = database.write("t", make_state_df(spark, 1))
    with pytest.raises(TableExistsError):
        database.write("t", make_state_df(spark, 2))
    assert_rows_equal(
        database.write("t", stored_df.selectExpr("id + 2 AS id"), replace=True), [(3,)]
    )
    assert_rows_equal(
        database.write("t", stored_df.selectExpr("'other' AS shape"), replace=True),
        [("other",)],
    )


def test_failed_write_leaves_table_unchanged(spark, database):
    database.write("t", make_state_df(spark, 1))
    with pytest.raises(Exception, match="broken"):
        database.write(
            "t",
            make_state_df(spark, 2).selectExpr(
                "IF(id = 2, raise_error('broken'), id) AS id"
            ),
            replace=True,
        )
    assert read_table_states(database) == {"t": 1}


def test_write_produces_requested_file_count(spark, database):
    assert len(database.write("t", spark.range(100), files=5).inputFiles()) == 5


def test_drop_preserves_data_files(spark, database):
    (file_uri,) = database.write("t", make_state_df(spark, 1)).inputFiles()
    make_state_df(spark, 2).write.saveAsTable(f"{database.name}.managed")
    database.drop("t")
    database.drop("managed")
    assert not database.has("t") and not database.has("managed")
    assert list(read_table_states(database).values()) == [2]
    file_path = Path(urlparse(file_uri).path)
    assert file_path.exists()
    assert [Path(urlparse(folder).path) for folder in database.unused_folders()] == [
        file_path.parent
    ]


def test_partitioned_files_can_be_attached(spark, database, tmp_path):
    spark.range(4).selectExpr("id", "int(id % 2) AS half").write.parquet(
        str(tmp_path / "t"), partitionBy="half"
    )
    assert_rows_equal(
        database.attach("t", str(tmp_path / "t")).where("half = 1"), [(1, 1), (3, 1)]
    )


def test_publish_keeps_backups_and_is_idempotent(spark):
    live_table = make_live_table(spark, FIRST, SECOND, THIRD, SECOND, THIRD)
    assert live_table.backups() == [FIRST, SECOND, THIRD]
    assert read_table_states(live_table.database) == {
        "dim_pre_9_1_2014": 0,
        "dim_pre_11_26_2014": 1,
        "dim_pre_1_1_2015": 2,
        "dim": 3,
    }
    with pytest.raises(LoadRejectedError):
        live_table.publish(date(2014, 10, 1), lambda: make_state_df(spark, 9), "next")


def test_publish_completes_on_retry_after_failure_at_any_step(spark):
    for step in count():
        live_table = make_live_table(spark, FIRST)
        interrupted = run_with_injected_failure(
            step, live_table.publish, SECOND, lambda: make_state_df(spark, 2), "next"
        )
        live_table.publish(SECOND, lambda: make_state_df(spark, 2), "next")
        assert read_table_states(live_table.database) == {
            "dim_pre_9_1_2014": 0,
            "dim_pre_11_26_2014": 1,
            "dim": 2,
        }
        if not interrupted:
            break
    assert step >= 3


@pytest.mark.parametrize(
    ("day", "left"), [(None, {"dim": 0}), (SECOND, {"dim_pre_9_1_2014": 0, "dim": 1})]
)
def test_restore_completes_on_retry_after_failure_at_any_step(spark, day, left):
    for step in count():
        live_table = make_live_table(spark, FIRST, SECOND, THIRD)
        interrupted = run_with_injected_failure(step, live_table.restore, day)
        live_table.restore(day)
        assert read_table_states(live_table.database) == left
        if not interrupted:
            break
    assert step >= 4


def test_restore_with_missing_backup_raises_and_drops_nothing(spark):
    live_table = make_live_table(spark, FIRST, THIRD)
    states_before = read_table_states(live_table.database)
    with pytest.raises(TableMissingError):
        live_table.restore(SECOND)
    assert read_table_states(live_table.database) == states_before
    with pytest.raises(TableMissingError):
        make_live_table(spark).restore()


def test_restored_date_can_be_republished_and_restored_again(spark):
    live_table = make_live_table(spark, FIRST, SECOND)
    live_table.restore(SECOND)
    assert live_table.last_load() == FIRST
    live_table.publish(SECOND, lambda: make_state_df(spark, 7), "next")
    assert live_table.read().first().id == 7 and not live_table.is_being_restored()
    live_table.restore(SECOND)
    assert live_table.read().first().id == 1


def test_materialize_writes_to_shared_folder(spark):
    (file_uri,) = materialize(make_state_df(spark, 1)).inputFiles()
    assert urlparse(file_uri).path.startswith(urlparse(shared_folder(spark)).path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(DimensionError, match="spark.checkpoint.dir"):
        shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert shared_folder(session) == "hdfs:///shared"

"""Tests for warehouse catalog persistence and the scheduled run ledger."""

import json
from datetime import date

import pytest

from dimhist.jobs.load import first_load
from dimhist.jobs.schedule import read_ledger, scheduled_load
from dimhist.plans.accounts import histories, histories_sql
from dimhist.sources.catalog import Warehouse
from dimhist.spec import LoadSpec
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_with_injected_failure,
)
from tests.test_jobs import FEED, SECOND_STATE, write_feed

SPEC_DOCUMENT = {
    "sourceDatabase": "landing",
    "sourceTable": "feed",
    "targetDatabase": "store",
    "targetTable": "dim",
    "outputTable": "next",
    "snapshotColumn": "run_date",
    "shareHistory": True,
    "keys": [{"id": "id"}],
    "fields": [{"sourceField": "size", "targetField": "size", "type": "2"}],
}


def test_reopening_warehouse_restores_catalog(spark, tmp_path):
    df = spark.range(4).selectExpr("id", "int(id % 2) AS half")
    root = str(tmp_path / "it's here")
    df.write.parquet(str(tmp_path / "given"), partitionBy="half")
    with Warehouse.opened(spark, root) as warehouse:
        database = warehouse.create_database("db")
        database.attach("given", str(tmp_path / "given"))
        database.write("parted", df, partition_by=["half"])
        database.write("gone", df)
        database.rename("parted", "renamed")
        database.set_properties("renamed", {"dimhist.note": "kept"})
        database.drop("gone")
        warehouse.create_database("empty")
        warehouse.create_database("dropped").drop_database()
    assert not database.exists()

    with Warehouse.opened(spark, root) as warehouse:
        database = warehouse.database("db")
        assert database.tables() == ["given", "renamed"]
        assert database.properties("renamed") == {"dimhist.note": "kept"}
        assert database.free_storage() > 0
        for name in database.tables():
            assert_rows_equal(database.read(name), df)
        assert (
            warehouse.database("empty").exists()
            and not warehouse.database("dropped").exists()
        )


@pytest.mark.parametrize("step", [0, 1, 2, 3])
def test_interrupted_run_is_recorded_once_on_retry(spark, tmp_path, step):
    root = str(tmp_path / "root")
    spec_path = tmp_path / "spec.json"
    spec_path.write_text(json.dumps(SPEC_DOCUMENT))
    spec = LoadSpec.from_file(spec_path)
    with Warehouse.opened(spark, root) as warehouse:
        write_feed(warehouse, FEED)
        first_load(warehouse, spec, "1/1/2024")

    assert run_with_injected_failure(
        step, scheduled_load, spark, root, "2/1/2024", spec_path
    )
    entries = [scheduled_load(spark, root, "2/1/2024", spec_path) for _ in range(2)]

    assert entries == [
        (1, date(2024, 2, 1), "loaded", 1, 0, 1, 3),
        (2, date(2024, 2, 1), "refused", 1, 0, 0, 3),
    ]
    with Warehouse.opened(spark, root) as warehouse:
        assert_rows_equal(read_ledger(warehouse, spec), entries)
        assert_rows_equal(warehouse.database("store").read("dim"), SECOND_STATE)


def test_scheduled_loads_match_feed_replay(spark, odd_dir, empty_dir, tmp_path):
    ledger = sorted(
        histories.scheduled_load_ledger(spark, odd_dir, str(tmp_path)).collect()
    )
    assert [run.run_number for run in ledger] == list(range(1, len(ledger) + 1))
    assert all(
        (run.status == "loaded") == (run.load_date > date(2014, 11, 26))
        for run in ledger[:-1]
    )
    assert ledger[-1][1:] == (
        ledger[-2].load_date,
        "refused",
        ledger[-2].n_staged,
        0,
        0,
        ledger[-2].n_rows,
    )
    assert all(
        run.n_rows == previous.n_rows + run.n_new + run.n_closed
        for previous, run in zip(ledger, ledger[1:])
    )
    with Warehouse.opened(spark, str(tmp_path)) as warehouse:
        assert_matches_sql(
            warehouse.database("warehouse").read("account_dim"),
            odd_dir,
            histories_sql.REPLAYED_FEED,
        )
    assert histories.scheduled_load_ledger(spark, empty_dir).isEmpty()

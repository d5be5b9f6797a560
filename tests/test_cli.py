"""Tests for the command-line interface."""

import subprocess
import sys
from pathlib import Path

import pytest

from dimhist import cli
from dimhist.plans.accounts.histories import FEED_SPEC_PATH
from dimhist.plans.accounts.histories_sql import REPLAYED_WITHOUT_FAULTY_RUN
from dimhist.plans.accounts.loads import STAGE_SPEC_PATH
from dimhist.plans.accounts.merges_sql import HYBRID_MERGE
from dimhist.plans.accounts.reports_sql import CURRENT_ACCOUNTS
from dimhist.sources.files import list_paths
from tests.support import assert_matches_sql


@pytest.fixture
def dimhist(spark, small_dir, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "job_session", lambda name: spark)
    tables = [
        "landing.account_stage",
        "landing.account_feed",
        "warehouse.account_dim",
        "kept.account_dim",
    ]
    common_args = [f"--root={warehouse.root}", f"--prefix={warehouse.prefix}"]
    common_args += [
        f"--attach={name}={small_dir}/{name.partition('.')[2]}.parquet"
        for name in tables
    ]
    return lambda *args: cli.main([*common_args, *map(str, args)])


def test_check_load_publish_and_restore(dimhist, warehouse, small_dir, capsys):
    assert dimhist("check", "12/26/2014", STAGE_SPEC_PATH) == 3
    assert dimhist("load", "12/26/2014", STAGE_SPEC_PATH, "--files", 5) == 0
    assert dimhist("load", "12/26/2014", STAGE_SPEC_PATH) == 2
    assert "already exists" in capsys.readouterr().err

    assert dimhist("publish", "12/26/2014", STAGE_SPEC_PATH) == 0
    published_df = warehouse.database("warehouse").read("account_dim")
    assert len(published_df.inputFiles()) == 5
    assert_matches_sql(published_df, small_dir, HYBRID_MERGE)
    assert dimhist("reconcile", "warehouse.account_dim", "kept.account_dim") == 3

    assert dimhist("restore", STAGE_SPEC_PATH) == 0
    assert dimhist("reconcile", "warehouse.account_dim", "kept.account_dim") == 0


def test_catch_up_and_withdraw(dimhist, warehouse, small_dir):
    assert dimhist("catch-up", FEED_SPEC_PATH) == 2
    assert dimhist("catch-up", FEED_SPEC_PATH, "--after", "11/26/2014") == 0
    assert dimhist("withdraw", "6/26/2015", FEED_SPEC_PATH) == 0
    assert_matches_sql(
        warehouse.database("warehouse").read("account_dim"),
        small_dir,
        REPLAYED_WITHOUT_FAULTY_RUN,
    )

    assert (
        dimhist("expire", FEED_SPEC_PATH, "--keep", 1)
        == dimhist("retire", "warehouse", "attic")
        == 0
    )
    archive_db = warehouse.database("attic")
    assert archive_db.tables() == [
        "account_dim",
        "account_dim_pre_12_26_2015",
        "account_dim_pre_1_26_2015",
    ]
    assert_matches_sql(
        archive_db.read("account_dim"), small_dir, REPLAYED_WITHOUT_FAULTY_RUN
    )


def test_missing_files_are_not_treated_as_empty_table(dimhist, tmp_path, capsys):
    assert (
        dimhist(
            f"--attach=landing.other={tmp_path}/none",
            "check",
            "12/26/2014",
            STAGE_SPEC_PATH,
        )
        == 2
    )
    assert "there is nothing at" in capsys.readouterr().err


def test_runs_job_by_name(spark, dimhist, small_dir, tmp_path):
    assert (
        dimhist("run", "dimension_current", small_dir, "--output", tmp_path / "current")
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "current")), small_dir, CURRENT_ACCOUNTS
    )


def test_jobs_write_tables_under_warehouse_root(dimhist, warehouse, small_dir):
    assert dimhist("run", "history_repair", small_dir) == 0
    assert warehouse.database("warehouse").has("account_dim_repaired")
    for _ in range(2):
        assert dimhist("run", "stream_current_accounts", small_dir) == 0
    assert (
        len(
            list_paths(
                warehouse.spark,
                warehouse.root,
                "stream_current_accounts/tables/segments-*",
            )
        )
        == 1
    )


def test_load_in_new_process_fails_when_output_table_exists(
    dimhist, warehouse, small_dir
):
    assert dimhist("run", "account_load_job", small_dir) == 0
    written_paths = list_paths(warehouse.spark, warehouse.root, "*/account_dim*")
    warehouse_args = [f"--root={warehouse.root}", f"--prefix={warehouse.prefix}"]
    command = [
        sys.executable,
        "-m",
        "dimhist",
        *warehouse_args,
        "run",
        "account_load_job",
        small_dir,
    ]
    second_run = subprocess.run(
        command,
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert second_run.returncode == 2 and "already exists" in second_run.stderr
    assert (
        list_paths(warehouse.spark, warehouse.root, "*/account_dim*") == written_paths
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["2/30/2014", STAGE_SPEC_PATH],
        ["2/1/2014", "missing.json"],
        ["2/1/2014", STAGE_SPEC_PATH, "--files", "0"],
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(monkeypatch, arguments):
    monkeypatch.setattr(cli, "job_session", pytest.fail)
    with pytest.raises(SystemExit, match="2"):
        cli.main(["load", *map(str, arguments)])

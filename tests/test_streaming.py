"""Tests for streaming jobs with multiple micro-batches, out-of-order input and restarts."""

import random
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from dimhist.operators.summaries import sum_by
from dimhist.plans.accounts import FEED_DIM_SPEC, streams, streams_sql
from dimhist.plans.sql_parts import valid_date_rows_sql, with_day_sql
from dimhist.plans.staff import MEMBER_KEY
from dimhist.plans.staff.loads import stream_feed_dedupe
from dimhist.plans.tables import stream
from dimhist.streaming.dimension import DimensionLoadJob
from dimhist.streaming.feeds import FeedDeduplicationJob
from dimhist.streaming.job import stream_database
from dimhist.streaming.tables import STREAM_BUCKETS, BatchTable, make_reducing_merge
from tests.odd_tables import write_rows
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows_equal,
    to_multiset,
    settings,
    sql_rows,
    table,
)

PIECES = 3


@pytest.fixture
def in_pieces(spark, odd_dir, tmp_path, monkeypatch):
    """Return a runner that feeds a job random micro-batches, failing once after each table write in each batch."""
    input_dir = tmp_path / "arrivals"
    job_dir = str(tmp_path / "job")
    original_write = BatchTable.write
    injected_failures = set()

    def write_then_fail_once(self, batch_id, compute):
        original_write(self, batch_id, compute)
        if (self.name, batch_id) not in injected_failures:
            injected_failures.add((self.name, batch_id))
            raise Stopped

    def write_input_batch(table_name, batch_index):
        rows = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        rng = random.Random(table_name)
        mask = [rng.randrange(PIECES) == batch_index for _ in range(len(rows))]
        (input_dir / f"{table_name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            rows.filter(mask),
            input_dir / f"{table_name}.parquet" / f"{batch_index}.parquet",
        )

    def run_with_restarts(job):
        while True:
            try:
                return job(spark, str(input_dir), job_dir)
            except StreamingQueryException as error:
                if "Stopped" not in str(error):
                    raise

    def run(job, *tables):
        input_dir.mkdir()
        (input_dir / "account_dim.parquet").write_bytes(
            Path(odd_dir, "account_dim.parquet").read_bytes()
        )
        monkeypatch.setattr(BatchTable, "write", write_then_fail_once)
        for batch_index in range(PIECES):
            for table_name in tables:
                write_input_batch(table_name, batch_index)
            result = run_with_restarts(job)
        assert {batch_id for _, batch_id in injected_failures} == set(range(PIECES))
        return result

    run.folder = job_dir
    return run


@pytest.mark.parametrize(
    ("job", "tables", "stored", "sql"),
    [
        (
            streams.stream_current_accounts,
            ["account_feed"],
            "latest",
            streams_sql.LATEST_VALUES,
        ),
        (
            streams.stream_delivery_monitor,
            ["account_feed"],
            "counts",
            streams_sql.DELIVERY_COUNTS,
        ),
        (
            streams.stream_postings_by_city,
            ["account_postings"],
            "totals",
            streams_sql.POSTINGS_BY_CITY,
        ),
        (
            streams.stream_postings_latest_record,
            ["account_postings", "account_feed"],
            "enriched",
            streams_sql.POSTINGS_WITH_RECORD,
        ),
    ],
    ids=["latest values", "delivery counts", "totals", "enrichment"],
)
def test_results_are_independent_of_batching_order_and_restarts(
    spark, odd_dir, in_pieces, job, tables, stored, sql
):
    assert_matches_sql(in_pieces(job, *tables), odd_dir, sql)
    assert_matches_sql(
        spark.table(f"{stream_database(spark, in_pieces.folder).name}.{stored}"),
        odd_dir,
        sql,
    )


def test_arrival_order_affects_only_dimension_surrogate_keys(spark, odd_dir, in_pieces):
    result = in_pieces(streams.stream_dimension_load, "account_feed")
    assert_matches_sql(
        result.drop("key"),
        odd_dir,
        f"SELECT * EXCLUDE (key) FROM ({streams_sql.FEED_HISTORY})",
    )
    keys = [row.key for row in result.collect()]
    assert len(set(keys)) == len(keys) and min(keys) > 0
    job = DimensionLoadJob(
        stream(spark, odd_dir, "account_feed"),
        in_pieces.folder,
        FEED_DIM_SPEC,
        "run_date",
    )
    assert_rows_equal(
        spark.read.parquet(*spark.table(f"{job.database.name}.dimension").inputFiles()),
        result,
    )
    invalid_date_sql = f"SELECT * EXCLUDE (day) FROM ({with_day_sql('account_feed')}) WHERE day IS NULL"
    assert_matches_sql(job.quarantine.read(), odd_dir, invalid_date_sql)


def test_stream_deduplication_keeps_one_input_row_per_member_and_date(
    spark, odd_dir, in_pieces
):
    result = in_pieces(stream_feed_dedupe, "employees")
    distinct_keys_sql = f"SELECT DISTINCT {', '.join(MEMBER_KEY)}, day FROM ({valid_date_rows_sql('employees')})"
    assert_rows_equal(
        result.select(*MEMBER_KEY, "snapshot_date"),
        sql_rows(odd_dir, distinct_keys_sql),
    )
    assert not to_multiset(result) - to_multiset(
        sql_rows(
            odd_dir,
            f"SELECT * EXCLUDE (run_date) FROM ({valid_date_rows_sql('employees')})",
        )
    )
    job = FeedDeduplicationJob(
        stream(spark, odd_dir, "employees"), in_pieces.folder, MEMBER_KEY, "run_date"
    )
    invalid_date_sql = (
        f"SELECT * EXCLUDE (day) FROM ({with_day_sql('employees')}) WHERE day IS NULL"
    )
    assert_matches_sql(job.quarantine.read(), odd_dir, invalid_date_sql)


def test_surrogate_keys_are_stable_and_never_reused(spark, tmp_path):
    feed_dir = tmp_path / "account_feed.parquet"
    record_ids = count(1)
    feed_dir.mkdir()

    def load_batch(*cities_by_month):
        rows = [
            (
                next(record_ids),
                "a",
                None,
                None,
                city,
                None,
                None,
                None,
                None,
                f"{month}/1/2015",
                datetime(2016, 1, 1),
            )
            for month, city in cities_by_month
        ]
        write_rows(feed_dir / f"{rows[0][0]}.parquet", "account_feed", rows)
        result = streams.stream_dimension_load(
            spark, str(tmp_path), str(tmp_path / "job")
        )
        return result.selectExpr("key", "month(begin_date)", "city", "version")

    assert_rows_equal(
        load_batch((2, "Oslo"), (4, "Rome")), [(1, 2, "Oslo", 1), (2, 4, "Rome", 2)]
    )
    assert_rows_equal(
        load_batch((3, "Bern")),
        [(1, 2, "Oslo", 1), (3, 3, "Bern", 2), (2, 4, "Rome", 3)],
    )
    assert_rows_equal(load_batch((3, "Oslo")), [(1, 2, "Oslo", 1), (2, 4, "Rome", 2)])
    assert_rows_equal(
        load_batch((5, "Riga")),
        [(1, 2, "Oslo", 1), (2, 4, "Rome", 2), (4, 5, "Riga", 3)],
    )


def test_batch_write_is_idempotent_and_rewrites_only_affected_buckets(spark, warehouse):
    schema = "name string, n bigint"
    database = warehouse.create_database("db")
    merge_totals = make_reducing_merge(lambda df: sum_by(df, ["name"]))
    totals = BatchTable(
        database, "totals", StructType.fromDDL(schema), ["name"], merge_totals
    )
    initial_rows = [(str(number), 1) for number in range(200)]
    null_key_df = table(spark, schema, [(None, 2), (None, 3)])
    with settings(spark, {STREAM_BUCKETS: "10"}):
        totals.write(0, lambda: table(spark, schema, initial_rows))
    initial_segments = database.segments("totals")
    for batch_id in [1, 1, 0, 2]:
        totals.write(batch_id, lambda: null_key_df)
    with pytest.raises(Exception, match="broken"):
        totals.write(
            3,
            lambda: spark.range(1).selectExpr(
                "'a' AS name", "bigint(raise_error('broken')) AS n"
            ),
        )
    totals.write(3, lambda: null_key_df)
    totals.write(4, lambda: null_key_df.limit(0))

    assert database.free_storage() > 0
    assert_rows_equal(
        spark.table(f"{database.name}.totals"), [*initial_rows, (None, 15)]
    )
    assert len(initial_segments.items() & database.segments("totals").items()) == 9
    assert totals.read_beside(null_key_df).count() < 50
    assert_rows_equal(totals.read(null_key_df.select("name")), [(None, 15)])

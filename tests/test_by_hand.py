"""Job tests on small synthetic inputs, with expected results derived by hand from each job's requirements."""

from datetime import date, datetime, timedelta

import pytest

from dimhist.operators.bitemporal import build_bitemporal_history
from dimhist.plans.accounts import ACCOUNT_KEY, histories, histories_sql, upkeep
from dimhist.plans.staff import derived, movement, quality, reports
from dimhist.plans.tables import read
from tests.odd_tables import write_rows
from tests.support import assert_matches_sql, assert_rows_equal


def month(month_number):
    return month_number and datetime(2014, month_number, 1)


def version(
    key, account, city, begin_month, end_month, version_number, most_recent, score=None
):
    return (
        key,
        account,
        None,
        None,
        city,
        None,
        None,
        score,
        month(begin_month),
        month(end_month),
        version_number,
        most_recent,
    )


def record(
    record_id, account, city, run_date=None, changed_month=None, received_month=1
):
    return (
        record_id,
        account,
        None,
        None,
        city,
        None,
        None,
        None,
        month(changed_month),
        run_date,
        month(received_month),
    )


def make_employee_row(
    last_name,
    organization,
    pay="10",
    title="CLERK",
    level="A",
    union="X",
    description=None,
):
    return (
        last_name,
        "PAT",
        "ANNUAL",
        pay,
        title,
        organization,
        description,
        level,
        union,
        None,
    )


def make_snapshots(*rows_by_month):
    return [
        (*row, f"{month_number}/1/2014")
        for month_number, rows in enumerate(rows_by_month, 1)
        for row in rows
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, **tables):
        for name, rows in tables.items():
            write_rows(tmp_path / f"{name}.parquet", name, rows)
        return job(spark, str(tmp_path))

    return run_job


def test_dimension_integrity_audit(run):
    rows = [
        version(1, "sound", "Oslo", 1, 2, 1, "N"),
        version(2, "sound", "Rome", 2, None, 2, "Y"),
        version(3, "a", "Oslo", 1, None, 1, "y"),
        version(4, "a", "Oslo", 2, 3, 2, "N"),
        version(5, "a", "Rome", 4, 4, 4, "N"),
        version(6, None, "Rome", 5, 4, 7, "N"),
    ]
    assert_rows_equal(
        run(upkeep.dimension_integrity_audit, account_dim=rows).select(
            "key", "problem"
        ),
        [
            (3, "flag"),
            (3, "overlap"),
            (4, "no_change"),
            (4, "gap"),
            (5, "empty"),
            (5, "version"),
        ]
        + [(6, "null_account"), (6, "backward")],
    )


def test_history_compaction(run):
    rows = [
        version(1, "a", "Oslo", 1, 2, 1, "N", 0.1),
        version(2, "a", "Oslo", 2, 3, 2, "N", 0.2),
        version(3, "a", "Rome", 3, 4, 3, "N"),
        version(4, "a", "Oslo", 4, 5, 4, "N"),
        version(5, "a", "Oslo", 6, None, 5, "Y"),
        version(6, None, "Oslo", 1, 2, 1, "N"),
        version(7, None, "Oslo", 2, None, 2, "Y"),
    ]
    assert_rows_equal(
        run(upkeep.history_compact, account_dim=rows),
        [
            (*version(1, "a", "Oslo", 1, 3, 1, "N", 0.2), 2),
            (*version(3, "a", "Rome", 3, 4, 2, "N"), 1),
            (*version(4, "a", "Oslo", 4, 5, 3, "N"), 1),
            (*version(5, "a", "Oslo", 6, None, 4, "Y"), 1),
            (*version(6, None, "Oslo", 1, 2, 1, "N"), 1),
            (*version(7, None, "Oslo", 2, None, 1, "Y"), 1),
        ],
    )


def test_late_snapshot_backfill(run):
    existing_rows = [
        version(1, "a", "Oslo", 1, 9, 1, "N"),
        version(2, "a", "Rome", 9, None, 2, "Y"),
    ]
    existing_rows += [version(5, "b", "Riga", 1, None, 1, "Y")]
    late_rows = [
        record(1, "a", "Kyiv", "6/10/2014"),
        record(2, "a", "Bern", "06/10/2014"),
    ]
    late_rows += [
        record(3, "b", "Riga", "6/10/2014"),
        record(4, "c", "Bern", "6/10/2014"),
        record(5, "b", "Oslo"),
    ]
    result_df = run(
        histories.late_snapshot_backfill,
        account_dim=existing_rows,
        account_feed=late_rows,
    )
    assert_rows_equal(
        result_df.selectExpr(
            "key",
            "city",
            "month(begin_date)",
            "month(end_date)",
            "version",
            "most_recent",
        ),
        [
            (1, "Oslo", 1, 6, 1, "N"),
            (6, "Bern", 6, 9, 2, "N"),
            (2, "Rome", 9, None, 3, "Y"),
        ]
        + [(5, "Riga", 1, None, 1, "Y")],
    )


def test_bitemporal_history_with_late_record_and_correction(run):
    changed_and_received = [(1, 6), (5, 6), (3, 7), (3, 9), (3, 8), (None, 6)]
    feed = [
        record(record_id, "a", "Oslo", None, *months)
        for record_id, months in enumerate(changed_and_received, 1)
    ]
    result_df = run(histories.history_bitemporal, account_feed=feed * 2)
    assert_rows_equal(
        result_df.selectExpr(
            "record_id", *(f"month({name})" for name in result_df.columns[-4:])
        ),
        [
            (1, 1, 5, 6, 7),
            (1, 1, 3, 7, None),
            (2, 5, None, 6, None),
            (3, 3, 5, 7, 8),
            (5, 3, 5, 8, None),
        ],
    )


def test_bitemporal_history_with_many_out_of_order_records_for_one_key(
    spark, tmp_path, hot_groups
):
    def make_timestamp(day_offset):
        return month(1) + timedelta(day_offset)

    feed = [
        (
            *record(n, "a", "Oslo")[:8],
            make_timestamp(n * 7 % 61),
            None,
            make_timestamp(n * n % 37),
        )
        for n in range(90)
    ]
    write_rows(tmp_path / "account_feed.parquet", "account_feed", feed)
    feed_df = read(spark, str(tmp_path), "account_feed").drop("run_date")
    history_df = build_bitemporal_history(
        feed_df, ACCOUNT_KEY, "timestamp_test", "received_at", "record_id", fan_out=4
    )
    result_df = history_df.select("record_id", *history_df.drop("record_id").columns)
    assert_matches_sql(result_df, tmp_path, histories_sql.BITEMPORAL_HISTORY)


def test_headcount_movement(run):
    a = make_employee_row("A", "1")
    b = make_employee_row("B", "1")
    c = make_employee_row("C", None)
    result_df = run(
        movement.headcount_movement,
        employees=make_snapshots(
            [a, a, b, c], [a], [a, b, make_employee_row("D", "1")]
        ),
    )
    assert_rows_equal(
        result_df.selectExpr("month(snapshot_date)", *result_df.columns[1:]),
        [
            (1, "1", 2, 2, 0, 0),
            (1, None, 1, 1, 0, 0),
            (2, "1", 1, 0, 0, 1),
            (2, None, 0, 0, 0, 1),
        ]
        + [(3, "1", 3, 1, 1, 0)],
    )


def test_attribute_volatility(run):
    feed = make_snapshots(
        [make_employee_row("A", "1"), make_employee_row("B", "1")],
        [make_employee_row("A", "1", pay="10"), make_employee_row("A", "1", pay="9")],
        [
            make_employee_row("A", "1", pay="10"),
            make_employee_row("B", "1", title=None),
            make_employee_row("C", "1"),
        ],
    )
    result_df = run(quality.attribute_volatility, employees=feed)
    assert result_df.count() == 2 * 7
    assert_rows_equal(
        result_df.where("n_changed + n_reverted > 0").selectExpr(
            "month(snapshot_date)", *result_df.columns[1:]
        ),
        [
            (2, "pay_rate", 1, 1, 0),
            (3, "pay_rate", 2, 1, 1),
            (3, "title_description", 2, 1, 0),
        ],
    )


def test_snapshot_diff_over_many_snapshots(run):
    days = [date(2014, 1, 1) + timedelta(day_offset) for day_offset in range(70)]
    feed = [
        (*make_employee_row("A", "1"), f"{day:%m/%d/%Y}") for day in [*days, days[65]]
    ] + [(*make_employee_row("B", "1"), "1/1/2014")]
    assert_rows_equal(
        run(movement.snapshot_diff_counted, employees=feed).select(
            "snapshot_date", "last_name", "n_before", "n_after"
        ),
        [(days[1], "B", 1, 0), (days[65], "A", 1, 2), (days[66], "A", 2, 1)],
    )


def test_pay_rollup(run):
    employees = [
        make_employee_row("A", "1", " 10.9 "),
        make_employee_row("B", "1", "20"),
        make_employee_row("C", "1", "60", level=None),
        make_employee_row("D", "1", "N/A"),
    ]
    rows = [(key, *row, 1, None, None, "Y") for key, row in enumerate(employees)] + [
        (9, *employees[0], 1, None, "", "Y")
    ]
    assert_rows_equal(
        run(reports.pay_rollup, employee_dim=rows).drop("pay_rate_type"),
        [
            ("both", "A", "X", 3, 2, 15.0, 15.0),
            ("both", None, "X", 1, 1, 60.0, 60.0),
            ("level", "A", None, 3, 2, 15.0, 15.0),
            ("level", None, None, 1, 1, 60.0, 60.0),
            ("representation", None, "X", 4, 3, 30.0, 20.0),
            ("total", None, None, 4, 3, 30.0, 20.0),
        ],
    )


def test_person_dimension_with_pay_raise_transfer_and_null_key_column(run):
    feed = make_snapshots(
        [make_employee_row("A", "1"), make_employee_row(None, "1")],
        [
            make_employee_row("A", "1", pay="12"),
            make_employee_row(None, "1", description="renamed"),
        ],
        [make_employee_row("A", "2", pay="12"), make_employee_row(None, "2")],
    )
    select_exprs = [
        "home_organization",
        "pay_rate",
        "home_organization_description",
        "month(begin_date)",
        "version",
    ]
    persons_df = run(derived.person_dimension_build, employees=feed)
    assert_rows_equal(
        persons_df.selectExpr(
            "person_last_name", "person_home_organization", *select_exprs
        ),
        [
            ("A", "1", "1", 10, None, 1, 1),
            ("A", "1", "1", 12, None, 2, 2),
            ("A", "1", "2", 12, None, 3, 3),
        ]
        + [(None, "1", "1", 10, "renamed", 1, 1), (None, "2", "2", 10, None, 3, 1)],
    )

"""Test sketch estimates against exact results, and models against held-out or synthetic ground truth."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import date, datetime
from statistics import mean

import pyarrow.parquet as pq
import pytest

from dimhist.plans.accounts.forecasts import account_change_risk, bad_snapshot_detector
from dimhist.plans.sql_parts import valid_date_rows_sql, listed
from dimhist.plans.staff import MEMBER_KEY, estimates
from dimhist.plans.staff.loads_sql import CONTENT_COLUMNS, PAY_IS_NUMERIC
from dimhist.plans.staff.movement import employee_transfers
from tests.odd_tables import write_rows
from tests.support import assert_rows_equal, sql_rows

FEED_SQL = f"({valid_date_rows_sql('employees')})"
FEED_WITH_PAY_SQL = f"(SELECT *, CASE WHEN {PAY_IS_NUMERIC} THEN CAST(pay_rate AS DOUBLE) END AS pay FROM {FEED_SQL})"


@pytest.fixture(params=["large", "odd", "empty"])
def any_dir(request, data_root):
    return (
        str(data_root / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_table_rows(output_dir, table_name, rows):
    write_rows(
        output_dir / f"{table_name}.parquet",
        table_name,
        [tuple(row.values()) for row in rows],
    )
    return str(output_dir)


def test_approx_member_counts_within_tolerance(spark, any_dir):
    exact_sql = f"""WITH feed AS (SELECT day, [{listed(MEMBER_KEY)}] AS member FROM {FEED_SQL})
        SELECT day, count(*), count(DISTINCT member), (SELECT count(DISTINCT member) FROM feed e WHERE e.day <= f.day)
        FROM feed f GROUP BY day ORDER BY day"""
    actual = sorted(estimates.approx_member_counts(spark, any_dir).collect())
    for row, expected in zip(actual, sql_rows(any_dir, exact_sql), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.03)


def test_approx_snapshot_overlap_within_tolerance(spark, any_dir):
    def build_jaccard_sql(columns):
        return f"""WITH held AS (SELECT DISTINCT day, hash(CAST([{listed(columns)}] AS JSON)) AS item FROM {FEED_SQL}),
        sizes AS (SELECT day, count(*) AS n FROM held GROUP BY day),
        shared AS (SELECT a.day AS one, b.day AS other, count(*) AS n FROM held a JOIN held b USING (item) GROUP BY ALL)
        SELECT a.day, b.day, coalesce(s.n, 0) / (a.n + b.n - coalesce(s.n, 0))
        FROM sizes a JOIN sizes b ON a.day < b.day LEFT JOIN shared s ON one = a.day AND other = b.day ORDER BY 1, 2"""

    actual = sorted(estimates.approx_snapshot_overlap(spark, any_dir).collect())
    expected = (
        sql_rows(any_dir, build_jaccard_sql(columns))
        for columns in (MEMBER_KEY, CONTENT_COLUMNS)
    )
    for row, member_overlap, row_overlap in zip(actual, *expected, strict=True):
        assert row[:2] == member_overlap[:2]
        assert row[2:] == pytest.approx((member_overlap[2], row_overlap[2]), abs=0.03)


def test_approx_pay_quantiles_within_rank_error(spark, any_dir):
    exact_sql = f"SELECT day, pay_rate_type, list(pay ORDER BY pay) FROM {FEED_WITH_PAY_SQL} WHERE pay IS NOT NULL GROUP BY 1, 2"
    pay_by_group = {
        (day, rate_type): values
        for day, rate_type, values in sql_rows(any_dir, exact_sql)
    }
    actual = estimates.approx_pay_quantiles(spark, any_dir).collect()
    assert_rows_equal(
        [row[:3] for row in actual],
        [(*group, len(values)) for group, values in pay_by_group.items()],
    )
    for row in actual:
        values = pay_by_group[row[:2]]
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * len(values)
            assert bisect_right(values, estimate) >= (quantile - 0.005) * len(values)


def test_approx_heavy_keys_within_tolerance(spark, any_dir):
    exact_sql = " UNION ALL ".join(
        f"SELECT '{name}', {name}, count(*) FROM employees GROUP BY 2"
        for name in MEMBER_KEY
    )
    exact_counts = {
        (column, value): n for column, value, n in sql_rows(any_dir, exact_sql)
    }
    total_rows = sum(exact_counts.values()) / len(MEMBER_KEY)
    approx_counts = {
        row[:2]: row.n_rows
        for row in estimates.approx_heavy_keys(spark, any_dir).collect()
    }
    assert {
        key for key, n in exact_counts.items() if n >= 0.01 * total_rows
    } <= approx_counts.keys()
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.005 * total_rows
        assert abs(estimate - exact_counts[key]) <= 0.001 * total_rows


def test_pay_estimates_are_as_accurate_as_title_median_baseline(spark, any_dir):
    holdout_sql = f"""WITH latest AS (SELECT max(day) FROM {FEED_SQL}),
        earlier AS (SELECT * FROM {FEED_WITH_PAY_SQL} WHERE pay > 0 AND day < (FROM latest))
        SELECT pay_rate_type, title_description, organization_level, pay, coalesce(
            (SELECT median(pay) FROM earlier e WHERE [e.pay_rate_type, e.title_description]
                IS NOT DISTINCT FROM [p.pay_rate_type, p.title_description]),
            (SELECT median(pay) FROM earlier e WHERE e.pay_rate_type IS NOT DISTINCT FROM p.pay_rate_type),
            (SELECT median(pay) FROM earlier))
        FROM {FEED_WITH_PAY_SQL} p WHERE day = (FROM latest)"""
    holdout = sql_rows(any_dir, holdout_sql)
    actual = estimates.pay_rate_estimate(spark, any_dir).collect()
    assert_rows_equal([row[:3] for row in actual], {row[:3] for row in holdout})
    predictions = {row[:3]: row.estimated_pay for row in actual}
    assert all(0 < value < math.inf for value in predictions.values())
    labeled = [row for row in holdout if row[3] and row[3] > 0]
    excess_error = sum(
        abs(math.log(predictions[row[:3]] / row[3])) - abs(math.log(row[4] / row[3]))
        for row in labeled
    )
    assert excess_error <= 0.01 * len(labeled)


def test_pay_estimates_have_no_target_leakage(spark, small_dir, tmp_path):
    rows = read_table_rows(small_dir, "employees")
    modified_rows = [
        row | {"pay_rate": "1"} if "2017" in (row["run_date"] or "") else row
        for row in rows
    ]
    assert_rows_equal(
        estimates.pay_rate_estimate(
            spark, write_table_rows(tmp_path, "employees", modified_rows)
        ),
        estimates.pay_rate_estimate(spark, small_dir),
    )


def area_under_curve(rows, score_col):
    negatives = sorted(row[score_col] for row in rows if not row.changed)
    rank_sums = (
        bisect_left(negatives, row[score_col]) + bisect_right(negatives, row[score_col])
        for row in rows
        if row.changed
    )
    return mean(rank_sums) / 2 / len(negatives)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_change_risk_meets_baseline_auc_and_is_calibrated(spark, data_root, scale):
    rows = account_change_risk(spark, str(data_root / scale)).collect()
    assert area_under_curve(rows, "risk") >= area_under_curve(rows, "n_versions") - 0.01
    assert mean(row.risk for row in rows) == pytest.approx(
        mean(row.changed for row in rows), abs=0.05
    )


def test_change_risk_covers_accounts_known_at_cutoff(spark, any_dir):
    expected_sql = """SELECT account_number, count(*) FILTER (begin_date <= '2014-05-26') AS n,
        bool_or(begin_date > '2014-05-26' AND begin_date <= '2014-11-26')
        FROM account_dim WHERE account_number IS NOT NULL GROUP BY 1 HAVING n > 0"""
    rows = account_change_risk(spark, any_dir).collect()
    assert_rows_equal([row[:3] for row in rows], sql_rows(any_dir, expected_sql))
    assert all(0 <= row.risk <= 1 for row in rows)


def test_change_risk_has_no_temporal_leakage(spark, medium_dir, tmp_path):
    cutoff = datetime(2014, 5, 26)
    rows_at_cutoff = [
        row
        | {
            "end_date": end if end and end <= cutoff else None,
            "most_recent": "?",
            "double_test": 0.0,
        }
        for row in read_table_rows(medium_dir, "account_dim")
        for end in [row["end_date"]]
        if row["begin_date"] <= cutoff
    ]
    assert_rows_equal(
        account_change_risk(
            spark, write_table_rows(tmp_path, "account_dim", rows_at_cutoff[::-1])
        ).drop("changed"),
        account_change_risk(spark, medium_dir).drop("changed"),
    )


def evaluate_synthetic_moves(spark, data_dir, output_dir, seed, pay_factor):
    """Evaluate matching after giving 150 stable members synthetic keys and titles and simulating 150 departures.

    Return top-1 accuracy for the moved members, recall of the proposed matches, and
    precision of the matches proposed for all 300 sampled members.
    """
    stable_sql = f"""SELECT {listed(MEMBER_KEY)} FROM {FEED_SQL} WHERE concat({listed(MEMBER_KEY)}) = {" || ".join(MEMBER_KEY)}
        GROUP BY ALL HAVING count(DISTINCT day) = 10 AND count(*) = 10 ORDER BY ALL"""
    sampled = random.Random(seed).sample(sql_rows(data_dir, stable_sql), 300)
    key_map, sampled = {
        key: (f"MOVED{n}", key[1], f"9{n}") for n, key in enumerate(sampled[:150])
    }, set(sampled)
    rows = []
    for row in read_table_rows(data_dir, "employees"):
        member = tuple(row[name] for name in MEMBER_KEY)
        pay = row["pay_rate"]
        if member not in sampled or not (row["run_date"] or "").endswith(
            ("2016", "2017")
        ):
            rows.append(row)
        elif member in key_map:
            pay = (
                f"{float(pay) * pay_factor:.2f}"
                if (pay or "").replace(".", "", 1).isdecimal()
                else pay
            )
            rows.append(
                row
                | dict(zip(MEMBER_KEY, key_map[member]))
                | {"title_description": "NEW POST", "pay_rate": pay}
            )

    matches = estimates.member_match_model(
        spark, write_table_rows(output_dir, "employees", rows)
    ).collect()

    proposed = [row for row in matches if row.proposed]
    assert len({row[:4] for row in matches}) == len(matches)
    assert len({(row[0], *row[4:7]) for row in proposed}) == len(proposed)
    correct = [row.proposed for row in matches if key_map.get(row[1:4]) == row[4:7]]
    return (
        len(correct) / 150,
        sum(correct) / 150,
        sum(correct) / max(1, sum(row[1:4] in sampled for row in proposed)),
    )


def test_matches_synthetic_moves_with_changed_name_organization_and_title(
    spark, medium_dir, tmp_path
):
    _, recall, precision = evaluate_synthetic_moves(
        spark, medium_dir, tmp_path, seed=5, pay_factor=1
    )
    assert recall >= 0.8 and precision >= 0.95


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_matches_moves_with_pay_raise_across_scale_factors(
    spark, data_root, tmp_path, scale
):
    accuracy, _, precision = evaluate_synthetic_moves(
        spark, str(data_root / scale), tmp_path, seed=77, pay_factor=1.03
    )
    assert accuracy >= 0.8 and precision >= 0.9


def test_proposes_simple_transfers_from_two_snapshots(spark, medium_dir, tmp_path):
    rows = [
        row
        for row in read_table_rows(medium_dir, "employees")
        if (row["run_date"] or "").endswith("2014")
    ]
    data_dir = write_table_rows(tmp_path, "employees", rows)
    proposed = {
        row[1:7]
        for row in estimates.member_match_model(spark, data_dir)
        .where("proposed")
        .collect()
    }
    transfers = {
        (*row[1:4], *row[1:3], row[4])
        for row in employee_transfers(spark, data_dir).collect()
    }
    assert len(transfers & proposed) >= 0.9 * len(transfers) > 0


def test_matching_and_snapshot_scoring_handle_edge_case_and_empty_tables(
    spark, odd_dir, empty_dir
):
    assert all(
        0 <= row.probability <= 1
        for row in estimates.member_match_model(spark, odd_dir).collect()
    )
    runs = sql_rows(
        odd_dir,
        f"SELECT DISTINCT day, true FROM ({valid_date_rows_sql('account_feed')})",
    )
    assert_rows_equal(
        bad_snapshot_detector(spark, odd_dir).selectExpr(
            "snapshot_date", "score BETWEEN 0 AND 1e6"
        ),
        runs,
    )
    assert estimates.member_match_model(spark, empty_dir).isEmpty()
    assert bad_snapshot_detector(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_flags_only_faulty_run_and_late_extract(spark, data_root, scale):
    runs = bad_snapshot_detector(spark, str(data_root / scale)).collect()
    late, faulty = sorted(run for run in runs if run.flagged)
    assert len(runs) == 13
    assert (late.snapshot_date, faulty.snapshot_date) == (
        date(2014, 6, 10),
        date(2015, 6, 26),
    )
    assert late.reasons.startswith("date_passed") and "null:" not in late.reasons
    assert {"null:city", "median:salary"} <= set(faulty.reasons.split(","))

"""Tests for column expressions. The malformed input strings are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, struct

from dimhist.errors import RunDateError
from dimhist.functions.columns import null_safe_hash
from dimhist.functions.dates import (
    add_months,
    epoch_seconds,
    format_start_of_day,
    parse_run_date,
    parse_timestamp,
    to_run_date,
    utc_to_est,
)
from dimhist.functions.numbers import integer_cast_status, to_integer, to_number
from dimhist.functions.text import folded
from tests.odd_tables import BAD_DATES
from tests.support import table

GOOD_DATES = {
    "7/15/2014": date(2014, 7, 15),
    "04/01/2015": date(2015, 4, 1),
    "2/29/2016": date(2016, 2, 29),
}


def assert_function_outputs(spark, column_fn, cases):
    df = table(spark, "text string", [(text,) for text in cases]).select(
        "text", column_fn(col("text"))
    )
    assert dict(df.collect()) == cases


def test_parse_run_date_returns_null_for_invalid_dates(spark):
    assert_function_outputs(
        spark, parse_run_date, GOOD_DATES | dict.fromkeys(BAD_DATES)
    )


def test_to_run_date_raises_for_invalid_dates():
    assert {text: to_run_date(text) for text in GOOD_DATES} == GOOD_DATES
    for text in filter(None, BAD_DATES):
        with pytest.raises(RunDateError):
            to_run_date(text)


def test_preserves_midnight_in_session_time_zone_dst_gap(spark):
    assert_function_outputs(
        spark,
        lambda text: format_start_of_day(parse_run_date(text)),
        {"10/20/2013": "2013-10-20 00:00:00"},
    )
    assert_function_outputs(
        spark,
        lambda text: epoch_seconds(parse_run_date(text)),
        {"1/2/1970": 86400, "1/1/2040": 2208988800},
    )


def test_utc_to_est_uses_fixed_five_hour_offset(spark):
    cases = {
        "2014-07-15 00:00:00": datetime(2014, 7, 14, 19),
        "2014-01-15 00:00:00": datetime(2014, 1, 14, 19),
        "2014-07-15": None,
        "2014-02-30 00:00:00": None,
        "2014-07-15T00:00:00": None,
        None: None,
    }
    assert_function_outputs(
        spark, lambda text: utc_to_est(parse_timestamp(text)), cases
    )


def test_add_months_clamps_to_month_end():
    assert add_months(date(2014, 8, 31), -6) == date(2014, 2, 28)
    assert add_months(date(2014, 12, 26), 1) == date(2015, 1, 26)


def test_parses_numeric_strings(spark):
    cases = {
        "18.75": (18.75, 18, "truncated"),
        "-2.7": (-2.7, -2, "truncated"),
        " +7. ": (7.0, 7, "exact"),
        "10.00": (10.0, 10, "exact"),
        "-2147483648.5": (-2147483648.5, -2147483648, "truncated"),
        "2147483648": (2147483648.0, None, "overflow"),
        "4.2E4": (None, None, "unreadable"),
        "5\n": (None, None, "unreadable"),
        "  ": (None, None, "missing"),
        None: (None, None, "missing"),
    }
    assert_function_outputs(
        spark,
        lambda text: struct(
            to_number(text), to_integer(text), integer_cast_status(text)
        ),
        cases,
    )


def test_folded_normalizes_case_padding_and_unicode_but_preserves_accents(spark):
    assert_function_outputs(
        spark, folded, {" ÉVA ": "éva", "E\u0301va": "éva", "EVA": "eva", None: None}
    )


def test_null_safe_hash_distinguishes_null_positions(spark):
    df = table(
        spark, "a string, b string", [("x", None), (None, "x"), ("x", ""), ("", "x")]
    )
    assert df.select(null_safe_hash(["a", "b"])).distinct().count() == 4

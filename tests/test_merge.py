"""Tests for individual slowly changing dimension (SCD) merge rules."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from dimhist.errors import SpecError
from dimhist.operators.merge import change_set, classify, initial_load, merge, upsert
from dimhist.operators.reconcile import reconcile, same_rows
from dimhist.plans.accounts import ACCOUNT_DIM_SPEC, RUN_DATE
from dimhist.plans.tables import SCHEMAS, read
from dimhist.spec import DimensionSpec, Field, Tracking
from tests.support import (
    CONTROL_SCHEMA,
    DIMENSION_SCHEMA,
    SOURCE_SCHEMA,
    SPEC,
    assert_rows_equal,
    settings,
    table,
)

JAN, FEB, MAR = (datetime(2024, month, 1) for month in (1, 2, 3))
EXISTING_ROW = (1, "a", "Oslo", 1.0, "old", FEB, None, 1, "Y")


@pytest.fixture
def merged(spark):
    def run_merge(dim_rows, source_rows, spec=SPEC, as_of=MAR, **options):
        return merge(
            table(spark, DIMENSION_SCHEMA, dim_rows),
            table(spark, SOURCE_SCHEMA, source_rows),
            spec,
            as_of,
            **options,
        )

    return run_merge


def test_merge_handles_new_type1_type2_unchanged_and_absent_members(spark):
    previous_run_date = datetime(2014, 11, 26)
    run_date = datetime(2014, 12, 26)

    def make_account(number, city, score):
        return (number, "first", "last", city, 2, Decimal("50000.00"), score)

    source_rows = [
        ("100", "A", 123.23),
        ("101", "B", 123.23),
        ("102", "C", 125.0),
        ("104", "D", 125.0),
    ]
    dim_rows = [
        ("100", "A", 123.23),
        ("101", "A", 123.23),
        ("102", "C", 123.23),
        ("103", "C", 123.23),
    ]
    schema = SCHEMAS["account_dim"].replace("key bigint", "key int")
    dim_df = table(
        spark,
        schema,
        [
            (key, *make_account(*row), previous_run_date, None, 1, "Y")
            for key, row in enumerate(dim_rows, 1)
        ],
    )
    source_df = table(
        spark,
        SCHEMAS["account_stage"],
        [(*make_account(*row), run_date) for row in source_rows],
    )
    expected = [
        (1, *make_account("100", "A", 123.23), previous_run_date, None, 1, "Y"),
        (2, *make_account("101", "A", 123.23), previous_run_date, run_date, 1, "N"),
        (5, *make_account("101", "B", 123.23), run_date, None, 2, "Y"),
        (3, *make_account("102", "C", 125.0), previous_run_date, None, 1, "Y"),
        (4, *make_account("103", "C", 123.23), previous_run_date, None, 1, "Y"),
        (6, *make_account("104", "D", 125.0), run_date, None, 1, "Y"),
    ]

    result_df = merge(dim_df, source_df, ACCOUNT_DIM_SPEC, run_date)

    assert result_df.dtypes == dim_df.dtypes
    assert [
        tuple(row) for row in result_df.orderBy("account_number", "version").collect()
    ] == expected
    assert reconcile(result_df, table(spark, schema, expected)).isEmpty()


def test_closed_row_retains_old_type1_value(merged):
    assert_rows_equal(
        merged([EXISTING_ROW], [("a", "Rome", 2.0, "new")]),
        [
            (1, "a", "Oslo", 1.0, "old", FEB, MAR, 1, "N"),
            (2, "a", "Rome", 2.0, "new", MAR, None, 2, "Y"),
        ],
    )


def test_type1_update_refreshes_untracked_values_on_open_row_only(merged):
    closed_row = (7, "a", "Bern", 1.0, "old", JAN, FEB, 1, "N")
    assert_rows_equal(
        merged([closed_row, EXISTING_ROW], [("a", "Oslo", 2.0, "new")]),
        [closed_row, (1, "a", "Oslo", 2.0, "new", FEB, None, 1, "Y")],
    )


def test_ignores_change_to_only_untracked_columns(merged):
    assert_rows_equal(
        merged([EXISTING_ROW], [("a", "Oslo", 1.0, "new")]), [EXISTING_ROW]
    )


def test_member_with_only_closed_rows_restarts_at_version_1_with_next_surrogate_key(
    merged,
):
    closed_row = (9, "a", "Oslo", 1.0, "old", JAN, FEB, 4, "Y")
    assert_rows_equal(
        merged([closed_row], [("a", "Oslo", 1.0, "old")]),
        [closed_row, (10, "a", "Oslo", 1.0, "old", MAR, None, 1, "Y")],
    )


def test_row_with_null_end_date_is_open_regardless_of_current_flag(merged):
    assert_rows_equal(
        merged([(*EXISTING_ROW[:-1], "N")], [("a", "Oslo", 2.0, "old")]),
        [(1, "a", "Oslo", 2.0, "old", FEB, None, 1, "N")],
    )


def test_change_on_begin_date_leaves_zero_length_version(merged):
    result_df = merged([EXISTING_ROW], [("a", "Rome", 1.0, "old")], as_of=FEB)
    assert_rows_equal(
        result_df.select("begin_date", "end_date"), [(FEB, FEB), (FEB, None)]
    )


def test_empty_snapshot_is_noop_unless_close_absent_is_set(merged):
    assert_rows_equal(merged([EXISTING_ROW], []), [EXISTING_ROW])
    assert_rows_equal(
        merged([EXISTING_ROW], [], close_absent=True),
        [(1, "a", "Oslo", 1.0, "old", FEB, MAR, 1, "N")],
    )


def test_withheld_member_is_not_closed_as_absent(spark, merged):
    withheld_df = table(spark, SOURCE_SCHEMA, [("a", "Rome", 1.0, "old")] * 2)
    assert_rows_equal(
        merged([EXISTING_ROW], [], close_absent=True, withheld=withheld_df),
        [EXISTING_ROW],
    )


def test_unmapped_columns_carry_forward_to_new_versions_and_are_null_for_new_members(
    merged,
):
    source_rows = [("a", "Rome", 5.0, "x"), ("b", "Rome", 5.0, "x")]
    result_df = merged(
        [EXISTING_ROW], source_rows, DimensionSpec.of(["id"], type2=["city"])
    )
    assert_rows_equal(
        result_df.select("key", "score", "note"),
        [(1, 1.0, "old"), (2, 1.0, "old"), (3, None, None)],
    )


def test_initial_load_equals_merge_into_empty_dimension_and_needs_no_migration(
    spark, merged
):
    source_rows = [
        ("b", "Oslo", float("nan"), None),
        (None, None, None, None),
        ("b", "Bern", 1.0, None),
    ]
    source_df = table(spark, SOURCE_SCHEMA, source_rows)
    initial_df = initial_load(source_df, SPEC, MAR)
    assert_rows_equal(initial_df, merged([], source_rows))
    assert same_rows(merge(initial_df, source_df, SPEC, date(2024, 4, 1)), initial_df)


def test_key_matching_is_null_safe(spark):
    spec = DimensionSpec.of(["id", "city"], type2=["score"])
    source_df = table(
        spark,
        SOURCE_SCHEMA,
        [(*key, 1.0, "") for key in [(None, None), ("a", None), (None, "a"), ("", "")]],
    )
    initial_df = initial_load(source_df, spec, FEB)
    assert_rows_equal(
        classify(initial_df, source_df, spec).select("action"), [("unchanged",)] * 4
    )


@pytest.mark.parametrize(
    ("data_type", "equal", "unequal"),
    [
        (
            "string",
            [(None, None)],
            [(None, "null"), ("a", "A"), ("a", "a "), ("", None)],
        ),
        ("bigint", [(2**53, 2**53)], [(2**53, 2**53 + 1), (None, 0)]),
        (
            "double",
            [(float("nan"), float("nan")), (0.0, -0.0)],
            [(0.1 + 0.2, 0.3), (None, float("nan"))],
        ),
        ("boolean", [(True, True)], [(True, False), (None, False)]),
        (
            "date",
            [(date(2020, 1, 1), date(2020, 1, 1))],
            [(date(2020, 1, 1), date(2020, 1, 2))],
        ),
        ("timestamp_ntz", [(JAN, JAN)], [(JAN, JAN.replace(microsecond=1))]),
        ("binary", [(b"\0", b"\0")], [(b"\0", b"\0\0"), (b"", None)]),
        (
            "array<string>",
            [([None], [None])],
            [(["ab", "c"], ["a", "bc"]), ([], None), (["a", None], [None, "a"])],
        ),
        ("struct<a:int>", [({"a": None}, {"a": None})], [({"a": None}, None)]),
        (
            "map<string,int>",
            [([("a", 1), ("b", 2)], [("b", 2), ("a", 1)])],
            [([("a", 1)], [("a", None)]), ([], None)],
        ),
        (
            "array<struct<m:map<int,int>>>",
            [([{"m": [(1, 1), (2, 2)]}], [{"m": [(2, 2), (1, 1)]}])],
            [([{"m": None}], [None])],
        ),
    ],
)
def test_values_of_any_type_are_compared_exactly(spark, data_type, equal, unequal):
    spec = DimensionSpec.of(["id"], type2=["value"])
    cases = list(enumerate(equal + unequal))
    old_df, new_df = (
        table(
            spark, f"id int, value {data_type}", [(n, pair[side]) for n, pair in cases]
        )
        for side in (0, 1)
    )
    result_df = merge(initial_load(old_df, spec, FEB), new_df, spec, MAR)
    assert_rows_equal(
        result_df.where("version = 2").select("id"),
        [(n,) for n, _ in cases[len(equal) :]],
    )


def test_source_values_are_cast_before_comparison(spark):
    spec = DimensionSpec(
        (Field("no", "id"),), (Field("exact pay", "pay", Tracking.TYPE2),)
    )
    dim_rows = [(1, 7, Decimal("1.01"), FEB, None, 1, "Y")]
    dim_df = table(
        spark, f"key bigint, id int, pay decimal(5,2), {CONTROL_SCHEMA}", dim_rows
    )
    source_df = table(
        spark,
        "no string, `exact pay` decimal(9,4)",
        [("7", Decimal("1.0050")), ("07", Decimal("1.0049"))],
    )
    assert_rows_equal(merge(dim_df, source_df, spec, MAR), dim_rows)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_merge_fails_on_invalid_cast_or_surrogate_key_overflow(spark, ansi):
    spec = DimensionSpec.of(["id"])
    dim_df = table(
        spark, f"key int, id int, {CONTROL_SCHEMA}", [(2**31 - 1, 7, FEB, None, 1, "Y")]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match="seven does not fit"):
            merge(dim_df, table(spark, "id string", [("seven",)]), spec, MAR).collect()
        with pytest.raises(Exception, match="keys no longer fit"):
            merge(dim_df, table(spark, "id string", [("8",)]), spec, MAR).collect()


def test_preserves_type_of_time_zone_aware_validity_columns(spark):
    dim_df = table(
        spark, DIMENSION_SCHEMA.replace("timestamp_ntz", "timestamp"), [EXISTING_ROW]
    )
    result_df = merge(
        dim_df, table(spark, SOURCE_SCHEMA, [("a", "Rome", 1.0, "old")]), SPEC, MAR
    )
    assert result_df.dtypes == dim_df.dtypes
    assert_rows_equal(
        result_df.selectExpr("string(end_date)"), [("2024-03-01 00:00:00",), (None,)]
    )


@pytest.mark.parametrize(
    "spec",
    [DimensionSpec.of(["id"], type2=["county"]), replace(SPEC, rank_by=("county",))],
)
def test_rejects_unknown_columns(merged, spec):
    with pytest.raises(SpecError, match="county"):
        merged([EXISTING_ROW], [], spec)


def test_unordered_requires_array_column(merged):
    with pytest.raises(SpecError, match="not a list"):
        merged(
            [EXISTING_ROW],
            [],
            DimensionSpec.of(["id"], type2=["city"], unordered=["city"]),
        )


def test_merge_and_upsert_are_idempotent(spark, odd_dir):
    dim_df = read(spark, odd_dir, "account_dim")
    source_df = read(spark, odd_dir, "account_stage")
    merged_df = merge(dim_df, source_df, ACCOUNT_DIM_SPEC, RUN_DATE)
    changes_df = change_set(dim_df, source_df, ACCOUNT_DIM_SPEC, RUN_DATE)
    assert change_set(merged_df, source_df, ACCOUNT_DIM_SPEC, RUN_DATE).isEmpty()
    assert_rows_equal(upsert(upsert(dim_df, changes_df), changes_df), merged_df)


def test_surrogate_keys_do_not_depend_on_partitioning(spark, odd_dir):
    dim_df = read(spark, odd_dir, "account_dim")
    source_df = read(spark, odd_dir, "account_stage")
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        repartitioned_rows = merge(
            dim_df.repartition(16),
            source_df.repartition(16),
            ACCOUNT_DIM_SPEC,
            RUN_DATE,
        ).collect()
    assert_rows_equal(
        merge(dim_df, source_df, ACCOUNT_DIM_SPEC, RUN_DATE), repartitioned_rows
    )

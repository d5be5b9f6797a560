"""Tests that a single-pass replay of a backlog matches running one merge per date."""

from datetime import date, datetime

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from dimhist.operators.history import build_dimension
from dimhist.operators.merge import merge
from dimhist.operators.replay import replay, replay_states
from dimhist.operators.upkeep import audit
from dimhist.sources.scratch import materialize
from tests.support import (
    DIMENSION_SCHEMA,
    SOURCE_SCHEMA,
    SPEC,
    assert_rows_equal,
    to_multiset,
    table,
)

DAYS = [date(2024, month, 1) for month in range(2, 6)]
EARLIER = datetime(2024, 1, 1)

members = st.one_of(st.none(), st.integers(0, 40).map(str))
values = (
    st.sampled_from(["Oslo", None]),
    st.sampled_from([1.0, float("nan")]),
    st.sampled_from("xyz"),
)
validity = (
    st.just(EARLIER),
    st.sampled_from([None, None, EARLIER]),
    st.integers(1, 3),
    st.sampled_from("YN"),
)
stored_rows = st.lists(
    st.tuples(members, *values, *validity), min_size=30, max_size=50, unique_by=repr
)
feed_rows = st.lists(
    st.tuples(members, *values, st.sampled_from(DAYS)),
    min_size=120,
    max_size=200,
    unique_by=repr,
)
large_example_settings = settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)


@large_example_settings
@given(st.data())
def test_replay_matches_sequential_merges_after_each_date(spark, data):
    dimension_rows = [
        (3 * key, *row) for key, row in enumerate(data.draw(stored_rows), 1)
    ]
    dimension = table(spark, DIMENSION_SCHEMA, dimension_rows)
    feed = table(spark, f"{SOURCE_SCHEMA}, day date", data.draw(feed_rows))
    states = replay_states(dimension, feed, SPEC, "day")

    merged = dimension
    for day in DAYS:
        merged = materialize(merge(merged, feed.where(col("day") == day), SPEC, day))
        assert_rows_equal(states.after(day), merged)

    assert_rows_equal(replay(dimension, feed, SPEC, "day"), merged)
    assert_rows_equal(states.after(EARLIER.date()), dimension)
    assert not to_multiset(dimension.where("end_date IS NOT NULL")) - to_multiset(
        merged
    )
    assert set(to_multiset(merged.select("key")).values()) == {1}


@large_example_settings
@given(st.data())
def test_build_dimension_is_consistent_and_matches_replay(spark, data):
    feed = table(spark, f"{SOURCE_SCHEMA}, day date", data.draw(feed_rows))
    dimension = build_dimension(feed, SPEC, "day")
    assert_rows_equal(
        audit(dimension, SPEC),
        dimension.where("id IS NULL").selectExpr("key", "id", "'null_key'"),
    )
    assert_rows_equal(
        dimension, replay(table(spark, DIMENSION_SCHEMA, []), feed, SPEC, "day")
    )


def test_surrogate_keys_match_merges_when_open_rows_change_on_different_dates(spark):
    dimension_rows = [
        (1, "a", "Bern", 1.0, "x", EARLIER, None, 1, "Y"),
        (2, "a", "Oslo", 1.0, "x", EARLIER, None, 4, "Y"),
    ]
    dimension = merged = table(spark, DIMENSION_SCHEMA, dimension_rows)
    feed = table(
        spark,
        f"{SOURCE_SCHEMA}, day date",
        [("a", "Oslo", 1.0, "y", DAYS[0]), ("a", "Rome", 1.0, "z", DAYS[1])],
    )
    for day in DAYS[:2]:
        merged = merge(merged, feed.where(col("day") == day), SPEC, day)
    assert_rows_equal(replay(dimension, feed, SPEC, "day"), merged)

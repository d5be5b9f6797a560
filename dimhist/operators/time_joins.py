"""Temporal joins whose cost scales with the sum of the input sizes, not their per-member cross product."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from dimhist.functions.columns import all_not_null, quoted
from dimhist.functions.dates import moment
from dimhist.layout import VALIDITY_COLUMNS
from dimhist.operators.joins import join_null_safe, join_salted, matched
from dimhist.operators.periods import split_by_history_length
from dimhist.operators.sequences import OrderedGroups, group_and_order, last_non_null
from dimhist.operators.skew import row_hash
from dimhist.sources.scratch import materialize


def build_timeline(
    facts: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str
) -> OrderedGroups:
    """Union each member's facts and events in time order, with events first on equal timestamps.

    ``events`` have their timestamp in ``_at``. Facts are flagged with ``_is_fact`` and use a row hash
    as a tiebreaker, so that even a large number of facts with the same timestamp can be sliced.
    """
    tagged_facts = facts.withColumns(
        {"_at": col(time_col), "_is_fact": lit(True), "_tie": row_hash(facts)}
    )
    combined = tagged_facts.unionByName(
        events.withColumn("_is_fact", lit(False)), allowMissingColumns=True
    )
    return group_and_order(combined, keys, ["_at", "_is_fact", "_tie"])


def as_of_join(
    facts: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    valid_from_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` to each fact from its member's latest change with ``valid_from_col <= time_col``.

    ``changes`` must have one row per member and time, with a non-null value; a null time means an
    unbounded start. Null keys never match. The inputs are unioned and sorted rather than joined. Both
    are read more than once, so an input that is expensive to compute should be materialized first.
    """
    events = changes.where(all_not_null(keys)).select(
        *keys, col(valid_from_col).alias("_at"), value_col
    )
    filled = (
        build_timeline(facts, events, keys, time_col)
        .scan(_value=last_non_null(col(value_col)))
        .rows
    )
    return filled.where("_is_fact").select(
        *facts.columns, col("_value").alias(value_col)
    )


def overlap_join(
    dimension: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each ``dimension`` row to every ``history`` version with an overlapping validity interval.

    ``history`` is the output of ``build_history`` and supplies the added attributes. ``valid_from`` and
    ``valid_to`` bound the overlap. For short histories, a row is compared with every version. For long
    ones, it looks up the versions at its two endpoints and is joined only to that range.
    """
    attribute_cols = [
        name for name in history.columns if name not in (*keys, *VALIDITY_COLUMNS)
    ]
    versions = history.where(all_not_null(keys)).selectExpr(
        *map(quoted, [*keys, *attribute_cols]),
        "begin_date AS _begin",
        "end_date AS _end",
        "version AS _number"
    )
    short_histories, long_histories = split_by_history_length(
        materialize(versions), keys
    )
    joined = join_salted(dimension, short_histories, keys)
    if long_histories is not None:
        df = matched(dimension, long_histories, keys).withColumn(
            "_stop", coalesce("end_date", moment(datetime.max))
        )
        df = as_of_join(
            df, long_histories, keys, "begin_date", "_begin", "_number"
        ).withColumnRenamed("_number", "_from")
        df = as_of_join(
            materialize(df), long_histories, keys, "_stop", "_begin", "_number"
        )
        df = df.withColumn(
            "_number", expr("explode(sequence(least(nvl(_from, 1), _number), _number))")
        )
        joined = joined.unionByName(
            join_null_safe(
                df.drop("_from", "_stop"), long_histories, [*keys, "_number"]
            )
        )
    overlaps = joined.selectExpr(
        "*",
        "greatest(begin_date, _begin) AS valid_from",
        "least(end_date, _end) AS valid_to",
    )
    return overlaps.where("nvl(valid_to > valid_from, true)").drop(
        "_begin", "_end", "_number"
    )

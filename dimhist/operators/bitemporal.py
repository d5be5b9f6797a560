"""Bitemporal history: valid time (when a record applied) and transaction time (when the warehouse knew it)."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from dimhist.functions.columns import all_not_null, pack_struct, quoted
from dimhist.operators.joins import join_salted
from dimhist.operators.sequences import (
    lead_row,
    group_and_order,
    last_non_null,
    lag_row,
    running_max,
    running_sum,
)
from dimhist.sources.scratch import materialize

_FAN_OUT = 64


def build_bitemporal_history(
    records: DataFrame,
    keys: Sequence[str],
    valid_col: str,
    received_col: str,
    rank_col: str,
    fan_out: int = _FAN_OUT,
) -> DataFrame:
    """Return each record's ``valid_from``/``valid_to`` intervals, each with its ``known_from`` and ``known_to``.

    Among the records received by a given time, the one with the highest ``rank_col`` applies for each
    member and valid time, until the member's next known valid time. Both intervals are end-exclusive.
    Records with a null key or time are ignored, and records that tie on rank must be exact duplicates.

    An arriving record affects only its own valid time and the preceding known one, so the output has at
    most two rows per record and no self-join of a member's records is needed.
    """
    payload_cols = [
        rank_col,
        *(
            name
            for name in records.columns
            if name not in (*keys, valid_col, received_col, rank_col)
        ),
    ]
    arrivals = records.where(all_not_null([*keys, valid_col, received_col])).select(
        *keys,
        col(valid_col).alias("valid_from"),
        col(received_col).alias("known_from"),
        pack_struct(payload_cols).alias("_record"),
    )
    version_keys = [*keys, "valid_from"]
    valid_times = arrivals.groupBy(*version_keys).agg(
        F.min("known_from").alias("known_from")
    )
    numbered = (
        group_and_order(valid_times, keys, ["valid_from"], sized_like=arrivals)
        .scan(_number=running_sum(lit(1)))
        .rows
    )
    combined = arrivals.unionByName(
        _find_adjacent_intervals(materialize(numbered), keys, fan_out),
        allowMissingColumns=True,
    )
    events = combined.groupBy(*version_keys, "known_from").agg(
        expr("max(_record) _record"), expr("min(valid_to) _next")
    )
    history = (
        group_and_order(materialize(events), version_keys, ["known_from"])
        .scan(_held=running_max(col("_record")), valid_to=last_non_null(col("_next")))
        .with_columns(_rank=col("_held")[rank_col])
        .scan(_before=lag_row(["_rank", "valid_to"]))
        .where(expr("NOT _before <=> struct(_rank, valid_to)"))
        .scan(_after=lead_row(["known_from"]))
    )
    interval_cols = [
        "valid_from",
        "valid_to",
        "known_from",
        "_after.known_from AS known_to",
    ]
    return history.rows.selectExpr(*map(quoted, keys), "_held.*", *interval_cols)


def _find_adjacent_intervals(
    valid_times: DataFrame, keys: Sequence[str], fan_out: int
) -> DataFrame:
    """Return the intervals between each valid time and its nearest neighbours known at the time it arrived.

    A member's valid times are the leaves of a tree whose nodes store the earliest arrival under each child.
    From every leaf, one search per direction ascends until it finds a sibling that had already arrived, then
    descends into it. One join advances all searches, so the join count is logarithmic in the history length.
    """
    quoted_keys, levels = list(map(quoted, keys)), []
    children = valid_times
    width = valid_times.agg(F.max("_number")).first()[0] or 1
    while width:
        nodes = children.groupBy(*keys, expr(f"_number DIV {fan_out} AS _node")).agg(
            expr(
                "sort_array(collect_list(struct(_number, known_from, valid_from))) AS _children"
            ),
            expr("min(known_from) AS known_from"),
            expr("min(valid_from) AS valid_from"),
        )
        levels.append(
            nodes.selectExpr(
                *quoted_keys, f"{len(levels)} AS _level", "_node", "_children"
            )
        )
        children = nodes.withColumnRenamed("_node", "_number")
        width = width // fan_out
    tree = materialize(reduce(DataFrame.unionByName, levels))

    search_cols = [*quoted_keys, "valid_from", "known_from", "_side"]
    frontier = valid_times.withColumn("_side", expr("explode(array(1, -1))"))
    frontier = frontier.selectExpr(
        *search_cols,
        "0 AS _level",
        f"_number DIV {fan_out} AS _node",
        "_number AS _past",
    )
    known_children = "filter(_children, c -> c.known_from <= known_from AND nvl(sign(c._number - _past) = _side, true))"
    steps = []
    for _ in range(2 * len(levels) - 1):
        joined = join_salted(frontier, tree, [*keys, "_level", "_node"])
        step = materialize(
            joined.selectExpr(
                *search_cols,
                "_level",
                "_node",
                f"try_element_at({known_children}, _side) AS _hit",
            )
        )
        steps.append(step)
        frontier = step.where(
            f"IF(_hit IS NULL, _level < {len(levels) - 1}, _level > 0)"
        ).selectExpr(
            *search_cols,
            "_level + IF(_hit IS NULL, 1, -1) AS _level",
            f"nvl(_hit._number, _node DIV {fan_out}) AS _node",
            "IF(_hit IS NULL, _node, NULL) AS _past",
        )
    neighbours = reduce(DataFrame.unionByName, steps).where(
        "_level = 0 AND _hit IS NOT NULL"
    )
    bounds = [
        "least(valid_from, _hit.valid_from) AS valid_from",
        "greatest(valid_from, _hit.valid_from) AS valid_to",
    ]
    return neighbours.selectExpr(*quoted_keys, "known_from", *bounds)

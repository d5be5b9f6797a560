"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType

from dimhist.functions.columns import pack_struct, quoted
from dimhist.operators.joins import join_null_safe, join_salted
from dimhist.operators.skew import find_hot_keys
from dimhist.sources.scratch import materialize

# Session config key for the broadcast threshold used by ``attach``.
BROADCAST_BYTES_CONF = "spark.dimhist.llm.broadcastBytes"

# Matches a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 32
_RANGES_PER_TASK = 8


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB unless the session already has a size configured.

    The operators process less than that at a time, so Spark's batches of up to 64 MB only waste
    Python worker and executor off-heap memory. The batch size does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "2m")


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return col(quoted(name))


def select_id_and_text(
    docs_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs_df.select(
        quoted_col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(quoted_col(name).cast("string"), lit(""))


def nested_literal(value: Any, data_type: str) -> Column:
    """Build one literal from nested lists and dicts, passing them to the JVM in a single call."""
    return from_json(lit(json.dumps(value)), data_type)


def pack_input_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack the input columns into the ``carried`` struct to avoid name collisions, and add ``working_columns``."""
    return df.select(
        pack_struct(df.columns).alias("carried"),
        *(value.alias(name) for name, value in working_columns.items()),
    )


def unpack_input_columns(
    df: DataFrame, outputs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the columns packed by ``pack_input_columns``. ``outputs`` replace same-named columns or are appended."""
    names = df.schema["carried"].dataType.names
    columns = {
        name.lower(): col("carried").getField(name).alias(name) for name in names
    }
    columns |= {
        name.lower(): value.alias(name) for name, value in (outputs or {}).items()
    }
    return df.select(*columns.values())


def attach(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``df`` to a narrow, materialized ``lookup_df`` that has few rows per key.

    If the lookup's estimated size is within the threshold, it is broadcast to avoid shuffling ``df``.
    Otherwise both sides are shuffled, with the hot keys of ``df`` salted. The result is the same.
    """
    broadcast_threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES))
    )
    if _estimate_size_bytes(lookup_df) <= broadcast_threshold:
        return join_null_safe(df, broadcast(lookup_df), join_keys, how)
    return join_salted(df, lookup_df, join_keys, how)


def bounded_sample(
    df: DataFrame, keys: Sequence[str], limit: int, seed: int
) -> DataFrame:
    """Sample up to ``limit`` rows with the smallest seeded hash of ``keys``, regardless of partitioning.

    Prefiltering on the hash leaves about twice ``limit`` rows, which bounds how many reach a single task.
    """
    unit_hash = pmod(xxhash64(lit(seed), *keys), lit(1 << 62)) / (1 << 62)
    fraction = (2 * limit + 100) / max(1, df.count())
    return df.where(unit_hash <= fraction).orderBy(unit_hash, *keys).limit(limit)


def add_exclusive_prefix_sum(
    df: DataFrame,
    group_column: str,
    hash_column: str,
    tiebreakers: Sequence[str],
    amount: Column,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``: the sum of ``amount`` over the preceding rows in the same group.

    Rows are ordered by the 64-bit ``hash_column``, then by ``tiebreakers``. To avoid sending a whole
    group to one task, each group is split into hash ranges, several per shuffle partition, and only the
    range totals are accumulated across the group. The result does not depend on the number of ranges.
    Rows with a hot hash value, too frequent for one range, are salted to spread them across ranges.
    """
    if hot_keys := find_hot_keys(df, [hash_column]):
        salted_hash = when(
            hot_keys.is_hot, xxhash64(hash_column, monotonically_increasing_id())
        ).otherwise(col(hash_column))
        df = materialize(df.withColumn(hash_column, salted_hash))
    range_bits = (
        _RANGES_PER_TASK * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    bucketed_df = df.withColumns(
        {
            "_range": shiftright(hash_column, 64 - range_bits),
            "_amount": amount.cast("long"),
        }
    )
    range_totals_df = bucketed_df.groupBy(group_column, "_range").agg(
        F.sum("_amount").alias("_amount")
    )

    def sum_preceding(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_amount").over(window) - col("_amount")

    range_offsets_df = range_totals_df.select(
        group_column, "_range", sum_preceding([group_column], ["_range"]).alias("_base")
    )
    joined_df = bucketed_df.join(range_offsets_df, [group_column, "_range"])
    prefix_sum = col("_base") + sum_preceding(
        [group_column, "_range"], [hash_column, *tiebreakers]
    )
    return joined_df.withColumn(output_column, prefix_sum).drop(
        "_range", "_amount", "_base"
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the memory a join needs to hold a table of scalars, strings and numeric arrays."""
    row_size = lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_size += coalesce(octet_length(quoted_col(field.name)), lit(0))
        elif isinstance(field.dataType, ArrayType):
            row_size += 8 * coalesce(array_size(quoted_col(field.name)) + 2, lit(0))
    return df.agg(F.sum(row_size)).first()[0] or 0

"""Null-safe joins on natural keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, spark_partition_id, when

from dimhist.functions.columns import null_safe_hash, pack_struct, quoted
from dimhist.functions.compare import same
from dimhist.operators.skew import HotKeys, find_hot_keys, row_hash
from dimhist.sources.scratch import materialize


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join.

    Put the potentially skewed side on the left, and keep the right to a few rows per key:
    adaptive query execution can split skewed left partitions for all four join types. This works
    even when a side was just grouped by ``keys``, because a null-safe join introduces its own
    shuffles.
    """
    joined = left.alias("_left").join(
        right.alias("_right"), same("_left", "_right", keys), how
    )
    if how in ("semi", "anti"):
        return joined
    right_cols = [
        f"_right.{quoted(name)}" for name in right.columns if name not in keys
    ]
    return joined.selectExpr("_left.*", *right_cols)


def join_salted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``join_null_safe``, detecting and salting the hot keys of ``left`` independently of session config.

    Detection scans the keys of ``left`` an extra time, so use this when that side is materialized.
    """
    return join_with_hot_keys(left, right, keys, find_hot_keys(left, keys), how)


def join_with_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None,
    how: str = "inner",
) -> DataFrame:
    """Run ``join_null_safe``, salting the given hot keys of ``left``."""
    return join_null_safe(*_salt_join_inputs(left, right, keys, hot_keys), how).drop(
        "_salt"
    )


def join_full_outer(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe full outer join. ``right`` should have few rows per key.

    A full outer join cannot be salted, so if ``left`` has hot keys it becomes a salted left join
    plus an anti join.
    """
    if hot_keys := find_hot_keys(left, keys):
        left_joined = join_with_hot_keys(left, right, keys, hot_keys, "left")
        return left_joined.unionByName(
            anti_join(right, left, keys), allowMissingColumns=True
        )
    joined = left.alias("_left").join(
        right.alias("_right"), same("_left", "_right", keys), "full"
    )
    return joined.selectExpr(
        *(
            f"coalesce(_left.{name}, _right.{name}) AS {name}"
            for name in map(quoted, keys)
        ),
        *(quoted(name) for name in left.columns + right.columns if name not in keys),
    )


def split_by_match(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the salted inner join and the unmatched rows of ``left``. ``right`` must be unique on ``keys``."""
    join_args = _salt_join_inputs(left, right, keys, find_hot_keys(left, keys))
    return join_null_safe(*join_args, "inner").drop("_salt"), join_null_safe(
        *join_args, "anti"
    ).drop("_salt")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``, which may contain duplicate keys."""
    return join_null_safe(left, right.select(*keys).distinct(), keys, "anti")


def matched(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key is in ``right``, which may contain duplicate keys."""
    return join_null_safe(left, right.select(*keys).distinct(), keys, "semi")


def split_by_duplicate_key(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be duplicated and rows whose key is guaranteed unique.

    This lets expensive steps skip the many unique rows. Keys are counted by hash to keep the
    shuffle small; a collision only puts a unique row among the possible duplicates.
    """
    hashed = df.withColumn("_hash", null_safe_hash(keys))
    duplicate_hashes = materialize(
        hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    )
    duplicate_df, unique_df = split_by_match(hashed, duplicate_hashes, ["_hash"])
    return duplicate_df.drop("_hash"), unique_df.drop("_hash")


def join_old_and_new(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two tables that are unique on ``keys``, returning rows as ``_old`` and ``_new`` structs."""
    old = left.select(pack_struct(left.columns).alias("_old"))
    new = right.select(pack_struct(right.columns).alias("_new"))
    return old.join(new, same("_old", "_new", keys), "full")


def _salt_join_inputs(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None
) -> tuple[DataFrame, DataFrame, Sequence[str]]:
    """Return both sides and the join keys, with hot left rows salted and hot right rows replicated per salt."""
    if hot_keys is None:
        return left, right, keys
    # The partition ID spreads identical rows across salts and, unlike a random number, is stable across task retries.
    salt = when(
        hot_keys.is_hot,
        pmod(F.hash(row_hash(left), spark_partition_id()), hot_keys.pieces),
    ).otherwise(0)
    all_salts = explode(
        sequence(lit(0), when(hot_keys.is_hot, hot_keys.pieces - 1).otherwise(0))
    )
    return (
        left.withColumn("_salt", salt),
        right.withColumn("_salt", all_salts),
        [*keys, "_salt"],
    )

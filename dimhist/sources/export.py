"""Sorted exports for consumers outside Spark."""

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from dimhist.operators.numbering import densify_row_ids

# Spark pads part-file numbers to five digits, so beyond this limit file names no longer sort in partition order.
_MAX_FILES = 100_000


def export_sorted(
    dimension_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    files: int | None = None,
) -> DataFrame:
    """Write the dimension sorted by natural key and version, and return the stored result.

    Each row gets its ``position`` in the sort order. File names in the new ``output_dir`` follow that
    order, and no member is split across files. ``files`` is the maximum file count and defaults to the
    number of shuffle partitions. The rows are shuffled and sorted once.
    """
    spark = dimension_df.sparkSession
    num_partitions = min(
        files or int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_FILES
    )
    sorted_df = dimension_df.repartitionByRange(
        num_partitions, *keys
    ).sortWithinPartitions(*keys, "version", "key")
    # Caching pins the sampled range boundaries, so a lost partition is recomputed deterministically.
    sorted_df = sorted_df.persist(StorageLevel.DISK_ONLY)
    try:
        with_ids_df = sorted_df.withColumn("_place", monotonically_increasing_id())
        numbered_df = densify_row_ids(with_ids_df, "position").select(
            "position", *dimension_df.columns
        )
        numbered_df.write.option("maxRecordsPerFile", 0).parquet(output_dir)
    finally:
        sorted_df.unpersist()
    return spark.read.schema(numbered_df.schema).parquet(output_dir)

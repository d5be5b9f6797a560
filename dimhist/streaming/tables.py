"""An exactly-once catalog table for ``foreachBatch``. Each batch reads and writes only the affected segments."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, pmod
from pyspark.sql.types import StructType

from dimhist.functions.columns import null_safe_hash
from dimhist.operators.joins import join_salted
from dimhist.sources.catalog import SEGMENT_COLUMN, Database
from dimhist.sources.scratch import materialize

# Spark config key for a new table's bucket count. Defaults to the number of shuffle partitions.
STREAM_BUCKETS = "spark.dimhist.streamBuckets"

_LAST_BATCH_PROPERTY = "dimhist.last_batch"
_BUCKETS_PROPERTY = "dimhist.buckets"
_HIGH_WATER_MARK_PROPERTY = "dimhist.highest"


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned into segments ``by`` an expression such as a date, or hash-bucketed by named columns.

    A batch rewrites the segments it has rows for, using ``merge(existing, new)`` or a union by default,
    and links the others. The last batch ID is a table property committed together with the data, so a
    batch replayed after an interruption is written only once. Readers see the committed rows under
    the table's name. Replaced files are retained until the next batch for in-flight reads.
    """

    database: Database
    name: str
    schema: StructType
    by: Column | Sequence[str]
    merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    shown: Sequence[str] | None = (
        None  # SQL expressions exposed to readers in place of the stored columns.
    )
    counter: str | None = (
        None  # Column whose high-water mark is retained, even after that row is deleted.
    )

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self.database.has(self.name)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those matching ``keys_df``, which must contain the ``by`` columns."""
        if keys_df is None:
            return self._stored().drop(SEGMENT_COLUMN)
        return join_salted(
            self.read_beside(keys_df), keys_df.distinct(), keys_df.columns, "semi"
        )

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the segments that the rows of ``df`` would be written to."""
        return self.read_segments(
            col(SEGMENT_COLUMN).isin(_collect_segment_names(df.select(self._segment())))
        )

    def read_segments(self, condition: Column) -> DataFrame:
        """Read the rows whose ``SEGMENT_COLUMN`` satisfies ``condition``, pruning all other segments."""
        return self._stored().where(condition).drop(SEGMENT_COLUMN)

    def highest(self) -> int:
        """Return the high-water mark of the ``counter`` column, initially 0."""
        return self._number(_HIGH_WATER_MARK_PROPERTY, 0)

    def write(self, batch_id: int, build_df: Callable[[], DataFrame]) -> None:
        """Write the result of ``build_df()`` for a batch, unless the batch is already committed."""
        if self._number(_LAST_BATCH_PROPERTY, -1) >= batch_id:
            return
        segment = self._segment()
        df = build_df().withColumn(SEGMENT_COLUMN, segment)
        existing_df = self._stored()
        linked = {}
        if self.exists():
            df = materialize(df)
            affected_segments = _collect_segment_names(df.select(SEGMENT_COLUMN))
            existing_df = existing_df.where(col(SEGMENT_COLUMN).isin(affected_segments))
            linked = {
                name: path
                for name, path in self.database.segments(self.name).items()
                if name not in affected_segments
            }

        properties = {
            _LAST_BATCH_PROPERTY: str(batch_id),
            _BUCKETS_PROPERTY: str(self._buckets()),
        }
        if self.counter:
            properties[_HIGH_WATER_MARK_PROPERTY] = str(
                max(self.highest(), df.agg(F.max(self.counter)).first()[0] or 0)
            )
        if self.merge:
            df = self.merge(
                existing_df.drop(SEGMENT_COLUMN), df.drop(SEGMENT_COLUMN)
            ).withColumn(SEGMENT_COLUMN, segment)
        else:
            df = existing_df.unionByName(df.select(*existing_df.columns))
        df = df.to(existing_df.schema).hint("rebalance", SEGMENT_COLUMN)
        self.database.write(
            self.name,
            df,
            replace=True,
            linked=linked,
            shown=self.shown,
            properties=properties,
        )

    def _segment(self) -> Column:
        segment = (
            self.by
            if isinstance(self.by, Column)
            else pmod(null_safe_hash(self.by), lit(self._buckets()))
        )
        return coalesce(nullif(segment.cast("string"), lit("")), lit("none"))

    def _buckets(self) -> int:
        conf = self.database.spark.conf
        return self._number(
            _BUCKETS_PROPERTY,
            int(conf.get(STREAM_BUCKETS, conf.get("spark.sql.shuffle.partitions"))),
        )

    def _number(self, property_name: str, default: int) -> int:
        return (
            int(self.database.properties(self.name).get(property_name, default))
            if self.exists()
            else default
        )

    def _stored(self) -> DataFrame:
        if self.exists():
            return self.database.read_segmented(self.name)
        # The always-false filter tells the optimizer that the relation is empty, so it eliminates joins with it.
        schema = self.schema.toNullable().add(SEGMENT_COLUMN, "string")
        return self.database.spark.createDataFrame([], schema).where("false")


def make_reducing_merge(
    reducer: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Build a ``merge`` that reduces the union of existing and new rows, e.g. to the latest row or sum per key."""
    return lambda existing_df, new_df: reducer(
        existing_df.unionByName(new_df.select(*existing_df.columns))
    )


def _collect_segment_names(segments_df: DataFrame) -> set[str]:
    """Collect the distinct segment names to the driver. There is at most one per bucket or calendar day."""
    return {name for (name,) in segments_df.distinct().collect()}

"""Incrementally maintain a dimension from a stream of dated extracts."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, current_date, isnull, lit

from dimhist.functions.compare import differs
from dimhist.layout import VALIDITY_COLUMNS
from dimhist.operators.dedupe import dedupe
from dimhist.operators.history import build_history
from dimhist.operators.joins import join_old_and_new
from dimhist.operators.numbering import (
    assign_surrogate_keys,
    fill_missing_surrogate_keys,
)
from dimhist.operators.staging import with_snapshot_date, snapshot_date
from dimhist.spec import DimensionSpec, Field
from dimhist.streaming.job import StreamJob
from dimhist.streaming.tables import BatchTable, make_reducing_merge


class DimensionLoadJob(StreamJob):
    """Build a dimension from extracts that may be late, duplicated or out of order.

    A late record can split, merge or shift versions, so the job stores one record per member and
    run date and rebuilds the history of only the members in each batch. Only changed versions are
    written. A version keeps its surrogate key as long as its natural key and begin date are
    unchanged; the surrogate keys of deleted versions are never reused. Rows whose ``date_column``
    cannot be parsed as a run date are written to ``quarantine``.
    """

    def __init__(
        self, feed_df: DataFrame, folder: str, spec: DimensionSpec, date_column: str
    ) -> None:
        super().__init__(feed_df, folder)
        spec.check_source(feed_df.schema)
        self._spec, self._column = spec, date_column
        self._member = [field.source for field in spec.key_fields]
        self._identity = ["begin_date", *spec.keys]
        self.quarantine = BatchTable(
            self.database, "quarantine", feed_df.schema, current_date()
        )

        required_columns = {
            *spec.rank_by,
            *(field.source for field in spec.mapped),
            date_column,
        }
        records_df = with_snapshot_date(
            feed_df.select(
                *(name for name in feed_df.columns if name in required_columns)
            ),
            date_column,
        )
        dedupe_keys = [*self._member, "snapshot_date"]
        merge_records = make_reducing_merge(
            lambda df: dedupe(df, dedupe_keys, spec.rank_by)
        )
        self.records = BatchTable(
            self.database, "records", records_df.schema, self._member, merge_records
        )

        versions_df = self._history(None).selectExpr("0L AS key", "*")
        self.versions = BatchTable(
            self.database,
            "dimension",
            versions_df.schema,
            spec.keys,
            _apply_revisions,
            counter="key",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.write(
            batch_id,
            lambda: batch_df.where(snapshot_date(batch_df, self._column).isNull()),
        )
        self.records.write(batch_id, lambda: with_snapshot_date(batch_df, self._column))
        self.versions.write(batch_id, lambda: self._revisions(batch_df))

    def result(self) -> DataFrame:
        return self.versions.read()

    def _history(self, keys_df: DataFrame | None) -> DataFrame:
        return build_history(
            self.records.read(keys_df),
            replace(self._spec, deduplicated=True),
            "snapshot_date",
        )

    def _revisions(self, batch_df: DataFrame) -> DataFrame:
        if not self.versions.exists():
            return assign_surrogate_keys(
                self._history(None), self._identity
            ).withColumn("_retired", lit(False))
        keys_df = batch_df.select(*self._member)
        rebuilt_df = self._history(keys_df)
        joined_df = join_old_and_new(
            self.versions.read(keys_df.toDF(*self._spec.keys)),
            rebuilt_df,
            self._identity,
        )
        compared_fields = [
            Field(name, name) for name in (*self._spec.attributes, *VALIDITY_COLUMNS)
        ]
        changed_df = joined_df.where(
            differs("_old", "_new", compared_fields, rebuilt_df.schema)
        ).select(
            "_old.key",
            coalesce("_new", col("_old").dropFields("key")).alias("_row"),
            isnull("_new").alias("_retired"),
        )
        return fill_missing_surrogate_keys(
            changed_df.select("key", "_row.*", "_retired"),
            self._identity,
            self.versions.highest(),
        )


def _apply_revisions(stored: DataFrame, revisions: DataFrame) -> DataFrame:
    upserts_df = revisions.where("NOT _retired").select(*stored.columns)
    return stored.join(revisions, "key", "anti").unionByName(upserts_df)

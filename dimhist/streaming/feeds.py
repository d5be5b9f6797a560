"""Streaming jobs on one feed: deduplication, latest values and delivery counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_date, expr, lit, trunc, year

from dimhist.functions.columns import all_not_null
from dimhist.operators.dedupe import dedupe
from dimhist.operators.joins import join_null_safe
from dimhist.operators.staging import with_snapshot_date, snapshot_date
from dimhist.operators.summaries import sum_by
from dimhist.streaming.job import StreamJob
from dimhist.streaming.tables import BatchTable, make_reducing_merge


class FeedDeduplicationJob(StreamJob):
    """Deduplicate a feed by key and snapshot date, keeping a row from the first batch that has one.

    Rows whose ``date_column`` cannot be parsed as a run date are written to ``quarantine``.
    """

    def __init__(
        self, feed_df: DataFrame, folder: str, keys: Sequence[str], date_column: str
    ) -> None:
        super().__init__(feed_df, folder)
        self._column = date_column
        self._identity = [*keys, "snapshot_date"]
        self.passed = BatchTable(
            self.database,
            "passed",
            with_snapshot_date(feed_df, date_column).schema,
            col("snapshot_date"),
        )
        self.quarantine = BatchTable(
            self.database, "quarantine", feed_df.schema, current_date()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.write(
            batch_id,
            lambda: batch_df.where(snapshot_date(batch_df, self._column).isNull()),
        )
        self.passed.write(batch_id, lambda: self._unseen(batch_df))

    def result(self) -> DataFrame:
        return self.passed.read()

    def _unseen(self, batch_df: DataFrame) -> DataFrame:
        deduped_df = dedupe(
            with_snapshot_date(batch_df, self._column),
            self._identity,
            deal_by=self._identity,
        )
        if not self.passed.exists():
            return deduped_df
        return join_null_safe(
            deduped_df,
            self.passed.read_beside(with_snapshot_date(batch_df, self._column)),
            self._identity,
            "anti",
        )


class LatestValuesJob(StreamJob):
    """Keep the record with the highest ``rank_by`` values for each key, regardless of arrival order."""

    def __init__(
        self,
        feed_df: DataFrame,
        folder: str,
        keys: Sequence[str],
        rank_by: Sequence[str],
    ) -> None:
        super().__init__(feed_df.where(all_not_null(keys)), folder)
        merge_latest = make_reducing_merge(lambda df: dedupe(df, keys, rank_by))
        self.latest = BatchTable(
            self.database, "latest", feed_df.schema, keys, merge_latest
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.latest.write(batch_id, lambda: batch_df)

    def result(self) -> DataFrame:
        return self.latest.read()


class DeliveryMonitorJob(StreamJob):
    """Count rows, distinct records, and records matching each of ``checks``, per day in ``date_column``.

    Rows with the same ``id_column`` value are duplicates of one record.
    """

    def __init__(
        self,
        feed_df: DataFrame,
        folder: str,
        id_column: str,
        date_column: str,
        checks: Mapping[str, Column],
    ) -> None:
        super().__init__(
            feed_df.select(
                date_column,
                id_column,
                *(check.alias(name) for name, check in checks.items()),
            ),
            folder,
        )
        self._record = id_column
        self._by = date_column
        self._checks = list(checks)
        counts_df = feed_df.selectExpr(
            date_column, *(f"0L AS {name}" for name in ["n_rows", "n_records", *checks])
        )
        merge_counts = make_reducing_merge(lambda df: sum_by(df, [date_column]))
        self.counts = BatchTable(
            self.database, "counts", counts_df.schema, year(date_column), merge_counts
        )
        self.seen = BatchTable(
            self.database,
            "seen",
            feed_df.select(date_column, id_column).schema,
            trunc(date_column, "month"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Write the counts first so that this batch's own records are never treated as already seen.
        self.counts.write(batch_id, lambda: self._increments(batch_df))
        self.seen.write(
            batch_id, lambda: batch_df.select(self._by, self._record).distinct()
        )

    def result(self) -> DataFrame:
        return self.counts.read()

    def _increments(self, batch_df: DataFrame) -> DataFrame:
        seen_df = (
            self.seen.read_beside(batch_df) if self.seen.exists() else self.seen.read()
        )
        seen_df = seen_df.select(self._record, lit(True).alias("_seen")).distinct()
        record_counts_df = batch_df.groupBy(*batch_df.columns).agg(
            expr("count(*) AS n_rows")
        )
        return join_null_safe(
            record_counts_df, seen_df, [self._record], "left"
        ).selectExpr(
            self._by,
            "n_rows",
            "IF(_seen, 0L, 1L) AS n_records",
            *(
                f"IF(_seen IS NULL AND {name}, 1L, 0L) AS {name}"
                for name in self._checks
            ),
        )

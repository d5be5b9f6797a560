"""Streaming jobs that aggregate and enrich facts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, trunc
from pyspark.sql.types import StructType

from dimhist.functions.columns import all_not_null, pack_struct
from dimhist.operators.dedupe import dedupe
from dimhist.operators.joins import join_salted
from dimhist.operators.summaries import sum_by
from dimhist.operators.time_joins import as_of_join
from dimhist.sources.catalog import SEGMENT_COLUMN
from dimhist.sources.scratch import materialize
from dimhist.streaming.job import StreamJob
from dimhist.streaming.tables import BatchTable, make_reducing_merge


class RunningTotalsJob(StreamJob):
    """Maintain running totals per ``group_by`` key, counting each row once however late it arrives.

    ``transform`` maps a micro-batch to rows of ``schema``: the ``group_by`` columns and the measures to sum.
    It may use any batch operator, such as a dimension lookup.
    """

    def __init__(
        self,
        facts_df: DataFrame,
        folder: str,
        transform: Callable[[DataFrame], DataFrame],
        schema: StructType,
        group_by: Sequence[str],
    ) -> None:
        super().__init__(facts_df, folder)
        self._contribute = transform
        self.totals = BatchTable(
            self.database,
            "totals",
            schema,
            group_by,
            make_reducing_merge(lambda df: sum_by(df, group_by)),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.write(batch_id, lambda: self._contribute(batch_df))

    def result(self) -> DataFrame:
        return self.totals.read()


class FactEnrichmentJob(StreamJob):
    """Enrich each fact with a ``record`` struct: its member's latest change record as of the fact time.

    Both inputs are streams. A late-arriving record updates the stored facts for which it is a better match.
    ``fact_id`` identifies a fact, and ``rank_by`` breaks ties between records with the same timestamp.
    Facts are partitioned by month, and a batch scans only the months from its earliest record onward.
    ``shown`` lists the SQL expressions exposed to readers of the ``enriched`` table.
    """

    def __init__(
        self,
        facts_df: DataFrame,
        records_df: DataFrame,
        folder: str,
        *,
        keys: Sequence[str],
        fact_id: str,
        fact_time: str,
        record_time: str,
        rank_by: Sequence[str],
        shown: Sequence[str] | None = None,
    ) -> None:
        value_columns = [
            name
            for name in dict.fromkeys([record_time, *rank_by, *records_df.columns])
            if name not in keys
        ]
        valid_df = records_df.where(all_not_null([*keys, record_time]))
        changes_df = valid_df.select(
            *keys,
            col(record_time).alias("_since"),
            pack_struct(value_columns).alias("record"),
        )
        super().__init__(
            facts_df.unionByName(changes_df, allowMissingColumns=True), folder
        )
        self._keys = list(keys)
        self._time = fact_time
        self._fact_columns = facts_df.columns
        # The record struct starts with its time and rank, so the greatest struct is the latest, highest-ranked one.
        merge_changes = make_reducing_merge(lambda df: dedupe(df, [*keys, "_since"]))
        merge_facts = make_reducing_merge(
            lambda df: dedupe(df, [fact_id, *keys], ["record"])
        )
        enriched_schema = self.stream.drop("_since").schema
        month = trunc(fact_time, "month")
        self.changes = BatchTable(
            self.database, "changes", changes_df.schema, keys, merge_changes
        )
        self.enriched = BatchTable(
            self.database, "enriched", enriched_schema, month, merge_facts, shown
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        facts_df = batch_df.where("_since IS NULL").select(*self._fact_columns)
        changes_df = batch_df.where("_since IS NOT NULL")
        self.changes.write(batch_id, lambda: changes_df)
        self.enriched.write(batch_id, lambda: self._enrich(facts_df, changes_df))

    def result(self) -> DataFrame:
        return self.enriched.read().selectExpr(*self.enriched.shown or "*")

    def _enrich(self, facts_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        if not self.enriched.exists():
            return as_of_join(
                facts_df,
                self.changes.read(),
                self._keys,
                self._time,
                "_since",
                "record",
            )
        earliest_change_df = changes_df.groupBy(*self._keys).agg(
            F.min("_since").alias("_earliest")
        )
        first_month = changes_df.agg(trunc(F.min("_since"), "month")).first()[0]
        recent_facts_df = self.enriched.read_segments(
            col(SEGMENT_COLUMN).try_cast("date") >= lit(first_month)
        )
        candidates_df = join_salted(recent_facts_df, earliest_change_df, self._keys)
        affected_df = candidates_df.where(col(self._time) >= col("_earliest"))
        affected_df = affected_df.select(
            *self._fact_columns, struct("record").alias("_stored")
        )
        pending_df = materialize(
            affected_df.unionByName(facts_df, allowMissingColumns=True)
        )
        history_df = materialize(self.changes.read(pending_df.select(*self._keys)))
        enriched_df = as_of_join(
            pending_df, history_df, self._keys, self._time, "_since", "record"
        )
        return enriched_df.where("_stored IS NULL OR NOT _stored.record <=> record")

"""Backfill jobs that load all of a feed's pending run dates into the dimension.

These jobs require a spec with a ``snapshotColumn``. The feed is joined to the dimension once for all
dates, unless the spec closes absent members or validates members, which requires one load per date.
"""

import logging
from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, when

from dimhist.errors import LoadRejectedError, SpecError
from dimhist.functions.dates import to_run_date
from dimhist.jobs.load import (
    get_live_table,
    load_and_publish,
    cast_error_reason,
    quarantine,
    read_source,
)
from dimhist.operators.replay import replay, replay_states
from dimhist.operators.staging import snapshot, snapshot_date, collect_snapshot_dates
from dimhist.sources.catalog import SEGMENT_COLUMN, Warehouse
from dimhist.sources.live import LiveTable
from dimhist.sources.scratch import tidying_up
from dimhist.spec import LoadSpec, ValidationPolicy

log = logging.getLogger(__name__)


@tidying_up()
def replay_feed(
    warehouse: Warehouse, spec: LoadSpec, *, after: str | date | None = None
) -> DataFrame:
    """Replay every date after the dimension's last load and write the result to the output table.

    ``after`` supplies the last load date if the table does not record it. Rows with an unparseable or
    stale run date, or with uncastable values, are quarantined. The output table records its first and
    last dates and can be published under either.
    """
    if not _supports_single_pass(spec):
        raise SpecError(
            "a spec with 'closeAbsent' or 'onProblems' must be loaded date by date"
        )
    live_table = get_live_table(warehouse, spec)
    live_table.database.require_new(spec.output_table)
    feed_df = _read_feed(warehouse, spec)
    dim_df = live_table.read_for_load()
    spec.dimension.check_dimension(dim_df.schema)
    date_col = snapshot_date(feed_df, spec.snapshot_column)
    last_date = _get_last_load_date(live_table, after)
    pending_dates = [
        day
        for day in collect_snapshot_dates(feed_df, spec.snapshot_column)
        if day > last_date
    ]
    reason = (
        when(date_col.isNull(), "unreadable_run_date")
        .when(date_col <= last_date, "run_date_passed")
        .otherwise(cast_error_reason(feed_df, spec, dim_df))
    )
    replayed_df = replay(
        dim_df, feed_df.where(reason.isNull()), spec.dimension, spec.snapshot_column
    )
    rejected_df = feed_df.where(reason.isNotNull()).withColumns(
        {"reason": reason, "load_date": when(date_col > last_date, date_col)}
    )
    quarantine(warehouse, spec, rejected_df, [None, *pending_dates])
    return live_table.write_state(
        spec.output_table,
        replayed_df,
        max(pending_dates, default=last_date),
        first=min(pending_dates, default=None),
    )


@tidying_up()
def catch_up(
    warehouse: Warehouse,
    spec: LoadSpec,
    *,
    after: str | date | None = None,
    skip: Collection[date] = (),
    backups_before: Collection[date] | None = None,
) -> DataFrame:
    """Load and publish each date after the last load in chronological order. Return the live table.

    Rerunning after an interruption resumes from the first incomplete date. Dates in ``skip`` are
    excluded. By default a backup is taken before every load. Since each backup copies at least the
    open rows, ``backups_before`` can limit backups to specific dates; every other date is published
    in the same batch as the preceding one.
    """
    live_table = get_live_table(warehouse, spec)
    live_table.finish_publishing(spec.output_table)
    feed_df = _read_feed(warehouse, spec)
    dim_df = live_table.read_for_load()
    spec.dimension.check_dimension(dim_df.schema)
    last_date = _get_last_load_date(live_table, after)
    pending_dates = [
        day
        for day in collect_snapshot_dates(feed_df, spec.snapshot_column)
        if day > last_date and day not in skip
    ]
    if not pending_dates or not _supports_single_pass(spec):
        for day in pending_dates:
            load_and_publish(warehouse, spec, day)
            if day not in dict(_split_date_ranges(pending_dates, backups_before)):
                live_table.database.drop(live_table.backup_name(day))
                live_table.database.free_storage()
        return live_table.read()

    backlog_df = snapshot(feed_df, spec.snapshot_column, *pending_dates)
    if spec.dimension.converted(feed_df.schema, dim_df.schema):
        reason = cast_error_reason(feed_df, spec, dim_df)
        audit_columns = {
            "reason": reason,
            "load_date": snapshot_date(feed_df, spec.snapshot_column),
        }
        quarantine(
            warehouse,
            spec,
            backlog_df.where(reason.isNotNull()).withColumns(audit_columns),
            pending_dates,
        )
        backlog_df = backlog_df.where(reason.isNull())
    states = replay_states(dim_df, backlog_df, spec.dimension, spec.snapshot_column)
    for start_date, end_date in _split_date_ranges(pending_dates, backups_before):
        log.info(
            "publishing %s from %s through %s", spec.target_table, start_date, end_date
        )
        if start_date == pending_dates[0]:
            state_df = states.after(end_date)
        elif spec.share_history:
            state_df = states.since(last_date, end_date).withColumn(
                SEGMENT_COLUMN, lit(None).cast("string")
            )
        else:
            # The replay's initial state is now a backup. Re-read it, since its files may have moved.
            state_df = replace(
                states,
                start=live_table.database.read_segmented(
                    live_table.backup_name(pending_dates[0])
                ),
            ).after(end_date)
        live_table.publish(
            start_date,
            lambda state_df=state_df: state_df,
            spec.output_table,
            through=end_date,
        )
        last_date = end_date
    return live_table.read()


def withdraw_load(
    warehouse: Warehouse,
    spec: LoadSpec,
    run_date: str | date,
    *,
    skip: Collection[date] = (),
    backups_before: Collection[date] | None = None,
) -> DataFrame:
    """Roll back a bad load by restoring the backup taken before it and reloading the later dates.

    Nothing changes if that backup is missing. Rerunning after an interruption completes the job.
    ``skip`` lists later dates to exclude as well.
    """
    load_date = to_run_date(run_date)
    _read_feed(warehouse, spec)
    live_table = get_live_table(warehouse, spec)
    if not live_table.went_on_without(load_date):
        live_table.restore(load_date)
    return catch_up(
        warehouse, spec, after=load_date, skip=skip, backups_before=backups_before
    )


def _supports_single_pass(spec: LoadSpec) -> bool:
    """Check whether each member's history depends only on its own records."""
    return not spec.close_absent and spec.on_problems is ValidationPolicy.LOAD


def _read_feed(warehouse: Warehouse, spec: LoadSpec) -> DataFrame:
    if spec.snapshot_column is None:
        raise SpecError("loading a backlog needs a spec with a 'snapshotColumn'")
    return read_source(warehouse, spec)


def _get_last_load_date(live_table: LiveTable, after: str | date | None) -> date:
    candidate_dates = [
        day for day in (live_table.last_load(), after and to_run_date(after)) if day
    ]
    if not candidate_dates:
        raise LoadRejectedError(
            f"{live_table.name} does not record its last load, so that date must be given"
        )
    return max(candidate_dates)


def _split_date_ranges(
    dates: list[date], start_dates: Collection[date] | None
) -> list[tuple[date, date]]:
    """Split ``dates`` into inclusive (start, end) ranges before each of ``start_dates``, or every date if None."""
    ranges: list[tuple[date, date]] = []
    for day in dates:
        if not ranges or start_dates is None or day in start_dates:
            ranges.append((day, day))
        else:
            ranges[-1] = (ranges[-1][0], day)
    return ranges

"""Single-snapshot loads: read the spec's source and target tables, merge them, and write the result.

All checks that can reject a load run before anything is written. Rejected rows are written to the
table ``<outputTable>_quarantine``, with a ``reason`` and their ``load_date``.

An empty snapshot usually indicates a mistyped date or a failed upstream delivery. Unless ``allow_empty``
is set, it cannot close members, and its date cannot be recorded as loaded.
"""

import logging
from collections.abc import Collection
from datetime import date
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, when

from dimhist.errors import LoadRejectedError, SpecError
from dimhist.functions.dates import to_run_date
from dimhist.operators.merge import initial_load, merge
from dimhist.operators.preflight import find_problems, quarantine_invalid_members
from dimhist.operators.staging import find_uncastable_columns, snapshot
from dimhist.sources.catalog import Warehouse
from dimhist.sources.live import LiveTable
from dimhist.sources.scratch import tidying_up
from dimhist.spec import LoadSpec, ValidationPolicy

log = logging.getLogger(__name__)


def load_from_file(
    warehouse: Warehouse,
    run_date: str,
    spec_path: str | Path,
    *,
    files: int | None = None,
) -> DataFrame:
    """Run ``load`` with an M/d/yyyy run date and a JSON spec file."""
    return load(warehouse, LoadSpec.from_file(spec_path), run_date, files=files)


@tidying_up()
def load(
    warehouse: Warehouse,
    spec: LoadSpec,
    run_date: str | date,
    *,
    files: int | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Write the dimension's next state to the spec's output table and return the written table.

    The target table is not modified. Raises an error if the output table already exists.
    """
    load_date = to_run_date(run_date)
    live_table = get_live_table(warehouse, spec)
    live_table.database.require_new(spec.output_table)
    state_df = _build_next_state(
        warehouse, spec, load_date, allow_empty or not spec.close_absent
    )
    return live_table.write_state(spec.output_table, state_df, load_date, files=files)


@tidying_up()
def first_load(
    warehouse: Warehouse,
    spec: LoadSpec,
    run_date: str | date,
    *,
    files: int | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Initialize the spec's target table from one snapshot, creating its database if needed."""
    load_date = to_run_date(run_date)
    live_table = get_live_table(warehouse, spec)
    live_table.database.require_new(spec.target_table)
    if not allow_empty:
        _require_rows(warehouse, spec, load_date)
    dim_df = initial_load(
        read_snapshot(warehouse, spec, load_date), spec.dimension, load_date
    )
    warehouse.create_database(spec.target_database)
    return live_table.write_state(spec.target_table, dim_df, load_date, files=files)


def publish(
    warehouse: Warehouse,
    spec: LoadSpec,
    run_date: str | date,
    *,
    allow_empty: bool = False,
) -> DataFrame:
    """Promote the output of an earlier ``load`` to the live table, keeping the previous state as a backup."""
    live_table = get_live_table(warehouse, spec)
    load_date = to_run_date(run_date)
    if (
        spec.snapshot_column
        and not allow_empty
        and live_table.database.has(spec.output_table)
    ):
        _require_rows(warehouse, spec, load_date)
    live_table.promote(load_date, spec.output_table)
    return live_table.read()


@tidying_up()
def load_and_publish(
    warehouse: Warehouse,
    spec: LoadSpec,
    run_date: str | date,
    *,
    files: int | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Load and publish in one idempotent step. Safe to rerun after an interruption or a completed run."""
    load_date = to_run_date(run_date)
    live_table = get_live_table(warehouse, spec)
    live_table.publish(
        load_date,
        lambda: _build_next_state(warehouse, spec, load_date, allow_empty),
        spec.output_table,
        files=files,
    )
    return live_table.read()


def check(warehouse: Warehouse, spec: LoadSpec, run_date: str | date) -> DataFrame:
    """Run the preflight checks for ``run_date`` and return any problems found. Nothing is written."""
    load_date = to_run_date(run_date)
    return find_problems(
        get_live_table(warehouse, spec).read(),
        read_snapshot(warehouse, spec, load_date),
        spec.dimension,
        load_date,
    )


def get_live_table(warehouse: Warehouse, spec: LoadSpec) -> LiveTable:
    """Return the ``LiveTable`` that manages the spec's target table and its backups."""
    return LiveTable(
        warehouse.database(spec.target_database), spec.target_table, spec.share_history
    )


def quarantine(
    warehouse: Warehouse,
    spec: LoadSpec,
    rejected_df: DataFrame,
    load_dates: Collection[date | None],
) -> DataFrame:
    """Write rejected rows for ``load_dates`` to the quarantine table, replacing any from an earlier attempt.

    Rows with any other ``load_date`` are preserved. Returns the stored rows for ``load_dates``.
    """
    database = warehouse.database(spec.target_database)
    table = f"{spec.output_table}_quarantine"
    in_load_dates = coalesce(
        col("load_date").isin([day for day in load_dates if day]), lit(False)
    )
    if None in load_dates:
        in_load_dates |= isnull("load_date")
    if database.has(table):
        existing_df = database.read(table).unionByName(
            rejected_df.limit(0), allowMissingColumns=True
        )
        rejected_df = existing_df.where(~in_load_dates).unionByName(
            rejected_df, allowMissingColumns=True
        )
    return database.write(table, rejected_df, replace=True).where(in_load_dates)


def read_source(warehouse: Warehouse, spec: LoadSpec) -> DataFrame:
    """Read the spec's source table and validate that it has the required columns."""
    source_df = warehouse.database(spec.source_database).read(spec.source_table)
    spec.dimension.check_source(source_df.schema)
    if spec.snapshot_column not in (None, *source_df.columns):
        raise SpecError(f"the source has no column {spec.snapshot_column}")
    return source_df


def cast_error_reason(
    source_df: DataFrame, spec: LoadSpec, dim_df: DataFrame
) -> Column:
    """Return the reason a source row cannot be cast to the dimension's schema, or null if it can."""
    uncastable_columns = find_uncastable_columns(
        source_df.schema, spec.dimension, dim_df.schema
    )
    return when(
        uncastable_columns != "", concat(lit("does_not_fit:"), uncastable_columns)
    )


def read_snapshot(warehouse: Warehouse, spec: LoadSpec, load_date: date) -> DataFrame:
    """Read the source rows for ``load_date``, or all rows if the spec has no snapshot column."""
    source_df = read_source(warehouse, spec)
    return (
        snapshot(source_df, spec.snapshot_column, load_date)
        if spec.snapshot_column
        else source_df
    )


def _require_rows(warehouse: Warehouse, spec: LoadSpec, load_date: date) -> None:
    if (spec.snapshot_column or spec.close_absent) and read_snapshot(
        warehouse, spec, load_date
    ).isEmpty():
        raise LoadRejectedError(
            f"{spec.source_table} has no rows for {load_date}; allow an empty snapshot if that is meant"
        )


def _build_next_state(
    warehouse: Warehouse, spec: LoadSpec, load_date: date, allow_empty: bool
) -> DataFrame:
    """Validate the snapshot according to the spec, quarantine rejected rows, and merge the rest."""
    dim_df = get_live_table(warehouse, spec).read_for_load()
    source_df = read_snapshot(warehouse, spec, load_date)
    spec.dimension.check_dimension(dim_df.schema)
    if not allow_empty:
        _require_rows(warehouse, spec, load_date)

    quarantine_dfs = []
    if spec.dimension.converted(source_df.schema, dim_df.schema):
        reason = cast_error_reason(source_df, spec, dim_df)
        quarantine_dfs.append(
            source_df.where(reason.isNotNull()).withColumn("reason", reason)
        )
        source_df = source_df.where(reason.isNull())
    if spec.on_problems is ValidationPolicy.REFUSE:
        raise_on_problems(find_problems(dim_df, source_df, spec.dimension, load_date))
    elif spec.on_problems is ValidationPolicy.QUARANTINE:
        source_df, invalid_df = quarantine_invalid_members(
            dim_df, source_df, spec.dimension, load_date
        )
        quarantine_dfs.append(invalid_df)

    quarantined_df = None
    if quarantine_dfs:
        rejected_df = reduce(DataFrame.unionByName, quarantine_dfs).withColumn(
            "load_date", lit(load_date)
        )
        quarantined_df = quarantine(warehouse, spec, rejected_df, [load_date])
    log.info(
        "merging %s into %s as of %s", spec.source_table, spec.target_table, load_date
    )
    return merge(
        dim_df,
        source_df,
        spec.dimension,
        load_date,
        close_absent=spec.close_absent,
        withheld=quarantined_df,
    )


def raise_on_problems(problems_df: DataFrame) -> None:
    """Raise ``LoadRejectedError`` with the member count per problem if ``problems_df`` is not empty."""
    if problem_counts := sorted(problems_df.groupBy("problem").count().collect()):
        summary = ", ".join(
            f"{problem} ({member_count})" for problem, member_count in problem_counts
        )
        raise LoadRejectedError(
            f"the load is refused; members with problems: {summary}"
        )

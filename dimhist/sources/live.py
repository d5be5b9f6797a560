"""Publish and restore a live dimension table and manage its dated backups.

Type 1 updates overwrite values, so rolling back a load requires a backup; validity dates are not
enough. Publishing and restoring each take several catalog operations, ordered so that retrying an
interrupted call completes it. Assumes a single writer at a time.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from dimhist.errors import LoadRejectedError, RunDateError, TableMissingError
from dimhist.functions.dates import to_run_date
from dimhist.layout import is_open
from dimhist.sources.catalog import SEGMENT_COLUMN, Database
from dimhist.sources.files import exists
from dimhist.sources.scratch import unique_suffix

_LOADED_FROM_PROPERTY = "dimhist.loaded_from"
_LOADED_THROUGH_PROPERTY = "dimhist.loaded_through"
_RESTORED_FROM_PROPERTY = "dimhist.restored_from"
_OPEN_SEGMENT = "open"


@dataclass(frozen=True)
class LiveTable:
    """The live table ``name`` and its backups, named ``<name>_pre_<M>_<d>_<yyyy>``.

    With ``share_history``, each table state is partitioned into segments: one for open rows, and one
    for the rows closed by each load. Closed rows are immutable, so a new state links the previous
    state's closed segments instead of copying them. The cost of a load and its backup then depends
    only on the open rows, regardless of the size of the history.
    """

    database: Database
    name: str
    share_history: bool = False

    def read(self) -> DataFrame:
        """Read the live table."""
        return self.database.read(self.name)

    def read_for_load(self) -> DataFrame:
        """Read the live table with ``SEGMENT_COLUMN``, if present, so ``write_state`` can identify stored rows."""
        return self.database.read_segmented(self.name)

    def backup_name(self, run_date: date) -> str:
        """Return the name of the backup taken before the load for ``run_date``."""
        return f"{self.name}_pre_{run_date.month}_{run_date.day}_{run_date.year:04}"

    def backups(self) -> list[date]:
        """Return the run dates that have a pre-load backup, in ascending order."""
        pattern = re.compile(
            re.escape(self.name.lower()) + r"_pre_([1-9]\d?)_([1-9]\d?)_(\d{4})"
        )
        backup_dates = []
        for match in filter(None, map(pattern.fullmatch, self.database.tables())):
            try:
                backup_dates.append(to_run_date("/".join(match.groups())))
            except RunDateError:
                continue
        return sorted(backup_dates)

    def last_load(self) -> date | None:
        """Return the latest run date loaded into the live table, according to the catalog."""
        loaded_through = self._loaded_through(self.name)
        return max([*self.backups(), *filter(None, [loaded_through])], default=None)

    def write_state(
        self,
        table: str,
        df: DataFrame,
        through: date | None,
        *,
        first: date | None = None,
        replace: bool = False,
        files: int | None = None,
    ) -> DataFrame:
        """Write a table state that adds the loads from ``first`` to ``through`` inclusive, and read it back.

        If ``df`` has ``SEGMENT_COLUMN``, it is treated as derived from the live table, whose closed
        segments are linked.
        """
        load_dates = {_LOADED_THROUGH_PROPERTY: through, _LOADED_FROM_PROPERTY: first}
        properties = {
            name: run_date.isoformat()
            for name, run_date in load_dates.items()
            if run_date
        }
        write = partial(
            self.database.write,
            table,
            replace=replace,
            files=files,
            properties=properties,
        )
        if not self.share_history:
            return write(df.drop(SEGMENT_COLUMN))
        linked = {}
        if SEGMENT_COLUMN in df.columns:
            linked = {
                name: path
                for name, path in self.database.segments(self.name).items()
                if name != _OPEN_SEGMENT
            }
            df = df.where(
                isnull(SEGMENT_COLUMN) | ~col(SEGMENT_COLUMN).isin(list(linked))
            )
        segment = when(is_open(), _OPEN_SEGMENT).otherwise(f"closed_{unique_suffix()}")
        return write(df.withColumn(SEGMENT_COLUMN, segment), linked=linked)

    def finish_publishing(self, staging_table: str) -> None:
        """Finish promoting ``staging_table`` if ``promote`` was interrupted between its two renames."""
        if not self.database.has(self.name) and self.database.has(staging_table):
            latest_backup = max(self.backups(), default=None)
            staged_through = self._loaded_through(staging_table)
            if (
                latest_backup
                and staged_through
                and latest_backup <= staged_through
                and not self.is_being_restored()
            ):
                self.database.rename(staging_table, self.name)

    def publish(
        self,
        run_date: date,
        build_state: Callable[[], DataFrame],
        staging_table: str,
        *,
        through: date | None = None,
        files: int | None = None,
    ) -> None:
        """Write ``build_state()`` in full to ``staging_table``, then promote it as the load for ``run_date``.

        ``through`` is the last run date if the state covers several loads. This is a no-op if the load
        for ``run_date`` is already published.
        """
        self.finish_publishing(staging_table)
        if self._is_published(run_date):
            return
        self.write_state(
            staging_table, build_state(), through or run_date, replace=True, files=files
        )
        self._swap(run_date, staging_table)

    def promote(self, run_date: date, staging_table: str) -> None:
        """Promote an existing ``staging_table`` as the load for ``run_date``, backing up the live table.

        If it covers several loads, ``run_date`` must be the first or last, and the backup is named after the first.
        """
        self.finish_publishing(staging_table)
        if self._is_published(run_date):
            return
        self.database.read(staging_table)
        through = self._loaded_through(staging_table) or run_date
        first = date.fromisoformat(
            self._property(staging_table, _LOADED_FROM_PROPERTY) or through.isoformat()
        )
        if run_date not in (first, through):
            raise LoadRejectedError(
                f"{staging_table} holds the loads from {first} through {through}, not that of {run_date}"
            )
        if first <= (self.last_load() or date.min):
            raise LoadRejectedError(
                f"{self.name} has been loaded further since {staging_table} was written"
            )
        self.database.set_properties(
            staging_table, {_LOADED_THROUGH_PROPERTY: through.isoformat()}
        )
        self._swap(first, staging_table)

    def restore(self, run_date: date | None = None) -> None:
        """Roll back to the backup taken before the load for ``run_date``, by default the earliest backup.

        The live table and all later backups are dropped, but only if that backup exists. Only files
        written by this process are deleted.
        """
        backup_dates = self.backups()
        run_date = run_date or min(backup_dates, default=None)
        if run_date not in backup_dates:
            if self._was_restored(run_date):
                return
            backup_label = self.backup_name(run_date) if run_date else f"of {self.name}"
            raise TableMissingError(
                f"there is no backup {backup_label}; nothing was changed"
            )
        backup_table = self.backup_name(run_date)
        self.database.set_properties(
            backup_table, {_RESTORED_FROM_PROPERTY: run_date.isoformat()}
        )
        # Drop the live table first so that no load can build on it while backups are missing.
        self.database.drop(self.name)
        for later_date in reversed(backup_dates[backup_dates.index(run_date) + 1 :]):
            self.database.drop(self.backup_name(later_date))
        self.database.rename(backup_table, self.name)
        self.database.free_storage()

    def expire(self, keep_newest: int) -> dict[date, int]:
        """Drop all backups except the earliest and the latest ``keep_newest``; return the bytes freed by each.

        Nothing is dropped unless the live table and all retained backups are readable. Files shared
        with those tables, or written by an earlier process, are not deleted.
        """
        if keep_newest < 0:
            raise ValueError("the number of backups to keep cannot be negative")
        backup_dates = self.backups()
        expired_dates = backup_dates[1 : max(0, len(backup_dates) - keep_newest)]
        for table in [
            self.name,
            *(
                self.backup_name(day)
                for day in backup_dates
                if day not in expired_dates
            ),
        ]:
            self._require_readable(table)
        freed_bytes = {}
        for run_date in expired_dates:
            self.database.drop(self.backup_name(run_date))
            freed_bytes[run_date] = self.database.free_storage()
        return freed_bytes

    def is_being_restored(self) -> bool:
        """Return whether a ``restore`` was interrupted before it completed."""
        markers = {
            day: self._property(self.backup_name(day), _RESTORED_FROM_PROPERTY)
            for day in self.backups()
        }
        return any(marker == day.isoformat() for day, marker in markers.items())

    def went_on_without(self, run_date: date) -> bool:
        """Return whether the backup for ``run_date`` was restored and later dates were loaded on top of it."""
        later_backups = (
            self.backup_name(day) for day in self.backups() if day > run_date
        )
        return any(
            self._property(backup, _RESTORED_FROM_PROPERTY) == run_date.isoformat()
            for backup in later_backups
        )

    def _require_readable(self, table: str) -> None:
        """Raise unless the table is readable. Check its directories too, as Spark reads missing ones as empty."""
        if missing_paths := [
            path
            for path in self.database.folders(table)
            if not exists(self.database.spark, path)
        ]:
            raise TableMissingError(
                f"{table} has lost its files at {missing_paths[0]}; nothing was dropped"
            )
        self.database.read(table).write.format("noop").mode("overwrite").save()

    def _swap(self, run_date: date, staging_table: str) -> None:
        if self._was_restored(run_date):
            self.database.set_properties(self.name, {_RESTORED_FROM_PROPERTY: ""})
        self.database.rename(self.name, self.backup_name(run_date))
        self.database.rename(staging_table, self.name)

    def _is_published(self, run_date: date) -> bool:
        self.read()
        last_run_date = self.last_load()
        if run_date == last_run_date or self.database.has(self.backup_name(run_date)):
            return True
        if last_run_date is not None and run_date < last_run_date:
            raise LoadRejectedError(
                f"{self.name} is loaded through {last_run_date}, which is after {run_date}"
            )
        return False

    def _loaded_through(self, table: str) -> date | None:
        loaded_through = self._property(table, _LOADED_THROUGH_PROPERTY)
        return date.fromisoformat(loaded_through) if loaded_through else None

    def _was_restored(self, run_date: date | None) -> bool:
        """Return whether the live table is the restored backup for ``run_date``, or for any date if None."""
        restored_from = self._property(self.name, _RESTORED_FROM_PROPERTY)
        return bool(restored_from) and (
            run_date is None or restored_from == run_date.isoformat()
        )

    def _property(self, table: str, name: str) -> str | None:
        return (
            self.database.properties(table).get(name)
            if self.database.has(table)
            else None
        )

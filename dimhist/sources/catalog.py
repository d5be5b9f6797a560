"""Parquet tables in the session's catalog.

Every write goes to a new directory, and the catalog entry is updated only after the write
completes. A failed write therefore changes no table, a table can be replaced by a DataFrame derived
from it, and renaming moves no data. Only ``Database.free_storage`` deletes files, and only those that
this process wrote. ``Database.unused_folders`` lists what else the storage owner can clean up.

A table can consist of *segments*, directories that it may share with other tables. It is then a view
over a backing table partitioned by ``SEGMENT_COLUMN``, so readers see only the table's own columns.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import dropwhile
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dimhist.errors import TableExistsError, TableMissingError
from dimhist.functions.columns import quoted
from dimhist.sources.definitions import TableDefinition, TableManifest
from dimhist.sources.files import (
    exists,
    list_paths,
    qualified_path,
    read_json,
    size_in_bytes,
    write_json,
)
from dimhist.sources.scratch import (
    is_own,
    new_scratch_path,
    new_owned_path,
    remove_if_owned,
    unique_suffix,
)

log = logging.getLogger(__name__)

SEGMENT_COLUMN = "dimhist_segment"

# View property holding the suffix of the directory that contains the segment manifest.
_SEGMENTS_PATH_PROPERTY = "dimhist.segments_at"
_SEGMENT_MANIFEST_FILE = "_segments.json"
_SUFFIX_GLOB = "[0-9a-f]" * len(unique_suffix())


@dataclass(frozen=True)
class Database:
    """A catalog database and its tables. If ``listed`` is set, every change is also recorded in that manifest."""

    spark: SparkSession
    name: str
    listed: TableManifest | None = None

    def exists(self) -> bool:
        """Return whether the database exists in the catalog."""
        return self.spark.catalog.databaseExists(quoted(self.name))

    def create(self, location: str | None = None) -> Database:
        """Create the database if it does not exist, at ``location`` or in Spark's warehouse directory."""
        if self.listed and self.listed.read() is None:
            self.listed.write({})
        location_clause = (
            f" LOCATION {_quote_sql_string(qualified_path(self.spark, location))}"
            if location
            else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)}{location_clause}"
        )
        return self

    def reopen(self) -> Database:
        """Re-register the database and its tables from the manifest if it is missing from the catalog."""
        if (
            self.listed
            and not self.exists()
            and (tables := self.listed.read()) is not None
        ):
            self.create(self.listed.folder)
            for table, definition in tables.items():
                self._define(table, definition)
        return self

    def drop_database(self) -> None:
        """Drop the database and its tables, if it exists, and delete the table files this process wrote."""
        if not self.exists():
            return
        if managed_tables := [
            table for table in self.tables() if self._kind(table) == "MANAGED"
        ]:
            raise TableExistsError(
                f"dropping {self.name} would delete the managed tables {', '.join(managed_tables)}"
            )
        for table in self.tables():
            self.drop(table)
        self.free_storage()
        if self.listed:
            self.listed.write(None)
        self._forget()

    def location(self) -> str:
        """Return the directory under which new tables are written."""
        return unquote(
            self.spark.catalog.getDatabase(quoted(self.name)).locationUri
        ).rstrip("/")

    def tables(self) -> list[str]:
        """List table names in lowercase, excluding temporary views and backing tables."""
        table_rows = self.spark.sql(f"SHOW TABLES IN {quoted(self.name)}").collect()
        names = (row.tableName.lower() for row in table_rows if not row.isTemporary)
        return sorted(
            name for name in names if not re.fullmatch(f"segments_{_SUFFIX_GLOB}", name)
        )

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return self.spark.catalog.tableExists(self._full(table))

    def require_new(self, table: str) -> None:
        """Raise ``TableExistsError`` if the table exists."""
        if self.has(table):
            raise TableExistsError(f"the table {self.name}.{table} already exists")

    def read(self, table: str) -> DataFrame:
        """Read the table as a DataFrame."""
        self._require(table)
        return self.spark.table(self._full(table))

    def read_segmented(self, table: str) -> DataFrame:
        """Read the table as stored, including ``SEGMENT_COLUMN`` if it is segmented."""
        segments_dir = self.has(table) and self._segments_at(table)
        return self.read(_segment_table_name(segments_dir) if segments_dir else table)

    def write(
        self,
        table: str,
        df: DataFrame,
        *,
        replace: bool = False,
        files: int | None = None,
        partition_by: Sequence[str] = (),
        linked: Mapping[str, str] | None = None,
        shown: Sequence[str] | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as a table and return the stored result.

        Fails if the table exists, unless ``replace`` is set. ``files`` repartitions the data into
        that many files, at the cost of a shuffle; otherwise each task writes its own file.

        If ``linked`` is given, the table is segmented. It consists of the segments named in the
        ``SEGMENT_COLUMN`` of ``df`` plus the ``linked`` segments of other tables, which are not copied.
        ``shown`` lists the SQL expressions that the view selects, by default all other columns.
        """
        if not replace:
            self.require_new(table)
        dir_prefix = table.lower()
        if linked is not None:
            dir_prefix = "segments"
            partition_by = [SEGMENT_COLUMN]
            shown = list(shown or map(quoted, df.drop(SEGMENT_COLUMN).columns))
        output_dir = new_owned_path(
            f"{qualified_path(self.spark, self.location())}/{dir_prefix}"
        )
        output_df = df if files is None else df.repartition(files)
        output_df.write.parquet(output_dir, partitionBy=list(partition_by) or None)
        log.info("wrote %s.%s to %s", self.name, table, output_dir)
        if linked is not None:
            new_segments = {
                unquote(path.rpartition("=")[2]): path
                for path in self._segment_folders(output_dir)
            }
            write_json(
                self.spark,
                f"{output_dir}/{_SEGMENT_MANIFEST_FILE}",
                {**linked, **new_segments},
            )

        schema_ddl = df.schema.toNullable().toDDL()
        definition = TableDefinition(
            output_dir, schema_ddl, list(partition_by), dict(properties or {}), shown
        )
        with self._recording() as tables:
            self._define(table, definition, replacing=replace and self.has(table))
            tables[table.lower()] = definition
        return self.read(table)

    def attach(
        self, table: str, path: str, schema: StructType | None = None
    ) -> DataFrame:
        """Register existing Parquet files as an external table, without copying them."""
        self.require_new(table)
        path = qualified_path(self.spark, path)
        if not exists(self.spark, path):
            raise TableMissingError(f"there is nothing at {path}")
        table_df = self.spark.catalog.createTable(
            self._full(table), path, "parquet", schema
        )
        if partition_by := self.partition_columns(table) if schema is None else []:
            self.spark.catalog.recoverPartitions(self._full(table))
        with self._recording() as tables:
            tables[table.lower()] = TableDefinition(
                path, table_df.schema.toDDL(), partition_by
            )
        return self.read(table)

    def rename(self, table: str, new_name: str) -> None:
        """Rename the table within this database."""
        with self._recording() as tables:
            self.spark.sql(
                f"ALTER {self._object(table)} RENAME TO {self._full(new_name)}"
            )
            if definition := tables.pop(table.lower(), None):
                tables[new_name.lower()] = definition

    def drop(self, table: str) -> None:
        """Drop the table from the catalog if it exists, keeping its files.

        Dropping a managed table, which other tools may have created, would delete its files, so
        managed tables are renamed instead.
        """
        if self.has(table):
            with self._recording() as tables:
                self._undefine(table)
                tables.pop(table.lower(), None)

    def properties(self, table: str) -> dict[str, str]:
        """Return the table properties set by this library. They are preserved across renames."""
        all_properties = self._all_properties(table).items()
        return {
            name: value
            for name, value in all_properties
            if name.startswith("dimhist.") and name != _SEGMENTS_PATH_PROPERTY
        }

    def set_properties(self, table: str, properties: Mapping[str, str]) -> None:
        """Add or update table properties."""
        with self._recording() as tables:
            self.spark.sql(
                f"ALTER {self._object(table)} SET {_properties_clause(properties)}"
            )
            if definition := tables.get(table.lower()):
                definition.properties.update(properties)

    def partition_columns(self, table: str) -> list[str]:
        """Return the names of the table's partition columns."""
        return [
            column.name
            for column in self.spark.catalog.listColumns(self._full(table))
            if column.isPartition
        ]

    def segments(self, table: str) -> dict[str, str]:
        """Return each segment's directory by name, or an empty dict if the table is not segmented."""
        segments_dir = self._segments_at(table)
        return (
            read_json(self.spark, f"{segments_dir}/{_SEGMENT_MANIFEST_FILE}")
            if segments_dir
            else {}
        )

    def folders(self, table: str) -> list[str]:
        """List the directories that the table references."""
        self._require(table)
        table_dir = self._segments_at(table) or self._details(table).get("Location")
        return [table_dir, *self.segments(table).values()] if table_dir else []

    def unused_folders(self) -> list[str]:
        """List directories of dropped, replaced or incomplete tables and segments. Call only while no job is writing."""
        referenced_dirs = {
            directory for table in self.tables() for directory in self.folders(table)
        }
        # Match directories by unique suffix, since the same path can be written in different ways.
        referenced_suffixes = set(
            re.findall(f"-({_SUFFIX_GLOB})", " ".join(referenced_dirs))
        )
        unused_dirs = []
        for directory in list_paths(self.spark, self.location(), f"*-{_SUFFIX_GLOB}"):
            if directory.rpartition("-")[2] in referenced_suffixes:
                unused_dirs += (
                    path
                    for path in self._segment_folders(directory)
                    if path not in referenced_dirs
                )
            else:
                unused_dirs.append(directory)
        return unused_dirs

    def free_storage(self) -> int:
        """Delete the ``unused_folders`` that this process wrote and return the bytes freed. Others are only logged."""
        unused_dirs = self.unused_folders()
        freed_bytes = sum(
            size_in_bytes(self.spark, directory)
            for directory in filter(is_own, unused_dirs)
        )
        if unowned_dirs := [
            directory for directory in unused_dirs if not is_own(directory)
        ]:
            log.warning(
                "%s has %d unused folders from earlier runs, such as %s",
                self.name,
                len(unowned_dirs),
                unowned_dirs[0],
            )
        for directory in unused_dirs:
            remove_if_owned(self.spark, directory)
        return freed_bytes

    def _full(self, table: str) -> str:
        return f"{quoted(self.name)}.{quoted(table)}"

    def _require(self, table: str) -> None:
        if not self.has(table):
            raise TableMissingError(f"there is no table {self.name}.{table}")

    def _kind(self, table: str) -> str:
        return self.spark.catalog.getTable(self._full(table)).tableType

    def _object(self, table: str) -> str:
        return (
            f"{'VIEW' if self._kind(table) == 'VIEW' else 'TABLE'} {self._full(table)}"
        )

    def _details(self, table: str) -> dict[str, str]:
        describe_rows = self.spark.sql(
            f"DESCRIBE EXTENDED {self._full(table)}"
        ).collect()
        return {
            row[0]: row[1]
            for row in dropwhile(
                lambda row: not row[0].startswith("# Detailed"), describe_rows
            )
        }

    def _all_properties(self, table: str) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self._full(table)}").collect())

    def _segments_at(self, table: str) -> str | None:
        suffix = self._all_properties(table).get(_SEGMENTS_PATH_PROPERTY)
        return suffix and f"{self.location()}/segments-{suffix}"

    def _segment_folders(self, directory: str) -> list[str]:
        return list_paths(self.spark, directory, f"{SEGMENT_COLUMN}=*")

    @contextmanager
    def _recording(self) -> Iterator[dict[str, TableDefinition]]:
        """Yield the manifest's table definitions to update along with the catalog, and save them on success."""
        tables = (self.listed and self.listed.read()) or {}
        yield tables
        if self.listed:
            self.listed.write(tables)

    def _define(
        self, table: str, definition: TableDefinition, replacing: bool = False
    ) -> None:
        """Register a table in the catalog. An existing table of the same type and schema is replaced in one statement."""
        if definition.shown is not None:
            self._define_view(table, definition, replacing)
        elif replacing and self._could_move_to(table, definition):
            self.spark.sql(
                f"ALTER TABLE {self._full(table)} SET LOCATION {_quote_sql_string(definition.folder)}"
            )
        else:
            # Partitions are added after the table is created, so use a staging name until all are registered.
            initial_name = (
                _segment_table_name(definition.folder)
                if definition.partition_by
                else table
            )
            if replacing:
                self._undefine(table)
            self._create_table(initial_name, definition)
            if definition.partition_by:
                self.spark.catalog.recoverPartitions(self._full(initial_name))
                self.spark.sql(
                    f"ALTER TABLE {self._full(initial_name)} RENAME TO {self._full(table)}"
                )

    def _define_view(
        self, table: str, definition: TableDefinition, replacing: bool
    ) -> None:
        backing_table = _segment_table_name(definition.folder)
        self._create_table(backing_table, definition)
        segments = read_json(
            self.spark, f"{definition.folder}/{_SEGMENT_MANIFEST_FILE}"
        ).items()
        if partition_clauses := [
            f"PARTITION ({SEGMENT_COLUMN} = {_quote_sql_string(name)}) LOCATION {_quote_sql_string(path)}"
            for name, path in segments
        ]:
            self.spark.sql(
                f"ALTER TABLE {self._full(backing_table)} ADD {' '.join(partition_clauses)}"
            )
        previous_dir = replacing and self._segments_at(table)
        if replacing and not previous_dir:
            self._undefine(table)
        properties = definition.properties | {
            _SEGMENTS_PATH_PROPERTY: definition.folder.rpartition("-")[2]
        }
        query = f"SELECT {', '.join(definition.shown)} FROM {self._full(backing_table)}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._full(table)} {_properties_clause(properties)} AS {query}"
        )
        if previous_dir:
            self.spark.sql(
                f"DROP TABLE {self._full(_segment_table_name(previous_dir))}"
            )

    def _create_table(self, table: str, definition: TableDefinition) -> None:
        clauses = [
            f"({definition.columns}) USING parquet LOCATION {_quote_sql_string(definition.folder)}"
        ]
        if definition.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quoted, definition.partition_by))})"
            )
        if definition.properties:
            clauses.append(_properties_clause(definition.properties))
        self.spark.sql(f"CREATE TABLE {self._full(table)} {' '.join(clauses)}")

    def _undefine(self, table: str) -> None:
        if self._kind(table) == "MANAGED":
            archived_name = f"{table}_dropped_{unique_suffix()}"
            log.warning(
                "%s.%s is a managed table; it is kept as %s",
                self.name,
                table,
                archived_name,
            )
            self.spark.sql(
                f"ALTER TABLE {self._full(table)} RENAME TO {self._full(archived_name)}"
            )
            return
        segments_dir = self._segments_at(table)
        self.spark.sql(f"DROP {self._object(table)}")
        if segments_dir:
            self.spark.sql(
                f"DROP TABLE {self._full(_segment_table_name(segments_dir))}"
            )

    def _could_move_to(self, table: str, definition: TableDefinition) -> bool:
        """Return whether the table can be replaced by changing only its location."""
        if definition.partition_by or definition.properties:
            return False
        details = self._details(table)
        return (
            self.read(table).schema.toNullable().toDDL() == definition.columns
            and details.get("Provider") == "parquet"
            and "Num Buckets" not in details
            and not self.partition_columns(table)
            and not self.properties(table)
        )

    def _forget(self) -> None:
        """Drop the database from the catalog, keeping all files. It must not contain managed tables."""
        # Dropping a database deletes its directory, so point it at an empty one first.
        empty_dir = qualified_path(self.spark, new_scratch_path(self.spark, "dropped"))
        self.spark.sql(
            f"ALTER DATABASE {quoted(self.name)} SET LOCATION {_quote_sql_string(empty_dir)}"
        )
        self.spark.sql(f"DROP DATABASE {quoted(self.name)} CASCADE")


@dataclass(frozen=True)
class Warehouse:
    """Resolves the database names in load specs to catalog databases.

    ``prefix`` is prepended to every database name, so one spec can serve several environments in one
    catalog. New databases are created under ``root``, or in Spark's warehouse directory by default. Those
    under a root are persistent if ``lasting`` is set: a later process can reopen them without a metastore.
    """

    spark: SparkSession
    root: str | None = None
    prefix: str = ""
    lasting: bool = True
    alias: str = (
        ""  # Prepended to database names in the catalog, but not to directory names.
    )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared directory, private to this process."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"run_{unique_suffix()}_",
            lasting=False,
        )

    @classmethod
    @contextmanager
    def opened(
        cls, spark: SparkSession, root: str, prefix: str = ""
    ) -> Iterator[Warehouse]:
        """Open the warehouse stored under ``root``, using temporary catalog names that are dropped on exit.

        Create tables in it only through ``Database``: a metastore would delete managed tables on exit.
        """
        alias = f"open_{unique_suffix()}_"
        try:
            yield cls(spark, root, prefix, alias=alias)
        finally:
            for (name,) in spark.sql(f"SHOW DATABASES LIKE '{alias}*'").collect():
                Database(spark, name)._forget()

    def database(self, name: str) -> Database:
        """Return a handle to the named database, whether or not it exists."""
        manifest = (
            TableManifest(self.spark, self._folder(name))
            if self.root and self.lasting
            else None
        )
        return Database(self.spark, self.alias + self.prefix + name, manifest).reopen()

    def create_database(self, name: str) -> Database:
        """Return the named database, creating it if it does not exist."""
        return self.database(name).create(self.root and self._folder(name))

    def _folder(self, name: str) -> str:
        return f"{self.root}/{self.prefix}{name}"


def _segment_table_name(directory: str) -> str:
    """Return the name of the backing table for the partitions written to ``directory``."""
    suffix = directory.rpartition("-")[2]
    return (
        f"segments_{suffix if re.fullmatch(_SUFFIX_GLOB, suffix) else unique_suffix()}"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _properties_clause(properties: Mapping[str, str]) -> str:
    pairs = ", ".join(
        f"{_quote_sql_string(name)} = {_quote_sql_string(value)}"
        for name, value in properties.items()
    )
    return f"TBLPROPERTIES ({pairs})"

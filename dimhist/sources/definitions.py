"""Catalog table definitions and the manifest that persists them across processes."""

from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from dimhist.sources.files import list_paths, read_json, write_json
from dimhist.sources.scratch import new_owned_path, remove_if_owned


@dataclass(frozen=True)
class TableDefinition:
    """Metadata for a Parquet table. If ``shown`` is set, it is a view of those expressions over linked segments."""

    folder: str
    columns: str
    partition_by: list[str] = field(default_factory=list)
    properties: dict[str, str] = field(default_factory=dict)
    shown: list[str] | None = None


@dataclass(frozen=True)
class TableManifest:
    """A JSON manifest of a database's committed tables, stored under ``folder``.

    Spark's default catalog is in-memory, so later processes use the manifest to re-register the
    tables. Each change writes a full copy with the next version number, and the highest is current.
    """

    spark: SparkSession
    folder: str

    def read(self) -> dict[str, TableDefinition] | None:
        """Return the table definitions by name, or None if the database does not exist."""
        versions = self._versions()
        manifest = read_json(self.spark, versions[-1]) if versions else None
        return manifest and {
            name: TableDefinition(**fields) for name, fields in manifest.items()
        }

    def write(self, tables: dict[str, TableDefinition] | None) -> None:
        """Write a new manifest version. Pass None to mark the database as dropped."""
        previous_dirs = [path.rpartition("/")[0] for path in self._versions()]
        next_version = (
            int(previous_dirs[-1].rsplit("-", 2)[1]) + 1 if previous_dirs else 1
        )
        manifest = tables and {
            name: asdict(definition) for name, definition in tables.items()
        }
        write_json(
            self.spark,
            new_owned_path(f"{self.folder}/_tables/list-{next_version:012}")
            + "/tables.json",
            manifest,
        )
        for directory in previous_dirs:
            remove_if_owned(
                self.spark, f"{self.folder}/_tables/{directory.rpartition('/')[2]}"
            )

    def _versions(self) -> list[str]:
        return list_paths(self.spark, self.folder, "_tables/list-*/tables.json")

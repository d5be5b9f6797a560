"""Load specs: source-to-dimension column mappings and the SCD type of each attribute."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from pathlib import Path
from typing import Any

from pyspark.sql.types import ArrayType, StructType

from dimhist.errors import SpecError
from dimhist.layout import CONTROL_COLUMNS


class Tracking(Enum):
    """The SCD type of an attribute: how a change affects the member's open row."""

    TYPE1 = "1"  # Overwrite the open row.
    TYPE2 = "2"  # Close the open row and insert a new version.
    UNTRACKED = None  # Triggers no update, but the value is refreshed along with any tracked change.


class ValidationPolicy(Enum):
    """How a load handles members that fail preflight validation."""

    LOAD = "load"
    REFUSE = "refuse"
    QUARANTINE = "quarantine"


@dataclass(frozen=True)
class Field:
    """A mapping from a source column to a dimension column.

    ``unordered`` marks an array column whose element order is ignored in change detection.
    """

    source: str
    target: str
    tracking: Tracking = Tracking.UNTRACKED
    unordered: bool = False


@dataclass(frozen=True)
class DimensionSpec:
    """The natural key and the attributes of a dimension.

    Snapshots are deduplicated by keeping each member's row with the highest values in the ``rank_by``
    source columns. Ties are broken by the mapped columns, in source order. ``deduplicated`` declares
    that no snapshot has duplicate members, which avoids a shuffle of the source.
    """

    key_fields: tuple[Field, ...]
    fields: tuple[Field, ...]
    rank_by: tuple[str, ...] = ()
    deduplicated: bool = False

    def __post_init__(self) -> None:
        if not self.key_fields:
            raise SpecError("the spec has no keys")
        target_counts = Counter(field.target.lower() for field in self.mapped)
        if duplicates := [name for name, count in target_counts.items() if count > 1]:
            raise SpecError(
                f"targets are mapped more than once: {', '.join(duplicates)}"
            )
        if reserved := [name for name in target_counts if name in CONTROL_COLUMNS]:
            raise SpecError(f"control columns cannot be targets: {', '.join(reserved)}")

    @classmethod
    def of(
        cls,
        keys: Sequence[str],
        *,
        type2: Sequence[str] = (),
        type1: Sequence[str] = (),
        untracked: Sequence[str] = (),
        unordered: Sequence[str] = (),
        rank_by: Sequence[str] = (),
    ) -> DimensionSpec:
        """Build a spec for a source whose column names match the dimension's."""
        columns_by_tracking = {
            Tracking.TYPE2: type2,
            Tracking.TYPE1: type1,
            Tracking.UNTRACKED: untracked,
        }
        fields = tuple(
            Field(name, name, tracking, name in unordered)
            for tracking, names in columns_by_tracking.items()
            for name in names
        )
        return cls(tuple(Field(name, name) for name in keys), fields, tuple(rank_by))

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> DimensionSpec:
        """Build a spec from the ``keys``, ``fields``, ``rankBy`` and ``deduplicated`` entries of parsed JSON."""
        key_fields = []
        for entry in _get_list(dict, document, "keys"):
            if not entry:
                raise SpecError("an entry of 'keys' is empty")
            key_fields += [Field(source, _get_name(entry, source)) for source in entry]
        fields = [_parse_field(entry) for entry in _get_list(dict, document, "fields")]
        rank_by = _get_list(str, document, "rankBy") if "rankBy" in document else []
        return cls(
            tuple(key_fields),
            tuple(fields),
            tuple(rank_by),
            _get_bool(document, "deduplicated"),
        )

    @property
    def keys(self) -> list[str]:
        """The natural key column names in the dimension."""
        return [field.target for field in self.key_fields]

    @property
    def attributes(self) -> list[str]:
        """The loaded attribute column names in the dimension."""
        return [field.target for field in self.fields]

    @property
    def mapped(self) -> tuple[Field, ...]:
        """All mapped fields: the natural key followed by the attributes."""
        return self.key_fields + self.fields

    @property
    def type1(self) -> list[Field]:
        """The SCD Type 1 attributes, which are overwritten on change."""
        return [field for field in self.fields if field.tracking is Tracking.TYPE1]

    @property
    def type2(self) -> list[Field]:
        """The SCD Type 2 attributes, whose changes create a new version."""
        return [field for field in self.fields if field.tracking is Tracking.TYPE2]

    def check_source(self, schema: StructType) -> None:
        """Raise ``SpecError`` unless the source has every column that the spec reads."""
        _require_columns(
            "source", schema, [*(f.source for f in self.mapped), *self.rank_by]
        )
        for field in self.fields:
            if field.unordered and not isinstance(
                schema[field.source].dataType, ArrayType
            ):
                raise SpecError(f"{field.source} is marked unordered but is not a list")

    def check_dimension(self, schema: StructType) -> None:
        """Raise ``SpecError`` unless the dimension has all control and target columns."""
        _require_columns(
            "dimension", schema, [*self.keys, *self.attributes, *CONTROL_COLUMNS]
        )

    def converted(
        self, source_schema: StructType, dimension_schema: StructType
    ) -> list[Field]:
        """Return the mapped fields whose data types differ between the source and the dimension."""
        return [
            field
            for field in self.mapped
            if source_schema[field.source].dataType.simpleString()
            != dimension_schema[field.target].dataType.simpleString()
        ]


@dataclass(frozen=True)
class LoadSpec:
    """A ``DimensionSpec`` together with the tables that a load reads and writes.

    ``snapshot_column`` names the run date column of a source that holds multiple snapshots.
    ``close_absent`` treats each snapshot as a full extract, so missing members are closed.
    ``share_history`` lets the dimension and its backups share the files of their closed rows.
    """

    source_database: str
    source_table: str
    target_database: str
    target_table: str
    output_table: str
    dimension: DimensionSpec
    snapshot_column: str | None = None
    close_absent: bool = False
    on_problems: ValidationPolicy = ValidationPolicy.LOAD
    share_history: bool = False

    def __post_init__(self) -> None:
        input_tables = [self.target_table]
        if self.source_database.lower() == self.target_database.lower():
            input_tables.append(self.source_table)
        if self.output_table.lower() in map(str.lower, input_tables):
            raise SpecError("'outputTable' must not be a table that the load reads")

    @classmethod
    def from_json(cls, text: str) -> LoadSpec:
        """Parse and validate a JSON spec. Unknown keys are ignored."""
        document = parse_json_object(text)
        policy = document.get("onProblems", ValidationPolicy.LOAD.value)
        if policy not in [choice.value for choice in ValidationPolicy]:
            raise SpecError(
                f"'onProblems' must be load, refuse or quarantine, not {policy!r}"
            )
        has_snapshots = "snapshotColumn" in document
        return cls(
            source_database=_get_name(document, "sourceDatabase"),
            source_table=_get_name(document, "sourceTable"),
            target_database=_get_name(document, "targetDatabase"),
            target_table=_get_name(document, "targetTable"),
            output_table=_get_name(document, "outputTable"),
            dimension=DimensionSpec.from_document(document),
            snapshot_column=(
                _get_name(document, "snapshotColumn") if has_snapshots else None
            ),
            close_absent=_get_bool(document, "closeAbsent"),
            on_problems=ValidationPolicy(policy),
            share_history=_get_bool(document, "shareHistory"),
        )

    @classmethod
    def from_file(cls, path: str | Path) -> LoadSpec:
        """Read a JSON spec from a local file."""
        try:
            text = Path(path).read_text(encoding="utf-8")
        except (OSError, UnicodeError) as error:
            raise SpecError(f"the spec cannot be read: {error}") from error
        return cls.from_json(text)


def parse_json_object(text: str | None) -> dict[str, Any]:
    """Parse ``text`` as a JSON object, raising ``SpecError`` if it is not one."""
    try:
        document = json.loads(text or "")
    except (ValueError, RecursionError) as error:
        raise SpecError(f"the spec is not JSON: {error}") from error
    if not isinstance(document, dict):
        raise SpecError("the spec is not a JSON object")
    return document


def _parse_field(entry: dict[str, Any]) -> Field:
    target = _get_name(entry, "targetField")
    if "type" in entry and entry["type"] not in ("1", "2"):
        raise SpecError(
            f'the type of {target} must be "1", "2" or left out, not {entry["type"]!r}'
        )
    tracking = Tracking(entry.get("type"))
    return Field(
        _get_name(entry, "sourceField"), target, tracking, _get_bool(entry, "unordered")
    )


def _get_name(document: dict[str, Any], key: str) -> str:
    value = document.get(key)
    if not isinstance(value, str) or not value:
        raise SpecError(f"'{key}' must be a name, not {value!r}")
    return value


def _get_bool(document: dict[str, Any], key: str) -> bool:
    value = document.get(key, False)
    if not isinstance(value, bool):
        raise SpecError(f"'{key}' must be true or false, not {value!r}")
    return value


def _get_list(item_type: type, document: dict[str, Any], key: str) -> list[Any]:
    value = document.get(key)
    if not isinstance(value, list) or not all(
        isinstance(item, item_type) for item in value
    ):
        raise SpecError(
            f"'{key}' must be a list of {'names' if item_type is str else 'objects'}"
        )
    return value


def _require_columns(
    table_role: str, schema: StructType, columns: Sequence[str]
) -> None:
    if missing := [name for name in dict.fromkeys(columns) if name not in schema.names]:
        raise SpecError(f"the {table_role} has no column {', '.join(missing)}")

"""Expressions over lists of columns.

Wide expressions are passed to Spark as a single SQL string, because building them column by column
costs one JVM call per operation.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, concat_ws, expr, when


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def pack_struct(columns: Iterable[str], source: str | None = None) -> Column:
    """Build a struct from ``columns``, or from those fields of the struct column ``source`` if given.

    Structs sort field by field, with strings ordered by code point, nulls lowest and NaN highest.
    """
    prefix = f"{source}." if source else ""
    return expr(f"struct({', '.join(prefix + quoted(name) for name in columns)})")


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all of ``columns`` are non-null."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def null_safe_hash(columns: Iterable[str]) -> Column:
    """Compute a 64-bit hash of ``columns`` that, unlike plain ``xxhash64``, is sensitive to null positions."""
    return expr(
        f"xxhash64({', '.join(f'{quoted(name)} IS NULL, {quoted(name)}' for name in columns)})"
    )


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels whose condition is true, or an empty string if there are none."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )

"""Change detection using exact, type-aware, column-by-column comparison.

Comparisons are null-safe, and NaN equals NaN. Values are never concatenated or hashed for comparison,
since that would conflate ``('ab', 'c')`` with ``('a', 'bc')`` and null with ``'null'``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    map_entries,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from dimhist.functions.columns import quoted
from dimhist.spec import Field


def same(left: str, right: str, columns: Iterable[str]) -> Column:
    """Check two struct columns, or two aliased tables, for null-safe equality on all of ``columns``."""
    conditions = [
        f"{left}.{quoted(name)} <=> {right}.{quoted(name)}" for name in columns
    ]
    return expr(" AND ".join(conditions) or "true")


def differs(
    left: str, right: str, fields: Sequence[Field], schema: StructType
) -> Column:
    """Check whether two struct columns differ in any of ``fields``, using the types in ``schema``."""
    fields_to_normalize = [
        f for f in fields if f.unordered or contains_map(schema[f.target].dataType)
    ]
    is_equal = same(
        left, right, [f.target for f in fields if f not in fields_to_normalize]
    )
    for field in fields_to_normalize:
        data_type = schema[field.target].dataType
        left_value, right_value = (
            to_comparable(col(side)[field.target], data_type) for side in (left, right)
        )
        if field.unordered:
            left_value = sort_array(left_value)
            right_value = sort_array(right_value)
        is_equal &= left_value.eqNullSafe(right_value)
    return ~is_equal


def contains_map(data_type: DataType) -> bool:
    """Check whether the type contains a map at any depth. Spark cannot compare or sort such types."""
    if isinstance(data_type, ArrayType):
        return contains_map(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(contains_map(field.dataType) for field in data_type)
    return isinstance(data_type, MapType)


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Recursively replace every map in ``value`` with a sorted array of its entries."""
    if not contains_map(data_type):
        return value
    if isinstance(data_type, MapType):
        normalized_map = transform_values(
            value, lambda _, item: to_comparable(item, data_type.valueType)
        )
        return sort_array(map_entries(normalized_map))
    if isinstance(data_type, ArrayType):
        return transform(value, lambda item: to_comparable(item, data_type.elementType))
    normalized_fields = (
        to_comparable(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    )
    return when(value.isNotNull(), struct(*normalized_fields))

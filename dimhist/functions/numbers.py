"""Parse numbers from string columns.

Only plain decimal notation is accepted, with an optional sign and surrounding spaces. Values with
currency symbols, thousands separators or exponents parse to null rather than being coerced.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, trim, when

_NUMBER_PATTERN = r"\A *([+-]?[0-9]+)([.][0-9]*)? *\z"


def to_number(text: Column) -> Column:
    """Parse a numeric string as a double, including any fractional part."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def to_integer(text: Column) -> Column:
    """Parse a numeric string as an integer, truncating toward zero. Return null on 32-bit overflow."""
    return regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("int")


def integer_cast_status(text: Column) -> Column:
    """Classify the outcome of ``to_integer`` as missing, unreadable, overflow, truncated or exact."""
    return (
        when(text.isNull() | (trim(text) == ""), "missing")
        .when(~text.rlike(_NUMBER_PATTERN), "unreadable")
        .when(to_integer(text).isNull(), "overflow")
        .when(text.rlike("[.]0*[1-9]"), "truncated")
        .otherwise("exact")
    )

"""Text normalization and similarity for fuzzy key matching. Not used by loads."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    greatest,
    java_method,
    length,
    levenshtein,
    lit,
    lower,
    octet_length,
    trim,
    when,
)


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC using the ICU library bundled with Spark."""
    nfc = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    has_non_ascii = octet_length(text) > length(text)
    return when(has_non_ascii, nfc).otherwise(text)


def folded(text: Column) -> Column:
    """NFC-normalize, trim and lowercase the text. Accents are preserved."""
    return lower(trim(normalize_nfc(text)))


def levenshtein_similarity(left: Column, right: Column) -> Column:
    """Return ``1 - edit distance / length of the longer string``, or 0 if either input is null."""
    max_length = greatest(length(left), length(right), lit(1))
    return coalesce(1 - levenshtein(left, right) / max_length, lit(0.0))

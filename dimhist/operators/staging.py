"""Stage source data: deduplicate to one row per member and map to the dimension's column names and types."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import StructType

from dimhist.errors import LoadRejectedError
from dimhist.functions.columns import null_safe_hash, concat_matching_labels, quoted
from dimhist.functions.dates import parse_run_date
from dimhist.operators.dedupe import dedupe
from dimhist.operators.sizing import repartition_by_keys, estimate_task_count
from dimhist.spec import DimensionSpec


def stage(
    source: DataFrame,
    spec: DimensionSpec,
    target_schema: StructType | None = None,
    *,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the mapped columns, deduplicated by natural key and the ``per`` columns.

    Values are cast to their types in ``target_schema`` before change detection; otherwise a source
    decimal with a larger scale would appear changed on every run. Duplicates are ranked on the raw
    source values.
    """
    spec.check_source(source.schema)
    exprs = {field.target: quoted(field.source) for field in spec.mapped}
    if target_schema is not None:
        spec.check_dimension(target_schema)
        for field in spec.converted(source.schema, target_schema):
            exprs[field.target] = _strict_cast_sql(
                field.source, target_schema[field.target].dataType.simpleString()
            )

    required_cols = {*per, *spec.rank_by, *(field.source for field in spec.fields)}
    key_aliases = {name: f"_member_{index}" for index, name in enumerate(spec.keys)}
    projected = source.selectExpr(
        *(f"{exprs[name]} AS {alias}" for name, alias in key_aliases.items()),
        *(quoted(name) for name in source.columns if name in required_cols),
    )
    deduplicated = (
        projected
        if spec.deduplicated
        else dedupe(projected, [*key_aliases.values(), *per], spec.rank_by)
    )
    columns = (
        f"{expr} AS {quoted(name)}" for name, expr in (exprs | key_aliases).items()
    )
    return deduplicated.selectExpr(*columns, *map(quoted, per))


def verify_deduplicated(
    source: DataFrame,
    spec: DimensionSpec,
    target_schema: StructType | None = None,
    *per: Column,
) -> None:
    """Reject a source that its spec declares deduplicated if it has duplicate keys within a ``per`` group.

    A duplicate would produce two open rows with the same surrogate key. Only key hashes are shuffled
    unless a hash repeats, in which case the actual keys are checked to rule out a collision.
    """
    if spec.deduplicated:
        key_cols = (
            cast_natural_key(spec, target_schema)
            if target_schema
            else [field.source for field in spec.key_fields]
        )
        aliases = [f"_key_{index}" for index in range(len(key_cols) + len(per))]
        keys = source.select(*key_cols, *per).toDF(*aliases)
        hashes = repartition_by_keys(
            keys.select(null_safe_hash(aliases).alias("_hash")),
            ["_hash"],
            estimate_task_count(source),
        )
        if not hashes.groupBy("_hash").count().where("count > 1").count():
            return
        if duplicates := keys.groupBy(*aliases).count().where("count > 1").take(1):
            raise LoadRejectedError(
                f"the source is not deduplicated: {duplicates[0][:-1]} occurs {duplicates[0][-1]} times"
            )


def cast_natural_key(spec: DimensionSpec, target_schema: StructType) -> list[Column]:
    """Cast and rename the source's natural key columns to match ``target_schema``; null where the cast fails."""
    return [
        col(f.source).try_cast(target_schema[f.target].dataType).alias(f.target)
        for f in spec.key_fields
    ]


def find_uncastable_columns(
    source_schema: StructType, spec: DimensionSpec, target_schema: StructType
) -> Column:
    """List each row's source columns that cannot be cast to ``target_schema``; an empty string if there are none."""
    conditions = {}
    for field in spec.converted(source_schema, target_schema):
        value = col(field.source)
        cast_failed = (
            value.isNotNull()
            & value.try_cast(target_schema[field.target].dataType).isNull()
        )
        conditions[field.source] = (
            conditions.get(field.source, lit(False)) | cast_failed
        )
    return concat_matching_labels(conditions)


def snapshot_date(feed: DataFrame, date_col: str) -> Column:
    """Parse each row's snapshot date from a date, timestamp or M/d/yyyy string; null if unparseable."""
    if dict(feed.dtypes)[date_col] == "string":
        return parse_run_date(col(date_col))
    return col(date_col).cast("date")


def with_snapshot_date(feed: DataFrame, date_col: str) -> DataFrame:
    """Replace ``date_col`` with ``snapshot_date`` and drop rows whose run date cannot be parsed."""
    other_cols = [name for name in feed.columns if name != date_col]
    # Use explode to block predicate pushdown, which would otherwise parse every date twice.
    parsed = feed.select(
        *other_cols,
        explode(array(snapshot_date(feed, date_col))).alias("snapshot_date"),
    )
    return parsed.where("snapshot_date IS NOT NULL")


def snapshot(feed: DataFrame, date_col: str, *run_dates: date) -> DataFrame:
    """Filter ``feed`` to the given run dates. The filter does no parsing, so it allows file and partition pruning."""
    if dict(feed.dtypes)[date_col] != "string":
        return feed.where(snapshot_date(feed, date_col).isin(list(run_dates)))
    date_strings = {
        f"{run_date.month:0{month_digits}}/{run_date.day:0{day_digits}}/{run_date.year:04}"
        for run_date in run_dates
        for month_digits in (1, 2)
        for day_digits in (1, 2)
    }
    return feed.where(col(date_col).isin(sorted(date_strings)))


def collect_snapshot_dates(feed: DataFrame, date_col: str) -> list[date]:
    """Collect the feed's distinct parseable run dates in chronological order; at most one per calendar day."""
    return sorted(
        {
            run_date
            for (run_date,) in with_snapshot_date(
                feed.select(date_col).distinct(), date_col
            ).collect()
        }
    )


def _strict_cast_sql(name: str, data_type: str) -> str:
    """Build SQL that casts a column and raises on an uncastable value, regardless of ANSI mode."""
    value = quoted(name)
    error_expr = (
        f"raise_error(concat(string({value}), ' does not fit the type {data_type}'))"
    )
    return f"IF({value} IS NULL, NULL, coalesce(try_cast({value} AS {data_type}), {error_expr}))"

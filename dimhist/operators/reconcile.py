"""Compare two states of a table. Comparisons are exact and null-safe, and NaN equals NaN."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, first, isnull, lit, when

from dimhist.functions.columns import concat_matching_labels, pack_struct, quoted
from dimhist.functions.compare import to_comparable, differs, contains_map
from dimhist.operators.joins import join_old_and_new
from dimhist.spec import DimensionSpec, Field


def count_rows_per_table(**tables: DataFrame) -> DataFrame:
    """Return each distinct row with its count in every named table as ``n_<name>``, using one shuffle."""
    combined, *remaining = (
        df.withColumn("_side", lit(name)) for name, df in tables.items()
    )
    for other in remaining:
        combined = combined.unionByName(other)
    schema = combined.drop("_side").schema
    count_exprs = [count_if(col("_side") == name).alias(f"n_{name}") for name in tables]
    if not contains_map(schema):
        return combined.groupBy(*schema.names).agg(*count_exprs)
    row_struct = pack_struct(schema.names)
    row_counts = combined.groupBy(to_comparable(row_struct, schema)).agg(
        first(row_struct).alias("_row"), *count_exprs
    )
    return row_counts.select("_row.*", *(f"n_{name}" for name in tables))


def reconcile(
    left: DataFrame, right: DataFrame, labels: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Return the distinct rows found in only one of two tables, with that table's label in ``side``."""
    unmatched = count_rows_per_table(left=left, right=right).where(
        "n_left = 0 OR n_right = 0"
    )
    side = when(col("n_left") > 0, labels[0]).otherwise(labels[1])
    return unmatched.select(side.alias("side"), *left.columns)


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two tables contain the same rows, including duplicate counts."""
    return (
        count_rows_per_table(left=left, right=right)
        .where("n_left != n_right")
        .isEmpty()
    )


def detect_drift(old: DataFrame, new: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Classify changes between two states of a dimension by surrogate key, excluding unchanged rows.

    ``change`` is added, closed or overwritten for changes a load can make, and removed or edited for
    those it cannot. ``changed_columns`` lists the differing columns for rows present in both states.
    """
    compare_cols = [name for name in new.columns if name != "key"]

    def differs_in(names: list[str]) -> Column:
        return differs(
            "_old", "_new", [Field(name, name) for name in names], new.schema
        )

    def differs_only_in(*allowed_cols: str) -> Column:
        return ~differs_in([name for name in compare_cols if name not in allowed_cols])

    overwritable_cols = [
        field.target for field in spec.fields if field not in spec.type2
    ]
    was_closed = expr("_old.end_date IS NULL AND _new.end_date IS NOT NULL")
    stayed_open = expr("_old.end_date IS NULL AND _new.end_date IS NULL")
    change_type = (
        when(isnull("_old"), "added")
        .when(isnull("_new"), "removed")
        .when(was_closed & differs_only_in("end_date", "most_recent"), "closed")
        .when(stayed_open & differs_only_in(*overwritable_cols), "overwritten")
        .otherwise("edited")
    )
    in_both = expr("_old IS NOT NULL AND _new IS NOT NULL")
    changed_columns = concat_matching_labels(
        {name: differs_in([name]) for name in compare_cols}
    )
    return (
        join_old_and_new(old.select(*new.columns), new, ["key"])
        .where(~in_both | differs_in(compare_cols))
        .select(
            *(
                expr(f"coalesce(_new, _old).{quoted(name)}").alias(name)
                for name in ["key", *spec.keys]
            ),
            change_type.alias("change"),
            when(in_both, changed_columns).alias("changed_columns"),
        )
    )

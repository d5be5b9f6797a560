"""Merge a snapshot into a slowly changing dimension with Type 1 and Type 2 attributes.

Open rows are joined to staged rows on the natural key. The first matching condition sets the action:

=========  =============================  =====================================================
action     condition                      effect
=========  =============================  =====================================================
new        the member has no open row     insert version 1
absent     the member is not staged       none, or close the row if the snapshot is complete
type2      a Type 2 attribute differs     close the row as it is and insert the next version
type1      a Type 1 attribute differs     overwrite all attributes, including untracked ones
unchanged  otherwise                      none
=========  =============================  =====================================================

Open rows are shuffled once, for the join, which also passes unchanged rows through. Closed rows
bypass the join and are never shuffled.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, lit, when
from pyspark.sql.types import StructType

from dimhist.functions.columns import pack_struct, quoted
from dimhist.functions.compare import differs
from dimhist.functions.dates import moment
from dimhist.layout import as_first_versions, filter_closed_rows, filter_open_rows
from dimhist.operators.joins import join_full_outer, join_null_safe
from dimhist.operators.numbering import (
    assign_surrogate_keys,
    fill_missing_surrogate_keys,
    get_max_surrogate_key,
)
from dimhist.operators.staging import cast_natural_key, stage, verify_deduplicated
from dimhist.spec import DimensionSpec


def merge(
    dimension: DataFrame,
    source: DataFrame,
    spec: DimensionSpec,
    as_of: date,
    *,
    close_absent: bool = False,
    withheld: DataFrame | None = None,
) -> DataFrame:
    """Return the full dimension after loading the ``source`` snapshot at ``as_of``.

    Inserted rows get surrogate keys above the current maximum, in natural-key order, so reruns
    are deterministic. Columns that the spec does not map are carried forward to the next version.

    ``close_absent`` closes members missing from the snapshot. ``withheld`` contains rows excluded
    from the snapshot; their members are not treated as absent and stay open.
    """
    merged = _compute_load_changes(
        dimension, source, spec, as_of, close_absent, withheld, keep=True
    )
    return merged.drop("_change").unionByName(filter_closed_rows(dimension))


def change_set(
    dimension: DataFrame,
    source: DataFrame,
    spec: DimensionSpec,
    as_of: date,
    *,
    close_absent: bool = False,
    withheld: DataFrame | None = None,
    change_col: str = "change",
) -> DataFrame:
    """Return only the rows that ``merge`` inserts or updates, labelled insert, close or overwrite."""
    changes = _compute_load_changes(
        dimension, source, spec, as_of, close_absent, withheld, keep=False
    )
    return changes.withColumnRenamed("_change", change_col)


def _compute_load_changes(
    dimension: DataFrame,
    source: DataFrame,
    spec: DimensionSpec,
    as_of: date,
    close_absent: bool,
    withheld: DataFrame | None,
    keep: bool,
) -> DataFrame:
    """Return the ``expand_changes`` output for one load, with surrogate keys assigned."""
    joined = join_open_and_staged(
        dimension, stage(source, spec, dimension.schema), spec.keys
    )
    verify_deduplicated(source, spec, dimension.schema)
    action_expr = action(spec, dimension.schema)
    if close_absent and withheld is not None:
        withheld_keys = withheld.select(
            *cast_natural_key(spec, dimension.schema), lit(True).alias("_spared")
        )
        joined = join_null_safe(joined, withheld_keys.distinct(), spec.keys, "left")
        action_expr = when(expr("_staged IS NULL AND _spared"), "unchanged").otherwise(
            action_expr
        )
    classified = joined.select(
        *spec.keys,
        "_stored.*",
        "_staged",
        expr("_stored.key AS _origin"),
        action_expr.alias("_action"),
        moment(as_of).cast(dimension.schema["begin_date"].dataType).alias("_at"),
    )
    changes = expand_changes(classified, spec, close_absent, keep).select(
        "_change", *dimension.columns, "_origin"
    )
    return fill_missing_surrogate_keys(
        changes, [*spec.keys, "version", "_origin"], get_max_surrogate_key(dimension)
    ).drop("_origin")


def classify(dimension: DataFrame, source: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return the natural key, ``key`` and ``action`` for each open row and each new member."""
    joined = join_open_and_staged(
        dimension, stage(source, spec, dimension.schema), spec.keys
    )
    return joined.select(
        *spec.keys, "_stored.key", action(spec, dimension.schema).alias("action")
    )


def initial_load(source: DataFrame, spec: DimensionSpec, as_of: date) -> DataFrame:
    """Build a dimension with one open version per ``source`` member and surrogate keys starting at 1."""
    staged = stage(source, spec)
    verify_deduplicated(source, spec)
    return assign_surrogate_keys(as_first_versions(staged, moment(as_of)), spec.keys)


def upsert(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``target`` by surrogate key. The operation is idempotent."""
    unchanged = target.join(changes.select("key"), "key", "anti")
    return changes.select(*target.columns).unionByName(unchanged)


def join_open_and_staged(
    dimension: DataFrame, staged: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join open and staged rows, returning ``keys`` and the ``_stored`` and ``_staged`` structs."""

    def pack_non_key_columns(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(
            *keys,
            pack_struct(c for c in df.columns if c not in keys).alias(struct_name),
        )

    return join_full_outer(
        pack_non_key_columns(filter_open_rows(dimension), "_stored"),
        pack_non_key_columns(staged, "_staged"),
        keys,
    )


def action(
    spec: DimensionSpec,
    schema: StructType,
    stored: str = "_stored",
    staged: str = "_staged",
) -> Column:
    """Return the merge action for a pair of struct columns; see the table in the module docstring."""
    return (
        when(isnull(stored), "new")
        .when(isnull(staged), "absent")
        .when(differs(stored, staged, spec.type2, schema), "type2")
        .when(differs(stored, staged, spec.type1, schema), "type1")
        .otherwise("unchanged")
    )


def expand_changes(
    classified: DataFrame,
    spec: DimensionSpec,
    close_absent: bool = False,
    keep: bool = False,
) -> DataFrame:
    """Expand each classified row into its output rows, with the change type in ``_change``.

    Each input row has the open row's columns (null for a new member), the ``_staged`` struct, the
    ``_action`` and the load time ``_at``. Inserted rows have a null surrogate key. If ``keep`` is set,
    unchanged open rows are also returned.
    """
    change_type_sql = f"""explode(CASE
        WHEN _action = 'new' THEN array('insert')
        WHEN _action = 'type2' THEN array('close', 'insert')
        WHEN _action = 'type1' THEN array('overwrite')
        WHEN _action = 'absent' AND {close_absent} THEN array('close')
        WHEN {keep} THEN array('keep') END)"""
    column_sql = {
        "key": "IF(_change = 'insert', NULL, key)",
        "begin_date": "IF(_change = 'insert', _at, begin_date)",
        "end_date": "IF(_change = 'close', _at, NULL)",
        "version": "IF(_change = 'insert', coalesce(version, 0) + 1, version)",
        "most_recent": "CASE _change WHEN 'insert' THEN 'Y' WHEN 'close' THEN 'N' ELSE most_recent END",
    }
    for name in spec.attributes:
        column_sql[name] = (
            f"IF(_change IN ('close', 'keep'), {quoted(name)}, _staged.{quoted(name)})"
        )
    exploded = classified.withColumn("_change", expr(change_type_sql))
    return exploded.withColumns({name: expr(sql) for name, sql in column_sql.items()})

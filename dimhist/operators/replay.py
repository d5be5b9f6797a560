"""Backfill multiple snapshot loads in a single pass.

Sequential merges join and rewrite the dimension once per snapshot. A member missing from a snapshot
is left unchanged, so its history depends only on its own records and one window can apply all loads.
The results match those of sequential merges, including surrogate keys.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, first, lag, lead, row_number, xxhash64
from pyspark.sql.types import StructType

from dimhist.functions.columns import pack_struct, quoted
from dimhist.layout import filter_closed_rows
from dimhist.operators.joins import join_null_safe
from dimhist.operators.merge import action, expand_changes, join_open_and_staged
from dimhist.operators.numbering import (
    assign_surrogate_keys,
    fill_missing_surrogate_keys,
    get_max_surrogate_key,
)
from dimhist.operators.sizing import repartition_by_keys, estimate_task_count
from dimhist.operators.staging import snapshot_date, stage, verify_deduplicated
from dimhist.sources.scratch import materialize
from dimhist.spec import DimensionSpec


@dataclass(frozen=True)
class ReplayStates:
    """The state of a dimension after each load date of a replay."""

    start: DataFrame  # The dimension before the replay. Only its closed rows are read.
    dated_rows: DataFrame  # All other rows, each present from load ``_since`` until load ``_until``.

    def after(self, load_date: date) -> DataFrame:
        """Return the dimension after all loads up to and including ``load_date``. Requires no shuffle."""
        return self.since(date.min, load_date).unionByName(
            filter_closed_rows(self.start)
        )

    def since(self, base_date: date, load_date: date) -> DataFrame:
        """Return ``after(load_date)`` minus the rows closed by ``base_date``, which that state already contains."""
        active = self.dated_rows.where(
            f"_since IS NULL OR _since <= DATE '{load_date}'"
        )
        active = active.where(f"_until IS NULL OR _until > DATE '{load_date}'")
        return active.where(f"end_date IS NULL OR _since > DATE '{base_date}'").drop(
            "_since", "_until"
        )


def replay(
    dimension: DataFrame, feed: DataFrame, spec: DimensionSpec, date_col: str
) -> DataFrame:
    """Return the dimension after merging ``feed`` chronologically, once per parseable run date in ``date_col``."""
    final = _build_change_log(dimension, feed, spec, date_col).where("_until IS NULL")
    keyed = fill_missing_surrogate_keys(
        final.select(*dimension.columns, "_origin"),
        _key_order(spec),
        get_max_surrogate_key(dimension),
    )
    return keyed.drop("_origin").unionByName(filter_closed_rows(dimension))


def replay_states(
    dimension: DataFrame, feed: DataFrame, spec: DimensionSpec, date_col: str
) -> ReplayStates:
    """Like ``replay``, but retain every intermediate state.

    All joins and sorts run once, here, which makes it cheap to take a backup before every load.
    """
    change_log = materialize(_build_change_log(dimension, feed, spec, date_col))
    version_id_cols = _key_order(spec)
    inserted = change_log.where("_change = 'insert'").select("key", *version_id_cols)
    surrogate_keys = assign_surrogate_keys(
        inserted, version_id_cols, get_max_surrogate_key(dimension), stored=True
    )
    new_versions = join_null_safe(
        change_log.where("key IS NULL").drop("key"), surrogate_keys, version_id_cols
    )
    keyed = change_log.where("key IS NOT NULL").unionByName(new_versions)
    return ReplayStates(
        dimension, materialize(keyed.select(*dimension.columns, "_since", "_until"))
    )


def _key_order(spec: DimensionSpec) -> list[str]:
    return ["begin_date", *spec.keys, "version", "_origin"]


def _build_change_log(
    dimension: DataFrame, feed: DataFrame, spec: DimensionSpec, date_col: str
) -> DataFrame:
    """Return the stored open rows and all loads' changes, each present from load ``_since`` until ``_until``.

    Only a member's first record is compared with the stored open row; the merge target of each later
    record is derived from the preceding records. A member with multiple open rows has one lineage per
    row, identified by ``_origin``. Rows of new versions have a null surrogate key.
    """
    time_type = dimension.schema["begin_date"].dataType.simpleString()
    steps = (
        join_open_and_staged(
            dimension, _revisions(feed, spec, dimension.schema, date_col), spec.keys
        )
        .select(*spec.keys, "_stored", "_staged.*")
        .withColumn(
            "_first_action", action(spec, dimension.schema, "_stored", "_first")
        )
        .withColumn(
            "_first_opened",
            F.expr("_before IS NOT NULL AND _first_action IN ('new', 'type2')"),
        )
        .withColumn("_added", F.expr("_opened + int(_first_opened)"))
    )
    run_date = snapshot_date(feed, date_col)
    verify_deduplicated(
        feed.where(run_date.isNotNull()), spec, dimension.schema, run_date
    )

    # An unchanged first record must not propagate its untracked values.
    use_stored = "_before IS NULL OR (_step = 2 AND _first_action = 'unchanged')"
    target_exprs = {
        name: f"_stored.{quoted(name)}"
        for name in dimension.columns
        if name not in spec.keys
    }
    target_exprs |= {
        name: f"IF({use_stored}, {target_exprs[name]}, _before.{quoted(name)})"
        for name in spec.attributes
    }
    target_exprs |= {
        "key": "IF(_added = 0, _stored.key, NULL)",
        "begin_date": f"IF(_added = 0, _stored.begin_date, CAST(_opened_on AS {time_type}))",
        "version": "IF(_added = 0, _stored.version, coalesce(_stored.version, 0) + _added)",
        "most_recent": "IF(_added = 0, _stored.most_recent, 'Y')",
    }
    # Prepend an extra step per member to emit the stored row, which remains until a load modifies it.
    steps = steps.withColumn(
        "_stays",
        F.expr("explode(IF(nvl(_step, 1) = 1, array(true, false), array(false)))"),
    )
    steps = steps.where(
        "IF(_stays, _stored IS NOT NULL, _step > 1 OR (_step = 1 AND _first_action != 'unchanged'))"
    )
    steps = steps.selectExpr(
        *map(quoted, spec.keys),
        *(
            f"IF(_stays, _stored.{quoted(name)}, {expr}) AS {quoted(name)}"
            for name, expr in target_exprs.items()
        ),
        "_now AS _staged",
        "CASE WHEN _stays THEN 'unchanged' WHEN _before IS NULL THEN _first_action ELSE _action END AS _action",
        f"CAST(_since AS {time_type}) AS _at",
        "_stored.key AS _origin",
        "IF(_stays, NULL, _since) AS _since",
        "IF(_stays AND _first_action != 'unchanged', _since, _next) AS _next",
    )
    until = F.expr("IF(_change = 'close', NULL, _next) AS _until")
    return expand_changes(steps, spec, keep=True).select(
        "_change", *dimension.columns, "_origin", "_since", until
    )


def _revisions(
    feed: DataFrame, spec: DimensionSpec, target_schema: StructType, date_col: str
) -> DataFrame:
    """Return each member's first record and those that change a tracked value, with their preceding state.

    ``_opened`` counts the Type 2 changes before the record, and ``_opened_on`` is the date of the latest
    one, falling back to the first record's. A member has one record per date, so its window stays small.
    """
    dated = feed.withColumn("_since", snapshot_date(feed, date_col)).where(
        "_since IS NOT NULL"
    )
    records = stage(dated, spec, target_schema, per=["_since"]).select(
        *spec.keys, "_since", pack_struct(spec.attributes).alias("_now")
    )
    records = repartition_by_keys(
        records, spec.keys, estimate_task_count(feed)
    ).withColumn("_hash", xxhash64(*spec.keys))
    member_window = Window.partitionBy("_hash", *spec.keys).orderBy("_since")
    preceding_window = member_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_record = lag("_now").over(member_window)
    return (
        records.withColumn("_before", previous_record)
        .withColumn("_action", action(spec, target_schema, "_before", "_now"))
        .where("_action != 'unchanged'")
        .withColumns(
            {
                "_before": previous_record,
                "_first": first("_now").over(
                    member_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "_step": row_number().over(member_window),
                "_opened": count_if(F.expr("_action = 'type2'"))
                .over(preceding_window)
                .cast("int"),
                "_opened_on": F.max(F.expr("IF(_action = 'type1', NULL, _since)")).over(
                    preceding_window
                ),
                "_next": lead("_since").over(member_window),
            }
        )
    )

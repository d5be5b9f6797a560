"""Point-in-time lookups from facts to dimension versions by natural key.

A fact matches the version in effect at its event time, so a fact at the exact time of a change
matches the new version. A fact with a null key or time matches no version.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, struct, when

from dimhist.functions.columns import all_not_null, pack_struct, quoted
from dimhist.functions.dates import moment
from dimhist.layout import as_first_versions, is_open
from dimhist.operators.joins import join_null_safe, anti_join
from dimhist.operators.numbering import assign_surrogate_keys, get_max_surrogate_key
from dimhist.operators.periods import build_periods
from dimhist.operators.sequences import last_non_null, running_sum, total
from dimhist.operators.staging import stage
from dimhist.operators.time_joins import as_of_join, build_timeline
from dimhist.sources.scratch import materialize
from dimhist.spec import DimensionSpec


def look_up(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return each fact once, with a ``status`` and its version's ``key`` and ``columns`` in the ``applies`` struct."""
    return look_up_in_periods(
        facts, materialize(build_periods(dimension, keys, columns)), keys, time_col
    )


def look_up_in_periods(
    facts: DataFrame, periods: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Like ``look_up``, but take materialized ``build_periods`` output so it can be reused across lookups.

    ``status`` is matched, incomplete (null key or time), unknown_member or no_version.
    """
    changes = periods.withColumn("_period", struct("applies"))
    joined = as_of_join(facts, changes, keys, time_col, "valid_from", "_period")
    status = (
        when(isnotnull("_period.applies"), "matched")
        .when(~all_not_null([*keys, time_col]), "incomplete")
        .when(isnull("_period"), "unknown_member")
        .otherwise("no_version")
    )
    return joined.select(*facts.columns, "_period.applies", status.alias("status"))


def find_restated_keys(
    facts: DataFrame,
    old_dim: DataFrame,
    new_dim: DataFrame,
    keys: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Return the facts whose surrogate key differs between two dimension states, with ``old_key`` and ``new_key``.

    Both lookups share one shuffle of the facts.
    """

    def build_change_events(dimension: DataFrame, alias: str) -> DataFrame:
        return build_periods(dimension, keys).select(
            *keys, expr("valid_from AS _at"), expr(f"struct(applies.key) AS {alias}")
        )

    events = materialize(
        build_change_events(old_dim, "_old").unionByName(
            build_change_events(new_dim, "_new"), allowMissingColumns=True
        )
    )
    timeline = build_timeline(
        facts.where(all_not_null([*keys, time_col])), events, keys, time_col
    )
    with_keys = timeline.scan(
        _was=last_non_null(col("_old")), _is=last_non_null(col("_new"))
    ).rows
    restated = with_keys.where("_is_fact AND NOT _was.key <=> _is.key")
    return restated.select(
        *facts.columns, expr("_was.key AS old_key"), expr("_is.key AS new_key")
    )


def count_facts(
    dimension: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` to the dimension, counting the member's facts within each version's interval.

    The count is the difference between the running fact counts at the interval's end and start,
    which avoids a range join between facts and versions.
    """
    valid_versions = dimension.where(
        all_not_null([*keys, "begin_date"]) & expr("nvl(end_date > begin_date, true)")
    )
    boundary_time = expr("explode(array(begin_date, end_date)) AS _at")
    boundaries = valid_versions.select(
        *keys, "key", is_open().alias("_open"), boundary_time
    ).where("_at IS NOT NULL")
    fact_counts = (
        facts.where(all_not_null([*keys, time_col]))
        .groupBy(*keys, time_col)
        .agg(expr("count(*) AS _facts"))
    )
    weight = expr("nvl(_facts, 0)")
    running_counts = build_timeline(
        materialize(fact_counts), boundaries, keys, time_col
    ).scan(_before=running_sum(weight), _all=total(weight))
    begin_count = "min(_before)"
    end_count = "max(IF(_open, _all, _before))"
    version_counts = (
        running_counts.rows.where("NOT _is_fact")
        .groupBy("key")
        .agg(expr(f"{end_count} - {begin_count} AS _within"))
    )
    return dimension.join(version_counts, "key", "left").select(
        *dimension.columns, expr("nvl(_within, 0)").alias(output_col)
    )


def assign_storage_tiers(
    dimension: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    cutoff: date,
) -> DataFrame:
    """Add ``n_facts`` and a storage tier (``store``) to the dimension: open, closed or archive.

    A row can be archived if it ended on or before ``cutoff`` and its interval contains no facts.
    """
    is_archivable = (col("end_date") <= moment(cutoff)) & (col("n_facts") == 0)
    tier = when(is_open(), "open").when(is_archivable, "archive").otherwise("closed")
    return count_facts(dimension, facts, keys, time_col, "n_facts").withColumn(
        "store", tier
    )


def build_inferred_members(
    dimension: DataFrame, facts: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Build placeholder rows for members referenced by facts but missing from the dimension.

    A placeholder has null attributes and begins at its member's earliest fact. A load containing
    the member closes it like any other version, unless ``fill_placeholders`` is run first.
    """
    first_seen = (
        facts.where(all_not_null([*keys, time_col]))
        .groupBy(*keys)
        .agg(F.min(time_col).alias("_first"))
    )
    begin_date = col("_first").cast(dimension.schema["begin_date"].dataType)
    missing_members = as_first_versions(
        anti_join(first_seen, dimension, keys), begin_date
    ).drop("_first")
    placeholders = dimension.limit(0).unionByName(
        missing_members, allowMissingColumns=True
    )
    return assign_surrogate_keys(
        placeholders, keys, get_max_surrogate_key(dimension)
    ).select(*dimension.columns)


def fill_placeholders(
    dimension: DataFrame, source: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Overwrite placeholder attributes, including Type 2, from ``source`` without creating new versions.

    Facts that already reference a placeholder's key then resolve to real values. A placeholder is
    an open version 1 whose mapped attributes are all null.
    """
    null_checks = [f"{quoted(name)} IS NULL" for name in ["end_date", *spec.attributes]]
    is_placeholder = expr(" AND ".join(["version <=> 1", *null_checks]))
    staged = stage(source, spec, dimension.schema).select(
        *spec.keys, pack_struct(spec.attributes).alias("_staged")
    )
    filled = join_null_safe(
        dimension.where(is_placeholder).drop(*spec.attributes),
        staged,
        spec.keys,
        "left",
    )
    return dimension.where(~is_placeholder).unionByName(
        filled.select("*", "_staged.*").drop("_staged")
    )

"""Validate stored load specs and preview their merge actions without writing anything."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from dimhist.errors import SpecError
from dimhist.functions.columns import quoted
from dimhist.operators.merge import action, join_open_and_staged
from dimhist.operators.staging import stage
from dimhist.spec import DimensionSpec, Field, parse_json_object

log = logging.getLogger(__name__)

ACTIONS = ("new", "absent", "type2", "type1", "unchanged")


def dry_run(
    specs_df: DataFrame,
    tables: Mapping[str, DataFrame],
    source: str,
    target: str,
    rank_by: Sequence[str] = (),
) -> DataFrame:
    """Return a ``valid`` flag for each ``spec_name`` and JSON ``spec``, with ``n_<action>`` counts if valid.

    A spec is valid if it loads the table ``source`` into ``target`` without casting any column. Duplicate
    keys are ranked by ``rank_by``, with the full row as a tiebreaker. The specs are a small config table,
    so they are collected to the driver. Specs with the same natural key share one join.
    """
    specs_by_key: dict[tuple[Field, ...], dict[str, DimensionSpec]] = defaultdict(dict)
    for name, spec_json in specs_df.select("spec_name", "spec").collect():
        try:
            spec = _parse_and_validate_spec(spec_json, tables, source, target)
        except SpecError as error:
            log.info("the spec %s is not valid: %s", name, error)
        else:
            specs_by_key[spec.key_fields][name] = spec

    empty_df = specs_df.limit(0).selectExpr(
        "spec_name", *(f"0L AS n_{name}" for name in ACTIONS)
    )
    group_counts = (
        _count_actions(tables[target], tables[source], group, rank_by)
        for group in specs_by_key.values()
    )
    counts_df = reduce(DataFrame.unionByName, group_counts, empty_df)
    report_df = specs_df.select("spec_name").join(counts_df, "spec_name", "left")
    return report_df.selectExpr(
        "spec_name", "n_new IS NOT NULL AS valid", *counts_df.columns[1:]
    )


def _parse_and_validate_spec(
    spec_json: str | None, tables: Mapping[str, DataFrame], source: str, target: str
) -> DimensionSpec:
    document = parse_json_object(spec_json)
    if (document.get("sourceTable"), document.get("targetTable")) != (source, target):
        raise SpecError(f"it does not load {source} into {target}")
    spec = DimensionSpec.from_document(
        {name: document.get(name) for name in ("keys", "fields")}
    )
    spec.check_source(tables[source].schema)
    spec.check_dimension(tables[target].schema)
    if mismatched_fields := spec.converted(
        tables[source].schema, tables[target].schema
    ):
        raise SpecError(
            f"types differ for {', '.join(field.target for field in mismatched_fields)}"
        )
    return spec


def _count_actions(
    dim_df: DataFrame,
    source_df: DataFrame,
    specs: Mapping[str, DimensionSpec],
    rank_by: Sequence[str],
) -> DataFrame:
    """Return one row of merge action counts per spec. All specs must share the same natural key."""
    source_aliases = {
        name: f"_source_{index}" for index, name in enumerate(source_df.columns)
    }
    full_row_spec = replace(
        next(iter(specs.values())),
        fields=tuple(Field(name, alias) for name, alias in source_aliases.items()),
        rank_by=tuple(rank_by),
    )
    joined_df = join_open_and_staged(
        dim_df, stage(source_df, full_row_spec), full_row_spec.keys
    )

    def build_staged_struct(spec: DimensionSpec) -> Column:
        field_exprs = (
            f"_staged.{source_aliases[field.source]} AS {quoted(field.target)}"
            for field in spec.mapped
        )
        return expr(f"IF(_staged IS NULL, NULL, struct({', '.join(field_exprs)}))")

    def build_counts_struct(name: str, column: str) -> Column:
        counts = (
            expr(f"count_if({column} = '{action_name}') AS n_{action_name}")
            for action_name in ACTIONS
        )
        return struct(lit(name).alias("spec_name"), *counts)

    columns = {name: f"_spec_{index}" for index, name in enumerate(specs)}
    mapped_df = joined_df.withColumns(
        {columns[name]: build_staged_struct(spec) for name, spec in specs.items()}
    )
    actions_df = mapped_df.select(
        *(
            action(spec, dim_df.schema, staged=columns[name]).alias(columns[name])
            for name, spec in specs.items()
        )
    )
    counts_df = actions_df.agg(
        array(
            *(build_counts_struct(name, column) for name, column in columns.items())
        ).alias("_tallies")
    )
    return counts_df.select(inline("_tallies"))

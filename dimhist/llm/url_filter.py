"""URL filtering by explicit rules, falling back to a per-host verdict from the link graph.

Trust propagates forward along links from trusted hosts (Gyöngyi et al., 2004), and distrust backward from
blocked hosts (Krishnan and Raj, 2006), since reputable hosts rarely link to bad ones. Both scores are
personalised PageRank over the distinct host links, computed together with joins and aggregations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from dimhist.llm.frames import (
    attach,
    pack_input_columns,
    quoted_col,
    text_or_empty,
    unpack_input_columns,
)
from dimhist.operators.joins import join_with_hot_keys
from dimhist.operators.skew import find_hot_keys
from dimhist.sources.scratch import discard, materialize, replace_materialized

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for score propagation and host blocking. Scores are relative to a full seed weight of 1."""

    damping: float = 0.85
    tolerance: float = (
        1e-3  # Stop once every score delta in an iteration is below this value.
    )
    max_passes: int = 50  # Maximum number of iterations.
    threshold: float = (
        0.25  # Block a host if its distrust exceeds its trust by more than this.
    )


def extract_host(url: Column) -> Column:
    """Extract the host from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if absent."""
    return _ascii_lower(regexp_extract(url, r"://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``. Empty if absent."""
    return regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
    *,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust`` to every row.

    The longest matching rule sets the verdict, and block rules win ties. If no rule matches, the host's
    scores decide. Trust and distrust are seeded with the fractions of a host's pages that rules allow
    and block. ``seeds`` supplies extra ``host, trust, distrust`` rows; use it for long lists of hosts.

    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. Null HTML has no
    links. Duplicate rows are preserved, and existing columns with the output names are replaced.
    """
    url = text_or_empty(url_column)
    parsed = pack_input_columns(
        pages,
        host=extract_host(url),
        path=extract_path(url),
        html=quoted_col(html_column),
    )
    with_rules = parsed.withColumn("fit", _longest_matching_rule(rules)).select(
        "*", "fit.*"
    )
    pages_with_host = with_rules.where("host != ''")
    verdict_rates = (
        expr(f"avg(int(verdict <=> '{verdict}'))") for verdict in ("allow", "block")
    )
    all_seeds = (
        pages_with_host.groupBy("host")
        .agg(*verdict_rates)
        .toDF("host", "trust", "distrust")
    )
    if seeds is not None:
        all_seeds = all_seeds.unionByName(
            seeds.select(_ascii_lower(col("host")).alias("host"), "trust", "distrust")
        )

    targets = array_distinct(regexp_extract_all("html", lit(_LINK_HOST_PATTERN)))
    links = pages_with_host.select("host", explode(targets).alias("target")).withColumn(
        "target", _ascii_lower(col("target"))
    )
    scores = propagate_host_scores(links, all_seeds.where("host != ''"), config)
    scored = attach(with_rules.drop("html"), scores, ["host"], "left").fillna(
        0.0, ["trust", "distrust"]
    )
    graph_verdict = when(
        col("distrust") - col("trust") > config.threshold, "block"
    ).otherwise("allow")
    classified = scored.withColumn("verdict", coalesce("verdict", graph_verdict))
    return unpack_input_columns(
        classified,
        {
            name: col(name)
            for name in ("host", "path", "rule", "verdict", "trust", "distrust")
        },
    )


def propagate_host_scores(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from the seeds via ``host, target`` links.

    In each iteration, a host's previous score delta is damped and split evenly among the hosts it links
    to (trust) or that link to it (distrust). Its score is the sum of its deltas, which is its personalised
    PageRank up to a common factor. Links are deduplicated, and self-links are ignored.
    """
    forward = "struct(true AS good, host, target)"
    backward = "struct(false AS good, target AS host, host AS target)"
    edges = materialize(
        links.where("host != target")
        .distinct()
        .selectExpr(f"inline(array({forward}, {backward}))")
    )
    node_keys = ["good", "host"]
    hot_keys = find_hot_keys(edges, ["good", "host"])
    edge_weights = edges.groupBy(*node_keys).agg(
        (config.damping / count("*")).alias("part")
    )
    edges = replace_materialized(
        edges, join_with_hot_keys(edges, edge_weights, node_keys, hot_keys)
    )

    seed_scores = seeds.selectExpr(
        "host", "stack(2, true, double(trust), false, double(distrust)) AS (good, gain)"
    )
    deltas = [
        materialize(
            seed_scores.where("gain > 0")
            .groupBy(*node_keys)
            .agg(F.sum("gain").alias("gain"))
        )
    ]
    while len(deltas) <= config.max_passes and _has_significant_gain(
        deltas[-1], config.tolerance
    ):
        contributions = join_with_hot_keys(
            edges, deltas[-1], node_keys, hot_keys
        ).groupBy("good", col("target").alias("host"))
        deltas.append(materialize(contributions.agg(expr("sum(gain * part) AS gain"))))

    totals = (
        expr(f"round(sum(IF({condition}, gain, 0)), 9)")
        for condition in ("good", "NOT good")
    )
    host_totals = reduce(DataFrame.unionByName, deltas).groupBy("host").agg(*totals)
    scores = materialize(host_totals.toDF("host", "trust", "distrust"))
    discard(edges, *deltas)
    return scores


def _has_significant_gain(deltas: DataFrame, tolerance: float) -> bool:
    return deltas.where(col("gain") >= tolerance).count() > 0


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(str(rule)), rule.verdict != "block", str(rule)),
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())

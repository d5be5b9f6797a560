"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks.

Each source's documents are concatenated in a seeded order, once per allowed epoch, and the resulting
stream is split into blocks. Blocks are allocated to sources shard by shard using the highest-quotient
method, so every shard has an integer quota per source and approximates the target proportions. Each
source contributes the sum of its quotas, and a seeded permutation assigns its blocks to shards. No
document is repeated until all other documents from its source have been used.

Tokens are words delimited by ASCII whitespace. Only one row per source is collected to the driver,
planning shuffles only ids and sizes, and each source is distributed across all tasks regardless of size.
"""

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, cycle, islice
from math import ceil, gcd

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from dimhist.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from dimhist.llm.frames import (
    WORD_PATTERN,
    attach,
    pack_input_columns,
    quoted_col,
    text_or_empty,
    add_exclusive_prefix_sum,
    unpack_input_columns,
)
from dimhist.sources.scratch import materialize

_MAX_BLOCK_TOKENS = 2048
_BLOCKS_PER_SOURCE = 1000
_PLAN_COLUMNS = ["source_size", "target", "taken", "spans"]


@dataclass(frozen=True)
class MixConfig:
    """Source weights, token budget and sharding settings for a mix."""

    # A mapping by source (missing sources get 0), or a list cycled over the sorted sources, null last.
    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0  # Token budget, as a multiple of the total input token count.
    max_epochs: int = (
        3  # Maximum uses per document. The excess is redistributed to other sources by weight.
    )
    shards: int = 16
    # Defaults to 2048, or less if an average source would otherwise get fewer than 1000 blocks.
    block_tokens: int | None = None
    seed: int = 0
    max_sources: int = (
        10_000  # Exceeding this raises, since one row per source is collected to the driver.
    )


@dataclass(frozen=True)
class SourceQuota:
    """The token target and block allocation for one source."""

    source: str | None
    size: int
    target: Fraction
    blocks_through_shard: tuple[
        int, ...
    ]  # Cumulative block quotas for shards 0, 0 to 1, 0 to 2, ...


def allocate_quotas(
    source_sizes: Mapping[str | None, int], config: MixConfig
) -> tuple[int, list[SourceQuota]]:
    """Return the block size in tokens and each source's quota, given the token count per source."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    if isinstance(config.weights, Mapping):
        weights = [config.weights.get(source, 0) for source in sources]
    else:
        weights = list(islice(cycle(config.weights), len(sources)))
    available = [config.max_epochs * source_sizes[source] for source in sources]
    targets = allocate_capped_shares(
        Fraction(config.share) * sum(source_sizes.values()), weights, available
    )

    auto_block_tokens = sum(targets) // (_BLOCKS_PER_SOURCE * max(1, len(sources)))
    block_tokens = config.block_tokens or max(
        1, min(_MAX_BLOCK_TOKENS, auto_block_tokens)
    )
    caps = [ceil(Fraction(tokens, block_tokens)) for tokens in available]
    # Count an exhausted source's partial last block as full, or rounding could drop a small source.
    padded_targets = [
        target if target < tokens else cap * block_tokens
        for target, tokens, cap in zip(targets, available, caps)
    ]
    num_blocks = round(sum(padded_targets) / block_tokens)
    allocations = [
        allocate_sainte_lague(
            num_blocks * (shard + 1) // config.shards, padded_targets, caps
        )
        for shard in range(config.shards)
    ]
    rows = zip(sources, targets, zip(*allocations))
    return block_tokens, [
        SourceQuota(source, source_sizes[source], target, cumulative)
        for source, target, cumulative in rows
    ]


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the mix plan, with one row per input row.

    The columns are ``doc_id``, ``size``, ``source``, ``source_size``, ``target``, ``taken`` and ``spans``.
    ``taken`` counts the row's tokens in the mix, including repeats; its total per source is within about
    one block of ``target``. Each span maps ``tokens`` tokens at document offset ``start`` to offset
    ``place`` in a ``block`` of the source, and to a ``shard``.

    Null or blank text has size 0 and is not sampled. Null sources and ids are treated as ordinary values.
    Duplicate rows count as separate documents, other columns are ignored, and empty input returns no
    rows. The result does not depend on partitioning.
    """
    sized_docs = _with_token_counts(docs, id_column, text_column, source_column)
    return _with_mix_plan(sized_docs.drop("text"), config).select(
        "doc_id", "size", "source", *_PLAN_COLUMNS
    )


def build_mixed_blocks(
    docs: DataFrame,
    config: MixConfig,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Build one row per block planned by ``plan_mix``: ``shard``, ``source``, ``block``, ``tokens``, ``pieces``.

    Pieces are ordered, and each has a ``doc_id``, a ``start`` offset in that document and its ``text``,
    which preserves the whitespace after every token. Only the last block of an exhausted source can be
    partial. Null, blank and duplicate rows are handled as in ``plan_mix``.
    """
    sampled = _with_mix_plan(
        _with_token_counts(docs, id_column, text_column, source_column), config
    ).where("taken > 0")
    tokenized = sampled.withColumn(
        "words", regexp_extract_all("text", lit(rf"{WORD_PATTERN}\s*"), 0)
    )
    spans = tokenized.selectExpr("doc_id", "source", "words", "inline(spans)")
    piece_expr = "struct(doc_id, start, array_join(slice(words, int(start) + 1, int(tokens)), '') AS text) AS piece"
    blocks = spans.selectExpr(
        "shard", "source", "block", "place", "tokens", piece_expr
    ).groupBy("shard", "source", "block")
    sorted_pieces = sort_array(collect_list(struct("place", "piece")))
    return blocks.agg(
        F.sum("tokens").alias("tokens"), sorted_pieces["piece"].alias("pieces")
    )


def resample_documents(
    docs: DataFrame, plan: DataFrame, *, id_column: str = "doc_id"
) -> DataFrame:
    """Repeat each row of ``docs`` as often as the plan samples it, rounded to whole documents.

    At most one document per source is partially sampled. Rows with the same id use their mean copy count.
    """
    copy_counts = plan.groupBy("doc_id").agg(
        expr("int(round(try_divide(sum(taken), sum(size)))) AS copies")
    )
    packed = pack_input_columns(docs, doc_id=quoted_col(id_column).cast("long"))
    sampled = attach(packed, materialize(copy_counts.where("copies > 0")), ["doc_id"])
    return unpack_input_columns(
        sampled.withColumn("copy", expr("explode(sequence(1, copies))"))
    )


def _with_token_counts(
    docs: DataFrame, id_column: str, text_column: str, source_column: str
) -> DataFrame:
    projected = docs.select(
        quoted_col(id_column).cast("long"),
        quoted_col(source_column).cast("string"),
        text_or_empty(text_column),
    )
    return projected.toDF("doc_id", "source", "text").withColumn(
        "size", regexp_count("text", lit(WORD_PATTERN)).cast("long")
    )


def _with_mix_plan(sized_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add the plan columns to rows of ``doc_id``, ``source``, ``size`` and optionally ``text``."""
    sized_docs = materialize(sized_docs)
    source_sizes = dict(
        sized_docs.groupBy("source").sum("size").limit(config.max_sources + 1).collect()
    )
    if len(source_sizes) > config.max_sources:
        raise ValueError(
            f"there are more than max_sources={config.max_sources} sources"
        )
    block_tokens, quotas = allocate_quotas(source_sizes, config)

    df = attach(
        sized_docs,
        sized_docs.sparkSession.createDataFrame(
            _build_quota_table(quotas, config.seed)
        ),
        ["source"],
    )
    df = df.withColumn("draw", xxhash64(lit(config.seed), "doc_id", "size"))
    tiebreakers = [
        name for name in ("doc_id", "size", "text") if name in sized_docs.columns
    ]
    df = add_exclusive_prefix_sum(
        df, "number", "draw", tiebreakers, col("size"), "offset"
    )

    # The row's token range in the source stream for each epoch, clipped to the source's quota.
    ranges_expr = f"""filter(
        transform(sequence(0, {config.max_epochs - 1}), epoch -> struct(
            offset + epoch * source_size AS low, least(offset + epoch * source_size + size, quota * {block_tokens}) AS high)),
        stretch -> stretch.high > stretch.low)"""
    spans_expr = f"""flatten(transform(stretches, stretch ->
        transform(sequence(stretch.low DIV {block_tokens}, (stretch.high - 1) DIV {block_tokens}), block -> struct(
            size(filter(through_shard, held -> held <= (block * stride + shift) % quota)) AS shard,
            block AS block,
            greatest(stretch.low - block * {block_tokens}, 0) AS place,
            greatest(block * {block_tokens}, stretch.low) - stretch.low AS start,
            least((block + 1) * {block_tokens}, stretch.high) - greatest(block * {block_tokens}, stretch.low) AS tokens))))"""
    taken_expr = "aggregate(stretches, 0L, (total, stretch) -> total + stretch.high - stretch.low)"
    df = df.withColumn("stretches", expr(ranges_expr))
    return df.withColumns(
        {"taken": expr(taken_expr), "spans": expr(spans_expr)}
    ).select(*sized_docs.columns, *_PLAN_COLUMNS)


def _build_quota_table(quotas: Sequence[SourceQuota], seed: int) -> pa.Table:
    """Build a lookup table with one row per source. Blocks are permuted by ``(block * stride + shift) % quota``."""
    totals = [quota.blocks_through_shard[-1] for quota in quotas]
    random_values = [
        random.Random(f"{seed}/{quota.source}").getrandbits(24) for quota in quotas
    ]
    strides = [
        next(step for step in count(value) if gcd(step, total or 1) == 1)
        for value, total in zip(random_values, totals)
    ]
    return pa.table(
        {
            "source": pa.array([quota.source for quota in quotas], pa.string()),
            "number": pa.array(range(len(quotas)), pa.int32()),
            "source_size": pa.array([quota.size for quota in quotas], pa.int64()),
            "target": pa.array([float(quota.target) for quota in quotas], pa.float64()),
            "through_shard": pa.array(
                [quota.blocks_through_shard for quota in quotas], pa.list_(pa.int64())
            ),
            "quota": pa.array(totals, pa.int64()),
            "stride": pa.array(strides, pa.int64()),
            "shift": pa.array([value * value for value in random_values], pa.int64()),
        }
    )

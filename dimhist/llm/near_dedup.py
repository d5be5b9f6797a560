"""Find near-duplicate groups with an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Index each document under every (coordinate, value) of its signature. Two signatures that collide
   ``t`` times must share a posting list that is not among either's ``t - 1`` longest, so those are
   skipped and only the rest, the *prefix*, is merged (Li, Lu and Lu, 2008). This prunes the long lists
   caused by boilerplate, and all documents that share too few lists with any other.
3. Assign each remaining document a *leader*: the document in its prefix lists with the most total
   collisions. Followers are linked to their leader and each other in blocks, which resolves a group
   of near-duplicates of any size in linear work.
4. Compare the unresolved candidates that share a prefix list in tiles of two blocks.

Each block counts collisions, verifies links against the full shingle sets, and returns only a spanning
set of links, so no step enumerates all pairs in a group. No list or group size is capped.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    size,
    when,
    xxhash64,
)

from dimhist.llm.frames import (
    attach,
    pack_input_columns,
    quoted_col,
    select_id_and_text,
    unpack_input_columns,
)
from dimhist.llm.minhash import (
    LINK_SCHEMA,
    SKETCH_SCHEMA,
    MinHashConfig,
    link_duplicates_in_block,
    sketch,
)
from dimhist.operators.components import find_roots
from dimhist.operators.joins import join_salted, join_with_hot_keys
from dimhist.operators.skew import find_hot_keys
from dimhist.sources.scratch import discard, materialize, replace_materialized

# Per-document overhead added to the text size, which limits the number of short documents in a block.
_DOCUMENT_BYTES = 4096


def find_near_duplicate_groups(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` for each row.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared as 64-bit hashes.
    Text shorter than a shingle forms a single shingle; long text is never truncated. Rows with null or
    blank text are never linked. Neither are rows with a null id, which are kept and have a null
    component. Duplicate rows produce duplicate results, empty input returns no rows, and other
    columns are ignored. ``block_bytes`` bounds per-task memory and does not affect the result.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    sketches = materialize(texts.mapInArrow(partial(sketch, config), SKETCH_SCHEMA))
    is_eligible = expr("n_shingles > 0 AND doc_id IS NOT NULL")

    shingle_sets = (
        sketches.where(is_eligible)
        .groupBy("content")
        .agg(F.min("doc_id").alias("first"), count("*").alias("rows"))
    )
    duplicate_sets = materialize(shingle_sets.where("rows > 1").drop("rows"))
    node = when(is_eligible, coalesce("first", "doc_id"))
    with_nodes = attach(sketches, duplicate_sets, ["content"], "left").withColumn(
        "node", node
    )

    members = _assign_leaders(
        texts,
        _compute_prefixes(with_nodes.where("node = doc_id"), config.least_matches()),
    )
    leader_links, assignments = _link_within_leader_groups(members, config, block_bytes)
    components = find_roots(
        leader_links.unionByName(
            _link_remaining_candidates(members, assignments, config, block_bytes)
        )
    )
    discard(members, assignments, leader_links)

    labelled = attach(
        with_nodes.select("doc_id", "n_shingles", "node"), components, ["node"], "left"
    )
    result = labelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(root, node, doc_id) AS component_id"
    )
    return result.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that ``find_near_duplicate_groups`` marks as ``kept``, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    groups = find_near_duplicate_groups(
        docs, config, id_column=id_column, text_column=text_column
    )
    id_stats = groups.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    dropped_or_duplicated = materialize(id_stats.where("NOT kept OR rows > 1"))
    packed = pack_input_columns(docs, doc_id=quoted_col(id_column).cast("long"))
    unique_rows = attach(
        packed, dropped_or_duplicated.select("doc_id"), ["doc_id"], "anti"
    )
    duplicate_ids = dropped_or_duplicated.where("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unpack_input_columns(unique_rows)
    duplicate_rows = attach(packed, duplicate_ids, ["doc_id"], "semi").withColumn(
        "text", col("carried")[text_column]
    )
    return unpack_input_columns(
        unique_rows.unionByName(
            duplicate_rows.dropDuplicates(["doc_id", "text"]).drop("text")
        )
    )


def _compute_prefixes(sketches: DataFrame, min_matches: int) -> DataFrame:
    """Compute ``prefix`` and total ``collisions`` for the documents that can reach the match threshold."""
    postings = sketches.select("doc_id", explode("signature").alias("key"))
    list_lengths = (
        postings.groupBy("key").agg(count("*").alias("length")).where("length > 1")
    )
    postings_by_doc = join_salted(postings, list_lengths, ["key"]).groupBy("doc_id")
    doc_lists = postings_by_doc.agg(
        expr("sort_array(collect_set(struct(length, key))) AS lists"),
        expr("sum(length) AS total"),
    )
    prefix_expr = f"slice(lists.key, 1, size(lists) - {min_matches - 1}) AS prefix"
    candidates = doc_lists.where(size("lists") >= min_matches)
    return materialize(
        candidates.selectExpr(
            "doc_id", prefix_expr, "total - size(lists) AS collisions"
        )
    )


def _assign_leaders(texts: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the documents that share a prefix list, with ``leader``, ``prefix``, ``text`` and ``weight``."""
    postings = prefixes.select("doc_id", "collisions", explode("prefix").alias("key"))
    list_stats = postings.groupBy("key").agg(
        expr("max(struct(collisions, doc_id)) AS head"), expr("count(*) AS length")
    )
    postings_by_doc = join_salted(
        postings, list_stats.where("length > 1"), ["key"]
    ).groupBy("doc_id")
    leaders = postings_by_doc.agg(
        expr("max(head).doc_id AS leader"), collect_list("key").alias("prefix")
    )
    candidate_texts = attach(
        texts, prefixes.select("doc_id"), ["doc_id"], "semi"
    ).distinct()
    estimated_bytes = octet_length("text").cast("long") + _DOCUMENT_BYTES
    members = materialize(
        candidate_texts.join(leaders, "doc_id").withColumn("weight", estimated_bytes)
    )
    discard(prefixes)
    return members


def _link_within_leader_groups(
    members: DataFrame, config: MinHashConfig, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the links within each leader's blocks, and each document's resulting ``label`` and ``home``.

    ``home`` identifies a leader group (a leader and its followers) and sorts by block count. Its ``settled``
    followers need not be compared with each other again: they are all connected to the leader or shared a block.
    """
    block_counts = materialize(members.groupBy("leader").agg(_block_count(block_bytes)))
    followers = attach(members, block_counts, ["leader"])
    leaders = attach(
        members.withColumn("leader", col("doc_id")), block_counts, ["leader"]
    )
    df = followers.where("doc_id != leader").withColumn("block", _block_id())
    df = df.unionByName(
        leaders.withColumn("block", expr("explode(sequence(0L, blocks - 1))"))
    )
    df = df.withColumns({"label": col("doc_id"), "is_leader": expr("doc_id = leader")})
    links = materialize(_link_blocks(df, xxhash64("leader", "block"), config))

    connected = links.selectExpr("doc_id", "root AS leader", "root AS label")
    assignments = followers.join(connected, ["doc_id", "leader"], "left").withColumn(
        "label", coalesce("label", "doc_id")
    )
    status_exprs = (
        "struct(blocks, leader) AS home",
        "blocks = 1 OR label = leader AS settled",
    )
    return links, materialize(
        assignments.selectExpr("doc_id", "weight", "prefix", "label", *status_exprs)
    )


def _link_remaining_candidates(
    members: DataFrame, assignments: DataFrame, config: MinHashConfig, block_bytes: int
) -> DataFrame:
    """Find links across leader groups, and links for unresolved documents within their own group.

    A document probes each group with a greater ``home`` that shares one of its prefix lists. All probes of
    a target group (``host``) are batched and compared only with the documents in their lists, so a large
    group is not replicated for each probe.
    """
    postings = assignments.withColumn("key", explode("prefix"))
    doc_columns = ["doc_id", "weight", "label"]
    hot_keys = find_hot_keys(postings, ["key"])
    target_postings = postings.selectExpr(*doc_columns, "home AS host", "key")
    target_keys = target_postings.select("key", "host").distinct()
    cross_group = join_with_hot_keys(
        postings.select(*doc_columns, "home", "key"), target_keys, ["key"], hot_keys
    )
    cross_group = (
        cross_group.where("host > home")
        .groupBy(*doc_columns, "host")
        .agg(collect_set("key").alias("keys"))
    )
    unresolved = assignments.where("NOT settled").selectExpr(
        *doc_columns, "home AS host", "prefix AS keys"
    )
    probes = materialize(cross_group.unionByName(unresolved))
    probe_keys = probes.select("host", explode("keys").alias("key")).distinct()
    target_docs = (
        join_with_hot_keys(
            target_postings, probe_keys, ["host", "key"], hot_keys, "semi"
        )
        .drop("key")
        .distinct()
    )
    probe_docs = probes.selectExpr(*target_docs.columns, "true AS visiting")
    candidates = replace_materialized(
        probes, probe_docs.unionByName(target_docs.withColumn("visiting", lit(False)))
    )

    block_counts = candidates.groupBy("host", "visiting").agg(_block_count(block_bytes))
    other_side_counts = block_counts.selectExpr(
        "host", "NOT visiting AS visiting", "blocks AS other_blocks"
    )
    df = join_salted(
        candidates,
        block_counts.join(other_side_counts, ["host", "visiting"]),
        ["host", "visiting"],
    )
    df = df.join(members.select("doc_id", "text", "prefix"), "doc_id")
    df = df.withColumn(
        "other", expr("explode(sequence(0L, other_blocks - 1))")
    ).withColumn("own", _block_id())
    tile_key = expr(
        "IF(visiting, xxhash64(host, own, other), xxhash64(host, other, own))"
    )
    return _link_blocks(df.withColumn("is_leader", lit(False)), tile_key, config)


def _link_blocks(df: DataFrame, tile_key: Column, config: MinHashConfig) -> DataFrame:
    min_matches = config.least_matches()
    tiles = df.select(
        tile_key.alias("tile"), "doc_id", "text", "prefix", "label", "is_leader"
    ).groupBy("tile")
    return tiles.applyInArrow(
        lambda block: link_duplicates_in_block(config, min_matches, block), LINK_SCHEMA
    )


def _block_count(block_bytes: int) -> Column:
    return least(ceil(F.sum("weight") / block_bytes), count("*")).alias("blocks")


def _block_id() -> Column:
    return pmod(xxhash64("doc_id"), col("blocks"))

"""Entity resolution by spelling variants, typos, key changes and shared attributes.

None of these operators performs an all-pairs comparison within a group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, size, struct

from dimhist.functions.columns import all_not_null, pack_struct, quoted
from dimhist.functions.text import folded
from dimhist.operators.components import connected_components
from dimhist.operators.joins import join_salted, split_by_duplicate_key
from dimhist.operators.presence import Snapshots, find_key_changes
from dimhist.sources.scratch import materialize


def find_spelling_variants(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that differ from another key only in case, surrounding spaces or Unicode normalization.

    Each row includes ``n_rows`` and the ``preferred`` struct: the most frequent spelling in its
    group, with ties going to the smallest value.
    """
    spellings = feed.groupBy(*keys).agg(expr("count(*) AS n_rows"))
    spellings = materialize(
        spellings.withColumn("_folded", struct(*(folded(col(name)) for name in keys)))
    )
    groups = spellings.groupBy("_folded").agg(
        F.min(struct(expr("-n_rows"), pack_struct(keys).alias("spelling")))[
            "spelling"
        ].alias("preferred"),
        expr("count(*) AS _spellings"),
    )
    variants = join_salted(spellings, groups.where("_spellings > 1"), ["_folded"])
    return variants.select(*keys, "n_rows", "preferred")


def find_typo_pairs(
    snapshots: Snapshots, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return member pairs that never share a snapshot and whose keys differ by one edit in ``text_col``.

    The result has the other key columns and the structs ``a`` and ``b`` (``a < b``), each holding
    ``text`` and ``n_snapshots``. Each string is indexed by itself and its single-character deletions
    (symmetric delete). The join only matches strings at edit distance 1, so the cost does not
    depend on how many members share the other key columns.
    """
    other_keys = [name for name in keys if name != text_col]
    members = snapshots.attendance(keys).where(
        all_not_null(keys) & (size("seen") < snapshots.count)
    )
    members = materialize(
        members.select(
            *other_keys, expr(f"struct({quoted(text_col)} AS text, seen) AS _member")
        )
    )
    members, _ = split_by_duplicate_key(members, other_keys)

    deletions = members.where("_member.text != ''").selectExpr(
        "*", "explode(sequence(1, length(_member.text))) AS _cut"
    )
    deletion_hash = (
        "xxhash64(concat(left(_member.text, _cut - 1), substr(_member.text, _cut + 1)))"
    )
    deletions = deletions.withColumn("_remainder", expr(deletion_hash))
    originals = members.withColumns(
        {"_cut": lit(0), "_remainder": expr("xxhash64(_member.text)")}
    )
    # A substitution matches after deleting the same position in both strings; an insertion matches the other
    # string's original (_cut = 0). In a run of repeated characters, only the first counts as an insertion.
    is_run_start = (
        "_cut = 1 OR substr(_member.text, _cut, 1) != substr(_member.text, _cut - 1, 1)"
    )
    probe_df = deletions.withColumn(
        "_cut", expr(f"explode(IF({is_run_start}, array(_cut, 0), array(_cut)))")
    )
    index_df = deletions.unionByName(originals).withColumnRenamed("_member", "_other")
    pairs = probe_df.join(index_df, ["_remainder", "_cut", *other_keys]).where(
        """(_cut = 0 OR _member.text < _other.text)
        AND NOT arrays_overlap(_member.seen, _other.seen)
        AND levenshtein(_member.text, _other.text, 1) = 1"""
    )
    left, right = (
        f"struct({side}.text, size({side}.seen) AS n_snapshots)"
        for side in ("_member", "_other")
    )
    return pairs.select(
        *other_keys,
        expr(f"least({left}, {right}) AS a"),
        expr(f"greatest({left}, {right}) AS b"),
    )


def find_identity_chains(
    snapshots: Snapshots, keys: Sequence[str], mutable_keys: Sequence[str]
) -> DataFrame:
    """Return the connected components of members, with an edge wherever a key change replaced one with another."""
    presence = materialize(snapshots.attendance(keys).where(all_not_null(keys)))
    edges = find_key_changes(presence, keys, snapshots.count, mutable_keys).select(
        "leaver", "joiner"
    )
    return connected_components(presence.select(pack_struct(keys)), edges)


def cluster_by_shared_attributes(
    df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return the connected components of ``key`` values, linking rows whose ``attributes`` are all equal and non-null.

    Each key is linked only to the minimum key with the same attribute values, which gives the same
    components as linking all pairs.
    """
    keyed_df = df.where(isnotnull(key))
    complete_df = keyed_df.where(all_not_null(attributes)).select(key, *attributes)
    key_bounds = complete_df.groupBy(*attributes).agg(
        F.min(key).alias("_hub"), F.max(key).alias("_greatest")
    )
    edges = join_salted(
        complete_df, key_bounds.where("_hub != _greatest"), attributes
    ).select(key, "_hub")
    return connected_components(keyed_df.select(key).distinct(), edges)

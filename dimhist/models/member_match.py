"""Record linkage between members that left a feed and members that joined it, when several attributes changed.

There are no labelled matches, so the model is trained with negative sampling. The candidate search that
pairs a snapshot's leavers with its joiners also pairs them with a similarly sized sample of retained
members (decoys). Decoys coexisted with the leavers, so they are known non-matches and measure how often
each agreement pattern occurs by chance. Any excess among the real candidates is attributed to true
matches, and a logistic regression smooths the estimate across patterns.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    nvl,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from dimhist.functions.columns import all_not_null, null_safe_hash, pack_struct
from dimhist.models.logistic import fit_logistic_regression
from dimhist.operators.dedupe import dedupe
from dimhist.operators.joins import join_salted, join_with_hot_keys
from dimhist.operators.numbering import number_sorted
from dimhist.operators.presence import Snapshots
from dimhist.operators.sequences import OrderedGroups, group_and_order, last_non_null
from dimhist.operators.sizing import (
    repartition_by_keys,
    split_by_hot_keys,
    estimate_task_count,
)
from dimhist.operators.skew import find_hot_keys
from dimhist.sources.scratch import discard, materialize

# Broadcast an attribute's rarity lookup if it has at most this many distinct values.
_MAX_BROADCAST_VALUES = 100_000


def match_members(
    snapshots: Snapshots,
    keys: Sequence[str],
    attributes: dict[str, Column],
    measure: Column,
    blocking_keys: Sequence[Sequence[str]],
    compare: Callable[[Column, Column], Sequence[Column]],
    threshold: float = 0.5,
) -> DataFrame:
    """Return each ``leaver``'s most likely ``joiner`` per ``snapshot``, with a ``probability`` and ``proposed`` flag.

    ``attributes`` and the numeric ``measure`` are expressions over a member's row. Candidates come from
    sorted-neighbourhood blocking: members that agree on every attribute of one of the ``blocking_keys`` are
    sorted by the measure and paired with the nearest member of the other side in both directions. The
    candidate count is therefore linear in the number of members, regardless of block size. Agreement on a
    rarer value carries more weight. ``compare`` builds extra low-cardinality features from two structs of
    the attributes and ``measure``.

    Proposed pairs meet ``threshold`` and are one-to-one. Leavers with no candidates are omitted.
    """
    members = _select_members_to_match(
        snapshots, keys, attributes | {"measure": measure}
    )
    member_attributes = members.drop("_member")
    leavers = _leavers_with_rarity(member_attributes, list(attributes))
    search_df = leavers.unionByName(
        member_attributes.where("_role != 'leaver'"), allowMissingColumns=True
    )

    agreements = [col("_gone")[name] == col("_traits")[name] for name in attributes]
    rarity = sum(
        when(is_equal, col("_rarity")[index]).otherwise(0)
        for index, is_equal in enumerate(agreements)
    )
    features = [*agreements, F.round(rarity), *compare(col("_gone"), col("_traits"))]
    feature_names = [f"_feature_{index}" for index in range(len(features))]
    feature_cols = [
        nvl(feature.cast("double"), lit(0.0)).alias(name)
        for feature, name in zip(features, feature_names)
    ]
    # Compute features and deduplicate in the task that generates each pair, to avoid shuffling its attributes.
    candidate_dfs = (
        candidates.select("_anchor", "_old", "_new", "_decoy", *feature_cols)
        .distinct()
        .drop("_anchor")
        for anchor, key_group in _group_blocks_by_anchor(blocking_keys).items()
        for candidates in _generate_candidate_pairs(search_df, anchor, key_group)
    )
    pairs = materialize(
        repartition_by_keys(
            reduce(DataFrame.union, candidate_dfs),
            ["_old"],
            estimate_task_count(members, len(blocking_keys)),
        ).distinct()
    )
    discard(leavers)

    pattern_counts = pairs.groupBy(*feature_names).agg(
        expr("greatest(count_if(NOT _decoy) - count_if(_decoy), 0) AS n_yes"),
        expr("count_if(_decoy) AS n_no"),
    )
    probability = fit_logistic_regression(
        pattern_counts, [col(name) for name in feature_names]
    ).alias("probability")
    best_per_leaver = materialize(
        dedupe(
            pairs.where("NOT _decoy").select("_old", "_new", probability),
            ["_old"],
            ["probability"],
        )
    )
    best_per_joiner = dedupe(best_per_leaver, ["_new"], ["probability"]).selectExpr(
        "_new", "_old AS _chosen"
    )
    leaver_keys = members.where("_role = 'leaver'").selectExpr(
        "_id AS _old", "snapshot", "_member AS leaver"
    )
    joiner_keys = (
        members.where("_role = 'joiner'")
        .selectExpr("_id AS _new", "_member AS joiner")
        .join(best_per_joiner, "_new")
    )
    is_proposed = (col("_old") == col("_chosen")) & (col("probability") >= threshold)
    matches = join_salted(best_per_leaver, joiner_keys, ["_new"]).join(
        leaver_keys, "_old"
    )
    return matches.select(
        "snapshot", "leaver", "joiner", "probability", is_proposed.alias("proposed")
    )


def _select_members_to_match(
    snapshots: Snapshots, keys: Sequence[str], attributes: dict[str, Column]
) -> DataFrame:
    """Return each snapshot's leavers, joiners and about one decoy per joiner, with ``_traits`` from their nearest row.

    ``_id`` is assigned in key order, so it can replace the keys as a tie-breaker.
    """
    deduped = dedupe(
        snapshots.rows.where(all_not_null(keys)), [*keys, "snapshot"], deal_by=keys
    )
    member_window = Window.partitionBy(*keys).orderBy("snapshot")
    in_previous = lag("snapshot").over(member_window).eqNullSafe(col("snapshot") - 1)
    in_next = (
        lead("snapshot", default=snapshots.count + 1).over(member_window)
        == col("snapshot") + 1
    )
    presence = materialize(
        deduped.withColumns({"_stayed": in_previous, "_stays_on": in_next})
    )

    sample_rates = presence.groupBy("snapshot").agg(
        expr("try_divide(count_if(NOT _stayed), count_if(_stayed)) AS _share")
    )
    hash_fraction = pmod(null_safe_hash([*keys, "snapshot"]), lit(1 << 30)) / (1 << 30)
    current_role = when(expr("NOT _stayed AND snapshot > 1"), "joiner").when(
        hash_fraction < col("_share"), "decoy"
    )
    roles = explode(array(current_role, when(~col("_stays_on"), "leaver")))
    events = (
        presence.join(broadcast(sample_rates), "snapshot")
        .withColumn("_role", roles)
        .where("_role IS NOT NULL")
    )
    sort_cols = [*keys, "snapshot", "_role"]
    n_tasks = estimate_task_count(events)
    partitioned = (
        events.repartitionByRange(n_tasks, *sort_cols)
        if n_tasks
        else events.repartitionByRange(*sort_cols)
    )
    sorted_members = partitioned.sortWithinPartitions(*sort_cols).select(
        pack_struct(keys).alias("_member"),
        expr("snapshot + int(_role = 'leaver') AS snapshot"),
        "_role",
        struct(*(value.alias(name) for name, value in attributes.items())).alias(
            "_traits"
        ),
    )
    members = number_sorted(sorted_members, "_id")
    discard(presence)
    return members


def _leavers_with_rarity(members: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the leavers with ``_rarity``, the negative log relative frequency of each attribute value among members.

    Rarity is only used where a pair agrees, so it is not needed on the other side.
    """
    hashes = {
        f"_value_{index}": xxhash64(col("_traits")[name])
        for index, name in enumerate(attributes)
    }
    values = members.select(
        posexplode(array(*hashes.values())).alias("_trait", "_value")
    )
    rarities = materialize(
        values.groupBy("_trait", "_value").agg(
            expr(f"ln({members.count()} / count(*)) AS _nats")
        )
    )
    cardinalities = dict(rarities.groupBy("_trait").count().collect())
    enriched = leavers = members.where("_role = 'leaver'").withColumns(hashes)
    for index, hash_col in enumerate(hashes):
        lookup = rarities.where(f"_trait = {index}").selectExpr(
            f"_value AS {hash_col}", f"_nats AS {hash_col}_nats"
        )
        if cardinalities.get(index, 0) <= _MAX_BROADCAST_VALUES:
            enriched = enriched.join(broadcast(lookup), hash_col)
        else:
            enriched = join_with_hot_keys(
                enriched, lookup, [hash_col], find_hot_keys(leavers, [hash_col])
            )
    rarity = array(*(f"{hash_col}_nats" for hash_col in hashes))
    result = materialize(enriched.select(*members.columns, rarity.alias("_rarity")))
    discard(rarities)
    return result


def _group_blocks_by_anchor(
    blocking_keys: Sequence[Sequence[str]],
) -> dict[str, list[Sequence[str]]]:
    """Greedily group blocking keys by a shared attribute, the anchor."""
    groups = {}
    while blocking_keys:
        [(anchor, _)] = Counter(
            name for key in blocking_keys for name in key
        ).most_common(1)
        groups[anchor] = [key for key in blocking_keys if anchor in key]
        blocking_keys = [key for key in blocking_keys if anchor not in key]
    return groups


def _generate_candidate_pairs(
    members: DataFrame, anchor: str, blocking_keys: Sequence[Sequence[str]]
) -> list[DataFrame]:
    """Pair leavers (``_old``) with neighbouring joiners or decoys (``_new``) in each block. Pairs may repeat.

    Every blocking key includes ``anchor``, so one shuffle on it covers all blocks and both sort directions.
    Members with a hot anchor value are searched per block, and their pairs form a second DataFrame.
    """
    block_hashes = ", ".join(
        f"xxhash64({i}, snapshot, _traits.{', _traits.'.join(key)})"
        for i, key in enumerate(blocking_keys)
    )

    def explode_blocks(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("_block", expr(f"explode(array({block_hashes}))"))
        return exploded.withColumn("_way", expr("explode(array(1, -1))")).selectExpr(
            "xxhash64(_block, _way) AS _line",
            "_anchor",
            "_way * _traits.measure AS _place",
            "_id",
            "_role",
            "struct(_id, _traits, _rarity) AS _self",
        )

    def pair_neighbours(groups: OrderedGroups) -> DataFrame:
        roles = ("leaver", "joiner", "decoy")
        nearest = groups.scan(
            **{
                role: last_non_null(expr(f"IF(_role = '{role}', _self, NULL)"))
                for role in roles
            }
        ).rows
        decoy_flags = expr(
            "explode(IF(_role = 'leaver', array(false, true), array(_role = 'decoy')))"
        )
        pairs = nearest.where("leaver IS NOT NULL").withColumn("_decoy", decoy_flags)
        pairs = pairs.withColumn("_other", expr("IF(_decoy, decoy, joiner)")).where(
            "_other IS NOT NULL"
        )
        leaver_cols = [
            "leaver._id AS _old",
            "leaver._traits AS _gone",
            "leaver._rarity",
        ]
        return pairs.selectExpr(
            "_anchor", "_decoy", *leaver_cols, "_other._id AS _new", "_other._traits"
        )

    n_tasks = estimate_task_count(members, 2 * len(blocking_keys))
    with_anchor = members.withColumn(
        "_anchor", xxhash64("snapshot", col("_traits")[anchor])
    )
    regular_df, hot_df = split_by_hot_keys(with_anchor, ["_anchor"], n_tasks)
    partition_cols = ["_line", "_anchor"]
    sort_cols = ["_place", "_id"]
    return [
        pair_neighbours(
            OrderedGroups(
                explode_blocks(repartition_by_keys(regular_df, ["_anchor"], n_tasks)),
                partition_cols,
                sort_cols,
            )
        ),
        pair_neighbours(
            group_and_order(explode_blocks(hot_df), partition_cols, sort_cols)
        ),
    ]

"""Linear-time resolution of large near-duplicate groups, avoiding pairwise comparison of their members.

A few members of each group are sampled as pivots (``witnesses``), and the n-grams found in most of them form the
consensus set C. Suppose a text is missing m of those n-grams and has e extra ones. Two texts then have an intersection
of at least |C| - m1 - m2 and a union of at most |C| + e1 + e2. So all texts with m + t * e <= (1 - t) * |C| / 2 have a
pairwise Jaccard similarity of at least t. These texts form the group's core.

The bound holds for any set C, so the choice of pivots affects only how many comparisons are skipped, never which texts
are linked. Members outside the core are still verified against all their candidates.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractflow.llm.corpus import DOC_KEY_ARROW_TYPE, DOC_KEY_BYTES, DOC_KEY_TYPE
from contractflow.llm.minhash import NgramSets, SimilarityConfig
from contractflow.llm.scratch import (
    broadcast_if_small,
    materialize_lookup,
    save,
    save_and_sum,
)

WITNESSES = 9
TEXTS_PER_SHARE = 128

# Takes the n-gram sets (pivots first), the number of pivots and the threshold. Returns a mask of the core texts.
CoreRule = Callable[[NgramSets, int, Fraction], np.ndarray]


def all_linked(sets: NgramSets, witnesses: int, threshold: Fraction) -> np.ndarray:
    """Return a mask of the texts close enough to the consensus set that every pair meets the threshold."""
    consensus = 2 * sets.holders(sets.owners < witnesses) > witnesses
    consensus_size = int(consensus.sum())
    intersection_sizes = sets.count_among(consensus)
    distances = (consensus_size - intersection_sizes) * threshold.denominator + (
        sets.sizes - intersection_sizes
    ) * threshold.numerator
    return (
        2 * distances <= (threshold.denominator - threshold.numerator) * consensus_size
    )


def all_connected(sets: NgramSets, witnesses: int, threshold: Fraction) -> np.ndarray:
    """Return a mask of the texts within two hops of the highest-degree pivot.

    This gives a larger core, for use when edge counts are not needed.
    """
    intersection_sizes = np.array(
        [
            sets.count_among(sets.holders(sets.owners == pivot) > 0)
            for pivot in range(witnesses)
        ]
    )
    union_sizes = sets.sizes[:witnesses, None] + sets.sizes - intersection_sizes
    adjacency = (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    pivot_adjacency = adjacency[:, :witnesses]
    return adjacency[pivot_adjacency[pivot_adjacency.sum(axis=1).argmax()]].any(axis=0)


def find_cores(
    members_df: DataFrame,
    texts_df: DataFrame,
    similarity: SimilarityConfig,
    rule: CoreRule,
    max_weight: int,
) -> DataFrame:
    """Return ``doc`` and ``home`` for the core members of each ``home`` group whose weight exceeds ``max_weight``.

    Each such group is split into shards of roughly ``max_weight`` at most, with the pivots replicated to every shard.
    """
    group_stats_df = members_df.groupBy("home").agg(
        F.expr("count(*) AS size"), F.expr("sum(weight) AS weight")
    )
    num_shards_expr = f"ceil(greatest(size / {TEXTS_PER_SHARE}, least(weight / {max_weight}, size / {WITNESSES}))) AS shares"
    large_groups_df = group_stats_df.filter(
        f"weight > {max_weight} AND size > {WITNESSES}"
    )
    shard_counts_df, num_groups = save_and_sum(
        large_groups_df.selectExpr("home", num_shards_expr), "1"
    )
    if not num_groups:
        return members_df.select("doc", "home").filter("false")

    members_df = members_df.join(
        broadcast_if_small(shard_counts_df, 24 * num_groups), "home"
    )
    bucketed_df = members_df.selectExpr(
        "doc", "home", "shares", f"pmod(xxhash64(doc, home), {WITNESSES}) AS seat"
    )
    pivots_df = bucketed_df.groupBy("home", "shares", "seat").agg(
        F.expr("min_by(doc, xxhash64(doc)) AS doc")
    )
    pivots_and_members_df = pivots_df.unionByName(
        bucketed_df.drop("seat"), allowMissingColumns=True
    )
    group_texts_df = texts_df.join(
        materialize_lookup(pivots_and_members_df, DOC_KEY_BYTES + 24), "doc"
    ).dropDuplicates(["doc", "seat"])
    shard_expr = "explode(if(seat IS NULL, array(pmod(xxhash64(doc), shares)), sequence(0L, shares - 1))) AS share"

    def select_core_members(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("seat")
        num_pivots = shard.num_rows - shard["seat"].null_count
        in_core = rule(
            NgramSets.of(shard["text"].combine_chunks(), similarity.n),
            num_pivots,
            similarity.exact_threshold,
        )
        core = shard[num_pivots:].filter(in_core[num_pivots:])
        return pa.table(
            {"doc": core["doc"].cast(DOC_KEY_ARROW_TYPE), "home": core["home"]}
        )

    shards = group_texts_df.selectExpr(
        "doc", "home", "seat", "text", shard_expr
    ).groupBy("home", "share")
    return save(
        shards.applyInArrow(select_core_members, f"doc {DOC_KEY_TYPE}, home long")
    )

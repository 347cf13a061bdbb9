"""Near-duplicate detection: a self-join on the Jaccard similarity of word n-grams, using MinHash LSH.

Texts with identical words are deduplicated first. The rest are shuffled by band hash, and every pair that shares a
hash is verified once against the full n-gram sets. Pairs are never materialized as rows: candidates are compared in
tiles of bounded size, and each tile emits a link count per text plus one edge that keeps its cluster connected.

Near duplicates share most of their bands and would be compared again in each. To avoid this, every text is assigned
a home bucket, keyed by the text with the largest total bucket size among those it shares a band with. Pairs with the
same home bucket are verified there, and only the rest in their first shared band. In a large home bucket, most pairs
are proven similar without a direct comparison; see ``crowds``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contractflow.llm import crowds
from contractflow.llm.arrays import Words, factorize, iter_text_blocks
from contractflow.llm.corpus import (
    DOC_KEY_EXPR,
    DOC_KEY_ARROW_TYPE,
    DOC_KEY_BYTES,
    DOC_KEY_TYPE,
    UTF8_TEXT_EXPR,
    drop_marked_duplicates,
    to_external_id,
)
from contractflow.llm.minhash import Banding, NgramSets, SimilarityConfig, hash_shingles
from contractflow.llm.scratch import materialize_lookup, save, with_small_batches
from contractflow.operators.graph import connected_components

# Approximate limits for one side of a tile, in texts and in bytes, whichever is reached first.
TILE_TEXTS = 512
TILE_BYTES = 1 << 21

_BLOCK_BYTES = 1 << 20
_NGRAMS_PER_MATMUL = 4096
_HOME_BAND = -1


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (its cluster) and ``n_links`` (the number of other rows linked to it).

    A cluster is a connected component of linked documents, identified by its smallest id. Lightly edited copies of
    a text take linear time regardless of their number. Each heavily edited copy is compared with all its candidates,
    with the work distributed across many tasks.

    Texts of fewer than ``n`` words are linked only if their words are identical, so null, empty and blank texts form
    one cluster. Long texts are not truncated. Duplicate rows are linked to each other, and a null id sorts first.
    Other columns are ignored, and empty input returns no rows.
    """
    id_exprs = (
        f"{to_external_id('doc.id')} AS doc_id",
        f"{to_external_id('root.id')} AS class_id",
    )
    return _build_clusters(docs, similarity, crowds.all_linked).selectExpr(
        *id_exprs, "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, with all its columns. See ``cluster_near_duplicates``."""
    linked = _build_clusters(docs, similarity, crowds.all_connected).filter(
        "n_links > 0"
    )
    return drop_marked_duplicates(docs, linked.selectExpr("doc", "doc = root AS kept"))


def _build_clusters(
    docs: DataFrame, similarity: SimilarityConfig, core_rule: crowds.CoreRule
) -> DataFrame:
    """Return each row's ``doc``, ``root`` and ``n_links``. Members of a core are treated as pairwise linked."""
    texts = with_small_batches(docs).selectExpr(
        f"{DOC_KEY_EXPR} AS doc", f"{UTF8_TEXT_EXPR} AS text"
    )
    signatures = save(_compute_signatures(texts, similarity))
    deduplicated = signatures.groupBy("words").agg(
        F.expr("min(doc) AS doc"),
        F.expr("count(*) AS copies"),
        F.expr(f"greatest(max(size), {TILE_BYTES // TILE_TEXTS}) AS weight"),
        F.expr("any_value(bands) AS bands"),
    )
    deduplicated = save(deduplicated)

    postings = _find_shared_postings(deduplicated)
    home_buckets = _assign_home_buckets(postings)
    cores = crowds.find_cores(home_buckets, texts, similarity, core_rule, TILE_BYTES)
    tiles = _assign_tiles(
        _build_candidate_groups(postings, home_buckets, cores), deduplicated, texts
    )
    edges = save(
        _verified(tiles, similarity).unionByName(_build_core_edges(cores, deduplicated))
    )
    roots = connected_components(edges.select("doc", "partner")).withColumnRenamed(
        "node", "doc"
    )
    degrees = edges.groupBy("doc").agg(F.expr("sum(links) AS links"))
    clusters = (
        deduplicated.join(degrees, "doc", "left")
        .filter("copies > 1 OR links > 0")
        .join(roots, "doc", "left")
        .selectExpr(
            "words",
            "coalesce(root, doc) AS root",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    assignments = signatures.join(
        materialize_lookup(clusters, DOC_KEY_BYTES + 32), "words", "left"
    )
    return assignments.selectExpr(
        "doc", "coalesce(root, doc) AS root", "coalesce(n_links, 0) AS n_links"
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's size in bytes, a 128-bit digest of its ``words`` and the hashes of its ``bands``."""
    banding = Banding.for_recall(
        similarity.threshold, similarity.recall, similarity.max_hashes
    )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            words = Words.of(block["text"])
            digests = [
                xxhash.xxh3_128_digest(text)
                for text in np.split(words.hashes, np.cumsum(words.counts)[:-1])
            ]
            band_keys = banding.keys(*hash_shingles(words, similarity.n)).ravel()
            bands = pa.FixedSizeListArray.from_arrays(band_keys, banding.bands).cast(
                pa.list_(pa.int64())
            )
            yield pa.record_batch(
                {
                    "doc": block["doc"],
                    "size": block["size"],
                    "words": digests,
                    "bands": bands,
                }
            )

    texts_with_size = texts.withColumn("size", F.octet_length("text"))
    return texts_with_size.mapInArrow(
        hash_batches, f"doc {DOC_KEY_TYPE}, size int, words binary, bands array<long>"
    )


def _find_shared_postings(deduplicated: DataFrame) -> DataFrame:
    """Return each text's ``band`` and ``key`` for its non-singleton buckets. ``reach`` is their total size."""
    postings = deduplicated.selectExpr(
        "doc", "weight", "posexplode(bands) AS (band, key)"
    )
    shared = postings.join(
        materialize_lookup(postings.groupBy("key").count().filter("count > 1"), 24),
        "key",
    )
    return save(
        shared.withColumn("reach", F.sum("count").over(Window.partitionBy("doc"))).drop(
            "count"
        )
    )


def _assign_home_buckets(postings: DataFrame) -> DataFrame:
    """Return each text's ``home`` bucket and that bucket's ``reach``.

    Ranking by reach prevents an outlier from splitting a large group of near duplicates.
    """
    hubs = materialize_lookup(
        postings.groupBy("key").agg(F.expr("max(struct(reach, doc)) AS hub")),
        DOC_KEY_BYTES + 24,
    )
    home_buckets = (
        postings.join(hubs, "key")
        .groupBy("doc", "weight")
        .agg(F.expr("max(hub) AS hub"))
    )
    return save(
        home_buckets.selectExpr(
            "doc", "weight", "hub.reach", "xxhash64(hub.doc) AS home"
        )
    )


def _build_core_edges(cores: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Build the edges and link counts that verifying all pairs in each core would produce."""
    members = cores.join(deduplicated.select("doc", "copies"), "doc")
    totals = members.groupBy("home").agg(
        F.expr("min(doc) AS partner"), F.expr("sum(copies) AS total")
    )
    return members.join(
        materialize_lookup(totals, DOC_KEY_BYTES + 16), "home"
    ).selectExpr("doc", "partner", "total - copies AS links")


def _build_candidate_groups(
    postings: DataFrame, home_buckets: DataFrame, cores: DataFrame
) -> DataFrame:
    """Return each text's comparison groups: its home bucket, and its LSH buckets that span multiple home buckets.

    Groups are keyed by ``band`` and ``key``. ``settled`` marks texts that need no further comparison with each other:
    the core of a home bucket or, in an LSH bucket, the texts from the home bucket with the highest ``reach``.
    """
    with_home = postings.drop("weight", "reach").join(
        materialize_lookup(home_buckets, DOC_KEY_BYTES + 24), "doc"
    )
    buckets = with_home.groupBy("key").agg(
        F.expr("max_by(home, reach) AS host"), F.expr("min(home) != max(home) AS mixed")
    )
    lsh_rows = with_home.join(
        materialize_lookup(buckets.filter("mixed").drop("mixed"), 24), "key"
    )
    home_rows = home_buckets.join(
        cores.selectExpr("doc", "true AS in_core"), "doc", "left"
    ).selectExpr(
        "doc",
        "weight",
        "home",
        f"{_HOME_BAND} AS band",
        "home AS key",
        "in_core IS NOT NULL AS settled",
    )
    return save(
        home_rows.union(
            lsh_rows.selectExpr(
                "doc", "weight", "home", "band", "key", "home = host AS settled"
            )
        )
    )


def _assign_tiles(
    candidates: DataFrame, deduplicated: DataFrame, texts: DataFrame
) -> DataFrame:
    """Split each group into parts and replicate each text to every tile (pair of parts) that includes its part.

    Parts holding ``settled`` texts are numbered last and are never paired with each other.
    """

    def part_count_expr(predicate: str) -> str:
        return f"least(count_if({predicate}), ceil(sum(if({predicate}, weight, 0)) / {TILE_BYTES}))"

    groups = candidates.groupBy("band", "key").agg(
        F.expr("count(*) AS members"),
        F.expr(f"{part_count_expr('NOT settled')} AS open_parts"),
        F.expr(f"{part_count_expr('settled')} AS settled_parts"),
    )
    assignments = candidates.join(
        materialize_lookup(groups.filter("members > 1 AND open_parts > 0"), 48),
        ["band", "key"],
    ).selectExpr(
        "doc",
        "home",
        "band",
        "key",
        "if(settled, open_parts, 0) + pmod(xxhash64(doc), if(settled, settled_parts, open_parts)) AS part",
        "open_parts + if(settled, 0, settled_parts) AS partners",
    )
    # Each text has one assignment in its home bucket and at most one per band.
    assignments = assignments.groupBy("doc", "home").agg(
        F.expr("collect_list(struct(band, key, part, partners)) AS seats")
    )
    assignments = assignments.join(deduplicated.select("doc", "copies", "bands"), "doc")
    assigned_texts = texts.join(
        materialize_lookup(assignments, "96 + 8 * size(bands) + 48 * size(seats)"),
        "doc",
    ).dropDuplicates(["doc"])
    return (
        assigned_texts.selectExpr("* EXCEPT (seats)", "inline(seats)")
        .selectExpr("*", "explode(sequence(0L, partners - 1)) AS other")
        .selectExpr(
            "* EXCEPT (partners, other)",
            "least(part, other) AS low",
            "greatest(part, other) AS high",
        )
    )


def _verified(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    threshold = similarity.exact_threshold

    def verify_tile(tile: pa.Table) -> pa.Table:
        first, second = _get_candidate_pairs(tile)
        if len(first):
            intersection, union = _compute_overlaps(
                tile["text"].combine_chunks(), first, second, similarity.n
            )
            is_similar = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            first = first[is_similar]
            second = second[is_similar]
        copies = tile["copies"].to_numpy()
        size = tile.num_rows
        degrees = (
            np.bincount(first, copies[second], size)
            + np.bincount(second, copies[first], size)
        ).astype(np.int64)
        docs = tile["doc"].cast(DOC_KEY_ARROW_TYPE)
        linked_rows = np.flatnonzero(degrees)
        roots = docs.take(_find_component_roots(first, second, size)[linked_rows])
        return pa.table(
            {
                "doc": docs.take(linked_rows),
                "partner": roots,
                "links": degrees[linked_rows],
            }
        )

    schema = f"doc {DOC_KEY_TYPE}, partner {DOC_KEY_TYPE}, links long"
    grouped_tiles = tiles.withColumn("id", F.col("doc.id")).groupBy(
        "band", "key", "low", "high"
    )
    return grouped_tiles.applyInArrow(
        lambda tile: verify_tile(tile.sort_by("id")), schema
    )


def _get_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the candidate pairs that only this tile is responsible for verifying."""
    band, low, high = (tile[name][0].as_py() for name in ("band", "low", "high"))
    part = tile["part"].to_numpy()
    home = tile["home"].to_numpy()
    left = np.flatnonzero(part == low)
    right = np.flatnonzero(part == high)
    keys = (
        tile["bands"].combine_chunks().flatten().to_numpy().reshape(tile.num_rows, -1)
    )
    if band == _HOME_BAND:
        is_candidate = (keys[left, None] == keys[right]).any(axis=2)
    else:
        is_candidate = (home[left, None] != home[right]) & ~(
            keys[left, None, :band] == keys[right, :band]
        ).any(axis=2)
    first, second = np.nonzero(
        np.triu(is_candidate, 1) if low == high else is_candidate
    )
    return left[first], right[second]


def _compute_overlaps(
    texts: pa.Array, first: np.ndarray, second: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the intersection and union sizes of each pair's n-gram sets by multiplying incidence matrices."""
    sets = NgramSets.of(texts, n)
    is_shared = np.bincount(sets.grams) > 1
    columns = (np.cumsum(is_shared) - 1)[sets.grams[is_shared[sets.grams]]]
    rows = sets.owners[is_shared[sets.grams]]
    (left, left_codes), (right, right_codes) = factorize(first), factorize(second)
    intersection = np.zeros(len(first), np.int64)
    num_columns = int(is_shared.sum())
    for start in range(0, num_columns, _NGRAMS_PER_MATMUL):
        batch = slice(*np.searchsorted(columns, [start, start + _NGRAMS_PER_MATMUL]))
        incidence = np.zeros(
            (len(texts), min(_NGRAMS_PER_MATMUL, num_columns - start)), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        intersection += (incidence[left] @ incidence[right].T)[
            left_codes, right_codes
        ].astype(np.int64)
    return intersection, sets.sizes[first] + sets.sizes[second] - intersection


def _find_component_roots(
    first: np.ndarray, second: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each row of a tile, the smallest row index in its connected component."""
    roots = np.arange(size)
    while not np.array_equal(roots[first], roots[second]):
        np.minimum.at(roots, first, roots[second])
        np.minimum.at(roots, second, roots[first])
        roots = roots[roots]
    return roots

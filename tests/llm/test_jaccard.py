from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from contractflow.llm import crowds, jaccard, queries
from contractflow.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from contractflow.llm.minhash import Banding, NgramSets, SimilarityConfig
from tests.llm.corpora import (
    apply_random_edits,
    make_docs_df,
    id_order,
    make_edge_case_docs,
    make_random_text,
    read_stored_docs,
    to_row_counter,
)


def brute_force_classes(docs):
    """Return each row's id, cluster representative, and degree in the similarity graph."""
    tokenized = [(text or "").lower().split() for _, text in docs]
    ngram_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in tokenized
    ]
    clusters = [{row} for row in range(len(docs))]
    degrees = Counter()
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(ngram_sets[a] & ngram_sets[b])
        if 5 * overlap >= 4 * (len(ngram_sets[a]) + len(ngram_sets[b]) - overlap):
            degrees.update((a, b))
            for row in (merged := clusters[a] | clusters[b]):
                clusters[row] = merged
    representatives = [
        min((docs[row] for row in cluster), key=lambda doc: id_order(doc[0]))
        for cluster in clusters
    ]
    return [
        (doc_id, representatives[row], degrees[row])
        for row, (doc_id, _) in enumerate(docs)
    ]


def expected_classes(docs):
    return Counter(
        (doc_id, representative[0], degree)
        for doc_id, representative, degree in brute_force_classes(docs)
    )


def make_near_duplicate_docs():
    """Build a dense cluster, a chain of overlapping texts, duplicates, and pairs at and just below 0.8 similarity."""
    base_text = make_random_text(1, 200)
    chain_words = make_random_text(2, 900).split()
    unique_words = [f"n{i}" for i in range(300)]
    return [
        *((1000 - n, apply_random_edits(base_text, n, n % 7)) for n in range(70)),
        *(
            (2000 + 37 * n % 60, " ".join(chain_words[12 * n : 12 * n + 150]))
            for n in range(60)
        ),
        (3000, base_text.upper().replace(" ", "\n ")),
        (3001, " ".join(unique_words[:104])),
        (3002, " ".join(unique_words[:84])),
        (3003, " ".join(unique_words[150:254])),
        (3004, " ".join(unique_words[150:233])),
        (3005, "two words"),
        (3006, "Two  words"),
        (3007, "words two"),
    ]


def test_banding_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.99, 128)
    assert banding == Banding(bands=16, rows=6)
    assert Banding(15, 6).recall(0.8) < 0.99 <= banding.recall(0.8)
    with pytest.raises(ValueError):
        Banding.for_recall(0.1, 0.999, 8)


@pytest.mark.parametrize(("shift", "similarity"), [(10, 0.8), (30, 0.5)])
def test_band_collision_rate_matches_theoretical_probability(shift, similarity):
    banding = Banding(16, 6)
    ngrams = np.arange(4000 * 120, dtype=np.uint64).reshape(4000, 120)
    left_keys, right_keys = (
        banding.keys(ngrams[:, i : i + 90].ravel(), np.full(4000, 90))
        for i in (0, shift)
    )
    assert (left_keys == right_keys).mean() == pytest.approx(similarity**6, rel=0.1)
    assert (left_keys == right_keys).any(axis=1).mean() == pytest.approx(
        banding.recall(similarity), abs=0.02
    )


def test_clusters_and_degrees_match_brute_force(spark):
    docs = make_near_duplicate_docs() + make_edge_case_docs()
    expected = expected_classes(docs)
    assert expected[3002, 3001, 1] and expected[3004, 3004, 0]
    assert (
        to_row_counter(cluster_near_duplicates(make_docs_df(spark, docs))) == expected
    )


def test_tiling_large_groups_does_not_drop_or_duplicate_edges(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(jaccard, "TILE_TEXTS", 8)
    assert to_row_counter(
        cluster_near_duplicates(make_docs_df(spark, make_near_duplicate_docs()))
    ) == expected_classes(make_near_duplicate_docs())


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = make_near_duplicate_docs()[:30] + make_edge_case_docs()
    deduped_df = drop_near_duplicates(make_docs_df(spark, docs))
    assert to_row_counter(deduped_df) == to_row_counter(
        make_docs_df(
            spark,
            list(
                {representative for _, representative, _ in brute_force_classes(docs)}
            ),
        )
    )


@pytest.mark.parametrize("seed", range(6))
def test_cores_satisfy_clique_and_connectivity_rules_for_any_reference_texts(seed):
    texts = [
        apply_random_edits(make_random_text(seed, 220), 100 * seed + n, (n + seed) % 8)
        for n in range(60)
    ]
    texts[:seed] = [make_random_text(50 + n, 40 * n) for n in range(seed)]
    ngram_sets = NgramSets.of(pa.array(texts), 5)
    threshold = SimilarityConfig().exact_threshold

    def cluster_core(rule):
        return brute_force_classes(
            [
                (row, texts[row])
                for row in np.flatnonzero(rule(ngram_sets, crowds.WITNESSES, threshold))
            ]
        )

    clique = cluster_core(crowds.all_linked)
    assert all(degree == len(clique) - 1 for _, _, degree in clique)
    assert (
        len(
            {
                representative
                for _, representative, _ in cluster_core(crowds.all_connected)
            }
        )
        == 1
    )
    assert seed or 20 < len(clique) < len(texts)


def test_lightly_edited_duplicates_skip_pairwise_verification(spark, monkeypatch):
    tile_row_counts = []
    original_verified = jaccard._verified
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda tiles, config: tile_row_counts.append(tiles.count())
        or original_verified(tiles, config),
    )
    docs_df = make_docs_df(
        spark,
        [(n, apply_random_edits(make_random_text(1, 300), n, 1)) for n in range(3000)],
    )
    assert to_row_counter(cluster_near_duplicates(docs_df)) == Counter(
        (n, 0, 2999) for n in range(3000)
    )
    assert tile_row_counts == [0]


def test_keeps_one_row_per_cluster_for_dense_groups_with_outliers(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_TEXTS", 8)
    monkeypatch.setattr(crowds, "TEXTS_PER_SHARE", 2)
    docs = (
        make_near_duplicate_docs()
        + make_near_duplicate_docs()[:20]
        + make_edge_case_docs()
    )
    deduped_df = drop_near_duplicates(make_docs_df(spark, docs))
    assert to_row_counter(deduped_df) == to_row_counter(
        make_docs_df(
            spark,
            list(
                {representative for _, representative, _ in brute_force_classes(docs)}
            ),
        )
    )


def test_empty_table(spark):
    assert not to_row_counter(cluster_near_duplicates(make_docs_df(spark, [])))


def test_query_matches_brute_force(spark, small_dir):
    assert to_row_counter(queries.near_copies(spark, small_dir)) == expected_classes(
        read_stored_docs(small_dir)
    )

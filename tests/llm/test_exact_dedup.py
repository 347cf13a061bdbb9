from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from contractflow.llm import exact_dedup, queries
from contractflow.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    find_exact_duplicates,
    split_by_id_range,
    seal,
)
from contractflow.llm.fuse_filter import FuseFilter
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    make_docs_df,
    id_order,
    make_edge_case_docs,
    make_random_text,
    to_row_counter,
)

DOCS = [(n, make_random_text(n % 70, 8)) for n in range(100)] + [
    (200, "Same text"),
    (201, "same text"),
    (202, "Same text "),
]


def expected_dedup_results(docs, corpus, select_canonical=max):
    expected = Counter()
    for doc_id, text in docs:
        group = [
            other_id
            for other_id, other_text in corpus
            if (other_text or "") == (text or "")
        ]
        canonical_id = select_canonical(group, key=id_order)
        expected[
            doc_id,
            canonical_id,
            len(group),
            doc_id == canonical_id,
            hashlib.sha256((text or "").encode()).hexdigest(),
        ] += 1
    return expected


@pytest.mark.parametrize("size", [0, 1, 2, 3, 11, 500, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(2**60, size=size + 500_000)
    fuse_filter = FuseFilter.of(np.tile(keys[:size], 2))
    assert fuse_filter.contains(keys[:size]).all()
    assert fuse_filter.contains(keys[size:]).mean() < 4 / 65_536
    assert size < 200_000 or fuse_filter.cells.nbytes * 8 / size < 20


def test_finds_duplicates_within_and_across_batches(spark):
    docs = DOCS + make_edge_case_docs()
    assert to_row_counter(
        find_exact_duplicates(split_by_id_range(make_docs_df(spark, docs), 3))
    ) == expected_dedup_results(docs, docs)


def test_resolves_hash_collisions_by_comparing_bytes(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(exact_dedup, "KEY_DIGITS", 1)
    monkeypatch.setattr(exact_dedup, "KEYS_PER_BUCKET", 1)
    assert to_row_counter(
        find_exact_duplicates(
            [make_docs_df(spark, DOCS[:6]), make_docs_df(spark, DOCS[6:])]
        )
    ) == expected_dedup_results(DOCS, DOCS)


def test_deduplicates_new_batch_against_saved_snapshot(spark, tmp_path):
    old_df = make_docs_df(spark, DOCS[:80])
    new_df = make_docs_df(spark, DOCS[80:])
    seal(old_df).write(str(tmp_path / "index"))
    result_df = find_exact_duplicates(
        [new_df], [Snapshot.read(str(tmp_path / "index"), old_df)], keep="min"
    )
    assert to_row_counter(result_df) == expected_dedup_results(DOCS[80:], DOCS, min)


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = make_docs_df(spark, DOCS + make_edge_case_docs())
    expected_by_text = {
        row.text or "": tuple(row)
        for row in sorted(docs_df.collect(), key=lambda row: id_order(row.doc_id))
    }
    deduped_df = drop_exact_duplicates(split_by_id_range(docs_df, 2))
    assert deduped_df.columns == docs_df.columns
    assert to_row_counter(deduped_df) == Counter(expected_by_text.values())


def test_empty_table(spark):
    assert not to_row_counter(
        find_exact_duplicates(split_by_id_range(make_docs_df(spark, []), 2))
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        queries.exact_copies(spark, small_dir).toArrow(),
        run_sql(small_dir, queries.EXACT_COPIES_SQL),
    )

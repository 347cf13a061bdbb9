from __future__ import annotations

import math
from collections import Counter

import pytest

from contractflow.llm import backoff, queries
from contractflow.llm.backoff import (
    NgramCounts,
    count_ngrams,
    score,
    score_leave_one_out,
)
from tests.llm.corpora import (
    make_docs_df,
    id_order,
    make_edge_case_docs,
    make_random_text,
    read_stored_docs,
)

DOCS = [(n, make_random_text(n, n % 50, vocabulary=12)) for n in range(120)]


def grams(text, order):
    words = (text or "").lower().split()
    counts = Counter(
        tuple(words[i : i + n])
        for n in range(1, order + 1)
        for i in range(len(words) - n + 1)
    )
    counts[()] = len(words)
    return counts


def brute_force_scores(docs, corpus, order, leave_one_out):
    counts, results = Counter(), []
    for _, text in corpus:
        counts.update(grams(text, order))

    def likelihood(ngram, held_out):
        if not ngram:
            return 1 / (counts[()] - held_out[()] + 1)
        if counts[ngram] > held_out[ngram]:
            return (counts[ngram] - held_out[ngram]) / (
                counts[ngram[:-1]] - held_out[ngram[:-1]]
            )
        return 0.4 * likelihood(ngram[1:], held_out)

    for doc_id, text in docs:
        words, held_out = tuple((text or "").lower().split()), grams(
            text if leave_one_out else "", order
        )
        total = sum(
            math.log10(likelihood(words[max(0, i + 1 - order) : i + 1], held_out))
            for i in range(len(words))
        )
        results.append(
            (
                doc_id,
                len(words),
                sum(counts[(word,)] == held_out[(word,)] for word in words),
                total,
            )
        )
    return results


def assert_scores(scores_df, expected):
    def sort_results(results):
        return sorted(results, key=lambda result: (id_order(result[0]), *result[1:4]))

    for row, expected_row in zip(
        sort_results(scores_df.collect()), sort_results(expected), strict=True
    ):
        assert row[:3] == expected_row[:3]
        assert row.log10_score == pytest.approx(expected_row[3], abs=1e-6)
        assert row.perplexity == (
            pytest.approx(10 ** (-expected_row[3] / expected_row[1]))
            if expected_row[1]
            else None
        )


def test_score_matches_hand_computed_value(spark):
    counts = count_ngrams(make_docs_df(spark, [(1, "a b c"), (2, "A b d b")]))
    (row,) = score(make_docs_df(spark, [(3, "a b d c z")]), counts).collect()
    assert 10**row.log10_score == pytest.approx(
        2 / 7 * 2 / 2 * 1 / 2 * (0.4**2 / 7) * (0.4**3 / 8)
    )


def test_scores_edge_cases_across_blocks_and_partitions(spark, monkeypatch):
    monkeypatch.setattr(backoff, "BLOCK_BYTES", 300)
    monkeypatch.setattr(backoff, "GRAMS_PER_PARTITION", 2000)
    docs = DOCS + make_edge_case_docs()
    assert_scores(
        score_leave_one_out(make_docs_df(spark, docs), order=4),
        brute_force_scores(docs, docs, 4, True),
    )


def test_saved_model_scores_unseen_documents(spark, tmp_path):
    count_ngrams(make_docs_df(spark, DOCS[:20]), order=2).write(str(tmp_path / "model"))
    scores_df = score(
        make_docs_df(spark, DOCS), NgramCounts.read(spark, str(tmp_path / "model"))
    )
    assert_scores(scores_df, brute_force_scores(DOCS, DOCS[:20], 2, False))


@pytest.mark.parametrize("docs", [[], [(1, None)], [(1, "all alone")]])
def test_leave_one_out_handles_empty_and_single_document_corpora(spark, docs):
    assert_scores(
        score_leave_one_out(make_docs_df(spark, docs)),
        brute_force_scores(docs, docs, 3, True),
    )


def test_query_matches_brute_force(spark, small_dir):
    docs = read_stored_docs(small_dir)
    assert_scores(
        queries.language_model_scores(spark, small_dir),
        brute_force_scores(docs, docs, 3, True),
    )

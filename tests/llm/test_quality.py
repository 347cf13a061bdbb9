from __future__ import annotations

import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from contractflow.llm import queries
from contractflow.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
)
from contractflow.llm.quality import filter_by_quality, train
from contractflow.runtime import create_local_df
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_docs,
    make_random_text,
    to_row_counter,
)

LABELS_SCHEMA = "doc_id long, quality int"
ROWS = SparseRows(
    np.array([0, 2, 3, 1, 0, 1, 2, 4]), np.linspace(-1, 2, 8), np.array([3, 1, 4])
)


def test_linear_time_scores_match_pairwise_sum():
    parameters = np.random.default_rng(0).normal(size=(4, 5))
    logits = []
    for start, size in zip(ROWS.starts, ROWS.sizes, strict=True):
        terms = [
            parameters[:, ROWS.indices[i]] * ROWS.values[i]
            for i in range(start, start + size)
        ]
        logits.append(
            sum(term[0] for term in terms)
            + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )
    assert FactorizationMachine(parameters).probabilities(ROWS) == pytest.approx(
        1 / (1 + np.exp(-np.array(logits)))
    )


def test_gradient_matches_finite_differences():
    parameters = np.random.default_rng(1).normal(0, 0.4, (3, 5))
    labels = np.array([1.0, 0.0, 0.0])

    def loss(weights):
        return -np.log(
            np.abs(1 - labels - FactorizationMachine(weights).probabilities(ROWS))
        ).mean()

    steps = 1e-6 * np.eye(15).reshape(-1, 3, 5)
    numerical_gradient = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6 for step in steps
    ]
    assert FactorizationMachine(parameters).gradient(
        ROWS, labels
    ).ravel() == pytest.approx(numerical_gradient, abs=1e-6)


def test_learns_word_and_metadata_interaction(spark):
    """Neither the word nor the source is predictive alone, so a linear model cannot fit these labels."""
    docs = make_docs_df(
        spark,
        [
            (
                n,
                f"{['left', 'east'][n // 4 % 2]} {make_random_text(n, 3, vocabulary=5)}",
            )
            for n in range(400)
        ],
    )
    labels = [(n, n // 4 % 2 ^ n % 2) for n in range(400)]
    model = train(
        docs,
        create_local_df(spark, labels[:320], LABELS_SCHEMA),
        ["source"],
        max_examples=300,
    )
    scores = dict(docs.select("doc_id", model.score()).collect())
    assert all((scores[n] > 0.5) == label for n, label in labels[320:])


def test_handles_edge_case_rows_and_labels(spark):
    # The uppercase texts are synthetic low-quality documents.
    rows = [
        (
            n,
            (
                make_random_text(n, 80)
                if n % 4
                else make_random_text(n, 80).upper().replace(" ", "!! ")
            ),
        )
        for n in range(80)
    ] + make_edge_case_docs()
    labels = [(n, int(n % 4 > 0)) for n in range(60)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (777, 0),
        (9001, 1),
        (9008, 1),
    ]
    docs = make_docs_df(spark, rows)
    model = train(
        docs,
        create_local_df(spark, labels, LABELS_SCHEMA),
        metadata=[],
        plan=TrainingConfig(steps=100),
    )
    scored = docs.select("*", model.score().alias("found")).collect()
    assert all(0 <= row.found <= 1 for row in scored)
    assert len({(row.text or "", row.found) for row in scored}) == len(
        {text or "" for _, text in rows}
    )
    assert all(
        (row.found > 0.5) == (row.doc_id % 4 > 0)
        for row in scored
        if row.doc_id in range(60, 80)
    )
    assert to_row_counter(filter_by_quality(docs, model, 0.3)) == Counter(
        tuple(row[:-1]) for row in scored if row.found >= 0.3
    )


def test_empty_training_set_yields_neutral_scores(spark):
    model = train(
        make_docs_df(spark, []), create_local_df(spark, [(1, 1)], LABELS_SCHEMA)
    )
    assert to_row_counter(
        make_docs_df(spark, [(1, "text"), (2, None)]).select(model.score())
    ) == {(0.5,): 2}
    assert not filter_by_quality(make_docs_df(spark, []), model, 0.3).collect()


def test_query_is_accurate_on_holdout_without_label_leakage(
    spark, medium_dir, tmp_path
):
    rows = queries.quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    labels, docs = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("labels", "documents")
    )
    true_labels = dict(labels.select("doc_id", "quality").collect())
    holdout_results = [
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for true_label, predicted in holdout_results
                    if true_label == label
                ]
            )
            > 0.9
        )

    flipped_label_expr = (
        f"if({queries.HOLDOUT_CONDITION}, 1 - quality, quality) AS quality"
    )
    labels.selectExpr("doc_id", flipped_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs.select("doc_id", "text").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == sorted(
        rows
    )

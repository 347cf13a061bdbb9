from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from contractflow.runtime import store
from tests.llm.corpora import (
    apply_random_edits,
    make_docs_df,
    make_edge_case_docs,
    read_stored_docs,
    to_row_counter,
)


def run_pipeline_stages(spark, docs, data_dir, first=0):
    """Return the ``(doc_id, text)`` counts after each intermediate stage, followed by the packed chunks."""
    docs = make_docs_df(spark, docs).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
    expected_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[first:-1]:
        docs = store(stage(spark, docs, data_dir))
        assert docs.dtypes == expected_dtypes
        assert docs.filter("NOT n_chars <=> char_length(text)").isEmpty()
        results.append(to_row_counter(docs, "doc_id", "text"))
    return *results, corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()


def test_stages_remove_low_quality_and_duplicate_content(spark, medium_dir):
    high_quality_ids = {
        row.doc_id
        for row in spark.read.parquet(f"{medium_dir}/labels.parquet")
        .filter("quality = 1")
        .collect()
    }
    words = [
        word
        for doc_id, text in sorted(read_stored_docs(medium_dir))
        if doc_id in high_quality_ids
        for word in text.split()
    ][::7]
    a, b, c, d, passage = (
        " ".join(words[start : start + 300]) for start in range(0, 1500, 300)
    )
    # The uppercase text is a synthetic low-quality document.
    low_quality_text = a.upper().replace(" ", "!! ")
    docs = [
        (1, low_quality_text),
        (2, a),
        (3, a),
        (4, b),
        (5, apply_random_edits(b, 1, 2)),
        (6, f"{c}\n{passage}"),
        (7, f"{passage}\n{d}"),
    ]

    filtered, exact_deduped, near_deduped, substring_deduped, chunks = (
        run_pipeline_stages(spark, docs, medium_dir)
    )
    assert filtered == Counter(docs[1:])
    assert exact_deduped == Counter(docs[2:])
    assert near_deduped == Counter(docs[2:4] + docs[5:])
    assert substring_deduped == Counter([*docs[2:4], docs[5], (7, f"\n{d}")])
    assert {chunk.doc_id for chunk in chunks} == {3, 4, 6, 7}


def test_stages_after_classifier_handle_edge_case_rows(spark, small_dir):
    exact_deduped, near_deduped, substring_deduped, chunks = run_pipeline_stages(
        spark, make_edge_case_docs(), small_dir, first=1
    )
    assert (exact_deduped.total(), near_deduped.total(), substring_deduped.total()) == (
        12,
        10,
        10,
    )
    assert substring_deduped[2**63 - 1, "a"] == 1
    assert sum(chunk.start == 0 for chunk in chunks) == 10


def test_empty_table(spark, small_dir):
    assert not any(run_pipeline_stages(spark, [], small_dir))


def test_run_packs_most_documents(spark, small_dir):
    packed_ids = {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, small_dir).collect()
    }
    assert 0.6 < len(packed_ids) / len(read_stored_docs(small_dir)) < 0.9

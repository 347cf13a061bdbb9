from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from contractflow.llm import phrases, queries, sample_sort, substring_dedup
from contractflow.llm.scratch import ScratchStorage
from contractflow.llm.substring_dedup import (
    remove_duplicate_spans,
    find_duplicate_spans,
)
from contractflow.llm.suffix_sort import STRING_SCHEMA, sort_suffixes, build_string_row
from tests.llm.corpora import (
    apply_random_edits,
    make_docs_df,
    id_order,
    make_edge_case_docs,
    make_random_text,
    read_stored_docs,
    to_row_counter,
)


def brute_force_dedup(docs, min_length):
    """Compute each document's removed spans and remaining bytes by brute force."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(docs), key=lambda doc: id_order(doc[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        results[doc_id, text] = spans, bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
    return Counter((doc_id, *results[doc_id, text]) for doc_id, text in docs)


def found(spark, docs, *dedup_args):
    rows = find_duplicate_spans(make_docs_df(spark, docs), *dedup_args).collect()
    return Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in rows
    )


def make_repeated_substring_docs():
    """Build near-duplicates, texts sharing a passage, periodic texts, and repeats just under and at 100 bytes."""
    base = make_random_text(1, 300)
    passage = make_random_text(2, 30)
    ascii_text = make_random_text(3, 200).replace("é", "")
    return [
        *((n, apply_random_edits(base, n, n)) for n in range(12)),
        *(
            (
                100 + n,
                f"{make_random_text(100 + n, n % 9)} {passage} {make_random_text(200 + n, n % 7)}",
            )
            for n in range(90)
        ),
        *((300 + n, "abcdefg"[: n % 7 + 1] * (40 + 13 * n)) for n in range(14)),
        (400, f"{ascii_text[:150]}|{ascii_text[20:119]}|{ascii_text[30:130]}"),
        (401, ascii_text[200:260]),
        (402, ascii_text[260:320]),
        (403, ascii_text[200:320]),
    ]


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Lower the size limits so that small corpora span many strings, ranges, slices and buckets."""
    monkeypatch.setattr(substring_dedup, "STRING_BYTES", 700)
    monkeypatch.setattr(sample_sort, "RANGE_RECORDS", 300)
    for name, value in {
        "BLOCK_BYTES": 9000,
        "_SLICE_BYTES": 1000,
        "PHRASES_PER_BUCKET": 50,
        "_CROWD": 2,
    }.items():
        monkeypatch.setattr(phrases, name, value)


def test_sorts_suffixes_and_splits_skewed_prefix_across_ranges(spark, tiny_blocks):
    rng, depth = random.Random(0), 40
    texts = [
        bytes(rng.choices(b"\0\1\xff", [30, 1, 1], k=size))
        for size in (40, 41, 42, 2000, 3001)
    ] + [b"a" * 3000]
    rows = [
        pa.table(
            build_string_row(
                string_id,
                np.frombuffer(text, np.uint8),
                np.arange(len(text)) + depth <= len(text),
            )
        )
        for string_id, text in enumerate(texts)
    ]

    def to_record_batch(suffixes):
        return pa.record_batch(
            {
                "range": [suffixes.number],
                "strings": [suffixes.strings],
                "at": [suffixes.positions],
            }
        )

    with ScratchStorage() as scratch:
        strings_df = spark.createDataFrame(pa.concat_tables(rows), STRING_SCHEMA)
        ranges_df = sort_suffixes(
            strings_df,
            depth,
            to_record_batch,
            "range long, strings array<long>, at array<int>",
            scratch,
        )
        ranges = sorted(ranges_df.collect())
    suffix_array = [
        suffix for row in ranges for suffix in zip(row.strings, row.at, strict=True)
    ]
    assert sorted(suffix_array) == [
        (string_id, offset)
        for string_id, text in enumerate(texts)
        for offset in range(len(text) - depth + 1)
    ]
    prefixes = [
        texts[string_id][offset : offset + depth] for string_id, offset in suffix_array
    ]
    assert prefixes == sorted(prefixes)
    assert max(len(row.at) for row in ranges) < 900


@pytest.mark.parametrize("reduce", [True, False])
def test_spans_match_brute_force(spark, tiny_blocks, reduce):
    docs = make_repeated_substring_docs() + make_repeated_substring_docs()[::2] * 2
    assert found(spark, docs, 100, reduce) == brute_force_dedup(docs, 100)


@pytest.mark.parametrize("length", [1, 6, 13])
def test_finds_short_repeats_over_binary_alphabet(
    spark, tiny_blocks, without_broadcasts, length
):
    docs = [(n, "".join(random.Random(n).choices("a\0", k=n * 3))) for n in range(40)]
    assert found(spark, docs, length) == brute_force_dedup(docs, length)


@pytest.mark.parametrize(
    "docs", [make_edge_case_docs(), [(1, "short")], []], ids=["odd", "short", "empty"]
)
def test_handles_edge_case_tables(spark, docs):
    assert found(spark, docs) == brute_force_dedup(docs, 100)


def test_span_removal_preserves_valid_utf8_and_other_columns(spark):
    # The two accented letters begin with the same byte, so the duplicate span ends inside a character.
    docs = make_docs_df(
        spark, [(1, "<shared>é"), (2, "ö<shared>è!"), (3, "<shared>"), (4, None)]
    )
    deduped_df = remove_duplicate_spans(docs, 8)
    assert deduped_df.columns == docs.columns
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        1: "<shared>é",
        2: "ö!",
        3: "",
        4: None,
    }
    assert to_row_counter(deduped_df.drop("text")) == to_row_counter(docs.drop("text"))


def test_scratch_removes_only_its_own_files(spark):
    unrelated_df = spark.range(3).transform(ScratchStorage().save)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    with ScratchStorage() as scratch:
        scratch.save(spark.range(5))
        (scratch_path,) = set(checkpoint_dir.iterdir()) - existing_paths
    assert not scratch_path.exists()
    assert unrelated_df.count() == 3


def test_query_matches_brute_force(spark, small_dir):
    expected = Counter()
    for doc_id, spans, remaining_bytes in brute_force_dedup(
        read_stored_docs(small_dir), 100
    ):
        num_removed = sum(end - start for start, end in spans)
        expected[
            doc_id,
            len(remaining_bytes) + num_removed,
            num_removed,
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        ] += 1
    assert to_row_counter(queries.repeated_passages(spark, small_dir)) == expected

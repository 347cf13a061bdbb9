from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from contractflow.llm import fingerprints
from contractflow.llm.fingerprints import (
    MAX_DIFFERENCE,
    fingerprint_distance,
    digests,
    fingerprint,
    fingerprint_similarity,
)
from contractflow.runtime import create_local_df
from tests.llm.corpora import (
    apply_random_edits,
    make_docs_df,
    make_edge_case_docs,
    make_random_text,
)


def levels(digest):
    return [int(digit, 16) >> shift & 3 for digit in digest[6:] for shift in (2, 0)]


def plain_levels(text):
    """Compute each bucket's quartile using a naive sliding-window count."""
    data, counts = text.encode(), Counter()
    for offset in range(len(data) - 4):
        window = int.from_bytes(data[offset : offset + 5], "little")
        for mask, multiplier in zip(
            fingerprints._MASKS.tolist(),
            fingerprints._MULTIPLIERS.tolist(),
            strict=True,
        ):
            counts[(window & mask) * multiplier % 2**64 >> 57] += 1
    sorted_counts = sorted(counts[bucket] for bucket in range(128))
    return [
        sum(counts[bucket] > sorted_counts[rank] for rank in (31, 63, 95))
        for bucket in range(128)
    ]


def reference_difference(a, b):
    header = sum(
        abs(int(a[start:end], 16) - int(b[start:end], 16))
        for start, end in ((2, 4), (4, 5), (5, 6))
    )
    body = sum(
        [0, 1, 2, 6][abs(x - y)] for x, y in zip(levels(a), levels(b), strict=True)
    )
    return min((a[:2] != b[:2]) + 3 * header + body, MAX_DIFFERENCE)


def test_bucket_quartiles_match_reference_regardless_of_block_size(monkeypatch):
    texts = [
        "",
        "abcd",
        "abcde",
        "é",
        "",
        *(make_random_text(seed, 3**seed) for seed in range(7)),
        "ab",
    ]
    baseline_digests = digests(pa.array(texts)).to_pylist()
    assert list(map(levels, baseline_digests)) == list(map(plain_levels, texts))
    monkeypatch.setattr(fingerprints, "_BLOCK_BYTES", 7)
    assert digests(pa.array(texts)).to_pylist() == baseline_digests


def test_digest_depends_only_on_full_text(spark):
    for text, digest in (
        make_docs_df(spark, make_edge_case_docs())
        .select("text", fingerprint(F.col("text")))
        .collect()
    ):
        assert [digest] == digests(pa.array([text or ""])).to_pylist()
        assert len(digest) == 70
    prefix = make_random_text(1, 20_000)
    assert (
        len(
            set(
                digests(
                    pa.array(
                        [prefix + make_random_text(2, 9000), prefix + "tail " * 9000]
                    )
                ).to_pylist()
            )
        )
        == 2
    )
    assert not make_docs_df(spark, []).select(fingerprint(F.col("text"))).collect()


def test_similarity_decreases_with_more_edits(spark):
    text = make_random_text(1, 600)
    other_texts = [
        *(apply_random_edits(text, 7, num_edits) for num_edits in (0, 4, 40, 300)),
        "",
        "zzzzzz",
    ]
    base_digest, *other_digests = digests(pa.array([text, *other_texts])).to_pylist()
    pairs_df = create_local_df(
        spark,
        [(base_digest, other) for other in [*other_digests, None]],
        "a string, b string",
    )
    a, b = F.col("a"), F.col("b")
    *rows, null_row = pairs_df.select(
        fingerprint_distance(a, b),
        fingerprint_distance(b, a),
        fingerprint_similarity(a, b),
    ).collect()
    assert [row[:2] for row in rows] == [
        (reference_difference(base_digest, other),) * 2 for other in other_digests
    ]
    assert (
        1 == rows[0][2] > rows[1][2] > 0.9 > rows[2][2] > rows[3][2] > rows[4][2] == 0
    )
    assert tuple(null_row) == (None, None, None)

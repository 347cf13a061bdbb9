"""Text similarity digests, based on Oliver, Cheng and Chen, "TLSH: A Locality Sensitive Hash" (2013).

Six byte triplets from each five-byte sliding window are hashed into 128 buckets. The digest encodes the quartile of
each bucket's count, so a small edit changes only a few digits. Its 70 hex digits hold a checksum (2), the log-scaled
length (2), the ratios of the first and second quartiles to the third (1 each) and two bits per bucket (64). The hash
function differs from the paper's, so digests are only comparable with others produced by this module.
"""

from __future__ import annotations

import zlib
from functools import reduce
from itertools import combinations, pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from contractflow.llm.arrays import (
    iter_block_slices,
    get_string_buffers,
    uint64_windows,
    mix64,
)

BUCKETS = 128
WINDOW = 5

# Typical distance between unrelated texts. Larger distances carry no extra information.
MAX_DIFFERENCE = 300

_BLOCK_BYTES = 1 << 15
_MASKS = np.array(
    [
        sum(255 << 8 * pos for pos in (0, *pair))
        for pair in combinations(range(1, WINDOW), 2)
    ],
    np.uint64,
)
_MULTIPLIERS = mix64(_MASKS) | np.uint64(1)
_LOW_BITS = 0x55555555


def fingerprint(text: Column) -> Column:
    """Return the similarity digest of the full text's UTF-8 bytes.

    The digest depends only on the text, so identical texts and duplicate rows get identical digests. Null is treated
    as empty. Below five bytes only the checksum and length vary, and below about fifty the digest is unreliable. Long
    texts are processed in chunks.
    """
    return F.arrow_udf(digests, "string")(F.coalesce(text, F.lit("")))


def fingerprint_distance(first: Column, second: Column) -> Column:
    """Return the distance between two digests, from 0 (identical) to ``MAX_DIFFERENCE``, or null if either is null.

    Each bucket contributes the difference between its two quartiles, or 6 if they are the lowest and the highest.
    The expression is evaluated in the JVM.
    """

    def parse_fields(start: int, num_digits: int) -> list[Column]:
        return [
            F.conv(F.substring(digest, start, num_digits), 16, 10).cast("long")
            for digest in (first, second)
        ]

    def field_distance(start: int, num_digits: int) -> Column:
        a, b = parse_fields(start, num_digits)
        return F.abs(a - b)

    def bucket_chunk_distance(start: int) -> Column:
        a, b = parse_fields(start, 8)
        low_diff = a.bitwiseXOR(b).bitwiseAND(_LOW_BITS)
        high_diff = F.shiftright(a.bitwiseXOR(b), 1).bitwiseAND(_LOW_BITS)
        two_apart = high_diff.bitwiseAND(F.bitwise_not(low_diff))
        three_apart = high_diff.bitwiseAND(low_diff).bitwiseAND(
            F.bitwise_not(a.bitwiseXOR(F.shiftright(a, 1)))
        )
        return (
            F.bit_count(low_diff)
            + 2 * F.bit_count(two_apart)
            + 5 * F.bit_count(three_apart)
        )

    header_distance = (field_distance(1, 2) > 0).cast("int") + 3 * (
        field_distance(3, 2) + field_distance(5, 1) + field_distance(6, 1)
    )
    total = reduce(
        add, map(bucket_chunk_distance, range(7, 7 + BUCKETS // 2, 8)), header_distance
    )
    return F.when(
        first.isNotNull() & second.isNotNull(),
        F.least(total, F.lit(MAX_DIFFERENCE)).cast("int"),
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return a similarity score from 0 (unrelated texts) to 1 (identical digests)."""
    return 1 - fingerprint_distance(first, second) / MAX_DIFFERENCE


def digests(texts: pa.Array) -> pa.Array:
    hex_digests = []
    for block_slice in iter_block_slices(pc.binary_length(texts), _BLOCK_BYTES):
        data, offsets = get_string_buffers(texts[block_slice])
        checksums = np.array(
            [zlib.crc32(data[start:end]) & 255 for start, end in pairwise(offsets)]
        )
        hex_digests += [
            row.tobytes().hex()
            for row in _encode_digests(
                _bucket_counts(data, offsets), np.diff(offsets), checksums
            )
        ]
    return pa.array(hex_digests, pa.string())


def _bucket_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of bucket counts per text. Windows that cross a text boundary go to an extra, discarded row."""
    num_texts = len(offsets) - 1
    counts = np.zeros((num_texts + 1) * BUCKETS, np.int64)
    for start in range(0, len(data), _BLOCK_BYTES):
        windows = uint64_windows(data[start : start + _BLOCK_BYTES + WINDOW - 1])[
            :_BLOCK_BYTES
        ].copy()
        windows_per_text = np.diff(np.clip(offsets - start, 0, len(windows)))
        row_offsets = np.repeat(np.arange(num_texts) * BUCKETS, windows_per_text)
        crossing_indices = (offsets[1:, None] - start - np.arange(1, WINDOW)).ravel()
        row_offsets[
            crossing_indices[
                (crossing_indices >= 0) & (crossing_indices < len(row_offsets))
            ]
        ] = (num_texts * BUCKETS)
        for mask, multiplier in zip(_MASKS, _MULTIPLIERS, strict=True):
            bucket_ids = (((windows & mask) * multiplier) >> 57).view(np.int64)
            counts += np.bincount(row_offsets + bucket_ids, minlength=len(counts))
    return counts.reshape(-1, BUCKETS)[:num_texts]


def _encode_digests(
    counts: np.ndarray, lengths: np.ndarray, checksums: np.ndarray
) -> np.ndarray:
    quartiles = np.sort(counts)[
        :, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]
    ]
    levels = sum(counts > quartile[:, None] for quartile in quartiles.T)
    ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    body = levels.reshape(len(counts), -1, 4) @ [64, 16, 4, 1]
    return np.column_stack(
        [checksums, 8 * np.log2(1 + lengths), ratios @ [16, 1], body]
    ).astype(np.uint8)

"""Losslessly reduce a corpus to the passages that need suffix sorting.

A window is ``length`` consecutive bytes of a document. Its anchor (minimizer) is its half-length substring with the
smallest hash, and a phrase is a run of windows with the same anchor. As in prefix-free parsing (Boucher et al., 2019),
identical spans split into identical phrases regardless of position, so the suffix array needs each phrase only once:

- A phrase that has occurred before is a ``COPY``. All its windows are duplicates.
- Equal windows have equal anchors, and the windows within a phrase are distinct. So a phrase that shares its anchor
  with no different phrase cannot share a window with one either, and is skipped.
- The remaining phrases are ``OPEN``, and each of their windows is checked using the suffix array.

Phrases with the same 64-bit anchor hash are distinguished by a second 64-bit hash of their content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from contractflow.llm.arrays import (
    get_string_buffers,
    differs_from_previous,
    count_occurrences,
    mix64,
    iter_text_blocks,
    hash_windows,
)
from contractflow.llm.corpus import DOC_KEY_ARROW_TYPE, DOC_KEY_TYPE
from contractflow.llm.parcels import pack, parcel_schema, unpack
from contractflow.llm.scratch import choose_group_count

UNIQUE, OPEN, COPY = 0, 1, 2

BLOCK_BYTES = 1 << 22
PHRASES_PER_BUCKET = 1 << 19

# Maximum phrases a block sends to one anchor's bucket. The rest are OPEN anyway and are partitioned by document.
_CROWD = 16
_SLICE_BYTES = 1 << 16
_RUN_DTYPE = np.dtype(
    [
        ("id", "i8"),
        ("variant", "i8"),
        ("start", "i4"),
        ("windows", "i4"),
        ("state", "u1"),
    ]
)
_PHRASE_DTYPE = np.dtype([("anchor", "u8"), ("content", "u8"), *_RUN_DTYPE.descr])


def classify_windows(texts: DataFrame, length: int) -> DataFrame:
    """Return the runs of ``OPEN`` or ``COPY`` windows: ``doc``, ``state``, ``start`` offset and ``windows`` count."""
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    num_buckets = choose_group_count(
        texts.sparkSession, 4 * total_bytes // (length + 3), PHRASES_PER_BUCKET
    )

    def pack_by_hash(
        records: np.ndarray, hashes: np.ndarray, dtype: np.dtype
    ) -> pa.RecordBatch:
        bucket_ids = (mix64(hashes) % np.uint64(num_buckets)).view(np.int64)
        return pack(bucket_ids, 0, **{field: records[field] for field in dtype.names})

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            phrases = _extract_phrases(block, length)
            states, ranks = _classify_phrases(phrases)
            phrases["state"] = np.where(
                (states == COPY) | (ranks >= _CROWD), states, UNIQUE
            )
            classified = _merge_runs(phrases[phrases["state"] != UNIQUE])
            pending = phrases[(phrases["state"] == UNIQUE) & (ranks >= 0)]
            yield pack_by_hash(
                classified,
                (classified["id"] ^ classified["variant"]).view(np.uint64),
                _PHRASE_DTYPE,
            )
            yield pack_by_hash(pending, pending["anchor"], _PHRASE_DTYPE)

    def classify_bucket(parcels: pa.Table) -> pa.Table:
        phrases = _unpack_records(parcels, _PHRASE_DTYPE)
        pending = np.flatnonzero(phrases["state"] == UNIQUE)
        phrases["state"][pending] = _classify_phrases(phrases.take(pending))[0]
        runs = phrases[phrases["state"] != UNIQUE]
        return pa.table(
            pack_by_hash(
                runs, (runs["id"] ^ runs["variant"]).view(np.uint64), _RUN_DTYPE
            )
        )

    def merge_bucket_runs(parcels: pa.Table) -> pa.Table:
        runs = _unpack_records(parcels, _RUN_DTYPE)
        runs = _merge_runs(
            runs.take(_argsort_by_fields(runs, "id", "variant", "state", "start"))
        )
        docs = pa.StructArray.from_arrays(
            [runs["id"], runs["variant"]], fields=list(DOC_KEY_ARROW_TYPE)
        )
        return pa.table(
            {"doc": docs}
            | {
                name: runs[name].astype(np.int32)
                for name in ("state", "start", "windows")
            }
        )

    # Sort so that a retried task produces the same blocks regardless of input row order.
    return (
        texts.sortWithinPartitions("doc")
        .mapInArrow(parse_batches, parcel_schema(*_PHRASE_DTYPE.names))
        .groupBy("address")
        .applyInArrow(classify_bucket, parcel_schema(*_RUN_DTYPE.names))
        .groupBy("address")
        .applyInArrow(
            merge_bucket_runs, f"doc {DOC_KEY_TYPE}, state int, start int, windows int"
        )
    )


def _unpack_records(parcels: pa.Table, dtype: np.dtype) -> np.ndarray:
    return np.rec.fromarrays(
        [unpack(parcels, field, dtype[field]) for field in dtype.names], dtype
    ).view(np.ndarray)


def _argsort_by_fields(records: np.ndarray, *fields: str) -> np.ndarray:
    return np.lexsort([records[field] for field in reversed(fields)])


def _extract_phrases(block: pa.RecordBatch, length: int) -> np.ndarray:
    """Return a block's phrases in text order. The block is read in slices, so a few phrases split at slice ends."""
    data, bounds = get_string_buffers(block["text"])
    ids, variants = (block["doc"].field(name).to_numpy() for name in ("id", "variant"))
    forced_splits = np.unique(np.append(bounds, bounds - length + 1))
    phrase_arrays = [np.empty(0, _PHRASE_DTYPE)]
    for offset in range(0, len(data) - length + 1, _SLICE_BYTES):
        slice_splits = (
            forced_splits[
                slice(*np.searchsorted(forced_splits, [offset, offset + _SLICE_BYTES]))
            ]
            - offset
        )
        phrases = _split_at_anchors(
            data[offset : offset + _SLICE_BYTES + length - 1], slice_splits, length
        )
        starts = offset + phrases["start"].astype(np.int64)
        rows = np.searchsorted(bounds, starts, "right") - 1
        phrases["id"], phrases["variant"], phrases["start"] = (
            ids[rows],
            variants[rows],
            starts - bounds[rows],
        )
        phrase_arrays.append(phrases[starts + length <= bounds[rows + 1]])
    return np.concatenate(phrase_arrays)


def _split_at_anchors(
    data: np.ndarray, forced_splits: np.ndarray, length: int
) -> np.ndarray:
    """Split into phrases before each window in ``forced_splits`` and wherever the leftmost minimizer moves."""
    anchor_length = (length + 1) // 2
    hashes = min_hashes = hash_windows(data, anchor_length)
    span = 1
    while span <= length - anchor_length:
        step = min(span, length - anchor_length + 1 - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    is_start = differs_from_previous(min_hashes)
    is_start[1:] |= hashes[: len(min_hashes) - 1] == min_hashes[:-1]
    is_start[forced_splits[forced_splits < len(min_hashes)]] = True

    starts = np.flatnonzero(is_start)
    window_counts = np.diff(starts, append=len(min_hashes))
    phrases = np.zeros(len(starts), _PHRASE_DTYPE)
    phrases["anchor"], phrases["start"], phrases["windows"] = (
        min_hashes[starts],
        starts,
        window_counts,
    )
    # Three half-length substrings cover a phrase: both ends of its first window and the end of its last.
    content_hashes = window_counts.astype(np.uint64)
    for offsets in (
        starts,
        starts + length - anchor_length,
        starts + window_counts - 1 + length - anchor_length,
    ):
        content_hashes = mix64(content_hashes + hashes[offsets])
    phrases["content"] = content_hashes
    return phrases


def _classify_phrases(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each phrase's state within ``phrases`` and its rank among the distinct phrases with the same anchor.

    A duplicate input row repeats the same phrase at the same location. That repeat is not a ``COPY`` and has rank -1.
    """
    states = np.zeros(len(phrases), np.uint8)
    ranks = np.zeros(len(phrases), np.int64)
    rows = np.flatnonzero(count_occurrences(phrases["anchor"]) > 1)
    rows = rows[
        _argsort_by_fields(
            phrases.take(rows), "anchor", "content", "id", "variant", "start"
        )
    ]
    candidates = phrases.take(rows)
    is_new_anchor = differs_from_previous(candidates["anchor"])
    is_new_phrase = differs_from_previous(candidates["anchor"], candidates["content"])
    anchor_ids = np.cumsum(is_new_anchor) - 1
    phrase_ids = np.cumsum(is_new_phrase) - 1
    location_ids = np.cumsum(
        is_new_phrase
        | differs_from_previous(
            candidates["id"], candidates["variant"], candidates["start"]
        )
    )
    is_copy = location_ids > location_ids[is_new_phrase][phrase_ids]
    shares_anchor = np.bincount(anchor_ids[is_new_phrase])[anchor_ids] > 1
    states[rows] = np.where(
        is_copy, COPY, np.where(is_new_phrase & shares_anchor, OPEN, UNIQUE)
    )
    ranks[rows] = np.where(
        is_new_phrase | is_copy, phrase_ids - phrase_ids[is_new_anchor][anchor_ids], -1
    )
    return states, ranks


def _merge_runs(runs: np.ndarray) -> np.ndarray:
    """Merge consecutive runs of windows that have the same document and state and are adjacent or overlapping."""
    if not len(runs):
        return runs
    starts = runs["start"].astype(np.int64)
    is_new_group = differs_from_previous(runs["id"], runs["variant"], runs["state"]) | (
        starts < np.roll(starts, 1)
    )
    starts += np.cumsum(is_new_group) << 32
    max_ends = np.maximum.accumulate(starts + runs["windows"])
    first_indices = np.flatnonzero(is_new_group | (starts > np.roll(max_ends, 1)))
    merged = runs.take(first_indices)
    merged["windows"] = (
        np.maximum.reduceat(max_ends, first_indices) - starts[first_indices]
    )
    return merged

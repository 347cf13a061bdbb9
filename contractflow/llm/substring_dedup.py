"""Exact substring deduplication using a suffix array.

See Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). A byte is removed if it falls in a
window of ``length`` bytes that also occurs earlier, either in a document with a smaller id or at an earlier offset in
the same document. Windows are matched against the original input, may overlap and never cross document boundaries.

Null text is treated as empty, and texts shorter than ``length`` are unchanged. Long texts are split across tasks.
Null ids sort first, and different texts with the same id are ordered by hash. Rows with the same id and text are
treated as one document and get the same result. Empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractflow.llm.arrays import (
    iter_block_slices,
    get_string_buffers,
    differs_from_previous,
)
from contractflow.llm.corpus import (
    DOC_KEY_ARROW_TYPE,
    DOC_KEY_BYTES,
    DOC_KEY_TYPE,
    select_keyed_text,
)
from contractflow.llm.parcels import unpack
from contractflow.llm.phrases import COPY, OPEN, classify_windows
from contractflow.llm.scratch import (
    ScratchStorage,
    materialize_lookup,
    with_small_batches,
)
from contractflow.llm.suffix_sort import (
    STRING_SCHEMA,
    find_duplicate_prefixes,
    build_string_row,
)

STRING_BYTES = 1 << 20

_ORIGINS_FIELD = f"origins array<struct<doc: {DOC_KEY_TYPE}, start: int, offset: long>>"


def find_duplicate_spans(
    docs_df: DataFrame, length: int = 100, prefilter: bool = True
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, duplicate ``spans`` and ``kept`` bytes. Other columns are ignored.

    A span is a maximal half-open range [``start``, ``end``) of removed bytes. With ``prefilter``, the suffix array
    covers only the distinct phrases that may share a window with others. Without it, every suffix in the corpus is
    sorted, which gives the same result at a much higher cost.
    """
    joined_df = select_keyed_text(docs_df, "doc_id").join(
        _build_span_lookup(docs_df, length, prefilter), "doc", "left"
    )
    return joined_df.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.expr("coalesce(spans, array()) AS spans"),
        F.coalesce(
            _strip_spans(b"".join, "binary"), F.col("text").cast("binary")
        ).alias("kept"),
    )


def remove_duplicate_spans(
    docs_df: DataFrame, length: int = 100, prefilter: bool = True
) -> DataFrame:
    """Remove duplicate spans from ``text``, preserving all rows and columns of ``docs_df``.

    A character is dropped if any of its bytes is removed. Fully duplicated text becomes empty, and null stays null.
    """
    joined_df = select_keyed_text(docs_df, "struct(*) AS row").join(
        _build_span_lookup(docs_df, length, prefilter), "doc", "left"
    )
    deduped_text = _strip_spans(
        lambda segments: "".join(
            segment.decode(errors="ignore") for segment in segments
        ),
        "string",
    )
    return joined_df.select(
        F.col("row")
        .withField("text", F.coalesce(deduped_text, "row.text"))
        .alias("row")
    ).select("row.*")


def _strip_spans(
    concat: Callable[[list[bytes]], bytes | str], result_type: str
) -> Column:
    """Concatenate the parts of ``text`` outside ``spans``. Texts without spans return null and never leave the JVM."""

    def strip_batch(texts: pa.Array, span_bounds: pa.Array) -> pa.Array:
        results = []
        for text, bounds in zip(texts, span_bounds.to_pylist(), strict=True):
            data = text.as_py()
            results.append(
                bounds
                and concat(
                    [
                        data[start:end]
                        for start, end in zip(
                            [0, *bounds[1::2]], [*bounds[::2], None], strict=True
                        )
                    ]
                )
            )
        return pa.array(results, result_type)

    affected_text_col = F.when(F.col("spans").isNotNull(), F.col("text").cast("binary"))
    span_bounds_col = F.expr(
        "flatten(transform(spans, span -> array(span.start, span.end)))"
    )
    return F.arrow_udf(strip_batch, result_type)(affected_text_col, span_bounds_col)


def _build_span_lookup(docs_df: DataFrame, length: int, prefilter: bool) -> DataFrame:
    """Build a lookup table of duplicate ``spans`` keyed by ``doc``, omitting documents that have none."""
    if length < 1:
        raise ValueError("the length of a repeat must be at least 1")
    texts_df = select_keyed_text(with_small_batches(docs_df))
    with ScratchStorage() as scratch:
        if prefilter:
            runs_df = scratch.save(classify_windows(texts_df, length))
            unresolved_runs_df = _collect_runs_by_doc(runs_df.filter(f"state = {OPEN}"))
            candidates_df = texts_df.join(
                materialize_lookup(
                    unresolved_runs_df, f"{DOC_KEY_BYTES} + 32 * size(runs)"
                ),
                "doc",
            )
            duplicates_df = _find_duplicates_by_suffix_sort(
                candidates_df, length, scratch
            ).union(runs_df.filter(f"state = {COPY}").drop("state"))
        else:
            all_windows_expr = f"array(named_struct('start', 0, 'windows', octet_length(text) - {length - 1})) AS runs"
            candidates_df = texts_df.filter(
                f"octet_length(text) >= {length}"
            ).selectExpr("*", all_windows_expr)
            duplicates_df = _find_duplicates_by_suffix_sort(
                candidates_df, length, scratch
            )

        # Merge intervals: with starts and ends sorted separately, a gap exists wherever a start exceeds the previous end.
        ends_expr = f"sort_array(transform(runs, run -> run.start + run.windows + {length - 1})) AS ends"
        intervals_df = _collect_runs_by_doc(duplicates_df).selectExpr(
            "doc", "runs.start AS starts", ends_expr
        )
        merged_df = scratch.save(intervals_df).selectExpr(
            "doc",
            "filter(starts, (at, n) -> coalesce(at > get(ends, n - 1), true)) AS start",
            "filter(ends, (at, n) -> coalesce(at < get(starts, n + 1), true)) AS end",
        )
        return materialize_lookup(
            merged_df.selectExpr("doc", "arrays_zip(start, end) AS spans"),
            f"{DOC_KEY_BYTES} + 32 * size(spans)",
        )


def _collect_runs_by_doc(runs: DataFrame) -> DataFrame:
    """Collect each document's runs into a sorted array, bounded by text size since there are fewer runs than bytes."""
    return runs.groupBy("doc").agg(
        F.expr("sort_array(collect_list(struct(start, windows))) AS runs")
    )


def _find_duplicates_by_suffix_sort(
    candidates_df: DataFrame, length: int, scratch: ScratchStorage
) -> DataFrame:
    """Find the candidate windows in ``runs`` that duplicate an earlier candidate, and return them as runs."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in iter_block_slices(
                pc.binary_length(batch["text"]), 4 * STRING_BYTES
            ):
                yield _extract_passages(batch[block_slice], length)

    def build_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[block_slice]
            for batch in batches
            for block_slice in iter_block_slices(batch["size"], STRING_BYTES)
        )
        for string_id, block in enumerate(
            blocks, TaskContext.get().partitionId() << 32
        ):
            yield _concat_passages(string_id, block, length)

    passages_df = candidates_df.mapInArrow(
        extract_batches, f"doc {DOC_KEY_TYPE}, start int, bytes binary"
    ).distinct()
    sorted_df = (
        scratch.save(passages_df)
        .orderBy("doc", "start")
        .withColumn("size", F.octet_length("bytes"))
    )
    strings_df = scratch.save(
        sorted_df.mapInArrow(build_strings, f"{STRING_SCHEMA}, {_ORIGINS_FIELD}")
    )
    duplicates_df = find_duplicate_prefixes(strings_df.drop("origins"), length, scratch)
    cogrouped = (
        strings_df.select("string", "origins")
        .groupBy("string")
        .cogroup(duplicates_df.groupBy("address"))
    )
    return cogrouped.applyInArrow(
        _map_positions_to_runs, f"doc {DOC_KEY_TYPE}, start int, windows int"
    )


def _extract_passages(block: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Extract the bytes covered by each run of windows, splitting long runs into overlapping passages."""
    texts = block["text"].cast(pa.large_binary()).to_pylist()
    runs = block["runs"].flatten()
    run_rows = np.repeat(np.arange(len(texts)), block["runs"].value_lengths()).tolist()
    passage_rows, starts, passages = [], [], []
    for row, run_start, num_windows in zip(
        run_rows, *(column.to_pylist() for column in runs.flatten()), strict=True
    ):
        for start in range(run_start, run_start + num_windows, STRING_BYTES):
            passage_rows.append(row)
            starts.append(start)
            passages.append(
                texts[row][
                    start : min(start + STRING_BYTES, run_start + num_windows)
                    + length
                    - 1
                ]
            )
    origins = {
        "doc": block["doc"].take(pa.array(passage_rows, pa.int64())),
        "start": pa.array(starts, pa.int32()),
    }
    return pa.record_batch(origins | {"bytes": pa.array(passages, pa.binary())})


def _concat_passages(
    number: int, passages: pa.RecordBatch, length: int
) -> pa.RecordBatch:
    """Concatenate passages into one string. String ids follow corpus order, so earlier positions are earlier windows."""
    data, offsets = get_string_buffers(passages["bytes"])
    is_window_start = np.arange(length, len(data) + length) <= np.repeat(
        offsets[1:], np.diff(offsets)
    )
    origins = pa.StructArray.from_arrays(
        [passages["doc"], passages["start"], offsets[:-1]], ["doc", "start", "offset"]
    )
    origins_list = pa.ListArray.from_arrays([0, len(origins)], origins)
    return pa.record_batch(
        build_string_row(number, data, is_window_start) | {"origins": origins_list}
    )


def _map_positions_to_runs(string: pa.Table, repeats: pa.Table) -> pa.Table:
    """Map duplicate positions in a concatenated string back to runs of windows in the source documents."""
    doc_keys, starts, offsets = string["origins"][0].values.flatten()
    positions = np.sort(unpack(repeats, "position", np.int32))
    passage_indices = np.searchsorted(offsets.to_numpy(), positions, "right") - 1
    run_boundaries = np.flatnonzero(
        differs_from_previous(passage_indices, positions - np.arange(len(positions)))
    )
    run_starts = (starts.to_numpy() - offsets.to_numpy())[
        passage_indices[run_boundaries]
    ] + positions[run_boundaries]
    runs = {
        "start": run_starts.astype(np.int32),
        "windows": np.diff(run_boundaries, append=len(positions)).astype(np.int32),
    }
    return pa.table(
        {"doc": doc_keys.take(passage_indices[run_boundaries]).cast(DOC_KEY_ARROW_TYPE)}
        | runs
    )

"""Document quality classifier: a factorisation machine over hashed words, text statistics and metadata."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractflow.llm.arrays import (
    Words,
    iter_block_slices,
    get_string_buffers,
    count_occurrences,
    mix64,
    iter_text_blocks,
)
from contractflow.llm.corpus import UTF8_TEXT_EXPR, TEXT_EXPR
from contractflow.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
)
from contractflow.llm.scratch import materialize_lookup, with_small_batches

# Default metadata feature, available for every document: the log2 bucket of its size in bytes.
SIZE_CLASS_EXPR = f"floor(log2(1 + octet_length({TEXT_EXPR})))"

WORD_BUCKETS = 4096
METADATA_BUCKETS = 256

# Byte classes whose relative frequencies are used as features. Non-ASCII bytes count as lowercase letters.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,",
    "!?",
    "'\"():;-",
)
_CLASS_BY_BYTE = np.array(
    [
        next(
            (i for i, chars in enumerate(_BYTE_CLASSES) if chr(byte) in chars),
            len(_BYTE_CLASSES),
        )
        for byte in range(128)
    ]
    + [0] * 128,
    np.uint8,
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_NUM_STATISTICS = _NUM_BYTE_CLASSES + 5

# Feature index layout: text statistics, a constant term, metadata buckets, word buckets.
_METADATA_OFFSET = _NUM_STATISTICS + 1
_WORD_OFFSET = _METADATA_OFFSET + METADATA_BUCKETS
_DENSE_PENALTY, _HASHED_PENALTY = 3e-4, 3e-3
_BLOCK_BYTES = 1 << 21


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier. Its size (about 300 KB) depends only on the bucket and factor counts."""

    machine: FactorizationMachine
    centre: np.ndarray
    scale: np.ndarray
    metadata: tuple[str, ...]

    def score(self) -> Column:
        """Return a column with the probability that each row's full text is high quality.

        The score depends only on the text and the model's metadata expressions, so duplicate rows get the same score.
        Null text is treated as empty, and null metadata is its own category.
        """

        def score_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            block_scores = [np.empty(0)]
            for block_slice in iter_block_slices(pc.binary_length(texts), _BLOCK_BYTES):
                features = _standardize(
                    _extract_features(texts[block_slice], metadata[block_slice]),
                    self.centre,
                    self.scale,
                )
                block_scores.append(self.machine.probabilities(features))
            return pa.array(np.concatenate(block_scores))

        return F.arrow_udf(score_batch, "double")(
            F.expr(UTF8_TEXT_EXPR), _hash_metadata(self.metadata)
        )


def train(
    docs_df: DataFrame,
    labels_df: DataFrame,
    metadata: Sequence[str] = (SIZE_CLASS_EXPR,),
    max_examples: int = 8000,
    plan: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a quality model on ``labels_df``, which has two columns: document id and label (1 = good, 0 = bad).

    ``metadata`` lists SQL expressions over ``docs_df``, each used as a categorical feature. Up to ``max_examples``
    labelled documents are sampled by a seeded hash of the id. Features are extracted on the executors, and only the
    feature vectors (at most ``WORD_BUCKETS`` plus a few values each) are collected to the driver for fitting.

    Null ids, null labels and labels with no matching document are ignored. Multiple labels for an id are averaged,
    and if an id has multiple texts, one is chosen deterministically. With no training examples, every score is 0.5.
    """
    valid_labels_df = (
        labels_df.toDF("doc_id", "label")
        .dropna()
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
    )
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.avg(F.col("label").cast("double")).alias("label")
    )
    sample_df = materialize_lookup(
        valid_labels_df.orderBy(F.xxhash64(F.lit(plan.seed), "doc_id"), "doc_id").limit(
            max_examples
        ),
        24,
    )
    inputs_df = docs_df.select(
        "doc_id",
        F.struct(F.expr(f"{UTF8_TEXT_EXPR} AS text"), _hash_metadata(metadata)).alias(
            "x"
        ),
    )
    examples_df = (
        with_small_batches(inputs_df)
        .join(sample_df, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("x").alias("x"))
    )
    examples_df = examples_df.selectExpr("CAST(doc_id AS long)", "label", "x.*")
    table = examples_df.mapInArrow(
        _featurize_batches,
        "doc_id long, label double, indices array<short>, values array<float>",
    )
    table = table.toArrow().sort_by("doc_id")

    indices, values = (table[name].combine_chunks() for name in ("indices", "values"))
    features = SparseRows(
        indices.flatten().to_numpy(),
        values.flatten().to_numpy(),
        indices.value_lengths().to_numpy(),
    )
    statistics = (
        features.values[features.indices < _NUM_STATISTICS]
        .reshape(-1, _NUM_STATISTICS)
        .astype(np.float64)
    )
    if not len(statistics):
        statistics = np.zeros((1, _NUM_STATISTICS))
    mean = statistics.mean(axis=0)
    scale = np.maximum(statistics.std(axis=0), 0.1)
    penalties = np.where(
        np.arange(_WORD_OFFSET + WORD_BUCKETS) < _METADATA_OFFSET,
        _DENSE_PENALTY,
        _HASHED_PENALTY,
    )
    fm_model = FactorizationMachine.fit(
        _standardize(features, mean, scale), table["label"].to_numpy(), penalties, plan
    )
    return QualityModel(fm_model, mean, scale, tuple(metadata))


def filter_by_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows scoring at least ``threshold``, with all columns unchanged. Empty input returns no rows."""
    return docs_df.filter(model.score() >= threshold)


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hash_cols = [
        F.xxhash64(F.lit(i), F.expr(expr).cast("string"))
        for i, expr in enumerate(metadata)
    ]
    return (
        F.array(*(F.pmod(col, F.lit(METADATA_BUCKETS)) for col in hash_cols))
        .cast("array<long>")
        .alias("metadata")
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        features = _extract_features(block["text"], block["metadata"])
        offsets = pa.array(
            np.append(features.starts, len(features.indices)), pa.int32()
        )
        columns = {
            "indices": features.indices.astype(np.int16),
            "values": features.values,
        }
        columns = {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in columns.items()
        }
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "label": block["label"]} | columns
        )


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build sparse feature vectors. Word features are sqrt(relative bucket frequency), giving them unit L2 norm."""
    words, num_texts = Words.of(texts), len(texts)
    flat_indices = words.owners * WORD_BUCKETS + (
        words.hashes % np.uint64(WORD_BUCKETS)
    ).view(np.int64)
    flat_indices, term_counts = np.unique(flat_indices, return_counts=True)
    row_indices, buckets = np.divmod(flat_indices, WORD_BUCKETS)

    metadata_indices = _METADATA_OFFSET + metadata.flatten().to_numpy().reshape(
        num_texts, -1
    )
    non_word_indices = np.hstack(
        [np.tile(np.arange(_METADATA_OFFSET), (num_texts, 1)), metadata_indices]
    )
    non_word_values = np.hstack(
        [
            _compute_text_statistics(texts, words),
            np.ones((num_texts, 1 + metadata_indices.shape[1])),
        ]
    )
    buckets_per_row = np.bincount(row_indices, minlength=num_texts)
    insert_at = np.repeat(
        np.cumsum(buckets_per_row) - buckets_per_row, non_word_indices.shape[1]
    )
    return SparseRows(
        np.insert(_WORD_OFFSET + buckets, insert_at, non_word_indices.ravel()),
        np.insert(
            np.sqrt(term_counts / words.counts[row_indices]),
            insert_at,
            non_word_values.ravel(),
        ).astype(np.float32),
        buckets_per_row + non_word_indices.shape[1],
    )


def _compute_text_statistics(texts: pa.Array, words: Words) -> np.ndarray:
    """Compute byte class frequencies, word count, bytes per word and repetition ratios for each text."""
    data, offsets = get_string_buffers(texts)
    byte_classes = np.split(_CLASS_BY_BYTE[data], offsets[1:-1])
    byte_counts = np.diff(offsets)
    word_counts = np.maximum(words.counts, 1)
    class_ratios = (
        np.array(
            [np.bincount(row, minlength=_NUM_BYTE_CLASSES) for row in byte_classes]
        )
        / np.maximum(byte_counts, 1)[:, None]
    )

    def compute_word_ratio(mask: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners[mask], minlength=len(texts)) / word_counts

    text_salt = mix64(words.owners.astype(np.uint64))
    return np.column_stack(
        [
            np.sqrt(class_ratios),
            np.log1p(words.counts),
            np.log1p(byte_counts / word_counts),
            compute_word_ratio(
                (words.hashes == np.roll(words.hashes, 1)) & (words.places > 0)
            ),
            compute_word_ratio(count_occurrences(words.hashes ^ text_salt) > 1),
            compute_word_ratio(count_occurrences(words.grams(3) ^ text_salt) > 1),
        ]
    )


def _standardize(
    features: SparseRows, mean: np.ndarray, scale: np.ndarray
) -> SparseRows:
    """Convert the text statistics to z-scores, clipped to [-5, 5] so that no single feature dominates."""
    values = features.values.copy()
    stat_positions = features.starts[:, None] + np.arange(_NUM_STATISTICS)
    values[stat_positions] = np.clip((values[stat_positions] - mean) / scale, -5, 5)
    return SparseRows(features.indices, values, features.sizes)

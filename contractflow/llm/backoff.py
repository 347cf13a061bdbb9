"""Document scoring with a stupid-backoff language model (Brants et al., "Large Language Models in Machine
Translation", 2007), implemented as an aggregation, a join and a sum.

A word's score is the relative frequency of the longest known n-gram ending at it, multiplied by the backoff factor
once per longer unknown n-gram. For each order, documents are exploded into hash-partitioned n-grams. These are
aggregated into a count table, then joined to it to look up each n-gram's count. The counts are shuffled back to their
documents, where the word scores are summed.

Documents are exploded in blocks, and each block pre-aggregates its n-grams so that frequent ones do not become hot
keys. An n-gram is identified by its partition and 48 more bits of its hash, giving a collision rate of about one in
250 million.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.llm.arrays import (
    Words,
    get_string_buffers,
    factorize,
    count_occurrences,
    iter_text_blocks,
    find_word_spans,
)
from contractflow.llm.corpus import UTF8_TEXT_EXPR
from contractflow.llm.parcels import (
    as_binary,
    pack,
    parcel_schema,
    argsort_by_address,
    record_counts,
    unpack,
)
from contractflow.llm.scratch import (
    ScratchStorage,
    choose_group_count,
    save,
    save_and_sum,
)
from contractflow.runtime import create_local_df

BLOCK_BYTES = 1 << 22
GRAMS_PER_PARTITION = 1 << 20

_NGRAM_DTYPE = np.dtype("S6")
_SCORE_SCHEMA = "doc_id long, n_words long, n_unknown long, log10_score double"


@dataclass(frozen=True)
class NgramCounts:
    """One table of ``partition``, ``gram`` and ``count`` per order, from 1 up. ``words`` is the corpus word count."""

    tables: Sequence[DataFrame]
    partitions: int
    words: int

    def write(self, path: str) -> None:
        """Write the model to a new directory."""
        for order, counts_df in enumerate(self.tables, 1):
            counts_df.write.parquet(f"{path}/order-{order}")
        metadata = [(len(self.tables), self.partitions, self.words)]
        spark = self.tables[0].sparkSession
        create_local_df(
            spark, metadata, "orders long, partitions long, words long"
        ).write.parquet(f"{path}/shape")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> NgramCounts:
        max_order, partitions, total_words = spark.read.parquet(f"{path}/shape").first()
        return cls(
            [spark.read.parquet(f"{path}/order-{i + 1}") for i in range(max_order)],
            partitions,
            total_words,
        )


def count_ngrams(corpus_df: DataFrame, order: int = 3) -> NgramCounts:
    """Count all n-grams of 1 to ``order`` lowercased words in ``corpus_df``. N-grams never span documents."""
    return _build_ngram_counts(
        *save_and_sum(_build_blocks(corpus_df), "n_words"), order, least=1
    )


def score(docs_df: DataFrame, counts: NgramCounts, backoff: float = 0.4) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_unknown``, total ``log10_score`` and ``perplexity``.

    The first words of a text use the shorter n-grams available to them, with no backoff penalty. An unknown word backs
    off once more, to 1 / (corpus size + 1). Scores are not probabilities and are only meaningful for comparison.

    A null or empty text has no words, a score of 0 and a null perplexity. Texts are never truncated. Each row is
    scored independently, regardless of its id. Other columns are ignored, and empty input returns no rows.
    """
    with ScratchStorage() as scratch:
        return _score_blocks(
            scratch.save(_build_blocks(docs_df)), counts, backoff, False, scratch
        )


def score_leave_one_out(
    docs_df: DataFrame, order: int = 3, backoff: float = 0.4
) -> DataFrame:
    """Like ``score``, but score each row against the counts from all other rows, including its duplicates.

    Counting a text's own n-grams would inflate its score regardless of content. With those excluded, n-grams that
    occur only once in the corpus can never match, so they are pruned from the count tables.
    """
    with ScratchStorage() as scratch:
        blocks_df, total_words = scratch.save_and_sum(_build_blocks(docs_df), "n_words")
        return _score_blocks(
            blocks_df,
            _build_ngram_counts(blocks_df, total_words, order, least=2),
            backoff,
            True,
            scratch,
        )


def _build_blocks(docs_df: DataFrame) -> DataFrame:
    """Pack documents into compressed blocks. The result must be materialized, as counts are joined back by block id."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(
            iter_text_blocks(batches, BLOCK_BYTES),
            TaskContext.get().partitionId() << 32,
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as stream:
                stream.write_batch(block)
            num_words = len(find_word_spans(*get_string_buffers(block["text"]))[0])
            content = sink.getvalue().to_pybytes()
            yield pa.record_batch(
                {"block": [block_id], "n_words": [num_words], "content": [content]}
            )

    texts_df = docs_df.selectExpr("CAST(doc_id AS long)", f"{UTF8_TEXT_EXPR} AS text")
    return texts_df.mapInArrow(
        serialize_blocks, "block long, n_words long, content binary"
    )


def _opened(content: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(content.as_py()).read_next_batch()


def _get_partition_ids(ngram_hashes: np.ndarray, partitions: int) -> np.ndarray:
    return (((ngram_hashes >> 32) * np.uint64(partitions)) >> 32).view(np.int64)


def _explode_ngrams(blocks_df: DataFrame, order: int, partitions: int) -> DataFrame:
    """Return each block's distinct n-grams and their counts, packed by target partition."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, content in zip(
                batch["block"].to_pylist(), batch["content"], strict=True
            ):
                words = Words.of(_opened(content)["text"])
                ngrams, codes = factorize(words.grams(order)[words.places >= order - 1])
                truncated_hashes = ngrams.astype("<u8").view("S8").astype(_NGRAM_DTYPE)
                counts = np.bincount(codes).astype(np.uint32)
                yield pack(
                    _get_partition_ids(ngrams, partitions),
                    block_id,
                    gram=truncated_hashes,
                    count=counts,
                )

    return blocks_df.mapInArrow(explode, parcel_schema("gram", "count"))


def _unpack_ngrams(packed: pa.Table) -> np.ndarray:
    return unpack(packed, "gram", _NGRAM_DTYPE).astype("S8").view("<i8")


def _build_count_table(ngrams_df: DataFrame, least: int) -> DataFrame:
    def sum_counts(packed: pa.Table) -> pa.Table:
        ngrams, codes = factorize(_unpack_ngrams(packed))
        totals = np.bincount(codes, unpack(packed, "count", np.uint32)).astype(np.int64)
        meets_min_count = totals >= least
        partition_ids = np.full(meets_min_count.sum(), packed["address"][0].as_py())
        return pa.table(
            {
                "partition": partition_ids,
                "gram": ngrams[meets_min_count],
                "count": totals[meets_min_count],
            }
        )

    return ngrams_df.groupBy("address").applyInArrow(
        sum_counts, "partition long, gram long, count long"
    )


def _build_ngram_counts(
    blocks_df: DataFrame, words: int, order: int, least: int
) -> NgramCounts:
    if order < 1:
        raise ValueError("the order must be at least 1")
    partitions = choose_group_count(blocks_df.sparkSession, words, GRAMS_PER_PARTITION)
    tables = [
        _build_count_table(_explode_ngrams(blocks_df, n, partitions), least)
        for n in range(1, order + 1)
    ]
    return NgramCounts(tables, partitions, words)


def _join_counts(
    ngrams_df: DataFrame, table: DataFrame, count_dtype: np.dtype
) -> DataFrame:
    """Left join packed n-grams to the count table per partition, returning each block's counts in input order."""

    def lookup_counts(packed: pa.Table, count_table: pa.Table) -> pa.Table:
        matched_counts = count_table["count"].take(
            pc.index_in(_unpack_ngrams(packed), count_table["gram"].combine_chunks())
        )
        offsets = np.append(0, np.cumsum(record_counts(packed, "gram", _NGRAM_DTYPE)))
        counts = as_binary(
            matched_counts.fill_null(0).to_numpy().astype(count_dtype), offsets
        )
        return pa.table(
            {
                "block": packed["sender"],
                "partition": packed["address"],
                "counts": counts,
            }
        )

    cogrouped = ngrams_df.groupBy("address").cogroup(table.groupBy("partition"))
    return cogrouped.applyInArrow(
        lookup_counts, "block long, partition long, counts binary"
    )


def _score_blocks(
    blocks_df: DataFrame,
    counts: NgramCounts,
    backoff: float,
    leave_one_out: bool,
    scratch: ScratchStorage,
) -> DataFrame:
    """Score each block's documents. Orders are joined sequentially, so only one has shuffle files at a time."""
    if not 0 < backoff <= 1:
        raise ValueError("the backoff factor must lie above 0 and not above 1")
    orders = range(1, len(counts.tables) + 1)
    partitions = counts.partitions
    total_words = counts.words
    count_dtype = np.min_scalar_type(total_words)
    count_dfs = [
        scratch.save(
            _join_counts(_explode_ngrams(blocks_df, n, partitions), table, count_dtype)
        ).withColumn("n", F.lit(n))
        for n, table in zip(orders, counts.tables, strict=True)
    ]

    def get_counts_by_word(words: Words, block_counts: pa.Table, n: int) -> np.ndarray:
        """Return the count of the n-gram ending at each word, or 0 for the first ``n - 1`` words of a text."""
        has_full_ngram = words.places >= n - 1
        ngrams, codes = factorize(words.grams(n)[has_full_ngram])
        counts_by_ngram = np.empty(len(ngrams), np.int64)
        block_counts = block_counts.filter(pc.equal(block_counts["n"], n)).sort_by(
            "partition"
        )
        counts_by_ngram[argsort_by_address(_get_partition_ids(ngrams, partitions))] = (
            unpack(block_counts, "counts", count_dtype)
        )
        in_doc_counts = (
            count_occurrences(words.owners[has_full_ngram] * len(ngrams) + codes)
            if leave_one_out
            else 0
        )
        counts_by_word = np.zeros(len(has_full_ngram), np.int64)
        counts_by_word[has_full_ngram] = counts_by_ngram[codes] - in_doc_counts
        return counts_by_word

    def score_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        docs = _opened(block["content"][0])
        words = Words.of(docs["text"])
        corpus_sizes = np.repeat(
            total_words - words.counts * leave_one_out, words.counts
        )
        matched_orders = np.zeros(len(corpus_sizes), np.int64)
        context_counts = corpus_sizes
        frequencies = 1 / (corpus_sizes + 1)
        for n in orders:
            ngram_counts = get_counts_by_word(words, block_counts, n)
            is_known = (ngram_counts > 0) & (context_counts > 0)
            matched_orders[is_known], frequencies[is_known] = (
                n,
                ngram_counts[is_known] / context_counts[is_known],
            )
            context_counts = np.roll(ngram_counts, 1)
        word_scores = np.log10(frequencies) + (
            np.minimum(words.places + 1, len(orders)) - matched_orders
        ) * np.log10(backoff)
        unknown_counts = np.bincount(
            words.owners[matched_orders == 0], minlength=docs.num_rows
        )
        doc_scores = np.bincount(words.owners, word_scores, docs.num_rows).astype(
            np.float64
        )
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_words": words.counts,
                "n_unknown": unknown_counts,
                "log10_score": doc_scores,
            }
        )

    cogrouped = blocks_df.groupBy("block").cogroup(
        reduce(DataFrame.union, count_dfs).groupBy("block")
    )
    perplexity_expr = "pow(10, -try_divide(log10_score, n_words)) AS perplexity"
    return save(cogrouped.applyInArrow(score_block, _SCORE_SCHEMA)).selectExpr(
        "*", perplexity_expr
    )

"""Incremental exact deduplication of a corpus that arrives in batches.

Each completed batch is indexed as an immutable snapshot: buckets of digest keys, each with a binary fuse filter. A new
batch probes the filters with its keys, and only the positives are joined to the buckets. Matching keys only identify
candidates, which are then verified byte for byte. Duplicates within the new batch are grouped separately. The texts of
non-candidate documents are never compared.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractflow.llm.corpus import (
    DOC_KEY_BYTES,
    ID,
    drop_marked_duplicates,
    select_keyed_text,
    to_external_id,
)
from contractflow.llm.fuse_filter import FuseFilter
from contractflow.llm.scratch import (
    choose_group_count,
    materialize_lookup,
    save,
    save_and_sum,
)

KEY_DIGITS = 15
KEYS_PER_BUCKET = 1 << 20

KeepStrategy = Literal["max", "min"]


@dataclass(frozen=True)
class Snapshot:
    """An index over ``docs``, which must not change afterwards. ``entries`` has one row per distinct text."""

    docs: DataFrame
    entries: DataFrame
    filters: DataFrame
    buckets: int

    def write(self, path: str) -> None:
        """Write the index to a new directory."""
        self.entries.repartition("bucket").sortWithinPartitions(
            "bucket", "key"
        ).write.parquet(f"{path}/entries")
        self.filters.withColumn("buckets", F.lit(self.buckets)).write.parquet(
            f"{path}/filters"
        )

    @classmethod
    def read(cls, path: str, docs_df: DataFrame) -> Snapshot:
        entries_df, filters_df = (
            docs_df.sparkSession.read.parquet(f"{path}/{name}")
            for name in ("entries", "filters")
        )
        return cls(
            docs_df,
            entries_df,
            filters_df.drop("buckets"),
            filters_df.selectExpr("coalesce(max(buckets), 1)").first()[0],
        )


def seal(docs_df: DataFrame) -> Snapshot:
    """Index ``docs_df`` so that later batches can be deduplicated against it."""
    return _build_snapshot(
        docs_df,
        *save_and_sum(_with_digest(select_keyed_text(docs_df)).drop("text"), "1"),
    )


def split_by_id_range(docs_df: DataFrame, count: int) -> list[DataFrame]:
    """Split the rows by ascending id range into up to ``count`` similarly sized batches, simulating arrival order."""
    ids_df = docs_df.selectExpr("CAST(doc_id AS double) AS id")
    quantiles = sorted(
        set(ids_df.approxQuantile("id", [i / count for i in range(1, count)], 0.01))
    )
    bounds = [
        -(2**63),
        *(min(int(quantile), 2**63 - 1) for quantile in quantiles),
        2**63,
    ]
    return [
        docs_df.filter(F.expr(ID).between(low, high - 1))
        for low, high in pairwise(bounds)
        if low < high
    ]


def find_exact_duplicates(
    batches: Sequence[DataFrame],
    snapshots: Sequence[Snapshot] = (),
    keep: KeepStrategy = "max",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Each batch is checked against ``snapshots`` and all earlier batches. A duplicate group consists of all snapshot and
    batch rows with byte-identical text. The largest id in each group is kept, or the smallest if ``keep`` is "min".

    Null and empty texts form one group. Null ids sort first. Rows with the same id and text all count towards the
    group size and get the same result. Texts are never truncated, other columns are ignored, and empty batches
    produce no rows.
    """
    return _mark_duplicates(batches, snapshots, keep).drop("doc")


def drop_exact_duplicates(
    batches: Sequence[DataFrame],
    snapshots: Sequence[Snapshot] = (),
    keep: KeepStrategy = "max",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns, deduplicated on id and text."""
    marked_df = _mark_duplicates(batches, snapshots, keep).filter("group_size > 1")
    return drop_marked_duplicates(reduce(DataFrame.union, batches), marked_df)


def _mark_duplicates(
    batches: Sequence[DataFrame], snapshots: Sequence[Snapshot], keep: KeepStrategy
) -> DataFrame:
    if keep not in ("max", "min") or not batches:
        raise ValueError("give at least one batch, and keep the 'max' or the 'min' id")
    all_snapshots = list(snapshots)
    digest_dfs = []
    group_dfs = []
    for batch_number, batch_df in enumerate(batches, 1):
        digests_df, num_rows = save_and_sum(
            _with_digest(select_keyed_text(batch_df)).drop("text"), "1"
        )
        digest_dfs.append(digests_df)
        group_dfs.append(_find_duplicate_groups(batch_df, digests_df, all_snapshots))
        if batch_number < len(batches):
            all_snapshots.append(_build_snapshot(batch_df, digests_df, num_rows))

    # Groups are cumulative: a text's group in its last batch includes the rows from earlier batches.
    final_groups = reduce(DataFrame.union, group_dfs).groupBy("text_sha256")
    final_groups = final_groups.agg(
        F.expr(f"{keep}({keep}_id) AS keep_id"), F.expr("max(copies) AS copies")
    )
    return (
        reduce(DataFrame.union, digest_dfs)
        .join(materialize_lookup(final_groups, 96), "text_sha256", "left")
        .selectExpr(
            "doc",
            f"{to_external_id('doc.id')} AS doc_id",
            f"{to_external_id('coalesce(keep_id, doc.id)')} AS keep_id",
            "coalesce(copies, 1) AS group_size",
            "coalesce(keep_id = doc.id, true) AS kept",
            "text_sha256",
        )
    )


def _with_digest(texts_df: DataFrame) -> DataFrame:
    key_expr = f"CAST(conv(left(text_sha256, {KEY_DIGITS}), 16, 10) AS long) AS key"
    return texts_df.selectExpr("*", "sha2(text, 256) AS text_sha256").selectExpr(
        "*", key_expr
    )


def _aggregate_duplicates(rows: DataFrame, *keys: str) -> DataFrame:
    id_range_aggs = F.expr("min(doc.id) AS min_id"), F.expr("max(doc.id) AS max_id")
    return rows.groupBy(*map(F.expr, keys)).agg(
        *id_range_aggs, F.expr("count(*) AS copies")
    )


def _build_snapshot(docs_df: DataFrame, digests_df: DataFrame, count: int) -> Snapshot:
    num_buckets = choose_group_count(docs_df.sparkSession, count, KEYS_PER_BUCKET)
    entries_df = _aggregate_duplicates(
        digests_df, "key", "text_sha256", "doc.variant AS variant"
    ).drop("text_sha256")
    entries_df = save(
        entries_df.withColumn("bucket", F.pmod("key", F.lit(num_buckets)))
    )
    keys_by_bucket = entries_df.select("bucket", "key").groupBy("bucket")
    filters_df = keys_by_bucket.applyInArrow(
        _build_filter, "bucket long, seed long, segment_length long, cells binary"
    )
    return Snapshot(docs_df, entries_df, save(filters_df), num_buckets)


def _build_filter(keys: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.of(keys["key"].to_numpy())
    metadata = {
        "bucket": keys["bucket"][:1],
        "seed": [fuse_filter.seed],
        "segment_length": [fuse_filter.segment_length],
    }
    return pa.table(metadata | {"cells": [fuse_filter.cells.tobytes()]})


def _probe_filter(keys: pa.Table, filters: pa.Table) -> pa.Table:
    if not filters.num_rows:
        return keys.select(["bucket", "key"])[:0]
    (filter_row,) = filters.to_pylist()
    fuse_filter = FuseFilter(
        filter_row["seed"],
        filter_row["segment_length"],
        np.frombuffer(filter_row["cells"], np.uint16),
    )
    return keys.select(["bucket", "key"]).filter(
        fuse_filter.contains(keys["key"].to_numpy())
    )


def _find_snapshot_matches(
    keys: DataFrame, count: int, snapshot: Snapshot
) -> DataFrame:
    """Return the snapshot entries matching the ``count`` distinct ``keys``, prefiltered by its fuse filters.

    If the batch is much larger than the snapshot, each filter is replicated across several tasks.
    """
    num_shards = count // (snapshot.buckets * KEYS_PER_BUCKET) + 1
    probes_df = keys.selectExpr(
        "key",
        f"pmod(key, {snapshot.buckets}) AS bucket",
        f"pmod(xxhash64(key), {num_shards}) AS share",
    )
    filters_df = snapshot.filters.selectExpr(
        "*", f"explode(sequence(0L, {num_shards - 1})) AS share"
    )
    cogrouped = probes_df.groupBy("bucket", "share").cogroup(
        filters_df.groupBy("bucket", "share")
    )
    positives_df = materialize_lookup(
        cogrouped.applyInArrow(_probe_filter, "bucket long, key long"), 24
    )
    matches_df = snapshot.entries.join(positives_df, ["bucket", "key"], "left_semi")
    representative_expr = "named_struct('id', max_id, 'variant', variant) AS doc"
    return materialize_lookup(
        matches_df.selectExpr(representative_expr, "key", "min_id", "max_id", "copies"),
        DOC_KEY_BYTES + 32,
    )


def _find_duplicate_groups(
    batch_df: DataFrame, digests_df: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Return the min id, max id and row count of each batch text duplicated within the batch or in a snapshot."""
    keys_df, num_keys = save_and_sum(digests_df.groupBy("key").count(), "1")
    match_dfs = [
        _find_snapshot_matches(keys_df, num_keys, snapshot) for snapshot in snapshots
    ]
    candidate_keys_df = reduce(
        DataFrame.union,
        (df.select("key") for df in (keys_df.filter("count > 1"), *match_dfs)),
    )
    candidates_df = (
        digests_df.join(materialize_lookup(candidate_keys_df, 16), "key", "left_semi")
        .select("doc")
        .distinct()
    )
    texts_df = select_keyed_text(batch_df).join(
        materialize_lookup(candidates_df, DOC_KEY_BYTES), "doc", "left_semi"
    )
    batch_groups_df = save(_with_digest(_aggregate_duplicates(texts_df, "text")))

    group_dfs = [batch_groups_df.drop("key", "text")]
    for snapshot, entries_df in zip(snapshots, match_dfs, strict=True):
        snapshot_texts_df = (
            select_keyed_text(snapshot.docs)
            .join(entries_df, "doc")
            .drop("doc")
            .distinct()
        )
        group_dfs.append(
            batch_groups_df.select("key", "text", "text_sha256")
            .join(snapshot_texts_df, ["key", "text"])
            .drop("key", "text")
        )
    merge_aggs = (
        F.expr("min(min_id) AS min_id"),
        F.expr("max(max_id) AS max_id"),
        F.expr("sum(copies) AS copies"),
    )
    return (
        reduce(DataFrame.unionByName, group_dfs)
        .groupBy("text_sha256")
        .agg(*merge_aggs)
        .filter("copies > 1")
    )

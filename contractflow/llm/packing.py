"""Pack documents into fixed-capacity training sequences using best-fit bin packing with conflicts.

Only documents that exceed the capacity are split (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).
Chunks are randomly assigned to equal-sized batches, so a large source or cluster is spread across all of them, and
each batch is packed independently. A batch's largest cluster is placed first, since each of its chunks needs a
separate bin anyway. The remaining chunks follow in descending order of length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractflow.llm.scratch import save, with_small_batches
from contractflow.operators.numbering import number_rows

_CHUNK_SCHEMA = "doc_id long, source string, cluster long, start long, length long"


@dataclass(frozen=True)
class PackingRules:
    """Bin constraints: one chunk per duplicate cluster, up to ``max_sources`` sources, no source pair in ``apart``."""

    capacity: int = 2048
    max_sources: int = 3
    apart: Sequence[tuple[str, str]] = ()
    lot_size: int = 8192

    def __post_init__(self) -> None:
        if min(self.capacity, self.max_sources, self.lot_size) < 1:
            raise ValueError("capacity, max_sources and lot_size must be positive")


def pack(
    docs: DataFrame,
    length: Column,
    cluster: Column,
    rules: PackingRules = PackingRules(),
) -> DataFrame:
    """Pack documents into bins and return one row per chunk.

    The output columns are ``doc_id``, ``source``, ``cluster``, ``start``, ``length``, ``bin_id`` and ``bin_offset``.
    ``start`` is the chunk's offset in its document and ``bin_offset`` its offset in its bin. Bin ids have gaps.

    The ``length`` argument is a document's token count, and ``cluster`` is the integer id of its duplicate cluster,
    or null if it has none.

    A document of null, zero or negative length gets one row of length 0 and no bin. A null source is treated as a
    distinct source, null ids are preserved, and duplicate rows are each packed. Ties are broken by a hash of the id,
    so the result is independent of input order. Other columns are ignored, and empty input returns no rows.
    """
    doc_lengths = with_small_batches(docs).select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        cluster.cast("long").alias("cluster"),
        F.greatest(length.cast("long"), F.lit(0)).alias("total"),
    )
    chunks = (
        save(doc_lengths)
        .selectExpr(
            "*",
            f"explode(sequence(0L, greatest(total - 1, 0), {rules.capacity}L)) AS start",
        )
        .selectExpr(
            "* EXCEPT (total)", f"least(total - start, {rules.capacity}) AS length"
        )
        .selectExpr("*", "xxhash64(doc_id, source, cluster, start, length) AS draw")
        .withColumn("tie", F.monotonically_increasing_id())
    )
    numbered, num_chunks = number_rows(chunks, "number", 0, ["draw", "tie"])
    batches = numbered.selectExpr(
        "* EXCEPT (draw, tie)", f"number % {num_chunks // rules.lot_size + 1} AS lot"
    ).groupBy("lot")
    return batches.applyInArrow(
        lambda batch: _pack_batch(batch, rules),
        f"{_CHUNK_SCHEMA}, bin_id long, bin_offset long",
    )


class BinPool:
    """Open bins sorted by remaining capacity. Each bin tracks its sources and its clusters as bitmasks."""

    def __init__(self, capacity: int, max_sources: int) -> None:
        self._capacity = capacity
        self._max_sources = max_sources
        self._by_room: list[tuple[int, int, int, int]] = []
        self._opened = 0

    def place(
        self, length: int, source: int, cluster: int, conflicts: int
    ) -> tuple[int, int]:
        """Place a chunk in the best-fitting eligible bin, or a new one. Return the bin id and the offset within it.

        ``source`` and ``cluster`` are single bits, or 0 for no cluster. ``conflicts`` masks the incompatible sources.
        """
        for index in range(bisect_left(self._by_room, (length,)), len(self._by_room)):
            remaining, bin_id, sources, clusters = self._by_room[index]
            if not (
                clusters & cluster
                or sources & conflicts
                or (sources | source).bit_count() > self._max_sources
            ):
                del self._by_room[index]
                break
        else:
            remaining = self._capacity
            bin_id = self._opened
            sources = 0
            clusters = 0
            self._opened += 1
        if remaining > length:
            insort(
                self._by_room,
                (remaining - length, bin_id, sources | source, clusters | cluster),
            )
        return bin_id, self._capacity - remaining


def _pack_batch(batch: pa.Table, rules: PackingRules) -> pa.Table:
    batch = batch.sort_by([("length", "descending"), ("number", "ascending")])
    largest_cluster = pc.mode(batch["cluster"]).field("mode")
    batch = batch.take(
        pc.sort_indices(pc.invert(pc.is_in(batch["cluster"], largest_cluster)))
    )
    lengths, sources, clusters = (
        batch[name].to_pylist() for name in ("length", "source", "cluster")
    )
    source_bit = {source: 1 << bit for bit, source in enumerate(dict.fromkeys(sources))}
    cluster_bit = {
        cluster: 1 << bit for bit, cluster in enumerate(dict.fromkeys(clusters))
    } | {None: 0}
    conflicts = dict.fromkeys(source_bit, 0)
    for source_a, source_b in rules.apart:
        if source_a in source_bit and source_b in source_bit:
            conflicts[source_a] |= source_bit[source_b]
            conflicts[source_b] |= source_bit[source_a]

    pool = BinPool(rules.capacity, rules.max_sources)
    placements = [
        (
            pool.place(
                length, source_bit[source], cluster_bit[cluster], conflicts[source]
            )
            if length
            else (0, 0)
        )
        for length, source, cluster in zip(lengths, sources, clusters, strict=True)
    ]
    (bin_ids, offsets), is_empty = np.array(placements).T, np.array(lengths) == 0
    return (
        batch.drop_columns(["number", "lot"])
        .append_column(
            "bin_id",
            pa.array(batch["lot"][0].as_py() * rules.lot_size + bin_ids, mask=is_empty),
        )
        .append_column("bin_offset", pa.array(offsets, mask=is_empty))
    )

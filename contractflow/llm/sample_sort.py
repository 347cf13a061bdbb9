"""Distributed sample sort for records that describe positions in strings.

Records are range-partitioned on sampled splitters into ranges of bounded size, and each range is sorted in memory.
Keys are fixed-width byte strings, so comparing concatenated keys is equivalent to comparing them field by field.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from contractflow.llm.parcels import pack, parcel_schema, record_counts, unpack
from contractflow.llm.scratch import choose_group_count

RANGE_RECORDS = 1 << 18

# These cap the size of the sample and the broadcast splitters. Once MAX_RANGES is reached, each range grows instead.
MAX_RANGES = 1 << 18
_SAMPLES_PER_RANGE = 32

# Each range reserves enough ranks for at least this multiple of the mean range size.
_HEADROOM = 32

StringRow = dict[str, Any]


def concat_keys(*keys: np.ndarray) -> np.ndarray:
    """Concatenate key arrays row-wise into fixed-width composite keys."""
    return np.rec.fromarrays(keys).view(
        f"S{sum(key.itemsize for key in keys)}", np.ndarray
    )


def to_sort_keys(keys: np.ndarray) -> np.ndarray:
    """Convert keys of up to 8 bytes to order-preserving integers, which compare faster. Wider keys are unchanged."""
    return (
        keys.astype("S8").view(">u8").astype(np.uint64) if keys.itemsize <= 8 else keys
    )


def number_width(num_records: int) -> int:
    """Return the number of bytes needed to encode a rank when sorting ``num_records`` records."""
    return math.ceil((_HEADROOM * (num_records + 1)).bit_length() / 8)


class SortOrder(ABC):
    """Defines which positions of a string to sort and how to order them. By default, records are plain sort keys."""

    dtype: np.dtype

    @abstractmethod
    def positions(self, string: StringRow) -> np.ndarray: ...

    @abstractmethod
    def records(self, string: StringRow, positions: np.ndarray) -> np.ndarray: ...

    def argsort(self, records: np.ndarray) -> np.ndarray:
        return np.argsort(to_sort_keys(records))

    def locate(self, records: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Return each record's range id. A hot key that matches several splitters is spread across their ranges."""
        keys = to_sort_keys(records)
        upper_bounds = to_sort_keys(splitters)
        range_ids = np.searchsorted(upper_bounds, keys)
        tie_counts = np.append(
            np.searchsorted(upper_bounds, upper_bounds, "right")
            - np.arange(len(upper_bounds)),
            0,
        )
        hot_indices = np.flatnonzero(tie_counts[range_ids] > 1)
        hot_indices = hot_indices[
            keys[hot_indices] == upper_bounds[range_ids[hot_indices]]
        ]
        range_ids[hot_indices] += np.random.default_rng(len(keys)).integers(
            tie_counts[range_ids[hot_indices]]
        )
        return range_ids


@dataclass(frozen=True)
class SortedRange:
    """The sorted records of one range, with each record's source string id and position."""

    number: int
    splitters: np.ndarray
    records: np.ndarray
    strings: np.ndarray
    positions: np.ndarray

    def numbered(
        self, local_ranks: np.ndarray, width: int, range_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Encode ``local_ranks`` within this range (or ``range_ids``) as globally ordered keys of ``width`` bytes."""
        range_capacity = 256**width // (len(self.splitters) + 1)
        if local_ranks.max(initial=0) >= range_capacity:
            raise OverflowError(
                f"a range of {len(local_ranks)} records is far larger than the sample foretold"
            )
        global_ranks = (
            (self.number if range_ids is None else range_ids) * range_capacity
            + local_ranks
        ).astype(np.uint64)
        return (
            (global_ranks << np.uint64(64 - 8 * width))
            .astype(">u8")
            .view("S8")
            .astype(f"S{width}")
        )


def iter_string_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[StringRow]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield batch.slice(row_index, 1).to_pylist()[0]


def sample_sort(
    strings: DataFrame,
    order: SortOrder,
    num_records: int,
    process_range: Callable[[SortedRange], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Sort about ``num_records`` records from checkpointed ``strings`` and apply ``process_range`` to each range."""
    spark = strings.sparkSession
    num_ranges = min(choose_group_count(spark, num_records, RANGE_RECORDS), MAX_RANGES)
    sample_rate = min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(num_records, 1))

    def sample_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for string in iter_string_rows(batches):
            positions = order.positions(string)
            rng = np.random.default_rng(string["string"])
            sampled_positions = rng.choice(
                positions, rng.binomial(len(positions), sample_rate), replace=False
            )
            yield pa.record_batch(
                {"records": [order.records(string, sampled_positions).tobytes()]}
            )

    sample = unpack(
        strings.mapInArrow(sample_records, "records binary").toArrow(),
        "records",
        order.dtype,
    )
    sample = sample[order.argsort(sample)]
    splitters = spark.sparkContext.broadcast(
        sample[_SAMPLES_PER_RANGE - 1 :: _SAMPLES_PER_RANGE].copy()
    )

    def partition_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for string in iter_string_rows(batches):
            positions = order.positions(string)
            records = order.records(string, positions)
            range_ids = order.locate(records, splitters.value)
            yield pack(
                range_ids,
                string["string"],
                position=positions.astype(np.int32),
                record=records,
            )

    def sort_range(packed_rows: pa.Table) -> pa.Table:
        # Shuffle order is nondeterministic, so sort by source string to break ties the same way on task retries.
        packed_rows = packed_rows.sort_by("sender")
        records = unpack(packed_rows, "record", order.dtype)
        positions = unpack(packed_rows, "position", np.int32)
        string_ids = np.repeat(
            packed_rows["sender"].to_numpy(),
            record_counts(packed_rows, "position", np.int32),
        )
        sort_indices = order.argsort(records)
        range_id = packed_rows["address"][0].as_py()
        sorted_range = SortedRange(
            range_id,
            splitters.value,
            records.take(sort_indices),
            string_ids[sort_indices],
            positions[sort_indices],
        )
        return pa.table(process_range(sorted_range))

    return (
        strings.mapInArrow(partition_records, parcel_schema("position", "record"))
        .groupBy("address")
        .applyInArrow(sort_range, schema)
    )

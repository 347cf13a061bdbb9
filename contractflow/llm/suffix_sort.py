"""Distributed suffix array construction using the DC3 (difference cover modulo 3) algorithm.

See Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006), and for the parallel form
Kulla and Sanders, "Scalable Parallel Suffix Array Construction" (2007).

1. Sort the triples at positions not divisible by 3 (the sample) and assign them lexicographic names.
2. Build reduced strings, two thirds as long, from those names and rank their suffixes recursively.
3. Merge the non-sample suffixes with the sample. Any two suffixes reach sample positions after a common shift of
   0, 1 or 2 symbols, so that many symbols and one rank are enough to compare them.

Suffixes are sorted by their first ``depth`` symbols only. Each level divides the depth by three, so the recursion
ends after a few levels regardless of corpus size. The order is exact for suffixes that differ within ``depth``
symbols and before their strings end. All others are ties, which are adjacent but in unspecified order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contractflow.llm.arrays import differs_from_previous, uint64_windows, mix64
from contractflow.llm.parcels import pack, parcel_schema, unpack
from contractflow.llm.sample_sort import (
    SortOrder,
    SortedRange,
    StringRow,
    to_sort_keys,
    concat_keys,
    number_width,
    sample_sort,
    iter_string_rows,
)
from contractflow.llm.scratch import ScratchStorage

STRING_SCHEMA = (
    "string long, symbols binary, wanted binary, n_symbols long, n_wanted long"
)

_REPLY_SCHEMA = parcel_schema("position", "number")
_DIRECT_DEPTH = 4

# Indexed by phase (position modulo 3): the two shifts that reach sample positions, and the shift two phases share.
_SHIFTS = ((1, 2), (0, 1), (0, 2))
_COMMON_SHIFT = [
    [min(set(shifts) & set(other_shifts)) for other_shifts in _SHIFTS]
    for shifts in _SHIFTS
]


@dataclass(frozen=True)
class _Level:
    strings: DataFrame
    n_symbols: int
    n_wanted: int
    width: int


def build_string_row(
    string_id: int, symbols: np.ndarray, wanted_mask: np.ndarray
) -> dict[str, list]:
    """Build a ``STRING_SCHEMA`` row. ``wanted_mask`` selects the positions whose suffixes will be sorted."""
    binary_columns = {
        "symbols": [symbols.tobytes()],
        "wanted": [np.packbits(wanted_mask).tobytes()],
    }
    return (
        {"string": [string_id]}
        | binary_columns
        | {"n_symbols": [len(symbols)], "n_wanted": [int(wanted_mask.sum())]}
    )


def sort_suffixes(
    strings_df: DataFrame,
    depth: int,
    process_range: Callable[[SortedRange], pa.RecordBatch],
    schema: str,
    scratch: ScratchStorage,
) -> DataFrame:
    """Sort the selected suffixes of byte strings, apply ``process_range`` to each sorted range and save the result.

    Every selected suffix must have at least ``depth`` bytes. Its record's ``prefix`` is a 64-bit hash of those bytes.
    """
    with ScratchStorage() as level_scratch:
        text_level = _save_level(strings_df, 1, level_scratch)
        ranked_level, rank_width = _with_sample_ranks(text_level, depth, level_scratch)
        order = _TextSuffixOrder(depth, rank_width)
        return scratch.save(
            sample_sort(
                ranked_level.strings, order, text_level.n_wanted, process_range, schema
            )
        )


def find_duplicate_prefixes(
    strings_df: DataFrame, depth: int, scratch: ScratchStorage
) -> DataFrame:
    """Find selected suffixes that share their first ``depth`` bytes with an earlier one, by string id and position.

    Each row holds an ``address`` (the string id) and a packed subset of that string's ``position`` values. Equal
    prefixes form a run in the suffix array, where all but the first occurrence are duplicates. Adjacent prefixes are
    compared by hash, with a collision probability of 1 in 2^64. A run may span ranges, so the first occurrences in
    each range's first and last run are compared again in a second pass.
    """
    schema = f"{parcel_schema('position')}, prefix long, start int"
    candidates_df = sort_suffixes(
        strings_df, depth, _compare_neighbours, schema, scratch
    )
    row_number = F.row_number().over(
        Window.partitionBy("prefix").orderBy("address", "start")
    )
    boundary_duplicates_df = (
        candidates_df.filter("prefix IS NOT NULL")
        .withColumn("turn", row_number)
        .filter("turn > 1")
    )
    return (
        candidates_df.filter("prefix IS NULL")
        .select("address", "position")
        .union(boundary_duplicates_df.select("address", "position"))
    )


def _compare_neighbours(suffixes: SortedRange) -> pa.RecordBatch:
    prefix_hashes = suffixes.records["prefix"]
    string_ids = suffixes.strings
    positions = suffixes.positions
    is_run_start = differs_from_previous(prefix_hashes)
    run_starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    candidate_positions = np.where(
        string_ids == np.minimum.reduceat(string_ids, run_starts)[run_ids],
        positions,
        np.iinfo(np.int32).max,
    )
    is_first_occurrence = (
        candidate_positions
        == np.minimum.reduceat(candidate_positions, run_starts)[run_ids]
    )

    def build_batch(
        rows: np.ndarray | slice, prefix_hash: int | None, start: int | None
    ) -> pa.RecordBatch:
        batch = pack(string_ids[rows], suffixes.number, position=positions[rows])
        batch = batch.append_column(
            "prefix", pa.repeat(pa.scalar(prefix_hash, pa.int64()), batch.num_rows)
        )
        return batch.append_column(
            "start", pa.repeat(pa.scalar(start, pa.int32()), batch.num_rows)
        )

    boundary_indices = np.unique(np.flatnonzero(is_first_occurrence)[[0, -1]])
    boundary_batches = [
        build_batch(slice(i, i + 1), prefix_hashes[i], positions[i])
        for i in boundary_indices
    ]
    return pa.concat_batches(
        [build_batch(~is_first_occurrence, None, None), *boundary_batches]
    )


def _save_level(strings_df: DataFrame, width: int, scratch: ScratchStorage) -> _Level:
    return _Level(*scratch.save_and_sum(strings_df, "n_symbols", "n_wanted"), width)


def _sample_positions(row: StringRow) -> np.ndarray:
    """Return the sample positions in the order their names appear in the reduced string."""
    return np.concatenate([np.arange(start, row["n_symbols"], 3) for start in (1, 2)])


def _wanted(row: StringRow) -> np.ndarray:
    return np.unpackbits(
        np.frombuffer(row["wanted"], np.uint8), count=row["n_symbols"]
    ).view(bool)


def _needed_sample_mask(row: StringRow) -> np.ndarray:
    """Return a mask of the sample positions that need a rank: those 0 to 2 symbols after a selected position."""
    padded_mask = np.append([False, False], _wanted(row))
    return (padded_mask[2:] | padded_mask[1:-1] | padded_mask[:-2])[
        _sample_positions(row)
    ]


def _window_keys(row: StringRow, width: int, window_size: int) -> np.ndarray:
    """Return a key of ``window_size`` symbols starting at each position, zero-padded past the end of the string."""
    padded = row["symbols"] + bytes(width * window_size)
    return np.ndarray(
        row["n_symbols"], f"S{width * window_size}", padded, strides=(width,)
    )


class _PrefixOrder(SortOrder):
    """Orders the selected suffixes by their first ``depth`` symbols."""

    def __init__(self, width: int, depth: int) -> None:
        self.width = width
        self.depth = depth
        self.dtype = np.dtype(f"S{width * depth}")

    def positions(self, row: StringRow) -> np.ndarray:
        return np.flatnonzero(_wanted(row))

    def records(self, row: StringRow, positions: np.ndarray) -> np.ndarray:
        return _window_keys(row, self.width, self.depth)[positions]


class _TripleOrder(_PrefixOrder):
    def __init__(self, width: int) -> None:
        super().__init__(width, 3)

    def positions(self, row: StringRow) -> np.ndarray:
        return _sample_positions(row)


class _SuffixOrder(SortOrder):
    """Orders the selected suffixes using precomputed sample ranks. Each record holds two symbols and two ranks."""

    def __init__(
        self, width: int, rank_width: int, *extra_fields: tuple[str, type]
    ) -> None:
        self.width, self.rank = width, f"S{rank_width}"
        fields = [
            ("phase", np.uint8),
            ("head", f"S{2 * width}"),
            ("near", self.rank),
            ("far", self.rank),
        ]
        self.dtype = np.dtype([*fields, *extra_fields])

    def positions(self, row: StringRow) -> np.ndarray:
        return np.flatnonzero(_wanted(row))

    def records(self, row: StringRow, positions: np.ndarray) -> np.ndarray:
        ranks = np.zeros(row["n_symbols"] + 2, self.rank)
        ranks[_sample_positions(row)[_needed_sample_mask(row)]] = np.frombuffer(
            row["ranks"], self.rank
        )
        records = np.empty(len(positions), self.dtype)
        phases = positions % 3
        records["phase"], records["head"] = (
            phases,
            _window_keys(row, self.width, 2)[positions],
        )
        for field, shifts in zip(("near", "far"), np.array(_SHIFTS).T, strict=True):
            records[field] = ranks.take(positions + shifts[phases])
        return records

    def argsort(self, records: np.ndarray) -> np.ndarray:
        """Sort sample suffixes by rank and non-sample suffixes by one symbol and a rank, then merge the two."""
        sample = np.flatnonzero(records["phase"] > 0)
        non_sample = np.flatnonzero(records["phase"] == 0)
        sample = sample[np.argsort(to_sort_keys(records["near"][sample]))]
        non_sample = non_sample[np.argsort(self._keys(records.take(non_sample), 0, 0))]
        return np.insert(
            sample,
            self.locate(records.take(non_sample), records.take(sample)),
            non_sample,
        )

    def locate(self, records: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Count the ``splitters`` that sort before each record, one phase at a time."""
        counts = np.zeros(len(records), np.int64)
        splitters_by_phase = [
            splitters.take(np.flatnonzero(splitters["phase"] == phase))
            for phase in range(3)
        ]
        for phase in np.flatnonzero(np.bincount(records["phase"])):
            indices = np.flatnonzero(records["phase"] == phase)
            phase_records = records.take(indices)
            counts[indices] = sum(
                np.sort(
                    self._keys(phase_splitters, other_phase, phase), kind="stable"
                ).searchsorted(self._keys(phase_records, phase, other_phase))
                for other_phase, phase_splitters in enumerate(splitters_by_phase)
            )
        return counts

    def _keys(self, records: np.ndarray, phase: int, other_phase: int) -> np.ndarray:
        """Build the sort keys for comparing records of ``phase`` with records of ``other_phase``."""
        shift = _COMMON_SHIFT[phase][other_phase]
        rank = records["near" if shift == _SHIFTS[phase][0] else "far"]
        return to_sort_keys(
            concat_keys(records["head"].astype(f"S{shift * self.width}"), rank)
            if shift
            else rank
        )


class _TextSuffixOrder(_SuffixOrder):
    """Orders the suffixes of the original text. Records also carry a prefix hash, which does not affect the order."""

    def __init__(self, depth: int, rank_width: int) -> None:
        super().__init__(1, rank_width, ("prefix", np.int64))
        self.depth = depth

    def records(self, row: StringRow, positions: np.ndarray) -> np.ndarray:
        records = super().records(row, positions)
        words = uint64_windows(np.frombuffer(row["symbols"], np.uint8))
        prefix_hashes = np.zeros(len(positions), np.uint64)
        for offset in range(0, self.depth, 8):
            prefix_hashes = mix64(
                prefix_hashes
                ^ (
                    words[offset:][positions]
                    & np.uint64(256 ** min(8, self.depth - offset) - 1)
                )
            )
        records["prefix"] = prefix_hashes.view(np.int64)
        return records


def _apply_sort_results(
    strings_df: DataFrame,
    results_df: DataFrame,
    build_row: Callable[..., dict],
    width: int,
    schema: str,
) -> DataFrame:
    """Cogroup each string with its sort results (positions and their names or ranks) and build a new row from them."""

    def merge_group(string_table: pa.Table, results_table: pa.Table) -> pa.Table:
        positions = unpack(results_table, "position", np.int32)
        numbers = unpack(results_table, "number", f"S{width}")
        return pa.table(build_row(string_table.to_pylist()[0], positions, numbers))

    return (
        strings_df.groupBy("string")
        .cogroup(results_df.groupBy("address"))
        .applyInArrow(merge_group, schema)
    )


def _build_next_level(level: _Level, scratch: ScratchStorage) -> _Level:
    """Build the reduced strings by giving each sample triple a lexicographic name. Byte triples are used as is."""
    order = _TripleOrder(level.width)
    sample_count = 2 * level.n_symbols // 3
    width = max(number_width(sample_count), 2)

    def use_triples_as_names(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_string_rows(batches):
            triples = order.records(row, order.positions(row))
            yield pa.record_batch(
                build_string_row(row["string"], triples, _needed_sample_mask(row))
            )

    def assign_names(triples: SortedRange) -> pa.RecordBatch:
        # The triple that ends this range may span several ranges. To keep its name consistent, they all assign it
        # the first name of the range that follows them.
        splitters = triples.splitters
        last_triple = triples.records[-1:]
        local_ranks = np.cumsum(differs_from_previous(triples.records))
        range_ids = np.full(len(triples.records), triples.number)
        next_range_id = np.searchsorted(splitters, last_triple, "right")[0]
        if next_range_id > triples.number:
            is_last_triple = local_ranks == local_ranks[-1]
            local_ranks[is_last_triple], range_ids[is_last_triple] = 0, next_range_id
        names = triples.numbered(local_ranks, width, range_ids)
        return pack(
            triples.strings, triples.number, position=triples.positions, number=names
        )

    def build_reduced_row(
        row: StringRow, positions: np.ndarray, names: np.ndarray
    ) -> dict:
        names_by_position = np.empty(row["n_symbols"], names.dtype)
        names_by_position[positions] = names
        return build_string_row(
            row["string"],
            names_by_position.take(_sample_positions(row)),
            _needed_sample_mask(row),
        )

    if level.width == 1:
        return _save_level(
            level.strings.mapInArrow(use_triples_as_names, STRING_SCHEMA), 3, scratch
        )
    names_df = sample_sort(
        level.strings, order, sample_count, assign_names, _REPLY_SCHEMA
    )
    return _save_level(
        _apply_sort_results(
            level.strings.drop("symbols"),
            names_df,
            build_reduced_row,
            width,
            STRING_SCHEMA,
        ),
        width,
        scratch,
    )


def _with_sample_ranks(
    level: _Level, depth: int, scratch: ScratchStorage
) -> tuple[_Level, int]:
    """Add the ``ranks`` of the needed sample suffixes to each string. Return the level and the rank width in bytes."""
    depth = -(-depth // 3)
    with ScratchStorage() as next_scratch:
        next_level = _build_next_level(level, next_scratch)
        rank_width = number_width(next_level.n_wanted)
        if depth <= _DIRECT_DEPTH:
            order: SortOrder = _PrefixOrder(next_level.width, depth)
        else:
            next_level, next_rank_width = _with_sample_ranks(
                next_level, depth, next_scratch
            )
            order = _SuffixOrder(next_level.width, next_rank_width)

        def assign_ranks(suffixes: SortedRange) -> pa.RecordBatch:
            ranks = suffixes.numbered(np.arange(len(suffixes.records)), rank_width)
            return pack(
                suffixes.strings,
                suffixes.number,
                position=suffixes.positions,
                number=ranks,
            )

        def build_ranked_row(
            row: StringRow, sample_indices: np.ndarray, ranks: np.ndarray
        ) -> dict:
            needed_mask = _needed_sample_mask(row)
            ranks_by_sample = np.empty(len(needed_mask), ranks.dtype)
            ranks_by_sample[sample_indices] = ranks
            return {
                column: [value]
                for column, value in (
                    row | {"ranks": ranks_by_sample[needed_mask].tobytes()}
                ).items()
            }

        ranks_df = sample_sort(
            next_level.strings, order, next_level.n_wanted, assign_ranks, _REPLY_SCHEMA
        )
        ranked_strings_df = _apply_sort_results(
            level.strings,
            ranks_df,
            build_ranked_row,
            rank_width,
            f"{STRING_SCHEMA}, ranks binary",
        )
        return replace(level, strings=scratch.save(ranked_strings_df)), rank_width

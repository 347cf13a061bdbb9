"""Array steps that tasks share: blocks of bounded size, hashes of bytes and words, and grouping."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# By their number: the mask for the first bytes of a little-endian 64-bit value.
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# The white space beyond ASCII, in UTF-8. All of it lies below U+3001.
_MULTIBYTE_WHITESPACE = [
    chr(code).encode() for code in range(128, 0x3001) if chr(code).isspace()
]


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the bounds of each string in them. Nothing is copied but the bounds."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def iter_block_slices(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Consecutive runs of rows. Each ends with the row by which its ``sizes`` reach ``limit``."""
    ends = np.cumsum(sizes.fill_null(0).to_numpy() + 1, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + limit)) + 1
        yield slice(start, stop)
        start = stop


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """The batches cut down to about ``limit`` bytes of ``text`` each, which bounds a task's working memory."""
    for batch in batches:
        for rows in iter_block_slices(pc.binary_length(batch["text"]), limit):
            yield batch[rows]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in the order of their first appearance, and each value's place among them."""
    codes, distinct = pd.factorize(values)
    return distinct, codes


def count_occurrences(values: np.ndarray) -> np.ndarray:
    """For each value, how often it occurs."""
    _, codes = factorize(values)
    return np.bincount(codes)[codes]


def differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it. The first always does."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one. The constants are those of the SplitMix64 generator."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number, first byte lowest, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive bytes, built by doubling. ``data`` must hold one window."""
    covered = min(width, 8)
    hashes = (
        uint64_windows(data)[: len(data) - covered + 1] & _BYTE_PREFIX_MASKS[covered]
    )
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered += step
    return mix64(hashes)


def find_word_spans(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the words in UTF-8 texts. White space and the ``bounds`` of the texts separate them."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = (data > 32) | (data < 9) | ((data > 13) & (data < 28))
    leads = np.flatnonzero(data >= 0xC2)
    following = uint64_windows(data)[leads]
    for width in (2, 3):
        spaces = np.array(
            [
                int.from_bytes(space, "little")
                for space in _MULTIBYTE_WHITESPACE
                if len(space) == width
            ],
            np.uint64,
        )
        solid[
            leads[np.isin(following & _BYTE_PREFIX_MASKS[width], spaces)][:, None]
            + np.arange(1, width + 1)
        ] = False
    apart = solid[1:] != solid[:-1]
    apart[bounds] = True
    return np.flatnonzero(apart & solid[1:]), np.flatnonzero(apart & solid[:-1])


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span: the sum of a hash of its length and of each eight bytes with their place."""
    windows = uint64_windows(data)
    lengths = ends - starts
    hashes = mix64(
        windows[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")
    ) + lengths.view(np.uint64)
    long = np.flatnonzero(lengths > 8)
    more = (lengths[long] - 1) // 8
    firsts = np.cumsum(more) - more
    places = 8 * (np.arange(1, more.sum() + 1) - np.repeat(firsts, more))
    rows = np.repeat(long, more)
    chunks = windows[starts[rows] + places] & _BYTE_PREFIX_MASKS.take(
        lengths[rows] - places, mode="clip"
    )
    hashes[long] += np.add.reduceat(
        mix64(mix64(chunks) + places.view(np.uint64)), firsts
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """The lower-cased words of some texts, end to end."""

    hashes: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Per word its hash, its text's number and its place in that text; per text the number of its words."""
        data, bounds = get_string_buffers(pc.utf8_lower(texts))
        starts, ends = find_word_spans(data, bounds)
        firsts = np.searchsorted(starts, bounds)
        owners = np.repeat(np.arange(len(texts)), np.diff(firsts))
        return cls(
            _hash_spans(data, starts, ends),
            owners,
            np.arange(len(starts)) - firsts[owners],
            np.diff(firsts),
        )

    def grams(self, n: int) -> np.ndarray:
        """The hash of the ``n`` words that end at each word, or of as many as its text has up to there."""
        first_words = np.flatnonzero(self.places == 0)
        grams = self.hashes
        for _ in range(n - 1):
            before = np.roll(mix64(grams), 1)
            before[first_words] = 0
            grams = before + self.hashes
        return grams

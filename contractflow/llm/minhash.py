"""MinHash signatures of word n-grams with LSH banding (Broder, 1997; Indyk and Motwani, 1998)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from contractflow.llm.arrays import Words, factorize, mix64


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their sets of lowercased word ``n``-grams have a Jaccard similarity >= ``threshold``.

    ``recall`` is the probability of finding a pair exactly at the threshold. It is higher for more similar pairs.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    max_hashes: int = 256

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, so rounding errors cannot misclassify pairs at the boundary."""
        return Fraction(str(self.threshold)).limit_denominator(10**6)


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two texts are candidates if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).recall(threshold) >= recall:
                min_bands = (
                    math.log1p(-recall) / math.log1p(-(threshold**rows))
                    if threshold < 1
                    else 1
                )
                return cls(math.ceil(min_bands), rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, ngram_hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one hash per text and band, given each text's n-gram ``counts``. Hashes are distinct across bands."""
        values = (mix64(ngram_hashes) >> 32).astype(np.uint32)
        starts = np.cumsum(counts) - counts
        multipliers = mix64(np.arange(self.bands * self.rows, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)
        permuted = np.empty_like(values)
        minhashes = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
            for factor in multipliers
        ]
        band_keys = mix64(np.arange(self.bands, dtype=np.uint64))[:, None]
        for row in np.array(minhashes, np.uint64).reshape(
            self.rows, self.bands, len(counts)
        ):
            band_keys = mix64(band_keys + row)
        return band_keys.T.astype(np.int64, order="C")


def hash_shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-gram hashes, concatenated in text order, and the n-gram count of each text.

    A text of fewer than ``n`` words, including an empty one, has a single n-gram made up of all its words.
    """
    is_complete = words.places >= np.minimum(words.counts, n)[words.owners] - 1
    counts = np.bincount(words.owners[is_complete], minlength=len(words.counts))
    return np.insert(
        words.grams(n)[is_complete], np.cumsum(counts)[counts == 0], 0
    ), np.maximum(counts, 1)


@dataclass(frozen=True)
class NgramSets:
    """The n-gram sets of a batch of texts, stored as (n-gram id, text index) entries sorted by n-gram id."""

    grams: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n: int) -> NgramSets:
        hashes, counts = hash_shingles(Words.of(texts), n)
        flat_indices = factorize(hashes)[1].astype(np.int64) * len(texts) + np.repeat(
            np.arange(len(texts)), counts
        )
        ngram_ids, text_indices = np.divmod(
            np.sort(factorize(flat_indices)[0]), len(texts)
        )
        return cls(
            ngram_ids, text_indices, np.bincount(text_indices, minlength=len(texts))
        )

    def holders(self, entry_mask: np.ndarray) -> np.ndarray:
        """Return each n-gram's document frequency among the entries selected by ``entry_mask``."""
        return np.bincount(self.grams[entry_mask], minlength=self.grams[-1] + 1)

    def count_among(self, ngram_mask: np.ndarray) -> np.ndarray:
        """Count how many of the n-grams selected by ``ngram_mask`` each text contains."""
        return np.bincount(
            self.owners[ngram_mask[self.grams]], minlength=len(self.sizes)
        )

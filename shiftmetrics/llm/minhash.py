"""Shingling and LSH banding with circulant MinHash (Li and Li, "C-MinHash", ICML 2022)."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from shiftmetrics.llm.words import LOWER_CASE, Words, mix64, run_start_mask

_SHINGLE_BATCH_SIZE = 512
_HALF_BITS = np.uint64(32)


def build_shingle_sets(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, using shingles of ``shingle_size`` lowercased words.

    A shorter text produces a single shingle of all its words, and a text with no words produces an empty set.
    """
    words = Words(texts, LOWER_CASE)
    starts, hashes = words.windows(shingle_size)
    offsets = np.searchsorted(starts, words.bounds)
    shingle_sets = []
    for row, word_count in enumerate(words.counts):
        if 0 < word_count < shingle_size:
            word_hashes = words.hashes[words.bounds[row] : words.bounds[row + 1]]
            shingle_sets.append(
                np.array([xxhash.xxh3_64_intdigest(word_hashes)], np.uint64)
            )
        else:
            sorted_hashes = np.sort(hashes[offsets[row] : offsets[row + 1]])
            shingle_sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
    return shingle_sets


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes MinHash signatures of length ``bands`` x ``rows`` using only two permutations of the shingle universe.

    The initial permutation randomises a set's positions. Signature element ``k`` is the shingle that minimises the
    second permutation, circularly shifted by ``k``. All hash values for a shingle are therefore contiguous in memory.

    Signatures store the argmin shingle rather than the minimum value, because in a large corpus, long unrelated texts
    would collide on such small values by chance. This way, two sets share a bucket only if they share shingles.
    """

    bands: int = 40
    rows: int = 4
    universe: int = 1 << 20
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no band.

        Assumes that signature elements are independent.
        """
        return (1 - similarity**self.rows) ** self.bands

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a sorted shingle set, or all zeros if the set is empty.

        If several shingles map to the same position, the smallest is used.
        """
        shifts = np.arange(self.bands * self.rows)
        if not len(shingles):
            return np.zeros(len(shifts), np.uint64)
        (initial_perm, shifted_perms), (initial_inverse, circulant_inverse) = (
            self._permutations,
            self._inverses,
        )
        positions = (
            (shingles >> _HALF_BITS) * np.uint64(self.universe) >> _HALF_BITS
        ).view(np.int64)
        permuted = initial_perm[positions]
        min_hashes = np.full(len(shifts), self.universe, np.uint32)
        for start in range(0, len(permuted), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                shifted_perms[permuted[start : start + _SHINGLE_BATCH_SIZE]].min(
                    axis=0
                ),
                out=min_hashes,
            )
        return shingles[
            positions.searchsorted(
                initial_inverse.take(
                    circulant_inverse[min_hashes] - shifts, mode="wrap"
                )
            )
        ]

    def buckets(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the LSH bucket key for each set and band: a signed hash of the band's index and signature elements."""
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.uint64
        )
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for band_row in signatures.reshape(
            len(shingle_sets), self.bands, self.rows
        ).transpose(2, 0, 1):
            keys = mix64(keys + band_row)
        return keys.view(np.int64)

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        num_hashes = self.bands * self.rows
        initial_perm, circulant_perm = (
            rng.permutation(self.universe).astype(np.uint32) for _ in range(2)
        )
        return initial_perm, sliding_window_view(
            np.resize(circulant_perm, self.universe + num_hashes - 1), num_hashes
        )

    @cached_property
    def _inverses(self) -> np.ndarray:
        (initial_perm, shifted_perms), inverses = self._permutations, np.empty(
            (2, self.universe), np.uint32
        )
        inverses[0, initial_perm] = inverses[1, shifted_perms[:, 0]] = np.arange(
            self.universe
        )
        return inverses

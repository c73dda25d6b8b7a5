"""Executor-side shingling and b-bit MinHash signatures (Li and König, WWW 2010)."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillvoice.llm.workers import hash_ngrams, hash_words

SHINGLE_BATCH_SIZE = 512
# Skip exact verification when a pair's estimated similarity is more than this many standard errors below the threshold.
STANDARD_ERRORS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash and locality-sensitive hashing (LSH) parameters and operations for near-duplicate detection.

    With the defaults, a pair exactly at the threshold is missed by LSH banding with probability 2e-6, and rejected
    by the similarity estimate with probability about 1e-6. Both false negative rates fall quickly as similarity rises.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    permutations: int = 256
    bits: int = 2
    bands: int = 48
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if self.permutations % 64 or self.bands * self.band_rows > self.permutations:
            raise ValueError(
                "permutations must be a multiple of 64, and enough for all bands"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. A text shorter than a shingle counts as one shingle."""
        word_hashes = hash_words(text.lower())
        hashes = np.sort(
            hash_ngrams(word_hashes, min(self.shingle_words, len(word_hashes) or 1))
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash value of a shingle set for each permutation."""
        values = shingles.astype(np.uint32)
        min_hashes = np.full(self.permutations, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), SHINGLE_BATCH_SIZE):
            permuted = (
                values[start : start + SHINGLE_BATCH_SIZE, None] * self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        # XOR in the high half, since the low bits of a product depend only on the low bits of its factors.
        return min_hashes ^ (min_hashes >> np.uint32(16))

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        """Compute a 64-bit LSH bucket key for each band. Bands are hashed independently."""
        banded = min_hashes[: self.bands * self.band_rows].reshape(
            self.bands, self.band_rows
        )
        return (banded * self._band_multipliers).sum(axis=1).view(np.int64)

    def signature(self, min_hashes: np.ndarray) -> bytes:
        """Pack the lowest ``bits`` bits of each MinHash value into bit planes."""
        bit_planes = (min_hashes >> np.arange(self.bits, dtype=np.uint32)[:, None]) & 1
        return np.packbits(bit_planes.astype(np.uint8)).tobytes()

    def unpack(self, signatures: list[bytes]) -> np.ndarray:
        """Deserialize signatures into an array with axes (signature, bit plane, 64-bit word)."""
        return np.frombuffer(b"".join(signatures), np.uint64).reshape(
            len(signatures), self.bits, -1
        )

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from signature mismatch counts, correcting for random b-bit collisions."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(others ^ signature, axis=1)
        ).sum(axis=1)
        return 1 - mismatches / (self.permutations * (1 - 0.5**self.bits))

    @cached_property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to qualify for exact verification."""
        threshold = self.threshold_percent / 100
        no_collision_prob = 1 - 0.5**self.bits
        mismatch_prob = (1 - threshold) * no_collision_prob
        return (
            threshold
            - STANDARD_ERRORS
            * math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.permutations)
            / no_collision_prob
        )

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        if (
            not 0
            < self.threshold_percent * max(len(left), len(right))
            <= 100 * min(len(left), len(right))
        ):
            return False
        intersection_size = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * intersection_size >= self.threshold_percent * (
            len(left) + len(right) - intersection_size
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng([self.seed, 0]).integers(
                1 << 32, size=self.permutations, dtype=np.uint32
            )
            | 1
        )

    @cached_property
    def _band_multipliers(self) -> np.ndarray:
        shape = (self.bands, self.band_rows)
        return (
            np.random.default_rng([self.seed, 1]).integers(
                1 << 64, size=shape, dtype=np.uint64
            )
            | 1
        )

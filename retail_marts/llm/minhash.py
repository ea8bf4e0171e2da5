"""Vectorized shingling and b-bit MinHash signatures for batches of texts.

See Li and König, "b-Bit minwise hashing", 2010.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from retail_marts.llm.batches import lengths_to_offsets, concat_ranges

# Maximum probability of missing a pair exactly at the threshold, per stage (LSH banding, then estimation).
FALSE_NEGATIVE_RATE = 5e-6
ROWS_PER_CHUNK = 64


@dataclass(frozen=True)
class MinHash:
    """b-bit MinHash over shingles of `shingle_words` words, with a Jaccard similarity threshold of `percent`.

    A signature stores the lowest `bits` bits of the minimum under each of `permutations` hash functions.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 256
    bits: int = 2

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 10 <= self.percent <= 100
            or not 1 <= self.bits <= 8
        ):
            raise ValueError(
                "shingle_words must be positive, percent from 10 to 100 and bits from 1 to 8"
            )
        if self.permutations < 128 or self.permutations % 64:
            raise ValueError("permutations must be a multiple of 64, from 128 up")

    def band_rows(self) -> int:
        """Return the maximum rows per LSH band that satisfies `FALSE_NEGATIVE_RATE` at the threshold."""
        similarity = self.percent / 100
        num_perm = self.permutations
        return max(
            rows
            for rows in range(1, num_perm + 1)
            if (1 - similarity**rows) ** (num_perm // rows) <= FALSE_NEGATIVE_RATE
        )

    def least_estimate(self) -> float:
        """Return the binomial-tail lower bound on the estimated similarity of a pair at the threshold."""
        num_perm = self.permutations
        match_prob = 1 - (1 - self.percent / 100) * (1 - 0.5**self.bits)
        pmf = np.ones(1)
        for _ in range(num_perm):
            pmf = np.convolve(pmf, [1 - match_prob, match_prob])
        return self._corrected(
            np.searchsorted(np.cumsum(pmf), FALSE_NEGATIVE_RATE) - 0.5
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and values of each text's distinct shingles, as 64-bit hashes in deterministic order.

        Only A-Z are lowercased, and only ASCII whitespace separates words. A text shorter than
        `shingle_words` produces one shingle of all its words; a null or blank text produces none.
        """
        word_counts, word_hashes = _word_hashes(texts)
        counts = np.where(
            word_counts > 0, np.maximum(word_counts - self.shingle_words + 1, 1), 0
        )
        # Zero-pad each text so that a short one still fills a single shingle.
        starts = lengths_to_offsets(word_counts + self.shingle_words)
        padded = np.zeros(starts[-1] + self.shingle_words, np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
        windows = np.zeros(starts[-1], np.uint64)
        for shift in range(self.shingle_words):
            windows = _mix64(windows + padded[shift : shift + len(windows)])
        shingles = windows[concat_ranges(starts[:-1], counts)]
        offsets = lengths_to_offsets(counts)

        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return lengths_to_offsets(is_first)[offsets], shingles[is_first[:-1]].view(
            np.int64
        )

    def minima(self, offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Return one row per set with its minimum under each permutation, rehashed so the low bits are unbiased."""
        non_empty = np.flatnonzero(np.diff(offsets))
        keys = shingles.astype(np.uint32) | 1
        starts = offsets[non_empty]
        minima = np.zeros((self.permutations, len(offsets) - 1), np.uint64)
        permuted = np.empty_like(keys)
        seeds = _mix64(_mix64(np.arange(1, self.permutations + 1, dtype=np.uint64)))
        for row, multiplier in zip(minima, seeds.astype(np.uint32) | 1, strict=True):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(keys, multiplier, out=permuted), starts
            )
        return _mix64(np.ascontiguousarray(minima.T) + seeds)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        rows = self.band_rows()
        bands = self.permutations // rows
        return (
            minima[:, : bands * rows]
            .reshape(len(minima), bands, rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def pack(self, minima: np.ndarray) -> np.ndarray:
        """Pack signatures into 64-bit words, one bit plane at a time, starting with the least significant bit."""
        low_bytes = minima.astype(np.uint8)
        return np.hstack(
            [np.packbits(low_bytes & (1 << bit), axis=1) for bit in range(self.bits)]
        ).view(np.int64)

    def estimates(self, signatures: np.ndarray) -> np.ndarray:
        """Estimate the pairwise Jaccard similarity matrix from the bitwise differences between signatures."""
        count = len(signatures)
        planes = np.ascontiguousarray(signatures.view(np.uint64).T).reshape(
            self.bits, -1, count
        )
        mismatches = np.empty((count, count), np.float32)
        for start in range(0, count, ROWS_PER_CHUNK):
            chunk = slice(start, start + ROWS_PER_CHUNK)
            mismatch_bits = np.bitwise_or.reduce(
                planes[:, :, chunk, None] ^ planes[:, :, None, :]
            )
            mismatches[chunk] = np.bitwise_count(mismatch_bits).sum(
                axis=0, dtype=np.uint16
            )
        return self._corrected(self.permutations - mismatches)

    def reaches_threshold(
        self, overlap: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
    ) -> np.ndarray:
        return (100 + self.percent) * overlap >= self.percent * (size_a + size_b)

    def _corrected(self, match_count):
        """Convert a match count to a similarity estimate, correcting for random collisions in the low bits."""
        collision_prob = 0.5**self.bits
        return (match_count / self.permutations - collision_prob) / (1 - collision_prob)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word count of each text and the hashes of all words in order."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return (
        np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]),
        hashes[encoded.indices.to_numpy()[is_word]],
    )


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)

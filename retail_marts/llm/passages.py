"""Split texts into passages and extract a fixed-length feature vector for each passage."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import ceil, greatest, lit, regexp_count

from retail_marts.llm.batches import lengths_to_offsets
from retail_marts.llm.words import Words, splitmix64

WORDS_PER_PASSAGE = 64

# Classes for the per-passage byte histogram. One extra class covers all other bytes.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
# Words are bucketed by length, using these inclusive upper bounds, and separately by hash.
LENGTH_CLASSES = (1, 2, 3, 5, 8, 12, 20)
WORD_BUCKETS = 64
# Three more features cover passage size, consecutive duplicate words and repeated words within the passage. The
# rest count n-grams that occur earlier in the text; each n-gram size must be twice the previous one.
NGRAM_SIZES = (1, 2, 4, 8)

N_STATISTICS = (
    (len(BYTE_CLASSES) + 1) + (len(LENGTH_CLASSES) + 1) + len(NGRAM_SIZES) + 3
)
N_FEATURES = N_STATISTICS + WORD_BUCKETS

_CLASS_OF_BYTE = np.array(
    [
        next((i for i, chars in enumerate(BYTE_CLASSES, 1) if chr(byte) in chars), 0)
        for byte in range(256)
    ]
)


class Passages(NamedTuple):
    """Flattened passages for a batch of texts. Those of text `i` span `offsets[i]` to `offsets[i + 1]`."""

    offsets: np.ndarray
    features: np.ndarray
    starts: np.ndarray


def passage_count(text: Column, words_per_passage: int = WORDS_PER_PASSAGE) -> Column:
    """Return the number of passages that `extract_passage_features` splits a text into."""
    word_count = regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))
    return greatest(ceil(word_count / words_per_passage), lit(1))


def extract_passage_features(
    texts: pa.Array, words_per_passage: int = WORDS_PER_PASSAGE
) -> Passages:
    """Split each text at word boundaries into the fewest near-equal passages that cover it, and featurize them.

    A null, empty or blank text yields one passage with no words. `starts` holds code point offsets into the text.
    The first `N_STATISTICS` features measure format and repetition; the rest are a hashed bag of words. All are
    in [0, 1]. Ratios are square-root transformed to separate small values from zero.
    """
    words = Words.of(texts)
    word_counts = np.bincount(words.text, minlength=len(texts))
    passage_counts = np.maximum(-(-word_counts // words_per_passage), 1)
    offsets = lengths_to_offsets(passage_counts)
    positions = np.arange(len(words.text)) - lengths_to_offsets(word_counts)[words.text]
    passage_ids = (
        offsets[words.text]
        + positions * passage_counts[words.text] // word_counts[words.text]
    )

    passage_sizes = np.bincount(passage_ids, minlength=offsets[-1])
    boundaries = np.append(words.starts, len(words.data))[
        lengths_to_offsets(passage_sizes)
    ]
    boundaries[offsets] = words.text_offsets
    byte_passage_ids = np.repeat(np.arange(offsets[-1]), np.diff(boundaries))

    def compute_frequencies(
        group_ids: np.ndarray, bin_ids: np.ndarray, n_bins: int
    ) -> np.ndarray:
        histogram = np.bincount(
            group_ids * n_bins + bin_ids, minlength=offsets[-1] * n_bins
        ).reshape(-1, n_bins)
        return histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1)

    equals_previous = (words.hashes == np.roll(words.hashes, 1)) & (positions > 0)
    repeat_masks = [
        equals_previous,
        _duplicate_mask(words.hashes ^ splitmix64(passage_ids)),
        *map(_duplicate_mask, _ngram_hashes(words, positions)),
    ]
    features = np.hstack(
        [
            compute_frequencies(
                byte_passage_ids, _CLASS_OF_BYTE.take(words.data), len(BYTE_CLASSES) + 1
            ),
            compute_frequencies(
                passage_ids,
                np.searchsorted(LENGTH_CLASSES, words.lengths),
                len(LENGTH_CLASSES) + 1,
            ),
            *(
                compute_frequencies(passage_ids, mask, 2)[:, 1:]
                for mask in repeat_masks
            ),
            passage_sizes[:, None] / words_per_passage,
            compute_frequencies(
                passage_ids,
                (words.hashes % WORD_BUCKETS).astype(np.int64),
                WORD_BUCKETS,
            ),
        ]
    )
    code_point_offsets = boundaries[:-1] - np.searchsorted(
        np.flatnonzero(words.data >> 6 == 0b10), boundaries[:-1]
    )
    starts = code_point_offsets - np.repeat(
        code_point_offsets[offsets[:-1]], passage_counts
    )
    return Passages(offsets, np.sqrt(features, dtype=np.float32), starts)


def _ngram_hashes(words: Words, positions: np.ndarray) -> list[np.ndarray]:
    """For each size in `NGRAM_SIZES`, hash the n-gram ending at each word, salted with the text index."""
    hashes = [words.hashes ^ splitmix64(words.text)]
    for half_size in NGRAM_SIZES[:-1]:
        prefix_hashes = np.where(
            positions >= half_size, np.roll(hashes[-1], half_size), np.uint64(0)
        )
        hashes.append(hashes[-1] + splitmix64(prefix_hashes))
    return hashes


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    sorted_keys = keys[order]
    group_starts = np.flatnonzero(np.diff(sorted_keys, prepend=~sorted_keys[:1]))
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.minimum.reduceat(order, group_starts)] = False
    return is_duplicate

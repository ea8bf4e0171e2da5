"""Split a batch of texts into word offsets and hashes, without allocating a string per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from retail_marts.llm.batches import lengths_to_offsets

_BYTES = np.arange(256)
# Word byte masks: NOT_SPACE excludes only ASCII whitespace; LETTERS includes ASCII letters and all non-ASCII bytes.
NOT_SPACE = (_BYTES != 0x20) & ((_BYTES < 0x09) | (_BYTES > 0x0D))
LETTERS = (_BYTES >= 0x80) | (
    ((_BYTES | 0x20) >= ord("a")) & ((_BYTES | 0x20) <= ord("z"))
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values using the SplitMix64 output function."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


# Tabulation hashing: a word's hash is the sum of one random value per (position, byte). A-Z are folded to a-z.
_LOWER_CASE = np.where(
    (_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES | 0x20, _BYTES
)
_POSITIONAL_BYTE_HASHES = splitmix64(_BYTES[:, None] * 256 + _LOWER_CASE).ravel()


@dataclass(frozen=True)
class Words:
    """Concatenated text bytes, with per-word arrays `text` (source text index), `starts`, `lengths` and `hashes`."""

    data: np.ndarray
    text_offsets: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_mask: np.ndarray = NOT_SPACE) -> Words:
        """Split each text into maximal runs of bytes allowed by `word_byte_mask`. Null texts have no words."""
        texts = texts.fill_null("").cast(pa.large_string())
        _, offset_buffer, byte_buffer = texts.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(byte_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]

        in_word = word_byte_mask.take(data)
        continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])[
            : len(data) + 1
        ]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

        word_data = data[in_word]
        word_offsets = lengths_to_offsets(lengths)[:-1]
        positions = np.arange(len(word_data), dtype=np.uint32) - np.repeat(
            word_offsets.astype(np.uint32), lengths
        )
        hashes = np.add.reduceat(
            _POSITIONAL_BYTE_HASHES.take((positions & 255) << 8 | word_data),
            word_offsets,
        )
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
        )
        return cls(data, offsets, text_indices, starts, lengths, hashes)

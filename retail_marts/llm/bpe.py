"""Byte-level BPE encoding and decoding. The encoder uses dynamic programming over prefixes.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible:
encoding the pair's text yields the same two tokens. Each prefix of a word therefore has a unique last
token: the one ending at that position that is compatible with the last token of the preceding prefix.
An Aho-Corasick automaton lists the tokens that are suffixes of each prefix, and the ids are recovered
by backtracking from the end. This runs in linear time, even for multi-megabyte words (van Antwerpen and
Neubeck, "So many tokens, so little time", 2024).

All functions are row-wise and need no shuffle. Null texts and null id lists are treated as empty, texts
are never truncated, duplicate rows are preserved, and empty input produces empty output.
"""

from __future__ import annotations

import json
import math
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import size

from retail_marts.llm.batches import list_array, map_column, lengths_to_offsets
from retail_marts.llm.encoding import (
    BYTE_ALPHABET,
    ChunkedEncoder,
    broadcast_tokenizer,
    get_or_build_cached,
)

CACHED_PAIRS = 2**16


class BpeTokenizer:
    """Column functions for the vocabulary in a tokenizer file; see `broadcast_tokenizer` for `path`."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._definition = broadcast_tokenizer(spark, path)

    def codec(self) -> PrefixCodec:
        """Return this process's cached codec, building it on first use."""
        return get_or_build_cached(PrefixCodec, self._definition.value)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. No special tokens are added, but any found in the text map to their ids."""
        return map_column(text, lambda texts: self.codec().encode(texts), "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        return map_column(ids, lambda id_lists: self.codec().decode(id_lists), "string")

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one pass, returning a struct of `ids` and `decoded`."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.codec().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, self.codec().decode(ids)], ["ids", "decoded"]
            )

        return map_column(
            text, encode_and_decode, "struct<ids: array<int>, decoded: string>"
        )


def encode_documents(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize `text` and add `token_ids`, `n_tokens` and `decoded_text`, overwriting those columns if present."""
    tokenized = BpeTokenizer(documents.sparkSession, tokenizer_path).round_trip("text")
    return documents.withColumns(
        {
            "token_ids": tokenized["ids"],
            "n_tokens": size(tokenized["ids"]).cast("bigint"),
            "decoded_text": tokenized["decoded"],
        }
    )


class PrefixCodec:
    """Encodes and decodes Arrow columns. `encode_plain` treats special token strings as ordinary text."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        vocabulary = config["model"]["vocab"]
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.size = max([*vocabulary.values(), *self.special_ids.values()]) + 1
        self._spellings = _spellings(vocabulary, self.special_ids, self.size)
        self._learn_merges(vocabulary, config["model"]["merges"])

        self._automaton = ahocorasick.Automaton()
        for token, token_id in vocabulary.items():
            if token_id in self._origins:
                self._automaton.add_word(token, (token_id, len(token)))
        self._automaton.make_automaton()

        self._fits = lru_cache(CACHED_PAIRS)(self._compatible)
        self.encode = ChunkedEncoder(self._encode_word, self.special_ids)
        self.encode_plain = ChunkedEncoder(self._encode_word, {})

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = self._spellings.take(
            np.where((ids >= 0) & (ids < self.size), ids, self.size)
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        texts = pc.binary_join(list_array(offsets, token_bytes), b"")
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def _learn_merges(self, vocabulary: dict[str, int], merges: list) -> None:
        """Index each pair's merge rank and the merge that produces each token, skipping unreachable tokens."""
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins = {
            token_id: (-1, token_id, token_id)
            for token, token_id in vocabulary.items()
            if len(token) == 1
        }
        used_ids = set()
        for rank, merge in enumerate(merges):
            head, tail = merge.split(" ") if isinstance(merge, str) else merge
            left = vocabulary[head]
            right = vocabulary[tail]
            merged = vocabulary[head + tail]
            used_ids.update((left, right))
            if (
                left in self._origins
                and right in self._origins
                and self._compatible(left, right)
            ):
                if merged in used_ids:
                    raise ValueError(
                        f"the merges use {head + tail!r} before they make it"
                    )
                self._ranks[left, right] = rank
                self._origins[merged] = (rank, left, right)

    def _compatible(self, left: int, right: int) -> bool:
        """Undo two adjacent tokens' merges, latest first, and check that no merge across their boundary takes priority."""
        ranks = self._ranks
        origins = self._origins
        min_rank = math.inf
        while ranks.get((left, right), math.inf) >= min_rank:
            left_rank, _, left_tail = origins[left]
            right_rank, right_head, _ = origins[right]
            if left_rank > right_rank:
                min_rank, left = left_rank, left_tail
            elif right_rank >= 0:
                # When the same merge applies at two positions, the leftmost is applied first.
                min_rank, right = right_rank + 1, right_head
            else:
                return True
        return False

    def _encode_word(self, word: str) -> list[int]:
        last_tokens: list[tuple[int, int] | None] = [None] * len(word)
        for end, match in self._automaton.iter(word):
            if last_tokens[end] is None:
                token_id, length = match
                if length > end or self._fits(last_tokens[end - length][0], token_id):
                    last_tokens[end] = match
        ids, end = [], len(word) - 1
        while end >= 0:
            token_id, length = last_tokens[end]
            ids.append(token_id)
            end -= length
        return ids[::-1]


def _spellings(
    vocabulary: dict[str, int], special_ids: dict[str, int], vocab_size: int
) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
    to_latin1 = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}
    token_bytes = [b""] * (vocab_size + 1)
    for token, token_id in (vocabulary | special_ids).items():
        is_special = token in special_ids
        token_bytes[token_id] = (
            token.encode()
            if is_special
            else token.translate(to_latin1).encode("latin-1")
        )
    return pa.array(token_bytes, pa.binary())

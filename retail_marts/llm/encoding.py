"""Encode text columns with a byte-level tokenizer, tokenizing each distinct word only once.

A byte-level tokenizer never merges across the start of whitespace, or between a letter and the
punctuation that follows it. Texts are split into chunks at these boundaries in a vectorized pass,
and only chunks missing from the worker's cache are pre-tokenized and encoded.
"""

from __future__ import annotations

import codecs
import gc
import json
import os
import re
from array import array
from collections.abc import Callable, Mapping
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from retail_marts.llm.batches import list_array, map_column, lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_CACHED_CHUNKS = 300_000
MAX_CACHED_CHUNK_LENGTH = 32
TRAILING_PUNCTUATION = ".,;:!?\"')#*$%&"

# The vocabulary maps these bytes to their Latin-1 characters, and all others to code points from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

_UNPRINTABLE = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
BYTE_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
_worker_cache: dict[tuple, object] = {}


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file's contents (a few megabytes, regardless of corpus size) to the executors.

    The file only needs to exist on the driver. It defaults to `DEFAULT_TOKENIZER` in the directory
    set by the TOKENIZER_DIR environment variable. Raises ValueError unless it is plain byte-level BPE.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a tokenizer file or set TOKENIZER_DIR")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = file.read_text(encoding="utf-8")
    if not _is_plain_byte_level(definition):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def _is_plain_byte_level(definition: str) -> bool:
    config = json.loads(definition)
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    unsupported_settings = [
        model["type"] != "BPE"
        or not all(char in model["vocab"] for char in BYTE_ALPHABET),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        config["normalizer"],
        splitter.get("type") != "ByteLevel"
        or splitter["add_prefix_space"]
        or not splitter.get("use_regex", True),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("lstrip", "rstrip", "single_word")
        ),
        *(
            char in token["content"]
            for token in config["added_tokens"]
            for char in " \n" + TRAILING_PUNCTUATION
        ),
    ]
    return not any(unsupported_settings)


class ChunkedEncoder:
    """Encodes Arrow text columns using a function that encodes a single word written in `BYTE_ALPHABET`.

    Special tokens in `special_ids` are mapped to their IDs wherever they occur.
    """

    def __init__(
        self,
        encode_word: Callable[[str], list[int]],
        special_ids: Mapping[str, int],
        cache_size: int = MAX_CACHED_CHUNKS,
    ):
        self._encode_word = encode_word
        self._special_ids = special_ids
        self._cache_size = cache_size
        longest_first = sorted(special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._cache: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text, or an empty list for null."""
        chunks, text_offsets = _split_into_chunks(texts)
        dict_array = chunks.dictionary_encode()
        lookup = self._cache.get
        packed = [
            lookup(chunk) or self._learn(chunk)
            for chunk in dict_array.dictionary.to_numpy(zero_copy_only=False)
        ]
        if len(self._cache) > self._cache_size:
            # Frequent chunks tend to be cached first, so keep the older half and evict the rest.
            self._cache = dict(islice(self._cache.items(), self._cache_size // 2))

        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        chunk_tokens = list_array(
            lengths_to_offsets(lengths), np.frombuffer(b"".join(packed), np.int32)
        ).take(dict_array.indices)
        return list_array(
            chunk_tokens.offsets.to_numpy()[text_offsets], chunk_tokens.values
        )

    def _learn(self, chunk: str) -> bytes:
        packed = array("i", self._encode_chunk(chunk)).tobytes()
        if len(chunk) <= MAX_CACHED_CHUNK_LENGTH:
            self._cache[chunk] = packed
        return packed

    def _encode_chunk(self, chunk: str) -> list[int]:
        if _LATIN_WORD.fullmatch(chunk) and not self._special.search(chunk):
            return self._encode_word(
                codecs.charmap_decode(chunk.encode(), "strict", BYTE_ALPHABET)[0]
            )
        ids = []
        for part in self._special.split(chunk):
            if part in self._special_ids:
                ids.append(self._special_ids[part])
            else:
                for word, _ in self._splitter.pre_tokenize_str(part):
                    ids += self._encode_word(word)
        return ids


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all chunks as a zero-copy view of the text bytes, along with each text's offsets into the chunks."""

    def isin_bytes(values: np.ndarray, members) -> np.ndarray:
        return np.isin(np.arange(256), list(members)).take(values)

    texts = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, byte_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(byte_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    sep_idx = (
        np.flatnonzero(isin_bytes(data[2:], b" \n" + TRAILING_PUNCTUATION.encode())) + 2
    )
    prev_byte = data[sep_idx - 1]
    after_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    after_non_space = (prev_byte > ord(" ")) & (
        (prev_byte < 0x80) | ~isin_bytes(data[sep_idx - 2], WIDE_SPACE_BYTES)
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[
        sep_idx[np.where(data[sep_idx] > ord(" "), after_letter, after_non_space)]
    ] = is_split[offsets] = True
    boundaries = np.flatnonzero(is_split)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(boundaries, offsets)


def token_count(text: Column | str, definition: Broadcast) -> Column:
    """Count the tokens in a text using the tokenizer from `broadcast_tokenizer`. Returns 0 for null."""
    counts = map_column(
        text,
        lambda texts: get_library_encoder(definition.value)(texts).value_lengths(),
        "int",
    )
    return counts.cast("bigint")


def get_or_build_cached(factory: Callable, *args):
    """Return `factory(*args)`, cached across tasks. A worker frees its previous encoder before building a new one."""
    if (factory, args) not in _worker_cache:
        _worker_cache.clear()
        gc.collect()
        _worker_cache[factory, args] = factory(*args)
    return _worker_cache[factory, args]


def get_library_encoder(definition: str, special_tokens: bool = True) -> ChunkedEncoder:
    """Return this worker's `tokenizers` encoder. Special tokens are plain text if `special_tokens` is false."""
    return get_or_build_cached(_build_library_encoder, definition, special_tokens)


def _build_library_encoder(definition: str, special_tokens: bool) -> ChunkedEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenize = tokenizer.model.tokenize
    special_ids = {
        token.content: token_id
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return ChunkedEncoder(
        lambda word: [token.id for token in tokenize(word)],
        special_ids if special_tokens else {},
    )

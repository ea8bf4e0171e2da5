"""Streaming decompression of arbitrarily large inputs, with partial recovery of corrupt streams."""

from __future__ import annotations

import bz2
import lzma
import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial

import zstandard

# Each call opens the byte stream again from the beginning.
Opener = Callable[[], Iterator[bytes]]

# Magic byte patterns for each compression format.
STREAM_HEADERS = {
    "gzip": rb"\x1f\x8b\x08",
    "zlib": rb"\x78[\x01\x5e\x9c\xda]",
    "bzip2": rb"BZh[1-9]1AY&SY",
    "xz": rb"\xfd7zXZ\x00",
    "zstd": rb"\x28\xb5\x2f\xfd",
}
# Headers unlikely to occur by chance in text or random bytes. Excludes zlib, whose header matches the text "x^".
UNAMBIGUOUS_HEADERS = (
    STREAM_HEADERS["gzip"] + rb"[\x00-\x1f].{4}[\x00\x02\x04][\x00-\x13\xff]",
    *(STREAM_HEADERS[kind] for kind in ("bzip2", "xz", "zstd")),
)
# Dictionary memory limit per stream. Large enough for the highest xz and zstd presets.
MAX_DICTIONARY_BYTES = 2**27
READ_BYTES, WRITE_BYTES = 2**12, 2**16

_DECOMPRESSION_ERRORS = (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError)


class _ZstdDecompressor:
    """Adapter that caps the input per call to keep output within a few megabytes, as zstandard has no output limit."""

    def __init__(self) -> None:
        self._frame = zstandard.ZstdDecompressor(
            max_window_size=MAX_DICTIONARY_BYTES
        ).decompressobj()
        self.eof = False
        self.unconsumed_tail = b""
        self.unused_data = b""

    def decompress(self, data: bytes, max_length: int) -> bytes:
        output, self.unconsumed_tail = self._frame.decompress(data[:128]), data[128:]
        self.eof, self.unused_data = (
            self._frame.eof,
            self._frame.unused_data + self.unconsumed_tail,
        )
        return output


DECOMPRESSORS = {
    "gzip": partial(zlib.decompressobj, 31),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": partial(lzma.LZMADecompressor, memlimit=MAX_DICTIONARY_BYTES),
    "zstd": _ZstdDecompressor,
}


class DecompressionStream:
    """Single-pass iterable of decompressed chunks.

    After iteration, `read` is the number of input bytes consumed, and `finished` and `failed` report the outcome.
    A truncated stream sets neither flag and yields all the data it contains.
    """

    def __init__(self, kind: str, source: Opener):
        self.kind, self._source = kind, source
        self.read = 0
        self.finished = False
        self.failed = False

    def again(self) -> DecompressionStream:
        return DecompressionStream(self.kind, self._source)

    def __iter__(self) -> Iterator[bytes]:
        written = 0
        try:
            for chunk in self._pieces(math.inf, math.inf):
                written += len(chunk)
                yield chunk
        except _DECOMPRESSION_ERRORS:
            # A failed call loses its output, even on a checksum error, so retry that range byte by byte.
            self.failed = True
            with suppress(*_DECOMPRESSION_ERRORS):
                yield from skip_bytes(self._pieces(self.read, written), written)

    def _pieces(
        self, retry_input_offset: float, retry_output_offset: float
    ) -> Iterator[bytes]:
        decompressor, self.read, written = DECOMPRESSORS[self.kind](), 0, 0
        for chunk in self._source():
            position = 0
            while position < len(chunk):
                pending = data = bytes(
                    chunk[
                        position : position
                        + (READ_BYTES if self.read < retry_input_offset else 1)
                    ]
                )
                while True:
                    output = decompressor.decompress(
                        pending, WRITE_BYTES if written < retry_output_offset else 1
                    )
                    pending = getattr(decompressor, "unconsumed_tail", b"")
                    written = written + len(output)
                    yield output
                    if decompressor.eof:
                        self.read, self.finished = (
                            self.read + len(data) - len(decompressor.unused_data),
                            True,
                        )
                        return
                    if not (output or pending):
                        break
                position, self.read = position + len(data), self.read + len(data)


def skip_bytes(chunks: Iterable[bytes], count: int) -> Iterator[bytes]:
    """Yield the chunks of a stream, skipping its first `count` bytes."""
    for chunk in chunks:
        if len(chunk) > count:
            yield chunk[count:]
        count = max(count - len(chunk), 0)

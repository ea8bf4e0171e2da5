"""Decode one layer of encoding at a time, mapping decoded spans back to their source offsets.

Only decompression increases the data size. Content larger than one window is yielded as overlapping
windows, each of which can also stream the data after it. A compressed stream that starts in a window can
therefore be read to its end, through any intermediate layers, without loading a whole layer into memory.
"""

from __future__ import annotations

import binascii
import html
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

from retail_marts.llm.inflating import (
    STREAM_HEADERS,
    UNAMBIGUOUS_HEADERS,
    DecompressionStream,
    Opener,
    skip_bytes,
)

Span = tuple[int, int]

BASE64_DIGIT = rb"[A-Za-z0-9+/_-]"
MIN_BASE64_DIGITS = 16

# Escape sequences decoded in place. `unicode` covers backslash escapes plus UTF-8 full-width ASCII forms
# and invisible characters; `folding` is a line break within wrapped base64.
ESCAPES = {
    "url": rb"%[0-9A-Fa-f]{2}",
    "unicode": rb"\\x[0-9A-Fa-f]{2}|[\\%]u[0-9A-Fa-f]{4}|\\U00(?:0[0-9A-Fa-f]|10)[0-9A-Fa-f]{4}|\\[\"'/\\]"
    rb"|\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf|\xc2\xad",
    "entity": rb"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|amp|quot|apos|colon|equals|lowbar);",
    "folding": rb"(?:\n(?<=%b{60}\n)|\r\n(?<=%b{60}\r\n))(?=%b)"
    % ((BASE64_DIGIT,) * 3),
}
# Upper bound on both the match length and the lookbehind of any escape pattern.
ESCAPE_LOOKAHEAD_BYTES = 64

# To detect a secret, a single window must contain its name and the first characters of its value.
WINDOW_BYTES, OVERLAP_BYTES = 2**20, 2**15


def _named_alternation(patterns: dict[str, bytes]) -> bytes:
    return b"|".join(
        b"(?P<%b>%b)" % (name.encode(), pattern) for name, pattern in patterns.items()
    )


_ESCAPE_RE = re.compile(
    rb"(?=[%\\&\n\r\xc2\xe2\xef])(?:" + _named_alternation(ESCAPES) + b")"
)
_STREAM_HEADER_RE = re.compile(_named_alternation(STREAM_HEADERS))
_UNAMBIGUOUS_HEADER_RE = re.compile(b"|".join(UNAMBIGUOUS_HEADERS), re.DOTALL)
_BASE64_RE = re.compile(rb"(%b{%d,})={0,2}" % (BASE64_DIGIT, MIN_BASE64_DIGITS))
_BASE64_PREFIX_RE = re.compile(BASE64_DIGIT + b"*")
_PLAUSIBLE_CONTENT_RE = re.compile(
    rb"[\x20-\x7e]{12}|(?:[\x09-\x7e]|[\xc2-\xf4][\x80-\xbf]+){12}|"
    + _STREAM_HEADER_RE.pattern
)
_FROM_URL_SAFE = bytes.maketrans(b"-_", b"+/")


@dataclass(frozen=True)
class DecodedLayer:
    """Output of the decoder `name`; `locate` maps a span of `data` to its span in the parent layer.

    If `data` is a window of a longer stream, `reopen` streams it from the start of the window. `incomplete` means
    the decoder failed before the end. `streams_read` holds the start offsets of compressed streams that were already
    intact in the parent layer; unescaping bytes in them that only resemble escapes would corrupt them.
    """

    name: str
    data: bytes
    locate: Callable[[Span], Span]
    reopen: Opener | None = None
    incomplete: bool = False
    streams_read: frozenset[int] = frozenset()

    def onward(self, start: int) -> Iterator[bytes]:
        """Stream from `start`, continuing past the window. Its tail is re-read, as it may end mid-escape."""
        safe_end = (
            max(start, len(self.data) - OVERLAP_BYTES // 2)
            if self.reopen
            else len(self.data)
        )
        yield memoryview(self.data)[start:safe_end]
        if self.reopen:
            yield from skip_bytes(self.reopen(), safe_end)


def decode_layer(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Yield every layer produced by one step of base64 decoding, decompression or unescaping."""
    yield from _decode_base64_runs(layer)
    streams_read = set(layer.streams_read)
    read_until = 0
    for header in _STREAM_HEADER_RE.finditer(layer.data):
        kind, start = header.lastgroup, header.start()
        if start not in streams_read:
            stream = DecompressionStream(kind, partial(layer.onward, start))
            is_nested = start < read_until
            is_ambiguous = is_nested or not _UNAMBIGUOUS_HEADER_RE.match(
                layer.data, start
            )
            yield from _decompress_windows(stream, start, len(layer.data), is_ambiguous)
            if stream.finished or is_nested:
                streams_read.add(start)
            if stream.finished:
                read_until = max(read_until, start + stream.read)
    yield from _decode_escapes(layer, streams_read)


def _decode_escapes(
    layer: DecodedLayer, streams_read: set[int]
) -> Iterator[DecodedLayer]:
    """Decode all escapes and keep the surrounding bytes, since a secret may be only partially escaped."""
    decoded, offsets, src_offsets = _replace_escapes(layer.data, 0, len(layer.data))

    def locate(span: Span) -> Span:
        # The segments between offsets alternate between copied (even index) and replaced (odd index).
        first = bisect_right(offsets, span[0]) - 1
        last = bisect_left(offsets, span[1]) - 1
        start = src_offsets[first] + (0 if first % 2 else span[0] - offsets[first])
        return start, (
            src_offsets[last + 1]
            if last % 2
            else src_offsets[last] + span[1] - offsets[last]
        )

    def to_decoded_offset(position: int) -> int:
        segment = bisect_right(src_offsets, position) - 1
        return offsets[segment] + position - src_offsets[segment]

    if len(src_offsets) > 1:
        reopen = layer.reopen and partial(_unescape_stream, layer.reopen)
        yield DecodedLayer(
            "escapes",
            decoded,
            locate,
            reopen,
            streams_read=frozenset(map(to_decoded_offset, streams_read)),
        )


def _unescape_stream(source: Opener) -> Iterator[bytes]:
    data, start = b"", 0
    for chunk in chain(source(), [None]):
        data += chunk or b""
        end = (
            len(data)
            if chunk is None
            else max(len(data) - ESCAPE_LOOKAHEAD_BYTES, start)
        )
        decoded, _, src_offsets = _replace_escapes(data, start, end)
        yield decoded
        consumed = max(src_offsets[-1], end)
        data = data[max(consumed - ESCAPE_LOOKAHEAD_BYTES, 0) :]
        start = min(consumed, ESCAPE_LOOKAHEAD_BYTES)


def _replace_escapes(
    data: bytes, start: int, end: int
) -> tuple[bytes, list[int], list[int]]:
    """Decode escapes starting in `data[start:end]`. Return the result and their boundaries in it and in `data`."""
    decoded = bytearray()
    offsets = [0]
    src_offsets = [start]
    for escape in _ESCAPE_RE.finditer(data, start):
        if escape.start() >= end:
            break
        decoded += data[src_offsets[-1] : escape.start()]
        offsets.append(len(decoded))
        decoded += _decode_escape_sequence(escape.lastgroup, escape[0])
        offsets.append(len(decoded))
        src_offsets += escape.span()
    return bytes(decoded + data[src_offsets[-1] : end]), offsets, src_offsets


def _decode_escape_sequence(kind: str, escape: bytes) -> bytes:
    if kind == "folding":
        return b""
    if kind == "entity":
        return html.unescape(escape.decode()).encode()
    if kind == "url" or escape.startswith(rb"\x"):
        return bytes([int(escape[-2:], 16)])
    if not escape.isascii():
        return unicodedata.normalize("NFKC", escape.decode()).encode("ascii", "ignore")
    return (
        escape[1:]
        if len(escape) == 2
        else chr(int(escape[2:], 16)).encode(errors="surrogatepass")
    )


def _decode_base64_runs(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Decode each base64 run at every alignment, since it may start with unrelated characters such as a path."""
    for run in _BASE64_RE.finditer(layer.data):
        may_exceed_window = (
            layer.reopen and run.end() > len(layer.data) - OVERLAP_BYTES // 2
        )
        for start in range(
            run.start(), min(run.start() + 4, run.end(1) - MIN_BASE64_DIGITS + 1)
        ):
            decoded = _decode_base64(layer.data[start : run.end(1)])
            if _PLAUSIBLE_CONTENT_RE.search(decoded):
                reopen = (
                    partial(_decode_base64_stream, partial(layer.onward, start))
                    if may_exceed_window
                    else None
                )
                yield DecodedLayer(
                    "base64",
                    decoded,
                    partial(_locate_in_base64, start, run.end()),
                    reopen,
                )


def _decode_base64_stream(source: Opener) -> Iterator[bytes]:
    digits = b""
    for chunk in source():
        run = _BASE64_PREFIX_RE.match(chunk)
        digits += run[0]
        aligned_length = len(digits) - len(digits) % 4
        yield _decode_base64(digits[:aligned_length])
        digits = digits[aligned_length:]
        if run.end() < len(chunk):
            break
    yield _decode_base64(digits)


def _decode_base64(digits: bytes) -> bytes:
    return binascii.a2b_base64(
        digits[: len(digits) - (len(digits) % 4 == 1)].translate(_FROM_URL_SAFE) + b"=="
    )


def _locate_in_base64(start: int, end: int, span: Span) -> Span:
    return start + span[0] * 4 // 3, min(start - (-span[1] * 4 // 3), end)


def _decompress_windows(
    stream: DecompressionStream, start: int, parent_size: int, is_ambiguous: bool
) -> Iterator[DecodedLayer]:
    """Yield decompressed windows. Every span maps to the whole compressed stream, which a first pass measures."""
    size = sum(map(len, stream))
    span = start, min(start + stream.read + stream.failed, parent_size)

    def reopen_at(offset: int) -> Iterator[bytes]:
        return skip_bytes(stream.again(), offset)

    for offset, window in _windows(stream.again() if size else []):
        reopen = partial(reopen_at, offset) if offset + len(window) < size else None
        yield DecodedLayer(
            stream.kind,
            window,
            lambda _: span,
            reopen,
            incomplete=stream.failed and not is_ambiguous,
        )


def _windows(chunks: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    offset, buffer = 0, bytearray()
    for chunk in chunks:
        buffer += chunk
        while len(buffer) > WINDOW_BYTES:
            yield offset, bytes(buffer[:WINDOW_BYTES])
            del buffer[: WINDOW_BYTES - OVERLAP_BYTES]
            offset += WINDOW_BYTES - OVERLAP_BYTES
    yield offset, bytes(buffer)

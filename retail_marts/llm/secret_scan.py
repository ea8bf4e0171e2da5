"""Detect credentials in text, including inside arbitrarily nested URL, Unicode, base64 and compressed layers.

A worklist starts with the original text. Each layer is scanned and decoded further until no new layers
appear; a layer already visited at the same span is skipped, which breaks cycles. Every finding is
mapped back through its layers to its span in the original text. There is no limit on nesting depth
or decompressed size. Traversal is depth-first and buffers only one or two windows per
level, so a decompression bomb costs time but does not exhaust memory.

Rows are scanned independently, without truncation or a shuffle, so duplicate rows produce
duplicate results. A null or empty text has no findings, and an empty table returns no rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from retail_marts.llm.batches import map_column
from retail_marts.llm.layers import (
    BASE64_DIGIT,
    ESCAPES,
    MIN_BASE64_DIGITS,
    DecodedLayer,
    Span,
    decode_layer,
)

# Maps each kind to its regex, where group 1 captures the secret, and the minimum secret length.
PATTERNS = {
    "assign": (
        rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (rb"(AKIA[A-Z0-9]+)", 20),
    "hex": (rb"([0-9a-f]{24,})", 24),
}
# Reported for a compressed stream that is corrupt or needs too much memory, and so cannot be fully scanned.
OPAQUE = "opaque"
KINDS = (*PATTERNS, OPAQUE)

# Above this size, the visited set is reset to the current path. Evicted layers are rescanned if they recur.
MAX_TRACKED_LAYERS = 100_000

FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int, layers: string>>"

_FINDING_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "layers": pa.string()}
)
_DETECTORS = {
    kind: (re.compile(pattern), min_length)
    for kind, (pattern, min_length) in PATTERNS.items()
}
_PREFILTER_PATTERN = b"|".join(
    [
        *(pattern for pattern, _ in PATTERNS.values()),
        *(ESCAPES[kind] for kind in ("url", "unicode", "entity")),
        b"%b{%d}" % (BASE64_DIGIT, MIN_BASE64_DIGITS),
    ]
).decode()


class _DecodeStep(NamedTuple):
    """Metadata for a layer on the decode path. `mark` holds its digest and its span in the original text."""

    name: str
    locate: Callable[[Span], Span]
    mark: tuple[bytes, Span]


def find_secrets(documents: DataFrame, with_names: bool = False) -> DataFrame:
    """Add or overwrite the `secrets` column with the `detect_secrets` findings for `text`."""
    return documents.withColumn("secrets", detect_secrets("text", with_names))


def detect_secrets(text: Column | str, with_names: bool = False) -> Column:
    """Return the findings in a text, sorted by start offset and then in the order of `KINDS`.

    `start` and `end` (exclusive) are the code point offsets of the secret itself. With `with_names`, the
    span of an assignment starts at its name. `layers` is empty for a plaintext secret, and
    otherwise lists the decoders applied, such as `base64>gzip`. A stream that cannot be fully
    decoded is scanned as far as possible and is also reported as `OPAQUE`.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        data = texts.fill_null("").cast(pa.large_binary())
        findings = [[]] * len(data)
        for row in np.flatnonzero(pc.match_substring_regex(data, _PREFILTER_PATTERN)):
            findings[row] = scan_text(data[row].as_py(), with_names)
        return pa.array(findings, pa.list_(_FINDING_ARROW_TYPE))

    return map_column(text, scan_batch, FINDINGS_SCHEMA)


def scan_text(text: bytes, with_names: bool = False) -> list[tuple[str, int, int, str]]:
    """Scan a single UTF-8 text and return its findings, as described in `detect_secrets`."""
    decoders_by_finding: dict[tuple[str, Span], list[str]] = {}
    for layer, path in _iter_layers(text):
        for kind, span in [
            *_iter_matches(layer.data, with_names),
            *[(OPAQUE, (0, len(layer.data)))] * layer.incomplete,
        ]:
            finding, decoders = (kind, _to_source_span(span, path)), [
                step.name for step in path[1:]
            ]
            decoders_by_finding[finding] = min(
                decoders_by_finding.get(finding, decoders), decoders, key=len
            )
    return _to_code_point_offsets(
        text,
        {
            finding: ">".join(decoders)
            for finding, decoders in decoders_by_finding.items()
        },
    )


def _iter_layers(text: bytes) -> Iterator[tuple[DecodedLayer, tuple[_DecodeStep, ...]]]:
    """Yield the text and every nested layer, each with its decode path."""
    visited = set()
    # Each entry holds a layer, the decode steps of its ancestors, and an iterator over its remaining siblings.
    worklist = [(DecodedLayer("", text, lambda span: span), (), iter(()))]
    while worklist:
        layer, ancestors, siblings = worklist.pop()
        if next_sibling := next(siblings, None):
            worklist.append((next_sibling, ancestors, siblings))
        layer_key = xxhash.xxh3_128_digest(layer.data), _to_source_span(
            layer.locate((0, len(layer.data))), ancestors
        )
        if layer_key in visited:
            continue
        path = (*ancestors, _DecodeStep(layer.name, layer.locate, layer_key))
        visited.add(layer_key)
        if len(visited) > MAX_TRACKED_LAYERS:
            visited = {step.mark for step in path}
        yield layer, path
        children = (
            child for child in decode_layer(layer) if child.data or child.incomplete
        )
        if first_child := next(children, None):
            worklist.append((first_child, path, children))


def _iter_matches(data: bytes, with_names: bool) -> Iterator[tuple[str, Span]]:
    group = 0 if with_names else 1
    for kind, (pattern, min_length) in _DETECTORS.items():
        yield from (
            (kind, match.span(group))
            for match in pattern.finditer(data)
            if len(match[1]) >= min_length
        )


def _to_source_span(span: Span, path: tuple[_DecodeStep, ...]) -> Span:
    return reduce(
        lambda inner_span, step: step.locate(inner_span), reversed(path), span
    )


def _to_code_point_offsets(
    text: bytes, layers_by_finding: dict[tuple[str, Span], str]
) -> list[tuple[str, int, int, str]]:
    if not layers_by_finding:
        return []
    continuation_bytes = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    spans = np.array([span for _, span in layers_by_finding])
    spans -= np.searchsorted(continuation_bytes, spans)
    findings = [
        (kind, *span, layers)
        for ((kind, _), layers), span in zip(
            layers_by_finding.items(), spans.tolist(), strict=True
        )
    ]
    return sorted(
        findings, key=lambda finding: (finding[1], KINDS.index(finding[0]), finding[2])
    )

"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, vectorized across blocks.

A block stores `BLOCK_SIZE` values as deltas from its minimum, at the bit width that fits `PERCENTILE`
percent of them. The high bits of the outliers follow as exceptions (Zukowski et al.,
"Super-scalar RAM-CPU cache compression", 2006). All numbers are little-endian:

    uint32  minimum
    uint8   width, number of exceptions, bytes per exception
    width * 16 bytes          bit planes: bit 0 of every delta, then bit 1, and so on
    1 byte per exception      its position in the block
    the exceptions' high bits: the lowest byte of each, then the next byte of each, and so on
"""

from __future__ import annotations

import numpy as np

BLOCK_SIZE = 128
PERCENTILE = 90

HEADER = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)
PLANE_BYTES = BLOCK_SIZE // 8


def pack(
    values: np.ndarray, percentile: int = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the size of each block. The last block is padded with its last value."""
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    header = np.zeros(len(blocks), HEADER)
    header["minimum"] = blocks.min(axis=1)
    deltas = blocks - header["minimum"][:, None]
    percentile_index = max(-(-BLOCK_SIZE * percentile // 100) - 1, 0)
    header["width"] = _bit_length(
        np.partition(deltas, percentile_index, axis=1)[:, percentile_index]
    )
    high_bits = deltas >> header["width"].astype(np.uint32)[:, None]
    outliers = np.flatnonzero(high_bits > 0)
    header["exceptions"] = np.bincount(outliers // BLOCK_SIZE, minlength=len(blocks))
    header["exception_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    layout = _BlockLayout(header)
    layout.rows[:, : HEADER.itemsize] = header.view(np.uint8).reshape(
        -1, HEADER.itemsize
    )
    for bit in range(layout.planes.shape[1]):
        if bit % 8 == 0:
            byte = (deltas >> bit).astype(np.uint8).ravel()
        layout.planes[:, bit] = np.packbits(
            byte & (1 << bit % 8), bitorder="little"
        ).reshape(-1, PLANE_BYTES)
    layout.exceptions[:, 0][layout.listed] = outliers % BLOCK_SIZE
    for byte in range(1, layout.exceptions.shape[1]):
        layout.exceptions[:, byte][layout.listed] = (
            high_bits.ravel()[outliers] >> 8 * (byte - 1)
        ).astype(np.uint8)
    return layout.rows[layout.stored], _encoded_block_sizes(header)


def unpack(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the consecutive blocks that make up `data`, which start at `block_offsets`."""
    header = data[block_offsets[:, None] + np.arange(HEADER.itemsize)].view(HEADER)[
        :, 0
    ]
    if not np.array_equal(
        block_offsets + _encoded_block_sizes(header),
        np.append(block_offsets, len(data))[1:],
    ):
        raise ValueError("the block headers do not agree with the block index")
    layout = _BlockLayout(header)
    layout.rows[layout.stored] = data

    values = np.repeat(header["minimum"], BLOCK_SIZE)
    width = layout.planes.shape[1]
    for low_bit in range(0, width, 8):
        byte = np.zeros(len(values), np.uint8)
        for bit in reversed(range(low_bit, min(low_bit + 8, width))):
            byte += byte
            byte += np.unpackbits(layout.planes[:, bit].ravel(), bitorder="little")
        values += byte.astype(np.uint32) << low_bit

    block_ids = np.repeat(np.arange(len(header)), header["exceptions"])
    positions, *high_bytes = (
        plane[layout.listed].astype(np.uint32)
        for plane in layout.exceptions.swapaxes(0, 1)
    )
    high_bits = sum(byte << 8 * i for i, byte in enumerate(high_bytes))
    values[block_ids * BLOCK_SIZE + positions] += high_bits << header["width"][
        block_ids
    ].astype(np.uint32)
    return values


class _BlockLayout:
    """Blocks padded to equal-length `rows`, with a view of each section and a `stored` mask of non-padding bytes."""

    def __init__(self, header: np.ndarray):
        def length_mask(field: str, extra: int = 0) -> np.ndarray:
            lengths = header[field].astype(np.int64) + extra
            return np.arange(lengths.max(initial=extra)) < lengths[:, None]

        n_blocks = len(header)
        plane_mask = length_mask("width")
        byte_mask = length_mask("exception_bytes", 1)
        self.listed = length_mask("exceptions")
        exception_mask = byte_mask[:, :, None] & self.listed[:, None, :]
        masks = [
            np.ones((n_blocks, HEADER.itemsize), bool),
            plane_mask.repeat(PLANE_BYTES, axis=1),
            exception_mask.reshape(n_blocks, byte_mask.shape[1] * self.listed.shape[1]),
        ]
        self.stored = np.hstack(masks)
        self.rows = np.zeros(self.stored.shape, np.uint8)
        planes_end = HEADER.itemsize + masks[1].shape[1]
        self.planes = self.rows[:, HEADER.itemsize : planes_end].reshape(
            *plane_mask.shape, PLANE_BYTES
        )
        self.exceptions = self.rows[:, planes_end:].reshape(exception_mask.shape)


def _encoded_block_sizes(header: np.ndarray) -> np.ndarray:
    width, n_exceptions, exception_bytes = (
        header[field].astype(np.int64)
        for field in ("width", "exceptions", "exception_bytes")
    )
    return HEADER.itemsize + width * PLANE_BYTES + n_exceptions * (1 + exception_bytes)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]

"""Patched frame-of-reference packing of token ids.

Ids are cut into blocks of 256. A block stores its minimum and the distances from it in as many
bits as most of them need; distances that need more are listed beside it. An index of block starts
lets a reader unpack any range of blocks alone.

Layout, little-endian: ids and exceptions (two uint32), then for each block its minimum (uint32),
start of packed bytes (uint32), first exception (uint32) and width (uint8), then the packed bytes,
exception positions in their block (uint8) and exception distances (uint32).
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
# Share of a block's distances that its bit width must hold.
FITTING = 0.95


def _to_bits(rows: np.ndarray, width: int) -> np.ndarray:
    """Pack rows of 256 numbers into 32 * width bytes each, highest bit first."""
    bits = np.unpackbits(rows.astype(">u4").view(np.uint8).reshape(len(rows), BLOCK, 4), axis=2)
    return np.packbits(bits[:, :, 32 - width :].reshape(len(rows), -1), axis=1)


def _from_bits(rows: np.ndarray, width: int) -> np.ndarray:
    bits = np.zeros((len(rows), BLOCK, 32), np.uint8)
    bits[:, :, 32 - width :] = np.unpackbits(rows, axis=1).reshape(len(rows), BLOCK, width)
    return np.packbits(bits, axis=2).reshape(len(rows), -1).view(">u4").astype(np.uint32)


def pack(ids: np.ndarray) -> bytes:
    blocks = -(-len(ids) // BLOCK)
    padded = np.pad(ids.astype(np.uint32), (0, blocks * BLOCK - len(ids)), mode="edge" if blocks else "constant")
    rows = padded.reshape(blocks, BLOCK)
    least = rows.min(1) if blocks else np.zeros(0, np.uint32)
    rows = rows - least[:, None]
    typical = np.partition(rows, int(FITTING * BLOCK) - 1, axis=1)[:, int(FITTING * BLOCK) - 1]
    widths = np.frexp(typical.astype(np.float64))[1].astype(np.uint8)
    odd_block, odd_at = np.nonzero(rows >> widths[:, None].astype(np.uint64))
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.uint32) * (BLOCK // 8))]).astype(np.uint32)
    packed = np.empty(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]):
        for own in np.array_split(same := np.flatnonzero(widths == width), len(same) // 1024 + 1):
            packed[starts[own][:, None] + np.arange(BLOCK // 8 * int(width))] = _to_bits(rows[own], int(width))
    parts = [np.array([len(ids), len(odd_at)], np.uint32), least.astype(np.uint32), starts[:-1],
             np.searchsorted(odd_block, np.arange(blocks)).astype(np.uint32), widths, packed,
             odd_at.astype(np.uint8), rows[odd_block, odd_at].astype(np.uint32)]
    return b"".join(p.tobytes() for p in parts)


def unpack(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks first to last (exclusive), by default all."""
    count, odd = np.frombuffer(data, np.uint32, 2).tolist()
    blocks = -(-count // BLOCK)
    last = blocks if last is None else min(last, blocks)
    first = min(first, last)
    least, starts, first_odd = np.frombuffer(data, np.uint32, 3 * blocks, 8).reshape(3, blocks)
    widths = np.frombuffer(data, np.uint8, blocks, 8 + 12 * blocks)
    begin = 8 + 13 * blocks
    packed = np.frombuffer(data, np.uint8, len(data) - begin - 5 * odd, begin)
    odd_at = np.frombuffer(data, np.uint8, odd, len(data) - 5 * odd)
    odd_distance = np.frombuffer(data[len(data) - 4 * odd :], np.uint32)
    rows = np.zeros((last - first, BLOCK), np.uint32)
    for width in np.unique(widths[first:last]):
        for own in np.array_split(same := first + np.flatnonzero(widths[first:last] == width), len(same) // 1024 + 1):
            if width:
                rows[own - first] = _from_bits(packed[starts[own][:, None] + np.arange(BLOCK // 8 * int(width))], int(width))
    bounds = np.append(first_odd, odd).astype(np.int64)
    listed = slice(bounds[first], bounds[last])
    rows[np.repeat(np.arange(last - first), np.diff(bounds[first : last + 1])), odd_at[listed]] = odd_distance[listed]
    return (rows + least[first:last, None]).reshape(-1)[: count - first * BLOCK]

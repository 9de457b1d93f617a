"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block of 128 values is stored as deltas from the block minimum. The bit width covers a given
percentile of the deltas, and those that overflow it are patched from an exception list:

    minimum           4 bytes
    width             1 byte, in bits
    exception count   1 byte
    patch size        1 byte, in bytes
    packed deltas     16 * width bytes: the low bits of each, least significant first
    exceptions        for each, its position in the block (1 byte) and its high bits (patch size)

All integers are little-endian.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from intentscope.llm.batches import lengths_to_offsets

BLOCK_SIZE = 128
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("count", "u1"), ("patch_size", "u1")]
)
_LANES = 32


def pack(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and block offsets. A partial block is padded with its minimum."""
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    values = values.astype("<u4")
    if remainder := len(values) % BLOCK_SIZE:
        values = np.append(
            values, np.full(BLOCK_SIZE - remainder, values[-remainder:].min())
        )
    blocks = values.reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks)
    minimums = sorted_blocks[:, 0]
    deltas = blocks - minimums[:, None]
    widths = _bit_length(
        sorted_blocks[:, int(np.ceil(BLOCK_SIZE * percentile / 100)) - 1] - minimums
    )
    high_bits = deltas >> widths[:, None]
    block_idx, positions = np.nonzero(high_bits)

    headers = np.empty(len(blocks), HEADER_DTYPE)
    headers["minimum"], headers["width"] = minimums, widths
    headers["count"] = np.bincount(block_idx, minlength=len(blocks))
    headers["patch_size"] = (_bit_length(high_bits.max(1)) + 7) // 8
    offsets = lengths_to_offsets(_block_sizes(headers))
    data = np.zeros(offsets[-1], np.uint8)
    data[_header_byte_indices(offsets)] = headers.view(np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        block_mask = widths == width
        packed = _pack_bits(deltas[block_mask] & ((1 << width) - 1), width)
        _payload_view(data, width, writeable=True)[offsets[:-1][block_mask]] = packed
    _, exception_offsets = _locate_exceptions(headers, offsets)
    data[exception_offsets] = positions
    patches = high_bits[block_idx, positions]
    for byte_idx in range(headers["patch_size"].max(initial=0)):
        has_byte = headers["patch_size"][block_idx] > byte_idx
        data[exception_offsets[has_byte] + 1 + byte_idx] = (
            patches[has_byte] >> 8 * byte_idx
        ) & 0xFF
    return data, offsets


def unpack(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks delimited by ``offsets`` into a flat array of 128 values per block."""
    headers = data[_header_byte_indices(offsets)].view(HEADER_DTYPE)
    if not np.array_equal(_block_sizes(headers), np.diff(offsets)):
        raise ValueError("the blocks do not have the sizes that their index gives")
    widths = headers["width"]
    deltas = np.zeros((len(headers), BLOCK_SIZE), "<u4")
    for width in np.unique(widths[widths > 0]).tolist():
        block_mask = widths == width
        deltas[block_mask] = _unpack_bits(
            _payload_view(data, width)[offsets[:-1][block_mask]], width
        )
    block_idx, exception_offsets = _locate_exceptions(headers, offsets)
    patches = np.zeros(len(exception_offsets), "<u4")
    for byte_idx in range(headers["patch_size"].max(initial=0)):
        has_byte = headers["patch_size"][block_idx] > byte_idx
        patches[has_byte] |= (
            data[exception_offsets[has_byte] + 1 + byte_idx].astype("<u4")
            << 8 * byte_idx
        )
    deltas[block_idx, data[exception_offsets]] |= patches << widths[block_idx]
    return (deltas + headers["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.uint8)


def _header_byte_indices(offsets: np.ndarray) -> np.ndarray:
    return (offsets[:-1, None] + np.arange(HEADER_DTYPE.itemsize)).ravel()


def _block_sizes(headers: np.ndarray) -> np.ndarray:
    width = headers["width"].astype(np.int64)
    count = headers["count"].astype(np.int64)
    return (
        HEADER_DTYPE.itemsize
        + width * BLOCK_SIZE // 8
        + count * (1 + headers["patch_size"])
    )


def _payload_view(data: np.ndarray, width: int, writeable: bool = False) -> np.ndarray:
    """Return a view whose row i is the packed deltas of a block of this width at byte offset i."""
    return sliding_window_view(
        data[HEADER_DTYPE.itemsize :], width * BLOCK_SIZE // 8, writeable=writeable
    )


def _locate_exceptions(
    headers: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each exception's block index and byte offset, working back from the block's end."""
    block_idx = np.repeat(np.arange(len(headers)), headers["count"])
    index_from_end = lengths_to_offsets(headers["count"])[block_idx + 1] - np.arange(
        len(block_idx)
    )
    return block_idx, offsets[block_idx + 1] - index_from_end * (
        1 + headers["patch_size"][block_idx]
    )


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack blocks. 32 values fill exactly ``width`` words, so each lane has a fixed shift."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, _LANES).T)
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane, values in enumerate(lanes):
        word_idx, shift = divmod(lane * width, 32)
        words[word_idx] |= values << shift
        if shift + width > 32:
            words[word_idx + 1] |= values >> (32 - shift)
    return np.ascontiguousarray(words.T).view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(payloads: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(payloads.view("<u4").reshape(-1, width).T)
    lanes = np.empty((_LANES, words.shape[1]), "<u4")
    for lane in range(_LANES):
        word_idx, shift = divmod(lane * width, 32)
        lanes[lane] = words[word_idx] >> shift
        if shift + width > 32:
            lanes[lane] |= words[word_idx + 1] << (32 - shift)
    return (lanes & ((1 << width) - 1)).T.reshape(-1, BLOCK_SIZE)

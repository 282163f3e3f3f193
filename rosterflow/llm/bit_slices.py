"""Bit-sliced integer vectors (O'Neil and Quass, 1997): plane i holds bit i of every element, packed into 64-bit words."""

import numpy as np

_WORD_BITS = 64


def words_per_plane(size: int) -> int:
    """Return the number of 64-bit words in each bit plane of a vector with ``size`` elements."""
    return -(-size // _WORD_BITS)


def _to_bit_planes(values: np.ndarray, num_planes: int) -> np.ndarray:
    bits = np.zeros((num_planes, words_per_plane(len(values)) * _WORD_BITS), np.uint8)
    bits[:, : len(values)] = (
        values >> np.arange(num_planes, dtype=values.dtype)[:, None]
    ) & 1
    return np.packbits(bits, axis=1, bitorder="little").view("<u8")


def to_unsigned_planes(counts: np.ndarray) -> np.ndarray:
    """Convert non-negative counts to bit planes, one for each bit of the largest count."""
    max_count = int(counts.max())
    return _to_bit_planes(
        counts.astype(np.min_scalar_type(max_count)), max_count.bit_length()
    )


def to_signed_planes(values: np.ndarray) -> np.ndarray:
    """Convert signed integers to two's complement bit planes. The last plane has negative weight."""
    return _to_bit_planes(values, int(np.abs(values).max()).bit_length() + 1)


def dot_product(unsigned_planes: np.ndarray, signed_planes: np.ndarray) -> int:
    """Compute the exact dot product of two bit-sliced vectors from each plane pair's AND popcount, scaled by place value."""
    popcounts = np.bitwise_count(unsigned_planes[:, None] & signed_planes).sum(
        axis=2, dtype=np.int64
    )
    popcounts[:, -1] *= -1
    return int(
        (
            popcounts
            << np.add.outer(
                np.arange(len(unsigned_planes)), np.arange(len(signed_planes))
            )
        ).sum()
    )


def vector_sum(vectors: list[np.ndarray], size: int) -> np.ndarray:
    """Sum unsigned bit-sliced vectors element-wise into a plain integer array."""
    total = np.zeros(size, np.int64)
    for bit_index in range(max(map(len, vectors), default=0)):
        planes = np.stack(
            [vector[bit_index] for vector in vectors if len(vector) > bit_index]
        )
        bits = np.unpackbits(
            planes.view(np.uint8), axis=1, count=size, bitorder="little"
        )
        total += (
            bits.sum(axis=0, dtype=np.min_scalar_type(len(planes))).astype(np.int64)
            << bit_index
        )
    return total

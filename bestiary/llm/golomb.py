"""Golomb coding of sorted integers with a power-of-two divisor (Rice coding).

The gaps between `n` uniformly distributed integers below `universe` take about log2(universe / n) + 1.5 bits
each. All remainders are stored before all unary quotients, so that encoding and decoding can be vectorized.
"""

import numpy as np


def encode(values: np.ndarray, universe: int) -> bytes:
    """Encode `values`, which must be sorted in ascending order and may contain duplicates."""
    width = _remainder_bits(len(values), universe)
    gaps = np.diff(values, prepend=0)
    remainders = ((gaps[:, None] >> np.arange(width)) & 1).astype(np.uint8)
    unary_lengths = (gaps >> width) + 1
    quotients = np.zeros(unary_lengths.sum(), np.uint8)
    quotients[np.cumsum(unary_lengths) - 1] = 1
    return np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()


def decode(encoded: bytes, count: int, universe: int) -> np.ndarray:
    """Decode `count` values from the bytes produced by `encode`."""
    width = _remainder_bits(count, universe)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8))
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum((quotients << width) + remainders)


def _remainder_bits(count: int, universe: int) -> int:
    return max((universe // max(count, 1)).bit_length() - 1, 0)

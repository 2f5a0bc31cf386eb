"""Executor-side helpers for word shingle sets and their MinHash signatures."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bestiary.llm.arrays import ngram_hashes, text_slices, word_hashes

_SHINGLE_BATCH_SIZE = 512
_PARITY_BITS = 4
_DIGIT_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct `width`-word shingles, after ASCII lowercasing.

    A text shorter than `width` words yields one shingle of all its words; a text with no words yields an empty set.
    """
    for text_slice in text_slices(texts):
        words, offsets = word_hashes(pc.ascii_lower(texts[text_slice]))
        ngrams = ngram_hashes(words, width)
        for start, end in pairwise(offsets.tolist()):
            if end - start < width:
                yield ngram_hashes(words[start:end], end - start)
            else:
                sorted_hashes = np.sort(ngrams[start : end - width + 1])
                yield sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]


def permutations(count: int, seed: int) -> np.ndarray:
    """Generate `count` random odd multipliers, each defining a permutation of the 32-bit integers."""
    return np.random.default_rng(seed).integers(
        2**32, size=count, dtype=np.uint32
    ) | np.uint32(1)


def signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Compute a MinHash signature with one byte per permutation. The byte match rate estimates Jaccard similarity."""
    hashes = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        np.minimum(
            min_hashes,
            (hashes[start : start + _SHINGLE_BATCH_SIZE] * multipliers).min(axis=0),
            out=min_hashes,
        )
    return (
        ((min_hashes * _DIGIT_HASH_MULTIPLIER) >> np.uint32(24))
        .astype(np.uint8)
        .tobytes()
    )


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap with one bit per bucket, set if its shingle count is odd (Sandes, Teodoro and Melo, 2020).

    The Hamming distance between two bitmaps is a close lower bound on the size of the sets' symmetric difference.
    The bucket count is a power of two, so XORing a bitmap's halves gives the bitmap for half as many buckets.
    """
    num_buckets = max(1 << (_PARITY_BITS * len(shingles)).bit_length(), 64)
    counts = np.bincount(shingles.view(np.int64) % num_buckets, minlength=num_buckets)
    return np.packbits(counts % 2 == 1).tobytes()


def are_similar(left: np.ndarray, right: np.ndarray, threshold_percent: int) -> bool:
    """Return whether the Jaccard similarity of two sets is at least `threshold_percent`. Both must be non-empty."""
    intersection_size = np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
    return bool(
        100 * intersection_size
        >= threshold_percent * (len(left) + len(right) - intersection_size)
    )

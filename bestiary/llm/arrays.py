"""Arrow and NumPy helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 2 << 20
# An odd multiplier that folds the hashes of consecutive words into one.
_NGRAM_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of a row of runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... within each run, for all runs end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Runs of whole texts of a few megabytes, which bound the working memory of a task."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(starts // SLICE_BYTES, prepend=-1))
    yield from (
        slice(first, end) for first, end in pairwise([*cuts.tolist(), len(texts)])
    )
    # A worker outlives its task, and Arrow's allocator would hold on to the task's peak.
    pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """`batches`, cut by the `text_slices` of one column."""
    return (batch[part] for batch in batches for part in text_slices(batch[column]))


def byte_matrix(values: pa.Array, width: int) -> np.ndarray:
    """Binary values of one length as the rows of a matrix."""
    fixed = values.cast(pa.binary(width))
    return np.frombuffer(
        fixed.buffers()[1], np.uint8, len(fixed) * width, fixed.offset * width
    ).reshape(-1, width)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(distinct words, the index of each word among them, each text's offsets into these indices).

    Words are separated by ASCII white space. A null text has none.
    """
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(lists.flatten()).to_numpy() > 0
    words = lists.flatten().filter(is_word).dictionary_encode()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        lengths_to_offsets(is_word)[lists.offsets.to_numpy()],
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(a 64-bit hash of every word, each text's offsets into them)."""
    distinct, indices, offsets = split_words(texts)
    hashes = map(
        xxh3_64_intdigest, distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return np.fromiter(hashes, np.uint64, len(distinct))[indices], offsets


def ngram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of `width` word hashes, at the position where the run starts."""
    count = max(len(words) - width + 1, 0)
    phrases = words[:count]
    for shift in range(1, width):
        phrases = (
            phrases * np.uint64(_NGRAM_HASH_MULTIPLIER) + words[shift : shift + count]
        )
    return phrases


def ngram_hash(words: Iterable[bytes]) -> int:
    """What `phrase_hashes` gives for one run of words, as a signed number."""
    value = 0
    for word in words:
        value = value * _NGRAM_HASH_MULTIPLIER + xxh3_64_intdigest(word)
    return (value + 2**63) % 2**64 - 2**63

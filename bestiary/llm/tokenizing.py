"""Batch tokenization of texts using a `tokenizers` file."""

import os
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from bestiary.llm.arrays import (
    lengths_to_offsets,
    positions_within_segments,
    split_words,
)

_MAX_CACHE_BYTES = 32 << 20
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_WORDS_PER_CALL = 256
# Sample text used to detect whether whitespace or adjacent words affect a word's token ids.
_PROBE_TEXT = (
    " One  word, it's 12 3\nword\tword . .\r\n\u00c9t\u00e9 \u0301e\x0b\x0cend "
)


class TextEncoder:
    """Encodes full texts without special tokens. The tokenizer definition is pickled with it for use on executors.

    If the tokenizer encodes words independently of their context, token ids are cached per word,
    which is several times faster and produces the same ids.
    """

    def __init__(self, tokenizer_file: str | Path):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    @cached_property
    def id_type(self) -> np.dtype:
        """The smallest little-endian dtype that fits every token id."""
        return np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 2**16 else "<u4")

    def encode(
        self, texts: pa.Array, word_cache: list[pa.RecordBatch]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets. Null texts produce no tokens.

        `word_cache` is updated in place: new words are added, and entries are evicted to bound its size.
        """
        if not self._is_word_wise:
            return self._end_to_end(
                pa.array(
                    self._encode_each(texts.fill_null("").to_pylist()), pa.binary()
                )
            )
        distinct_words, indices, word_offsets = split_words(texts)
        ids, offsets = self._end_to_end(self._encode_words(distinct_words, word_cache))
        lengths = np.diff(offsets)[indices]
        return (
            ids[
                np.repeat(offsets[indices], lengths)
                + positions_within_segments(lengths)
            ],
            lengths_to_offsets(lengths)[word_offsets],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _is_word_wise(self) -> bool:
        return self._encode_each([_PROBE_TEXT]) == [
            b"".join(self._encode_together(pa.array(_PROBE_TEXT.split())))
        ]

    def _encode_words(
        self, words: pa.Array, word_cache: list[pa.RecordBatch]
    ) -> pa.Array:
        # Frequent words tend to be cached first, so evict the newer half of the cache.
        while sum(batch.nbytes for batch in word_cache) > _MAX_CACHE_BYTES:
            del word_cache[len(word_cache) // 2 :]
        cache_table = pa.Table.from_batches(word_cache, _WORD_CACHE_SCHEMA)
        word_indices = pc.index_in(cache_table["word"], value_set=words)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = pa.array(self._encode_together(new_words), pa.binary())
        if len(new_words):
            word_cache.append(
                pa.record_batch([new_words, new_ids], schema=_WORD_CACHE_SCHEMA)
            )
        ids = pa.concat_arrays(
            [*cache_table["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_together(self, words: pa.Array) -> Iterator[bytes]:
        """Yield the token ids of each word, batching words to amortize the tokenizer's per-call overhead."""
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, self.id_type).tobytes()
            byte_offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * self.id_type.itemsize
            )
            yield from (
                ids[start:end] for start, end in pairwise(byte_offsets.tolist())
            )

    def _encode_each(self, texts: Sequence[str]) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return [
            np.array(encoding.ids, self.id_type).tobytes() for encoding in encodings
        ]

    def _end_to_end(self, encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-value offsets of a newly built (unsliced) binary array."""
        offsets = lengths_to_offsets(
            pc.binary_length(encoded).to_numpy() // self.id_type.itemsize
        )
        return (
            np.frombuffer(encoded.buffers()[2] or b"", self.id_type, offsets[-1]),
            offsets,
        )

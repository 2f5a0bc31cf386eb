import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bestiary.llm import queries
from bestiary.llm.packing import assemble_sequences, pack_documents, plan_packs
from bestiary.llm.tokenizing import TextEncoder
from tests.helpers import row_multiset, collect_tuples
from tests.llm.corpus import documents, generate_text

FRAGMENTS = [*"aZ1.'é́Σ中\0 \t\n\x0b\x1c\x85\xa0", "'s", "<|endoftext|>"]


def load(filename):
    path = Path(os.environ["TOKENIZER_DIR"], filename)
    tokenizer = Tokenizer.from_file(str(path))
    return (
        TextEncoder(path),
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids,
    )


def get_sequence_lengths(placements):
    """Return each sequence's length from (sequence_id, offset, length) tuples, asserting they are contiguous."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert list(end_offsets) == list(range(len(end_offsets)))
    return list(end_offsets.values())


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    (encoder, reference_encode), cache = load(name), []

    @settings(max_examples=300)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
        )
    )
    def check_encoding(texts):
        ids, offsets = encoder.encode(
            pa.array(["skipped", *texts], pa.string())[1:], cache
        )
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
            map(reference_encode, texts)
        )

    check_encoding()


@settings(max_examples=300)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12)))
def test_plan_assigns_each_piece_once_with_bounded_pattern_count(histogram):
    plan = plan_packs(histogram, 32)
    assigned_counts = Counter()
    for pattern, count in plan:
        assert sum(length * repeats for length, repeats in pattern) <= 32
        assigned_counts.update({length: repeats * count for length, repeats in pattern})
    assert assigned_counts == histogram and len(plan) <= 2 * len(histogram)


def test_plan_assigns_piece_to_shortest_pack():
    assert plan_packs({7: 1, 6: 1, 3: 1}, 10) == [(((6, 1), (3, 1)), 1), (((7, 1),), 1)]


def test_packed_pieces_query_covers_all_documents_with_low_padding(spark, data_root):
    data_dir, (_, reference_encode) = str(data_root / "sf0.01"), load(
        queries.TOKENIZER_FILE
    )
    rows = collect_tuples(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    tokens_by_doc = {doc_id: [*reference_encode(text), 1] for doc_id, text in rows}
    packed_lengths = Counter()
    pieces = sorted(collect_tuples(queries.packed_pieces(spark, data_dir)))
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (start, doc_tokens) == (
            packed_lengths[doc_id],
            len(tokens_by_doc[doc_id]),
        )
        assert checksum == zlib.crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], "<u4")
        )
        packed_lengths[doc_id] += length
    assert packed_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    lengths = get_sequence_lengths(
        (sequence_id, offset, length)
        for _, _, length, _, _, sequence_id, offset in pieces
    )
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.99 * 2048


def test_edge_case_rows_round_trip_through_packing(spark):
    encoder, reference_encode = load(queries.TOKENIZER_FILE)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "a " * 15),
        (4, generate_text(20_000, 0)),
        *[(5, "same again")] * 40,
    ]
    pieces_df = pack_documents(
        documents(spark, rows), encoder, end_id=1, sequence_length=16, max_padding=1
    )
    assert (
        max(
            get_sequence_lengths(
                collect_tuples(pieces_df.select("sequence_id", "offset", "length"))
            )
        )
        == 16
    )

    unpacked = []
    for _, token_ids, doc_ids, lengths in collect_tuples(assemble_sequences(pieces_df)):
        parts = np.split(
            np.frombuffer(token_ids, encoder.id_type), np.cumsum(lengths)[:-1]
        )
        unpacked += [
            (doc_id, tuple(part.tolist())) for doc_id, part in zip(doc_ids, parts)
        ]
    tokenized_docs = [(doc_id, (*reference_encode(text), 1)) for doc_id, text in rows]
    assert row_multiset(unpacked) == row_multiset(
        [
            (doc_id, ids[start : start + 16])
            for doc_id, ids in tokenized_docs
            for start in range(0, len(ids), 16)
        ]
    )


def test_poorly_fitting_documents_are_split_to_reduce_padding(spark):
    encoder, reference_encode = load(queries.TOKENIZER_FILE)
    rows = [(doc_id, f"{doc_id:0{17 + doc_id % 3}}") for doc_id in range(100)]
    pieces = sorted(
        collect_tuples(
            pack_documents(
                documents(spark, rows), encoder, end_id=1, sequence_length=32
            )
        )
    )
    tokens_by_doc = defaultdict(list)
    for doc_id, start, length, token_ids, *_ in pieces:
        assert (start, length * encoder.id_type.itemsize) == (
            len(tokens_by_doc[doc_id]),
            len(token_ids),
        )
        tokens_by_doc[doc_id] += np.frombuffer(token_ids, encoder.id_type).tolist()
    assert tokens_by_doc == {
        doc_id: [*reference_encode(text), 1] for doc_id, text in rows
    }
    lengths = get_sequence_lengths(
        (sequence_id, offset, length)
        for _, _, length, _, _, sequence_id, offset in pieces
    )
    assert max(lengths) == 32 and len(lengths) == -(-sum(lengths) // 32)


def test_empty_input_returns_no_rows(spark):
    assert queries.packing_manifest(documents(spark, [])).isEmpty()

"""Pack documents into training sequences using shortest-pack-first histogram packing.

The packing plan is built from the length histogram alone (Krell et al., 2021), so its size depends on the sequence
length rather than the corpus size. Each piece is assigned a slot by its rank among pieces of the same length.
If the plan leaves too much padding, the least-filled packs are split to fill the gaps in the others.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bestiary.llm.arrays import (
    lengths_to_offsets,
    positions_within_segments,
    split_batches,
)
from bestiary.llm.frames import broadcast_if_small, select_hashed_texts
from bestiary.llm.tokenizing import TextEncoder
from bestiary.sources.scratch import materialize

# (piece length, repeat count) pairs for one sequence, longest first.
Pattern = tuple[tuple[int, int], ...]
# (pattern, sequence count) pairs, fullest pattern first.
Plan = list[tuple[Pattern, int]]

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, rank_in_shard bigint"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)
_MOVE_COLUMNS = (
    "first_sequence",
    "origin",
    "used",
    "run_start",
    "run_end",
    "gap",
    "first_target",
)


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    *,
    end_id: int,
    sequence_length: int = 2048,
    max_padding: float = 0.005,
) -> DataFrame:
    """Pack `docs` and return (doc_id, start, length, token_ids, doc_tokens, sequence_id, offset) for each piece.

    Each document is tokenized and terminated with `end_id`; a null or empty text yields only `end_id`. Documents
    longer than a sequence are split into full sequences and a remainder. Others are split only as needed to keep
    the padding ratio within `max_padding` or, failing that, to minimize the sequence count; `max_padding=1` leaves
    them intact. `token_ids` is encoded as `encoder.id_type`. Sequences are numbered from 0 and filled
    contiguously from offset 0.

    Every row is packed, including duplicates and rows with a null id. Pieces of equal length are assigned
    slots in read order. Empty input produces empty output.
    """
    if sequence_length < 1:
        raise ValueError(f"sequence_length must be at least 1, not {sequence_length}.")
    spark = docs.sparkSession
    # Python workers reuse their copy of a broadcast value across tasks, so each worker encodes a word only once.
    word_cache = spark.sparkContext.broadcast([])
    texts = select_hashed_texts(docs).drop("text_hash")
    pieces = texts.mapInArrow(
        lambda batches: _tokenize_and_split(
            batches, encoder, word_cache.value, end_id, sequence_length
        ),
        _PIECE_SCHEMA,
    )
    pieces = materialize(pieces.withColumn("shard", F.spark_partition_id()))

    shard_counts = materialize(pieces.groupBy("length", "shard").count())
    histogram = dict(shard_counts.groupBy("length").sum("count").collect())
    plan = plan_packs(histogram, sequence_length)
    slots = spark.createDataFrame(_build_slot_table(plan))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    rank_offsets = shard_counts.select(
        "length", "shard", preceding_count.alias("earlier")
    )

    ranked = pieces.join(broadcast_if_small(rank_offsets), ["length", "shard"])
    ranked = ranked.withColumn("rank", F.expr("earlier + rank_in_shard"))
    packed = ranked.join(broadcast_if_small(slots), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    packed = packed.withColumns(
        {
            "sequence_id": F.expr("first_sequence + (rank - first_rank) div repeats"),
            "offset": F.expr("first_offset + (rank - first_rank) % repeats * length"),
        }
    )
    total_tokens = sum(length * count for length, count in histogram.items())
    sequence_budget = (
        total_tokens / sequence_length / (1 - max_padding)
        if max_padding < 1
        else total_tokens
    )
    max_sequences = max(-(-total_tokens // sequence_length), int(sequence_budget))
    if sum(count for _, count in plan) > max_sequences:
        packed = _fill_gaps(
            packed, plan, max_sequences, sequence_length, encoder.id_type.itemsize
        )
    return packed.select(
        "doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return unpadded sequences as (sequence_id, token_ids, doc_ids, lengths), with boundaries for attention masks."""
    sorted_parts = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, length, token_ids))) AS parts"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def plan_packs(histogram: Mapping[int, int], capacity: int) -> Plan:
    """Return the packing patterns and their sequence counts for `histogram`, which maps length to piece count.

    Lengths are processed in descending order and assigned to the shortest packs. When no pack has room, only as
    many new packs are opened as the remaining pieces of that length need. Each length adds at most two patterns.
    """
    packs: list[tuple[int, Pattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if packs and packs[0][0] + length <= capacity:
                used, pattern, count = heappop(packs)
            else:
                used, pattern, count = 0, (), -(-remaining // (capacity // length))
            if count > remaining:
                heappush(packs, (used, pattern, count - remaining))
            assigned = min(count, remaining)
            heappush(packs, (used + length, _extend_pattern(pattern, length), assigned))
            remaining -= assigned
    return [(pattern, count) for _, pattern, count in sorted(packs, reverse=True)]


def _extend_pattern(pattern: Pattern, length: int) -> Pattern:
    if pattern and pattern[-1][0] == length:
        return (*pattern[:-1], (length, pattern[-1][1] + 1))
    return (*pattern, (length, 1))


def _build_slot_table(plan: Plan) -> pa.Table:
    """Build one row per pattern and length, with the rank range of its pieces and the position of the first."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, count in plan:
        offset = 0
        for length, repeats in pattern:
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats,
                    repeats,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += length * repeats
        first_sequence += count
    return _to_arrow_table(slots, _SLOT_COLUMNS)


def _fill_gaps(
    packed: DataFrame,
    plan: Plan,
    max_sequences: int,
    capacity: int,
    bytes_per_token: int,
) -> DataFrame:
    """Compact `packed` to its first `max_sequences` sequences, filling their gaps with the others' tokens in order."""
    moves = broadcast_if_small(
        packed.sparkSession.createDataFrame(_moves(plan, max_sequences, capacity))
    )
    gap_indices = "sequence(greatest(head - run_start, 0) div gap, (least(head + length, run_end) - 1 - run_start) div gap)"
    fragments = (
        packed.filter(f"sequence_id >= {max_sequences}")
        .join(moves, "first_sequence")
        .withColumn(
            "head", F.expr("origin + (sequence_id - first_sequence) * used + offset")
        )
        .filter("head < run_end AND head + length > run_start")
        .withColumn("gap_no", F.explode(F.expr(gap_indices)))
    )
    gap_start = F.expr("run_start + gap_no * gap")
    start = F.greatest("head", gap_start)
    end = F.least(F.expr("head + length"), gap_start + F.col("gap"))
    offset_in_piece = start - F.col("head")
    updated_columns = {
        "start": F.col("start") + offset_in_piece,
        "length": end - start,
        "token_ids": F.substring(
            "token_ids",
            offset_in_piece * bytes_per_token + 1,
            (end - start) * bytes_per_token,
        ),
        "sequence_id": F.expr("first_target + gap_no"),
        "offset": capacity - F.col("gap") + start - gap_start,
    }
    return packed.filter(f"sequence_id < {max_sequences}").unionByName(
        fragments.withColumns(updated_columns).select(*packed.columns)
    )


def _moves(plan: Plan, max_sequences: int, capacity: int) -> pa.Table:
    """Map each pattern with excess packs to the runs of equal-sized gaps its tokens fill, largest gaps first.

    Positions are offsets into the concatenated moved tokens. `origin` is the offset that the pattern's first
    pack would have.
    """
    sources = []
    gaps = []
    first_sequence = 0
    moved_tokens = 0
    for pattern, count in plan:
        used = sum(length * repeats for length, repeats in pattern)
        retained = min(max(max_sequences - first_sequence, 0), count)
        if retained and used < capacity:
            gaps.append((capacity - used, retained, first_sequence))
        if retained < count:
            sources.append(
                (
                    moved_tokens,
                    moved_tokens + (count - retained) * used,
                    first_sequence,
                    moved_tokens - retained * used,
                    used,
                )
            )
            moved_tokens = sources[-1][1]
        first_sequence += count
    moves, run_start = [], 0
    for gap, count, first_target in reversed(gaps):
        run_end = run_start + gap * count
        overlapping = (
            source
            for start, end, *source in sources
            if start < run_end and end > run_start
        )
        moves += [
            (*source, run_start, run_end, gap, first_target) for source in overlapping
        ]
        run_start = run_end
    return _to_arrow_table(moves, _MOVE_COLUMNS)


def _to_arrow_table(rows: list[tuple[int, ...]], columns: tuple[str, ...]) -> pa.Table:
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    word_cache: list[pa.RecordBatch],
    end_id: int,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    length_counts = Counter()
    for batch in split_batches(batches):
        token_ids, offsets = encoder.encode(batch["text"], word_cache)
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        piece_counts = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        starts = positions_within_segments(piece_counts) * capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        ranks = []
        for length in lengths.tolist():
            ranks.append(length_counts[length])
            length_counts[length] += 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "token_ids": [
                    piece.tobytes()
                    for piece in np.split(token_ids, lengths_to_offsets(lengths)[1:-1])
                ],
                "doc_tokens": doc_tokens[doc_indices],
                "rank_in_shard": ranks,
            }
        )

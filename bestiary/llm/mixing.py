"""Weighted source mixing on a low-discrepancy schedule, using only built-in Spark operations.

The mix is a sequence of slots, each holding one block of words from a single source. Slot `i` maps to
the point `i / golden ratio` modulo 1 and is assigned to the source whose share of the unit interval
contains that point, so any contiguous range of slots approximates the target proportions. Points are
rounded to a lattice with one point per slot, so each source gets exactly the number of blocks it needs.
Each source's documents are shuffled, concatenated across epochs and split into blocks, and its k-th
slot receives its k-th block.
"""

from collections.abc import Sequence
from math import gcd, isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.llm.frames import broadcast_if_small, with_offset
from bestiary.operators.joins import join_on_values
from bestiary.operators.ranking import with_position
from bestiary.sources.scratch import materialize, materialize_with_metrics

_WORD = r"[^\x20\x09-\x0D]+"
_GOLDEN_SECTION = (5**0.5 - 1) / 2
_LATTICE_STEPS_TRIED = 200


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return the per-document metadata needed for mixing: (row_no, doc_id, source, size, content_key).

    `size` is the word count of the full text. Null or empty text has size 0 and is never sampled. Null is
    treated as a regular source. Duplicate rows and rows with a null id count as separate documents.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("bigint")
    row_no = F.monotonically_increasing_id()
    return materialize(
        docs.select(
            row_no.alias("row_no"),
            "doc_id",
            "source",
            size.alias("size"),
            _content_key(),
        )
    )


def cyclic_weights(doc_sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `cycle` weights round-robin to sources in code point order, nulls last."""
    ranked_sources = with_position(
        doc_sizes.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked_sources.select(
        "source", F.get(weights, F.expr(f"int(place % {len(cycle)})")).alias("weight")
    )


def source_targets(
    doc_sizes: DataFrame, weights: DataFrame, *, budget: float, max_epochs: float
) -> DataFrame:
    """Return (source, source_size, target), allocating `budget` times the corpus size by `weights` (source, weight).

    Each target is capped at `max_epochs` times its source size, and the excess is redistributed until no
    target exceeds its cap. If all sources are capped, the remaining budget is unused. Sources without a
    positive weight get a target of 0.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.expr("sum(size) AS source_size"))
    sources = join_on_values(
        source_sizes, weights.select("source", "weight"), ["source"], "left"
    )
    sources = sources.withColumn("weight", F.expr("greatest(double(weight), 0D)"))
    sources, corpus_size = materialize_with_metrics(
        sources, "coalesce(sum(source_size), 0)"
    )

    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        capped = (weight > 0) & (weight * scale >= cap)
        capped_total, uncapped_weight = sources.agg(
            F.sum(F.when(capped, cap)), F.sum(F.when(~capped, weight))
        ).first()
        next_scale = (
            (budget * corpus_size - (capped_total or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.select(
                "source", "source_size", F.least(weight * scale, cap).alias("target")
            )
        scale = next_scale


def schedule_mix(
    doc_sizes: DataFrame, targets: DataFrame, *, block_size: int = 2048, seed: int = 0
) -> DataFrame:
    """Return the word spans that fill each slot: (slot, slot_offset, source, row_no, doc_id, epoch, start, length).

    Each source contributes its target rounded to a whole word, so its last block may be partial. A source
    completes each epoch before any of its documents starts the next. The result depends only on the input
    rows and `seed`, since only identical rows tie. Empty input returns an empty DataFrame.
    """
    quotas = targets.selectExpr(
        "source", "source_size", "bigint(round(target)) AS quota"
    ).filter("quota > 0")
    quotas = quotas.withColumn(
        "blocks", F.expr(f"(quota + {block_size - 1}) div {block_size}")
    )
    # A source's first lattice point also serves as its non-null join key.
    quotas, slot_count = materialize_with_metrics(
        with_position(quotas, ["source"], "first_point", "blocks"), "sum(blocks)"
    )
    slots = _assign_slots(quotas, slot_count or 0)
    spans = _block_spans(doc_sizes, quotas, block_size, seed).join(
        slots, ["first_point", "block"]
    )
    return spans.select(
        "slot", "slot_offset", "source", "row_no", "doc_id", "epoch", "start", "length"
    )


def count_sampled_words(
    doc_sizes: DataFrame, targets: DataFrame, spans: DataFrame
) -> DataFrame:
    """Add each document's sampled word count (`taken`, including repeats) and its `source_size` and `target`."""
    sampled_counts = spans.groupBy("row_no").agg(F.expr("sum(length) AS taken"))
    documents = doc_sizes.join(sampled_counts, "row_no", "left").fillna({"taken": 0})
    return join_on_values(documents, broadcast_if_small(targets), ["source"])


def resample_documents(docs: DataFrame, taken: DataFrame) -> DataFrame:
    """Return the mix as whole documents, repeating each row of `docs` round(sampled words / size) times.

    `taken` is the output of `count_sampled_words`. The join key includes both the id and the content hash,
    because a hash alone would have collisions across billions of rows.
    """
    join_keys = ["doc_id", "content_key"]
    num_repeats = F.expr("int(round(sum(taken) / sum(size))) AS times")
    repeat_counts = (
        taken.filter("size > 0")
        .groupBy(*join_keys)
        .agg(num_repeats)
        .filter("times > 0")
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id", _content_key())
    rows = join_on_values(rows, broadcast_if_small(repeat_counts), join_keys)
    return rows.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def lattice_step(num_points: int) -> int:
    """Return a low-discrepancy step near `num_points` / golden ratio that is coprime with `num_points`.

    Smaller terms in the continued fraction of step / num_points give a lower discrepancy.
    """

    def sum_terms(step: int) -> int:
        total = 0
        numerator = num_points
        denominator = step
        while denominator:
            total += numerator // denominator
            numerator, denominator = denominator, numerator % denominator
        return total

    ideal = round(num_points * _GOLDEN_SECTION)
    steps = range(max(ideal - _LATTICE_STEPS_TRIED, 1), ideal + _LATTICE_STEPS_TRIED)
    return min(
        (step for step in steps if gcd(step, num_points) == 1),
        key=lambda step: (sum_terms(step), abs(step - ideal)),
    )


def _content_key() -> Column:
    return F.xxhash64("doc_id", "source", "text").alias("content_key")


def _assign_slots(quotas: DataFrame, count: int) -> DataFrame:
    """Return (slot, first_point, block): each slot with its source's key and its rank among that source's slots."""
    bin_size = isqrt(count) + 1
    point_expr = (
        f"bigint(CAST(id AS decimal(19)) * {lattice_step(count)} % {max(count, 1)})"
    )
    points = quotas.sparkSession.range(count).selectExpr(
        "id AS slot", f"{point_expr} AS point"
    )
    # Bin the lattice so that looking up a point's source is an equi-join instead of a range join.
    bins_expr = f"explode(sequence(first_point div {bin_size}, (first_point + blocks - 1) div {bin_size})) AS cell"
    bins = broadcast_if_small(quotas.selectExpr("first_point", "blocks", bins_expr))
    slots = points.selectExpr(
        "*", f"point div {bin_size} AS cell", f"slot div {bin_size} AS stretch"
    ).join(bins, "cell")
    slots = slots.filter("point >= first_point AND point < first_point + blocks")
    ranked = with_offset(slots, ["first_point"], "stretch", ["slot"], "1")
    return ranked.selectExpr("slot", "first_point", "offset AS block")


def _block_spans(
    doc_sizes: DataFrame, quotas: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents and split them into spans at block boundaries."""
    documents = join_on_values(
        doc_sizes.filter("size > 0"), broadcast_if_small(quotas), ["source"]
    )
    doc_epochs = documents.withColumn(
        "epoch", F.expr("explode(sequence(0, (quota - 1) div source_size))")
    )
    shuffled = doc_epochs.withColumn(
        "draw", F.xxhash64("content_key", "epoch", F.lit(seed))
    )
    shuffled = shuffled.withColumn(
        "pile", F.pmod("draw", F.lit(isqrt(doc_sizes.count()) + 1))
    )
    doc_blocks = (
        with_offset(
            shuffled, ["first_point", "epoch"], "pile", ["draw", "row_no"], "size"
        )
        .withColumn("head", F.expr("epoch * source_size + offset"))
        .filter("head < quota")
        .withColumn("tail", F.expr("least(head + size, quota)"))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(head div {block_size}, (tail - 1) div {block_size}))"
            ),
        )
    )
    block_start = F.col("block") * block_size
    span_start = F.greatest("head", block_start)
    span_end = F.least("tail", block_start + block_size)
    return doc_blocks.withColumns(
        {
            "slot_offset": span_start - block_start,
            "start": span_start - F.col("head"),
            "length": span_end - span_start,
        }
    )

"""Detect personal data (PII) by bootstrapping patterns from seed identifiers (Agichtein and Gravano, 2000).

Seeds are emails, IP addresses, card numbers and phone numbers recognised by their format. The words before
and after an identifier are its context patterns; patterns and identifiers form a bipartite graph.
A pattern that mostly matches trusted identifiers becomes trusted. Trust then propagates to the other
identifiers it matches, and from those to further patterns.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from bestiary.llm.arrays import (
    ngram_hash,
    ngram_hashes,
    positions_within_segments,
    split_batches,
    word_hashes,
)
from bestiary.llm.frames import select_hashed_texts
from bestiary.llm.mentions import (
    DISCOVERED,
    LONGEST_CONTEXT,
    contexts,
    find_mentions,
    plain_words,
)
from bestiary.operators.joins import join_on_values
from bestiary.sources.scratch import materialize, materialize_with_metrics

_CONTEXT_TYPE = pa.struct({"pattern": pa.string(), "phrase": pa.int64()})
_MENTION_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "instance": pa.int64(),
        "contexts": pa.list_(_CONTEXT_TYPE),
    }
)
# Maximum size, in 64-bit words (16 MB), of the Bloom filter that tasks use to select phrases to count.
_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern and settings for trust propagation.

    A pattern must match at least `min_support` distinct trusted identifiers, and the mean trust of all its
    identifiers must reach `min_confidence`. The fraction of its phrase's corpus occurrences that accompany an
    identifier must reach `min_specificity`, which excludes generic patterns such as `of the _`. Trust is
    multiplied by `decay` at each step from the seeds and propagates for at most `rounds` iterations.
    """

    min_support: int = 3
    min_confidence: float = 0.6
    min_specificity: float = 0.2
    decay: float = 0.95
    rounds: int = 4


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return (doc_id, seeds, discovered) for every row of `docs`; both arrays hold (kind, start, end) spans.

    Offsets are code point positions in the full text, with `end` exclusive. `seeds` are ordered by kind (email,
    ip, card, phone), then start; seeds of different kinds may overlap. `discovered` spans have kind
    `identifier`, are ordered by start and never overlap another span. Null or empty texts have no spans.
    Duplicate rows and rows with a null id each produce an output row, but duplicates add no support to a
    pattern. Thresholds are inclusive. Empty input produces empty output.
    """
    doc_mentions = _with_mentions(docs)
    mention_patterns = _explode_mention_patterns(doc_mentions)
    trusted_patterns = _bootstrap_trusted_patterns(
        _build_pattern_graph(mention_patterns, docs, config), config
    )
    matches = join_on_values(
        mention_patterns.where("NOT seed"), trusted_patterns, ["pattern"], "left_semi"
    )
    discovered = matches.groupBy("row_no").agg(
        F.expr("sort_array(collect_set(struct(kind, start, end))) AS spans")
    )
    seeds_expr = f"filter(mentions, mention -> mention.kind <> '{DISCOVERED}')"
    return doc_mentions.join(discovered, "row_no", "left").selectExpr(
        "doc_id",
        f"transform({seeds_expr}, seed -> struct(seed.kind AS kind, seed.start AS start, seed.end AS end)) AS seeds",
        "coalesce(spans, array()) AS discovered",
    )


def learn_patterns(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return (pattern, confidence) for the patterns that `find_personal_data` trusts, so they can be reviewed."""
    return _bootstrap_trusted_patterns(
        _build_pattern_graph(
            _explode_mention_patterns(_with_mentions(docs)), docs, config
        ),
        config,
    )


def _with_mentions(docs: DataFrame) -> DataFrame:
    def extract_mentions(text: str) -> list[tuple]:
        return [
            (
                *mention,
                ngram_hash([text[mention.start : mention.end].lower().encode()]),
                [
                    (pattern, ngram_hash(words))
                    for pattern, words in contexts(text, mention)
                ],
            )
            for mention in find_mentions(text)
        ]

    def annotate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            mentions = [
                extract_mentions(text or "") for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "mentions": pa.array(mentions, pa.list_(_MENTION_TYPE)),
                }
            )

    texts = select_hashed_texts(docs).drop("text_hash")
    doc_mentions = texts.mapInArrow(
        annotate_batches,
        f"doc_id bigint, mentions array<{from_arrow_type(_MENTION_TYPE).simpleString()}>",
    )
    return materialize(
        doc_mentions.withColumn("row_no", F.monotonically_increasing_id())
    )


def _explode_mention_patterns(doc_mentions: DataFrame) -> DataFrame:
    """Explode `doc_mentions` into one row per mention and pattern."""
    return doc_mentions.selectExpr("row_no", "inline(mentions)").selectExpr(
        "row_no",
        "kind",
        "start",
        "end",
        "instance",
        f"kind <> '{DISCOVERED}' AS seed",
        "inline(contexts)",
    )


def _build_pattern_graph(
    mention_patterns: DataFrame, docs: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return distinct (pattern, instance, seed) edges for patterns with enough instances and specificity."""
    aggregations = F.expr("count(*) AS times"), F.expr("bool_or(seed) AS seed")
    edges = materialize(
        mention_patterns.groupBy("pattern", "phrase", "instance").agg(*aggregations)
    )
    pattern_stats = edges.groupBy("pattern", "phrase").agg(
        F.expr("count(*) AS instances"), F.expr("sum(times) AS times")
    )
    candidates, candidate_count = materialize_with_metrics(
        pattern_stats.where(F.col("instances") >= config.min_support), "count(*)"
    )
    candidate_stats = candidates.join(
        _count_phrases(docs, candidates, candidate_count), "phrase"
    )
    specific_patterns = candidate_stats.where(
        F.col("times") / F.col("occurrences") >= config.min_specificity
    ).select("pattern")
    return materialize(
        join_on_values(edges, specific_patterns, ["pattern"], "left_semi").select(
            "pattern", "instance", "seed"
        )
    )


def _count_phrases(docs: DataFrame, phrases: DataFrame, phrase_count: int) -> DataFrame:
    """Return exact corpus-wide counts as (phrase, occurrences) for `phrases`, plus some false positives.

    The phrases are broadcast as a single-hash Bloom filter of bounded size. False positives increase as it fills up.
    """
    filter_size = min(phrase_count + 1, _FILTER_WORDS)
    by_filter_word = phrases.groupBy(
        F.expr(f"pmod(shiftright(phrase, 6), {filter_size}) AS word")
    )
    nonzero_words = by_filter_word.agg(
        F.expr("bit_or(shiftleft(1L, int(phrase & 63))) AS bits")
    ).toArrow()
    bloom_filter = np.zeros(filter_size, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def count_matching_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, offsets = word_hashes(
                pa.array(map(plain_words, batch["text"].to_pylist()), pa.string())
            )
            positions = positions_within_segments(np.diff(offsets))
            for width in range(1, LONGEST_CONTEXT + 1):
                ngrams = ngram_hashes(hashes, width).view(np.int64)[
                    positions[width - 1 :] >= width - 1
                ]
                in_filter = (
                    broadcast_filter.value[(ngrams >> 6) % filter_size] >> (ngrams & 63)
                ) & 1
                yield pa.record_batch(
                    list(np.unique(ngrams[in_filter == 1], return_counts=True)),
                    ["phrase", "times"],
                )

    texts = docs.selectExpr("binary(string(text)) AS text").where("text IS NOT NULL")
    partial_counts = texts.mapInArrow(
        count_matching_ngrams, "phrase bigint, times bigint"
    )
    return partial_counts.groupBy("phrase").agg(F.expr("sum(times) AS occurrences"))


def _bootstrap_trusted_patterns(graph: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Alternately score patterns and instances until no new pattern is trusted or the round limit is reached."""
    seeds = graph.where("seed").selectExpr("instance", "1D AS trust").distinct()
    trusted_instances, previous_count = seeds, 0
    for _ in range(max(config.rounds, 1)):
        by_pattern = join_on_values(
            graph, trusted_instances, ["instance"], "left"
        ).groupBy("pattern")
        # Smooth with a pseudocount of one untrusted identifier to penalize patterns with little evidence.
        scored = by_pattern.agg(
            F.expr("count(trust) AS support"),
            F.expr("sum(trust) / (count(*) + 1) AS confidence"),
        )
        is_trusted = (F.col("support") >= config.min_support) & (
            F.col("confidence") >= config.min_confidence
        )
        patterns, pattern_count = materialize_with_metrics(
            scored.where(is_trusted).select("pattern", "confidence"), "count(*)"
        )
        if pattern_count == previous_count:
            break
        by_instance = join_on_values(graph, patterns, ["pattern"]).groupBy("instance")
        propagated_trust = by_instance.agg(
            (config.decay * (1 - F.product(1 - F.col("confidence")))).alias("trust")
        )
        trusted_instances = (
            seeds.unionByName(propagated_trust)
            .groupBy("instance")
            .agg(F.expr("max(trust) AS trust"))
        )
        previous_count = pattern_count
    return patterns

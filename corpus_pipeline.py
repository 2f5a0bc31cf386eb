"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output, and all but
the last preserve the columns of `docs`. See the operators' docstrings for how they handle null, empty, long and
duplicate rows. Every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from bestiary.llm.exact_dedup import drop_exact_duplicates
from bestiary.llm.language_id import fit_language_model, filter_by_language_score
from bestiary.llm.mixing import resample_documents
from bestiary.llm.near_dedup import drop_near_duplicates
from bestiary.llm.queries import (
    TRAINING_FILTER,
    packing_manifest,
    read_table,
    standard_mix,
)
from bestiary.sources.scratch import temporary_results


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters (including null or empty text) or no confident match to a language in `lang`."""
    return filter_by_language_score(
        docs, fit_language_model(docs.filter(TRAINING_FILTER))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id per group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep the smallest id per cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to the standard mix, emitting each 0-2 times and dropping those with no words."""
    return resample_documents(docs, standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates from upsampling, into 2,048-token sequences."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's result is written as Parquet under `spark.checkpoint.dir` and read back for the next.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_results() as checkpoint:
            docs = checkpoint(stage(spark, docs, sf_dir))
    return docs

"""Predefined corpus queries. Each takes `(spark, data_dir)` and applies one operator to a full table.

`data_dir` contains `documents`, `pages`, `labels` and `embeddings` as `NAME.parquet`. Where plain DuckDB SQL can
express a result, or its model-independent part, the reference SQL follows the query and the tests compare the two.
"""

import os
import zlib
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.llm import mixing
from bestiary.llm.exact_dedup import mark_exact_duplicates
from bestiary.llm.html_extraction import (
    extract_main_text,
    fit_content_model,
    label_by_markup,
)
from bestiary.llm.language_id import fit_language_model, identify_languages
from bestiary.llm.mentions import SEED_KINDS
from bestiary.llm.near_dedup import mark_near_duplicates
from bestiary.llm.packing import pack_documents
from bestiary.llm.personal_data import find_personal_data
from bestiary.llm.tokenizing import TextEncoder
from bestiary.llm.url_reputation import Rule, classify_urls
from bestiary.llm.vector_search import build_index, quantize, top_k
from bestiary.llm.warc_captures import assemble_captures, read_records, resolve_revisits
from bestiary.llm.warc_writer import PAGE_ID_FIELD, write_archives
from bestiary.operators.joins import join_on_values
from bestiary.sources.scratch import create_scratch_folder

HOLDOUT_FILTER = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"
TRAINING_FILTER = "crc32(string(doc_id)) % 5 <> 0"
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on pages whose markup identifies their main content."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_content_model(label_by_markup(pages)))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of documents from training to measure accuracy.

    Documents with a null id belong to neither the holdout set nor the training set.
    """
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(TRAINING_FILTER))
    )
    return predictions.selectExpr(
        "doc_id", f"{HOLDOUT_FILTER} AS held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` into 2,048-token sequences and list each piece with the CRC-32 of its token ids as uint32.

    `tokenizer_dir` defaults to the environment variable `TOKENIZER_DIR`.
    """
    encoder = TextEncoder(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    id_type = encoder.id_type

    @F.arrow_udf("bigint")
    def checksum(pieces: pa.Array) -> pa.Array:
        uint32_ids = (
            np.frombuffer(piece.as_buffer(), id_type).astype("<u4") for piece in pieces
        )
        return pa.array(map(zlib.crc32, uint32_ids), pa.int64())

    return pack_documents(docs, encoder, end_id=END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        checksum("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    marked = mark_exact_duplicates(read_table(spark, data_dir, "documents"))
    return marked.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM folded WINDOW same AS (PARTITION BY text)
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect personal data in each document. The counts and digest cover only seeds; `spans` covers all matches."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    seed_counts = (
        F.expr(f"bigint(size(filter(seeds, seed -> seed.kind = '{kind}'))) AS n_{kind}")
        for kind in SEED_KINDS
    )
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *seed_counts,
        F.sha2(format_spans("seeds"), 256).alias("base_sha256"),
        format_spans(F.concat("seeds", "discovered")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, return the top 20 others by inner product, after quantizing with a scale of 64."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), 64)
    return top_k(build_index(vectors), vectors.filter("vec_id % 20 = 0"), 20)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in a scratch folder, read them back and summarize each page's capture."""
    archive_dir = f"{create_scratch_folder(spark, 'archives')}/pages"
    write_archives(read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    records = read_records(spark, archive_dir).drop("headers", "http_head", "payload")

    def build_page_id_expr(metadata_col: str) -> str:
        return f"bigint(get(filter(flatten({metadata_col}.fields), field -> field.name = '{PAGE_ID_FIELD}'), 0).value)"

    return resolve_revisits(assemble_captures(records)).selectExpr(
        f"{build_page_id_expr('metadata')} AS page_id",
        "coalesce(original.response, response).payload_bytes AS payload_bytes",
        "response.payload_digest",
        "response.record_type",
        f"{build_page_id_expr('original.metadata')} AS refers_to",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in the standard mix."""
    sampled = standard_mix(read_table(spark, data_dir, "documents"))
    return sampled.select("doc_id", "size", "source_size", "target", "taken", "source")


def standard_mix(docs: DataFrame) -> DataFrame:
    """Run `mixing.count_sampled_words` with a 150% corpus budget, cyclic source weights (5, 2, 1) and a two-epoch cap."""
    doc_sizes = mixing.compute_document_sizes(docs)
    targets = mixing.source_targets(
        doc_sizes, mixing.cyclic_weights(doc_sizes, (5, 2, 1)), budget=1.5, max_epochs=2
    )
    return mixing.count_sampled_words(
        doc_sizes, targets, mixing.schedule_mix(doc_sizes, targets)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to allow each page's URL.

    A page whose path ends in the id of a labelled document contributes to its host's reputation: as good if
    the document is labelled high-quality and non-toxic, and as bad otherwise.
    """
    pages = read_table(spark, data_dir, "pages")
    url_doc_id = F.regexp_extract(
        "url", r"://[^?#]*/([0-9]+)(?:\.html|/)?(?:[?#]|$)", 1
    ).try_cast("bigint")
    labels_by_doc = read_table(spark, data_dir, "labels").groupBy("doc_id")
    doc_quality = labels_by_doc.agg(
        F.expr("bool_and(quality = 1 AND toxic = 0) AS good")
    )
    doc_urls = pages.select("url", url_doc_id.alias("doc_id")).filter(
        "doc_id IS NOT NULL"
    )
    return classify_urls(
        pages, join_on_values(doc_urls, doc_quality, ["doc_id"]), URL_RULES
    )


URL_RULE_MATCHES_SQL = """
WITH rules(host, path) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
), located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, (
    SELECT arg_max(rules.host || rules.path, length(rules.host || rules.path)) FROM rules
    WHERE ends_with('.' || located.host, '.' || rules.host) AND starts_with(located.path, rules.path)
) AS rule
FROM located
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component of near duplicates (Jaccard >= 0.8 on four-word shingles)."""
    marked = mark_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")

"""Read WARC archives and group their records into captures.

The records of an HTTP transaction reference each other through `WARC-Concurrent-To`. The direction of these
references varies by crawler, and the records may span files, so they are matched by joins, not by position.
"""

import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bestiary.llm.arrays import SLICE_BYTES
from bestiary.llm.frames import broadcast_if_small
from bestiary.llm.warc_format import (
    MalformedArchive,
    decode_records,
    payload_digest,
    read_fields,
    split_http,
)
from bestiary.operators.joins import join_on_values, look_up
from bestiary.sources.scratch import materialize

_HEADER_FIELDS_TYPE = pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "target_uri": pa.string(),
        "refers_to_uri": pa.string(),
        "headers": _HEADER_FIELDS_TYPE,
        "fields": _HEADER_FIELDS_TYPE,
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_IS_RESPONSE_OR_REVISIT = "record_type IN ('response', 'revisit')"


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `location`, one row per record. Malformed files raise an error.

    `payload` is the body for HTTP messages and the whole block otherwise. `fields` holds a parsed
    `application/warc-fields` block. `payload_digest` is computed for responses and read from the header for
    revisits. Missing record ids are generated from the file path and record position. Each task holds one
    compressed file in memory at a time, and files are limited to 2 GB.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return (
        reader.load(location)
        .select("path", "content")
        .mapInArrow(_parse_files, from_arrow_schema(_RECORD_SCHEMA))
    )


def assemble_captures(records: DataFrame, *, records_per_row: int = 1_000) -> DataFrame:
    """Group records into one nested row per capture: (capture_id, part, response, requests, metadata).

    `records` must have `record_id`, `record_type` and `concurrent_to`. All its columns are nested, regardless
    of name. A capture consists of a response or revisit, which provides the capture id, and the request and
    metadata records that it references, that reference it, or that reference one of its requests. A record
    matching several captures is assigned to the one fewest references away, with ties broken by the smallest
    id. An unmatched record becomes a capture with a null response. Records are deduplicated, and those of
    other types or with a null id are dropped. Empty input gives empty output.

    `part` is 0 unless a capture has more than `records_per_row` request and metadata records. In that case
    they are split across additional parts, which have a null response.
    """
    valid_records = records.where(
        f"record_id IS NOT NULL AND ({_IS_RESPONSE_OR_REVISIT} OR record_type IN ('request', 'metadata'))"
    )
    nested = materialize(valid_records).selectExpr(
        "record_id", "record_type", "concurrent_to", "struct(*) AS record"
    )
    capture_assignments = _map_records_to_captures(nested)
    oversized_captures = (
        capture_assignments.groupBy("capture_id")
        .count()
        .where(F.col("count") > records_per_row)
    )
    part_expr = f"pmod(xxhash64(record_id), coalesce(ceil(count / {records_per_row}), 1)) AS part"
    part_assignments = look_up(
        capture_assignments, broadcast_if_small(oversized_captures), "capture_id"
    ).selectExpr("record_id", "capture_id", part_expr)

    related_records = nested.where(f"NOT {_IS_RESPONSE_OR_REVISIT}").join(
        part_assignments, "record_id"
    )
    responses = nested.where(_IS_RESPONSE_OR_REVISIT).selectExpr(
        "*", "record_id AS capture_id", "0L AS part"
    )

    def collect_records_sql(condition: str) -> str:
        return f"sort_array(collect_set(record) FILTER (WHERE {condition}))"

    return (
        responses.unionByName(related_records)
        .groupBy("capture_id", "part")
        .agg(
            F.expr(f"max(record) FILTER (WHERE {_IS_RESPONSE_OR_REVISIT})").alias(
                "response"
            ),
            F.array_distinct(
                F.expr(collect_records_sql("record_type = 'request'"))
            ).alias("requests"),
            F.array_distinct(
                F.expr(collect_records_sql("record_type = 'metadata'"))
            ).alias("metadata"),
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an `original` column with the capture (capture_id, response, metadata) that holds each revisit's payload.

    Revisits are joined to responses on payload digest and URI, using `refers_to_uri` and falling back to
    `target_uri`. If several responses match, the one with the largest id is used. `original` is null for
    unmatched revisits and for all other captures.
    """
    captures = materialize(captures)
    uri = F.coalesce("response.refers_to_uri", "response.target_uri")
    join_keys = {"digest": F.col("response.payload_digest"), "uri": uri}
    is_revisit = F.col("response.record_type").eqNullSafe("revisit")
    revisits = captures.where(is_revisit).withColumns(join_keys)
    responses = captures.where("response.record_type = 'response'").withColumns(
        join_keys
    )
    matched_responses = responses.join(
        broadcast_if_small(revisits.select(*join_keys).distinct()),
        list(join_keys),
        "left_semi",
    )
    originals = matched_responses.groupBy(*join_keys).agg(
        F.expr("max(struct(capture_id, response, metadata)) AS original")
    )
    resolved = join_on_values(revisits, originals, list(join_keys), "left").drop(
        *join_keys
    )
    return resolved.unionByName(captures.where(~is_revisit), allowMissingColumns=True)


def _map_records_to_captures(records: DataFrame) -> DataFrame:
    """Return (record_id, capture_id) for every request and metadata record, matching on ids only."""
    references = records.selectExpr(
        "record_id",
        "record_type",
        "explode(array_union(array(record_id), coalesce(concurrent_to, array()))) AS name",
    ).where("name IS NOT NULL")
    references = references.withColumn("steps", F.expr("int(name <> record_id)"))

    def assign_to_captures(record_type: str, capture_refs: DataFrame) -> DataFrame:
        closest_captures = capture_refs.groupBy("name").agg(
            F.expr("min(struct(distance, capture_id)) AS claim")
        )
        candidates = look_up(
            references.where(F.col("record_type") == record_type),
            closest_captures.select("name", "claim.*"),
            "name",
        )
        candidate_expr = "if(capture_id IS NULL, NULL, struct(distance + steps AS distance, capture_id))"
        best_matches = candidates.groupBy("record_id").agg(
            F.expr(f"min({candidate_expr}) AS best")
        )
        fallback_exprs = (
            "coalesce(best.distance, 0) AS distance",
            "coalesce(best.capture_id, record_id) AS capture_id",
        )
        return materialize(best_matches.selectExpr("record_id", *fallback_exprs))

    capture_refs = references.where(_IS_RESPONSE_OR_REVISIT).selectExpr(
        "name", "steps AS distance", "record_id AS capture_id"
    )
    requests = assign_to_captures("request", capture_refs)
    metadata = assign_to_captures(
        "metadata",
        capture_refs.unionByName(requests.withColumnRenamed("record_id", "name")),
    )
    return requests.unionByName(metadata).select("record_id", "capture_id")


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                for position, (headers, block) in enumerate(
                    decode_records(content.as_py())
                ):
                    rows.append(_record_to_row(headers, block, f"<{path}#{position}>"))
                    buffered_bytes += len(block) + 100 * len(headers)
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            except MalformedArchive as error:
                raise MalformedArchive(f"{path}: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(
    headers: list[tuple[str, str]], block: bytes, fallback_id: str
) -> dict:
    header_map = dict(headers)
    record_type = header_map.get("warc-type", "").lower()
    content_type = header_map.get("content-type", "").lower()
    http_head, payload = (
        split_http(block)
        if content_type.startswith("application/http")
        else (None, block)
    )
    header_digest = (
        header_map.get("warc-payload-digest", "").rpartition(":")[2].upper() or None
    )
    return {
        "record_id": header_map.get("warc-record-id") or fallback_id,
        "record_type": record_type,
        "concurrent_to": [
            value for name, value in headers if name == "warc-concurrent-to"
        ],
        "target_uri": header_map.get("warc-target-uri"),
        "refers_to_uri": header_map.get("warc-refers-to-target-uri"),
        "headers": headers,
        "fields": (
            read_fields(io.BytesIO(block))
            if content_type.startswith("application/warc-fields")
            else None
        ),
        "http_head": http_head,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": (
            payload_digest(payload) if record_type == "response" else header_digest
        ),
    }

"""Exact deduplication using a Golomb-coded fingerprint exchange to avoid shuffling unique texts.

1. Each partition sends short fingerprints of its texts, sorted and Golomb-coded, to the owners of their hash ranges.
2. Each owner replies to every message with a bitmap of the fingerprints that it received more than once.
3. Each partition reads its replies from the shared checkpoint folder and rules out the texts whose
   fingerprint is known to be unique. The rest are duplicate candidates.
4. Only the candidates are shuffled, each distinct text once per task, and compared byte for byte.

The exchange costs a few bytes per document (Sanders, Schlag and Müller, 2013). A text is ruled out only when a
reply confirms that it is unique, so lost replies or different partitioning in the second scan only add
candidates and never affect correctness.
"""

import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from math import ceil
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.llm import golomb
from bestiary.llm.arrays import byte_matrix, split_batches
from bestiary.llm.frames import select_hashed_texts, filter_kept_documents
from bestiary.operators.joins import join_on_values
from bestiary.sources.scratch import materialize, create_scratch_folder

_MESSAGE_SCHEMA = "sender bigint, owner bigint, count bigint, code binary"
_SCREENED_SCHEMA = "doc_id bigint, text_hash bigint, digest binary, suspect_text binary"
_SENDERS_PER_MAILBOX = 16


def mark_exact_duplicates(
    docs: DataFrame, *, spare_bits: int = 10, owner_load: int = 2_000_000
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, digest, text_hash) for every row of `docs`.

    Texts are duplicates if they are identical after ASCII lowercasing; `digest` is the SHA-256 of that form.
    Exactly one row per group is `kept`, the one with the largest id, even when rows repeat or ids tie.
    Null texts are treated as empty, null ids sort lowest, and texts of any length are compared in full.
    Empty input produces empty output.

    About one in 2 ** `spare_bits` unique texts is a false-positive candidate. Each hash range owner
    receives about `owner_load` fingerprints.
    """
    screened_df = screen_duplicate_candidates(docs, spare_bits, owner_load)
    unique_df = screened_df.filter("NOT is_suspect")
    return verify_duplicate_candidates(screened_df.filter("is_suspect")).unionByName(
        unique_df.selectExpr(
            "doc_id",
            "doc_id AS keep_id",
            "1L AS group_size",
            "true AS kept",
            "digest",
            "text_hash",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of `docs` that `mark_exact_duplicates` keeps, preserving all columns."""
    return filter_kept_documents(
        docs, mark_exact_duplicates(docs).filter("group_size > 1")
    )


def screen_duplicate_candidates(
    docs: DataFrame, spare_bits: int, owner_load: int
) -> DataFrame:
    """Run the fingerprint exchange and return one row per document.

    Documents that may have a duplicate are flagged with `is_suspect` and have a non-null `suspect_text`.
    """
    texts_df = select_hashed_texts(docs)
    num_rows = max(texts_df.count(), 1)
    num_owners = max(
        ceil(num_rows / owner_load), docs.sparkSession.sparkContext.defaultParallelism
    )
    scratch_folder = create_scratch_folder(docs.sparkSession, "answers")
    exchange = _FingerprintExchange(
        num_owners, ceil(num_rows / num_owners) << spare_bits, f"{scratch_folder}/mail"
    )

    messages = texts_df.select("text").mapInArrow(exchange.send, _MESSAGE_SCHEMA)
    replies = messages.groupBy("owner").applyInArrow(
        lambda group: exchange.answer(group), f"{_MESSAGE_SCHEMA}, bitmap binary"
    )
    bucketed_replies = replies.selectExpr(
        "*", f"sender div {_SENDERS_PER_MAILBOX} AS mailbox"
    )
    bucketed_replies.hint("rebalance", "mailbox").write.partitionBy("mailbox").parquet(
        exchange.mailboxes
    )
    screened_df = texts_df.mapInArrow(exchange.receive, _SCREENED_SCHEMA).selectExpr(
        "*", "suspect_text IS NOT NULL AS is_suspect"
    )
    screened_df = materialize(
        screened_df.withColumn("row_no", F.monotonically_increasing_id())
    )
    scratch_folder.remove()
    return screened_df


def verify_duplicate_candidates(candidates_df: DataFrame) -> DataFrame:
    """Group candidates from `screen_duplicate_candidates` by their bytes and return `mark_exact_duplicates` rows.

    Duplicates are aggregated map-side and the results are joined back on digest, which avoids shuffling
    every text in a large group. If digests collide, the join key also includes the full text.
    """
    key_cols = ["digest", "suspect_text"]
    aggregations = F.expr("count(*) AS group_size"), F.expr(
        "max(struct(doc_id, row_no)) AS winner"
    )
    groups_df = candidates_df.groupBy(*key_cols).agg(*aggregations)
    digest_groups_df = materialize(groups_df.drop("suspect_text"))
    if digest_groups_df.groupBy("digest").count().filter("count > 1").isEmpty():
        groups_df, key_cols = digest_groups_df, ["digest"]
    return join_on_values(candidates_df, groups_df, key_cols).selectExpr(
        "doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "row_no = winner.row_no AS kept",
        "digest",
        "text_hash",
    )


@dataclass(frozen=True)
class _FingerprintExchange:
    """Executor-side steps of the exchange. Owner `n` handles fingerprints in the range `[n * span, (n + 1) * span)`."""

    owners: int
    span: int
    mailboxes: str

    def send(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_fingerprints = [
            self._fingerprints(_sha256_digests(_folded(batch)))
            for batch in split_batches(batches)
        ]
        if not batch_fingerprints:
            return
        distinct, counts = np.unique(
            np.concatenate(batch_fingerprints), return_counts=True
        )
        # Two occurrences prove a duplicate, so cap at two to keep large duplicate groups from skewing an owner's load.
        fingerprints = np.repeat(distinct, np.minimum(counts, 2))
        owners, shard_starts = np.unique(fingerprints // self.span, return_index=True)
        shards = np.split(fingerprints % self.span, shard_starts[1:])
        yield pa.record_batch(
            {
                "sender": np.full(len(owners), TaskContext.get().partitionId()),
                "owner": owners,
                "count": [len(shard) for shard in shards],
                "code": [golomb.encode(shard, self.span) for shard in shards],
            }
        )

    def answer(self, messages: pa.Table) -> pa.Table:
        shards = [
            golomb.decode(message["code"], message["count"], self.span)
            for message in messages.to_pylist()
        ]
        _, inverse, counts = np.unique(
            np.concatenate(shards), return_inverse=True, return_counts=True
        )
        duplicate_masks = np.split(
            counts[inverse] > 1, np.cumsum(messages["count"].to_numpy())[:-1]
        )
        return messages.append_column(
            "bitmap",
            pa.array([np.packbits(mask).tobytes() for mask in duplicate_masks]),
        )

    def receive(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unique_fingerprints = None
        for batch in split_batches(batches):
            if unique_fingerprints is None:
                unique_fingerprints = self._unique_fingerprints(
                    TaskContext.get().partitionId()
                )
            normalized_texts = _folded(batch)
            digests = _sha256_digests(normalized_texts)
            is_unique = [
                fingerprint in unique_fingerprints
                for fingerprint in self._fingerprints(digests).tolist()
            ]
            candidate_texts = pc.if_else(
                is_unique, pa.scalar(None, pa.binary()), normalized_texts
            )
            doc_keys = batch.select(["doc_id", "text_hash"])
            yield doc_keys.append_column("digest", digests).append_column(
                "suspect_text", candidate_texts
            )

    def _unique_fingerprints(self, sender: int) -> set[int]:
        replies_uri = f"{self.mailboxes}/mailbox={sender // _SENDERS_PER_MAILBOX}"
        try:
            filesystem, path = FileSystem.from_uri(
                quote(replies_uri.replace("s3a://", "s3://", 1), safe=":/@=")
            )
            replies = pq.read_table(
                path, filesystem=filesystem, filters=[("sender", "=", sender)]
            )
        except (OSError, pa.ArrowInvalid) as error:
            warnings.warn(
                f"No answers at {replies_uri}, so this partition's texts are all verified: {error}",
                stacklevel=1,
            )
            return set()
        unique_fingerprints = set()
        for reply in replies.to_pylist():
            shard = (
                golomb.decode(reply["code"], reply["count"], self.span)
                + reply["owner"] * self.span
            )
            duplicate_mask = np.unpackbits(
                np.frombuffer(reply["bitmap"], np.uint8), count=reply["count"]
            )
            unique_fingerprints.update(shard[duplicate_mask == 0].tolist())
        return unique_fingerprints

    def _fingerprints(self, digests: pa.Array) -> np.ndarray:
        return byte_matrix(digests, sha256().digest_size).view(np.int64)[:, 0] % (
            self.owners * self.span
        )


def _folded(batch: pa.RecordBatch) -> pa.Array:
    return pc.ascii_lower(batch["text"].fill_null("")).cast(pa.binary())


def _sha256_digests(texts: pa.Array) -> pa.Array:
    return pa.array([sha256(text).digest() for text in texts.to_pylist()], pa.binary())

"""Structured Streaming versions of the ingestion jobs, upserts and monitors.

Rows can arrive days late and none may be dropped, so a watermark could never safely evict state.
State is kept in the warehouse tables instead of a state store. Each micro-batch is merged in an
idempotent, order-independent way, so it is safe for Spark to replay a batch after a restart.
"""

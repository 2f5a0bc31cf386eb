"""HTTP client that each task uses to fetch its partition of URLs. Imports nothing else from this package."""

import socket
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import batched
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa

ANSWER_SCHEMA = "url string, http_status int, body string, received_at timestamp"
_ARROW_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "received_at": pa.timestamp("us", "UTC"),
    }
)
_ANSWERS_PER_BATCH = 256
RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})
# Placeholder body for a URL rejected for being outside the API; its status is null.
NOT_REQUESTED = "Not requested: the URL lies outside the API."


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return (status, body), even for HTTP errors. Only transport failures raise."""
    try:
        response = urlopen(
            Request(url, headers={"Accept": "application/json"}), timeout=timeout
        )
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8", "replace")


@dataclass(frozen=True)
class HttpClient:
    """A sequential HTTP client with optional throttling and exponential backoff. Durations are in seconds.

    Every URL is requested regardless of earlier failures. A request that gets no response yields a null
    status instead of raising or dropping the row, so its key stays pending for the next run.
    """

    transport: Callable[[str, float], tuple[int, str]] = http_get
    timeout: float = 10.0
    attempts: int = 3
    backoff: float = 0.5
    pause: float = 0.0

    def batch_fetcher(
        self, prefix: str
    ) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Return a `mapInArrow` function that applies `fetch` to the `url` column."""

        def fetch_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            urls = (url for batch in batches for url in batch["url"].to_pylist())
            for responses in batched(self.fetch(urls, prefix), _ANSWERS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(responses), _ARROW_SCHEMA)

        return fetch_batches

    def fetch(self, urls: Iterable[str], prefix: str) -> Iterator[dict]:
        """Yield one response per URL. URLs are untrusted input, so only those starting with `prefix` are requested."""
        for url in urls:
            status, body = (
                self._request(url) if url.startswith(prefix) else (None, NOT_REQUESTED)
            )
            yield {
                "url": url,
                "http_status": status,
                "body": body,
                "received_at": datetime.now(UTC),
            }

    def _request(self, url: str) -> tuple[int | None, str | None]:
        status = body = None
        for attempt in range(self.attempts):
            time.sleep(self.backoff * 2 ** (attempt - 1) if attempt else self.pause)
            try:
                status, body = self.transport(url, self.timeout)
            except (OSError, HTTPException, UnicodeError) as error:
                if isinstance(getattr(error, "reason", None), socket.gaierror):
                    break
            else:
                if status not in RETRY_STATUSES:
                    break
        return status, body

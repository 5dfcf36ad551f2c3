"""Fetch URLs with retries, recording failures as rows instead of raising."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa

ATTEMPT_SCHEMA = "fetched_at timestamp, status int, body string, final boolean"
ATTEMPT_FIELDS = (
    pa.field("fetched_at", pa.timestamp("us", "UTC")),
    pa.field("status", pa.int32()),
    pa.field("body", pa.string()),
    pa.field("final", pa.bool_()),
)

TIMEOUT_SECONDS = 300
RETRYABLE_STATUSES = (None, 408, 429, 500, 502, 503, 504)


def http_get(url: str) -> tuple[int, str]:
    """Send a GET request and return the response's status code and body."""
    try:
        with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.status or 200, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, error.read().decode(errors="replace")


@dataclass(frozen=True)
class RetryingClient:
    """HTTP client that retries transient failures with exponential backoff, making up to ``max_attempts`` requests."""

    get: Callable[[str], tuple[int, str]] = http_get
    max_attempts: int = 3
    pause_seconds: float = 5.0

    def attempts(self, url: str) -> Iterator[dict]:
        """Yield one record per attempt. The status is None if no response was received."""
        for attempt in range(1, self.max_attempts + 1):
            try:
                status, body = self.get(url)
            except (OSError, HTTPException, ValueError):
                status, body = None, None
            is_final = attempt == self.max_attempts or status not in RETRYABLE_STATUSES
            yield {
                "fetched_at": datetime.now(UTC),
                "status": status,
                "body": body,
                "final": is_final,
            }
            if is_final:
                return
            time.sleep(self.pause_seconds * 2 ** (attempt - 1))


def fetch_urls(
    batches: Iterator[pa.RecordBatch], client: RetryingClient
) -> Iterator[pa.RecordBatch]:
    """Fetch each row's ``url`` and yield the row with each attempt's result. Only one body is in memory at a time."""
    for batch in batches:
        schema = pa.schema([*batch.schema, *ATTEMPT_FIELDS])
        for request in batch.to_pylist():
            for attempt in client.attempts(request["url"]):
                yield pa.RecordBatch.from_pylist([request | attempt], schema)

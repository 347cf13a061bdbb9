"""Executor-side fetch logic: service calls with retries and rate limiting.

This module imports nothing else from the package, so that it can be serialized with the tasks.
"""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa

TIMEOUT_SECONDS = 30.0

# A task flushes its buffered responses to Spark once their bodies total this many characters.
_BATCH_CHARACTERS = 16 * 1024 * 1024


@dataclass(frozen=True)
class FetchResponse:
    """The result of one call. ``status`` is None if the service was unreachable or timed out."""

    status: int | None
    body: str | None = None

    @property
    def worth_retrying(self) -> bool:
        return self.status is None or self.status == 429 or 500 <= self.status <= 599


# Takes a request row and the number of previous attempts. Returns None if no further attempt is possible.
Transport = Callable[[Mapping[str, Any], int], FetchResponse | None]


@dataclass(frozen=True)
class FetchPolicy:
    """Retry, concurrency and rate limit settings for a fetch.

    ``connections`` tasks run concurrently and share ``calls_per_second`` evenly. Without ``connections``, every input
    partition is fetched unthrottled, which is only suitable for services that need no rate limiting.
    """

    max_calls: int = 3
    backoff_seconds: float = 1.0
    connections: int | None = 8
    calls_per_second: float = 10.0

    def __post_init__(self) -> None:
        if self.max_calls < 1 or self.calls_per_second <= 0:
            raise ValueError("max_calls and calls_per_second must be positive")

    @property
    def seconds_between_calls(self) -> float:
        return (self.connections or 0) / self.calls_per_second


@dataclass(frozen=True)
class HttpTransport:
    """A transport that sends an HTTP GET to the request's ``url``."""

    timeout_seconds: float = TIMEOUT_SECONDS
    headers: tuple[tuple[str, str], ...] = (("Accept", "application/json"),)

    def __call__(
        self, request: Mapping[str, Any], attempts: int
    ) -> FetchResponse | None:
        # Allow only HTTP(S): URLs come from contracts, which must not be able to read an executor's local files.
        if not request["url"].lower().startswith(("http://", "https://")):
            return None
        try:
            with self._open(request["url"]) as response:
                return FetchResponse(
                    response.status, response.read().decode("utf-8-sig", "replace")
                )
        except (OSError, http.client.HTTPException, ValueError):
            return FetchResponse(None)

    def _open(self, url: str) -> Any:
        http_request = urllib.request.Request(url, headers=dict(self.headers))
        try:
            return urllib.request.urlopen(http_request, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as error_response:
            return error_response


@dataclass(frozen=True)
class RecordedTransport:
    """A transport that replays the request's ``tape`` in order. Responses delayed beyond the limit time out."""

    timeout_seconds: float = TIMEOUT_SECONDS

    def __call__(
        self, request: Mapping[str, Any], attempts: int
    ) -> FetchResponse | None:
        if attempts >= len(request["tape"] or ()):
            return None
        recorded = request["tape"][attempts]
        within_timeout = (recorded["delay_ms"] or 0) <= 1000 * self.timeout_seconds
        return (
            FetchResponse(recorded["http_status"], recorded["body"])
            if within_timeout
            else FetchResponse(None)
        )


class RetryingClient:
    """A rate-limited, single-connection client that retries with exponential backoff."""

    def __init__(self, transport: Transport, policy: FetchPolicy) -> None:
        self.transport, self.policy = transport, policy
        self._next_call = 0.0

    def final_answer(self, request: Mapping[str, Any]) -> tuple[int, FetchResponse]:
        """Send a request with retries, and return the number of attempts and the last response."""
        attempts, last_response = 0, FetchResponse(None)
        while attempts < self.policy.max_calls and last_response.worth_retrying:
            backoff = (
                self.policy.backoff_seconds * 2 ** (attempts - 1) if attempts else 0
            )
            if (delay := max(backoff, self._next_call - time.monotonic())) > 0:
                time.sleep(delay)
            self._next_call = time.monotonic() + self.policy.seconds_between_calls
            response = self.transport(request, attempts)
            if response is None:
                break
            attempts, last_response = attempts + 1, response
        return attempts, last_response

    def answer_all(
        self, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send every request in a partition and yield the responses as Arrow batches."""
        for batch in batches:
            buffer, buffered_chars = [], 0
            for request in batch.to_pylist():
                attempts, response = self.final_answer(request)
                now = datetime.now(UTC).replace(tzinfo=None)
                buffer.append(
                    dict(
                        request,
                        calls=attempts,
                        fetched_at=now,
                        http_status=response.status,
                        body=response.body,
                    )
                )
                buffered_chars += len(response.body or "")
                if buffered_chars >= _BATCH_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_chars = [], 0
            if buffer:
                yield pa.RecordBatch.from_pylist(buffer, schema)

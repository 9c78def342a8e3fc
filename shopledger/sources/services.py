"""Clients for time-range HTTP APIs, with requests run in parallel on the executors."""

import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Response bodies can be large, so flush a batch once their total length reaches this threshold.
_BATCH_CHARACTERS = 1 << 20


class FetchError(RuntimeError):
    """A request failed on every attempt. The message never includes the URL or the token."""


def http_get(url: str, timeout_seconds: float = 120) -> str:
    """Return the response body for ``url``, raising on an HTTP error status."""
    with urlopen(url, timeout=timeout_seconds) as response:
        return response.read().decode(response.headers.get_content_charset() or "utf-8")


@dataclass(frozen=True)
class RangeService:
    """API client whose ``address`` is a URL template filled from request columns and the token.

    For example ``https://ads.example/stats?project={shop}&from={date_from}&token={token}``.
    URLs are built inside the tasks, so they never appear in query plans, tables or logs.
    """

    address: str = field(repr=False)
    token: str = field(default="", repr=False)
    parallel_requests: int = 8
    attempts: int = 3
    first_pause_seconds: float = 1.0
    transport: Callable[[str], str] = http_get

    def fetch(self, requests: DataFrame, tolerant: bool = False) -> DataFrame:
        """Add each request's response as a ``body`` column. Every action resends the requests.

        A request that exhausts its retries fails the job, or gets a null body if ``tolerant``.
        """

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from self._answered(batch, tolerant)

        # Hash-partition on all columns to avoid skew from a busy month or a large shop.
        repartitioned = requests.repartition(self.parallel_requests, *requests.columns)
        schema = StructType(list(requests.schema)).add("body", "string")
        return repartitioned.sortWithinPartitions(*requests.columns).mapInArrow(
            fetch_partition, schema
        )

    def _answered(
        self, requests: pa.RecordBatch, tolerant: bool
    ) -> Iterator[pa.RecordBatch]:
        bodies, buffered_chars = [], 0
        for end, request in enumerate(requests.to_pylist(), 1):
            bodies.append(self._ask(request, tolerant))
            buffered_chars += len(bodies[-1] or "")
            if buffered_chars >= _BATCH_CHARACTERS or end == len(requests):
                chunk = requests[end - len(bodies) : end]
                yield chunk.append_column("body", pa.array(bodies, pa.string()))
                bodies, buffered_chars = [], 0

    def _ask(self, request: Mapping[str, object], tolerant: bool) -> str | None:
        params = {**request, "token": self.token}
        url = self.address.format_map(
            {key: quote(str(params[key]), safe="") for key in params}
        )
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                return self.transport(url)
            except (OSError, ValueError, HTTPException) as error:
                # Omit the exception message, which may contain the URL and leak the token.
                reason = f"{type(error).__name__} {getattr(error, 'code', '')}".strip()
        if tolerant:
            return None
        request_summary = ", ".join(f"{key}={value}" for key, value in request.items())
        raise FetchError(
            f"no answer for {request_summary} in {self.attempts} attempts: {reason}"
        )

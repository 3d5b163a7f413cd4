"""Download a DataFrame of URLs in parallel on the executors."""

from __future__ import annotations

import gzip
import http.client
import json
import sys
import time
import urllib.error
import urllib.request
import zlib
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, takewhile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from celeiro.runtime import materialize
from celeiro.sources.service import REQUEST_KEY, RetryPolicy
from celeiro.warehouse import Table

# Pickle this module's functions by value, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[str, float], tuple[int, bytes]]
# Takes a request row and an attempt number, and returns the HTTP status and content.
_RequestFn = Callable[[dict, int], tuple[int, bytes]]

_RESULT_DDL = "attempts int, http_status int, content binary, error string"
_RESULT_TYPES = (pa.int32(), pa.int32(), pa.binary(), pa.string())
_RESPONSES_PER_BATCH = 64


def open_url(url: str, timeout: float) -> tuple[int, bytes]:
    """Return the HTTP status and content of a URL. Supports ``file:`` URLs for local mirrors."""
    try:
        with urllib.request.urlopen(
            url.replace(" ", "%20"), timeout=timeout
        ) as response:
            content = response.read()
            is_gzipped = response.headers.get("Content-Encoding") == "gzip"
            return response.status or 200, (
                gzip.decompress(content) if is_gzipped else content
            )
    except urllib.error.HTTPError as error:
        return error.code, b""


@dataclass(frozen=True)
class WebService:
    """Client for the live service. ``connections`` caps concurrency regardless of cluster size."""

    connections: int = 8
    timeout_seconds: float = 60.0
    transport: Transport = open_url
    requests_per_load: int = 10_000

    def fetch(self, requests: DataFrame, retry: RetryPolicy) -> DataFrame:
        """Return one outcome per request. ``response_id`` is null for live responses."""
        responses_df = self.download(
            requests.select(*REQUEST_KEY, "url"), retry, expect_json=True
        )
        return responses_df.select(
            *REQUEST_KEY,
            F.when(F.col("content").isNotNull(), "ok")
            .otherwise("failed")
            .alias("status"),
            "attempts",
            F.lit(None).cast("bigint").alias("response_id"),
            "http_status",
            F.col("content").cast("string").alias("body"),
        )

    def land(
        self, requests: DataFrame, retry: RetryPolicy, table: Table, load_id: str
    ) -> DataFrame:
        """Write the outcomes to ``table`` and return them. A rerun fetches only pending requests.

        Outcomes are committed in parts of about ``requests_per_load`` requests, so a task failure
        or restart repeats only a small part of a long download.
        """

        def get_part_id(part_index: int) -> str:
            return f"{load_id}.part{part_index}" if part_index else load_id

        def list_committed_parts() -> list[str]:
            return list(
                takewhile(table.load_ids().__contains__, map(get_part_id, count()))
            )

        table.create(self.fetch(requests, retry).schema)
        committed_parts = list_committed_parts()
        completed_df = table.read(committed_parts).select(
            F.struct(*REQUEST_KEY).alias("done")
        )
        pending_df = materialize(
            requests.join(
                completed_df, F.struct(*REQUEST_KEY) == F.col("done"), "left_anti"
            )
        )
        n_parts = -(-pending_df.count() // self.requests_per_load)
        for part in range(n_parts):
            part_df = pending_df.where(
                F.pmod(F.xxhash64("url"), F.lit(n_parts)) == part
            )
            table.append(
                self.fetch(part_df, retry), get_part_id(len(committed_parts) + part)
            )
        return table.read(list_committed_parts())

    def for_years(self, years: Collection[int]) -> WebService:
        """Return this client unchanged, since it already fetches only what is requested."""
        return self

    def download(
        self, requests: DataFrame, retry: RetryPolicy, expect_json: bool = False
    ) -> DataFrame:
        """Download each ``url``, adding ``attempts``, ``http_status`` and ``content`` or ``error``."""
        prepared_df, request_fn = self._prepare(
            requests.select(
                "*",
                retry.per_request(lambda r: r.attempts).alias("limit"),
                retry.per_request(lambda r: float(r.pause_seconds)).alias("pause"),
            ),
            retry,
        )
        schema = StructType([*requests.schema, *StructType.fromDDL(_RESULT_DDL)])
        input_cols = requests.columns
        output_cols = schema.names

        def download_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    chunk = batch.slice(start, _RESPONSES_PER_BATCH)
                    results = _download_with_retries(
                        request_fn, expect_json, chunk.to_pylist()
                    )
                    result_arrays = map(pa.array, zip(*results), _RESULT_TYPES)
                    yield pa.record_batch(
                        [*chunk.select(input_cols).columns, *result_arrays],
                        names=output_cols,
                    )

        # Sorting by URL clusters each dataset's responses, which enables data skipping on read.
        partitioned_df = prepared_df.repartition(
            self.connections, "url"
        ).sortWithinPartitions("url")
        return partitioned_df.mapInArrow(download_batches, schema)

    def _prepare(
        self, requests: DataFrame, retry: RetryPolicy
    ) -> tuple[DataFrame, _RequestFn]:
        return requests, partial(
            _request_via_transport, self.transport, self.timeout_seconds
        )


@dataclass(frozen=True, kw_only=True)
class ReplayWebClient(WebService):
    """Offline client: the nth attempt for a URL returns its nth recorded response.

    ``replies`` has ``reply_id``, ``url``, ``replied_at``, ``http_status`` (null for a timeout) and
    ``body_bytes``. Recorded responses are joined to their request, so the task has them locally.
    Retries have no delay and stop when the responses are exhausted. A URL with no recorded
    response times out once.
    """

    replies: DataFrame

    def _prepare(
        self, requests: DataFrame, retry: RetryPolicy
    ) -> tuple[DataFrame, _RequestFn]:
        attempt_number = F.row_number().over(
            Window.partitionBy("url").orderBy("replied_at", "reply_id")
        )
        sorted_replies = F.sort_array(
            F.collect_list(F.struct("turn", "http_status", "body_bytes"))
        )
        recorded_df = (
            self.replies.join(requests.select("url"), "url", "left_semi")
            .withColumn("turn", attempt_number)
            .where(F.col("turn") <= retry.most_attempts)
            .groupBy("url")
            .agg(sorted_replies.alias("replies"))
        )
        limit = F.least("limit", F.coalesce(F.array_size("replies"), F.lit(1)))
        retry_overrides = {"limit": limit, "pause": F.lit(0.0)}
        return (
            requests.join(recorded_df, "url", "left").withColumns(retry_overrides),
            _request_from_recording,
        )


def _request_via_transport(
    transport: Transport, timeout: float, request: dict, _: int
) -> tuple[int, bytes]:
    return transport(request["url"], timeout)


def _request_from_recording(request: dict, attempt: int) -> tuple[int, bytes]:
    reply = (
        request["replies"][attempt - 1] if request["replies"] else {"http_status": None}
    )
    if reply["http_status"] is None:
        raise TimeoutError("no reply")
    return reply["http_status"], reply["body_bytes"] or b""


def _download_with_retries(
    request_fn: _RequestFn, expect_json: bool, requests: list[dict]
) -> list[tuple]:
    """Send the requests in rounds, so all failed requests share one delay before their retry."""
    results, pending = {}, dict(enumerate(requests))
    for attempt in count(1):
        for index, request in list(pending.items()):
            status, content, error = _attempt_request(
                request_fn, expect_json, request, attempt
            )
            results[index] = (attempt, status, content, error)
            if error is None or attempt == request["limit"]:
                del pending[index]
        if not pending:
            return list(results.values())
        time.sleep(max(request["pause"] for request in pending.values()))


def _attempt_request(
    request_fn: _RequestFn, expect_json: bool, request: dict, attempt: int
) -> tuple[int | None, bytes | None, str | None]:
    status = None
    try:
        status, content = request_fn(request, attempt)
        if status != 200:
            return status, None, f"status {status}"
        if expect_json:
            json.loads(content.decode("utf-8"), parse_constant=_reject_json_constant)
        return status, content, None
    except (
        OSError,
        EOFError,
        ValueError,
        http.client.HTTPException,
        zlib.error,
    ) as error:
        return status, None, f"{type(error).__name__}: {error}"


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")

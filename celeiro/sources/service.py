"""Fetch responses from the statistics service for a DataFrame of requests.

A request is a row of ``dataset``, ``cd_mun``, ``ref_year`` (null for cubes, whose responses span
multiple years) and ``url``. A ``Service`` returns exactly one outcome per request, which adds:

* ``status``: ``ok`` if an attempt returned HTTP 200 and well-formed JSON, otherwise ``failed``;
* ``attempts``, and the last attempt's ``response_id`` and ``http_status``;
* ``body``, which is null unless the status is ``ok``.

A failed request is returned as a regular row, so it never aborts the other requests.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celeiro.functions.documents import is_well_formed
from celeiro.operators.relational import get_broadcast_threshold, shuffled
from celeiro.runtime import materialize
from celeiro.warehouse import Table

REQUEST_KEY = ["dataset", "cd_mun", "ref_year"]
# Estimated size of one request in a join's hash table.
_BYTES_PER_REQUEST = 200


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts per request and the delay between them, with per-dataset overrides."""

    attempts: int
    pause_seconds: float = 0.0
    by_dataset: Mapping[str, RetryPolicy] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.attempts < 1 or self.pause_seconds < 0:
            raise ValueError(
                "a request takes at least one attempt and no negative pause"
            )

    @property
    def most_attempts(self) -> int:
        """The highest attempt limit across all datasets."""
        return max(policy.attempts for policy in (self, *self.by_dataset.values()))

    def per_request(self, get_setting: Callable[[RetryPolicy], float]) -> Column:
        """Return a column that resolves a retry setting for each row's ``dataset``."""
        value = F.lit(get_setting(self))
        for dataset, policy in self.by_dataset.items():
            value = F.when(F.col("dataset") == dataset, get_setting(policy)).otherwise(
                value
            )
        return value


class Service(Protocol):
    """Interface for fetching responses to requests."""

    def fetch(self, requests: DataFrame, retry: RetryPolicy) -> DataFrame:
        """Return one outcome per request. Materialize it before use: each action may refetch."""

    def land(
        self, requests: DataFrame, retry: RetryPolicy, table: Table, load_id: str
    ) -> DataFrame:
        """Write the outcomes to ``table`` and return them. Rerunning a load does not refetch them."""

    def for_years(self, years: Collection[int]) -> Service:
        """Return an equivalent service that may assume only these years will be requested."""


@dataclass(frozen=True)
class LoggedService:
    """Replays an attempt log: a request's nth attempt gets its nth logged response, with no delay.

    The log has the request columns, ``response_id``, ``fetched_at``, ``http_status`` (null on a
    timeout) and ``body_text``.
    """

    log: DataFrame

    def fetch(self, requests: DataFrame, retry: RetryPolicy) -> DataFrame:
        """Return one outcome per request. Requests missing from the log fail with zero attempts."""
        request_key = F.struct(*REQUEST_KEY).alias("request")
        keys_df = materialize(requests.select(request_key))
        attempts_df = self.log.select("*", request_key)
        # Broadcast a small request set to filter the log, so unrelated bodies are not shuffled. Use
        # the row count, because millions of keys compress so well that Spark underestimates their size.
        if keys_df.count() * _BYTES_PER_REQUEST <= get_broadcast_threshold(
            keys_df.sparkSession
        ):
            attempts_df = attempts_df.join(F.broadcast(keys_df), "request", "left_semi")
        return _select_final_attempts(
            keys_df.join(
                shuffled(_limit_attempts(attempts_df, retry)), "request", "left"
            )
        )

    def land(
        self, requests: DataFrame, retry: RetryPolicy, table: Table, load_id: str
    ) -> DataFrame:
        """Write the outcomes to ``table`` and return them. Rerunning a load does not refetch them."""
        return table.append(self.fetch(requests, retry), load_id)

    def for_years(self, years: Collection[int]) -> LoggedService:
        """Return a service with the log filtered to ``years``, so other years are not scanned."""
        return LoggedService(self.log.where(F.col("ref_year").isin(*years)))

    def fetch_logged(self, retry: RetryPolicy) -> DataFrame:
        """Return one outcome for every request in the log."""
        return _select_final_attempts(get_attempts_within_limit(self.log, retry))


def is_successful_attempt() -> Column:
    """Check whether a logged attempt has HTTP status 200 and a well-formed body. Never null."""
    return F.col("http_status").eqNullSafe(200) & is_well_formed(F.col("body_text"))


def get_attempts_within_limit(log_df: DataFrame, retry: RetryPolicy) -> DataFrame:
    """Return the attempts within each request's retry limit, adding ``request`` and ``try_no``.

    The constant upper bound lets Spark drop a request's later attempts before the shuffle, so
    heavily retried requests do not cause skew.
    """
    return _limit_attempts(log_df.withColumn("request", F.struct(*REQUEST_KEY)), retry)


def _limit_attempts(attempts_df: DataFrame, retry: RetryPolicy) -> DataFrame:
    request_window = Window.partitionBy("request").orderBy("fetched_at", "response_id")
    return (
        attempts_df.withColumn("try_no", F.row_number().over(request_window))
        .where(F.col("try_no") <= retry.most_attempts)
        .where(F.col("try_no") <= retry.per_request(lambda r: r.attempts))
    )


def _select_final_attempts(attempts_df: DataFrame) -> DataFrame:
    """Select each request's first successful attempt, or its last attempt if none succeeded."""
    is_success = F.col("good")
    outcome = F.struct(
        F.when(is_success, "ok").otherwise("failed").alias("status"),
        F.coalesce("try_no", F.lit(0)).alias("attempts"),
        "response_id",
        "http_status",
        F.when(is_success, F.col("body_text")).alias("body"),
    )
    priority = F.struct(
        is_success, F.when(is_success, -F.col("try_no")).otherwise(F.col("try_no"))
    )
    return (
        attempts_df.withColumn("good", is_successful_attempt())
        .groupBy("request")
        .agg(F.max_by(outcome, priority).alias("outcome"))
        .select("request.*", "outcome.*")
    )

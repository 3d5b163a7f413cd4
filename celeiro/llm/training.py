"""Shared classifier training utilities: bounded sampling, an optimizer and calibration."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.llm.arrays import flatten_bytes, map_text_batches
from celeiro.operators.relational import lookup_side


def sample_examples(labelled: DataFrame, max_examples: int, seed: int = 0) -> DataFrame:
    """Sample at most ``max_examples`` rows of ``doc_id`` and ``label`` by a hash of the id."""
    examples = labelled.select("doc_id", "label").dropna().distinct()
    return examples.orderBy(F.xxhash64("doc_id", F.lit(seed)), "label").limit(
        max_examples
    )


def sample_balanced(labelled: DataFrame, max_examples: int) -> DataFrame:
    """Like ``sample_examples``, but interleave the labels so that rare ones are represented.

    A row's sort key is its hash modulo its label's row count, which avoids sorting or collecting
    the rows of any label.
    """
    examples = labelled.select("doc_id", "label").dropna().distinct()
    sort_key = F.pmod(F.xxhash64("doc_id"), F.col("count"))
    with_counts = examples.join(lookup_side(examples.groupBy("label").count()), "label")
    return (
        with_counts.orderBy(sort_key, "doc_id", "label")
        .limit(max_examples)
        .select(examples.columns)
    )


def join_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the ``doc_id``, ``text`` and ``label`` of a sample small enough to broadcast."""
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def collect_vectors(
    examples: DataFrame, vectorize: Callable[[pa.Array], np.ndarray], n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect feature vectors and labels in a deterministic order. Texts stay on the executors."""

    def vectorize_to_bytes(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array([row.tobytes() for row in vectorize(texts).astype(np.float16)])
        ]

    vectors = map_text_batches(examples, vectorize_to_bytes, "vector binary")
    table = (
        vectors.groupBy("doc_id", "label")
        .agg(F.max("vector").alias("vector"))
        .toArrow()
    )
    table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    data, _ = flatten_bytes(table["vector"].combine_chunks())
    return (
        data.view(np.float16).reshape(-1, n_features).astype(np.float32),
        table["label"].to_numpy(),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_temperature(logits: np.ndarray, is_positive: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if ``logits`` is empty.

    Targets are smoothed as in Platt scaling, to avoid overconfidence on separable examples.
    """
    if not len(logits):
        return 1.0
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.05, 20, 241), key=loss))


class Adam:
    """The Adam optimizer. Updates the given parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float) -> None:
        self._state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._rate = rate
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimization step to every parameter."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

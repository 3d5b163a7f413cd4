"""A quality classifier: random-indexing word vectors, pooled per text, and a two-layer network.

Every token has a fixed, sparse, random index vector. Its word vector is the sum of the index
vectors of its neighbours across the corpus (Kanerva et al., 2000), so tokens with similar contexts
get similar vectors. This takes a single additive pass, with tokens hashed into a fixed-size table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.llm.arrays import (
    TokenizedBlock,
    blocks,
    map_text_batches,
    split_batches,
    top_bits,
)
from celeiro.llm.corpus import text_or_empty
from celeiro.llm.training import (
    Adam,
    collect_vectors,
    sample_examples,
    fit_temperature,
    sigmoid,
    join_texts,
)
from celeiro.runtime import with_bounded_batches

# The nonzero entries of an index vector.
_SIGNS = (1, -1, 1, -1)
_STEPS, _BATCH, _WEIGHT_DECAY = 2000, 128, 1e-3
# Every nth example is held out from training and used for calibration.
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one unit vector per token hash slot."""

    table: np.ndarray

    @property
    def pooled_width(self) -> int:
        """The dimension of the feature vectors returned by ``pool``."""
        return 2 * self.table.shape[1] + 2

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's word vectors into mean, std, neighbour similarity and log count."""
        sums, squares = np.zeros((2, len(texts), self.table.shape[1]))
        similarity, counts = np.zeros((2, len(texts), 1))
        for block in blocks(texts):
            tokens = TokenizedBlock(*block)
            slots = top_bits(tokens.hashes(), len(self.table).bit_length() - 1)
            for row, text_slots in enumerate(
                np.split(slots, np.cumsum(tokens.per_text)[:-1])
            ):
                vectors = self.table.take(text_slots, axis=0)
                sums[row] += np.einsum("ij->j", vectors)
                squares[row] += np.einsum("ij,ij->j", vectors, vectors)
                similarity[row] += np.einsum("ij,ij->", vectors[1:], vectors[:-1])
                counts[row] += len(text_slots)
        divisor = np.maximum(counts, 1)
        stds = np.sqrt(np.maximum(squares / divisor - (sums / divisor) ** 2, 0))
        return np.hstack([sums / divisor, stds, similarity / divisor, np.log1p(counts)])


class MLPClassifier:
    """A binary classifier with standardized inputs, one ReLU hidden layer and one output logit."""

    def __init__(
        self, inputs: np.ndarray, is_positive: np.ndarray, n_hidden: int
    ) -> None:
        """Minimize log loss with mini-batch Adam. With no training examples, every logit is 0."""
        rng = np.random.default_rng(0)
        n_features = inputs.shape[1]
        self._center = np.zeros(n_features)
        self._scale = np.ones(n_features)
        self._hidden = [
            rng.normal(0, n_features**-0.5, (n_features, n_hidden)),
            np.zeros(n_hidden),
        ]
        self._output = [np.zeros(n_hidden), np.zeros(1)]
        if len(inputs):
            self._center = inputs.mean(axis=0)
            self._scale = inputs.std(axis=0) + 1e-3
            optimizer = Adam([*self._hidden, *self._output], rate=0.003)
            for batch_idx in rng.integers(len(inputs), size=(_STEPS, _BATCH)):
                optimizer.step(
                    self._gradients(inputs[batch_idx], is_positive[batch_idx])
                )

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of the positive class."""
        return self._forward(inputs)[-1]

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        standardized = (inputs - self._center) / self._scale
        hidden = np.maximum(standardized @ self._hidden[0] + self._hidden[1], 0)
        return standardized, hidden, hidden @ self._output[0] + self._output[1]

    def _gradients(
        self, inputs: np.ndarray, is_positive: np.ndarray
    ) -> list[np.ndarray]:
        standardized, hidden, logits = self._forward(inputs)
        grad_logits = (sigmoid(logits) - is_positive) / len(inputs)
        grad_hidden = np.outer(grad_logits, self._output[0]) * (hidden > 0)
        return [
            standardized.T @ grad_hidden + _WEIGHT_DECAY * self._hidden[0],
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits + _WEIGHT_DECAY * self._output[0],
            grad_logits.sum(keepdims=True),
        ]


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, the classifier trained on them, and its calibration temperature."""

    vectors: WordVectors
    network: MLPClassifier
    temperature: float

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Return the calibrated probability that each text is high quality."""
        logits = self.network.logits(self.vectors.pool(texts))
        return [pa.array(sigmoid(logits / self.temperature).round(9))]


def build_word_vectors(
    docs: DataFrame, *, slot_bits: int = 15, n_dimensions: int = 64, window: int = 2
) -> WordVectors:
    """Build word vectors from all tokens, using ``window`` context tokens on either side.

    Each task accumulates a ``2 ** slot_bits`` by ``n_dimensions`` integer table, and Spark sums the
    partial tables. The result has that shape for any corpus and is independent of partitioning.
    """
    shape = (1 << slot_bits, n_dimensions)

    def sum_context_vectors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        nonzero_dims = np.random.default_rng(0).integers(
            n_dimensions, size=(len(_SIGNS), shape[0])
        )
        table = np.zeros(shape, np.int64)
        for batch in split_batches(batches):
            for block in blocks(batch["text"]):
                words, neighbours = _cooccurrence_pairs(
                    TokenizedBlock(*block), slot_bits, window
                )
                row_offsets = words * n_dimensions
                for sign, dims in zip(_SIGNS, nonzero_dims):
                    np.add.at(table.ravel(), row_offsets + dims.take(neighbours), sign)
        used_slots = np.flatnonzero(table.any(axis=1))
        sums = pa.ListArray.from_arrays(
            np.arange(len(used_slots) + 1) * n_dimensions, table[used_slots].ravel()
        )
        yield pa.record_batch([used_slots, sums], ["slot", "sums"])

    totals = (
        with_bounded_batches(docs)
        .select(text_or_empty().alias("text"))
        .mapInArrow(sum_context_vectors, "slot bigint, sums array<bigint>")
        .groupBy("slot")
        .agg(*[F.expr(f"sum(sums[{dimension}])") for dimension in range(n_dimensions)])
    )
    slots, *sums = (column.to_numpy() for column in totals.toArrow().columns)
    vectors = _normalize_rows(np.column_stack(sums))
    table = np.zeros(shape, np.float32)
    # Subtract the mean: all tokens co-occur with the most frequent words, so only the residual
    # distinguishes them.
    table[slots] = _normalize_rows(vectors - vectors.sum(axis=0) / max(len(slots), 1))
    return WordVectors(table)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    n_hidden: int = 32,
) -> QualityModel:
    """Build word vectors from all ``docs``, then train on at most ``max_examples`` labelled ones.

    ``labels`` has ``doc_id`` and ``quality``, where 1 means high quality. Null labels and labels
    with no matching document are ignored, and duplicates count once. A fifth of each class is held
    out to fit the calibration temperature.
    """
    vectors = build_word_vectors(docs)
    sampled = sample_examples(
        labels.select("doc_id", (F.col("quality") == 1).alias("label")), max_examples
    )
    inputs, is_positive = collect_vectors(
        join_texts(docs, sampled), vectors.pool, vectors.pooled_width
    )
    held_out = np.zeros(len(inputs), bool)
    held_out[
        np.argsort(is_positive, kind="stable")[
            _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
        ]
    ] = True
    network = MLPClassifier(inputs[~held_out], is_positive[~held_out], n_hidden)
    temperature = fit_temperature(
        network.logits(inputs[held_out]), is_positive[held_out]
    )
    return QualityModel(vectors, network, temperature)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability its full text is high quality.

    A null text is treated as empty and pools to a zero vector. Identical texts get identical
    scores, and a model trained on no examples returns 0.5. Duplicate rows and rows with a null id
    each produce an output row. Empty input returns an empty DataFrame.
    """
    return map_text_batches(
        docs.select("doc_id", "text"), model.predict, "score double"
    )


def _cooccurrence_pairs(
    tokens: TokenizedBlock, slot_bits: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots of token pairs at most ``window`` apart in the same text, in both orders."""
    slots = top_bits(tokens.hashes(), slot_bits)
    left, right = [], []
    for distance in range(1, window + 1):
        is_same_text = tokens.text_no[distance:] == tokens.text_no[:-distance]
        left.append(slots[:-distance][is_same_text])
        right.append(slots[distance:][is_same_text])
    return np.concatenate(left + right), np.concatenate(right + left)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)

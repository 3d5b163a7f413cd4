"""A toxicity classifier trained by positive-unlabelled (PU) learning, with no negative labels.

Moderation confirms some texts as toxic and leaves the rest unlabelled. Given the class prior (the
fraction of toxic texts in the corpus), the loss on negatives can still be estimated: it is the loss
on unlabelled texts minus the prior times the loss on positives. A flexible model can drive this
estimate below zero by overfitting the positives, so training switches to gradient ascent on the
estimate whenever it is negative (Kiryo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celeiro.llm.arrays import (
    TokenizedBlock,
    blocks,
    map_text_batches,
    find_runs,
    split_batches,
    top_bits,
)
from celeiro.llm.corpus import checkpoint_and_release_shuffles, text_hash, text_or_empty
from celeiro.llm.training import Adam, sample_examples, sigmoid, join_texts
from celeiro.operators.relational import lookup_side

# Terms are lower-cased tokens and their stems of these byte lengths, which inflected forms share.
_STEM_BYTES = (6,)
_TERM_BITS = 48
# Added to a text's length so that a single word can't dominate the score of a very short text.
_LENGTH_SMOOTHING = 50
# Term weights are normalized by the text length raised to this power.
_LENGTH_NORM_EXPONENT = 0.25
# Minimum G statistic for selecting a term; about one term in a thousand reaches it by chance.
_G_TEST_THRESHOLD = 10.0
_STEPS, _WEIGHT_DECAY = 600, 1e-5


class TermOccurrences(NamedTuple):
    """The text, token and term index of each vocabulary match, and each text's token count."""

    text_no: np.ndarray
    token_no: np.ndarray
    term_no: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class SparseMatrix:
    """A CSR-style matrix, stored as per-row entry counts and flat arrays of columns and values.

    Every row must have at least one entry. Supports vector multiplication on either side.
    """

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    # Makes numpy defer ``vector @ matrix`` to ``__rmatmul__``.
    __array_ufunc__ = None

    @property
    def shape(self) -> tuple[int, int]:
        return len(self.sizes), self.width

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            self.values * vector[self.columns], self.sizes.cumsum() - self.sizes
        )

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * vector.repeat(self.sizes), self.width
        )


@dataclass(frozen=True)
class Vocabulary:
    """The sorted hashes of the terms that a model uses as features."""

    terms: np.ndarray

    def mentions(self, texts: pa.Array) -> TermOccurrences:
        """Find all case-insensitive occurrences of the vocabulary terms in ``texts``."""
        matches = [np.zeros((3, 0), np.int64)]
        lengths = np.zeros(len(texts), np.int64)
        padded_terms = np.append(self.terms, -1)
        for block in blocks(pc.utf8_lower(texts)):
            tokens = TokenizedBlock(*block)
            positions, terms = _extract_terms(tokens)
            term_idx = np.searchsorted(self.terms, terms)
            in_vocabulary = padded_terms[term_idx] == terms
            positions = positions[in_vocabulary]
            term_idx = term_idx[in_vocabulary]
            text_idx = tokens.text_no[positions]
            lengths += tokens.per_text
            offsets = lengths - tokens.per_text.cumsum()
            matches.append(
                np.stack([text_idx, positions + offsets[text_idx], term_idx])
            )
        return TermOccurrences(*np.hstack(matches), lengths)

    def inputs(self, texts: pa.Array) -> SparseMatrix:
        """Build the feature matrix: each text's term weights, then a constant 1 for the bias."""
        occurrences = self.mentions(texts)
        n_features = len(self.terms) + 1
        bias_indices = np.arange(len(texts)) * n_features + len(self.terms)
        flat_indices = np.append(
            occurrences.text_no * n_features + occurrences.term_no, bias_indices
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, columns = np.divmod(flat_indices, n_features)
        values = np.where(
            columns < len(self.terms),
            _term_weights(counts, occurrences.lengths[rows]),
            1,
        )
        return SparseMatrix(np.bincount(rows), columns, values, n_features)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per vocabulary term, followed by the bias."""

    vocabulary: Vocabulary
    weights: np.ndarray

    def predict(self, texts: pa.Array, passage_tokens: int) -> list[pa.Array]:
        """Return each text's maximum score over the full text and its half-overlapping passages."""
        occurrences = self.vocabulary.mentions(texts)
        positions = occurrences.token_no
        lengths = occurrences.lengths
        logits = [self._evidence(occurrences, np.zeros_like(positions), lengths)]
        for shift in (0, passage_tokens // 2):
            passage_idx = (positions + shift) // passage_tokens
            logits.append(
                self._evidence(
                    occurrences, passage_idx, lengths.clip(max=passage_tokens)
                )
            )
        return [pa.array(sigmoid(np.max(logits, axis=0) + self.weights[-1]).round(9))]

    def _evidence(
        self, occurrences: TermOccurrences, passage_idx: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each text's maximum logit, excluding the bias, over passages of ``lengths``."""
        shape = (len(lengths), passage_idx.max(initial=0) + 1, len(self.weights))
        flat_indices = np.ravel_multi_index(
            (occurrences.text_no, passage_idx, occurrences.term_no), shape
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        text, passage, term = np.unravel_index(flat_indices, shape)
        logits = np.zeros(shape[:2])
        np.add.at(
            logits,
            (text, passage),
            self.weights[term] * _term_weights(counts, lengths[text]),
        )
        return logits.max(axis=1)


def aggregate_labels_by_text(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per labelled ``text_hash``, marked ``toxic`` if any duplicate is."""
    label_lookup = lookup_side(labels.select("doc_id", "toxic"))
    labelled = docs.select("doc_id", text_hash()).join(label_lookup, "doc_id")
    return labelled.groupBy("text_hash").agg(F.max("toxic").alias("toxic"))


def estimate_class_prior(labels: DataFrame) -> float:
    """Estimate the class prior from randomly sampled ``labels``, smoothed to never be 0 or 1."""
    n_toxic, n_labelled = labels.agg(
        F.count_if(F.col("toxic") == 1), F.count("toxic")
    ).first()
    return (n_toxic + 0.1) / (n_labelled + 1)


def train_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    *,
    max_confirmed: int = 4000,
    max_unlabelled: int = 12_000,
) -> ToxicityModel:
    """Train on the ``doc_id`` of ``confirmed`` toxic documents, with ``docs`` as unlabelled data.

    ``prior`` is the toxic fraction of the distinct texts in ``docs``. At most ``max_confirmed`` and
    ``max_unlabelled`` distinct texts are sampled, and every term that is significantly more common
    in the confirmed ones becomes a feature. Rows with a null id aren't sampled, and duplicate texts
    count once, regardless of id. Without confirmed documents, every text is scored as the prior.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    examples = _sample_examples(docs, confirmed, max_confirmed, max_unlabelled)
    vocabulary = _select_vocabulary(examples)
    features, is_confirmed = _collect_features(examples, vocabulary)
    return ToxicityModel(vocabulary, minimize_pu_risk(features, is_confirmed, prior))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, passage_tokens: int = 512
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, from 0 (non-toxic) to 1 (toxic).

    A text of any length is scored both in full and in passages of ``passage_tokens``. The maximum
    is used, so surrounding non-toxic text doesn't dilute a toxic passage. Null and empty texts get
    the lowest score, and identical texts get identical scores. Duplicate rows and rows with a null
    id are preserved, and empty input produces empty output.
    """
    if passage_tokens < 1:
        raise ValueError("a passage needs at least one token")
    predict = partial(model.predict, passage_tokens=passage_tokens)
    return map_text_batches(docs.select("doc_id", "text"), predict, "score double")


def minimize_pu_risk(
    features: SparseMatrix | np.ndarray, is_confirmed: np.ndarray, prior: float
) -> np.ndarray:
    """Fit linear weights that minimize the non-negative PU risk under the sigmoid loss.

    The last feature is the bias constant. All other weights are constrained to be non-negative, so
    benign terms can't offset toxic ones.
    """
    weights = np.zeros(features.shape[1], np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    if is_confirmed.all() or not is_confirmed.any():
        return weights
    # Sample weights for the positive (toxic) and negative (non-toxic) terms of the risk.
    pos_weights = prior * is_confirmed / is_confirmed.sum()
    neg_weights = ~is_confirmed / (~is_confirmed).sum() - pos_weights
    optimizer = Adam([weights], rate=0.05)
    for _ in range(_STEPS):
        scores = sigmoid(features @ weights)
        score_gradient = (
            neg_weights - pos_weights if neg_weights @ scores >= 0 else -neg_weights
        )
        gradient = (score_gradient * scores * (1 - scores)).astype(
            np.float32
        ) @ features
        gradient[:-1] += _WEIGHT_DECAY * weights[:-1]
        optimizer.step([gradient])
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights


def _sample_examples(
    docs: DataFrame, confirmed: DataFrame, max_confirmed: int, max_unlabelled: int
) -> DataFrame:
    """Sample texts with a ``label``, using the text hash as ``doc_id`` to deduplicate them."""
    docs = docs.where(F.col("doc_id").isNotNull())
    text_id = F.col("text_hash").alias("doc_id")
    doc_hashes = checkpoint_and_release_shuffles(docs.select("doc_id", text_hash()))
    toxic = doc_hashes.join(
        lookup_side(confirmed.select("doc_id")), "doc_id", "left_semi"
    )
    toxic = sample_examples(
        toxic.select(text_id, F.lit(True).alias("label")), max_confirmed
    )
    unlabelled = sample_examples(
        doc_hashes.select(text_id, F.lit(False).alias("label")), max_unlabelled, seed=1
    )
    texts = docs.select(text_hash().alias("doc_id"), text_or_empty().alias("text"))
    return checkpoint_and_release_shuffles(
        join_texts(texts, toxic.union(unlabelled)).distinct()
    )


def _collect_features(
    examples: DataFrame, vocabulary: Vocabulary
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect features and labels in a deterministic order. Texts stay on the executors."""

    def featurize(texts: pa.Array) -> list[pa.Array]:
        features = vocabulary.inputs(texts)
        offsets = np.append(0, features.sizes.cumsum()).astype(np.int32)
        arrays = features.columns.astype(np.int32), features.values.astype(np.float32)
        return [pa.ListArray.from_arrays(offsets, array) for array in arrays]

    table = map_text_batches(
        examples, featurize, "columns array<int>, values array<float>"
    ).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    sizes = pc.list_value_length(table["columns"]).to_numpy()
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    return (
        SparseMatrix(sizes, columns, values, len(vocabulary.terms) + 1),
        table["label"].to_numpy(),
    )


def _term_weights(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return length-normalized, sublinear term frequencies, so distinct terms outweigh repeats."""
    return (
        np.log2(1 + counts)
        * (100 / (lengths + _LENGTH_SMOOTHING)) ** _LENGTH_NORM_EXPONENT
    )


def _extract_terms(tokens: TokenizedBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the token position within the block and the hash of each term occurrence."""
    positions = [np.arange(len(tokens.lengths))]
    hashes = [tokens.hashes()]
    for length in _STEM_BYTES:
        positions.append(np.flatnonzero(tokens.lengths >= length))
        hashes.append(tokens.hashes(length)[positions[-1]])
    return np.concatenate(positions), top_bits(np.concatenate(hashes), _TERM_BITS)


def _extract_distinct_terms(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct terms of each example, with its label."""
    for batch in split_batches(batches):
        packed_pairs = []
        for block in blocks(pc.utf8_lower(batch["text"])):
            tokens = TokenizedBlock(*block)
            positions, terms = _extract_terms(tokens)
            packed_pairs.append(tokens.text_no[positions] << _TERM_BITS | terms)
        if packed_pairs:
            sorted_pairs = np.sort(np.concatenate(packed_pairs))
            text_idx, terms = np.divmod(
                sorted_pairs[find_runs(sorted_pairs)[0]], 1 << _TERM_BITS
            )
            yield pa.record_batch(
                [terms, batch["label"].take(text_idx)], ["term", "label"]
            )


def _select_vocabulary(examples: DataFrame) -> Vocabulary:
    """Select all terms that a G-test finds over-represented in the confirmed examples."""
    counts = [
        F.count_if("label").alias("toxic"),
        F.count_if(~F.col("label")).alias("other"),
    ]
    n_toxic, n_other = map(F.lit, examples.agg(*counts).first())
    toxic, other = F.col("toxic"), F.col("other")

    def log_likelihood(successes: Column, trials: Column) -> Column:
        outcome_counts = (successes, trials - successes)
        return sum(
            F.when(count > 0, count * F.log(count / trials)).otherwise(0)
            for count in outcome_counts
        )

    unpooled_log_likelihood = log_likelihood(toxic, n_toxic) + log_likelihood(
        other, n_other
    )
    g_statistic = 2 * (
        unpooled_log_likelihood - log_likelihood(toxic + other, n_toxic + n_other)
    )
    significant_terms = (
        examples.mapInArrow(_extract_distinct_terms, "term bigint, label boolean")
        .groupBy("term")
        .agg(*counts)
        .where((toxic * n_other > other * n_toxic) & (g_statistic >= _G_TEST_THRESHOLD))
        .select("term")
    )
    return Vocabulary(np.sort(significant_terms.toArrow()["term"].to_numpy()))

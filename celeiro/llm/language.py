"""Two-stage language identification: predict the family, then the language within it.

Related languages share most of their character n-grams. A binary classifier can concentrate its
weights on the few n-grams that distinguish two of them, so both stages use one-vs-one linear
support vector machines (SVMs), one per pair of classes.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.llm.arrays import blocks, map_text_batches, top_bits, window_hashes
from celeiro.llm.training import (
    collect_vectors,
    sample_balanced,
    fit_temperature,
    join_texts,
)

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "malayic": "id ms",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt uz",
}

_NGRAM_LENGTHS = (1, 2, 3, 4)
_FEATURE_BITS = 12
_N_FEATURES = 1 << _FEATURE_BITS


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of classes in ``choices``, calibrated to the log-odds of the first."""

    choices: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, cost: float
    ) -> OneVsOneClassifier:
        """Train each pairwise SVM using only the examples of its two classes."""
        classes = np.unique(labels)
        pairs = list(combinations(classes, 2))
        weights = np.zeros((len(pairs), _N_FEATURES), np.float32)
        biases = np.zeros(len(pairs))
        for pair_idx, (first, second) in enumerate(pairs):
            rows = np.flatnonzero((labels == first) | (labels == second))
            coef, bias = _fit_linear_svm(features, rows, labels == first, cost)
            temperature = fit_temperature(
                (features @ coef)[rows] + bias, labels[rows] == first
            )
            weights[pair_idx], biases[pair_idx] = coef / temperature, bias / temperature
        return cls(classes, weights, biases)

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most pairwise votes and its probability, which breaks ties."""
        log_odds = np.clip(
            features.astype(np.float64) @ self.weights.T + self.biases, -30, 30
        )
        votes, odds_against = np.zeros((2, len(features), len(self.choices)))
        for pair_log_odds, (first, second) in zip(
            log_odds.T, combinations(range(len(self.choices)), 2)
        ):
            votes[:, first] += pair_log_odds >= 0
            votes[:, second] += pair_log_odds < 0
            odds_against[:, first] += np.exp(-pair_log_odds)
            odds_against[:, second] += np.exp(pair_log_odds)
        probs = 1 / (1 + odds_against)
        probs /= probs.sum(axis=1, keepdims=True)
        predicted_idx = np.argmax(votes + probs, axis=1)
        return (
            self.choices[predicted_idx],
            probs[np.arange(len(features)), predicted_idx],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier (``between``) and one language classifier per family (``within``)."""

    between: OneVsOneClassifier
    within: Mapping[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Return the predicted language, its probability and its family for each text."""
        families, languages = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.within:
            features = _extract_ngram_features(texts)
            rows = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
            families[rows], scores[rows] = self.between.decide(features[rows])
            for family in set(families[rows]):
                family_rows = rows[families[rows] == family]
                languages[family_rows], probs = self.within[family].decide(
                    features[family_rows]
                )
                scores[family_rows] *= probs
        return [pa.array(languages), pa.array(scores.round(9)), pa.array(families)]


def train_language_model(
    docs: DataFrame,
    *,
    families: Mapping[str, str] = FAMILIES,
    max_examples: int = 4000,
    cost: float = 1.0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``max_examples`` documents.

    The sample is balanced across languages, and each example uses 16 KB of memory. Rows with no
    ID, no language or no letters are ignored, and duplicate rows count once. ``cost`` is the SVM
    regularization parameter C, which trades training errors against margin width.
    """
    sampled = sample_balanced(
        docs.select("doc_id", F.col("lang").alias("label")), max_examples
    )
    examples = join_texts(docs, sampled).where(F.col("text").rlike(r"\p{L}"))
    features, languages = collect_vectors(
        examples, _extract_ngram_features, _N_FEATURES
    )
    family_by_lang = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    family_labels = np.array(
        [family_by_lang.get(language, language) for language in languages], object
    )
    language_classifiers = {
        f: OneVsOneClassifier.fit(
            features[family_labels == f], languages[family_labels == f], cost
        )
        for f in set(family_labels)
    }
    return LanguageModel(
        OneVsOneClassifier.fit(features, family_labels, cost), language_classifiers
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred``, ``score`` and ``family``, using only its full text.

    The score is P(family) * P(language | family). Texts that are null or contain no letters get
    ``und`` and a score of 0, as do all texts if the model had no training examples. Exact ties are
    broken alphabetically. Duplicate rows and rows with a null ID each produce an output row, and
    empty input returns an empty DataFrame.
    """
    output_schema = "lang_pred string, score double, family string"
    return map_text_batches(docs.select("doc_id", "text"), model.predict, output_schema)


def _extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of hashed byte n-gram frequencies, as one unit vector per text."""
    counts = np.zeros(len(texts) * _N_FEATURES)
    for data, offsets in blocks(pc.utf8_lower(texts)):
        row_starts = np.repeat(np.arange(len(texts)) * _N_FEATURES, np.diff(offsets))
        for length in _NGRAM_LENGTHS:
            indices = top_bits(window_hashes(data, length), _FEATURE_BITS)
            indices += row_starts[: len(indices)]
            in_same_text = row_starts[: len(indices)] == row_starts[length - 1 :]
            counts += np.bincount(indices[in_same_text], minlength=len(counts))
    counts = counts.reshape(len(texts), _N_FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _fit_linear_svm(
    features: np.ndarray, rows: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a hinge-loss SVM on the given ``rows`` by dual coordinate descent (Hsieh et al., 2008)."""
    coef = np.zeros(_N_FEATURES, np.float32)
    bias = 0.0
    duals = dict.fromkeys(rows.tolist(), 0.0)
    rng = np.random.default_rng(0)
    for _ in range(50):
        max_delta = 0.0
        for row in rng.permutation(rows).tolist():
            sign = 1.0 if is_positive[row] else -1.0
            margin_violation = 1 - sign * (float(features[row] @ coef) + bias)
            # Including the constant bias feature, each feature vector has a squared norm of 2.
            delta = min(max(duals[row] + margin_violation / 2, 0.0), cost) - duals[row]
            if delta:
                duals[row] += delta
                coef += sign * delta * features[row]
                bias += sign * delta
                max_delta = max(max_delta, abs(delta))
        if max_delta < 0.01 * cost:
            break
    return coef, bias

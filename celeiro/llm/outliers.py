"""Quality filtering: reject documents whose statistics are outliers within their peer group.

Fixed thresholds do not generalize across languages and sites, so each language and source gets its
own baseline, estimated robustly so that low-quality documents do not skew it. Everything runs in
Spark SQL: texts are read once and never shuffled, and fitting uses only a few features per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celeiro.llm.corpus import (
    WORD_PATTERN,
    checkpoint_and_release_shuffles,
    text_hash,
    text_or_empty,
    exclude_documents,
    split_words,
)
from celeiro.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from celeiro.operators.relational import lookup_side

# Ratio features as (numerator, denominator, tolerance). The tolerance is a difference on the arcsine
# scale that never counts as anomalous, however low the peer group's variance.
RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.03),
    ("n_capitals", "word_chars", 0.06),
    ("n_non_letters", "word_chars", 0.07),
    ("n_dup_lines", "n_lines", 0.13),
    ("n_repeat_words", "n_words", 0.11),
)
# The equivalent tolerance for the log of the mean word length.
WORD_LENGTH_TOLERANCE = 0.06
N_FEATURES = len(RATIO_FEATURES) + 1

# Sorting makes identical word trigrams adjacent, so each is compared only with its predecessor.
_REPEATED_WORDS_SQL = """
CASE WHEN size(windows) < 2 THEN 0 ELSE size(array_distinct(flatten(transform(
  filter(sequence(1, size(windows) - 1), i -> windows[i].words = windows[i - 1].words),
  i -> array(windows[i].at, windows[i].at + 1, windows[i].at + 2,
             windows[i - 1].at, windows[i - 1].at + 1, windows[i - 1].at + 2))))) END
"""


def evaluate_quality(
    docs: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    coverage: float = 0.6,
    false_alarms: float = 1e-9,
    min_peers: int = 50,
) -> DataFrame:
    """Return each row's ``text_statistics``, ``base_failed``, Mahalanobis ``distance`` and ``kept``.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` percent of its words are in repeated trigrams. Such texts have a null
    distance and are excluded from the fit. The rest are kept unless their distance exceeds the
    threshold that gives a false positive rate of ``false_alarms`` on normally distributed data.
    Peer groups are keyed by ``lang`` and ``source``, and each baseline is a minimum covariance
    determinant (MCD) estimate with support fraction ``coverage``. Within a language, sources with
    fewer than ``min_peers`` texts are pooled.

    Null and empty texts fail the base rules. A null ``lang`` or ``source`` is treated as a distinct
    value, and ``doc_id`` is passed through unchanged. Long texts are not truncated. Duplicate rows
    are each counted and returned, and identical texts in the same peer group get the same result.
    Empty input returns an empty DataFrame.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    stats = checkpoint_and_release_shuffles(text_statistics(docs))
    stats = stats.withColumn(
        "base_failed", (F.col("n_words") < min_words) | too_repetitive
    )
    passes_base_rules = ~F.col("base_failed")
    features = _with_peer_group(stats, min_peers).withColumn(
        "point", F.when(passes_base_rules, _scaled_feature_vector())
    )

    baselines = fit_mcd(
        checkpoint_and_release_shuffles(
            features.where(passes_base_rules).select("peers", "point")
        ),
        N_FEATURES,
        coverage,
    )
    max_distance = chi_square_quantile(1 - false_alarms, N_FEATURES) ** 0.5
    return (
        features.join(lookup_side(baselines), "peers", "left")
        .select(
            *stats.columns,
            F.round(F.sqrt(squared_mahalanobis_distance(N_FEATURES)), 6).alias(
                "distance"
            ),
        )
        .withColumn("kept", passes_base_rules & (F.col("distance") <= max_distance))
    )


def drop_outliers(docs: DataFrame, **options: float) -> DataFrame:
    """Return the rows of ``docs`` kept by ``evaluate_quality``, preserving all columns.

    Rows with the same ID and text are all dropped if any of them is rejected.
    """
    return exclude_documents(
        docs, evaluate_quality(docs, **options).where(~F.col("kept"))
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and ``text_hash``, then counts over each full text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts the lines containing a word,
    and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words in
    trigrams that occur more than once in the text.
    """
    text = text_or_empty()
    tokenized = docs.select(
        "doc_id",
        "lang",
        "source",
        "text",
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(_REPEATED_WORDS_SQL),
    }
    return tokenized.withColumn("windows", _sorted_trigrams(F.col("words"))).select(
        "doc_id",
        "lang",
        "source",
        text_hash(),
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )


def _sorted_trigrams(words: Column) -> Column:
    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    trigrams = F.arrays_zip(*[F.slice(words, start, n_trigrams) for start in (1, 2, 3)])
    positions = F.slice(F.sequence(F.lit(0), n_trigrams), 1, n_trigrams)
    return F.sort_array(F.arrays_zip(trigrams.alias("words"), positions.alias("at")))


def _scaled_feature_vector() -> Column:
    """Build the vector of variance-stabilized statistics, each divided by its tolerance."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))

    log_word_length = F.log(F.greatest(ratio("word_chars", "n_words"), F.lit(1.0)))
    scaled_ratios = [
        F.asin(F.sqrt(ratio(numerator, denominator))) / tolerance
        for numerator, denominator, tolerance in RATIO_FEATURES
    ]
    return F.array(log_word_length / WORD_LENGTH_TOLERANCE, *scaled_ratios)


def _with_peer_group(stats: DataFrame, min_peers: int) -> DataFrame:
    """Add each row's peer group key. Keys are structs, which makes joins on them null-safe."""
    keyed_stats = stats.withColumn("origin", F.struct("lang", "source"))
    pooling_flags = keyed_stats.groupBy("origin").agg(
        (F.count_if(~F.col("base_failed")) < min_peers).alias("pooled")
    )
    peer_key = F.struct(
        "lang", "pooled", F.when(~F.col("pooled"), F.col("source")).alias("source")
    )
    return keyed_stats.join(lookup_side(pooling_flags), "origin").withColumn(
        "peers", peer_key
    )

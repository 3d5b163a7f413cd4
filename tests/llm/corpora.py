"""Builders for small test corpora. All text is generated from random syllables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from celeiro.llm.corpus import SCHEMAS

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "a anchor bucket component_id count digest distance dropped kept label name node offset peers "
    "point row rule score secrets shard spans start text_hash tokens verdict words with.dot"
).split()


def words(rng: random.Random, num_words: int, syllables=SYLLABLES) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int, syllables=SYLLABLES) -> str:
    """Generate ``num_words`` random words, grouped into sentences and lines."""
    word_list = words(rng, num_words, syllables)
    sentences = [
        " ".join(word_list[i : i + 12]).capitalize() + "."
        for i in range(0, num_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def documents(spark, rows):
    """Build a documents DataFrame from ``(id, text[, language, source])`` rows."""
    rows_with_defaults = [
        (*row, "en", "web")[:4] if len(row) == 2 else row for row in map(tuple, rows)
    ]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in rows_with_defaults
    ]
    return spark.createDataFrame(rows_with_length, SCHEMAS["documents"]).coalesce(3)


def with_conflicting_columns(df):
    return df.select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def collect_by_doc_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}

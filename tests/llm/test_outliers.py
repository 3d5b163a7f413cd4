import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from celeiro.llm import outliers, robust_covariance
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    random_text,
    with_conflicting_columns,
    words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counted_by_hand(text):
    tokens = re.findall("[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(c in "#*$%&|<>" for c in text or "")
    return [
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_text_statistics_match_reference_implementation(spark):
    rng = random.Random(1)
    parts = [
        "a",
        "b",
        "A",
        "é",
        "🙂",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\v",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 150))) for _ in range(150)]
    texts += [
        None,
        "",
        " \n ",
        "a a a",
        "a a a a",
        "x\nx\n\n\nx \nx",
        random_text(rng, 60_000) * 2,
    ]
    statistics = outliers.text_statistics(documents(spark, enumerate(texts)))
    assert "Python" not in statistics._jdf.queryExecution().executedPlan().toString()
    rows = collect_by_doc_id(statistics)
    assert [[rows[i][name] for name in COUNT_COLUMNS] for i in sorted(rows)] == [
        *map(counted_by_hand, texts)
    ]


def test_mcd_selects_subset_with_minimum_covariance_determinant(spark):
    rng = np.random.default_rng(3)
    groups = {
        "slanted": np.vstack(
            [
                rng.normal(0, 9, (9, 1)) + rng.normal(0, 2, (9, 2)),
                rng.normal(90, 30, (6, 2)),
            ]
        ),
        "flat": np.vstack(
            [rng.normal(0, 5, (9, 2)) * [1, 0], rng.normal(-70, 20, (6, 2))]
        ),
    }
    rows = [
        (name, point.tolist()) for name, points in groups.items() for point in points
    ]
    points = spark.createDataFrame(rows, "peers string, point array<double>")
    # The chi-square CDF has a closed form in two dimensions.
    shrinkage = (0.6 + 0.4 * math.log(0.4)) / 0.6

    def covariance(subset):
        return np.cov(np.transpose(subset), bias=True) / shrinkage + np.eye(2)

    estimates = robust_covariance.fit_mcd(points, 2, coverage=0.6).collect()
    assert len(estimates) == 2
    for estimate in estimates:
        best_subset = min(
            combinations(groups[estimate.peers], 9),
            key=lambda s: np.linalg.det(covariance(s)),
        )
        assert np.allclose(estimate.center, np.mean(best_subset, axis=0))
        assert np.allclose(estimate.inverse, np.linalg.inv(covariance(best_subset)))
        assert estimate.log_det == pytest.approx(
            np.log(np.linalg.det(covariance(best_subset)))
        )


def test_chi_square_quantiles_match_reference_values():
    assert robust_covariance.chi_square_quantile(0.975, 6) == pytest.approx(
        14.449, abs=1e-3
    )
    assert robust_covariance.chi_square_quantile(0.5, 1) == pytest.approx(
        0.455, abs=1e-3
    )


def test_detects_outliers_per_source_and_handles_edge_case_rows(spark):
    rng = random.Random(2)

    def make_table_text():
        return " | ".join(words(rng, 80))

    # A third of the blog rows are outliers, enough to be masked under a non-robust covariance.
    rows = [
        (i, make_table_text() if i < 30 else random_text(rng, 150), "en", "blog")
        for i in range(90)
    ]
    rows += [
        (i, random_text(rng, 150) if i < 105 else make_table_text(), "en", "tables")
        for i in range(100, 170)
    ]
    rows += [
        (i, random_text(rng, 150), None, None if i % 2 else f"tiny{i}")
        for i in range(200, 210)
    ]
    rows += [
        (210, random_text(rng, 150).upper(), None, "lone"),
        (211, random_text(rng, 30_000), "en", "blog"),
    ]
    rows += [
        (300, None),
        (301, ""),
        (302, random_text(rng, 49)),
        (303, "again and again " * 40),
    ]
    rows += [rows[50], (None, random_text(rng, 50), "en", "blog")]
    results = outliers.evaluate_quality(
        with_conflicting_columns(documents(spark, rows))
    ).collect()

    assert Counter(r.doc_id for r in results) == Counter(row[0] for row in rows)
    assert {r.doc_id for r in results if r.base_failed} == {300, 301, 302, 303}
    assert all(
        (r.distance is None) == r.base_failed and r.kept is not None for r in results
    )
    outlier_ids = {r.doc_id for r in results if not r.kept and not r.base_failed}
    assert outlier_ids == {*range(30), *range(100, 105), 210}

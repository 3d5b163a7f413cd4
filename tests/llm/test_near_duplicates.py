import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from celeiro.llm import hyperminhash, near_duplicates
from celeiro.llm.near_duplicates import group_near_duplicates
from tests.comparison import collect_sorted
from tests.llm.corpora import documents, random_text, with_conflicting_columns, words


def brute_force_deduplicate(rows, shingle_words, min_percent):
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_words + 1, 1) if tokens else 0)
        shingles[doc_id] = {tuple(tokens[i : i + shingle_words]) for i in starts}
    component = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= min_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                doc_id: low if c == high else c for doc_id, c in component.items()
            }
    return sorted(
        (i, len(shingles[i]), component[i], component[i] == i) for i in shingles
    )


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for pos in rng.sample(range(len(edited)), n_edits):
        edited[pos] = rng.choice(["", f"new{rng.random()}", f"{edited[pos]} too"])
    return edited


@pytest.mark.parametrize("n_words, percent", [(3, 85), (5, 80)])
def test_groups_match_brute_force(spark, n_words, percent):
    rng, texts = random.Random(n_words), []
    for length in (8, 25, 60, 60, 150):
        original = words(rng, length)
        texts += [
            " ".join(apply_random_edits(rng, original, rng.randint(1, 4)))
            for _ in range(40)
        ]
    revision = words(rng, 120)
    for _ in range(40):
        revision = apply_random_edits(rng, revision, 2)
        texts.append(" ".join(revision))
    boilerplate = random_text(rng, 50)
    long_text = random_text(rng, 50_000)
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(1, 14))}" for _ in range(60)
    ]
    texts += [
        long_text,
        "Intro " + long_text,
        long_text[: len(long_text) // 2],
        None,
        "",
        " \n",
        " \n",
    ]
    texts += [
        "One  two",
        "one\ttwo\n",
        "two one",
        "É x",
        "é x",
        "a\u00a0b\u2028c",
        "a " * 7,
        "a " * 9,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    groups = group_near_duplicates(
        documents(spark, rows), shingle_words=n_words, min_percent=percent
    )
    assert collect_sorted(groups) == brute_force_deduplicate(rows, n_words, percent)


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    rows = [
        (1, make_text("a", 102)),
        (2, make_text("a", 87)),
        (3, make_text("b", 102)),
        (4, make_text("b", 86)),
    ]
    rows += [rows[0], (2, None), (None, rows[0][1], None, None)]
    docs = with_conflicting_columns(documents(spark, rows))
    assert collect_sorted(
        group_near_duplicates(docs, shingle_words=3, min_percent=85)
    ) == [
        (None, 100, None, True),
        (1, 100, 1, True),
        (2, 85, 1, False),
        (3, 100, 3, True),
        (4, 84, 4, True),
    ]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct candidate pairs sent for verification in each step."""
    counts = []
    original_links = near_duplicates._PairMatcher.links

    def counting_links(matcher, pairs):
        counts.append(pairs.distinct().count())
        return original_links(matcher, pairs)

    monkeypatch.setattr(near_duplicates._PairMatcher, "links", counting_links)
    return counts


def test_near_threshold_variants_are_grouped_exactly_without_comparing_all_pairs(
    spark, compared
):
    rng = random.Random(8)
    original = words(rng, 100)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, original, 2 + doc_id % 2)))
        for doc_id in range(1200)
    ]
    groups = group_near_duplicates(
        documents(spark, rows), shingle_words=3, min_percent=85
    )
    assert collect_sorted(groups) == brute_force_deduplicate(rows, 3, 85)
    assert sum(compared) < 40 * len(rows)


def test_large_groups_need_few_comparisons_per_document(spark, compared):
    rng = random.Random(7)
    original = words(rng, 150)
    boilerplate = random_text(rng, 100)
    texts = [
        " ".join(apply_random_edits(rng, original, rng.randint(0, 2)))
        for _ in range(1500)
    ]
    texts += [f"{boilerplate} {random_text(rng, 25)}" for _ in range(1500)]
    groups = group_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_sorted(groups.where("kept"), "doc_id") == [
        (i,) for i in (0, *range(1500, 3000))
    ]
    assert sum(compared) < 10 * len(texts)


@pytest.mark.parametrize("size, common", [(40, 30), (2000, 1800), (50_000, 10_000)])
def test_estimate_approximates_jaccard_similarity(size, common):
    texts = [
        " ".join(map(str, range(start, start + size))) for start in (0, size - common)
    ]
    sizes, _, sketches = hyperminhash.sketch(pa.array(texts), shingle_words=1)
    registers = hyperminhash.decode_registers(sketches)
    sizes = sizes.to_numpy()
    estimate, _ = hyperminhash.estimate_similarity(
        registers[:1], registers[1:], sizes[:1], sizes[1:]
    )
    assert estimate[0] == pytest.approx(common / (2 * size - common), abs=0.07)


def test_registers_encode_leading_zeros_and_mantissa():
    bucket = 0xAB << 56
    value = 0b0001_1100000001_1 << 41
    registers = hyperminhash.compress(np.array([bucket | value, 0], np.uint64))
    assert registers.tolist() == [
        (3 + 1) << 10 | 0b1100000001,
        hyperminhash.EMPTY_REGISTER,
    ]


def test_expected_collisions_match_simulated_disjoint_sets():
    rng, size = np.random.default_rng(0), 25_600
    min_hashes = (rng.beta(1, size / 256, (2, 8000, 256)) * 2.0**56).astype(np.uint64)
    left, right = hyperminhash.compress(min_hashes)
    expected = hyperminhash.expected_collisions(np.array([size]), np.array([size]))
    assert (left == right).sum(axis=1).mean() == pytest.approx(expected[0], rel=0.15)

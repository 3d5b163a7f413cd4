"""Tests for the language, quality and toxicity classifiers: held-out accuracy and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from celeiro.llm import language, quality, queries, toxicity, training
from celeiro.llm.arrays import BLOCK_BYTES, TokenizedBlock, flatten_bytes, top_bits
from tests.comparison import collect_sorted
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    random_text,
    with_conflicting_columns,
    words,
)

# Synthetic languages. Languages in the same family differ by only two syllables.
SYLLABLES = {
    "en": "ber den sto wal rik ung th ly".split(),
    "de": "ber den sto wal rik ung sch ü".split(),
    "nl": "ber den sto wal rik ung ij oe".split(),
    "es": "la mi co ra te pu ñ ción".split(),
    "pt": "la mi co ra te pu ão nh".split(),
    "xx": "жа ми ло ру".split(),
}
# Synthetic toxic terms.
INSULTS = ["snarfle", "glorp", "blargh", "fribble"]


def make_language_docs(rng, docs_per_language):
    codes = [code for code in SYLLABLES for _ in range(docs_per_language)]
    return [
        (i, random_text(rng, 60, SYLLABLES[code]), code, "web")
        for i, code in enumerate(codes)
    ]


def junk(rng):
    """Generate deliberately low-quality text: symbol-separated words or one repeated word."""
    tokens = words(rng, rng.randint(60, 200))
    return rng.choice(
        [" | ".join(tokens), "### ".join(tokens), " ".join(tokens[:1] * len(tokens))]
    )


def make_toxic_text(rng, length=120):
    return (
        random_text(rng, length) + " " + " ".join(rng.choices(INSULTS, k=length // 30))
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rows = make_language_docs(random.Random(1), 30)
    rows += [
        (900, None, "zz", None),
        (901, "12 34", "zz", None),
        (902, "la mi", None, None),
        rows[0],
    ]
    return language.train_language_model(
        with_conflicting_columns(documents(spark, rows))
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = random.Random(2)
    rows = [
        (i, random_text(rng, rng.randint(60, 400)) if i % 4 else junk(rng))
        for i in range(400)
    ]
    docs = documents(spark, [*rows, rows[1], (500, None), (None, "no id")])
    labels = [(i, int(i % 4 > 0)) for i in range(300)] + [
        (1, 1),
        (301, None),
        (None, 1),
        (999, 0),
    ]
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    return quality.train_quality_model(
        with_conflicting_columns(docs), with_conflicting_columns(labels)
    )


@pytest.fixture(scope="module")
def toxic_corpus(spark):
    rng = random.Random(3)
    rows = [
        (i, random_text(rng, 120) if i % 5 else make_toxic_text(rng))
        for i in range(600)
    ]
    return with_conflicting_columns(
        documents(spark, [*rows, rows[0], (601, None), (None, "no id")])
    )


@pytest.fixture(scope="module")
def toxicity_model(toxic_corpus):
    positives = toxic_corpus.where("doc_id % 15 = 0 OR doc_id IS NULL")
    return toxicity.train_toxicity_model(toxic_corpus, positives, prior=0.2)


def test_distinguishes_languages_within_a_family(spark, language_model):
    assert {f: list(m.choices) for f, m in language_model.within.items()} == {
        "germanic": ["de", "en", "nl"],
        "romance": ["es", "pt"],
        "xx": ["xx"],
    }
    assert len(language_model.within["germanic"].weights) == 3
    rows = make_language_docs(random.Random(9), 20)
    mislabelled = documents(spark, rows).withColumn("lang", F.lit("fr"))
    predictions = collect_by_doc_id(
        language.identify_languages(mislabelled, language_model)
    )
    assert [predictions[i].lang_pred for i, *_ in rows] == [
        code for _, _, code, _ in rows
    ]
    assert all(0.5 < row.score <= 1 for row in predictions.values())


def test_language_detection_uses_full_text_and_requires_a_letter(spark, language_model):
    rng = random.Random(4)
    long_text = random_text(rng, 50_000, SYLLABLES["en"])[:BLOCK_BYTES] + random_text(
        rng, 200_000, SYLLABLES["pt"]
    )
    texts = [None, "", "12 + 3 = 15 🙂", long_text, "ж"]
    predictions = language.identify_languages(
        documents(spark, enumerate(texts)), language_model
    )
    predictions = collect_sorted(predictions, "doc_id", "lang_pred", "score")
    assert predictions[:3] == [(0, "und", 0.0), (1, "und", 0.0), (2, "und", 0.0)]
    assert predictions[3][1] == "pt" and predictions[4][1] in SYLLABLES


def test_sampling_keeps_rare_classes_and_is_deterministic(spark):
    labelled = spark.range(1000).selectExpr(
        "id AS doc_id", "if(id < 4, 'rare', 'common') AS label"
    )
    sampled = training.sample_balanced(labelled, 20)
    assert collect_sorted(sampled.groupBy("label").count()) == [
        ("common", 16),
        ("rare", 4),
    ]
    assert collect_sorted(training.sample_examples(labelled, 20)) == collect_sorted(
        training.sample_examples(labelled.repartition(5), 20)
    )


def test_unseen_low_quality_text_scores_low(spark, quality_model):
    rng = random.Random(10)
    rows = [(i, random_text(rng, 200) if i % 2 else junk(rng)) for i in range(100)]
    scores = quality.score_quality(documents(spark, rows), quality_model).collect()
    assert sum((score > 0.5) == doc_id % 2 for doc_id, score in scores) >= 98


def test_word_vectors_depend_on_context_not_partitioning(spark):
    texts = [
        "one big cat sat down",
        "one big dog sat down",
        "stocks fell sharply at noon",
    ] * 3
    docs = documents(spark, enumerate(texts))
    embeddings = quality.build_word_vectors(docs).table
    assert np.array_equal(
        embeddings, quality.build_word_vectors(docs.repartition(5)).table
    )
    cat, dog, sharply = embeddings[
        top_bits(
            TokenizedBlock(*flatten_bytes(pa.array(["cat dog sharply"]))).hashes(), 15
        )
    ]
    assert cat @ dog == pytest.approx(1) and cat @ sharply < 0.5


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    outcomes = rng.random(len(logits)) < training.sigmoid(logits)
    assert training.fit_temperature(3 * logits, outcomes) == pytest.approx(3, rel=0.1)


def test_detects_unlabelled_toxic_texts(toxic_corpus, toxicity_model):
    scores = toxicity.score_toxicity(
        toxic_corpus.where("doc_id < 600"), toxicity_model
    ).collect()
    assert {doc_id for doc_id, score in scores if score >= 0.3} == set(range(0, 600, 5))


def test_every_significant_term_gets_a_weight(spark):
    # Thirty groups of texts, each with its own 50 synthetic toxic terms.
    rng = random.Random(14)
    groups = [" ".join(f"x{50 * group + i}" for i in range(50)) for group in range(30)]
    texts = [f"{random_text(rng, 30)} {insults}" for insults in groups * 20]
    docs = documents(
        spark, enumerate(texts + [random_text(rng, 80) for _ in range(2400)])
    )
    model = toxicity.train_toxicity_model(docs, docs.where("doc_id < 600"), prior=0.2)
    term_ids = model.vocabulary.mentions(pa.array(groups)).term_no
    assert np.count_nonzero(model.weights[term_ids]) == 1500


def test_duplicates_of_long_toxic_text_do_not_change_scores(spark, tmp_path):
    rng = random.Random(15)
    rows = [
        (i, random_text(rng, 120) if i % 5 else make_toxic_text(rng))
        for i in range(600)
    ]
    long_text = make_toxic_text(rng, 3000)

    def score_with_duplicates(n_copies):
        data_dir = tmp_path / str(n_copies)
        docs = documents(
            spark, rows + [(1000 + 5 * i, long_text) for i in range(n_copies)]
        )
        docs.write.parquet(str(data_dir / "documents.parquet"))
        labels = docs.selectExpr(
            "doc_id", "1 AS quality", "int(doc_id % 5 = 0) AS toxic"
        )
        labels.write.parquet(str(data_dir / "labels.parquet"))
        return collect_by_doc_id(
            queries.toxicity_scores(spark, str(data_dir)).where(
                "held_out AND doc_id < 600"
            )
        )

    scores = score_with_duplicates(800)
    assert {i for i, row in scores.items() if row.predicted} == {
        i for i in scores if i % 5 == 0
    }
    assert scores == score_with_duplicates(4)


def test_detects_toxic_terms_at_end_of_unseen_long_text(spark, toxicity_model):
    rng = random.Random(11)
    texts = [
        make_toxic_text(rng, 90_000),
        make_toxic_text(rng).upper(),
        random_text(rng, 90_000),
        "",
        None,
    ]
    scores = collect_sorted(
        toxicity.score_toxicity(documents(spark, enumerate(texts)), toxicity_model)
    )
    assert [score >= 0.3 for _, score in scores] == [True, True, False, False, False]


def test_detects_short_toxic_passage_at_any_offset_in_long_text(spark, toxicity_model):
    rng = random.Random(12)
    passage = " ".join(INSULTS * 2)
    filler = random_text(rng, 90_000)
    offsets = [0, 777, 5000, BLOCK_BYTES - 30, BLOCK_BYTES + 5000, len(filler)]
    texts = [f"{filler[:offset]} {passage} {filler[offset:]}" for offset in offsets]
    texts += [
        f"{random_text(rng, n_before)} {passage} {random_text(rng, 2000)}"
        for n_before in range(400, 520)
    ]
    scores = collect_sorted(
        toxicity.score_toxicity(documents(spark, enumerate(texts)), toxicity_model)
    )
    assert len(scores) == len(texts) and min(score for _, score in scores) >= 0.3


def test_single_passage_text_is_scored_with_training_features(toxicity_model):
    rng = random.Random(13)
    texts = pa.array(
        [
            make_toxic_text(rng),
            "",
            random_text(rng, 80),
            f"{random_text(rng, 300)} {INSULTS[0]}",
        ]
    )
    expected = training.sigmoid(
        toxicity_model.vocabulary.inputs(texts) @ toxicity_model.weights
    )
    (scores,) = toxicity_model.predict(texts, passage_tokens=512)
    assert scores.to_pylist() == pytest.approx(expected, abs=1e-8)


def test_negative_class_risk_stays_approximately_non_negative():
    # Each labelled positive has a unique feature, so memorizing them would give a risk of -prior.
    is_positive = np.arange(230) < 30
    features = np.hstack([np.eye(230, 30), np.ones((230, 1))]).astype(np.float32)
    scores = training.sigmoid(
        features @ toxicity.minimize_pu_risk(features, is_positive, prior=0.4)
    )
    assert scores[~is_positive].mean() - 0.4 * scores[is_positive].mean() > -0.05


@pytest.mark.parametrize(
    "score, fixture",
    [
        (language.identify_languages, "language_model"),
        (quality.score_quality, "quality_model"),
        (toxicity.score_toxicity, "toxicity_model"),
    ],
)
def test_edge_case_rows_are_scored_on_text_only(spark, request, score, fixture):
    model = request.getfixturevalue(fixture)
    text = random_text(random.Random(5), 70)
    rows = [
        (1, text),
        (1, text),
        (None, text, None, None),
        (2, None),
        (3, ""),
        (4, "x" * 600_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    ids, scores = zip(*collect_sorted(score(docs, model), "doc_id", "score"))
    assert ids == (None, 1, 1, 2, 3, 4) and all(0 <= value <= 1 for value in scores)
    assert scores[0] == scores[1] == scores[2] and scores[3] == scores[4]
    assert score(docs.limit(0), model).collect() == []


def test_models_trained_on_empty_data_return_default_scores(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, [(1, "some words")])
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    predictions = language.identify_languages(
        docs, language.train_language_model(empty_docs)
    )
    assert collect_sorted(predictions) == [(1, "und", 0.0, "und")]
    assert collect_sorted(
        quality.score_quality(docs, quality.train_quality_model(empty_docs, labels))
    ) == [(1, 0.5)]
    model = toxicity.train_toxicity_model(
        empty_docs, labels, toxicity.estimate_class_prior(labels)
    )
    assert collect_sorted(toxicity.score_toxicity(docs, model)) == [
        (1, pytest.approx(0.1))
    ]

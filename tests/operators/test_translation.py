import random
import re

from celeiro.operators.translation import translate_phrases, translate_values
from tests.builders import make_df, glossary
from tests.comparison import collect_sorted


def test_translate_values_replaces_exact_matches_once(spark):
    glossary_df = glossary(
        spark, ("Bovino", "Cow"), ("Bovino", "Bovine"), ("Bovine", "twice")
    )
    rows = [(1, "Bovino", "bovino"), (2, "Bovino ", "Bovino"), (3, None, "Bovinos")]
    translated_df = translate_values(
        make_df(spark, "n int, a string, b string", rows), glossary_df
    )
    assert collect_sorted(translated_df) == [
        (1, "Bovine", "bovino"),
        (2, "Bovino ", "Bovine"),
        rows[2],
    ]


def test_translate_phrases_uses_leftmost_longest_match(spark):
    terms = {
        "a": "b",
        "ab": "[plural]",
        "bc": "a",
        "abca": "",
        "🐄.": "cow",
        "cc": "$1\\",
    }
    pattern = "|".join(map(re.escape, sorted(terms, key=len, reverse=True)))
    rng = random.Random(8)
    phrases = [
        None,
        *("".join(rng.choices("abc🐄.", k=rng.randrange(12))) for _ in range(500)),
    ]
    expected = [
        phrase and re.sub(pattern, lambda match: terms[match[0]], phrase)
        for phrase in phrases
    ]
    phrases_df = make_df(spark, "n int, heading string", enumerate(phrases))
    glossary_df = glossary(spark, ("", "never"), *terms.items())
    translated_df = translate_phrases(phrases_df, glossary_df, ["heading"])
    assert collect_sorted(translated_df) == list(enumerate(expected))

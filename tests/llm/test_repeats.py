import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from celeiro.llm.repeats import remove_duplicate_substrings
from celeiro.llm.suffix_array import build_suffix_arrays
from tests.builders import get_physical_plan, plans_of_writes
from tests.comparison import sort_rows
from tests.llm.corpora import documents, random_text, with_conflicting_columns

SHORT_BYTE_STRINGS = st.lists(st.sampled_from(b"\0ab\xff"), max_size=30).map(bytes)
TEXTS = st.builds(
    lambda prefix, unit, n: prefix + unit * n,
    SHORT_BYTE_STRINGS,
    SHORT_BYTE_STRINGS,
    st.integers(0, 4),
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_suffix_arrays_match_sorted_suffixes(texts):
    expected = []
    for text in texts:
        expected += [
            len(expected) + i for i in sorted(range(len(text)), key=lambda i: text[i:])
        ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts])
    assert build_suffix_arrays(data, lengths).tolist() == expected


def brute_force_repeats(rows, min_length):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result.append(
            (
                doc_id,
                len(data),
                [m.span() for m in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return result


def removed(docs_df, **options):
    result = remove_duplicate_substrings(docs_df, **options).collect()
    return sort_rows(
        (i, size, [tuple(span) for span in spans], content)
        for i, size, spans, content in result
    )


@pytest.mark.parametrize("length, shard_bytes", [(12, 10**6), (12, 60), (1, 1)])
def test_random_texts_match_brute_force_for_any_shard_size(spark, length, shard_bytes):
    rng = random.Random(length)
    texts = ["".join(rng.choices("aab\0é", k=rng.randint(0, 300))) for _ in range(60)]
    rows = list(zip(rng.sample(range(-100, 100), len(texts)), texts))
    actual = removed(documents(spark, rows), min_length=length, shard_bytes=shard_bytes)
    assert actual == brute_force_repeats(rows, length) and any(
        spans for _, _, spans, _ in actual
    )


def test_skewed_shards_and_long_texts_match_brute_force(spark):
    rng = random.Random(5)
    boilerplate = random_text(rng, 60)
    page = random_text(rng, 200)
    long_text = random_text(rng, 50_000)
    texts = [page] * 100 + [
        page[:offset] + "!" + page[offset:] for offset in range(0, 1200, 20)
    ]
    texts += [
        random_text(rng, 20) + boilerplate + random_text(rng, 20) for _ in range(150)
    ]
    texts += [
        long_text,
        "Again: " + long_text[1000:],
        "z" * 200_000,
        "ab" * 51,
        "x" + "Der " * 28 + "y",
    ]
    texts += [
        boilerplate[:99],
        boilerplate[:100],
        boilerplate[:60],
        boilerplate[60:120],
        None,
        "",
    ]
    rows = list(enumerate(texts))
    assert removed(documents(spark, rows)) == brute_force_repeats(rows, 100)


def test_highly_compressible_passages_are_not_broadcast(spark):
    rng = random.Random(6)
    boilerplate = random_text(rng, 60)
    rows = [(n, random_text(rng, 20) + boilerplate) for n in range(20)]
    with plans_of_writes() as plans:
        plans.append(
            get_physical_plan(
                remove_duplicate_substrings(documents(spark, rows), shard_bytes=1)
            )
        )
    assert "Join" in "".join(plans) and "Broadcast" not in "".join(plans)


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "abcdef"),
        (1, "abcdef"),
        (1, None),
        (None, "uvwxabcd", None, None),
        (2, "uvwx-bcde"),
    ]
    assert removed(with_conflicting_columns(documents(spark, rows)), min_length=4) == [
        (None, 8, [], b"uvwxabcd"),
        (1, 6, [], b"abcdef"),
        (2, 9, [(5, 9)], b"uvwx-"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert removed(documents(spark, [])) == []

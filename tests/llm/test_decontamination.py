import random

import pytest

from celeiro.llm.decontamination import find_leaks, flag_contaminated
from celeiro.llm.qgrams import ProbeIndex, MatchTolerance
from tests.comparison import collect_sorted
from tests.llm.corpora import documents, random_text, with_conflicting_columns


def benchmark(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "item_id bigint, text string")
    )


def fewest_edits(probe, text):
    """Return the minimum Levenshtein distance between the probe and any substring of the text."""
    costs = [0] * (len(text) + 1)
    for i, x in enumerate(probe, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(text):
            costs.append(
                min(prev_costs[j] + (x != y), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return min(costs)


def corrupt_text(rng, text, n_edits):
    """Apply up to `n_edits` random character insertions, deletions or substitutions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "a", "d"]) + text[pos + rng.randint(0, 1) :]
    return text


@pytest.mark.parametrize("seed", range(6))
def test_qgram_search_matches_brute_force_alignment(seed):
    rng = random.Random(seed)
    tolerance = MatchTolerance(
        probe_chars=24, stride=5, edit_rate=0.125, gram_chars=3, min_chars=8
    )

    def random_string(min_length, max_length):
        return "".join(
            rng.choices("abcd"[: 2 + seed % 3], k=rng.randint(min_length, max_length))
        )

    items = [random_string(4, 45) for _ in range(8)]
    excerpts = [
        corrupt_text(rng, rng.choice(items)[rng.randint(0, 9) :], rng.randint(0, 9))
        for _ in range(50)
    ]
    texts = [
        random_string(0, 9) + excerpt + random_string(0, 9) for excerpt in excerpts
    ]

    expected = {}
    for item_idx, item in enumerate(items):
        last_start = max(len(item) - 24, 0)
        probes = [
            item[start : start + 24] for start in {*range(0, last_start, 5), last_start}
        ]
        for text_idx, text in enumerate(texts):
            edits = min(fewest_edits(probe, text) for probe in probes)
            if len(item) >= 8 and edits <= len(probes[0]) // 8:
                expected[text_idx, item_idx] = edits
    actual = {}
    for text_idx, item_idx, _, _, edits in (
        ProbeIndex(items, tolerance).search(texts).tolist()
    ):
        actual[text_idx, item_idx] = min(edits, actual.get((text_idx, item_idx), edits))
    assert expected and actual == expected


@pytest.mark.parametrize("n_edits", [3, 4])
def test_any_50_char_excerpt_matches_with_at_most_three_edits(n_edits):
    item = "".join(random.Random(3).choices("abcdefghijklmnopqrstuvwxyz", k=120))
    # Deliberately corrupt each excerpt with n_edits substitutions.
    excerpts = [list(item[start : start + 50]) for start in range(71)]
    for excerpt in excerpts:
        excerpt[10 : 10 * n_edits + 1 : 10] = "0" * n_edits
    texts = [f"12345{''.join(excerpt)}67890" for excerpt in excerpts]
    matches = ProbeIndex([item], MatchTolerance()).search(texts)
    assert matches[:, [0, 4]].tolist() == [
        [text_idx, 3] for text_idx in range(71) if n_edits == 3
    ]


def test_repetitive_matches_merge_into_one_span():
    assert ProbeIndex(["a" * 120], MatchTolerance()).search(["a" * 9000]).tolist() == [
        [0, 0, 0, pytest.approx(9000, abs=14), 0]
    ]


def test_rejects_edit_rate_too_high_for_qgram_filter():
    with pytest.raises(ValueError, match="too few q-grams"):
        MatchTolerance(edit_rate=0.2)


@pytest.mark.parametrize("block_chars", [2_000_000, 500])
def test_locates_leaks_and_handles_edge_case_rows(spark, block_chars):
    rng = random.Random(1)
    items = [random_text(rng, 40) for _ in range(3)]
    intro = "É🙂 ...  so: "
    long_prefix = random_text(rng, 120_000) + " "
    texts = {
        1: intro + items[0] + " The end.",
        2: items[1].upper().replace(" ", " |\n"),
        3: corrupt_text(rng, items[1], 10),
        4: long_prefix + items[2][60:120],
        5: items[0][:40],
        6: items[0][40:80],
        7: None,
        8: "",
        None: f"{items[0]} {items[2]}",
    }
    docs = with_conflicting_columns(
        documents(spark, [*texts.items(), (1, texts[1], None, None)])
    )
    edge_case_items = [
        (7, None),
        (8, ""),
        (9, "The end."),
        (None, items[1]),
        (0, items[0]),
    ]
    leaks = find_leaks(
        docs,
        benchmark(spark, [*enumerate(items), *edge_case_items]),
        block_chars=block_chars,
    )

    exact_matches = collect_sorted(
        leaks.where("doc_id = 1").distinct(), "start", "end", "edits"
    )
    assert exact_matches == [(len(intro), len(intro + items[0]) - 1, 0)]
    assert leaks.where("doc_id = 4").first().start == pytest.approx(
        len(long_prefix), abs=10
    )
    assert collect_sorted(
        flag_contaminated(docs, leaks), "doc_id", "contaminated", "item_ids"
    ) == [
        (None, True, [0, 2]),
        (1, True, [0]),
        (1, True, [0]),
        (2, True, [1]),
        (3, True, [1]),
        (4, True, [2]),
        *[(doc_id, False, []) for doc_id in (5, 6, 7, 8)],
    ]


def test_empty_tables_have_no_leaks(spark):
    text = random_text(random.Random(2), 50)
    assert (
        find_leaks(documents(spark, [(1, text)]), benchmark(spark, [])).collect() == []
    )
    assert (
        find_leaks(documents(spark, []), benchmark(spark, [(1, text)])).collect() == []
    )

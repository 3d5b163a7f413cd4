import random
from itertools import combinations

import pytest

from celeiro.llm import urls
from celeiro.llm.queries import URL_LIST
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpora import with_conflicting_columns

# All URLs in this module are synthetic test data.


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "page_id bigint, url string")
    )


def make_labelled_urls_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "url string, blocked boolean")
    )


@pytest.fixture(scope="module")
def no_rules(spark):
    return urls.mine_rules(make_labelled_urls_df(spark, []))


def test_longest_matching_list_entry_takes_precedence(spark, no_rules):
    cases = {
        "http://A.Example.NET/en/1?x=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?to=/x": ("example.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://É.example.com/de/a\nb#c": (
            "É.example.com",
            "/de/a\nb",
            "example.com/de/",
            "block",
        ),
        "a/b://x.org/fr/http://y.net/": (
            "x.org",
            "/fr/http://y.net/",
            "org/fr/",
            "allow",
        ),
        "http://x.org/" + "a/" * 50_000: ("x.org", "/" + "a/" * 50_000, None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), (3, "http://net/"), (None, "http://net/")]
    classified_df = urls.classify_urls(pages(spark, rows), URL_LIST, no_rules)
    expected = sort_rows((page_id, *cases[url]) for page_id, url in rows)
    assert (
        collect_sorted(classified_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_handles_ties_and_empty_inputs(spark, no_rules):
    page_df = pages(spark, [(1, "http://a.test/b/")])
    tied_entries = [
        urls.UrlListEntry("allow", "test", "/b/"),
        urls.UrlListEntry("allow", "a.test"),
        urls.UrlListEntry("block", "a.test"),
    ]
    assert collect_sorted(
        urls.classify_urls(page_df, tied_entries, no_rules), "rule", "verdict"
    ) == [("a.test/", "block")]
    assert collect_sorted(
        urls.classify_urls(page_df, [], no_rules), "rule", "verdict"
    ) == [(None, "allow")]
    assert urls.classify_urls(pages(spark, []), URL_LIST, no_rules).collect() == []


def test_mined_rules_match_brute_force_and_classify_unseen_pages(spark):
    rng = random.Random(1)
    vocabulary = "free prize news cheap pills garden win today".split()

    def is_spam(words):
        return {"free", "prize"} <= words or {"cheap", "pills", "today"} <= words

    def make_url(host, words):
        return f"http://{host}/{'/'.join(sorted(words))}"

    train_samples = [set(rng.sample(vocabulary, 4)) for _ in range(400)]
    rows = [
        (make_url(i, words), is_spam(words)) for i, words in enumerate(train_samples)
    ]
    rules_df = urls.mine_rules(
        make_labelled_urls_df(spark, rows * 2 + [(None, True), ("http://0/free", None)])
    )

    candidates = {}
    for tokens in (
        frozenset(c) for size in range(1, 5) for c in combinations(vocabulary, size)
    ):
        labels = [is_spam(words) for words in train_samples if tokens <= words]
        if sum(labels) >= 10 and sum(labels) >= 0.9 * len(labels):
            candidates[tokens] = (
                sum(labels) / len(train_samples),
                sum(labels) / len(labels),
            )
    minimal_rules = [
        tokens
        for tokens in candidates
        if not any(tokens - {t} in candidates for t in tokens)
    ]
    expected = [
        (sorted(f"path:{t}" for t in tokens), *candidates[tokens])
        for tokens in minimal_rules
    ]
    assert len(minimal_rules) == 2 and collect_sorted(
        rules_df, "tokens", "support", "confidence"
    ) == sorted(expected)

    test_samples = [set(rng.sample(vocabulary, rng.randint(1, 7))) for _ in range(100)]
    test_urls = [
        *(make_url(1000 + i, words) for i, words in enumerate(test_samples)),
        "http://a.org/fr/free-prize",
    ]
    classified_df = urls.classify_urls(
        pages(spark, enumerate(test_urls)), URL_LIST, rules_df
    )
    predictions = [
        verdict == "block"
        for _, verdict in collect_sorted(classified_df, "page_id", "verdict")
    ]
    assert predictions == [*map(is_spam, test_samples), False]


def test_many_always_cooccurring_tokens_produce_one_rule(spark):
    path = "/".join(a + b for a in "abcdefg" for b in "abcdefg")
    rows = [(f"http://spam.test/{path}/{i}", True) for i in range(30)]
    rows += [(f"http://fine.test/{i}", False) for i in range(30)]
    (rule,) = urls.mine_rules(make_labelled_urls_df(spark, rows)).collect()
    assert len(rule.tokens) == 50 and rule.confidence == 1

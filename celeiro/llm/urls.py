"""URL filtering with a curated allow/block list, falling back to mined association rules.

The list only covers sites that have been reviewed manually. FP-growth finds the combinations of URL
tokens associated with blocked labels, and the resulting rules generalize those labels to unseen
URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celeiro.llm.corpus import lower_ascii, checkpoint_and_release_shuffles
from celeiro.operators.relational import lookup_side, splittable

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_RULES_SCHEMA = (
    "tokens array<string>, key_token string, support double, confidence double"
)


class UrlListEntry(NamedTuple):
    """An allow/block list entry matching a host, its subdomains and the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return the distinct tokens of a URL's host, path and query, such as ``host:casino``."""

    def tokenize_part(prefix: str, group: int) -> Column:
        words = F.regexp_extract_all(
            lower_ascii(_extract_url_part(url, group)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def match_list_entry(
    host: Column, path: Column, entries: Sequence[UrlListEntry]
) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching entry, or null if none matches.

    Ties are broken by the longer host, then in favour of blocking.
    """
    sorted_entries = sorted(
        entries, key=lambda e: (-len(e.host + e.path), -len(e.host), e.verdict != BLOCK)
    )
    match_exprs = [
        F.when(
            ((host == entry.host) | host.endswith(f".{entry.host}"))
            & path.startswith(entry.path),
            F.struct(
                F.lit(entry.host + entry.path).alias("rule"),
                F.lit(entry.verdict).alias("verdict"),
            ),
        )
        for entry in sorted_entries
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def mine_rules(
    labelled_df: DataFrame,
    *,
    min_support: float = 0.001,
    min_count: int = 10,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Mine minimal sets of ``tokens`` that predict blocking from ``url`` and ``blocked`` columns.

    A rule's ``support`` is the fraction of labelled URLs that contain its tokens and are blocked;
    there must also be at least ``min_count`` such URLs. Its ``confidence`` is the blocked fraction
    of the URLs that contain its tokens. A rule is pruned if it still holds with one token removed.
    ``key_token`` is its least frequent token.

    Rows with nulls are dropped and URLs are deduplicated, with a URL treated as blocked if any of
    its rows is. The result is empty if there are too few blocked URLs.
    """
    urls_df = (
        labelled_df.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )
    urls_df = checkpoint_and_release_shuffles(
        urls_df.withColumn("tokens", tokenize_url(F.col("url")))
    )
    n_urls, n_blocked = urls_df.agg(F.count("*"), F.count_if("blocked")).first()
    min_blocked = max(min_count, min_support * n_urls, 1)
    if n_blocked < min_blocked:
        return urls_df.sparkSession.createDataFrame([], _RULES_SCHEMA)

    token_groups_df = lookup_side(_group_equivalent_tokens(urls_df, min_blocked))
    items_df = urls_df.select(
        "url", "blocked", F.explode_outer("tokens").alias("token")
    )
    items_df = items_df.join(
        token_groups_df.select("item"), F.col("token") == F.col("item"), "left"
    )
    label = F.when(F.col("blocked"), F.array(F.lit(BLOCK))).otherwise(F.array())
    transactions_df = items_df.groupBy("url", "blocked").agg(
        F.concat(F.collect_set("item"), label).alias("items")
    )

    # Spark rounds minSupport up to a count; subtract an epsilon so float error can't inflate it.
    fp_growth = FPGrowth(
        minSupport=(min_blocked - 1e-6) / n_urls, minConfidence=min_confidence
    )
    rules_df = fp_growth.fit(
        checkpoint_and_release_shuffles(transactions_df.select("items"))
    ).associationRules
    rules_df = rules_df.where(F.col("consequent")[0] == BLOCK)
    rules_df = checkpoint_and_release_shuffles(
        rules_df.select(
            F.sort_array("antecedent").alias("items"), "support", "confidence"
        )
    )
    return checkpoint_and_release_shuffles(
        _filter_minimal_rules(rules_df)
        .withColumn("item", F.explode("items"))
        .join(token_groups_df, "item")
        .groupBy("items", "support", "confidence")
        .agg(
            F.sort_array(F.flatten(F.collect_list("tokens"))).alias("tokens"),
            F.min(F.struct("n_urls", "item"))["item"].alias("key_token"),
        )
        .select("tokens", "key_token", "support", "confidence")
    )


def match_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the best matching rule's ``tokens`` and ``confidence`` for each distinct ``url``.

    The best rule is the one with the highest confidence; URLs that match no rule are omitted.
    Each rule's least frequent token is the join key, which limits the candidate rules per URL.
    """
    tokenized_df = (
        urls_df.select("url")
        .distinct()
        .withColumn("url_tokens", tokenize_url(F.col("url")))
    )
    return (
        tokenized_df.withColumn("key_token", F.explode("url_tokens"))
        .join(lookup_side(rules_df), "key_token")
        .where(F.size(F.array_except("tokens", "url_tokens")) == 0)
        .groupBy("url")
        .agg(F.max(F.struct("confidence", "support", "tokens")).alias("surest"))
        .select("url", "surest.tokens", "surest.confidence")
    )


def classify_urls(
    pages_df: DataFrame, entries: Sequence[UrlListEntry], rules_df: DataFrame
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matched list ``rule`` and ``verdict``.

    If no list entry matches, a page is blocked when it matches a mined rule. ``mined_rule`` and
    ``confidence`` report the highest-confidence match, even when the list overrides it.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Long URLs are
    not truncated. Duplicate rows and rows with a null id are preserved, and empty input produces
    empty output.
    """
    url = F.col("url")
    parsed_df = pages_df.select(
        "page_id",
        "url",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    entry = match_list_entry(F.col("host"), F.col("path"), entries)
    mined_verdict = F.when(F.col("tokens").isNull(), ALLOW).otherwise(BLOCK)
    return parsed_df.join(
        splittable(match_rules(pages_df, rules_df)), "url", "left"
    ).select(
        "page_id",
        "host",
        "path",
        entry["rule"].alias("rule"),
        F.coalesce(entry["verdict"], mined_verdict).alias("verdict"),
        F.array_join("tokens", " ").alias("mined_rule"),
        "confidence",
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def _group_equivalent_tokens(urls_df: DataFrame, min_blocked: float) -> DataFrame:
    """Return the frequent tokens, merging those with identical URL sets into a single ``item``.

    Otherwise a site whose URLs all share 40 tokens would produce 2 ** 40 frequent itemsets.
    """
    signature = F.bit_xor(F.xxhash64("url")).alias("signature")
    return (
        urls_df.withColumn("token", F.explode("tokens"))
        .groupBy("token")
        .agg(
            F.count("*").alias("n_urls"),
            F.count_if("blocked").alias("n_blocked"),
            signature,
        )
        .where(F.col("n_blocked") >= min_blocked)
        .groupBy("n_urls", "signature")
        .agg(F.min("token").alias("item"), F.collect_list("token").alias("tokens"))
    )


def _filter_minimal_rules(rules_df: DataFrame) -> DataFrame:
    """Drop redundant rules, i.e. those that still hold with one of their ``items`` removed."""
    subsets = F.transform("items", lambda item: F.array_remove("items", item))
    redundant_df = rules_df.select("items", F.explode(subsets).alias("fewer"))
    redundant_df = redundant_df.join(
        rules_df.select(F.col("items").alias("fewer")), "fewer", "left_semi"
    )
    return rules_df.join(redundant_df, "items", "left_anti")

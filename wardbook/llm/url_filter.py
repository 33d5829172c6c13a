"""URL filtering with explicit rules and association rules mined from labelled URLs.

Mining follows Liu, Hsu and Ma, "Integrating classification and association rule mining" (1998):
FP-growth finds the token itemsets that are frequent among blocked URLs, and those that rarely
occur in allowed URLs become rules. Applying rules needs no shuffle, so hot hosts cause no skew.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched, combinations, product
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from wardbook.llm.arrays import let
from wardbook.llm.cluster import (
    Batches,
    add_columns,
    column,
    rename_conflicting_columns,
    map_batches,
    store,
    temp_column_name,
)
from wardbook.session import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"\A[0-9]++(?:\.[0-9]++){3}|\p{L}[\p{L}\p{N}]*"
_ITEMSET_BATCH_SIZE = 2**16

Tokens = tuple[str, ...]


class ExplicitRule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


class MinedRule(NamedTuple):
    """An association rule that blocks URLs containing all of `tokens`.

    `support` is the number of matching labelled URLs that were blocked, and `confidence` is their
    fraction of all matching labelled URLs.
    """

    tokens: Tokens
    support: int
    confidence: float


class _ItemsetCoverage(NamedTuple):
    """Blocked count, total count and fingerprint of the labelled URLs containing an itemset."""

    support: int
    urls: int
    digest: int


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing ASCII letters.

    Returns an empty string if there is no host.
    """
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the host up to `?` or `#`; empty if the URL is null or lacks `://`."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct lowercase tokens, prefixed with their component, e.g. `path:news`.

    Purely numeric tokens are skipped, but an IP address counts as one token.
    """

    def tokenize(component: str, group: int) -> Column:
        tokens = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(_TOKEN_PATTERN), 0
        )
        return transform(tokens, lambda token: concat(lit(f"{component}:"), token))

    return array_distinct(
        concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def match_explicit_rule(url: Column, stated: Sequence[ExplicitRule]) -> Column:
    """Return the longest matching `rule` and its `verdict` as a struct. Block rules win ties."""

    def find_longest_match(parts: Column) -> Column:
        candidates = [lit(None).cast("struct<rule: string, verdict: string>")]
        for rule in sorted(
            stated, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK)
        ):
            is_match = parts[0].endswith(f".{rule.host.lower()}") & parts[1].startswith(
                rule.path
            )
            name = lit(rule.host + rule.path)
            verdict = lit(rule.verdict)
            candidates.append(
                when(is_match, struct(name.alias("rule"), verdict.alias("verdict")))
            )
        return coalesce(*candidates)

    return let(
        array(concat(lit("."), url_host(url)), url_path(url)), find_longest_match
    )


def mine_rules(
    labelled: DataFrame,
    url_column: str = "url",
    label_column: str = "blocked",
    min_support: float = 0.005,
    min_count: int = 10,
    min_confidence: float = 0.8,
    max_rule_tokens: int = 3,
    basket_tokens: int = 10,
) -> list[MinedRule]:
    """Mine block rules from URLs with a boolean label, ordered by descending confidence.

    A rule has up to `max_rule_tokens` tokens. It must match at least a `min_support` fraction of
    the blocked URLs and at least `min_count` of them, reach `min_confidence` over all labelled
    URLs, and have higher confidence than every rule it extends. Rows with a null label are
    ignored. If there are no blocked URLs, no rules are returned.

    FP-growth enumerates every subset of a frequent basket, so it only runs on URLs with up to
    `basket_tokens` frequent tokens. Longer URLs are mined level-wise with Apriori. This split only
    affects performance: every rule is still found and evaluated on all URLs. The number of
    frequent itemsets is bounded by the itemsets per URL divided by `min_support`, regardless of
    the number of URLs.
    """
    label = column(label_column).cast("boolean").alias("blocked")
    urls = labelled.select(
        array_sort(url_tokens(column(url_column))).alias("tokens"), label
    )
    baskets = urls.filter(col("blocked").isNotNull()).groupBy("tokens")
    baskets = baskets.agg(
        count("*").alias("urls"), count_if("blocked").alias("support")
    )
    baskets = store(baskets.withColumn("digest", xxhash64("tokens")), "baskets")
    n_blocked = baskets.agg(F.sum("support")).first()[0] or 0
    threshold = max(min_support * n_blocked, min_count, 1)
    if n_blocked < threshold:
        return []

    coverage = {
        (token,): stats
        for token, stats in _compute_coverage(baskets, "tokens", threshold).items()
    }

    def update_coverage(candidates: Sequence[Tokens]) -> None:
        if itemsets := sorted(set(candidates) - coverage.keys()):
            frequent = _compute_coverage(
                _with_matches(baskets, col("tokens"), itemsets, "sets"),
                "sets",
                threshold,
            )
            coverage.update(
                {itemsets[set_id]: stats for set_id, stats in frequent.items()}
            )

    examples = _keep_frequent_tokens(
        urls.filter(col("blocked")), {token for (token,) in coverage}
    )
    is_long = F.size("items") > basket_tokens
    n_long = examples.filter(is_long).count()
    # A frequent itemset occurs in more than `slack` long URLs or in at least `threshold - slack`
    # short ones.
    slack = min(n_long, threshold / 2)
    update_coverage(
        _mine_fp_growth_itemsets(
            examples.filter(~is_long),
            n_blocked - n_long,
            threshold - slack,
            max_rule_tokens,
        )
    )
    if n_long > slack:
        for size in range(1, max_rule_tokens):
            update_coverage(
                _extend_itemsets(examples.filter(is_long), coverage, size, slack)
            )
    rules = [
        MinedRule(tokens, c.support, c.support / c.urls)
        for tokens, c in coverage.items()
    ]
    return _prune_rules([rule for rule in rules if rule.confidence >= min_confidence])


def filter_urls(
    pages: DataFrame,
    stated: Sequence[ExplicitRule] = (),
    mined: Sequence[MinedRule] = (),
    url_column: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `mined_rule` and `verdict` columns to every row.

    `rule` is the host and path of the longest matching explicit rule, with block rules winning
    ties. `mined_rule` lists the tokens of the first matching mined rule. An explicit rule's
    verdict takes precedence. Otherwise the verdict is `block` if a mined rule matches and `allow`
    if none does.

    A URL that is null or lacks `://` has an empty host and path, matches no rule and is allowed.
    URLs are never truncated, and empty input gives empty output. Conflicting columns are preserved
    as described in `rename_conflicting_columns`.
    """
    url, (matches_col, first_match_col, parsed_col) = column(url_column), (
        temp_column_name() for _ in range(3)
    )
    annotated = _with_matches(
        pages,
        url_tokens(url),
        [rule.tokens for rule in mined],
        matches_col,
        first_match_col,
    )
    parts = url_host(url).alias("host"), url_path(url).alias("path")
    annotated = annotated.withColumn(
        parsed_col, struct(*parts, match_explicit_rule(url, stated).alias("stated"))
    )
    mined_verdict = when(col(first_match_col).isNull(), ALLOW).otherwise(BLOCK)
    new_columns = {
        "host": col(f"{parsed_col}.host"),
        "path": col(f"{parsed_col}.path"),
        "rule": col(f"{parsed_col}.stated.rule"),
        "mined_rule": col(first_match_col),
        "verdict": coalesce(f"{parsed_col}.stated.verdict", mined_verdict),
    }
    return (
        rename_conflicting_columns(annotated, new_columns)
        .withColumns(new_columns)
        .drop(matches_col, first_match_col, parsed_col)
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _compute_coverage(baskets: DataFrame, keys_column: str, min_count: float) -> dict:
    """Return the coverage of each `keys_column` element in at least `min_count` blocked URLs."""
    exploded = baskets.select(
        explode(keys_column).alias("key"), "support", "urls", "digest"
    )
    aggregates = F.sum("support").alias("support"), F.sum("urls"), bit_xor("digest")
    frequent = (
        exploded.groupBy("key").agg(*aggregates).filter(col("support") >= min_count)
    )
    return {key: _ItemsetCoverage(*stats) for key, *stats in frequent.collect()}


def _keep_frequent_tokens(urls: DataFrame, frequent_tokens: set[str]) -> DataFrame:
    """Materialize each URL's frequent tokens as an `items` column."""
    broadcast_tokens = urls.sparkSession.sparkContext.broadcast(frequent_tokens)

    def filter_tokens(token_lists: pa.Array) -> Sequence:
        return [
            [
                sorted(broadcast_tokens.value.intersection(tokens))
                for tokens in token_lists.to_pylist()
            ]
        ]

    baskets = add_columns(urls, filter_tokens, [col("tokens")], "items array<string>")
    return store(baskets.select("items"), "examples")


def _mine_fp_growth_itemsets(
    examples: DataFrame, n_examples: int, min_count: float, max_size: int
) -> list[Tokens]:
    """Run FP-growth to find itemsets of up to `max_size` tokens in at least `min_count` rows."""
    if n_examples < min_count:
        return []
    # The epsilon stops floating-point rounding from raising the minimum count by one.
    min_support = min_count / n_examples * (1 - 1e-12)
    n_partitions = get_shuffle_partitions(examples.sparkSession)
    frequent = (
        FPGrowth(minSupport=min_support, numPartitions=n_partitions)
        .fit(examples)
        .freqItemsets
    )
    itemsets = frequent.filter(F.size("items") <= max_size).select(array_sort("items"))
    return [tuple(tokens) for (tokens,) in itemsets.collect()]


def _extend_itemsets(
    examples: DataFrame,
    coverage: dict[Tokens, _ItemsetCoverage],
    size: int,
    threshold: float,
) -> list[Tokens]:
    """Join pairs of frequent `size`-token itemsets, keeping unions in more than `threshold` rows.

    This is one Apriori step (Agrawal and Srikant, 1994). It prunes candidates that cannot have
    higher confidence than their subsets: extensions of a rule with 100% confidence, and unions of
    itemsets with identical coverage.
    """
    base_itemsets = {
        s: c for s, c in coverage.items() if len(s) == size and c.support < c.urls
    }
    broadcast_itemsets = examples.sparkSession.sparkContext.broadcast(
        (_InvertedIndex(list(base_itemsets)), base_itemsets)
    )

    def generate_candidates(tokens: list[str]) -> Iterator[list[str]]:
        index, base_coverage = broadcast_itemsets.value
        suffixes_by_prefix = defaultdict(lambda: defaultdict(list))
        for itemset in map(index.sets.__getitem__, index.matches(set(tokens))):
            suffixes_by_prefix[itemset[:-1]][base_coverage[itemset]].append(itemset[-1])
        for prefix, suffixes_by_coverage in suffixes_by_prefix.items():
            for suffix_groups in combinations(suffixes_by_coverage.values(), 2):
                yield from (
                    [*prefix, *sorted(pair)] for pair in product(*suffix_groups)
                )

    def emit_candidates(batches: Batches) -> Iterator[Sequence]:
        rows = (row for batch in batches for row in batch.to_pylist())
        candidate_rows = (
            (tokens, row["count"])
            for row in rows
            for tokens in generate_candidates(row["items"])
        )
        return (
            list(zip(*chunk)) for chunk in batched(candidate_rows, _ITEMSET_BATCH_SIZE)
        )

    candidates = map_batches(
        examples.groupBy("items").count(),
        emit_candidates,
        "items array<string>, n bigint",
    )
    frequent = (
        candidates.groupBy("items")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") > threshold)
    )
    return [tuple(tokens) for tokens, _ in frequent.collect()]


def _with_matches(
    df: DataFrame,
    tokens: Column,
    token_sets: Sequence[Tokens],
    matches_column: str,
    first_match_column: str = "first_match",
) -> DataFrame:
    """Add the indices of the token sets contained in each row's tokens, and the first such set."""
    index = df.sparkSession.sparkContext.broadcast(_InvertedIndex(token_sets))

    def match_batch(token_lists: pa.Array) -> Sequence:
        matches = [
            index.value.matches(set(tokens)) for tokens in token_lists.to_pylist()
        ]
        return matches, [
            index.value.sets[set_ids[0]] if set_ids else None for set_ids in matches
        ]

    return add_columns(
        df,
        match_batch,
        [tokens],
        f"{matches_column} array<int>, {first_match_column} array<string>",
    )


class _InvertedIndex:
    """Token sets indexed by their rarest token, so each URL is checked against few candidates."""

    def __init__(self, token_sets: Sequence[Tokens]):
        self.sets = list(token_sets)
        self._postings = defaultdict(list)
        frequencies = Counter(token for tokens in token_sets for token in tokens)
        for set_id, tokens in enumerate(token_sets):
            self._postings[min(tokens, key=frequencies.get)].append(set_id)

    def matches(self, tokens: set[str]) -> list[int]:
        candidates = (
            set_id for token in tokens for set_id in self._postings.get(token, ())
        )
        return sorted(
            set_id for set_id in candidates if tokens.issuperset(self.sets[set_id])
        )


def _prune_rules(rules: list[MinedRule]) -> list[MinedRule]:
    confidence = {rule.tokens: rule.confidence for rule in rules}

    def improves_confidence(rule: MinedRule) -> bool:
        subsets = (
            subset
            for n in range(1, len(rule.tokens))
            for subset in combinations(rule.tokens, n)
        )
        return all(confidence.get(subset, 0) < rule.confidence for subset in subsets)

    non_redundant = filter(improves_confidence, rules)
    return sorted(
        non_redundant, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )

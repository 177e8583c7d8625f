"""Allow or block URLs using rules and gradient-boosted trees trained on lexical features.

Spark ML fits the trees on a bounded sample. They are then compiled to one SQL expression, so
features, rules and scores are all computed with Spark SQL functions.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_distinct,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from wattledger.llm.frames import let, null_to_empty, sample_by_hash
from wattledger.operators.joins import broadcast_if_small
from wattledger.scratch import checkpoint

ALLOW, BLOCK = "allow", "block"
MAX_TRAINING_URLS = 100_000

# Words that mark a host as gambling, adult, pharmacy, loan or piracy spam.
SPAM_TERMS = (
    "casino",
    "poker",
    "betting",
    "jackpot",
    "lottery",
    "slots",
    "porn",
    "xxx",
    "escort",
    "adult",
    "pills",
    "viagra",
    "cialis",
    "payday",
    "loans",
    "warez",
    "keygen",
    "torrent",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
# Pseudo-count that smooths a suffix's block rate towards the global rate to stabilize rare suffixes.
_SUFFIX_PRIOR_URLS = 20
_SUFFIXES = ("host_suffix", "path_suffix")


class UrlRule(NamedTuple):
    """An allow or block rule matching a host, its subdomains and the path prefix `path`."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def extract_host(url: Column | str) -> Column:
    """Extract the host between the first `://` and the next `/`, `?` or `#`, lowercasing A-Z.

    Returns an empty string if there is no `://`.
    """
    return translate(
        regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1), _UPPER, _LOWER
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path up to `?` or `#`, or an empty string if there is no `://`."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def has_spam_host(url: Column | str, terms: Sequence[str] = SPAM_TERMS) -> Column:
    """Check whether any word in the host is in `terms`, as a weak label for unlabelled URLs."""
    return arrays_overlap(
        split(extract_host(url), "[^a-z]+"), lit(list(terms)).cast("array<string>")
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching `rule` and its `verdict`. Ties prefer the longer host, then block."""
    host, path = col("host"), col("path")
    best_match = when(lit(False), lit(None).cast("struct<rule string, verdict string>"))
    for rule in sorted(
        rules, key=lambda r: (-len(str(r)), -len(r.host), r.verdict == ALLOW)
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        outcome = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(is_match, outcome)
    return best_match


def entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a text's characters, in bits."""

    def compute_entropy(value: Column) -> Column:
        def add_entropy_term(acc: Column, character: Column) -> Column:
            probability = 1 - length(replace(value, character)) / length(value)
            return acc - probability * log2(probability)

        characters = array_remove(array_distinct(split(value, "")), "")
        return aggregate(characters, lit(0.0), add_entropy_term)

    return let(text, compute_entropy)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Build the model's lexical feature columns for a URL, excluding suffix statistics."""

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    features = {}
    for name, text in {"url": url, "host": host, "path": path}.items():
        features[f"{name}_length"] = length(text)
        features[f"{name}_digit_ratio"] = count_matches(text, "[0-9]") / greatest(
            length(text), lit(1)
        )
        features[f"{name}_hyphens"] = count_matches(text, "-")
        features[f"{name}_entropy"] = entropy(text)
    return features | {
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "parameters": count_matches(query, "[^&]+"),
        "query_length": length(query),
        "escapes": count_matches(url, "[%@]"),
    }


def _parse_urls(
    df: DataFrame, url_column: str, passthrough_column: Column
) -> DataFrame:
    host = extract_host(url_column)
    path = extract_path(url_column)
    return df.select(
        passthrough_column,
        null_to_empty(url_column).alias("url"),
        host.alias("host"),
        path.alias("path"),
        substring_index(host, ".", -1).alias("host_suffix"),
        lower(regexp_extract(path, r"\.(\w{1,8})\z", 1)).alias("path_suffix"),
    )


def _suffix_statistics(
    labelled: DataFrame, suffix: str, total: int, base_rate: float
) -> DataFrame:
    smoothed = (F.sum("label") + _SUFFIX_PRIOR_URLS * base_rate) / (
        F.count("*") + _SUFFIX_PRIOR_URLS
    )
    statistics = labelled.groupBy(suffix).agg(
        (F.count("*") / max(total, 1)).alias(f"{suffix}_share"),
        (smoothed - base_rate).alias(f"{suffix}_excess_rate"),
    )
    return broadcast_if_small(checkpoint(statistics))


def _with_features(
    parsed: DataFrame, suffix_statistics: dict[str, DataFrame]
) -> DataFrame:
    features = list(lexical_features(col("url"), col("host"), col("path")).values())
    for suffix, statistics in suffix_statistics.items():
        parsed = parsed.join(statistics, suffix, "left")
        features += [col(name) for name in statistics.columns if name != suffix]
    numeric_features = [
        coalesce(feature.cast("double"), lit(0.0)) for feature in features
    ]
    return parsed.withColumn("features", array(*numeric_features))


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the lines of a Spark ML tree's debug string to SQL over the feature array `x`."""
    line = next(lines).strip()
    if leaf := re.fullmatch(r"Predict: (.+)", line):
        return f"{leaf[1]}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (.+)\)", line).groups()
    left = _tree_to_sql(lines)
    _ = next(lines)
    right = _tree_to_sql(lines)
    return f"IF(x[{feature}] <= {threshold}D, {left}, {right})"


def probability_sql(model) -> str:
    """Compile a fitted GBT model to SQL that computes the class 1 probability from `features`."""
    terms = [
        f"{weight}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(model.trees, model.treeWeights)
    ]
    return (
        f"transform(array(features), x -> 1 / (1 + exp(-2 * ({' + '.join(terms)}))))[0]"
    )


@dataclass(frozen=True)
class UrlModel:
    """A trained URL classifier: host and path suffix statistics, and the trees compiled to SQL."""

    suffix_statistics: dict[str, DataFrame]
    probability_sql: str


def train_url_model(
    urls: DataFrame,
    is_blocked: Column,
    url_column: str = "url",
    num_trees: int = 20,
    max_depth: int = 4,
    max_training_urls: int = MAX_TRAINING_URLS,
) -> UrlModel:
    """Train a model to predict `is_blocked` from URL features, skipping null URLs and labels.

    Suffix statistics cover all labelled rows. The trees are fitted on at most `max_training_urls`
    distinct rows, sampled by hash, half from each class. With only one class the model always
    predicts that class, and with no rows it allows everything.
    """
    label = when(col(url_column).isNotNull(), is_blocked.cast("int")).alias("label")
    labelled = _parse_urls(urls, url_column, label).filter("label IS NOT NULL")
    distinct_counts = [
        approx_count_distinct(when(col("label") == n, col("url"))) for n in (0, 1)
    ]
    total, num_blocked, *class_sizes = labelled.agg(
        F.count("*"), count_if(col("label") == 1), *distinct_counts
    ).first()
    base_rate = num_blocked / max(total, 1)
    statistics = {
        suffix: _suffix_statistics(labelled, suffix, total, base_rate)
        for suffix in _SUFFIXES
    }
    if num_blocked in (0, total):
        return UrlModel(statistics, f"{base_rate}D")

    allowed_sample, blocked_sample = (
        sample_by_hash(
            labelled.filter(col("label") == value), max_training_urls // 2, count
        )
        for value, count in enumerate(class_sizes)
    )
    examples = _with_features(allowed_sample.union(blocked_sample), statistics)
    examples = checkpoint(
        examples.select("label", array_to_vector("features").alias("features"))
    )
    gbt_model = GBTClassifier(maxIter=num_trees, maxDepth=max_depth, seed=42).fit(
        examples
    )
    return UrlModel(statistics, probability_sql(gbt_model))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    url_column: str = "url",
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add or overwrite the `host`, `path`, `rule`, `verdict` and `block_probability` columns.

    The longest matching rule determines the verdict. If none matches, `rule` is null and the
    model's prediction is used. Rows are classified independently, so duplicates get the same
    verdict. A null URL is treated as empty, and any URL without `://` has an empty host and path.
    """
    parsed = _parse_urls(pages, url_column, struct("*").alias("row"))
    scored = _with_features(parsed, model.suffix_statistics).withColumns(
        {
            "match": _longest_matching_rule(rules),
            "probability": expr(model.probability_sql),
        }
    )
    model_verdict = when(col("probability") > block_threshold, BLOCK).otherwise(ALLOW)
    classified_row = (
        col("row")
        .withField("host", col("host"))
        .withField("path", col("path"))
        .withField("rule", col("match.rule"))
        .withField("verdict", coalesce("match.verdict", model_verdict))
        .withField("block_probability", col("probability"))
    )
    return scored.select(classified_row.alias("row")).select("row.*")

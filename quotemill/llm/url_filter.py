"""Allow or block URLs using rules, falling back to gradient-boosted trees on lexical features.

Parsing, rules, features and trees are all column expressions. Small suffix count tables are inlined in the query
plan, so classification takes a single scan with no shuffle. Larger tables are joined instead.

The host runs from the first `://` to the next `/`, `?`, `#` or the end of the URL, with A-Z lowercased. The path
continues to the next `?`, `#` or the end. Both are empty if the URL is null or has no `://`.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    from_json,
    greatest,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import MapType

from quotemill.functions.binding import let
from quotemill.llm.boosting import BoostedTrees, BoostingConfig, fit_boosted_trees
from quotemill.llm.frames import hash_sample
from quotemill.llm.texts import ascii_lower
from quotemill.operators.groups import salted_join
from quotemill.schemas import TEXT
from quotemill.workspace import materialize

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Pseudocount used to smooth each suffix's block rate towards the overall block rate.
_SMOOTHING_URLS = 20
_FOLDS = 5


@dataclass(frozen=True)
class UrlRule:
    """A rule that assigns `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}")


@dataclass(frozen=True)
class SuffixCounts:
    """Total and blocked counts of labelled URLs by suffix and fold, for one suffix type.

    `table` is materialized in the shared directory and holds every `suffix` with its `counts`. If the table is
    small, `inlined` holds the same data as a JSON object.
    """

    table: DataFrame
    inlined: str | None

    @classmethod
    def of(
        cls, labelled: DataFrame, suffix: Column, max_inlined: int
    ) -> "SuffixCounts":
        fold_filters = [col("fold") == fold for fold in range(_FOLDS)]
        total = array(*map(count_if, fold_filters)).alias("seen")
        blocked = array(
            *(count_if(in_fold & col("blocked")) for in_fold in fold_filters)
        ).alias("blocked")
        suffix_counts = labelled.groupBy(suffix.alias("suffix")).agg(
            struct(total, blocked).alias("counts")
        )
        table = materialize(suffix_counts, "suffix-counts")
        first_rows = {
            name: counts.asDict() for name, counts in table.take(max_inlined + 1)
        }
        return cls(
            table, json.dumps(first_rows) if len(first_rows) <= max_inlined else None
        )

    def attach(self, urls: DataFrame, suffix: Column, output_col: str) -> DataFrame:
        """Add the counts for each URL's `suffix` as `output_col`, or null if no labelled URL had that suffix."""
        if self.inlined is None:
            keyed_urls = urls.withColumn("suffix", suffix)
            table = self.table.withColumnRenamed("counts", output_col)
            return salted_join(keyed_urls, table, "suffix", "left").drop("suffix")
        counts = from_json(
            lit(self.inlined), MapType(TEXT, self.table.schema["counts"].dataType)
        )
        return urls.withColumn(output_col, try_element_at(counts, suffix))


@dataclass(frozen=True)
class SuffixStatistics:
    """Counts for each suffix type, and the overall block rate of the labelled URLs."""

    kinds: tuple[SuffixCounts, ...]
    blocked_share: float


@dataclass(frozen=True)
class UrlModel:
    suffixes: SuffixStatistics
    trees: BoostedTrees


def parse_url_parts(url: Column) -> Column:
    """Parse a URL into a struct with non-null `url`, `host`, `path` and `query` fields."""
    url = coalesce(url, lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return struct(
        url.alias("url"),
        let(host, ascii_lower).alias("host"),
        path.alias("path"),
        query.alias("query"),
    )


def extract_lexical_features(parts: Column) -> dict[str, Column]:
    """Return the label-independent features of a struct from `parse_url_parts`."""
    url, host, path, query = (parts[name] for name in ("url", "host", "path", "query"))
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_depth": _count_matches(host, "[^.]+"),
        "host_hyphens": _count_matches(host, "-"),
        "path_depth": _count_matches(path, "[^/]+"),
        "digit_ratio": _count_matches(url, "[0-9]") / greatest(F.length(url), lit(1)),
        "host_digit_ratio": _count_matches(host, "[0-9]")
        / greatest(F.length(host), lit(1)),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": _count_matches(query, "[^&]+"),
        "valued_parameters": _count_matches(query, "=[^&]+"),
    }


def fit_url_model(
    labelled: DataFrame,
    config: BoostingConfig = BoostingConfig(),
    max_examples: int = 20_000,
    max_inlined: int = 500,
) -> UrlModel:
    """Fit a model on the `url` and boolean `blocked` columns of `labelled`, ignoring rows where either is null.

    Suffixes are counted over all rows. `max_inlined` selects the lookup strategy and does not affect scores. The
    trees are fitted on a sample of at most `max_examples` distinct rows. Each example uses out-of-fold counts to
    prevent target leakage through rare suffixes.
    """
    valid_urls = materialize(
        labelled.select("url", col("blocked").cast("boolean")).dropna(), "labelled-urls"
    )
    fold = pmod(xxhash64("url"), lit(_FOLDS)).cast("int")
    parsed_cols = [
        col("blocked"),
        parse_url_parts(col("url")).alias("parts"),
        fold.alias("fold"),
    ]
    suffix_counts = tuple(
        SuffixCounts.of(valid_urls.select(parsed_cols), suffix, max_inlined)
        for suffix in _extract_suffixes(col("parts"))
    )
    stats = SuffixStatistics(
        suffix_counts, valid_urls.agg(avg(col("blocked").cast("int"))).first()[0] or 0.0
    )
    sample = materialize(
        hash_sample(valid_urls, max_examples).select(parsed_cols), "url-examples"
    )
    examples = sorted(
        _with_features(sample, stats, col("fold"))
        .select("features", "blocked")
        .collect()
    )
    features, labels = (
        np.array([row[name] for row in examples], float)
        for name in ("features", "blocked")
    )
    return UrlModel(stats, fit_boosted_trees(features, labels, config))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each `url` in `pages`, adding `host`, `path`, the matching `rule`, `verdict` and `block_score`.

    The longest matching rule takes precedence, with ties going to block rules. If no rule matches, a URL is blocked
    when its score exceeds `threshold`. Null URLs are treated as empty. A model fitted without labels scores 0.5.
    Rows are classified independently, including duplicates.
    """
    parts = col("parts")
    rule_match = col("fit")
    score = col("score")
    parsed = pages.select(
        struct("*").alias("row"), parse_url_parts(col("url")).alias("parts")
    )
    scored = _with_features(parsed, model.suffixes).withColumns(
        {
            "fit": _match_longest_rule(parts, rules),
            "score": let(col("features"), model.trees.probability),
        }
    )
    row = (
        col("row")
        .withField("host", parts["host"])
        .withField("path", parts["path"])
        .withField("rule", rule_match["rule"])
        .withField(
            "verdict",
            coalesce(
                rule_match["verdict"], when(score > threshold, BLOCK).otherwise(ALLOW)
            ),
        )
        .withField("block_score", score)
    )
    return scored.select(row.alias("row")).select("row.*")


def _match_longest_rule(parts: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the `rule` and `verdict` of the longest matching rule, or null if none match."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    )
    dotted_host = concat(lit("."), parts["host"])
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & parts["path"].startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    ]
    return coalesce(*matches, lit(None).cast("struct<rule:string,verdict:string>"))


def _extract_suffixes(parts: Column) -> list[Column]:
    """Return the top-level domain, the host's last two labels, and the path's file extension."""
    file_name = substring_index(parts["path"], "/", -1)
    extension = when(
        file_name.contains("."), substring_index(file_name, ".", -1)
    ).otherwise("")
    return [
        substring_index(parts["host"], ".", -1),
        substring_index(parts["host"], ".", -2),
        extension,
    ]


def _with_features(
    urls: DataFrame, stats: SuffixStatistics, held_out_fold: Column | None = None
) -> DataFrame:
    """Add a `features` array computed from `parts`, excluding `held_out_fold` from the suffix counts.

    The array holds the lexical features, followed by the frequency and smoothed block rate for each suffix type.
    """
    parts = col("parts")
    features = list(extract_lexical_features(parts).values())
    for index, (suffix_counts, suffix) in enumerate(
        zip(stats.kinds, _extract_suffixes(parts), strict=True)
    ):
        counts_col = f"counts{index}"
        urls = suffix_counts.attach(urls, suffix, counts_col)
        total, blocked = (
            _sum_over_folds(col(counts_col)[field], held_out_fold)
            for field in ("seen", "blocked")
        )
        features += [
            total,
            (blocked + _SMOOTHING_URLS * stats.blocked_share)
            / (total + _SMOOTHING_URLS),
        ]
    return urls.withColumn(
        "features", array(*(feature.cast("double") for feature in features))
    )


def _sum_over_folds(fold_counts: Column, held_out_fold: Column | None) -> Column:
    """Sum the per-fold counts, extrapolating from the other folds if one is held out. Return 0 for null counts."""
    total = sum(fold_counts[fold] for fold in range(_FOLDS))
    if held_out_fold is not None:
        total = (total - fold_counts[held_out_fold]) * _FOLDS / (_FOLDS - 1)
    return coalesce(total, lit(0))


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character, using run lengths in the sorted text as character counts."""
    runs = regexp_extract_all(
        array_join(sort_array(split(text, "")), ""), lit(r"(?s)(.)\1*+"), 0
    )
    char_counts = transform(runs, lambda run: F.length(run))
    weighted_sum = aggregate(
        char_counts, lit(0.0), lambda acc, count: acc + count * log2(count)
    )
    length = greatest(F.length(text), lit(1))
    return log2(length) - weighted_sum / length

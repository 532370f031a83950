"""All test URLs are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from quotemill.llm.boosting import fit_boosted_trees
from quotemill.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    extract_lexical_features,
    parse_url_parts,
)
from tests.llm.support import (
    get_executed_plan,
    create_df,
    conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(ALLOW, "tied.test"),
    UrlRule(BLOCK, "tied.test"),
]


def generate_labelled_urls(rng, count):
    """Yield (url, blocked) pairs. Blocked URLs have a random hex host, a rare suffix or many query parameters."""
    for _ in range(count):
        anomaly = rng.choice([None, None, None, "host", "suffix", "query"])
        host = (
            f"{rng.getrandbits(64):x}" if anomaly == "host" else generate_text(rng, 1)
        )
        suffix = "bad" if anomaly == "suffix" else rng.choice(["one", "two"])
        query = "&".join(
            f"{generate_text(rng, 1)}=1"
            for _ in range(rng.randrange(3) + 5 * (anomaly == "query"))
        )
        yield f"https://{host}.example.{suffix}/{generate_text(rng, 3).replace(' ', '/')}?{query}", anomaly is not None


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(create_df(spark, LABELLED_URL_SCHEMA, []))


def test_boosted_trees_learn_xor_feature_interaction(spark):
    features = np.random.default_rng(16).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    model = fit_boosted_trees(features[:2000], labels[:2000].astype(float))
    held_out_df = create_df(
        spark, "a double, b double, c double", features[2000:].tolist()
    )
    probabilities = np.array(
        held_out_df.select(model.probability(list(map(col, "abc")))).collect()
    )[:, 0]
    assert np.mean((probabilities > 0.5) == labels[2000:]) > 0.97


def test_classifies_held_out_urls_without_udfs_or_shuffles(spark):
    rng = random.Random(17)
    examples = [
        *generate_labelled_urls(rng, 3000),
        (None, True),
        ("http://unlabelled.test/", None),
    ]
    model = fit_url_model(
        with_conflicting_columns(
            create_df(spark, LABELLED_URL_SCHEMA, examples), "parts"
        ),
        max_examples=1500,
    )
    classified_df = classify_urls(
        create_df(
            spark, LABELLED_URL_SCHEMA, generate_labelled_urls(rng, 500)
        ).coalesce(1),
        model,
    )
    assert (
        np.mean(
            [(row.verdict == BLOCK) == row.blocked for row in classified_df.collect()]
        )
        > 0.98
    )
    assert not re.search(
        "Exchange|Python|Arrow|Pandas", get_executed_plan(classified_df)
    )


def test_extracts_expected_lexical_features(spark):
    url = "http://a-1.b2.test/x//😀😀.html?p=1&q=&r#s=3"
    features = extract_lexical_features(parse_url_parts(lit(url)))
    char_probabilities = [count / len(url) for count in Counter(url).values()]
    assert spark.range(1).withColumns(features).drop(
        "id"
    ).first().asDict() == pytest.approx(
        {
            "length": 42,
            "host_length": 11,
            "host_depth": 3,
            "host_hyphens": 1,
            "path_depth": 2,
            "digit_ratio": 4 / 42,
            "host_digit_ratio": 2 / 11,
            "entropy": -sum(p * math.log2(p) for p in char_probabilities),
            "host_entropy": math.log2(11) - 4 / 11,
            "parameters": 3,
            "valued_parameters": 1,
        }
    )


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark, untrained):
    long_path = "/" + "aé" * 100_000
    expected = [
        (
            "http://M.Example.COM/en/a?b#c",
            "m.example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://x.www.example.com/en/",
            "x.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", ALLOW),
        ("http://example.com?to=http://a.com/", "example.com", "", None, ALLOW),
        ("x://É.com:80/\n", "É.com:80", "/\n", None, ALLOW),
        *[("://tied.test/", "tied.test", "/", "tied.test/", BLOCK)] * 2,
        (f"http://a.com{long_path}", "a.com", long_path, "com/", ALLOW),
        *((url, "", "", None, ALLOW) for url in ("example.com/en/", "", None)),
    ]
    urls_df = with_conflicting_columns(
        create_df(spark, "url string", [row[:1] for row in expected]), "Host", "score"
    )
    actual = collect_rows(classify_urls(urls_df, untrained, RULES))
    assert [
        tuple(map(row.get, ("url", "host", "path", "rule", "verdict")))
        for row in actual
    ] == expected
    assert {(row["block_score"], row["score"]) for row in actual} == {(0.5, "mine")}
    assert conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark, untrained):
    assert classify_urls(create_df(spark, "url string", []), untrained).collect() == []


def test_inlined_and_joined_lookups_match_and_cover_all_suffixes(spark):
    rng = random.Random(19)
    blocked_by_host = {
        f"site{index:04d}.test": rng.random() < 0.5 for index in range(700)
    }
    examples = [
        (f"http://{host}/{page:02d}", blocked)
        for host, blocked in blocked_by_host.items()
        for page in range(12)
    ]
    held_out_df = create_df(
        spark,
        LABELLED_URL_SCHEMA,
        [(f"http://{host}/99", blocked) for host, blocked in blocked_by_host.items()],
    )
    inlined_rows, joined_rows = (
        sorted(
            classify_urls(
                held_out_df,
                fit_url_model(
                    create_df(spark, LABELLED_URL_SCHEMA, examples), max_inlined=limit
                ),
            ).collect()
        )
        for limit in (700, 0)
    )
    assert inlined_rows == joined_rows
    assert {row.host: row.verdict == BLOCK for row in joined_rows} == blocked_by_host

"""All test texts are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from quotemill.llm.queries import simhash_duplicates
from quotemill.llm.simhash import (
    PivotSearchConfig,
    _compute_fingerprint,
    drop_near_duplicates,
    link_fingerprints,
    find_simhash_duplicates,
)
from tests.llm.support import (
    ascii_lower,
    get_executed_plan,
    create_df,
    conflicting_columns_preserved,
    find_connected_components,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import collect_rows, settings, fetch_sql_rows


def compute_reference_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(bits)))
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def cluster_fingerprints(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    edges = (
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize("words", [0, 1, 2, 3, 6, 7, 10, 200])
def test_chunked_fingerprint_matches_reference(words, monkeypatch):
    monkeypatch.setattr("quotemill.llm.simhash._SHINGLES_AT_ONCE", 4)
    text = generate_text(random.Random(words), words)
    assert _compute_fingerprint(
        text.encode(), 3
    ) % 2**64 == compute_reference_simhash(text)


def test_query_matches_brute_force_pairwise_comparison(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: compute_reference_simhash(row["text"])
        for row in fetch_sql_rows(sample_dir, "FROM documents ORDER BY 1 DESC")
    }
    cluster_ids = cluster_fingerprints(list(fingerprints.values()), 2)
    min_doc_ids = {
        cluster_ids[fingerprint]: doc_id for doc_id, fingerprint in fingerprints.items()
    }
    expected = [
        (doc_id, f"{fingerprint:016x}", min_doc_ids[cluster_ids[fingerprint]])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert sorted(simhash_duplicates(spark, sample_dir).collect()) == sorted(expected)


@pytest.mark.parametrize(
    "search",
    [
        PivotSearchConfig(),
        PivotSearchConfig(tile_rows=16),
        PivotSearchConfig(4, shared_families=1),
        PivotSearchConfig(1, pivots_per_family=1),
    ],
    ids=["default", "crowded cells", "wider", "few pivots"],
)
def test_connected_components_match_brute_force(spark, search):
    rng = random.Random(3)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(250)]
    unsigned_fingerprints = {
        *centres,
        *(
            flip_random_bits(centre, rng.randint(1, 5))
            for centre in centres * 2 + centres[:1] * 400
        ),
    }
    nodes = [value - 2**64 * (value >> 63) for value in unsigned_fingerprints]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        edges = link_fingerprints(
            create_df(spark, "node long", zip(nodes)), search
        ).collect()
    assert len(edges) > 50
    assert find_connected_components(nodes, edges) == cluster_fingerprints(
        nodes, search.max_distance
    )


@pytest.fixture(scope="module")
def odd_rows():
    long_text = generate_text(random.Random(4), 200_000)
    duplicate_id_rows = [
        (5, "Two words"),
        (5, "Two words"),
        (5, "two\tWORDS"),
        (None, "two words"),
        (None, "no id at all"),
    ]
    return [
        (1, None),
        (2, ""),
        (3, " \n"),
        *duplicate_id_rows,
        (8, long_text),
        (7, long_text + " more"),
        (7, "another text here"),
    ]


def test_clustering_handles_edge_case_rows(spark, odd_rows):
    actual = find_simhash_duplicates(
        with_conflicting_columns(create_texts_df(spark, odd_rows), "fingerprint")
    ).collect()
    components = [1, 1, 1, 5, 5, 5, 5, None, 7, 7, 7]
    expected = [
        (doc_id, compute_reference_simhash(text), component)
        for (doc_id, text), component in zip(odd_rows, components, strict=True)
    ]
    assert Counter(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in actual
    ) == Counter(expected)


def test_dedup_keeps_exactly_one_row_per_cluster(spark, odd_rows):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_near_duplicates(
            with_conflicting_columns(create_texts_df(spark, odd_rows))
        )
        actual = collect_rows(deduped_df)
        assert get_executed_plan(deduped_df).count("Exchange") == 2
    assert Counter(row["doc_id"] for row in actual) == {1: 1, 5: 1, 7: 2, None: 1}
    assert conflicting_columns_preserved(actual)


def test_empty_input_returns_no_clusters(spark):
    assert find_simhash_duplicates(create_texts_df(spark, [])).collect() == []

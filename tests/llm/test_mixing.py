import random
import re
from collections import Counter

import pytest

from quotemill.llm.mixing import (
    MixPlan,
    assign_cyclic_weights,
    mix_documents,
    compute_mix_allocations,
)
from tests.llm.support import (
    get_executed_plan,
    create_df,
    conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import collect_rows, settings

DOCS = "doc_id long, source string, text string"
WEIGHTS = "source string, weight double"
MAX_DOC_LENGTH = 9
MIX_PLAN = MixPlan(budget_share=1.5, max_repeats=2)


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and weights for sources of 6,000, 1,500, 500 and 2,000 words, weighted 1, 2, 4 and 1."""
    rng, rows = random.Random(6), []
    for source, remaining_words in {
        "hot": 6000,
        "mid": 1500,
        "tiny": 500,
        None: 2000,
    }.items():
        while doc_length := min(rng.randint(1, MAX_DOC_LENGTH), remaining_words):
            rows.append((len(rows), source, "word " * doc_length))
            remaining_words -= doc_length
    return create_df(spark, DOCS, rows), create_df(
        spark, WEIGHTS, [("hot", 1.0), ("mid", 2.0), ("tiny", 4.0), (None, 1.0)]
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["Z", "a", "é", "\uffff", "😀", None]
    docs_df = create_df(spark, DOCS, [(1, source, "") for source in sources[::-1] * 2])
    assert dict(assign_cyclic_weights(docs_df, (3, 1, 2)).collect()) == dict(
        zip(sources, [3, 1, 2] * 2, strict=True)
    )


def test_redistributes_excess_budget_and_meets_targets_within_tolerance(spark, corpus):
    allocations_df = compute_mix_allocations(
        *corpus, MixPlan(budget_share=1.0, max_repeats=2)
    )
    allocations = allocations_df.collect()
    # 'tiny' hits its repeat cap first. Redistributing its excess caps 'mid', and the other two split the rest of the 10,000 words evenly.
    targets = {"hot": 3000, "mid": 3000, "tiny": 1000, None: 3000}
    assert {row.source: row.target for row in allocations} == pytest.approx(targets)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in allocations if row.source == source) - target)
            <= 2 * MAX_DOC_LENGTH
        )
    assert 10_000 - MAX_DOC_LENGTH < sum(row.taken for row in allocations) <= 10_000
    repeat_counts = {
        source: {row.taken / row["size"] for row in allocations if row.source == source}
        for source in targets
    }
    assert repeat_counts == {"hot": {0, 1}, "mid": {2}, "tiny": {2}, None: {1, 2}}
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(allocations_df))


def test_output_matches_allocations_and_every_prefix_preserves_source_ratios(
    spark, corpus
):
    docs_df, weights_df = corpus
    allocations = compute_mix_allocations(docs_df, weights_df, MIX_PLAN).collect()
    with settings(spark, {"spark.sql.shuffle.partitions": "19"}):
        mixed_rows = collect_rows(
            mix_documents(
                with_conflicting_columns(docs_df.repartition(3)),
                weights_df,
                MIX_PLAN,
                "words_before",
            )
        )
    assert Counter(row["doc_id"] for row in mixed_rows) == Counter(
        {row.doc_id: row.taken // row["size"] for row in allocations}
    )
    assert conflicting_columns_preserved(mixed_rows)

    target_shares = {row.source: row.target / 15_000 for row in allocations}
    word_counts = Counter()
    for row in sorted(mixed_rows, key=lambda row: row["words_before"]):
        assert row["words_before"] == word_counts.total()
        word_counts[row["source"]] += len(row["text"].split())
        assert all(
            abs(word_counts[source] - share * word_counts.total()) <= 2 * MAX_DOC_LENGTH
            for source, share in target_shares.items()
        )


def test_allocations_handle_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "a", " \t"),
        *[(3, "a", "x y")] * 2,
        (None, "a", "x " * 300_000),
        (4, "b", ""),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCS, [*rows, (5, "unweighted", "x")]), "weight", "target"
    )
    allocations_df = compute_mix_allocations(
        docs_df,
        create_df(spark, WEIGHTS, [("a", 1.0), ("b", 1.0), ("absent", 1.0)]),
        MixPlan(3.0, 2),
    )
    assert Counter(
        (row.doc_id, row["size"], row.target, row.taken)
        for row in allocations_df.collect()
    ) == {
        (1, 0, 600_008, 0): 1,
        (2, 0, 600_008, 0): 1,
        (3, 2, 600_008, 4): 2,
        (None, 300_000, 600_008, 600_000): 1,
        (4, 0, 0, 0): 1,
        (5, 1, 0, 0): 1,
    }


def test_empty_input_returns_no_allocations(spark):
    docs_df = create_df(spark, DOCS, [])
    assert (
        compute_mix_allocations(
            docs_df, assign_cyclic_weights(docs_df, (1,)), MIX_PLAN
        ).collect()
        == []
    )

"""Tests for benchmark decontamination. All documents and benchmark items are synthetic."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotemill.llm.decontamination import MatchLimits, decontaminate, find_contamination
from quotemill.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    ascii_lower,
    get_executed_plan,
    create_df,
    conflicting_columns_preserved,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import collect_rows


def create_items_df(spark, rows):
    return create_df(spark, "item_id long, text string", rows)


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))


def find_contamination_brute_force(text, items, limits):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text))
        for item_id, item_text in items
        if tokenize_words(item_text)
    ):
        size = limits.window(len(item_words))
        ngrams = [item_words[i : i + size] for i in range(len(item_words) - size + 1)]
        for start in (i for i in range(len(words)) if words[i : i + size] in ngrams):
            matched_positions.update(range(start, start + size))
            matched_ids.add(str(item_id))
    return len(words), sorted(matched_positions), sorted(matched_ids)


@given(
    st.lists(st.text("abc", max_size=12), max_size=5),
    st.text("abcd", max_size=20),
    st.none() | st.integers(1, 4),
)
def test_automaton_tracks_longest_match(sequences, text, limit):
    def longest_match_length(end):
        suffixes = (text[start:end] for start in range(end))
        return next(
            (
                len(suffix)
                for suffix in suffixes
                if any(suffix in sequence for sequence in sequences)
            ),
            0,
        )

    automaton = SuffixAutomaton(sequences)
    matches = list(automaton.stream(text, limit))
    assert [length for _, length in matches] == [
        min(longest_match_length(end + 1), limit or 99) for end in range(len(text))
    ]
    assert all(
        automaton.longest[automaton.link[state]] < length
        for state, length in matches
        if state
    )
    assert len(automaton.moves) <= 2 * sum(map(len, sequences)) + 1


@pytest.mark.parametrize(
    "limits",
    [
        MatchLimits(words=6),
        MatchLimits(words=7, coverage=0.6),
        MatchLimits(words=6, automaton_bytes=150),
    ],
    ids=["length", "coverage", "several automata"],
)
def test_contamination_matches_brute_force_search(spark, limits):
    rng = random.Random(2)

    def random_text(num_words):
        return "".join(
            rng.choice(["a", "A", "b7", "é", "É"]) + rng.choice(" ,\n_")
            for _ in range(num_words)
        )

    items = list(
        enumerate(
            [*(random_text(rng.randrange(4, 16)) for _ in range(12)), "", None, "?!"]
        )
    )
    docs = [random_text(rng.randrange(120)) for _ in range(150)]
    actual = collect_rows(
        find_contamination(
            create_texts_df(spark, enumerate(docs)),
            create_items_df(spark, items),
            limits,
        )
    )
    assert 20 < sum(row["n_hit"] > 0 for row in actual) < len(actual) == len(docs)
    for row in actual:
        matched_positions = [
            position
            for span in row["spans"]
            for position in range(span["start"], span["end"])
        ]
        assert (
            row["n_words"],
            matched_positions,
            row["item_ids"],
        ) == find_contamination_brute_force(row["text"], items, limits)
        assert row["n_hit"] == len(matched_positions)


def test_removes_spans_iteratively_and_drops_mostly_contaminated_documents(spark):
    items_df = create_items_df(spark, [(1, "one two three")])
    docs = [
        (1, "Kept, one ONE two-three two three! Kept too."),
        (2, "one two three four"),
        (3, "one two"),
        (4, None),
    ]
    cleaned_rows = collect_rows(
        decontaminate(
            with_conflicting_columns(create_texts_df(spark, docs), "n_hit"), items_df
        )
    )
    assert {row["doc_id"]: row["text"] for row in cleaned_rows} == {
        1: "Kept, \n! Kept too.",
        3: "one two",
        4: None,
    }
    assert conflicting_columns_preserved(cleaned_rows)
    assert {row["n_hit"] for row in cleaned_rows} == {"mine"}


def test_handles_null_empty_duplicate_and_long_documents(spark):
    passage = " ".join(f"w{i}" for i in range(14))
    items_df = create_items_df(
        spark, [(10, passage), (9, passage), (9, passage), (None, "nameless item")]
    )
    docs = [
        (1, None),
        (2, ""),
        (3, "a nameless item"),
        (3, "a nameless item"),
        (None, "w1 " * 700_000 + passage),
    ]
    actual = collect_rows(
        find_contamination(
            with_conflicting_columns(create_texts_df(spark, docs), "N_HIT"), items_df
        )
    )
    assert [
        (
            row["doc_id"],
            row["n_words"],
            row["n_hit"],
            row["longest_match"],
            row["item_ids"],
        )
        for row in actual
    ] == [
        (1, 0, 0, 0, []),
        (2, 0, 0, 0, []),
        *[(3, 3, 2, 2, [])] * 2,
        (None, 700_014, 14, 14, ["10", "9"]),
    ]
    assert conflicting_columns_preserved(actual)


def test_handles_empty_inputs_and_does_not_shuffle_documents(spark):
    assert (
        find_contamination(
            create_texts_df(spark, []), create_items_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    cleaned_df = decontaminate(
        create_texts_df(spark, [(1, "a")]), create_items_df(spark, [])
    )
    assert cleaned_df.collect() == [(1, "a")]
    assert "Exchange" not in get_executed_plan(cleaned_df)
    assert get_executed_plan(cleaned_df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("automaton_bytes", [2**22, 1])
def test_removes_matches_created_by_span_removal_across_automata(
    spark, automaton_bytes
):
    items_df = create_df(
        spark,
        "item_id string, text string",
        [("1", "a b c"), ("2", "k l m"), ("3", "x y z")],
    )
    rows = [*[(1, "so a k x y z l m b c on")] * 2, (2, "a b"), (3, None), (4, "")]
    docs_df = with_conflicting_columns(
        create_texts_df(spark, rows), "digest", "found", "_salt"
    )
    result_df = find_contamination(
        docs_df, items_df, MatchLimits(automaton_bytes=automaton_bytes)
    )
    assert sorted(
        result_df.select(
            "doc_id", "n_words", "item_ids", "clean_text", "found"
        ).collect()
    ) == [
        *[(1, 11, ["3"], "so \n on", "mine")] * 2,
        (2, 2, [], "a b", "mine"),
        (3, 0, [], None, "mine"),
        (4, 0, [], "", "mine"),
    ]

"""All insults and threats in this module are synthetic test data."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotemill.llm.queries import toxicity_scores
from quotemill.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from quotemill.llm.toxicity_grammar import SEED_LEXICON
from quotemill.llm.transducers import Transducer
from tests.llm.support import (
    create_df,
    conflicting_columns_preserved,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import collect_rows, fetch_sql_rows

LABELS_SCHEMA = "doc_id long, toxic int"
UNTRAINED_MODEL = ToxicityModel()


def score(text):
    return UNTRAINED_MODEL.judge(text)[0]


@given(st.lists(st.integers(0, 2), max_size=12))
def test_transducer_composition_matches_sequential_application(symbols):
    first = Transducer.from_rule(
        lambda total, symbol: ((total + symbol) % 3, total, 1.0 + symbol), 0, range(3)
    )
    second = Transducer.from_rule(
        lambda previous, symbol: (symbol, symbol == previous, 0.5 + symbol),
        None,
        range(3),
    )
    first_output = list(first.run(symbols))
    steps = zip(
        first_output, second.run(symbol for symbol, _ in first_output), strict=True
    )
    assert list(first.compose(second).run(symbols)) == [
        (output, first_weight * second_weight)
        for (_, first_weight), (output, second_weight) in steps
    ]


@pytest.mark.parametrize(
    ("toxic", "harmless"),
    [
        ("You are an idiot.", "You are not an idiot."),
        ("You’re a moron!", "He said you’re a moron!"),
        ('"Hello." You idiot.', 'The sign read "go away. You idiot".'),
        ("I will kill you.", "I will kill the process."),
        ("We will hurt them.", "We will never hurt them."),
        ("I am not sure, but you are a cretin.", "You are no cretin."),
        ("She said no. You idiot.", "She said you idiot."),
    ],
)
def test_score_depends_on_clause_context(toxic, harmless):
    assert score(toxic) >= 0.7
    assert score(harmless) < 0.2


def test_targeted_and_consecutive_insults_score_higher():
    assert score("an idiot") < score("you idiot")
    assert score("idiot and moron") < score("and idiot moron")


def test_held_out_predictions_meet_recall_and_false_positive_thresholds(
    spark, sample_dir
):
    labels = {
        row["doc_id"]: row["toxic"] for row in fetch_sql_rows(sample_dir, "FROM labels")
    }
    predictions = toxicity_scores(spark, sample_dir).collect()
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.held_out and row.doc_id in labels
    ]
    assert len(predictions) == len(
        fetch_sql_rows(sample_dir, "SELECT doc_id FROM documents")
    )
    assert outcomes.count((1, 1)) > 2 * outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.01 * outcomes.count((0, 0))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions
    )


def test_learns_insults_in_another_language_and_applies_grammar_rules(spark):
    rng = random.Random(15)
    docs = [
        (doc_id, generate_text(rng, 60) + " grumpf. Blarg!" * (doc_id < 20))
        for doc_id in range(200)
    ]
    duplicates = [(doc_id, docs[0][1] + " innocent") for doc_id in range(200, 260)]
    labels = [(doc_id, int(not 20 <= doc_id < 200)) for doc_id in range(261)] + [
        (None, 1),
        (5, None),
        (6, 1),
    ]
    docs_df = with_conflicting_columns(
        create_texts_df(spark, [*docs, *duplicates, (260, None), (None, "x")]), "toxic"
    )
    model = fit_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    assert model.grammar.lexicon.keys() - SEED_LEXICON.keys() == {"grumpf", "blarg"}
    assert (
        model.judge("Blarg kaki. Grumpf.")[0]
        >= 0.7
        > model.judge("No blarg kaki. Not grumpf.")[0]
    )


def test_handles_edge_case_rows_and_scores_long_text_without_truncation(spark):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "Idiot one. Moron two.")] * 2,
        (None, "Fine. " * 400_000 + "You idiot"),
    ]
    actual = collect_rows(
        score_toxicity(
            with_conflicting_columns(create_texts_df(spark, rows), "score"),
            UNTRAINED_MODEL,
        )
    )
    clauses = [(row["n_clauses"], row["worst_clause"]) for row in actual]
    assert clauses == [
        (0, None),
        (0, None),
        (2, "idiot one"),
        (2, "idiot one"),
        (1, "you idiot"),
    ]
    assert actual[0]["score"] == actual[1]["score"] == score("A fine day.")
    assert conflicting_columns_preserved(actual)


def test_empty_input_returns_untrained_model_and_no_scores(spark):
    model = fit_toxicity_model(
        create_texts_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert (model.weights, model.grammar.lexicon) == (
        UNTRAINED_MODEL.weights,
        SEED_LEXICON,
    )
    assert score_toxicity(create_texts_df(spark, []), model).collect() == []

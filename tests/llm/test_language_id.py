import random

import numpy as np
import pytest

from quotemill.llm import gru
from quotemill.llm.language_id import (
    LanguageTrainingConfig,
    fit_language_model,
    identify_language,
    filter_by_language,
)
from quotemill.llm.queries import language_predictions
from tests.llm.support import (
    SYLLABLES,
    create_df,
    conflicting_columns_preserved,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_column, collect_rows, fetch_sql_rows

LABELLED_TEXT_SCHEMA = "lang string, text string"
SHORT_TRAINING_CONFIG = LanguageTrainingConfig(steps=40)


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(10)
    rows = [
        (language, generate_text(rng, 40, language))
        for language in SYLLABLES
        for _ in range(30)
    ]
    return create_df(
        spark,
        LABELLED_TEXT_SCHEMA,
        [*rows, (None, "no language"), ("no text", None), ("no letter", "123")],
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples, SHORT_TRAINING_CONFIG)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(11)
    network = gru.Network.random(3, 4, rng, np.float64)
    sequences = rng.integers(5, size=(7, 3))
    classes = np.array([0, 2, 1])
    sequences[4:, 1] = gru.PAD

    def compute_loss():
        return -np.log(
            network.label(sequences)[:, classes, range(3)][sequences != gru.PAD]
        ).mean()

    for weights, gradient in zip(
        network.weights(), network.gradients(sequences, classes).weights(), strict=True
    ):
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        weights += perturbation
        loss_plus = compute_loss()
        weights -= 2 * perturbation
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5, abs=0
        )
        weights += perturbation


def test_network_uses_bidirectional_context_and_ignores_padding():
    network = gru.Network.random(2, 4, np.random.default_rng(12))

    def predict_second_position(*sequence):
        return network.label(np.array(sequence)[:, None])[1, 0, 0]

    assert (
        predict_second_position(9, 2, 3)
        != predict_second_position(1, 2, 3)
        != predict_second_position(1, 2, 9)
    )
    assert predict_second_position(1, 2, 3, gru.PAD, gru.PAD) == pytest.approx(
        predict_second_position(1, 2, 3)
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in fetch_sql_rows(sample_dir, "FROM documents")
    }
    predictions = language_predictions(spark, sample_dir).collect()
    held_out_matches = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert 0.2 < len(held_out_matches) / len(predictions) < 0.3
    assert np.mean(held_out_matches) > 0.98
    assert all(0 <= row.score <= 1 for row in predictions)


def test_training_skips_invalid_rows_and_is_independent_of_partitioning(
    examples, model
):
    retrained_model = fit_language_model(
        with_conflicting_columns(examples.repartition(5), "count"),
        SHORT_TRAINING_CONFIG,
    )
    assert model.languages == retrained_model.languages == ("ka", "öl")
    assert all(
        map(np.array_equal, model.network.weights(), retrained_model.network.weights())
    )


def test_every_byte_is_labelled(model):
    rng = random.Random(13)
    first_text = generate_text(rng, 60, "ka")
    second_text = generate_text(rng, 60, "öl")
    expected = ["ka"] * len(first_text.encode()) + ["öl"] * len(second_text.encode())
    assert (
        np.mean(np.array(model.label_bytes(first_text + second_text)) == expected)
        > 0.95
    )


def test_handles_edge_case_rows_and_scores_long_text_without_truncation(spark, model):
    rng = random.Random(14)
    long_text = generate_text(rng, 100_000, "ka") + generate_text(rng, 300_000, "öl")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (4, "kaki shina"),
        (4, "kaki shina"),
        (None, long_text),
    ]
    docs_df = with_conflicting_columns(create_texts_df(spark, rows), "score")
    actual = collect_rows(identify_language(docs_df, model))
    assert [row["lang_pred"] for row in actual] == [
        "und",
        "und",
        "und",
        "ka",
        "ka",
        "öl",
    ]
    assert [row["score"] for row in actual] == pytest.approx(
        [0, 0, 0, 1, 1, 0.78], abs=0.05
    )
    assert conflicting_columns_preserved(actual)
    assert (
        collect_sorted_column(
            filter_by_language(docs_df, model, min_score=0.9), "score"
        )
        == ["mine"] * 2
    )
    assert collect_sorted_column(
        filter_by_language(docs_df, model, languages=("öl",)), "doc_id"
    ) == [None]


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ("und", 0)), ([("ka", "kaki")], ("ka", 1))]
)
def test_training_handles_empty_or_single_language_input(spark, rows, verdict):
    model = fit_language_model(create_df(spark, LABELLED_TEXT_SCHEMA, rows))
    assert identify_language(
        create_texts_df(spark, [(1, "word")]), model
    ).collect() == [(1, "word", *verdict)]
    assert filter_by_language(create_texts_df(spark, []), model).collect() == []

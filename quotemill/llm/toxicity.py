"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

Labels are used to learn additional insult words in any language, and to fit the weights that map a document's clause
scores to a probability. Documents are never shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    log,
    octet_length,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from quotemill.llm.frames import hash_sample, expand_struct
from quotemill.llm.texts import map_texts
from quotemill.llm.toxicity_grammar import (
    INSULT,
    SEED_LEXICON,
    Grammar,
    Lexicon,
    tokenize,
)
from quotemill.schemas import DOUBLE, LONG, TEXT, struct
from quotemill.workspace import materialize

_TOXICITY_SCHEMA = struct(score=DOUBLE, n_clauses=LONG, worst_clause=TEXT)
# Prior logistic regression weights: the intercept, then the three features from `_extract_features`.
_PRIOR_WEIGHTS = (-4.0, 3.0, 2.0, 2.0)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training parameters for the toxicity model.

    Training samples at most `max_examples` labels and learns at most `max_words` insult words. A word qualifies if
    the toxic fraction of documents containing it is at least `min_precision` and its log-likelihood ratio against
    the base rate is at least `min_evidence`.
    """

    max_examples: int = 20_000
    max_words: int = 20_000
    min_precision: float = 0.5
    min_evidence: float = 7.0


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar and the logistic regression weights for its features. The defaults handle English without training."""

    grammar: Grammar = field(default_factory=Grammar)
    weights: tuple[float, ...] = _PRIOR_WEIGHTS

    def judge(self, text: str) -> tuple[float, int, str | None]:
        """Return the toxicity score, the number of matched clauses, and the tokens of the highest-scoring clause."""
        tokens = tokenize(text)
        clauses = list(self.grammar.matched_clauses(tokens))
        log_odds = math.sumprod(self.weights, _extract_features(clauses, len(tokens)))
        worst_clause = (
            " ".join(tokens[max(clauses, key=lambda clause: clause[0])[1]])
            if clauses
            else None
        )
        return 0.5 + 0.5 * math.tanh(log_odds / 2), len(clauses), worst_clause


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each `text` in `docs`, adding `score` (0 to 1), `n_clauses` and `worst_clause` (null if none match).

    Null and empty texts score the same as any text with no matches. Ties for the worst clause go to the first one.
    Rows are scored independently, including duplicates.
    """
    return expand_struct(docs, _map_decoded_texts(model.judge, _TOXICITY_SCHEMA))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    seed_lexicon: Lexicon = SEED_LEXICON,
) -> ToxicityModel:
    """Fit a model on the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    Rows with a null id, label or text are ignored, and examples are deduplicated. Returns the seed grammar with
    default weights unless both classes are present.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    # The sample size is bounded, so it is safe to broadcast.
    labelled = docs.select("doc_id", "text").join(
        broadcast(hash_sample(valid_labels, config.max_examples)), "doc_id"
    )
    examples = materialize(
        labelled.filter(col("text").isNotNull()).select("text", "toxic").distinct(),
        "examples",
    )
    toxic_bytes = F.sum(col("toxic") * octet_length("text"))
    base_rate = examples.agg(
        try_divide(toxic_bytes, F.sum(octet_length("text")))
    ).first()[0]
    if base_rate in (None, 0, 1):
        return ToxicityModel(Grammar(seed_lexicon))
    grammar = Grammar(
        {**_learn_insult_lexicon(examples, base_rate, config), **seed_lexicon}
    )
    return ToxicityModel(grammar, _fit_logistic_weights(examples, grammar, config))


def _map_decoded_texts(func: Callable[[str], object], return_type: DataType) -> Column:
    return map_texts(
        lambda texts: [func(text.decode(errors="replace")) for text in texts],
        return_type,
        col("text"),
    )


def _extract_features(clauses: list[tuple[float, slice]], n_tokens: int) -> list[float]:
    """Return the intercept term, maximum clause score, log-scaled total score and score density."""
    scores = [score for score, _ in clauses]
    return [
        1.0,
        max(scores, default=0.0),
        math.log1p(sum(scores)),
        math.tanh(100 * sum(scores) / (n_tokens + 100)),
    ]


def _learn_insult_lexicon(
    examples: DataFrame, base_rate: float, config: ToxicityTrainingConfig
) -> Lexicon:
    """Return words that predict toxicity, weighted by precision. `base_rate` is the toxic fraction of text bytes."""
    words = _map_decoded_texts(
        lambda text: sorted(set(tokenize(text))), ArrayType(TEXT)
    )
    occurrences = examples.select("toxic", words.alias("words")).select(
        "toxic", explode("words").alias("word")
    )
    counts = occurrences.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), count("*").alias("total")
    )
    toxic, total = col("toxic"), col("total")
    llr = _log_likelihood_ratio_term(
        toxic, total * base_rate
    ) + _log_likelihood_ratio_term(total - toxic, total * (1 - base_rate))
    precision = toxic / (total + 1)
    candidates = counts.filter(
        (precision >= max(config.min_precision, base_rate))
        & (llr >= config.min_evidence)
    )
    top_words = (
        candidates.orderBy(llr.desc(), "word")
        .limit(config.max_words)
        .select("word", precision)
    )
    return {word: (INSULT, weight) for word, weight in top_words.collect()}


def _log_likelihood_ratio_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)


def _fit_logistic_weights(
    examples: DataFrame, grammar: Grammar, config: ToxicityTrainingConfig
) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularized towards the prior weights, using norm-clipped Newton steps."""

    def featurize(text: str) -> list[float]:
        tokens = tokenize(text)
        return _extract_features(list(grammar.matched_clauses(tokens)), len(tokens))

    featurized = examples.select(
        xxhash64("text").alias("draw"),
        "toxic",
        _map_decoded_texts(featurize, ArrayType(DOUBLE)),
    )
    rows = featurized.orderBy("draw", "toxic").take(config.max_examples)
    _, labels, features = map(np.array, zip(*rows, strict=True))
    weights = prior = np.array(_PRIOR_WEIGHTS)
    for _ in range(50):
        probabilities = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = features.T @ (probabilities - labels) + weights - prior
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1.0, np.linalg.norm(step))
    return tuple(weights.tolist())

"""Language identification using a bidirectional GRU over UTF-8 bytes.

Each text is split into consecutive windows, which are scored in batches. The network predicts language probabilities
for every byte, and these are mean-pooled per document. Documents are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    get,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from quotemill.llm import gru
from quotemill.llm.frames import hash_sample, get_unused_column_name, expand_struct
from quotemill.llm.texts import map_texts
from quotemill.schemas import DOUBLE

UNDETERMINED = "und"
_WINDOW_BYTES = 128
_WINDOWS_PER_BATCH = 1024


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sampling settings and hyperparameters for training the network.

    The training set has at most `max_examples` excerpts of `excerpt_chars` characters, each from a random offset in
    its document. Sampling is balanced across at most `max_languages` languages. The defaults for `units` (hidden size
    per direction) and `steps` suit a handful of languages; increase both for more.
    """

    max_examples: int = 8000
    excerpt_chars: int = 1000
    max_languages: int = 1000
    units: int = 8
    steps: int = 250
    batch_windows: int = 64
    window_bytes: int = 48
    rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: gru.Network

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return probabilities averaged over all bytes, with shape (text, language). Empty texts get zeros."""
        pooled = np.zeros((len(texts), len(self.languages)))
        if not self.languages:
            return pooled
        windows, text_indices = _split_into_windows(texts, _WINDOW_BYTES)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            np.add.at(
                pooled,
                text_indices[batch],
                self.network.label(np.ascontiguousarray(windows[batch].T))
                .sum(axis=0)
                .T,
            )
        return pooled / np.maximum(pooled.sum(axis=1, keepdims=True), 0.5)

    def label_bytes(self, text: str) -> list[str]:
        """Return the most likely language for each UTF-8 byte of `text`, to locate language switches."""
        encoded = text.encode()
        labels = self.network.label(
            _split_into_windows([encoded], _WINDOW_BYTES)[0].T
        ).argmax(axis=1)
        return [self.languages[label] for label in labels.T.ravel()[: len(encoded)]]


def fit_language_model(
    docs_df: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns. Rows with a null language or no letters are ignored."""
    labelled_df = docs_df.filter(col("lang").isNotNull()).select("lang", "text")
    language_counts = dict(
        labelled_df.groupBy("lang").count().limit(config.max_languages + 1).collect()
    )
    if len(language_counts) > config.max_languages:
        raise ValueError(
            f"the documents have more than {config.max_languages} languages"
        )
    examples = (
        _sample_excerpts(labelled_df, language_counts, config)
        if language_counts
        else []
    )
    languages = sorted({language for language, _ in examples})
    rng = np.random.default_rng(config.seed)
    network = gru.Network.random(len(languages), config.units, rng)
    if len(languages) > 1:
        excerpts = [
            [text.encode() for language, text in examples if language == target]
            for target in languages
        ]
        gru.train(
            network,
            _generate_training_batches(excerpts, config, rng),
            config.steps,
            config.rate,
        )
    return LanguageModel(tuple(languages), network)


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each `text` as `lang_pred`, and its probability as `score`.

    Returns `und` with a score of 0 if the text is null or has no letters, or if the model has no languages. Ties are
    broken alphabetically by language. Rows are scored independently, including duplicates.
    """
    temp_col = get_unused_column_name(docs_df)
    return expand_struct(
        docs_df.withColumn(temp_col, _predict_probabilities(model)),
        _select_top_language(col(temp_col), model),
    ).drop(temp_col)


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in `languages` with a score of at least `min_score`.

    Rows are returned unchanged. `languages` defaults to all languages the model was trained on.
    """
    temp_col = get_unused_column_name(docs_df)
    prediction = _select_top_language(col(temp_col), model)
    is_allowed = prediction["lang_pred"].isin(
        *(model.languages if languages is None else languages)
    )
    return (
        docs_df.withColumn(temp_col, _predict_probabilities(model))
        .filter(is_allowed & (prediction["score"] >= min_score))
        .drop(temp_col)
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _predict_probabilities(model: LanguageModel) -> Column:
    return map_texts(
        lambda texts: model.probabilities(texts).tolist(),
        ArrayType(DOUBLE),
        col("text"),
    )


def _select_top_language(probabilities: Column, model: LanguageModel) -> Column:
    top_score = array_max(probabilities)
    language = get(
        lit(list(model.languages)).cast("array<string>"),
        array_position(probabilities, top_score) - 1,
    )
    prediction = struct(language.alias("lang_pred"), top_score.alias("score"))
    fallback = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    return when(_has_letter(col("text")) & top_score.isNotNull(), prediction).otherwise(
        fallback
    )


def _sample_excerpts(
    labelled_df: DataFrame,
    language_counts: dict[str, int],
    config: LanguageTrainingConfig,
) -> list[tuple[str, str]]:
    n_offsets = greatest(length("text") - config.excerpt_chars + 1, lit(1))
    excerpt = substring(
        "text", pmod(xxhash64("text"), n_offsets).cast("int") + 1, config.excerpt_chars
    )
    excerpts_df = labelled_df.select("lang", excerpt.alias("text")).filter(
        _has_letter(col("text"))
    )
    fractions = [
        config.max_examples / len(language_counts) / count
        for count in language_counts.values()
    ]
    fraction = map_from_arrays(lit(list(language_counts)), lit(fractions))[col("lang")]
    return hash_sample(excerpts_df, config.max_examples, fraction).collect()


def _generate_training_batches(
    excerpts: list[list[bytes]],
    config: LanguageTrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield `(windows, labels)` batches indefinitely, sampling a random language, excerpt and offset per window."""
    window_size = config.window_bytes
    while True:
        labels = rng.integers(len(excerpts), size=config.batch_windows)
        windows = []
        for label, (excerpt_rand, offset_rand) in zip(
            labels, rng.random((len(labels), 2)), strict=True
        ):
            excerpt = excerpts[label][int(excerpt_rand * len(excerpts[label]))]
            start = int(offset_rand * max(len(excerpt) - window_size + 1, 1))
            windows.append(excerpt[start : start + window_size])
        yield np.ascontiguousarray(
            _split_into_windows(windows, window_size)[0].T
        ), labels


def _split_into_windows(
    texts: list[bytes], window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as rows of `window_size` bytes, padding each text's last row, plus each row's text index."""
    # 0xFF never occurs in UTF-8, so it is safe to use as a padding sentinel.
    padded = [text + b"\xff" * (-len(text) % window_size) for text in texts]
    windows = (
        np.frombuffer(b"".join(padded), np.uint8)
        .reshape(-1, window_size)
        .astype(np.int16)
    )
    windows[windows == 0xFF] = gru.PAD
    return windows, np.repeat(
        np.arange(len(texts)), [len(text) // window_size for text in padded]
    )

"""Operator settings shared by the named queries and the pipeline stages."""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from quotemill.llm.decontamination import MatchLimits
from quotemill.llm.embedding_dedup import TileSearchConfig
from quotemill.llm.language_id import LanguageModel, fit_language_model
from quotemill.llm.mixing import MixPlan
from quotemill.llm.simhash import PivotSearchConfig
from quotemill.llm.token_encoder import Vocabulary

MATCH_LIMITS = MatchLimits(words=10, coverage=1.0)
SHINGLE_WORDS = 3
PIVOT_SEARCH = PivotSearchConfig(max_distance=2)
TILE_SEARCH = TileSearchConfig(threshold=0.95)
MIN_LINE_CHARS = 10
MIN_LANGUAGE_SCORE = 0.5
TOXICITY_THRESHOLD = 0.7
WEIGHT_CYCLE = (3, 1, 2)
MIX_PLAN = MixPlan(budget_share=1.5, max_repeats=2)


def is_held_out_for_language() -> Column:
    """Return a predicate for the quarter of documents held out from language ID training."""
    return _assign_fold(4).eqNullSafe(2)


def is_held_out_for_toxicity() -> Column:
    """Return a predicate for the third of documents whose labels are held out from toxicity training."""
    return _assign_fold(3).eqNullSafe(1)


def train_language_model(docs: DataFrame) -> LanguageModel:
    return fit_language_model(docs.filter(~is_held_out_for_language()))


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE vocabulary from `tokenizer_dir` (default `$TOKENIZER_DIR`). End-of-document is id 1."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return Vocabulary.load(path, end_id=1, drops_white_space=True)


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds

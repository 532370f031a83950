"""Pipeline stages from raw documents to training tokens. Each takes a session, documents and the dataset directory.

All stages except the last preserve the input columns. See each operator's docstring for edge-case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length, when

from quotemill.llm import recipe
from quotemill.llm.decontamination import decontaminate
from quotemill.llm.frames import get_unused_column_name
from quotemill.llm.language_id import filter_by_language
from quotemill.llm.mixing import assign_cyclic_weights, mix_documents
from quotemill.llm.simhash import drop_near_duplicates
from quotemill.llm.tables import read_corpus_table
from quotemill.llm.token_store import TokenStore
from quotemill.sources.dataset import repartition_text_table
from quotemill.workspace import new_work_folder


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a language ID model on `lang` and drop texts that are null, have no letters or score too low."""
    return filter_by_language(
        repartition_text_table(docs),
        recipe.train_language_model(docs),
        recipe.MIN_LANGUAGE_SCORE,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each cluster."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.PIVOT_SEARCH)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that match `benchmark`, update `n_chars`, and drop documents that were mostly contaminated."""
    size = octet_length("text")
    original_size_column = get_unused_column_name(docs)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    cleaned = decontaminate(
        docs.withColumn(original_size_column, size), benchmark, recipe.MATCH_LIMITS
    )
    n_chars = when(size != col(original_size_column), length("text")).otherwise(
        col("n_chars")
    )
    return cleaned.withColumn("n_chars", n_chars).drop(original_size_column)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents by source weight. Each document appears zero, one or two times."""
    return mix_documents(
        docs, assign_cyclic_weights(docs, recipe.WEIGHT_CYCLE), recipe.MIX_PLAN
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write all rows to a new token store (in the shared work directory by default) and read them back via its index.

    Returns each row's `doc_id`, `start`, `n_tokens`, the CRC-32 of its token ids and its `copy` number.
    """
    store = TokenStore(spark, location or new_work_folder(spark, "tokens"))
    store.write(docs, recipe.load_vocabulary())
    checksum = crc32("token_ids").alias("ids_crc32")
    return store.fetch(store.keys()).select(
        "doc_id", "start", "n_tokens", checksum, "copy"
    )

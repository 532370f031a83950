"""Queries that run each corpus operator over a full dataset table, using the settings in `recipe`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lower, lpad, sha2, size

from quotemill.llm import recipe
from quotemill.llm.decontamination import find_contamination
from quotemill.llm.embedding_dedup import find_embedding_duplicates
from quotemill.llm.language_id import identify_language
from quotemill.llm.line_dedup import dedup_lines
from quotemill.llm.mixing import assign_cyclic_weights, compute_mix_allocations
from quotemill.llm.simhash import find_simhash_duplicates
from quotemill.llm.stages import write_tokens
from quotemill.llm.tables import read_corpus_table, read_documents
from quotemill.llm.toxicity import fit_toxicity_model, score_toxicity


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages and a digest of the matched item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        read_documents(spark, data_dir), benchmark, recipe.MATCH_LIMITS
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and write all documents, then read back each one's offset, length and checksum."""
    return write_tokens(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split of the labels and score every document."""
    held_out = recipe.is_held_out_for_toxicity()
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )
    predicted = (
        (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    scored = score_toxicity(read_documents(spark, data_dir), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_clauses"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its near-duplicate cluster."""
    clusters = find_simhash_duplicates(
        read_documents(spark, data_dir), recipe.SHINGLE_WORDS, recipe.PIVOT_SEARCH
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its cluster, and whether it is kept as the representative."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), recipe.TILE_SEARCH
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return compute_mix_allocations(
        docs, assign_cyclic_weights(docs, recipe.WEIGHT_CYCLE), recipe.MIX_PLAN
    )


def line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of lines seen in earlier documents and a digest of its deduplicated text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduped = dedup_lines(docs, recipe.MIN_LINE_CHARS)
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language ID model on the training split and predict every document's language."""
    model = recipe.train_language_model(read_corpus_table(spark, data_dir, "documents"))
    predictions = identify_language(read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id",
        recipe.is_held_out_for_language().alias("held_out"),
        "lang_pred",
        "score",
    )

"""Readers for corpus datasets. A dataset is a directory with one `NAME.parquet` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.dataset import repartition_text_table, table_location


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored: `documents`, `benchmark`, `labels`, `conversations`, `pages` or `embeddings`."""
    return spark.read.parquet(table_location(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioned to use all cores even if it is a single small file."""
    return repartition_text_table(read_corpus_table(spark, data_dir, "documents"))

"""Readers for recorded datasets, which hold one `NAME.parquet` file or folder per table in `schemas.TABLE_SCHEMAS`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.schemas import TABLE_SCHEMAS
from quotemill.sources.storage import file_stream_reader

# Fixed current time for all jobs that run on a recorded dataset, so that results are reproducible.
REPLAY_CLOCK = datetime(2025, 4, 10, 2)


def table_location(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_location(data_dir, table_name)
    )


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's copy of the warehouse fact table."""
    return read_table(spark, data_dir, "fact_market_data")


def read_text_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of text payloads, repartitioning it if needed to use all cores."""
    return repartition_text_table(read_table(spark, data_dir, table_name))


def repartition_text_table(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame by its first column if its input files would leave some cores idle.

    Text compresses so well that even a small file can be expensive to parse.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        len(df.inputFiles()) < num_cores and df.rdd.getNumPartitions() <= num_cores
    )
    return df.repartition(num_cores, df.columns[0]) if needs_repartition else df


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table as a file stream with its declared schema."""
    # A file stream accepts a single file only through a glob; this one matches a file or a folder.
    return (
        file_stream_reader(spark)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(table_location(data_dir, f"{{{table_name}}}"))
    )

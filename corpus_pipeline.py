"""Pipeline that turns a dataset's raw documents into a token store for training.

Each stage processes the full output of the previous one. Stage outputs are written as Parquet to shared storage and
read back, so losing an executor only reruns tasks from the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm import stages
from quotemill.llm.tables import read_corpus_table
from quotemill.workspace import materialize

STAGES = [
    ("language_id", stages.filter_languages),
    ("simhash_near_dedup", stages.remove_near_duplicates),
    ("benchmark_decontamination", stages.remove_benchmark_passages),
    ("source_mixing", stages.mix_sources),
    ("token_output", stages.write_tokens),
]


def run(spark: SparkSession, sf_dir: str, store_path: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return metadata for each stored document.

    The token store is written to `store_path`, which defaults to a new directory in shared storage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *preprocessing_stages, (output_stage_name, write_tokens) = STAGES
    for name, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return materialize(write_tokens(spark, docs, sf_dir, store_path), output_stage_name)

"""Helpers for shared intermediate storage and session parallelism."""

import tempfile
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh path inside the shared folder that `spark.checkpoint.dir` names.

    Only a single-process session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {_SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotemill-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/quotemill/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` to shared storage so that it is computed once and survives executor loss.

    This also gives the planner accurate size statistics for choosing join strategies.
    """
    return overwrite_parquet(df, new_work_folder(df.sparkSession, prefix))


def overwrite_parquet(df: DataFrame, location: str) -> DataFrame:
    """Overwrite the Parquet dataset at `location` with `df` and read it back."""
    df.write.mode("overwrite").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def write_rejected_rows(df: DataFrame, reject_dir: str, run_id: str) -> None:
    """Write rejected rows to the `run=ID` partition of `reject_dir`. A rerun overwrites only its own partition."""
    df.write.mode("overwrite").parquet(f"{reject_dir}/run={run_id}")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that reading it launches no Python tasks."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return create_local_df(spark, [], schema)


def target_parallelism(spark: SparkSession) -> int:
    """Return the target number of parallel tasks for a wide stage."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )

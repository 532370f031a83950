"""DataFrame helpers shared by the operators. None of them runs Python on the executors."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from quotemill.workspace import materialize, target_parallelism

_SAMPLE_HASH_BUCKETS = 2**40


def get_unused_column_name(df: DataFrame) -> str:
    """Return a name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_spare{suffix}") not in existing_names
    )


def expand_struct(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of `struct_expr` as a top-level column, replacing any column with the same name."""
    temp_col = get_unused_column_name(df)
    nested_df = df.withColumn(temp_col, struct_expr)
    return nested_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in nested_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def document_key() -> Column:
    """Return a compact join key that distinguishes documents with duplicate ids. The struct makes it null-safe."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def hash_sample(df: DataFrame, limit: int, fraction: Column | None = None) -> DataFrame:
    """Deterministically sample at most `limit` distinct rows by content hash, for model fitting.

    Rows are first sampled with probability `fraction`, so little more than the final sample is shuffled. The
    default fraction is just large enough to reach the limit.
    """
    fraction = lit(limit / max(df.count(), 1)) if fraction is None else fraction
    row_hash = xxhash64(*df.columns)
    sampled_df = df.filter(
        pmod(row_hash, lit(_SAMPLE_HASH_BUCKETS)) < fraction * _SAMPLE_HASH_BUCKETS
    ).distinct()
    return sampled_df.orderBy(xxhash64(row_hash), *df.columns).limit(limit)


def partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition `df` evenly on `order_by` and add the partition id as `piece`.

    The result is materialized because recomputing it could sample different partition boundaries.
    """
    partitioned_df = df.repartitionByRange(
        target_parallelism(df.sparkSession), *order_by
    )
    return materialize(
        partitioned_df.withColumn("piece", spark_partition_id()), "ranges"
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the sum of `value` over the preceding rows in each group. Scales to groups of any size.

    The `piece` column must number consecutive range partitions of `order_by`. Each partition is summed independently,
    and only the subtotals are combined across partitions.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    offset_window = (
        Window.partitionBy(*(f"_piece.{key}" for key in group_by))
        .orderBy("_piece.piece")
        .rowsBetween(*preceding_frame)
    )
    local_window = (
        Window.partitionBy("_piece").orderBy(*order_by).rowsBetween(*preceding_frame)
    )
    keyed_df = df.withColumn("_piece", struct(*group_by, "piece"))
    subtotals_df = keyed_df.groupBy("_piece").agg(F.sum(value).alias("_subtotal"))
    offsets_df = subtotals_df.select(
        "_piece", F.sum("_subtotal").over(offset_window).alias("_base")
    )
    prefix_sum = coalesce("_base", lit(0)) + coalesce(
        F.sum(value).over(local_window), lit(0)
    )
    return (
        keyed_df.join(offsets_df, "_piece")
        .withColumn(output_col, prefix_sum)
        .drop("_piece", "_base")
    )

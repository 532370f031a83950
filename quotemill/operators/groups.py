"""Skew-resistant top-row selection, aggregations and joins that avoid shuffling a whole group to one task."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    desc,
    explode,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from quotemill.workspace import target_parallelism

_COPIES_PER_TASK = 100_000


def top_row_per_group(
    df: DataFrame, keys: Sequence[str], *order_cols: Column | str
) -> DataFrame:
    """Return the `keys` and `order_cols` of each group's top row, ordered by `order_cols` descending, nulls last.

    Unlike a ranking window, this allows partial aggregation before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_cols)).alias("best"))
        .select(*keys, "best.*")
    )


def broadcast_days(daily_df: DataFrame) -> DataFrame:
    """Mark a DataFrame with one narrow row per calendar day for broadcast.

    Its size depends on the date range, not the data volume: a century is under 37,000 rows. Shuffling the
    other side by day instead would put all of a day's coins into one task.
    """
    return broadcast(daily_df)


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: str,
    **aggregations: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group-level aggregates to `df`, each specified as `(F.sum, F.min or F.max, value)`.

    Groups are salted by a hash of `salt_by`. Only the per-salt subtotals are merged, then joined back on key and salt.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(target_parallelism(df.sparkSession)))
    )
    subtotals = salted.groupBy(key, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items())
    )
    window = Window.partitionBy(key)
    totals = subtotals.withColumns(
        {
            name: agg_fn(col(name)).over(window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted.join(totals, [key, "_salt"]).drop("_salt")


def salted_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join on `key`, salting the hot keys of `left` to spread them across tasks.

    Keys are counted first, so `left` should be cheap to read twice. The most frequent keys, at most one per task, get
    salts in proportion to their row counts. `right` is replicated per salt: at most one extra copy per task in total.
    """
    task_count = target_parallelism(left.sparkSession)
    key_hash = xxhash64(col(key).cast(left.schema[key].dataType.simpleString()))
    top_key_counts = dict(
        left.groupBy(key_hash).count().orderBy(desc("count")).take(task_count)
    )
    rows_per_task = sum(top_key_counts.values()) / task_count
    hot_key_salts = {
        value: math.ceil(count / rows_per_task)
        for value, count in top_key_counts.items()
        if count > rows_per_task
    }
    if not hot_key_salts:
        return left.join(right, key, how)
    salt_count_map = map_from_arrays(
        lit(list(hot_key_salts)).cast("array<long>"), lit(list(hot_key_salts.values()))
    )
    salt_count = when(
        key_hash.isin(*hot_key_salts), salt_count_map[key_hash]
    ).otherwise(1)
    # Unlike a row hash, the partition ID also spreads duplicate rows, and it is still stable across task retries.
    salted = left.withColumn("_salt", spark_partition_id() % salt_count)
    replicated = right.withColumn("_salt", explode(sequence(lit(0), salt_count - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def subtract_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the multiset difference of `left` minus `right`, treating nulls as equal.

    Unlike `exceptAll`, this spreads the copies of a heavily duplicated row across several tasks.
    """
    columns = left.columns
    missing_count = col("_lacking")
    signed = left.withColumn("_sign", lit(1)).unionByName(
        right.withColumn("_sign", lit(-1))
    )
    count_diffs = (
        signed.groupBy(*columns)
        .agg(F.sum("_sign").alias("_lacking"))
        .filter(missing_count > 0)
    )
    remaining_counts = sequence(
        missing_count, lit(1).cast("long"), lit(-_COPIES_PER_TASK).cast("long")
    )
    chunks = count_diffs.withColumn("_lacking", explode(remaining_counts)).hint(
        "rebalance"
    )
    copies = array_repeat(
        lit(0), least(missing_count, lit(_COPIES_PER_TASK)).cast("int")
    )
    return chunks.withColumn("_copy", explode(copies)).select(*columns)

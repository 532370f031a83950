"""Skew-resistant window operations over ordered rows per key.

A window partitioned by coin sends the largest coin's entire history through one task. `Slices`
range-partitions each hot key into slices of similar size. Windows are evaluated within a slice, and
cross-slice state comes from one summary row per slice. The slice boundaries affect only load
balancing, never the result.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    rank,
    row_number,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from quotemill.operators.matrices import list_lengths
from quotemill.workspace import create_empty_df, target_parallelism

# Slice ID: 0 if the row's key is not sliced, otherwise ascending from 1 in sort order. Rows
# exactly on a boundary get an even ID, and therefore a dedicated slice.
SLICE_COL = "_slice"
IS_SLICED_COL = "_is_cut"

# Minimum target rows per slice; smaller slices are not worth the overhead.
MIN_ROWS_SETTING = "spark.quotemill.minSliceRows"
_MIN_ROWS = 5_000

_SLICES_PER_TASK = 16
_MAX_SLICES = 50_000
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate, decomposed so that it can be computed per slice.

    `within` computes it within one slice. `aggregate` reduces `value` per slice, and then across all
    preceding slices (or all following slices if `ahead`). `merge` combines the two results.
    """

    within: Callable[[WindowSpec], Column]
    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    ahead: bool = False


def running_max(value: Column) -> RunningAggregate:
    """Build an aggregate for the maximum non-null `value` up to and including each row."""
    return RunningAggregate(
        lambda window: F.max(value).over(_through_current(window)),
        value,
        F.max,
        greatest,
    )


def next_non_null(name: str) -> RunningAggregate:
    """Build an aggregate for the next non-null value after each row. The column must ascend in sort order."""
    return RunningAggregate(
        expr(f"lead(`{name}`) IGNORE NULLS").over,
        col(name),
        F.min,
        coalesce,
        ahead=True,
    )


def running_count() -> RunningAggregate:
    """Build an aggregate for the 1-based row number."""
    return RunningAggregate(
        row_number().over,
        lit(1),
        F.sum,
        lambda local, offset: local + zeroifnull(offset),
    )


@dataclass(frozen=True)
class Slices:
    """Range boundaries on `order` for the hot values of `key`.

    `cuts` has one row per sliced key, with a sorted array `cuts` of at most `most_cuts` boundaries.
    The key and order columns must be non-null. Only `with_rank` and `with_greatest_as_of` treat rows
    with the same key and order as ties; the other methods order such rows arbitrarily.
    """

    key: str
    order: str
    cuts: DataFrame
    most_cuts: int

    @classmethod
    def balancing(cls, df: DataFrame, key: str, order: str) -> "Slices":
        """Sample boundaries that balance `df`, or similarly distributed data, as a range partitioner would.

        `_MAX_SLICES` bounds their number regardless of data size, so the boundaries and the per-slice
        summaries are safe to broadcast.
        """
        spark, row_count = df.sparkSession, df.count()
        schema = StructType(
            [df.schema[key], StructField("cuts", ArrayType(df.schema[order].dataType))]
        )
        min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(_MIN_ROWS)))
        num_slices = min(
            _SLICES_PER_TASK * target_parallelism(spark),
            _MAX_SLICES,
            row_count // min_rows,
        )
        if num_slices < 2:
            return cls(key, order, create_empty_df(spark, schema), 0)

        sampled = (
            df.select(key, order)
            .sample(min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count), seed=0)
            .dropna()
        )
        bounds = F.filter(
            sort_array(collect_list(order)),
            lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0,
        )
        bounds_table = (
            sampled.groupBy(key)
            .agg(array_distinct(bounds).alias("cuts"))
            .filter("size(cuts) > 0")
            .toArrow()
        )
        sizes = list_lengths(bounds_table["cuts"])
        if sizes.sum() > 2 * _MAX_SLICES:
            raise RuntimeError("the rows grew between being counted and being cut")
        return cls(
            key,
            order,
            spark.createDataFrame(bounds_table, schema),
            int(sizes.max(initial=0)),
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add `SLICE_COL` and `IS_SLICED_COL`, using a binary search over each key's boundaries."""
        labelled = df.join(broadcast(self.cuts), self.key, "left").withColumn(
            "_passed", lit(0)
        )
        for step in (
            2**power for power in reversed(range(self.most_cuts.bit_length()))
        ):
            next_index = f"_passed + IF(get(cuts, _passed + {step - 1}) < `{self.order}`, {step}, 0)"
            labelled = labelled.withColumn("_passed", expr(next_index))
        slice_expr = f"IF(cuts IS NULL, 0, 2 * _passed + IF(get(cuts, _passed) = `{self.order}`, 2, 1))"
        # Emit the ID from a generator so predicate pushdown cannot inline every search step into filters.
        slice_id = explode(array(expr(slice_expr))).alias(SLICE_COL)
        return labelled.select(
            *df.columns, slice_id, isnotnull("cuts").alias(IS_SLICED_COL)
        )

    def with_running(
        self,
        df: DataFrame,
        summary_source: DataFrame | None = None,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add `SLICE_COL` and the given running aggregates, computed across all slices of each key.

        `summary_source` is an optional DataFrame that yields the same per-slice summaries more cheaply,
        such as the input of an aggregation that only deduplicated rows.
        """
        key_window = Window.partitionBy(self.key)
        slice_window = self._slice().orderBy(self.order)
        summaries, cross_slice_aggs, merged = {}, {}, {}
        for name, agg in aggregates.items():
            cross_slice_window = _before_current(
                key_window.orderBy(desc(SLICE_COL) if agg.ahead else SLICE_COL)
            )
            summaries[name] = agg.aggregate(agg.value)
            cross_slice_aggs[name] = agg.aggregate(col(name)).over(cross_slice_window)
            merged[name] = agg.merge(col(f"_own_{name}"), col(name))
        labelled = self.label(df)
        summary_input = (
            labelled if summary_source is None else self.label(summary_source)
        )
        per_slice = self._carried(summary_input, summaries, cross_slice_aggs)
        return (
            labelled.withColumns(
                {
                    f"_own_{name}": agg.within(slice_window)
                    for name, agg in aggregates.items()
                }
            )
            .join(per_slice, [self.key, SLICE_COL], "left")
            .select(
                *df.columns,
                SLICE_COL,
                *(column.alias(name) for name, column in merged.items()),
            )
        )

    def with_rank(
        self, df: DataFrame, name: str, *, total: str, descending: bool = False
    ) -> DataFrame:
        """Add each row's rank within its key as `name` and the key's row count as `total`. Ties share a rank."""
        direction = desc if descending else asc
        key_window = Window.partitionBy(self.key)
        slice_window = self._slice_without_ties(df)
        cross_slice_aggs = {
            name: F.sum(name).over(
                _before_current(key_window.orderBy(direction(SLICE_COL)))
            ),
            total: F.sum(name).over(key_window),
        }
        labelled = self.label(df)
        return labelled.join(
            self._carried(labelled, {name: count("*")}, cross_slice_aggs),
            [self.key, SLICE_COL],
            "left",
        ).select(
            *df.columns,
            (
                rank().over(slice_window.orderBy(direction(self.order)))
                + zeroifnull(name)
            ).alias(name),
            coalesce(total, count("*").over(slice_window)).alias(total),
        )

    def with_greatest_as_of(
        self, df: DataFrame, values: dict[str, Column]
    ) -> DataFrame:
        """Add the running maximum per key of each of `values`, including rows tied with the current row."""
        key_window = Window.partitionBy(self.key).orderBy(SLICE_COL)
        cross_slice_aggs = {
            name: greatest(
                F.max(name).over(_before_current(key_window)),
                when(is_on_slice_boundary(), col(name)),
            )
            for name in values
        }
        labelled = self.label(df)
        per_slice = self._carried(
            labelled,
            {name: F.max(value) for name, value in values.items()},
            cross_slice_aggs,
        )
        slice_window = self._slice_without_ties(df).orderBy(self.order)
        return (
            labelled.withColumns(
                {
                    f"_own_{name}": F.max(value).over(slice_window)
                    for name, value in values.items()
                }
            )
            .join(per_slice, [self.key, SLICE_COL], "left")
            .select(
                *df.columns,
                *(greatest(f"_own_{name}", name).alias(name) for name in values),
            )
        )

    def where_neighbours(
        self,
        df: DataFrame,
        value_col: str,
        radius: int,
        condition: Callable[[Column], Column],
    ) -> DataFrame:
        """Add a `neighbours` array column and keep the rows where it satisfies `condition`.

        The array holds `value_col` for the `radius` rows on each side, null-padded at either end of the key.
        """
        order = col(self.order)
        neighbours = col("neighbours")
        slice_window = self._slice().orderBy(order)

        def get_neighbour_values(window: WindowSpec) -> Column:
            return array(
                *(
                    lead(value_col, offset).over(window)
                    for offset in range(-radius, radius + 1)
                    if offset
                )
            )

        def is_near_boundary(distance: int) -> Column:
            at_edge = (
                lag(order, distance).over(slice_window).isNull()
                | lead(order, distance).over(slice_window).isNull()
            )
            return col(IS_SLICED_COL) & at_edge

        with_neighbours = self.label(df).withColumns(
            {
                "neighbours": get_neighbour_values(slice_window),
                "_partial": is_near_boundary(radius),
                "_seam": is_near_boundary(2 * radius),
            }
        )
        # Only the few rows near a key's slice boundaries share a window partition; every other row gets its own.
        boundary_window = Window.partitionBy(
            self.key, when(~col("_seam"), order)
        ).orderBy(order)
        return (
            with_neighbours.filter(col("_seam") | condition(neighbours))
            .withColumn(
                "neighbours",
                when(col("_partial"), get_neighbour_values(boundary_window)).otherwise(
                    neighbours
                ),
            )
            .filter(condition(neighbours))
            .select(*df.columns, "neighbours")
        )

    def runs(self, df: DataFrame, value_col: str, keep: Column) -> DataFrame:
        """Return each key's maximal runs of consecutive equal `value_col`, with `run_start`, `run_end` and `points`.

        The `keep` predicate filters the runs and is applied as early as possible.
        """
        order = col(self.order)
        current = col(value_col)
        slice_window = self._slice().orderBy(order)
        flagged = self.label(df).withColumns(
            {
                "_changed": ~current.eqNullSafe(lag(current).over(slice_window)),
                "_opens": col(IS_SLICED_COL) & lag(order).over(slice_window).isNull(),
                "_closes": col(IS_SLICED_COL) & lead(order).over(slice_window).isNull(),
            }
        )
        partial_runs = (
            flagged.withColumn(
                "_run", count_if("_changed").over(_through_current(slice_window))
            )
            .groupBy(self.key, SLICE_COL, "_run", value_col)
            .agg(
                F.min(order).alias("run_start"),
                F.max(order).alias("run_end"),
                count("*").alias("points"),
                bool_or("_opens").alias("_opens"),
                bool_or(col("_opens") | col("_closes")).alias("_seam"),
            )
            .filter(col("_seam") | keep)
            .withColumn("_alone", when(~col("_seam"), col("run_start")))
        )
        boundary_window = Window.partitionBy(self.key, "_alone").orderBy("run_start")
        is_continuation = col("_opens") & current.eqNullSafe(
            lag(current).over(boundary_window)
        )
        return (
            partial_runs.withColumn("_changed", ~is_continuation)
            .withColumn(
                "_run", count_if("_changed").over(_through_current(boundary_window))
            )
            .groupBy(self.key, "_alone", "_run", value_col)
            .agg(
                F.min("run_start").alias("run_start"),
                F.max("run_end").alias("run_end"),
                F.sum("points").alias("points"),
            )
            .filter(keep)
            .drop("_alone", "_run")
        )

    def _slice(self) -> WindowSpec:
        return Window.partitionBy(self.key, SLICE_COL)

    def _slice_without_ties(self, df: DataFrame) -> WindowSpec:
        """Return a slice window that salts boundary slices, where hot values land. Their rows tie, so splitting is safe."""
        return Window.partitionBy(
            self.key, SLICE_COL, when(is_on_slice_boundary(), xxhash64(*df.columns))
        )

    def _carried(
        self,
        labelled: DataFrame,
        summaries: dict[str, Column],
        cross_slice_aggs: dict[str, Column],
    ) -> DataFrame:
        """Broadcast one row per slice of each sliced key, with `cross_slice_aggs` computed over the key's `summaries`."""
        return broadcast(
            labelled.filter(IS_SLICED_COL)
            .groupBy(self.key, SLICE_COL)
            .agg(*(summary.alias(name) for name, summary in summaries.items()))
            .select(
                self.key,
                SLICE_COL,
                *(column.alias(name) for name, column in cross_slice_aggs.items()),
            )
        )


def is_on_slice_boundary() -> Column:
    """Check whether a labelled row is in a boundary slice, where all rows have the same order value."""
    return (col(SLICE_COL) > 0) & (col(SLICE_COL) % 2 == 0)


def _before_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _through_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

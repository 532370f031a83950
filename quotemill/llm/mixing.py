"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents, reshuffled on every pass. A document's virtual finish time is the source's
cumulative word count, including that document, divided by the source's share of the targets. All queues are
range-sorted by finish time into one stream, which is truncated at the budget. Every prefix of the stream therefore
matches the target mix to within about one document per source.

Only ids and sizes are sorted, and no source is aggregated in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    nanvl,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from quotemill.llm.frames import (
    document_key,
    partition_by_range,
    with_exclusive_prefix_sum,
)
from quotemill.llm.texts import word_count
from quotemill.operators.groups import salted_join
from quotemill.workspace import materialize, target_parallelism


@dataclass(frozen=True)
class MixPlan:
    """Mix settings: sample `budget_share` times the corpus word count, each document at most `max_repeats` times."""

    budget_share: float = 1.0
    max_repeats: int = 1
    seed: int = 0

    def __post_init__(self):
        if self.budget_share < 0 or self.max_repeats < 1:
            raise ValueError(
                "the budget cannot be negative, and a document must be allowed at least once"
            )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return `(source, weight)`, assigning `cycle` round-robin to sources in code point order, nulls last."""
    order = [asc_nulls_last("source")]
    ranked = with_exclusive_prefix_sum(
        partition_by_range(docs.select("source").distinct(), order),
        "rank",
        lit(1),
        order,
    )
    weight = lit([float(weight) for weight in cycle])[
        (col("rank") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def compute_mix_allocations(
    docs: DataFrame, weights: DataFrame, plan: MixPlan = MixPlan()
) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, the source's `target`, words `taken` and `source` per row of `docs`.

    `docs` needs `doc_id`, `source` and `text`; `weights` needs `source` and `weight`. Sizes are word counts. The
    budget is split by weight. Targets are capped at `max_repeats` times the source size, with the excess redistributed.

    Null is a valid source. Weights are summed per source, and sources without a positive total are excluded. Null
    and blank texts have size 0 and are never sampled. Rows identical in all three columns are scheduled together and
    sampled equally often. The result depends on the seed, but not on row order or partitioning.
    """
    grouped = _build_schedule(docs, weights, plan).groupBy(
        "key", "size", "n_rows", "source_size", "target"
    )
    totals = grouped.agg((count_if("is_taken") * col("size")).alias("taken"))
    exploded = totals.withColumn(
        "row", explode(sequence(lit(1).cast("long"), "n_rows"))
    )
    return exploded.select(
        "key.doc_id", "size", "source_size", "target", "taken", "key.source"
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    plan: MixPlan = MixPlan(),
    position_column: str | None = None,
) -> DataFrame:
    """Return each row of `docs`, unchanged, as many times as `compute_mix_allocations` samples it.

    If given, `position_column` holds the row's word offset in the mixed stream; sort by it to get the stream order.
    """
    sampled = _build_schedule(docs, weights, plan).filter("is_taken")
    positions = materialize(
        sampled.groupBy("key").agg(collect_list("position").alias("positions")),
        "mix-places",
    )
    joined = docs.select(_entry_key().alias("key"), struct("*").alias("row")).join(
        positions, "key"
    )
    row = (
        col("row").withField(f"`{position_column}`", col("position"))
        if position_column
        else col("row")
    )
    return (
        joined.withColumn("position", explode("positions"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _entry_key() -> Column:
    return document_key().withField("source", col("source"))


def _build_schedule(docs: DataFrame, weights: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row per entry and pass, with its stream `position` and an `is_taken` flag."""
    doc_sizes = docs.select(
        _entry_key().alias("key"), word_count(col("text")).alias("size")
    )
    counts = doc_sizes.groupBy("key", "size").agg(
        count("*").alias("n_rows"), F.sum("size").alias("words")
    )
    entries = materialize(counts, "mix-entries").withColumn(
        "queue", struct("key.source")
    )
    targets, budget = _compute_source_targets(entries, weights, plan)

    # The sort key is a hash, so its leading bits split each queue into evenly sized, contiguous ranges.
    prefix_bits = target_parallelism(docs.sparkSession).bit_length()
    with_targets = salted_join(entries, targets, "queue")
    passes = with_targets.withColumn(
        "pass", explode(sequence(lit(1), lit(plan.max_repeats)))
    )
    shuffled = passes.withColumn("draw", xxhash64(lit(plan.seed), "pass", "key"))
    bucketed = shuffled.withColumn(
        "piece", struct("pass", shiftright("draw", 64 - prefix_bits))
    )
    with_offsets = with_exclusive_prefix_sum(
        bucketed, "ahead", col("words"), ["draw", "key"], ["queue"]
    )

    finish_time = try_divide(
        col("ahead") + col("words"), try_divide("target", lit(budget))
    )
    scheduled = with_offsets.withColumn("finish", finish_time).drop(
        "queue", "ahead", "piece"
    )
    order = [asc_nulls_last("finish"), "draw", "key", "pass"]
    stream = with_exclusive_prefix_sum(
        partition_by_range(scheduled, order), "position", col("words"), order
    )
    within_budget = col("position") + col("words") <= budget
    return stream.withColumn(
        "is_taken", within_budget & col("finish").isNotNull() & (col("words") > 0)
    )


def _compute_source_targets(
    entries: DataFrame, weights: DataFrame, plan: MixPlan
) -> tuple[DataFrame, float]:
    """Return `(queue, source_size, target)` per source, along with the total word budget."""
    sizes = entries.groupBy("queue").agg(F.sum("words").alias("source_size"))
    weight_sums = weights.groupBy(struct("source").alias("queue")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(sizes.join(weight_sums, "queue", "left"), "mix-sources")
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    cap = col("source_size") * plan.max_repeats
    budget = float(
        plan.budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    )

    # Water-filling: raise `level` (words per unit of weight) while capped sources leave budget to redistribute.
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        allocated, active_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not active_weight
            or (next_level := (budget - (allocated or 0)) / active_weight) <= level
        ):
            return (
                sources.select(
                    "queue", "source_size", least(cap, weight * level).alias("target")
                ),
                budget,
            )
        level = next_level

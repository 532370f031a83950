"""Cross-document line deduplication for boilerplate such as menus and footers, using only DataFrame operations.

Texts are split on line feeds. Each line's dedup key is the line with ASCII whitespace trimmed and A-Z lowercased.
The first document containing a key keeps all lines with that key; they are removed from every other document.
Lines whose key is shorter than `min_chars` code points are always kept. Keys are compared by a 128-bit hash.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    isnull,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from quotemill.llm.frames import document_key
from quotemill.llm.line_runs import HASH_COLUMNS, LineRunStore
from quotemill.llm.texts import WHITE_SPACE, ascii_lower
from quotemill.workspace import materialize, new_work_folder


def dedup_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4) -> DataFrame:
    """Deduplicate lines of `text`, adding `n_lines`, `n_dropped` and `kept_text`. The lowest `doc_id` takes priority.

    Integer ids are split into `batches` ascending ranges and processed against a new run store; the batch count does
    not affect the result. A null or empty text counts as one empty line. Rows sharing an id are treated as one
    document, but each is returned. Rows with a null id are treated as a single document that sorts last.
    """
    spark = docs.sparkSession
    quantiles = [i / batches for i in range(1, batches + 1)]
    bounds = sorted(
        set(docs.agg(percentile_approx("doc_id", quantiles)).first()[0] or [])
    )[:-1]
    batch_id = size(
        F.filter(
            lit(bounds).cast("array<long>"),
            lambda x: isnull("doc_id") | (x < col("doc_id")),
        )
    )

    hashed = _hash_lines(docs, min_chars).withColumn("batch", batch_id)
    work_dir = new_work_folder(spark, "lines")
    hashed.write.partitionBy("batch").parquet(work_dir)
    lines = spark.read.schema(hashed.schema).parquet(work_dir)
    store = LineRunStore(spark, new_work_folder(spark, "line-runs"))
    duplicates = [
        _find_duplicate_lines(lines.filter(col("batch") == i), store, i)
        for i in range(len(bounds) + 1)
    ]
    return _without(docs, reduce(DataFrame.union, duplicates))


def dedup_batch(
    docs: DataFrame, store: LineRunStore, batch_id: int, min_chars: int = 10
) -> DataFrame:
    """Apply `dedup_lines` incrementally to one batch. Documents from earlier batches take priority.

    Idempotent and safe to use in `foreachBatch`: replaying a batch returns the same result.
    """
    return _without(
        docs,
        _find_duplicate_lines(
            materialize(_hash_lines(docs, min_chars), "lines"), store, batch_id
        ),
    )


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the document key, line number and hash of every line long enough to be deduplicated."""
    keyed_docs = docs.select(document_key().alias("key"), "text").select(
        "key.*", "text"
    )
    lines = keyed_docs.select(
        "doc_id",
        "text_hash",
        posexplode(_split_lines(col("text"))).alias("number", "line"),
    )
    trimmed = lines.withColumn("line", btrim("line", lit(WHITE_SPACE))).filter(
        length("line") >= min_chars
    )
    normalized = trimmed.withColumn("line", ascii_lower(col("line")))
    return normalized.withColumns(
        {name: xxhash64(lit(name), "line") for name in HASH_COLUMNS}
    ).drop("line")


def _find_duplicate_lines(
    lines: DataFrame, store: LineRunStore, batch_id: int
) -> DataFrame:
    """Return the numbers of the lines first seen in another document, per document `key` in the batch."""
    first_seen = store.admit(lines, batch_id).select(
        struct(*HASH_COLUMNS, "owner").alias("claim")
    )
    # Include the document id in the join key to avoid skew from lines that appear in many documents.
    keyed = lines.withColumn(
        "claim", struct(*HASH_COLUMNS, col("doc_id").cast("long").alias("owner"))
    )
    by_document = keyed.join(first_seen, "claim", "left_anti").groupBy(
        struct("doc_id", "text_hash").alias("key")
    )
    return materialize(
        by_document.agg(collect_set("number").alias("dropped")), "repeated-lines"
    )


def _without(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    joined = docs.select(document_key().alias("key"), struct("*").alias("row")).join(
        duplicates, "key", "left"
    )
    with_lines = joined.select(
        "row", "dropped", _split_lines(col("row.text")).alias("lines")
    )
    lines, dropped = col("lines"), col("dropped")
    kept_lines = transform(
        array_except(sequence(lit(0), size(lines) - 1), dropped), lambda i: lines[i]
    )
    row = (
        col("row")
        .withField("n_lines", size(lines).cast("long"))
        .withField("n_dropped", coalesce(array_size(dropped), lit(0)).cast("long"))
        .withField(
            "kept_text",
            array_join(when(dropped.isNull(), lines).otherwise(kept_lines), "\n"),
        )
    )
    return with_lines.select(row.alias("row")).select("row.*")

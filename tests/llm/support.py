"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from quotemill.workspace import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for two synthetic languages.
SYLLABLES = {
    "ka": ["ka", "ki", "to", "mu", "na", "shi"],
    "öl": ["öl", "ber", "sch", "ung", "ß", "ei"],
}

# Names that collide with the operators' internal columns, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "_spare0",
    "row",
    "KEY",
    "node",
    "root",
    "piece",
    "size",
    "lines",
    "position",
    "a.b",
    "a b",
)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, DataType.fromDDL(schema))


def create_texts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add the conflicting columns and `extra_cols` to `df`, all set to the sentinel value 'mine'."""
    return df.withColumns(
        dict.fromkeys((*CONFLICTING_COLUMN_NAMES, *extra_cols), lit("mine"))
    )


def conflicting_columns_preserved(rows: list[dict]) -> bool:
    return bool(rows) and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def generate_text(rng: random.Random, num_words: int, language: str = "ka") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def ascii_lower(text: str) -> str:
    return "".join(char.lower() if "A" <= char <= "Z" else char for char in text)


def find_connected_components(nodes: Sequence, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its component, propagating labels until convergence."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )

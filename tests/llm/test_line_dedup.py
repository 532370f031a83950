"""All test texts are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from quotemill.llm.line_dedup import dedup_batch, dedup_lines
from quotemill.llm.line_runs import LineRunStore
from quotemill.sources.storage import StoragePath
from tests.llm.support import (
    ascii_lower,
    get_executed_plan,
    conflicting_columns_preserved,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_column, collect_rows, stop


def deduplicate_lines_brute_force(docs):
    first_doc_by_line, results = {}, []
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0)):
        keyed_lines = [
            (line, ascii_lower(line.strip(" \t\n\x0b\x0c\r")))
            for line in (text or "").split("\n")
        ]
        kept_lines = [
            line
            for line, key in keyed_lines
            if len(key) < 10 or first_doc_by_line.setdefault(key, doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                len(keyed_lines),
                len(keyed_lines) - len(kept_lines),
                "\n".join(kept_lines),
            )
        )
    return results


@pytest.mark.parametrize("batches", [1, 5])
def test_dedup_matches_brute_force_regardless_of_batch_count(spark, batches):
    rng = random.Random(7)
    lines = [
        "",
        "nine char",
        "ten chars!",
        "😀" * 9,
        "Élan élan x",
        "élan élan x",
        "\u00a0ten chars!",
    ]
    lines += [
        template.format(n)
        for n in range(150)
        for template in ("common line {}", " \tCOMMON Line {}\r")
    ]
    docs = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(12))))
        for doc_id in range(-50, 150)
    ]
    long_text = "\n".join(f"line number {n}" for n in range(60_000))
    docs += [
        (200, None),
        (201, ""),
        docs[3],
        docs[90],
        (7, "only here at all"),
        (300, long_text),
        (301, long_text),
    ]
    docs += [
        (None, "only here at all\nfirst without an id"),
        (None, "first without an id"),
    ]
    rng.shuffle(docs)
    deduped_df = dedup_lines(
        with_conflicting_columns(create_texts_df(spark, docs), "n_lines"),
        batches=batches,
    )
    actual = collect_rows(deduped_df)
    columns = ("doc_id", "n_lines", "n_dropped", "kept_text")
    assert Counter(tuple(map(row.get, columns)) for row in actual) == Counter(
        deduplicate_lines_brute_force(docs)
    )
    assert conflicting_columns_preserved(actual)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(deduped_df))


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_texts_df(spark, [])).collect() == []


def test_earlier_batches_take_precedence_and_retries_are_idempotent(
    spark, tmp_path, monkeypatch
):
    def run_batch(batch_id, doc_id, text):
        return collect_sorted_column(
            dedup_batch(
                create_texts_df(spark, [(doc_id, text)]),
                LineRunStore(spark, store_dir),
                batch_id,
            ),
            "kept_text",
        )

    store_dir = f"{tmp_path}/the team's runs"
    assert run_batch(0, 9, "a shared footer") == ["a shared footer"]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "create_text", stop)
        run_batch(1, 1, "something new\na shared footer")
    for _ in range(2):
        assert run_batch(1, 1, "something new\na shared footer") == ["something new"]
    with pytest.raises(ValueError, match="batch 2"):
        run_batch(3, 2, "")


def test_runs_are_compacted_by_level_and_never_shuffled(spark, tmp_path, monkeypatch):
    store = LineRunStore(spark, str(tmp_path), buckets=3)
    plans = []
    original_write = LineRunStore._write
    monkeypatch.setattr(
        LineRunStore,
        "_write",
        lambda self, df: plans.append(get_executed_plan(df))
        or original_write(self, df),
    )
    for batch_id in range(5):
        lines_df = spark.range(10 * batch_id + 10).withColumns(
            dict.fromkeys(("high", "low", "doc_id"), col("id"))
        )
        assert collect_sorted_column(store.admit(lines_df, batch_id), "owner") == list(
            range(10 * batch_id, 10 * batch_id + 10)
        )
    assert [list(map(len, store.levels(batch_id))) for batch_id in range(5)] == [
        [1],
        [2],
        [1, 1],
        [2, 1],
        [1, 0, 1],
    ]
    assert len(list(tmp_path.glob(f"{store.levels(4)[2][0]}/*.parquet"))) == 3
    assert all(
        "SortMergeJoin" in plan and "Bucketed: false" not in plan for plan in plans[1:]
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]

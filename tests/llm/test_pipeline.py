"""End-to-end pipeline tests on a synthetic corpus with one injected test case per stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from quotemill.llm.token_store import TokenReader
from quotemill.workspace import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_df,
    conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

CLEAN_DOC_IDS = set(range(60))
COPY, ORIGINAL, NEAR_COPY, QUOTING, ONLY_QUOTE, UNLABELLED = range(100, 106)
UNKNOWN_LANGUAGE_DOC_IDS = {200, 201, 202}


def write_corpus(spark, data_dir, docs_df, benchmark_texts):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_df(
        spark, "item_id long, text string", enumerate(benchmark_texts)
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory, tokenizer_dir):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    rng = random.Random(19)
    benchmark_text = generate_text(rng, 25)
    long_text = generate_text(rng, 100_000)
    languages = {doc_id: ("ka", "öl")[doc_id % 2] for doc_id in CLEAN_DOC_IDS}
    rows = [
        (doc_id, generate_text(rng, 80, lang), lang, f"source {doc_id % 3}")
        for doc_id, lang in languages.items()
    ]
    injected_texts = {
        COPY: rows[0][1].upper(),
        ORIGINAL: long_text,
        NEAR_COPY: f"{long_text} kaki",
        ONLY_QUOTE: benchmark_text,
    }
    injected_texts |= {
        QUOTING: f"{generate_text(rng, 40)}. {benchmark_text}. Kaki {generate_text(rng, 40)}",
        200: None,
        201: "",
        202: "12 34",
    }
    rows += [
        (doc_id, text, "ka", "source 0") for doc_id, text in injected_texts.items()
    ]
    rows += [
        rows[1],
        (UNLABELLED, generate_text(rng, 50), None, None),
        (None, generate_text(rng, 50), "ka", "source 1"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, [(*row, len(row[1] or "")) for row in rows]),
        "score",
        "copy",
    )
    data_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), docs_df, [benchmark_text, None]
    )
    rows_by_stage = {"input": collect_rows(docs_df)}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        rows_by_stage[name] = collect_rows(docs_df)
    return rows_by_stage


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_all_stages_except_last_preserve_input_columns(outputs):
    for rows in list(outputs.values())[:-1]:
        assert list(rows[0]) == list(outputs["input"][0])
        assert conflicting_columns_preserved(rows)


def test_language_id_drops_only_unknown_language_documents(outputs):
    assert ids(outputs["input"]) - ids(outputs["language_id"]) == Counter(
        UNKNOWN_LANGUAGE_DOC_IDS
    )


def test_near_dedup_keeps_one_document_per_cluster(outputs):
    assert ids(outputs["language_id"]) - ids(outputs["simhash_near_dedup"]) == Counter(
        [1, COPY, NEAR_COPY]
    )


def test_decontamination_removes_benchmark_passages_and_preserves_clean_documents(
    outputs,
):
    before = outputs["simhash_near_dedup"]
    after = outputs["benchmark_decontamination"]
    assert ids(before) - ids(after) == Counter([ONLY_QUOTE])
    [changed_row] = [row for row in after if row not in before]
    assert (changed_row["doc_id"], changed_row["n_chars"]) == (
        QUOTING,
        len(changed_row["text"]),
    )
    assert ". \n. Kaki " in changed_row["text"]


def test_small_sources_are_upsampled_and_all_mixed_rows_are_stored(outputs):
    mixed_rows = outputs["source_mixing"]
    stored_rows = sorted(outputs["token_output"], key=lambda row: row["start"])
    small_source_doc_ids = [
        row["doc_id"]
        for row in outputs["benchmark_decontamination"]
        if row["source"] != "source 0"
    ]
    assert (
        {ids(mixed_rows)[doc_id] for doc_id in small_source_doc_ids}
        == {2}
        == {max(ids(mixed_rows).values())}
    )
    assert ids(stored_rows) == ids(mixed_rows)
    assert [row["start"] for row in stored_rows] == [
        0,
        *(row["start"] + row["n_tokens"] for row in stored_rows[:-1]),
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path, tokenizer_dir):
    data_dir = write_corpus(spark, tmp_path, create_df(spark, DOCUMENTS_SCHEMA, []), [])
    assert corpus_pipeline.run(spark, data_dir, f"{data_dir}/tokens").collect() == []
    assert TokenReader(f"{data_dir}/tokens").get(1) is None

"""All test texts are synthetic."""

import random
import zlib
from collections import Counter, deque
from itertools import batched
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from quotemill.llm import recipe, token_encoder
from quotemill.llm.perfect_hash import find_pilots, compute_slot
from quotemill.llm.queries import token_output
from quotemill.llm.token_encoder import TokenEncoder, Vocabulary
from quotemill.llm.token_store import BufferedFile, TokenReader, TokenStore
from tests.llm.support import (
    create_df,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import fetch_sql_rows


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return recipe.load_vocabulary(tokenizer_dir)


def encode_full_texts(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, vocabulary.end_id]
        for text in texts
    ]


@pytest.mark.parametrize("key_count", [0, 1, 2, 3, 17, 50_000])
def test_perfect_hash_is_minimal_and_collision_free(key_count):
    bucket_hashes, slot_hashes = np.random.default_rng(key_count).integers(
        2**64, size=(2, key_count), dtype=np.uint64
    )
    pilots, slots = find_pilots(bucket_hashes, slot_hashes)
    key_pilots = pilots[bucket_hashes % len(pilots)].tolist()
    assert sorted(slots) == list(range(key_count))
    assert [
        compute_slot(*key, key_count)
        for key in zip(slot_hashes.tolist(), key_pilots, strict=True)
    ] == slots.tolist()


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.ones(2, np.uint64), np.ones(2, np.uint64))


def test_per_word_encoding_matches_full_text_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(token_encoder, "_CACHE_BYTES", 100_000)
    rng, cache = random.Random(8), deque()
    encoder = TokenEncoder(vocabulary, cache)
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\u00a0\u2003\u0301\0aZΣİ7'.😀币",
        "'s",
        "<|endoftext|>",
        "x" * 50,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    payloads = [
        payload
        for batch in batched(texts, 7)
        for payload in encoder.encode(pa.array(batch)).to_pylist()
    ]
    assert 1 < len(cache) < 10
    assert [
        np.frombuffer(payload, "<u2").tolist() for payload in payloads
    ] == encode_full_texts(vocabulary, texts)


def test_whitespace_preserving_tokenizer_encodes_full_text_with_32_bit_ids(
    tokenizer_dir,
):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    with pytest.raises(ValueError, match="white space"):
        Vocabulary.load(path, 1, drops_white_space=True)
    uint32_vocabulary = Vocabulary.load(path, end_id=70_000)
    [payload] = (
        TokenEncoder(uint32_vocabulary, deque())
        .encode(pa.array(["two  words"]))
        .to_pylist()
    )
    assert [np.frombuffer(payload, "<u4").tolist()] == encode_full_texts(
        uint32_vocabulary, ["two  words"]
    )


def test_query_returns_token_metadata_for_every_document(spark, sample_dir, vocabulary):
    docs = fetch_sql_rows(sample_dir, "FROM documents ORDER BY doc_id")
    expected = []
    offset = 0
    for doc, token_ids in zip(
        docs, encode_full_texts(vocabulary, [doc["text"] for doc in docs]), strict=True
    ):
        expected.append(
            (
                doc["doc_id"],
                offset,
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4")),
                0,
            )
        )
        offset += len(token_ids)
    assert sorted(token_output(spark, sample_dir).collect()) == expected


def test_edge_case_rows_are_stored_in_order_and_retrievable_by_key(
    spark, tmp_path, vocabulary
):
    rows = [
        (None, "no id"),
        (-4, None),
        (0, ""),
        (3, "same"),
        (3, "same"),
        (2**62, generate_text(random.Random(9), 400_000)),
    ]
    encoded_docs = encode_full_texts(vocabulary, [text for _, text in rows])
    store_dir = tmp_path / "my tokens"
    store = TokenStore(spark, str(store_dir))
    store.write(
        with_conflicting_columns(create_texts_df(spark, rows[::-1]), "copy"),
        vocabulary,
        shards=3,
    )

    token_stream = np.concatenate(
        [np.fromfile(path, "<u2") for path in sorted(store_dir.glob("shard-*"))]
    )
    assert token_stream.tolist() == [
        token_id for token_ids in encoded_docs for token_id in token_ids
    ]
    reader = TokenReader(str(store_dir))
    copy_counts = Counter()
    offset = 0
    for (doc_id, _), token_ids in zip(rows, encoded_docs, strict=True):
        record = reader.get(doc_id, copy_counts[doc_id])
        assert (record.start, record.ids.tolist()) == (offset, token_ids)
        copy_counts[doc_id] += 1
        offset += len(token_ids)
    assert not any(reader.get(doc_id) for doc_id in range(4, 500))
    keys = [(3, 2), (3, 1), (3, 1), (None, 0), (2**62, 0), (0, None)]
    fetched_rows = store.fetch(
        create_df(spark, "doc_id long, copy int", keys)
    ).collect()
    assert Counter(row[:2] for row in fetched_rows) == Counter(keys)
    for doc_id, copy_index, *stored_values in fetched_rows:
        record = reader.get(doc_id, copy_index)
        assert stored_values == (
            [record.start, len(record.ids), record.ids.astype("<u4").tobytes()]
            if record
            else [None] * 3
        )
    assert {row[:2] for row in fetched_rows if row.start is None} == {(3, 2), (0, None)}
    with pytest.raises(FileExistsError):
        store.write(create_texts_df(spark, []), vocabulary)


@pytest.mark.parametrize(("read_ahead", "reads"), [(0, 25), (100, 3), (2**62, 1)])
def test_buffered_file_coalesces_adjacent_reads_and_raises_past_eof(read_ahead, reads):
    content = bytes(range(250))
    mock_file = Mock(wraps=pa.BufferReader(content))
    buffered_file = BufferedFile(mock_file, read_ahead)
    assert (
        b"".join(buffered_file.read_at(10, offset) for offset in range(0, 250, 10))
        == content
    )
    assert mock_file.read_at.call_count == reads
    assert buffered_file.read_at(200, 3) == content[3:203]
    with pytest.raises(EOFError):
        buffered_file.read_at(10, 245)


def test_empty_input_creates_empty_store(spark, tmp_path, vocabulary):
    store = TokenStore(spark, f"{tmp_path}/tokens")
    store.write(create_texts_df(spark, []), vocabulary)
    assert store.fetch(store.keys()).collect() == []
    assert TokenReader(store.location).get(1) is None


def test_failed_write_task_is_retried_without_corrupting_store(
    spark, tmp_path, vocabulary, monkeypatch
):
    original_encode = TokenEncoder.encode

    def fail_on_first_attempt(self, texts):
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError
        return original_encode(self, texts)

    monkeypatch.setattr(TokenEncoder, "encode", fail_on_first_attempt)
    texts = [f"text {doc_id}" for doc_id in range(20)]
    TokenStore(spark, f"{tmp_path}/tokens").write(
        create_texts_df(spark, enumerate(texts)), vocabulary, shards=2
    )
    reader = TokenReader(f"{tmp_path}/tokens")
    assert [
        reader.get(doc_id).ids.tolist() for doc_id in range(20)
    ] == encode_full_texts(vocabulary, texts)
    assert (
        len(list(tmp_path.glob("tokens/_draft-*")))
        == len(list(tmp_path.glob("tokens/shard-*")))
        == 2
    )

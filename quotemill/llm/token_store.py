"""A tokenized corpus stored as raw token id files, with a minimal perfect hash index for constant-time key lookups.

    shard-NNNNNN.bin   raw little-endian token ids; in file name order, the shards are sorted by ascending doc id
    index-NNNNNN.bin   one index partition: its key count, its pilots, and one slot per key
    keys/              the keys as Parquet, since the index stores only their fingerprints
    store.json         the token id dtype and index partition count; written last to mark the store as complete

A key is a `doc_id` and a zero-based `copy` number that distinguishes rows with the same id. Its SHA-256 digest
determines the index partition, bucket and slot, and provides the fingerprint used to detect missing keys.

Tasks access the files through `pyarrow.fs`. Each file is written to a temporary path and then renamed, so a failed
or duplicate task attempt never leaves a partial file at the final path.
"""

import hashlib
import json
import sys
import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    left,
    lit,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from quotemill.llm.frames import with_exclusive_prefix_sum
from quotemill.llm.perfect_hash import bucket_count, find_pilots, compute_slot
from quotemill.llm.texts import chunk_bounds
from quotemill.llm.token_encoder import TokenEncoder, Vocabulary
from quotemill.schemas import LONG, struct
from quotemill.sources.listing import resolve_file_system
from quotemill.sources.storage import StoragePath
from quotemill.workspace import materialize, target_parallelism

_HASH, _KEY_COUNT, _PILOT = map(np.dtype, (">u8", "<u8", "<i4"))
_SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("start", "<u8"),
        ("offset", "<u8"),
        ("shard", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
_LOCATION_SCHEMA = struct(
    doc_id=LONG, copy=LONG, start=LONG, offset=LONG, shard=LONG, n_tokens=LONG
)
_FETCH_RESULT_SCHEMA = struct(
    doc_id=LONG, copy=LONG, start=LONG, n_tokens=LONG, token_ids=BinaryType()
)
_BYTES_PER_BATCH = 6 * 2**20
_READ_AHEAD_BYTES = 4 * 2**20
_MAX_OPEN_FILES = 256


@dataclass(frozen=True)
class StoredDocument:
    """A document's token `ids` and its `start` offset, the total token count of all preceding documents."""

    start: int
    ids: np.ndarray


class DocumentLocation(NamedTuple):
    """A document's position in tokens: `start` is relative to the whole store, and `offset` to its `shard`."""

    start: int
    offset: int
    shard: int
    n_tokens: int


class BufferedFile:
    """A file wrapper that reads at least `read_ahead` bytes at a time and buffers the most recent read."""

    def __init__(self, file: pa.NativeFile, read_ahead: int):
        self._file = file
        self._read_ahead = read_ahead
        self._size = file.size()
        self._first, self._held = 0, b""

    def read_at(self, size: int, offset: int) -> bytes:
        if offset < self._first or offset + size > self._first + len(self._held):
            read_size = max(size, min(self._read_ahead, self._size - offset))
            self._first, self._held = offset, self._file.read_at(read_size, offset)
            if len(self._held) < size:
                raise EOFError(
                    f"a file of the store has {self._size} bytes, but should have {offset + size} or more"
                )
        return self._held[offset - self._first : offset - self._first + size]


class TokenReader:
    """Looks up documents by key from any process, reading one pilot, one slot and the ids regardless of store size.

    Set `read_ahead` (in bytes) when reading files sequentially; only the current file is then kept open.
    Reading a truncated file raises `EOFError`.
    """

    def __init__(self, location: str, read_ahead: int = 0):
        fs, store_dir = resolve_file_system(location)
        file_cache = lru_cache(1 if read_ahead else _MAX_OPEN_FILES)
        self._open = file_cache(
            lambda name: BufferedFile(
                fs.open_input_file(f"{store_dir}/{name}"), read_ahead
            )
        )
        with fs.open_input_file(f"{store_dir}/store.json") as file:
            metadata = json.load(file)
        self._id_type = np.dtype(metadata["id_type"])
        self.index_parts = metadata["index_parts"]

    def get(self, doc_id: int | None, copy: int = 0) -> StoredDocument | None:
        """Return the document for a key, or None if the key is not found."""
        doc_location = self.locate(doc_id, copy)
        return (
            StoredDocument(doc_location.start, self.ids_at(doc_location))
            if doc_location
            else None
        )

    def locate(self, doc_id: int | None, copy: int = 0) -> DocumentLocation | None:
        """Return a document's location using only the index, or None if the key is not found."""
        digest = hashlib.sha256(
            f"{copy}:{'' if doc_id is None else doc_id}".encode()
        ).digest()
        partition_hash, bucket_hash, slot_hash, fingerprint = np.frombuffer(
            digest, _HASH
        ).tolist()
        index = self._open(
            _file_name("index", (partition_hash >> 32) % self.index_parts)
        )
        if not (key_count := _read_value(index, _KEY_COUNT, 0)):
            return None
        n_buckets = bucket_count(key_count)
        pilots_offset = _KEY_COUNT.itemsize
        slots_offset = _KEY_COUNT.itemsize + n_buckets * _PILOT.itemsize
        pilot = _read_value(
            index, _PILOT, pilots_offset + bucket_hash % n_buckets * _PILOT.itemsize
        )
        entry_offset = (
            slots_offset
            + compute_slot(slot_hash, pilot, key_count) * _SLOT_DTYPE.itemsize
        )
        stored_fingerprint, *location_fields = _read_value(
            index, _SLOT_DTYPE, entry_offset
        )
        return (
            DocumentLocation(*location_fields)
            if stored_fingerprint == fingerprint
            else None
        )

    def ids_at(self, doc_location: DocumentLocation) -> np.ndarray:
        shard = self._open(_file_name("shard", doc_location.shard))
        id_size = self._id_type.itemsize
        return np.frombuffer(
            shard.read_at(
                doc_location.n_tokens * id_size, doc_location.offset * id_size
            ),
            self._id_type,
        )


class TokenStore:
    """A token store at `location`, which must be accessible from every executor."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.location = StoragePath(spark, location).absolute()

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        shards: int | None = None,
        keys_per_index_part: int = 2**20,
    ) -> None:
        """Encode the `text` of every row of `docs` and store it under its integer `doc_id`.

        Null text is treated as empty and yields only the end-of-document id. Duplicate ids are stored as copies 0, 1
        and so on. A null id is valid and sorts first. Stores are immutable, so this raises if the location exists.
        """
        store_dir = StoragePath(self._spark, self.location)
        if store_dir.exists():
            raise FileExistsError(self.location)
        store_dir.make_folder()
        records = self._write_shards(
            docs, vocabulary, shards or target_parallelism(self._spark)
        )
        records.select("doc_id", "copy").write.parquet(f"{self.location}/keys")
        n_partitions = (
            records.count() // keys_per_index_part
            + self._spark.sparkContext.defaultParallelism
        )
        self._write_index(records, n_partitions)
        metadata = {
            "id_type": vocabulary.id_type,
            "end_id": vocabulary.end_id,
            "index_parts": n_partitions,
        }
        StoragePath(self._spark, f"{self.location}/store.json").create_text(
            json.dumps(metadata)
        )

    def keys(self) -> DataFrame:
        """Return the `(doc_id, copy)` key of every stored document."""
        return self._spark.read.schema("doc_id long, copy long").parquet(
            f"{self.location}/keys"
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return `start`, `n_tokens` and `token_ids` (little-endian uint32) for each `(doc_id, copy)` key.

        All three are null for missing keys. Keys are sorted by index partition for the lookup and then by location,
        so that index and shard files are both read sequentially. For a few keys, use `TokenReader.get`.
        """
        lookup_keys = keys.select(col("doc_id").cast("long"), col("copy").cast("long"))
        sorted_keys = self._sorted(
            lookup_keys, _index_partition_id(TokenReader(self.location).index_parts)
        )
        doc_locations = materialize(
            sorted_keys.mapInArrow(
                partial(_locate_documents, location=self.location), _LOCATION_SCHEMA
            ),
            "token-places",
        )
        return self._sorted(doc_locations, col("start")).mapInArrow(
            partial(_fetch_documents, location=self.location), _FETCH_RESULT_SCHEMA
        )

    def _sorted(self, keys: DataFrame, leading_col: Column) -> DataFrame:
        sort_cols = [leading_col, "doc_id", "copy"]
        # Set the partition count explicitly, because keys are tiny compared with the documents they fetch.
        return keys.repartitionByRange(
            target_parallelism(self._spark), *sort_cols
        ).sortWithinPartitions(*sort_cols)

    def _write_shards(
        self, docs: DataFrame, vocabulary: Vocabulary, shards: int
    ) -> DataFrame:
        """Write the token ids to shard files and return each document's key and location."""
        sort_cols = [col("doc_id"), xxhash64("text")]
        texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        sorted_texts = texts.repartitionByRange(
            shards, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        # Each Python worker loads a broadcast value once, so this acts as a cache that persists across tasks.
        known_words = self._spark.sparkContext.broadcast(deque())
        write = partial(
            _write_shard,
            location=self.location,
            vocabulary=vocabulary,
            known_words=known_words,
        )
        records = materialize(
            sorted_texts.mapInArrow(
                write, "doc_id long, piece long, offset long, n_tokens long"
            ),
            "shards",
        )
        with_start = with_exclusive_prefix_sum(
            records, "start", col("n_tokens"), ["offset"]
        )
        with_copy = with_exclusive_prefix_sum(
            materialize(with_start, "token-starts"),
            "copy",
            lit(1),
            ["offset"],
            ["doc_id"],
        )
        return materialize(
            with_copy.withColumnRenamed("piece", "shard"), "token-records"
        )

    def _write_index(self, records: DataFrame, n_partitions: int) -> None:
        hash_cols = {
            "digest": unhex(_key_digest()),
            "part": _index_partition_id(n_partitions),
        }
        hashed = records.withColumns(hash_cols).drop("doc_id", "copy")
        all_partitions = self._spark.range(n_partitions).toDF("part").groupBy("part")
        write = partial(_write_index_partition, location=self.location)
        results = all_partitions.cogroup(hashed.groupBy("part")).applyInArrow(
            lambda part, rows: write(part, rows), "part long"
        )
        results.write.format("noop").mode("overwrite").save()


def _key_digest() -> Column:
    return sha2(
        concat_ws(":", "copy", coalesce(col("doc_id").cast("string"), lit(""))), 256
    )


def _index_partition_id(n_partitions: int) -> Column:
    return conv(left(_key_digest(), lit(8)), 16, 10).cast("long") % n_partitions


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    location: str,
    vocabulary: Vocabulary,
    known_words: Broadcast,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    encoder = TokenEncoder(vocabulary, known_words.value)
    all_batches = chain([first_batch], batches)
    id_size = np.dtype(vocabulary.id_type).itemsize
    with _open_atomic_writer(location, _file_name("shard", shard)) as file:
        for rows in (
            batch[span]
            for batch in all_batches
            for span in chunk_bounds(batch["text"], _BYTES_PER_BATCH)
        ):
            payloads = encoder.encode(rows["text"]).to_pylist()
            n_tokens = np.array([len(payload) // id_size for payload in payloads])
            offsets = file.tell() // id_size + n_tokens.cumsum() - n_tokens
            file.write(b"".join(payloads))
            columns = [rows["doc_id"], np.full(len(rows), shard), offsets, n_tokens]
            yield pa.record_batch(columns, ["doc_id", "piece", "offset", "n_tokens"])


def _write_index_partition(
    part: pa.Table, records: pa.Table, location: str
) -> pa.Table:
    digests = np.frombuffer(b"".join(records["digest"].to_pylist()), _HASH).astype(
        np.uint64
    )
    _, bucket_hashes, slot_hashes, fingerprints = digests.reshape(-1, 4).T
    pilots, slot_indices = find_pilots(bucket_hashes, slot_hashes)
    slots = np.empty(len(records), _SLOT_DTYPE)
    slots["fingerprint"][slot_indices] = fingerprints
    for field in _SLOT_DTYPE.names[1:]:
        slots[field][slot_indices] = records[field].to_numpy()
    with _open_atomic_writer(
        location, _file_name("index", part["part"][0].as_py())
    ) as file:
        file.write(
            np.array(len(records), _KEY_COUNT).tobytes()
            + pilots.astype(_PILOT).tobytes()
            + slots.tobytes()
        )
    return part


def _locate_documents(
    batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    # Buffer each index partition in full; the task that built it also had to hold it in memory.
    reader = TokenReader(location, read_ahead=sys.maxsize)
    schema = to_arrow_schema(_LOCATION_SCHEMA)
    for batch in batches:
        rows = [
            (
                key | doc_location._asdict()
                if (doc_location := reader.locate(**key))
                else key
            )
            for key in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _fetch_documents(
    batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    reader = TokenReader(location, read_ahead=_READ_AHEAD_BYTES)
    schema = to_arrow_schema(_FETCH_RESULT_SCHEMA)
    rows, buffered_bytes = [], 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["start"] is not None:
            row["token_ids"] = (
                reader.ids_at(DocumentLocation(*map(row.get, DocumentLocation._fields)))
                .astype("<u4")
                .tobytes()
            )
        rows.append(row)
        buffered_bytes += _SLOT_DTYPE.itemsize + len(row.get("token_ids", b""))
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_value(file: BufferedFile, dtype: np.dtype, offset: int):
    return np.frombuffer(file.read_at(dtype.itemsize, offset), dtype).item()


def _file_name(prefix: str, number: int) -> str:
    return f"{prefix}-{number:06d}.bin"


@contextmanager
def _open_atomic_writer(location: str, name: str) -> Iterator[pa.NativeFile]:
    fs, store_dir = resolve_file_system(location)
    temp_path = f"{store_dir}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, f"{store_dir}/{name}")

"""Digests of formatted conversations, used to verify that formatting is lossless and the loss mask is aligned."""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from quotemill.llm.chat_format import ChatTemplate, parse_turns, extract_loss_text


def compute_chat_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse `format_chats` output and return counts and SHA-256 digests of each conversation's turns and loss text.

    SHA-256 is sequential, so multipart conversations are hashed incrementally in part order, one batch at a time.
    """
    digests = _parse_chat_parts(chats.where("n_parts = 1"), template).select(
        "conv_id",
        "n_turns",
        sha2("listed", 256).alias("turns_sha256"),
        "loss_chars",
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    multipart_chats = chats.where("n_parts > 1")
    if multipart_chats.isEmpty():
        return digests
    parts = (
        _parse_chat_parts(multipart_chats, template)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    hash_parts = partial(_hash_chat_parts, schema=to_arrow_schema(digests.schema))
    return digests.union(parts.mapInArrow(hash_parts, digests.schema))


def _parse_chat_parts(chats: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each part's counts and the bytes to hash.

    `listed` holds the newline-delimited roles and texts, and `learned` holds the text covered by the loss spans.
    """
    formatted = col("formatted")
    newline = lit("\n")
    loss_text = extract_loss_text(formatted, col("loss_spans"), template)
    lines = transform(
        "turns", lambda turn: concat(turn["role"], newline, turn["text"], newline)
    )
    return chats.withColumns(
        {"turns": parse_turns(formatted, template), "learned": loss_text}
    ).select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        length("learned").cast("long").alias("loss_chars"),
        length(formatted).cast("long").alias("formatted_chars"),
        array_join(lines, "").cast("binary").alias("listed"),
        col("learned").cast("binary"),
    )


def _hash_chat_parts(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hasher = hashlib.sha256()
        loss_hasher = hashlib.sha256()
        totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        for part in parts:
            turns_hasher.update(part["listed"])
            loss_hasher.update(part["learned"])
            totals = {name: total + part[name] for name, total in totals.items()}
        digests = {
            "turns_sha256": turns_hasher.hexdigest(),
            "loss_sha256": loss_hasher.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **totals, **digests}], schema
        )

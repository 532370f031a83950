"""Text column expressions and helpers for running Python UDFs over text with bounded memory."""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WHITE_SPACE = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(r"\S+")).cast("long")


def chunk_bounds(texts: pa.Array, chunk_bytes: int = 2**21) -> Iterator[slice]:
    """Return contiguous slices covering `texts`, each holding about `chunk_bytes` plus at most one longer text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    _, starts = np.unique((sizes.cumsum() - sizes) // chunk_bytes, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])


def utf8_list(texts: pa.Array) -> list[bytes]:
    """Convert `texts` to a list of UTF-8 byte strings, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def map_texts(
    func: Callable[..., list],
    return_type: DataType,
    text: Column,
    *extra_columns: Column
) -> Column:
    """Apply `func` as a chunked Arrow UDF. It receives a list of UTF-8 texts and one list per extra column."""
    arrow_type = to_arrow_type(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        texts, *extra_arrays = columns
        results = [
            pa.array(
                func(
                    utf8_list(texts[chunk]),
                    *(array[chunk].to_pylist() for array in extra_arrays)
                ),
                arrow_type,
            )
            for chunk in chunk_bounds(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Marked nondeterministic only to stop the optimizer from inlining the UDF into a later filter and running it twice.
    return arrow_udf(process_batch, return_type).asNondeterministic()(
        text.cast("string"), *extra_columns
    )

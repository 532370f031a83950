"""Encode texts as packed token ids using a tokenizer from the `tokenizers` library."""

import os
from collections import deque
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quotemill.llm.texts import utf8_list

_CACHE_BYTES = 48 * 2**20
_BATCH_OVERHEAD_BYTES = 2**14
_WORDS_PER_CALL = 1000
_WORD_DELIMITER = "\n"
_PROBE_TEXT = "It's  two\twords,\r\n 3.5 élans - or (more)! "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, its end-of-document id, and the smallest dtype that fits every token id."""

    definition: str
    end_id: int
    id_type: str
    drops_white_space: bool

    @classmethod
    def load(
        cls, path: str, end_id: int, drops_white_space: bool = False
    ) -> "Vocabulary":
        """Load a tokenizer JSON file. Its contents are serialized with the tasks, so executors need no local copy.

        Set `drops_white_space` if the tokenizer treats whitespace only as a word separator. Each distinct word is
        then encoded once, which produces the same ids several times faster.
        """
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_whole_text_tokenizer(definition)
        if drops_white_space:
            pretokenized = tokenizer.encode(
                _PROBE_TEXT.split(), is_pretokenized=True, add_special_tokens=False
            )
            if (
                pretokenized.ids
                != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
            ):
                raise ValueError(f"the tokenizer in {path} does not drop white space")
        id_type = (
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )
        return cls(definition, end_id, id_type, drops_white_space)


class TokenEncoder:
    """Encodes texts within a single Spark task.

    `known_words` is a size-bounded FIFO cache that may outlive the task. It holds Arrow batches of each `word` and
    its packed `ids`, which use a fifth of the memory of a dict.
    """

    def __init__(self, vocabulary: Vocabulary, known_words: deque[pa.RecordBatch]):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._known = known_words
        self._tokenizer = _load_whole_text_tokenizer(vocabulary.definition)
        if vocabulary.drops_white_space:
            # Words never contain whitespace, so a whitespace token can delimit many words encoded in one call.
            self._tokenizer.add_special_tokens([_WORD_DELIMITER])

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return each text's packed token ids, including the end-of-document id. Nulls are treated as empty."""
        texts = _sanitize_utf8(texts)
        if self._vocabulary.drops_white_space:
            words = pc.ascii_split_whitespace(texts)
            dict_encoded = words.flatten().dictionary_encode()
            word_ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
            payloads = pc.binary_join(
                pa.ListArray.from_arrays(words.offsets, word_ids), b""
            )
        else:
            payloads = pa.array(
                [self._pack(self._ids(text)) for text in texts.to_pylist()], pa.binary()
            )
        return pc.binary_join_element_wise(
            payloads, self._pack([self._vocabulary.end_id]), b""
        )

    def _look_up(self, words: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids of distinct words, encoding and caching any cache misses."""
        cached = pa.Table.from_batches(
            self._known, pa.schema({"word": pa.string(), "ids": pa.binary()})
        )
        indices = pc.index_in(cached["word"], words)
        is_missing = np.ones(len(words), bool)
        hit_indices = indices.drop_null().to_numpy()
        is_missing[hit_indices] = False
        missing = words.filter(is_missing)
        new_entries = pa.record_batch(
            {"word": missing, "ids": self._encode_words(missing.to_pylist())}
        )
        if len(new_entries):
            self._known.append(new_entries)
        while (
            sum(batch.nbytes + _BATCH_OVERHEAD_BYTES for batch in self._known)
            > _CACHE_BYTES
        ):
            self._known.popleft()
        word_ids = pa.concat_arrays(
            [*cached["ids"].filter(indices.is_valid()).chunks, new_entries["ids"]]
        )
        return word_ids.take(np.r_[hit_indices, np.flatnonzero(is_missing)].argsort())

    def _encode_words(self, words: list[str]) -> pa.BinaryArray:
        encoded = (
            self._ids(_WORD_DELIMITER.join(batch) + _WORD_DELIMITER)
            for batch in batched(words, _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int64)
        is_delimiter = ids == self._tokenizer.token_to_id(_WORD_DELIMITER)
        packed = ids[~is_delimiter].astype(self._vocabulary.id_type)
        offsets = (
            np.r_[0, (~is_delimiter).cumsum()[is_delimiter]] * packed.itemsize
        ).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self._vocabulary.id_type).tobytes()


def _load_whole_text_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _sanitize_utf8(texts: pa.Array) -> pa.StringArray:
    """Replace invalid UTF-8 bytes, which Spark allows in strings, with the Unicode replacement character."""
    return pa.array(
        [text.decode(errors="replace") for text in utf8_list(texts)], pa.string()
    )

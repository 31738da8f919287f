"""Encode text as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from vendaval.llm.batches import counts_to_offsets, text_chunk_slices, text_udf

_CHUNK_BYTES = 2**23
_CALL_BYTES = 2**15
_CACHE_BYTES = 2**25


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A tokenizer loaded from a file on the driver and broadcast to the executors."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    @cached_property
    def id_type(self) -> np.dtype:
        """The smallest little-endian dtype (uint16 or uint32) that fits every token id."""
        return np.dtype(
            "<u2" if max(self._tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )

    @cached_property
    def by_word(self) -> bool:
        """Whether the tokenizer splits on and drops whitespace, so words encode independently."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if pre_tokenizer is None or any(
            token.split() != [token] for token in added_tokens
        ):
            return False

        def pre_tokenize(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return [token for token, _ in pre_tokenizer.pre_tokenize_str(text)]

        probe = " a b  1 2\t. .\n's\r\né\x0bx\x0cy "
        return pre_tokenize(probe) == [
            token for word in probe.split() for token in pre_tokenize(word)
        ]

    def encode(self, spark: SparkSession, text: Column) -> Column:
        """Encode non-null text as token ids packed as `id_type` bytes, adding no special tokens."""
        broadcast_state = spark.sparkContext.broadcast(
            {"definition": self._tokenizer.to_str()}
        )
        id_type, by_word = self.id_type, self.by_word

        def encode_batch(column: pa.Array) -> pa.Array:
            # Workers reuse broadcast values across tasks, so the word cache persists too.
            state = broadcast_state.value
            if "encoder" not in state:
                state["encoder"] = _Encoder(state["definition"], id_type)
            encoder = state["encoder"]
            return encoder.word_by_word(column) if by_word else encoder.directly(column)

        return text_udf(encode_batch, "binary", _CHUNK_BYTES)(text)


class _Encoder:
    """A per-worker tokenizer with a size-bounded cache of token ids by word."""

    def __init__(self, definition: str, id_type: np.dtype) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._id_type = id_type
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def directly(self, column: pa.Array) -> pa.Array:
        """Encode each value without the cache, batching short values into one tokenizer call."""
        chunks = [pa.array([], pa.binary())]
        for chunk_slice in text_chunk_slices(column, _CALL_BYTES):
            values = column[chunk_slice].to_numpy(zero_copy_only=False).tolist()
            encoding = self._tokenizer.encode(
                values, is_pretokenized=True, add_special_tokens=False
            )
            counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(values)
            )
            ids = pa.py_buffer(np.array(encoding.ids, self._id_type))
            chunks.append(
                _build_binary_array(
                    counts_to_offsets(counts) * self._id_type.itemsize, ids
                )
            )
        return pa.concat_arrays(chunks)

    def word_by_word(self, column: pa.Array) -> pa.Array:
        """Return the same ids as `directly`, tokenizing only the words that are not cached."""
        word_lists = pc.ascii_split_whitespace(column.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        _, word_offsets, ids = (
            self._recall(words.dictionary).take(words.indices).buffers()
        )
        # Workers are reused across tasks, so the pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        return _build_binary_array(
            np.frombuffer(word_offsets, np.int32)[word_lists.offsets.to_numpy()], ids
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        # Arrow builds a hash table from the second argument, so pass the smaller array there.
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._ids, self.directly(uncached_words)])
        if self._words.nbytes + uncached_words.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)


def _build_binary_array(offsets: np.ndarray, data: pa.Buffer) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), data]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

"""Text tokenization with a per-worker cache, so each distinct word is encoded only once.

Token ids are packed into a binary column of little-endian uint32 values, which
``numpy.frombuffer(ids, "<u4")`` can read and Spark can slice and checksum natively.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ridemill.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    run_offsets,
    slice_batches,
    to_binary,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
SLICE_BYTES = 4 << 20

_CACHE_BYTES = 64 << 20
_BYTES_PER_CALL = 4096
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_PROBE_TEXT = "It's  a test:\n\n é ΣΑΣ 12 345,  x\t'll \r\n"

# Maps an Arrow array of strings to an array of their packed token ids.
Encode = Callable[[pa.Array], pa.Array]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def make_worker_loader(
    spark: SparkSession, path: str, build: Callable[[str], Any]
) -> Callable[[], Any]:
    """Return a worker-side loader that lazily applies ``build`` to a tokenizer file's contents.

    The file, whose size is bounded by its vocabulary, is read on the driver. Python workers reuse
    broadcast values across tasks, so the built object is cached in the broadcast value too.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_or_build() -> Any:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["definition"])
        return broadcast.value["built"]

    return get_or_build


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)``, marking ASCII whitespace after non-whitespace.

    No token crosses such a boundary, and the two sides can be tokenized independently.
    """
    is_end = np.zeros(len(data) + 1, bool)
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    is_end[1:-1] = is_space[1:] & (data[:-1] > 32)
    after_multibyte = np.flatnonzero(is_end[1:] & (data > 127)) + 1
    is_end[after_multibyte] = ~np.isin(data[after_multibyte - 2], _WIDE_SPACE_BYTES)
    return is_end


class WordCache:
    """Caching encoder that splits texts into words, each including its leading whitespace.

    ``encode_words`` receives only distinct cache misses. When the cache is full, the most recently
    added words are evicted, as they tend to be the rarest.
    """

    def __init__(self, encode_words: Encode, cache_bytes: int = _CACHE_BYTES):
        self._encode_words = encode_words
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, bounds = from_binary(texts)
        is_boundary = _word_end_mask(data)
        is_boundary[bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary(data, word_offsets).dictionary_encode()
        ids, id_offsets = from_binary(
            self._look_up(words.dictionary).take(words.indices), TOKEN_ID_DTYPE
        )
        return to_binary(ids, id_offsets[np.searchsorted(word_offsets, bounds)])

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Build the hash table on the requested words, which are far fewer than the cached ones.
        request_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(request_idx >= 0)
        cache_idx = np.full(len(words), -1)
        cache_idx[request_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(new_words.cast(pa.string()))]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        ids = self._ids.take(cache_idx)
        while self._words.nbytes + self._ids.nbytes > self._cache_bytes:
            new_size = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:new_size], self._ids[:new_size]
        return ids


def load_plain_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from JSON with truncation, padding and post-processing disabled."""
    overrides = dict.fromkeys(["truncation", "padding", "post_processor"])
    return Tokenizer.from_str(json.dumps({**json.loads(definition), **overrides}))


def library_encoder(definition: str) -> Encode:
    """Build an encoder backed by the ``tokenizers`` library that adds no special tokens.

    Falls back to slower whole-text encoding if the tokenizer does not split on whitespace.
    """
    tokenizer = load_plain_tokenizer(definition)

    def encode_texts(texts: pa.Array) -> pa.Array:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(enc.ids, TOKEN_ID_DTYPE).tobytes() for enc in encodings],
            pa.binary(),
        )

    def encode_words(words: pa.Array) -> pa.Array:
        # Per-call overhead exceeds the cost of encoding a word, so concatenate words wherever the
        # word boundary is preserved, then use token offsets to map tokens back to words.
        data, bounds = from_binary(words)
        group_ids = np.cumsum(~_word_end_mask(data)[bounds[:-1]])
        batch_bounds = run_offsets(group_ids, bounds[:-1] // _BYTES_PER_CALL)
        char_offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        joined = to_binary(data, bounds[batch_bounds]).cast(pa.string()).to_pylist()
        ids, starts = [], []
        for text, base_offset in zip(joined, char_offsets[batch_bounds].tolist()):
            encoding = tokenizer.encode(text, add_special_tokens=False)
            ids += encoding.ids
            starts += [base_offset + start for start, _ in encoding.offsets]
        return to_binary(
            np.array(ids, TOKEN_ID_DTYPE), np.searchsorted(starts, char_offsets)
        )

    cached_encoder = WordCache(encode_words)
    probe = pa.array([_PROBE_TEXT])
    return (
        cached_encoder if cached_encoder(probe) == encode_texts(probe) else encode_texts
    )


def encode_documents(
    batches: Iterable[pa.RecordBatch], encode: Encode, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition's documents into ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``end_id`` is appended to each document. ``start`` is its token offset within the partition.
    """
    end_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    total_tokens = 0
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        ids = pc.binary_join_element_wise(encode(batch["text"]), end_bytes, b"")
        bounds = total_tokens + from_binary(ids, TOKEN_ID_DTYPE)[1]
        total_tokens = bounds[-1]
        columns = [batch["doc_id"], bounds[:-1], np.diff(bounds), ids]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

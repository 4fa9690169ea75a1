"""Byte-level BPE encoding over a trie of distinct words, and the matching decoder.

Dropping the last token of a BPE encoding gives the encoding of the remaining text. A prefix's
encoding is therefore determined by its last token: the unique token that is a suffix of the prefix
and that BPE would not merge with the preceding token. A depth-first traversal computes that token
once per trie node, regardless of how many words share the node.
"""

from __future__ import annotations

import itertools
import json
import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers.pre_tokenizers import ByteLevel

from ridemill.llm.arrays import from_binary, slice_batches, to_binary
from ridemill.llm.columns import select_texts
from ridemill.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    SLICE_BYTES,
    Encode,
    WordCache,
    make_worker_loader,
)

_WORDS_PER_TRIE = 10_000
_PAIR_CACHE_SIZE = 300_000
_DECODE_BATCH_SIZE = 1 << 18
_END_OF_WORD = ""

# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_BY_CHAR = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}


def _parse_bpe_definition(definition: str) -> dict:
    """Parse a tokenizer definition and validate that it is plain byte-level BPE."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported)
        or not _BYTE_BY_CHAR.keys() <= model["vocab"].keys()
        or any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "Only byte-level BPE without normalization or affixes is supported"
        )
    return config


class TrieEncoder:
    """Encodes words in the byte-level alphabet using a BPE vocabulary and its merge rules."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[list[str] | str]):
        self._n_ids = max(vocabulary.values()) + 1
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        self._verdicts: dict[int, bool] = {}
        # Maps each token BPE can produce to (merge rank, left token, right token).
        self._origin = {
            token: (-1, -1, -1) for text, token in vocabulary.items() if len(text) == 1
        }
        for rank, merge in enumerate(merges):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = (vocabulary[text] for text in (*pair, "".join(pair)))
            if (
                left not in self._origin
                or right not in self._origin
                or token in self._origin
            ):
                raise ValueError(
                    "Each merge must join two earlier tokens into a new one"
                )
            self._rank_of_pair[left, right], self._origin[token] = rank, (
                rank,
                left,
                right,
            )

        reachable = set()
        for token, (rank, left, right) in self._origin.items():
            if rank < 0 or (
                {left, right} <= reachable and self._stay_apart(left, right, rank)
            ):
                reachable.add(token)
        tokens = {
            text: (token, len(text))
            for text, token in vocabulary.items()
            if token in reachable
        }
        # Map each token prefix to its suffix tokens and their lengths, longest first.
        prefixes = {text[:stop] for text in tokens for stop in range(1, len(text) + 1)}
        self._endings = {
            text: tuple(
                tokens[text[pos:]] for pos in range(len(text)) if text[pos:] in tokens
            )
            for text in prefixes
        }

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the two tokens' boundary.

        Undoes the merges on both sides in reverse order, checking each pair that was adjacent
        across the boundary. Merges of equal rank are applied left to right.
        """
        while self._rank_of_pair.get((left, right), math.inf) >= rank_limit:
            left_rank, _, inner_left = self._origin[left]
            right_rank, inner_right, _ = self._origin[right]
            if left_rank > right_rank:
                left, rank_limit = inner_left, left_rank
            elif right_rank >= 0:
                right, rank_limit = inner_right, right_rank + 1
            else:
                return True
        return False

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return each distinct word's token ids, batching sorted words to bound the trie size."""
        encoded = {}
        for batch in itertools.batched(sorted(set(words)), _WORDS_PER_TRIE):
            root: dict = {}
            for word in batch:
                node = root
                for symbol in word:
                    node = node.get(symbol) or node.setdefault(symbol, {})
                node[_END_OF_WORD] = word
            encoded.update(self._walk(root))
            if len(self._verdicts) > _PAIR_CACHE_SIZE:
                self._verdicts.clear()
        return encoded

    def _walk(self, root: dict) -> Iterator[tuple[str, list[int]]]:
        """Traverse a trie depth-first. ``path[n]`` is the last token of the length-n prefix."""
        suffix_tokens = self._endings
        pair_cache = self._verdicts
        n_ids = self._n_ids
        path: dict[int, tuple[int, int]] = {}
        stack = [(symbol, child, 1, "") for symbol, child in root.items()]
        while stack:
            symbol, node, depth, suffix = stack.pop()
            # Find the longest suffix of the current prefix that is also a prefix of some token.
            suffix += symbol
            while suffix not in suffix_tokens:
                suffix = suffix[1:]
            for candidate in suffix_tokens[suffix]:
                token, length = candidate
                if length == depth:
                    break
                prev_token = path[depth - length][0]
                is_compatible = pair_cache.get(pair_key := prev_token * n_ids + token)
                if is_compatible is None:
                    is_compatible = pair_cache[pair_key] = self._stay_apart(
                        prev_token, token
                    )
                if is_compatible:
                    break
            path[depth] = candidate

            for symbol, child in node.items():
                if symbol:
                    stack.append((symbol, child, depth + 1, suffix))
                else:
                    ids, pos = [], depth
                    while pos:
                        token, length = path[pos]
                        ids.append(token)
                        pos -= length
                    yield child, ids[::-1]


def trie_encoder(definition: str) -> Encode:
    """Build a trie-based encoder that matches a JSON tokenizer definition.

    No special tokens are added. Only pre-tokenization uses the ``tokenizers`` library, so that both
    implementations agree on which characters are letters.
    """
    config = _parse_bpe_definition(definition)
    encoder = TrieEncoder(config["model"]["vocab"], config["model"]["merges"])
    added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    longest_first = sorted(added_ids, key=len, reverse=True)
    split_on_added = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    ).split
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def pre_tokenize(text: str) -> list[str | int]:
        """Split text into words, replacing any added tokens with their ids."""
        parts: list[str | int] = []
        for chunk in split_on_added(text):
            parts += (
                [added_ids[chunk]]
                if chunk in added_ids
                else [word for word, _ in split(chunk)]
            )
        return parts

    def encode_words(words: pa.Array) -> pa.Array:
        word_parts = [pre_tokenize(word) for word in words.to_pylist()]
        ids_by_part = encoder.encode(
            part for parts in word_parts for part in parts if isinstance(part, str)
        )
        ids, bounds = [], [0]
        for parts in word_parts:
            for part in parts:
                ids += ids_by_part.get(part) or [part]
            bounds.append(len(ids))
        return to_binary(np.array(ids, TOKEN_ID_DTYPE), bounds)

    return WordCache(encode_words)


def _build_decode_table(definition: str) -> pa.Array:
    """Build an id-to-bytes lookup table, with a final empty entry for out-of-vocabulary ids."""
    config = _parse_bpe_definition(definition)
    text_by_id = {token: text for text, token in config["model"]["vocab"].items()}
    text_by_id |= {token["id"]: token["content"] for token in config["added_tokens"]}

    def to_bytes(text: str) -> bytes:
        return (
            bytes(map(_BYTE_BY_CHAR.get, text))
            if _BYTE_BY_CHAR.keys() >= set(text)
            else text.encode()
        )

    return pa.array(
        [to_bytes(text_by_id.get(token, "")) for token in range(max(text_by_id) + 2)]
    )


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each row into ``doc_id`` and packed ``ids``, matching the ``tokenizers`` library.

    No special tokens are added and nothing is truncated, but a special token that appears in the
    text is mapped to its id. A null or empty text produces no ids. Rows with a null or duplicate id
    are encoded normally, and extra columns are dropped. Requires no shuffle.
    """
    get_encoder = make_worker_loader(docs.sparkSession, tokenizer_path, trie_encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": get_encoder()(batch["text"])}
            )

    return select_texts(docs).mapInArrow(encode_partition, "doc_id bigint, ids binary")


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode packed ``ids``, including special tokens, into a new or replaced ``text`` column.

    Null ids decode to an empty string, out-of-vocabulary ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. All other columns pass through.
    """
    get_table = make_worker_loader(df.sparkSession, tokenizer_path, _build_decode_table)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids", _DECODE_BATCH_SIZE):
            ids, bounds = from_binary(batch["ids"].fill_null(b""), TOKEN_ID_DTYPE)
            data, offsets = from_binary(
                get_table().take(np.minimum(ids, len(get_table()) - 1))
            )
            raw_texts = to_binary(data, offsets[bounds]).to_pylist()
            decoded = [text.decode(errors="replace") for text in raw_texts]
            yield batch.append_column("text", pa.array(decoded, pa.string()))

    df = df.drop("text")
    return df.mapInArrow(
        decode_partition, StructType([*df.schema, StructField("text", StringType())])
    )

"""Tests for encoding, decoding, token files and packing against the tokenizers library."""

import itertools
import json
import random
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from ridemill.llm import trie_bpe
from ridemill.llm.packing import pack_documents, assemble_sequences
from ridemill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from ridemill.llm.token_files import (
    CorruptTokenFilesError,
    TokenFiles,
    write_token_files,
)
from ridemill.llm.tokenizing import WordCache, library_encoder, resolve_tokenizer_path
from tests.helpers import collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows,
    documents,
    sort_corpus,
    generate_text,
    make_corpus_with_duplicates,
)

FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0 　́'.éΣİ7", "  ", "'s", "the", "<|endoftext|>"]
TEXT = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(build, name):
    return build(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))


def pack_token_ids(name, text, *end_ids):
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *end_ids], "<u4").tobytes()


@pytest.mark.parametrize(
    "build, name",
    [
        (trie_bpe.trie_encoder, BYTE_TOKENIZER),
        (library_encoder, BYTE_TOKENIZER),
        (library_encoder, WORD_TOKENIZER),
    ],
)
@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXT, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(build, name, texts):
    encode = encoder(build, name)
    assert isinstance(encode, WordCache)
    encoded = encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [pack_token_ids(name, text) for text in texts]


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoder_matches_reference_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    vocabulary = {"a": 0, "b": 1}
    merges = []
    while len(merges) < 12:
        pair = tuple(rng.choices(list(vocabulary), k=2))
        if "".join(pair) not in vocabulary:
            merges.append(pair)
            vocabulary["".join(pair)] = len(vocabulary)
    words = [
        "".join(word)
        for n in range(1, 11)
        for word in itertools.product("ab", repeat=n)
    ]
    reference_bpe = models.BPE(vocabulary, merges)
    expected = {
        word: [token.id for token in reference_bpe.tokenize(word)] for word in words
    }
    assert trie_bpe.TrieEncoder(vocabulary, merges).encode(words) == expected


def test_word_cache_eviction_does_not_change_output():
    cache_misses = []

    def encode_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [np.uint32(len(word)).tobytes() for word in words.to_pylist()], pa.binary()
        )

    encode = WordCache(encode_lengths, cache_bytes=60)
    text = pa.array(["a bb bb ccc dddd eeeee ffffff"])
    assert (
        encode(text)
        == encode(text)
        == pa.array([np.uint32([1, 3, 3, 4, 5, 6, 7]).tobytes()])
    )
    assert (cache_misses.count(" bb"), cache_misses.count(" ffffff")) == (1, 2)


def test_context_sensitive_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoded = library_encoder(tokenizer.to_str())(pa.array(["one\ntwo"]))
    assert (
        np.frombuffer(encoded[0].as_py(), "<u4").tolist()
        == tokenizer.encode("one\ntwo").ids
    )


def test_trie_encoder_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        encoder(trie_bpe.trie_encoder, WORD_TOKENIZER)


@pytest.mark.parametrize(
    "rows", [[*make_corpus_with_duplicates(4), (7, "long" * 20_000)], []]
)
def test_encode_decode_round_trip(spark, rows):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    result = trie_bpe.decode(trie_bpe.encode(documents(spark, rows), path), path)
    assert_rows(
        result,
        [
            (doc_id, pack_token_ids(BYTE_TOKENIZER, text), text or "")
            for doc_id, text in rows
        ],
    )


def test_decode_matches_library_for_random_ids(spark):
    rng = random.Random(1)
    id_lists = [
        rng.choices([*range(300), 50256, 60000], k=rng.randint(0, 12))
        for _ in range(300)
    ]
    rows = [(np.array(ids, "<u4").tobytes(), "old") for ids in id_lists] + [
        (None, None)
    ]
    df = spark.createDataFrame(rows, "ids binary, text string")
    expected = library(BYTE_TOKENIZER).decode_batch(
        [*id_lists, []], skip_special_tokens=False
    )
    result = trie_bpe.decode(df, resolve_tokenizer_path(BYTE_TOKENIZER))
    assert_rows(result, [(ids, text) for (ids, _), text in zip(rows, expected)])


@pytest.mark.parametrize(
    "rows, end_id",
    [(make_corpus_with_duplicates(5), 1), ([(3, None), (1, "x")], 1 << 20), ([], 1)],
)
def test_token_files_round_trip_all_documents_in_order(
    spark, tmp_path, monkeypatch, rows, end_id
):
    monkeypatch.setattr("ridemill.llm.token_files.partitions_for", lambda *_: 3)
    docs = documents(spark, rows)
    files = write_token_files(
        docs, str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), end_id
    )
    actual = sorted(collect_records(files.read()), key=lambda row: row["start"])
    sorted_rows = sort_corpus(rows)
    expected = [
        (doc_id, pack_token_ids(WORD_TOKENIZER, text, end_id))
        for doc_id, text in sorted_rows
    ]
    assert sorted((row["doc_id"], row["ids"]) for row in actual) == sorted(expected)
    assert [row["doc_id"] for row in actual] == sorted(doc_id for doc_id, _ in expected)
    starts = itertools.accumulate((len(row["ids"]) // 4 for row in actual), initial=0)
    assert [row["start"] for row in actual] == list(starts)[:-1]


def test_short_document_supports_random_access_and_dictionary_compression(
    spark, tmp_path
):
    rng = random.Random(1)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    rows = [(doc_id, generate_text(rng, 40)) for doc_id in range(600)]
    docs = documents(spark, rows)
    folder = tmp_path / "with space"
    files = write_token_files(docs, str(folder), tokenizer_path, 1)
    (entry,) = collect_records(files.index.filter("doc_id = 77"))
    shard = (folder / "shards" / entry["shard"]).read_bytes()
    frame = shard[entry["byte_offset"] :][: entry["n_bytes"]]
    dictionary = zstandard.ZstdCompressionDict(
        (folder / "dictionary.zdict").read_bytes()
    )
    decompressed = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    ids = pack_token_ids(WORD_TOKENIZER, rows[77][1], 1)
    assert np.frombuffer(decompressed, "<u2").astype("<u4").tobytes() == ids
    assert len(frame) < 0.8 * len(zstandard.compress(decompressed))
    assert_rows(files.read("doc_id = 77"), [(77, entry["start"], ids)])
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(folder), tokenizer_path, 1)


def test_dictionary_checksum_mismatch_raises(spark, tmp_path):
    (tmp_path / "dictionary.zdict").write_bytes(b"made up for the test")
    (tmp_path / "manifest.json").write_text(json.dumps({"dictionary_sha256": "0" * 64}))
    with pytest.raises(CorruptTokenFilesError):
        TokenFiles(spark, str(tmp_path))


@pytest.mark.parametrize(
    "rows, size",
    [
        (make_corpus_with_duplicates(6), 4096),
        (list(enumerate(EDGE_CASE_TEXTS)), 7),
        ([(1, "")] * 4, 2),
        ([], 8),
    ],
)
def test_packing_includes_each_token_once_and_fills_sequences(spark, rows, size):
    result = pack_documents(
        documents(spark, rows), resolve_tokenizer_path(WORD_TOKENIZER), 2, size
    )
    chunks = sorted(
        collect_records(result),
        key=lambda chunk: (chunk["sequence_id"], chunk["offset"]),
    )
    position = 0
    rebuilt = []
    boundaries = defaultdict(list)
    for chunk in chunks:
        assert divmod(position, size) == (chunk["sequence_id"], chunk["offset"])
        assert 0 < chunk["length"] == len(chunk["ids"]) // 4 <= size - chunk["offset"]
        if chunk["start"] == 0:
            rebuilt.append([chunk["doc_id"], chunk["doc_tokens"], b""])
        assert (
            rebuilt[-1][0] == chunk["doc_id"]
            and len(rebuilt[-1][2]) == 4 * chunk["start"]
        )
        rebuilt[-1][2] += chunk["ids"]
        position += chunk["length"]
        boundary = {name: chunk[name] for name in ("offset", "length", "doc_id")}
        boundaries[chunk["sequence_id"]].append(boundary)
    encoded = [
        (doc_id, pack_token_ids(WORD_TOKENIZER, text, 2)) for doc_id, text in rows
    ]
    expected = [[doc_id, len(ids) // 4, ids] for doc_id, ids in encoded]
    assert sorted(rebuilt, key=repr) == sorted(expected, key=repr)

    padding = np.uint32([9] * (-position % size)).tobytes()
    stream = b"".join(chunk["ids"] for chunk in chunks) + padding
    sequences = enumerate(map(bytes, itertools.batched(stream, 4 * size)))
    assert_rows(
        assemble_sequences(result, 9, size),
        [(seq_id, ids, boundaries[seq_id]) for seq_id, ids in sequences],
    )

"""Compressed binary storage for token ids, with random access by document.

Short documents compress poorly on their own, so all documents share a trained Zstandard dictionary.
The output directory contains:

- ``dictionary.zdict``: the dictionary; empty if there was too little training data.
- ``shards/*.bin``: one Zstandard frame per document, in ascending ``doc_id`` order. A frame holds
  little-endian uint16 ids, or uint32 if the vocabulary requires it.
- ``index``: a Parquet table with each ``doc_id``, its location (``shard``, ``byte_offset`` and
  ``n_bytes``), ``n_tokens``, and ``start``, the total token count of all preceding documents.
- ``manifest.json``: the dictionary's SHA-256, the token id dtype and the end-of-document id.

The manifest is written last, and only shards referenced by the index are part of the dataset. Each
task attempt writes a uniquely named shard, so failed or retried tasks cannot corrupt the output.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, spark_partition_id, xxhash64

from ridemill.llm.arrays import sizes_to_offsets, from_binary, run_offsets, to_binary
from ridemill.llm.blocks import measure_corpus_bytes, partitions_for
from ridemill.llm.columns import select_texts_with_id, sample_by_id_hash
from ridemill.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    Encode,
    encode_documents,
    library_encoder,
    make_worker_loader,
    load_plain_tokenizer,
)
from ridemill.operators.numbering import partition_offset
from ridemill.scratch import materialize
from ridemill.sources.files import resolve_uri
from ridemill.sources.folder import Folder

DICTIONARY_BYTES = 64 << 10
TRAINING_DOCUMENTS = 2000
SHORT_TEXT_BYTES = 4096

_MANIFEST = "manifest.json"
_DICTIONARY = "dictionary.zdict"
_INDEX_SCHEMA = """
    doc_id bigint, start bigint, n_tokens bigint, shard string, byte_offset bigint, n_bytes bigint
"""
_BYTES_PER_READ = 1 << 20


class CorruptTokenFilesError(RuntimeError):
    """Raised when the token files do not match their manifest."""


def _serialize_ids(ids: pa.Array, id_type: str) -> list[bytes]:
    values, bounds = from_binary(ids, TOKEN_ID_DTYPE)
    return to_binary(values.astype(id_type), bounds).to_pylist()


def _train_dictionary(
    sample: DataFrame, get_encoder: Callable[[], Encode], manifest: dict
) -> bytes:
    """Train a compression dictionary on the sample's short documents, which benefit the most."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encode_documents(batches, get_encoder(), manifest["end_id"]):
            yield pa.record_batch(
                {"ids": _serialize_ids(batch["ids"], manifest["id_type"])}
            )

    short_docs = sample.filter(octet_length("text") <= SHORT_TEXT_BYTES)
    arrays = short_docs.mapInArrow(serialize, "ids binary").toArrow()["ids"].to_pylist()
    size = min(DICTIONARY_BYTES, sum(map(len, arrays)) // 10)
    try:
        return zstandard.train_dictionary(size, arrays, k=200, d=6).as_bytes()
    except zstandard.ZstdError:
        return b""


def _codec_settings(dictionary: bytes) -> dict:
    return (
        {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, dictionary: bytes, id_type: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to a new shard and yield their index rows."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    codec = zstandard.ZstdCompressor(write_checksum=True, **_codec_settings(dictionary))
    name = f"{TaskContext.get().partitionId():06}-{uuid.uuid4().hex}.bin"
    filesystem, path = resolve_uri(uri)
    filesystem.create_dir(f"{path}/shards")
    with filesystem.open_output_stream(f"{path}/shards/{name}") as shard:
        for batch in itertools.chain([first_batch], batches):
            frames = [
                codec.compress(ids) for ids in _serialize_ids(batch["ids"], id_type)
            ]
            offsets = shard.tell() + sizes_to_offsets([len(frame) for frame in frames])
            shard.write(b"".join(frames))
            yield (
                batch.drop_columns(["ids"])
                .append_column("shard", pa.repeat(name, len(batch)))
                .append_column("byte_offset", pa.array(offsets[:-1]))
                .append_column("n_bytes", pa.array(np.diff(offsets)))
            )


def _read_frames(
    index: pa.RecordBatch, uri: str
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Read the frames for the given index rows, coalescing adjacent frames into one read."""
    filesystem, path = resolve_uri(uri)
    offsets = index["byte_offset"].to_numpy()
    sizes = index["n_bytes"].to_numpy()
    shards = index["shard"].dictionary_encode().indices.to_numpy()
    runs = run_offsets(
        shards, offsets - sizes_to_offsets(sizes)[:-1], offsets // _BYTES_PER_READ
    )
    for start, stop in itertools.pairwise(runs):
        bounds = sizes_to_offsets(sizes[start:stop])
        with filesystem.open_input_file(
            f"{path}/shards/{index['shard'][start]}"
        ) as shard:
            content = shard.read_at(bounds[-1], offsets[start])
        yield index[start:stop], [
            content[low:high] for low, high in itertools.pairwise(bounds)
        ]


class TokenFiles:
    """Reader for a directory of token files. Verifies the dictionary checksum on open."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        self._uri = folder.uri
        self._dictionary = folder.read_bytes(_DICTIONARY)
        self.manifest = json.loads(folder.read_text(_MANIFEST))
        if (
            hashlib.sha256(self._dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise CorruptTokenFilesError(f"{path} was written with another dictionary")
        self.index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder.uri}/index")

    def read(self, where: Column | str = "true") -> DataFrame:
        """Return ``doc_id``, ``start`` and packed ``ids`` for index rows matching ``where``.

        Only the matching documents' bytes are read.
        """
        uri = self._uri
        dictionary = self._dictionary
        id_type = self.manifest["id_type"]

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec = zstandard.ZstdDecompressor(**_codec_settings(dictionary))
            for batch in batches:
                for rows, frames in _read_frames(batch, uri):
                    arrays = pa.array([codec.decompress(frame) for frame in frames])
                    values, bounds = from_binary(arrays, id_type)
                    ids = to_binary(values.astype(TOKEN_ID_DTYPE), bounds)
                    yield rows.select(["doc_id", "start"]).append_column("ids", ids)

        return self.index.filter(where).mapInArrow(
            read_partition, "doc_id bigint, start bigint, ids binary"
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    training_documents: int = TRAINING_DOCUMENTS,
) -> TokenFiles:
    """Tokenize documents, append ``end_id`` to each, and write them to a new shared directory.

    The dictionary is trained on at most ``training_documents`` texts, which affects only file size.
    A null or empty text is stored as just ``end_id``. Rows with the same id are stored
    consecutively, ordered by text hash. Rows with a null id cannot be ordered and are dropped, as
    are extra columns.
    """
    spark = docs.sparkSession
    texts = select_texts_with_id(docs)
    folder = Folder(spark, path)
    if folder.names("*"):
        raise FileExistsError(f"{path} is not empty")
    vocabulary = load_plain_tokenizer(
        Path(tokenizer_path).read_text(encoding="utf-8")
    ).get_vocab()
    id_type = "<u2" if max(end_id, *vocabulary.values()) < 1 << 16 else "<u4"
    manifest = {"id_type": id_type, "end_id": end_id}
    get_encoder = make_worker_loader(spark, tokenizer_path, library_encoder)
    dictionary = _train_dictionary(
        sample_by_id_hash(texts, training_documents), get_encoder, manifest
    )
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_shard(
            encode_documents(batches, get_encoder(), end_id), uri, dictionary, id_type
        )

    sort_keys = [col("doc_id"), xxhash64("text")]
    shards = texts.repartitionByRange(
        partitions_for(spark, measure_corpus_bytes(texts)), *sort_keys
    )
    index = shards.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, _INDEX_SCHEMA
    )
    index = materialize(index.withColumn("part", spark_partition_id()), "index")
    start = col("start") + partition_offset(index, col("part"), col("n_tokens"))
    index.withColumn("start", start).drop("part").write.parquet(f"{uri}/index")

    manifest["dictionary_sha256"] = hashlib.sha256(dictionary).hexdigest()
    folder.publish_bytes(_DICTIONARY, dictionary)
    folder.publish_text(_MANIFEST, json.dumps(manifest, indent=2))
    return TokenFiles(spark, path)

"""Extract zip archives on the executors so that their members can be read as regular files."""

from __future__ import annotations

import lzma
import posixpath
import shutil
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, isnotnull, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from ridemill.scratch import checkpoint, new_scratch_folder
from ridemill.sources.files import resolve_uri

SHARD_BYTES = 64 << 20

_MEMBER_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "member_name": pa.string(),
        "uri": pa.string(),
        "size_bytes": pa.int64(),
        "error": pa.string(),
    }
)

# Exceptions raised when reading corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    RuntimeError,
    ValueError,
)
_BZIP2_CORRUPTION_MESSAGE = "Invalid data stream"


class UnpackResult(NamedTuple):
    """Extracted files (``members``) and skipped archives with their errors (``unreadable``)."""

    members: DataFrame
    unreadable: DataFrame


def _extract_member(member: zipfile.ZipExtFile, folder: str) -> str:
    """Stream a member to a new file and return its URI. A random name prevents path traversal."""
    uri = f"{folder}/{uuid.uuid4().hex}"
    filesystem, path = resolve_uri(uri)
    filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(path) as target:
        shutil.copyfileobj(member, target)
    return uri


def _unpack_shard(
    uri: str, shard_index: int, num_shards: int, suffix: str, folder: str
) -> Iterator[dict]:
    """Extract one shard of an archive: every ``num_shards``-th member from ``shard_index``.

    Members that do not match ``suffix`` are read only to verify their checksums.
    """
    filesystem, path = resolve_uri(uri)
    with filesystem.open_input_file(path) as file:
        try:
            with zipfile.ZipFile(file) as archive:
                for info in archive.infolist()[shard_index::num_shards]:
                    with archive.open(info) as member:
                        if info.filename.endswith(suffix):
                            yield {
                                "member_name": info.filename,
                                "uri": _extract_member(member, folder),
                                "size_bytes": info.file_size,
                            }
                        while member.read(1 << 20):
                            pass
        except (*_CORRUPT_ARCHIVE_ERRORS, OSError) as exc:
            # Storage errors do not indicate corruption. Re-raise so that Spark retries the task.
            if isinstance(exc, OSError) and str(exc) != _BZIP2_CORRUPTION_MESSAGE:
                raise
            yield {"error": f"{type(exc).__name__}: {exc}"}


def unpack_archives(
    archives_df: DataFrame, suffix: str, share_bytes: int = SHARD_BYTES
) -> UnpackResult:
    """Extract the members whose names end in ``suffix`` into a shared scratch folder.

    ``archives_df`` is a file listing as returned by ``list_files``. Large archives are sharded
    across tasks. If any part of an archive is unreadable, all of its members are excluded.
    """
    spark = archives_df.sparkSession
    folder = new_scratch_folder(spark, "unpacked")

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                members = _unpack_shard(
                    shard["uri"], shard["share"], shard["shares"], suffix, folder
                )
                rows = [
                    {"file_path": shard["file_path"], **member} for member in members
                ]
                yield pa.RecordBatch.from_pylist(rows, _MEMBER_SCHEMA)

    total_bytes = archives_df.agg(F.sum("size_bytes")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // share_bytes
    )
    members_df = checkpoint(
        archives_df.withColumn("shares", floor(col("size_bytes") / share_bytes) + 1)
        .withColumn("share", explode(sequence(lit(0), col("shares") - 1)))
        .repartition(num_partitions, "uri", "share")
        .mapInArrow(unpack_partition, from_arrow_schema(_MEMBER_SCHEMA))
    )
    unreadable_df = (
        members_df.where(isnotnull("error"))
        .groupBy("file_path")
        .agg(F.min("error").alias("error"))
    )
    return UnpackResult(
        members_df.drop("error").join(unreadable_df, "file_path", "left_anti"),
        unreadable_df,
    )

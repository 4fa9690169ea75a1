"""List source files as a DataFrame and read byte ranges from them on the executors.

Tasks open files through ``pyarrow.fs``, which supports local and mounted paths, HDFS, S3, GCS
and Azure, and reads credentials from the executor's environment.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ridemill.scratch import checkpoint
from ridemill.sources.folder import Folder

MAX_LINE_BYTES = 64 << 20

# The listing is repartitioned at each level to this depth; below it, tasks walk their own subtrees.
_LISTING_FANOUT_DEPTH = 2
_ENTRY_SCHEMA = pa.schema({"file_path": pa.string(), "size_bytes": pa.int64()})
_URI_PATTERN = re.compile(
    r"(?P<scheme>\w+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped, Spark-style URI to an Arrow file system and path."""
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups(default="")
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}")


def list_files(
    spark: SparkSession, folder: str, suffix: str, recursive: bool
) -> DataFrame:
    """Return the ``file_path``, ``uri`` and ``size_bytes`` of each file ending in ``suffix``.

    ``file_path`` is relative to the folder. Unlike Spark's file sources, this includes empty
    files and names that start with an underscore or a dot. Tasks list one folder at a time, and
    the listing is checkpointed directly to shared storage.
    """
    root = Folder(spark, folder)
    if not root.exists(""):
        raise FileNotFoundError(f"There is no folder {folder}")
    uri = root.uri
    num_partitions = spark.sparkContext.defaultParallelism
    entries_df = spark.sql("SELECT '' AS file_path, bigint(NULL) AS size_bytes")
    schema = entries_df.schema.toNullable()
    for _ in range(_LISTING_FANOUT_DEPTH if recursive else 0):
        expanded_df = entries_df.mapInArrow(
            partial(_expand_folders, uri, suffix, False), schema
        )
        entries_df = expanded_df.repartition(num_partitions, "file_path")
    listing_df = entries_df.mapInArrow(
        partial(_expand_folders, uri, suffix, recursive), schema
    )
    file_uri = concat(lit(f"{uri}/"), "file_path").alias("uri")
    return checkpoint(listing_df.dropna().select("file_path", file_uri, "size_bytes"))


def _expand_folders(
    root: str, suffix: str, descend: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace folder entries (null size) with their contents and pass file entries through.

    Subfolders are expanded recursively if ``descend`` is true.
    """
    filesystem, base_path = resolve_uri(root)
    for batch in batches:
        yield batch.drop_null().cast(_ENTRY_SCHEMA)
        pending_folders = batch.filter(batch["size_bytes"].is_null())[
            "file_path"
        ].to_pylist()
        while pending_folders:
            parent, rows = pending_folders.pop(), []
            for entry in filesystem.get_file_info(
                fs.FileSelector(f"{base_path}/{parent}")
            ):
                path = parent + entry.base_name
                if entry.is_file and path.endswith(suffix):
                    rows.append({"file_path": path, "size_bytes": entry.size})
                elif entry.type == fs.FileType.Directory and descend:
                    pending_folders.append(f"{path}/")
                elif entry.type == fs.FileType.Directory:
                    rows.append({"file_path": f"{path}/"})
            yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _read_line_range(uri: str, start: int, end: int) -> tuple[int, bytes]:
    filesystem, path = resolve_uri(uri)
    with io.BufferedReader(filesystem.open_input_file(path), 1 << 16) as file:
        if start > 0:
            file.seek(start - 1)
            start += len(file.readline(end - start + 1)) - 1
        content = file.read(max(end - start, 0))
        if content and not content.endswith(b"\n"):
            line_remainder = file.readline(MAX_LINE_BYTES + 1)
            if len(line_remainder) > MAX_LINE_BYTES:
                raise ValueError(f"{uri} has a line of over {MAX_LINE_BYTES} bytes")
            content += line_remainder
    return start, content


def read_lines(ranges_df: DataFrame) -> DataFrame:
    """For each row, read the lines of ``uri`` that begin in the byte range ``[start, end)``.

    Adds the raw bytes as ``content`` and the first line's byte position as ``offset``. Adjacent
    ranges split a file's lines without gaps or overlap. A line extending more than
    ``MAX_LINE_BYTES`` past its range raises an error, as the file is probably not line-delimited.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, byte_range in enumerate(
                batch.select(["uri", "start", "end"]).to_pylist()
            ):
                offset, content = _read_line_range(**byte_range)
                yield (
                    batch.slice(index, 1)
                    .append_column("offset", pa.array([offset], pa.int64()))
                    .append_column("content", pa.array([content], pa.binary()))
                )

    extra_fields = [
        StructField("offset", LongType()),
        StructField("content", BinaryType()),
    ]
    return ranges_df.mapInArrow(
        read_partition, StructType([*ranges_df.schema, *extra_fields])
    )

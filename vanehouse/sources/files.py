"""Write, list and read large numbers of small files on the executors.

Spark's file writer can't set file names or report per-file failures. Its reader lists a whole
tree on one machine, skips empty files and opens every file before a join can prune it. This module
represents each file as a row with a ``file_path`` relative to the root, so paths can be filtered
before any content is read.
"""

import math
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vanehouse.schemas import BINARY, BOOLEAN, LONG, STRING, TIMESTAMP, record
from vanehouse.session import materialize_with, set_default_arrow_batch_size
from vanehouse.sources.folders import get_qualified_path

# Per-task workload limits. Larger inputs increase the task count rather than task duration.
BYTES_PER_TASK = 128 * 2**20
FILES_PER_TASK = 10_000
FOLDERS_PER_TASK = 100

_LISTING_SCHEMA = record(file_path=STRING, modified_at=TIMESTAMP, size=LONG)
_FILES_PER_BATCH = 256
_BYTES_PER_BATCH = 4 * 2**20
# Shared storage has high latency but supports concurrent requests.
_REQUESTS_PER_TASK = 16
# Matches temporary files from in-progress writes or failed tasks.
_TEMP_FILE_PATTERN = r"\.[0-9a-f]{32}\.tmp"

# Empty, "." and ".." segments would resolve to another path, so they are escaped with a "%" prefix.
# Segments that already look escaped get an extra "%", which keeps the mapping reversible.
_ESCAPE_SEGMENT_PATTERN = r"(?<![^/])(?=%*\.{0,2}(?![^/]))"
_UNESCAPE_SEGMENT_PATTERN = r"(?<![^/])%(?=%*\.{0,2}(?![^/]))"


class _FileSystemRoot:
    """Executor-side file system handle and path mapping for a root directory."""

    def __init__(self, uri: str):
        self.filesystem, base = FileSystem.from_uri(uri)
        self.base = base.rstrip("/") + "/"
        self.is_local = self.filesystem.type_name == "local"

    def stored_path(self, file_path: str) -> str:
        return self.base + re.sub(_ESCAPE_SEGMENT_PATTERN, "%", file_path)

    def file_path(self, stored_path: str) -> str:
        return re.sub(
            _UNESCAPE_SEGMENT_PATTERN, "", stored_path.removeprefix(self.base)
        )


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write each non-null ``content`` to its ``file_path`` from the task that processes the row.

    Returns the rows with ``write_error`` in place of ``content``. Writes happen lazily when the
    result is evaluated, and re-evaluating it rewrites the same bytes. On a mounted file system,
    the mtime is set to the row's ``modified_at``, if present. Other stores use the write time.
    """
    result_schema = record(files.drop("content").schema, write_error=STRING)
    return _map_files(
        files.withColumn("content", col("content").cast(BINARY)),
        root,
        _write_file,
        result_schema,
    )


def estimate_workload(size: Column) -> Column:
    """Return an aggregate that estimates the I/O tasks needed from file count and total size."""
    return greatest(count("*") / FILES_PER_TASK, F.sum(size) / BYTES_PER_TASK)


def get_task_count(spark: SparkSession, work: float) -> int:
    """Convert an :func:`estimate_workload` result to a task count high enough to use all cores."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(work))


def list_files(
    spark: SparkSession, root: str, suffix: str, spread_at: Iterable[str], where: Column
) -> DataFrame:
    """List ``file_path``, ``modified_at`` and ``size`` of all files that end with ``suffix``.

    For each pattern in ``spread_at``, traversal pauses at directories with a matching name and
    repartitions them to avoid skew from large subtrees. Those directories are traversed, and files
    are listed, only if their ``file_path`` satisfies the ``where`` predicate.
    """
    entries_df = spark.range(1, numPartitions=1).select(
        lit(None).cast("string").alias("file_path"), lit(True).alias("is_folder")
    )
    schema = record(_LISTING_SCHEMA, is_folder=BOOLEAN)
    for pattern in spread_at:
        listing_df = _map_files(
            entries_df, root, partial(_walk, suffix, pattern), schema
        )
        filtered_df, dir_count = materialize_with(
            listing_df.where(where), count_if("is_folder")
        )
        entries_df = _repartition_by_workload(filtered_df, dir_count / FOLDERS_PER_TASK)
    return _map_files(
        entries_df, root, partial(_walk, suffix, None), _LISTING_SCHEMA
    ).where(where)


def read_files(listing_df: DataFrame, root: str) -> DataFrame:
    """Read the ``content`` of the listed files, skipping any deleted since the listing."""
    listing_df, work = materialize_with(
        listing_df.select(*_LISTING_SCHEMA.names), estimate_workload(col("size"))
    )
    files = _map_files(
        _repartition_by_workload(listing_df, work),
        root,
        _read,
        record(_LISTING_SCHEMA, content=BINARY),
    )
    return files.select("file_path", "modified_at", col("content").cast("string"))


def _repartition_by_workload(rows: DataFrame, work: float) -> DataFrame:
    # Each row is only a few bytes but triggers slow I/O, so Spark can't size these tasks itself.
    return rows.repartition(
        get_task_count(rows.sparkSession, work), xxhash64("file_path")
    )


def _map_files(
    rows: DataFrame,
    root: str,
    func: Callable[[_FileSystemRoot, dict], Iterable[dict]],
    schema: StructType,
) -> DataFrame:
    qualified_path = re.sub(
        r"^s3[an]:", "s3:", get_qualified_path(rows.sparkSession, root)
    )
    uri = quote(qualified_path, safe=":/@")
    arrow_schema = to_arrow_schema(schema)
    set_default_arrow_batch_size(rows.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs_root = _FileSystemRoot(uri)
        with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
            for chunk in _chunk_by_size(_iter_records(batches)):
                results = chain.from_iterable(
                    pool.map(lambda row: list(func(fs_root, row)), chunk)
                )
                for files in batched(results, _FILES_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(list(files), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting in small slices in case the session uses large batches."""
    for batch in batches:
        for start in range(0, len(batch), _FILES_PER_BATCH):
            yield from batch.slice(start, _FILES_PER_BATCH).to_pylist()


def _chunk_by_size(files: Iterable[dict]) -> Iterator[list[dict]]:
    """Group files into chunks by count and total listed size to limit memory use."""
    chunk, size = [], 0
    for file in files:
        chunk.append(file)
        size += file.get("size") or 0
        if len(chunk) == _FILES_PER_BATCH or size >= _BYTES_PER_BATCH:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _write_file(root: _FileSystemRoot, file: dict) -> Iterator[dict]:
    if file["content"] is None:
        yield file
        return
    target_path = root.stored_path(file["file_path"])
    parent_dir = posixpath.dirname(target_path)
    # Object store writes are already atomic. On disk, write to a temporary file and rename it.
    write_path = (
        f"{parent_dir}/.{uuid.uuid4().hex}.tmp" if root.is_local else target_path
    )
    error = None
    try:
        root.filesystem.create_dir(parent_dir)
        with root.filesystem.open_output_stream(write_path, compression=None) as stream:
            stream.write(file["content"])
        if write_path != target_path:
            if modified_at := file.get("modified_at"):
                os.utime(write_path, ns=(pa.scalar(modified_at).value * 1000,) * 2)
            root.filesystem.move(write_path, target_path)
    except (OSError, ValueError) as exc:
        error = str(exc)
        if write_path != target_path:
            with suppress(OSError, ValueError):
                root.filesystem.delete_file(write_path)
    yield {**file, "write_error": error}


def _walk(
    suffix: str, pause_at: str | None, root: _FileSystemRoot, entry: dict
) -> Iterator[dict]:
    if not entry["is_folder"]:
        yield entry
        return
    dir_path = (
        root.base
        if entry["file_path"] is None
        else root.stored_path(entry["file_path"])
    )
    for child in root.filesystem.get_file_info(
        FileSelector(dir_path, allow_not_found=True)
    ):
        name = child.base_name
        is_folder = child.type == FileType.Directory
        child_entry = {
            "file_path": root.file_path(child.path),
            "modified_at": child.mtime,
            "size": child.size,
            "is_folder": is_folder,
        }
        if is_folder and not (pause_at and re.fullmatch(pause_at, name)):
            yield from _walk(suffix, pause_at, root, child_entry)
        elif is_folder or (
            name.endswith(suffix) and not re.fullmatch(_TEMP_FILE_PATTERN, name)
        ):
            yield child_entry


def _read(root: _FileSystemRoot, file: dict) -> Iterator[dict]:
    try:
        with root.filesystem.open_input_file(
            root.stored_path(file["file_path"])
        ) as stream:
            yield {**file, "content": stream.read()}
    except FileNotFoundError:
        return

"""Read and write text documents with caller-defined file names.

Spark's file writers generate their own file names and commit partitions sequentially. Reports
need fixed names and are numerous, so tasks write them directly. Sorted lines are streamed to the
file, so a document never has to fit in memory.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.ordered import with_ordered_folds, has_skewed_keys, rows_before
from daybook.sources.files import Folder

_LINES_PER_BLOCK = 1000
_READ_TASKS_PER_CORE = 4


def write_documents(
    lines_df: DataFrame,
    folder: str,
    keys: Sequence[str],
    path: Column,
    order: Sequence[str | Column],
    *,
    skewed: bool | None = None,
    file_system: FileSystem | None = None,
) -> int:
    """Write each key's `line` values, sorted ascending by `order`, to `path` under `folder`.

    Each document is replaced atomically, so readers never see a partial file and task retries are
    idempotent. Other files are unaffected. Returns the number of documents written. `skewed`
    indicates whether any document is too large to sort in one task; pass it if known, to avoid
    counting the lines.

    Tasks write through pyarrow, which does not use the Hadoop configuration. If `folder` requires
    credentials or an endpoint, pass a `file_system` configured with them.
    """
    fs, root = _create_and_verify_folder(
        Folder(lines_df.sparkSession, folder), file_system
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_written = 0
        for relative_path, chunks in groupby(
            _iter_document_chunks(batches), key=itemgetter(0)
        ):
            _write_file(fs, f"{root}/{relative_path}", map(itemgetter(1), chunks))
            num_written += 1
        yield pa.record_batch({"written": [num_written]})

    if has_skewed_keys(lines_df, keys) if skewed is None else skewed:
        lines_df = _build_sorted_blocks(lines_df, keys, order)
        order = ["block"]
    # Hash the keys to force a shuffle. After a join on the same keys, Spark would skip a plain
    # repartition, yet may still split that join's partitions.
    counts_df = (
        lines_df.repartition(F.xxhash64(*keys))
        .sortWithinPartitions(*keys, *order)
        .select(path.alias("path"), F.concat("line", F.lit("\n")).alias("line"))
        .mapInArrow(write_partition, "written bigint")
    )
    return counts_df.agg(F.sum("written")).first()[0] or 0


def read_documents(
    spark: SparkSession, folder: str, split_threshold: int | None = None
) -> DataFrame:
    """Read `folder` recursively into one row per document, with its full `path` and `text`.

    Documents larger than `split_threshold` bytes are read in parallel as one row per line instead.
    Splits are coalesced because Spark would start a task for every few dozen files, however small.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(
        num_cores * _READ_TASKS_PER_CORE,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    files_df = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    text_col = F.col("content").cast("string").alias("text")
    if split_threshold is None:
        return files_df.select("path", text_col).coalesce(num_tasks)
    lines_df = spark.read.text(folder, recursiveFileLookup=True)
    large_df = lines_df.filter(F.col("_metadata.file_size") > split_threshold)
    small_df = files_df.filter(F.col("length") <= split_threshold).select(
        "path", text_col
    )
    return small_df.coalesce(num_tasks).union(
        large_df.select("_metadata.file_path", "value").coalesce(num_tasks)
    )


def _create_and_verify_folder(
    folder: Folder, fs: FileSystem | None
) -> tuple[FileSystem, str]:
    """Create a directory through Hadoop, and fail fast if pyarrow cannot find it."""
    folder.create()
    uri = re.sub(r"^s3[an]:", "s3:", folder.uri())
    if fs is None:
        fs, root = FileSystem.from_uri(uri)
    else:
        parsed_uri = urlsplit(uri)
        is_object_store = parsed_uri.scheme not in ("file", "hdfs", "viewfs")
        root = (
            parsed_uri.netloc.partition("@")[0] if is_object_store else ""
        ) + unquote(parsed_uri.path)
    if fs.get_file_info(root).type != FileType.Directory:
        raise OSError(
            f"pyarrow does not find {folder.uri()}; pass a file_system that does"
        )
    return fs, root


def _build_sorted_blocks(
    lines_df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Sort lines in parallel and concatenate them into blocks that the writer task only copies."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("number", "line")))["line"]
    return (
        with_ordered_folds(lines_df, keys, order, number=rows_before())
        .groupBy(*keys, F.floor(F.col("number") / _LINES_PER_BLOCK).alias("block"))
        .agg(F.array_join(sorted_lines, "\n").alias("line"))
    )


def _iter_document_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the path and concatenated lines of each document within each batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        grouped_lines = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], batch["line"]
        )
        chunks = pc.binary_join(grouped_lines, pa.scalar("", batch["line"].type))
        yield from zip(
            runs.values.to_pylist(),
            (chunk.as_buffer() for chunk in chunks),
            strict=True,
        )


def _write_file(fs: FileSystem, path: str, chunks: Iterator[pa.Buffer]) -> None:
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path) as stream:
        for chunk in chunks:
            stream.write(chunk)
    fs.move(temp_path, path)

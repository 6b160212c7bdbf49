"""Read and write WARC files for exchange with other tools, on any file system Spark supports."""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.warc.records import BLANK_LINE

_BLANK_LINE_BYTES = BLANK_LINE.encode()
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT = re.compile(rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE)
_RECORDS_PER_BATCH = 128


def write_warc_files(
    records: DataFrame, folder: str, records_per_file: int = 10_000
) -> None:
    """Write the `record` column to a new folder as gzip-compressed WARC files."""
    # The text writer preserves a string's bytes and restores the record terminator via `lineSep`.
    unterminated_record = F.substring(
        "record", 1, F.length("record") - len(_BLANK_LINE_BYTES)
    ).cast("string")
    writer = records.select(unterminated_record).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(folder, compression="gzip", lineSep=BLANK_LINE)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the `head` and `payload` of every record in plain or gzip-compressed WARC files.

    HTTP headers are included in `head`. Each task loads one raw file into memory at a time, and
    Spark limits the file size to 2 GB. A truncated or malformed record fails the job.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_contents = (
            content.as_py() for batch in batches for content in batch["content"]
        )
        records = (
            record for content in file_contents for record in _split_records(content)
        )
        while chunk := list(islice(records, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    files_df = spark.read.format("binaryFile").load(path).select("content")
    return files_df.mapInArrow(parse_files, "head binary, payload binary")


def _split_records(content: bytes) -> Iterator[dict[str, bytes]]:
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while header := stream.readline():
        while not header.endswith(_BLANK_LINE_BYTES) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if (
            not header.startswith(b"WARC/")
            or not length_match
            or stream.read(len(_BLANK_LINE_BYTES)) != _BLANK_LINE_BYTES
        ):
            raise ValueError(f"cut or malformed WARC record: {header[:200]!r}")
        has_http_header = _HTTP_CONTENT.search(header) and _BLANK_LINE_BYTES in block
        payload_offset = (
            block.index(_BLANK_LINE_BYTES) + len(_BLANK_LINE_BYTES)
            if has_http_header
            else 0
        )
        yield {
            "head": header + block[:payload_offset],
            "payload": block[payload_offset:],
        }

"""A content-addressed archive of deduplicated payloads and byte-exact record headers.

An archive is a folder of three Parquet tables. `payloads` holds the bytes keyed by their SHA-256
address, `heads` has one row per record, and `manifest` is written last as the commit marker.
Payloads are shuffled once, on write, and bucketed by address, so that reconstructing records
shuffles only the headers.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.columns import text_or_empty
from daybook.llm.documents import get_shuffle_partitions
from daybook.llm.warc.records import (
    BLANK_LINE,
    base32_sha1,
    build_page_headers,
    page_record_id,
)
from daybook.operators.keyed import join_summary
from daybook.session import step_tables

# `inline`: the payload is part of the record. `shared`: multiple records reference this address.
_HEADS_SCHEMA = "head binary, inline boolean, address string, shared boolean"
_PAYLOADS_SCHEMA = "address string, payload binary, shared boolean"


def archive_pages(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write a new archive with one record per page (`page_id`, `url`, `html`).

    The payload is the UTF-8 encoded HTML, with null treated as empty. Among pages with identical
    payloads of at least `min_revisit_bytes`, the one with the highest id becomes a response record
    and the rest become revisit records referring to it; null ids sort lowest. Rows are deduplicated
    on all three columns. Pages are never truncated, other columns are ignored, and an archive may
    be empty.
    """
    payload = text_or_empty("html").cast("binary")
    page_metadata = pages.select(
        F.struct(F.col("page_id"), F.col("url").cast("string").alias("url")).alias(
            "page"
        ),
        _content_address(payload),
        base32_sha1(payload).alias("digest"),
        F.length(payload).alias("length"),
    )

    def build_record_id(page_col: str) -> Column:
        fingerprint = F.hex(F.xxhash64(f"{page_col}.url", "address"))
        return page_record_id(F.col(f"{page_col}.page_id"), fingerprint)

    is_revisit = (F.col("page") != F.col("original")) & (
        F.col("length") >= min_revisit_bytes
    )
    head = build_page_headers(
        record_id=build_record_id("page"),
        url=F.col("page.url"),
        captured_at=captured_at,
        digest=F.col("digest"),
        length=F.col("length"),
        refers_to=F.when(is_revisit, build_record_id("original")),
    )
    with step_tables(pages.sparkSession) as store:
        page_metadata = store(page_metadata.distinct())
        originals = page_metadata.groupBy("address").agg(
            F.max("page").alias("original"), _is_shared()
        )
        heads = join_summary(page_metadata, originals, ["address"]).select(
            head.alias("head"), (~is_revisit).alias("inline"), "address", "shared"
        )
        _write(heads, pages.select(payload.alias("payload")), folder)


def archive_records(records: DataFrame, folder: str) -> None:
    """Write existing records (`head`, `payload`) to a new archive, preserving their exact bytes.

    Nulls are treated as empty, and duplicate records are preserved.
    """
    head, payload = (
        F.coalesce(name, F.lit(b"")).alias(name) for name in ("head", "payload")
    )
    with step_tables(records.sparkSession) as store:
        heads = store(
            records.select(head, F.lit(True).alias("inline"), _content_address(payload))
        )
        shared_flags = heads.groupBy("address").agg(_is_shared())
        _write(
            join_summary(heads, shared_flags, ["address"]),
            records.select(payload),
            folder,
        )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read each original `record` with its `head` and full `payload`, including for revisits.

    The job fails if a payload is missing or its digest no longer matches its content address.
    """
    num_buckets = (
        spark.read.schema("buckets int").parquet(f"{folder}/manifest").first().buckets
    )
    heads = spark.read.schema(_HEADS_SCHEMA).parquet(f"{folder}/heads")
    with _temporary_payload_table(spark, folder, num_buckets) as table_name:
        payloads = spark.table(table_name)

    # Adaptive query execution cannot split a bucket, so shared addresses, which may be skewed,
    # use a shuffle join instead.
    unshared_records = heads.filter("not shared").join(
        payloads.drop("shared"), "address", "left"
    )
    shared_payloads = payloads.filter("shared").drop("shared")
    joined_df = unshared_records.unionByName(
        join_summary(heads.filter("shared"), shared_payloads, ["address"], "left")
    )

    integrity_error = F.raise_error(
        F.concat(F.lit("missing or damaged payload "), "address")
    )
    digest_matches = _content_address(F.col("payload")) == F.col("address")
    verified_df = joined_df.withColumn(
        "payload", F.when(digest_matches, F.col("payload")).otherwise(integrity_error)
    )
    inline_payload = F.when(F.col("inline"), F.col("payload")).otherwise(F.lit(b""))
    record = F.concat("head", inline_payload, F.lit(BLANK_LINE.encode()))
    return verified_df.select(record.alias("record"), "head", "payload")


def _content_address(payload: Column) -> Column:
    return F.sha2(payload, 256).alias("address")


def _is_shared() -> Column:
    return (F.count("*") > 1).alias("shared")


def _write(heads: DataFrame, payloads: DataFrame, folder: str) -> None:
    """Write the archive, deduplicating `payloads` (one input row per head) by address."""
    spark = heads.sparkSession
    num_buckets = get_shuffle_partitions(heads)
    heads.write.parquet(f"{folder}/heads", compression="zstd")

    # Use an independent checksum to detect hash collisions before dropping duplicates.
    checksum = F.xxhash64("payload")
    collision_error = F.raise_error(
        F.concat(F.lit("different payloads have the address "), "address")
    )
    verified_payload = F.when(
        F.min(checksum) == F.max(checksum), F.first("payload")
    ).otherwise(collision_error)
    unique_payloads = payloads.groupBy(_content_address(F.col("payload"))).agg(
        verified_payload.alias("payload"), _is_shared()
    )
    with _temporary_payload_table(spark, folder, num_buckets) as table_name:
        unique_payloads.write.insertInto(table_name)
    spark.range(1).select(F.lit(num_buckets).alias("buckets")).write.parquet(
        f"{folder}/manifest"
    )


@contextmanager
def _temporary_payload_table(
    spark: SparkSession, folder: str, num_buckets: int
) -> Iterator[str]:
    """Temporarily register the payloads in the catalog, since bucketing requires a catalog table.

    The table is external, so dropping it leaves its files in place.
    """
    table_name = f"payloads_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {table_name} ({_PAYLOADS_SCHEMA}) USING parquet OPTIONS (compression 'zstd')"
        f" CLUSTERED BY (address) INTO {num_buckets} BUCKETS LOCATION :place",
        args={"place": f"{folder}/payloads"},
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")

"""Report queries that run each corpus operator on the tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic) and `pages` (page_id, url, html), each stored as `<name>.parquet`.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import byte_bpe, mixing, quality, sharding
from daybook.llm.columns import text_or_empty
from daybook.llm.exact_dedup import find_exact_duplicates
from daybook.llm.jaccard_join import find_near_duplicate_groups
from daybook.llm.licenses import scan_licenses
from daybook.llm.line_dedup import remove_repeated_lines
from daybook.llm.pii.candidates import PII_TYPES
from daybook.llm.pii.examples import generate_synthetic_examples
from daybook.llm.pii.model import fit_span_model
from daybook.llm.pii.redaction import detect_pii
from daybook.llm.warc.archive import archive_pages, read_archive
from daybook.llm.warc.records import (
    base32_sha1,
    extract_header_field,
    parse_page_id,
    extract_warc_header,
)
from daybook.session import new_scratch_path

# Licence notices whose count and positions are reported separately.
BASE_PHRASES = ["under the mit license", "apache license version 2", "cc by nc"]
SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 8


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a full corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality and not flagged as toxic."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def standard_vocabulary(folder: str | None = None) -> byte_bpe.Vocabulary:
    """Load the 50,000-token byte-level BPE vocabulary from `folder` (default: `$TOKENIZER_DIR`)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return byte_bpe.Vocabulary.from_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence labels and terms, and locate the three most common notices."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(BASE_PHRASES)
    )
    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_notices["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "terms",
    )


def warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and report each record's metadata."""
    archive_dir = new_scratch_path(spark, "archive")
    archive_pages(
        read_table(spark, data_dir, "pages"), archive_dir, captured_at=datetime.now(UTC)
    )
    records = read_archive(spark, archive_dir).withColumn(
        "header", extract_warc_header(F.col("record"))
    )

    def get_header_field(name: str) -> Column:
        return extract_header_field(F.col("header"), name)

    return records.select(
        parse_page_id(get_header_field("WARC-Record-ID")).alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        get_header_field("WARC-Type").alias("record_type"),
        parse_page_id(get_header_field("WARC-Refers-To")).alias("refers_to"),
        get_header_field("WARC-Target-URI").alias("target_uri"),
        F.length("record").cast("long").alias("record_bytes"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix with source weights 1, 2, 3."""
    docs = read_table(spark, data_dir)
    mix_plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir)).drop("document")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, reporting its token count and its id and byte digests."""
    vocabulary = standard_vocabulary()
    return byte_bpe.encode(read_table(spark, data_dir), vocabulary).select(
        "doc_id",
        *token_digests(vocabulary),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias(
            "covered_chars"
        ),
    )


def token_digests(vocabulary: byte_bpe.Vocabulary) -> list[Column]:
    """Return columns for verifying `ids`: token count and digests of the ids and decoded bytes."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(byte_bpe.decode_bytes(F.col("ids"), vocabulary), 256).alias(
            "decoded_sha256"
        ),
    ]


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with per-type counts and a digest of the `certain` ones."""
    model = fit_span_model(generate_synthetic_examples(spark))
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(certain_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return detect_pii(read_table(spark, data_dir), model).select(
        "doc_id",
        *map(count_spans, PII_TYPES),
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text any three-line sequences that appear earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, data_dir))


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards balanced by byte size.

    `slot` is the document's position within its shard. Assignment depends on byte sizes as well as
    the key, so `grown_shard`, the assignment with nine shards, is unknown until a rebalance.
    """
    docs = read_table(spark, data_dir)
    slot_map = sharding.rebalance(docs, new_scratch_path(spark, "slot-map"), SHARDS)
    size = sharding.record_size().alias("size")
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    return sharding.assign_shards(docs, slot_map, "doc_id", size, checksum).select(
        "row.*",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and verdict, using trusted documents as the target."""
    docs = read_table(spark, data_dir)
    model = quality.fit_quality_model(docs, trusted_ids(spark, data_dir))
    return quality.evaluate_quality(docs, model)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and match count.

    Documents match at a Jaccard similarity of at least 0.8 over five-word shingles.
    """
    return find_near_duplicate_groups(read_table(spark, data_dir)).drop("document")

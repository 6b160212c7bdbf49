"""Exact deduplication using deterministic block IDs, in DataFrame operations only.

IDs follow the naming scheme of Karp, Miller and Rosenberg, "Rapid identification of repeated
patterns in strings, trees and arrays" (STOC 1972). Texts are split into fixed-size blocks, which
are sorted so that each block's rank gives it an integer ID. Adjacent IDs are then paired and the
pairs are assigned IDs in the same way, until one ID remains per document. Equality is always
decided by comparing values, so two documents get the same ID if and only if their texts are equal.

The text is shuffled once. Each later level shuffles two integers per pair and halves the row count.
"""

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.columns import WHITESPACE, index_range, bind_once
from daybook.llm.documents import (
    filter_documents_by_key,
    select_keyed_texts,
    get_shuffle_partitions,
)
from daybook.operators.keyed import join_summary
from daybook.session import materialize, step_tables

_BUCKETS_PER_PARTITION = 64
# Buckets up to this size are cheap to process and never count as skewed, however small the rest.
_SMALL_BUCKET_ROWS = 200


def without_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace characters from the text."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_whitespace,
    block_bytes: int = 1024,
) -> DataFrame:
    """Group documents whose texts are equal after `normalize`, and pick one to keep per group.

    Returns one row per document: its `document` key, `doc_id`, `keep_id`, `group_size`, `kept` and
    `text_sha256`, a digest of the normalized text for downstream tools (not used for matching).
    The document with the most characters before normalization is kept, with ties broken by the
    smallest ID, nulls last. Null and empty texts form one group. Rows with the same ID and text
    count as one document.
    """
    texts = select_keyed_texts(docs).select(
        "document",
        F.length("text").alias("length"),
        normalize(F.col("text")).cast("binary").alias("content"),
    )
    metadata = texts.select(
        "document", "length", F.sha2("content", 256).alias("text_sha256")
    )
    with step_tables(docs.sparkSession) as store:
        content_ids = _compute_content_ids(
            _split_into_blocks(texts, block_bytes), store
        )
        docs_with_ids = materialize(
            metadata.dropDuplicates(["document"]).join(content_ids, "document")
        )

    groups = docs_with_ids.groupBy("level", "name").agg(
        F.min(F.struct(-F.col("length"), "document"))["document"].alias("keeper"),
        F.count("*").alias("group_size"),
    )
    return join_summary(docs_with_ids, groups, ["level", "name"]).select(
        "document",
        "document.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("document") == F.col("keeper")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all columns unchanged."""
    return filter_documents_by_key(
        docs, find_exact_duplicates(docs, **options).filter("kept")
    )


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block: `value`, `position` and `width` (the document's block count)."""

    def split_content(content: Column) -> Column:
        num_blocks = F.greatest(F.ceil(F.length(content) / block_bytes), F.lit(1)).cast(
            "int"
        )
        return F.transform(
            index_range(num_blocks),
            lambda position: F.struct(
                num_blocks.alias("width"),
                position.alias("position"),
                F.substring(content, position * block_bytes + 1, block_bytes).alias(
                    "value"
                ),
            ),
        )

    return texts.select(
        "document", F.inline(bind_once(F.col("content"), split_content))
    )


def _compute_content_ids(
    blocks: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Reduce each document to a single ID (`name`), returned with the `level` that produced it."""
    pair_side = F.col("position") % 2
    pair_position = F.shiftright("position", 1).alias("position")
    ids_by_level = []
    for level in count():
        pairs = store(
            _assign_value_ids(blocks)
            .groupBy("document", "width", pair_position)
            .agg(
                F.max(F.when(pair_side == 0, F.col("name"))).alias("left"),
                F.max(F.when(pair_side == 1, F.col("name"))).alias("right"),
            )
        )
        ids_by_level.append(
            pairs.filter("width = 1").select(
                "document", F.lit(level).alias("level"), F.col("left").alias("name")
            )
        )
        blocks = pairs.filter("width > 1").select(
            "document",
            F.shiftright(F.col("width") + 1, 1).alias("width"),
            "position",
            F.struct("left", "right").alias("value"),
        )
        if blocks.isEmpty():
            return reduce(DataFrame.unionByName, ids_by_level)


def _assign_value_ids(blocks: DataFrame) -> DataFrame:
    """Add an integer ID (`name`) that two rows share if and only if their `value` is equal.

    Hashing only distributes the sort across buckets; the ID comes from the value's rank within its
    bucket. Buckets skewed by a frequent value are deduplicated before sorting.
    """
    num_buckets = get_shuffle_partitions(blocks) * _BUCKETS_PER_PARTITION
    blocks = blocks.withColumn("bucket", F.pmod(F.xxhash64("value"), num_buckets))
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
    value_id = rank.cast("long") * num_buckets + F.col("bucket")

    is_skewed = F.col("bucket").isin(_find_skewed_buckets(blocks))
    skewed_blocks = blocks.filter(is_skewed)
    skewed_ids = (
        skewed_blocks.select("bucket", "value").distinct().withColumn("name", value_id)
    )
    return (
        blocks.filter(~is_skewed)
        .withColumn("name", value_id)
        .unionByName(join_summary(skewed_blocks, skewed_ids, ["bucket", "value"]))
    )


def _find_skewed_buckets(blocks: DataFrame) -> list[int]:
    """Return buckets larger than the average partition (always fewer than the partition count)."""
    bucket_sizes = blocks.groupBy("bucket").count()
    avg_partition_rows = F.sum("count").over(
        Window.partitionBy()
    ) / get_shuffle_partitions(blocks)
    limits = bucket_sizes.withColumn(
        "most", F.greatest(avg_partition_rows, F.lit(_SMALL_BUCKET_ROWS))
    )
    return [row.bucket for row in limits.filter("count > most").collect()]

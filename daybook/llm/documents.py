"""Helpers for building document keys and filtering documents by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.columns import text_or_empty


def document_key(docs: DataFrame) -> Column:
    """Build the `document` key for each row. Keys sort by `doc_id`, nulls last.

    A text hash distinguishes rows with the same id but different text. The key is a struct, so
    joins on it are null-safe with respect to the id.
    """
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(text_or_empty()))
    # Make the fields nullable to match the key's schema after a Parquet round trip. Otherwise,
    # joining the two would need a cast, causing a second shuffle of the texts.
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return key.cast(
        f"struct<unnamed: boolean, doc_id: {id_type}, version: long>"
    ).alias("document")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's `document` key and `text`, replacing null text with an empty string."""
    return docs.select(document_key(docs), text_or_empty().alias("text"))


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each `document` key in `keys`."""
    deduped = docs.select(
        document_key(docs), F.struct("*").alias("row")
    ).dropDuplicates(["document"])
    return deduped.join(keys, "document", "left_semi").select("row.*")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

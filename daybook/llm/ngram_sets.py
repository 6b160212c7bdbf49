"""Convert texts to sets of 64-bit word n-gram hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from daybook.llm.batches import split_batches

_BATCH_BYTES = 2 * 2**20
# Odd polynomial hash multiplier (2**64 / golden ratio) that weights each word by its position.
_SHIFT = np.uint64(0x9E3779B97F4A7C15)


def with_ngram_sets(texts: DataFrame, ngram_words: int) -> DataFrame:
    """Replace the non-null `text` column with `tokens`, its sorted, distinct n-gram hashes.

    An n-gram is `ngram_words` consecutive words. Words are split on ASCII whitespace, and ASCII
    letters are lowercased. A shorter text uses all its words as a single n-gram, and a text with
    no words produces an empty set.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            ngram_sets = [
                _hash_ngrams(text.as_py(), ngram_words) for text in batch["text"]
            ]
            tokens = pa.array(ngram_sets, pa.list_(pa.int64()))
            yield batch.drop_columns("text").append_column("tokens", tokens)

    schema = StructType(
        [*texts.drop("text").schema, StructField("tokens", ArrayType(LongType()))]
    )
    return texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        hash_batches, schema
    )


def _hash_ngrams(text: bytes, ngram_words: int) -> np.ndarray:
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    ngram_words = min(ngram_words, len(word_hashes))
    num_ngrams = len(word_hashes) - ngram_words + 1
    ngram_hashes = word_hashes[:num_ngrams]
    for offset in range(1, ngram_words):
        ngram_hashes = ngram_hashes * _SHIFT + word_hashes[offset : offset + num_ngrams]
    sorted_hashes = np.sort(ngram_hashes.view(np.int64))
    return np.delete(
        sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    )

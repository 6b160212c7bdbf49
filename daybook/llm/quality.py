"""Quality filtering by a hashed n-gram likelihood ratio, using only DataFrame operations.

Following Xie et al., "Data selection for language models via importance resampling" (NeurIPS
2023), unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the
buckets models trusted documents and another models the raw corpus. A document's score is its
log-likelihood ratio divided by its n-gram count. There is no resampling: a document is kept if it
passes two heuristic rules and its score meets a threshold.

Fitting scans the corpus three times: once to find near duplicates, then once each to count n-grams
in texts with and without duplicates. Evaluation scans it once. Only hashes are shuffled, not text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.columns import (
    array_literal,
    index_range,
    bind_once,
    text_or_empty,
    split_words,
)
from daybook.llm.documents import select_keyed_texts
from daybook.session import step_tables

# Tokenize punctuation runs separately and preserve case, since both help identify low-quality text.
_TOKEN = r"\p{Punct}+|[^\s\p{Punct}]+"
_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WINDOW = 5
_PSEUDO_COUNT = 3
# At this size, the shingles affected by a one-word edit can never be the majority of a sketch.
_SKETCH_SIZE = 2 * _REPEAT_WINDOW + 1
# Maximum number of 64-bit words in the duplicate-document bitmap, regardless of corpus size.
_BITMAP_WORDS = 2**18
# Log ratios are stored as fixed-point integers at this scale, so their sums are exact.
_LOG_RATIO_SCALE = 1000


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log(trusted probability / raw probability), stored in thousandths."""

    log_ratios: tuple[int, ...]

    def token_buckets(self, text: Column) -> Column:
        """Return the hash bucket of each token in the text."""
        return F.transform(_tokens(text), lambda token: self._bucket(token))

    def score(self, buckets: Column) -> Column:
        """Return a text's mean n-gram log ratio from its `token_buckets`, or 0 if it has none."""

        def lookup_log_ratios(table: Column) -> Column:
            def score_token(token: Column, next_token: Column) -> Column:
                return F.get(table, token) + F.get(
                    table, self._bucket(token, next_token)
                )

            return F.zip_with(buckets, _array_skip(buckets, 1), score_token)

        total = _array_sum(
            bind_once(array_literal(self.log_ratios, "long"), lookup_log_ratios)
        )
        return total / F.greatest(2 * F.size(buckets), F.lit(1)) / _LOG_RATIO_SCALE

    def _bucket(self, *cols: Column) -> Column:
        return _bucket(len(self.log_ratios).bit_length() - 1, *cols)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Most of a raw corpus resembles the trusted subset, so good documents score about 0. At the
    default `min_score`, the average n-gram is 0.6 times as likely in trusted text as in raw text.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_score: float = -0.5


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    bucket_bits: int = 16,
    max_trusted: int = 100_000,
) -> QualityModel:
    """Fit the model on n-gram counts from all `docs` and from those listed in `trusted_ids`.

    Only the `max_trusted` trusted ids with the lowest hashes are used, to bound the broadcast size.
    Duplicate, null and unknown trusted ids contribute no counts. With no trusted documents, every
    ratio is 1, so no document is rejected on score.

    Each row is weighted by the inverse of its exact and near-duplicate count; otherwise duplication
    alone would make a text look unlike the trusted set. Trusted counts split the weight only among
    trusted duplicates, so a text gets full trusted weight if any of its duplicates is trusted.
    """
    trusted_sample = (
        trusted_ids.select("doc_id", F.lit(True).alias("trusted"))
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
    )
    texts = (
        select_keyed_texts(docs)
        .withColumn("doc_id", F.col("document.doc_id"))
        .join(F.broadcast(trusted_sample), "doc_id", "left")
    )
    # Scale the raw counts to the trusted total before adding the pseudo-count, so both multinomials
    # are smoothed equally and n-grams too rare to be informative have a ratio near 1.
    global_window = Window.partitionBy()
    scale = F.sum("target").over(global_window) / F.sum("raw").over(global_window)
    log_ratio = F.log(
        (F.col("target") + _PSEUDO_COUNT) / (F.col("raw") * scale + _PSEUDO_COUNT)
    )
    with step_tables(docs.sparkSession) as store:
        counts = _compute_weighted_counts(
            texts, _count_near_duplicates(texts, store), bucket_bits
        )
        log_ratios = dict(
            counts.select(
                "bucket", F.round(log_ratio * _LOG_RATIO_SCALE).cast("int")
            ).collect()
        )
    return QualityModel(
        tuple(log_ratios.get(bucket, 0) for bucket in range(2**bucket_bits))
    )


def evaluate_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics and a pass/fail verdict for every row, including duplicates.

    `n_words` and `word_chars` count the words and their characters, and `n_symbols` the characters
    in `#*$%&|<>`. `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` the words covered by five-word shingles repeated in the text. `base_failed` is
    true if the text is too short or too repetitive, which includes null and empty texts. A document
    is `kept` if it passes both checks and its `score` is at least `rules.min_score`.
    """
    return _compute_verdicts(docs, F.struct("doc_id"), model, rules).select(
        "row.*", "verdict.*"
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns unchanged."""
    return (
        _compute_verdicts(docs, F.struct("*"), model, rules)
        .filter("verdict.kept")
        .select("row.*")
    )


def _count_near_duplicates(
    texts: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Estimate `copies` and `trusted_copies` for each `document` with duplicates, counting itself.

    Each text gets a bottom-k sketch of its five-word shingle hashes, and `copies` is the median
    number of rows whose sketch contains each hash. Using only the minimum hash would miss a fixed
    fraction of one-word variants and flag texts that share only a line as duplicates.
    """
    shingled = _with_window_hashes(
        texts.withColumn("words", split_words(F.col("text")))
    )
    sketch = F.slice(F.sort_array(F.array_distinct("runs")), 1, _SKETCH_SIZE)
    sketches = store(
        shingled.groupBy("document", "trusted", sketch.alias("sketch")).count()
    )
    median_index = ((F.size("sketch") - 1) / 2).cast("int").alias("middle")
    sketch_hashes = sketches.select(
        "*", median_index, F.explode("sketch").alias("hash")
    )
    hash_counts = sketch_hashes.groupBy("hash").agg(
        F.sum("count").alias("copies"),
        F.sum(F.when(F.col("trusted"), F.col("count"))).alias("trusted_copies"),
    )

    # Hashes unique to one row would sort last, so they can be excluded from the join.
    def median(col_name: str) -> Column:
        return F.get(
            F.sort_array(F.collect_list(col_name), asc=False), F.col("middle")
        ).alias(col_name)

    return store(
        sketch_hashes.join(store(hash_counts.filter("copies > 1")), "hash")
        .groupBy("document", "middle")
        .agg(median("copies"), median("trusted_copies"))
        .filter("copies is not null")
        .drop("middle")
    )


def _flag_duplicate_candidates(
    texts: DataFrame, duplicate_counts: DataFrame
) -> DataFrame:
    """Add a `suspect` flag for documents in `duplicate_counts`, using a broadcast bitmap.

    Hash collisions can cause false positives, but never false negatives.
    """
    doc_hash = F.xxhash64("document")
    word_index = F.pmod(F.shiftright(doc_hash, 6), _BITMAP_WORDS).alias("word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(doc_hash, 64).cast("int")
    )
    bitmap = duplicate_counts.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    return (
        texts.select("*", word_index)
        .join(F.broadcast(bitmap), "word", "left")
        .withColumn("suspect", F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) != 0)
        .drop("word", "bits")
    )


def _compute_weighted_counts(
    texts: DataFrame, duplicate_counts: DataFrame, bucket_bits: int
) -> DataFrame:
    """Return weighted n-gram counts per `bucket` for all (`raw`) and trusted (`target`) texts.

    A text's bucket array is about as large as the text, so only duplicate candidates are shuffled
    to join their exact weights. Other texts have weight 1 and are counted in their input partition.
    """
    token = F.col("token")
    next_token = F.col("following")
    buckets = F.transform(_tokens(F.col("text")), lambda t: _bucket(bucket_bits, t))
    raw_weight = 1 / F.coalesce("copies", F.lit(1))
    target_weight = F.when(F.col("trusted"), 1 / F.coalesce("trusted_copies", F.lit(1)))
    bigrams = F.arrays_zip(token, _array_skip(token, 1).alias("following"))
    ngrams = F.array(token, _bucket(bucket_bits, token, next_token))
    tokenized = (
        _flag_duplicate_candidates(texts, duplicate_counts)
        .withColumn("token", buckets)
        .drop("text")
    )
    return (
        tokenized.filter("suspect")
        .join(duplicate_counts.hint("merge"), "document", "left")
        .unionByName(tokenized.filter("not suspect"), allowMissingColumns=True)
        .select(raw_weight.alias("raw"), target_weight.alias("target"), "token")
        .select("raw", "target", F.inline(bigrams))
        .select("raw", "target", F.explode(ngrams).alias("bucket"))
        .groupBy("bucket")
        .agg(
            F.sum("raw").alias("raw"),
            F.coalesce(F.sum("target"), F.lit(0)).alias("target"),
        )
    )


def _compute_verdicts(
    docs: DataFrame, passthrough: Column, model: QualityModel, rules: QualityRules
) -> DataFrame:
    text, words = F.col("text"), F.col("words")
    tokenized = docs.select(
        passthrough.alias("row"), text_or_empty().alias("text")
    ).withColumns({"words": split_words(text), "buckets": model.token_buckets(text)})
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": _count_repeated_lines(text),
    }
    metrics = tokenized.select(
        "row",
        "words",
        *[count.cast("long").alias(name) for name, count in counts.items()],
        model.score(F.col("buckets")).alias("score"),
    )

    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    fails_rules = (F.col("n_words") < rules.min_words) | is_repetitive
    passes_filter = ~fails_rules & (F.col("score") >= rules.min_score)
    verdict = F.struct(
        *counts,
        "n_repeat_words",
        fails_rules.alias("base_failed"),
        passes_filter.alias("kept"),
        "score",
    )
    # Explode blocks predicate pushdown, which would copy all of the above into a verdict filter.
    exploded_verdict = F.explode(F.array(verdict))
    return _with_repeated_word_count(metrics).select(
        "row", exploded_verdict.alias("verdict")
    )


def _with_window_hashes(df: DataFrame) -> DataFrame:
    """Replace `words` with `runs`, the shingle hash at each word; trailing shingles are shorter.

    Word sequences are hashed to 64 bits, doubling in length until they reach the shingle size.
    """
    shingles = F.col("runs")
    df = df.withColumnRenamed("words", "runs")
    width = 1
    while step := min(width, _REPEAT_WINDOW - width):
        extended = F.zip_with(
            shingles,
            _array_skip(shingles, step),
            lambda left, right: F.xxhash64(left, right),
        )
        df = df.withColumn("runs", extended)
        width = width + step
    return df


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Replace `words` with `n_repeat_words`, the number of words covered by repeated shingles.

    Full-length shingles are sorted to make duplicates adjacent, but only in texts that have any.
    """
    shingles = F.col("runs")
    sorted_shingles = F.col("in_order")
    starts = F.col("starts")
    df = _with_window_hashes(df)
    width = _REPEAT_WINDOW
    df = df.withColumn(
        "runs", F.slice(shingles, 1, F.greatest(F.size(shingles) - width + 1, F.lit(0)))
    )

    def get_duplicate_starts(left: Column, right: Column) -> Column:
        return F.when(
            left["runs"] == right["runs"], F.array(left["start"], right["start"])
        )

    def count_covered_words(start: Column, next_start: Column) -> Column:
        return F.least(next_start - start, F.lit(width))

    indexed_shingles = F.arrays_zip(
        shingles, index_range(F.size(shingles)).alias("start")
    )
    has_duplicates = F.size(F.array_distinct(shingles)) < F.size(shingles)
    start_pairs = F.array_compact(
        F.zip_with(
            sorted_shingles, _array_skip(sorted_shingles, 1), get_duplicate_starts
        )
    )
    return (
        df.withColumn(
            "in_order",
            F.when(has_duplicates, F.sort_array(indexed_shingles)).otherwise(F.array()),
        )
        .withColumn("starts", F.sort_array(F.flatten(start_pairs)))
        .withColumn(
            "n_repeat_words",
            _array_sum(F.zip_with(starts, _array_skip(starts, 1), count_covered_words)),
        )
    )


def _count_repeated_lines(text: Column) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bind_once(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def _bucket(bucket_bits: int, *cols: Column) -> Column:
    """Hash a token or a pair of buckets to a bucket; the last token is paired with end-of-text."""
    return F.shiftrightunsigned(F.hash(*cols), 32 - bucket_bits)


def _array_skip(items: Column, offset: int) -> Column:
    return F.slice(items, offset + 1, F.size(items))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)

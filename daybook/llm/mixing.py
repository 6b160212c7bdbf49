"""Mix sources according to target weights, with exact word counts.

Documents in each source are sorted by a pseudorandom hash key. A source is repeated for as many
full epochs as its word budget allows, and the remainder is taken from the start of that order.
Keys are uniform, so equal-width key ranges partition even the largest source evenly. A document's
word offset is the total of the preceding ranges plus a running sum within its own range.

Nothing is collected or broadcast per source, so there may be as many sources as documents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daybook.llm.columns import index_range, text_or_empty, split_words
from daybook.llm.documents import get_shuffle_partitions
from daybook.operators.numbering import assign_ids
from daybook.session import materialize

_RANGES_PER_PARTITION = 4
_WORD_END = r"(?<=\S)(?=\s)"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources = materialize(docs.select(F.col("source").cast("string")).distinct())
    indexed_sources = assign_ids(
        sources, [F.col("source").isNull(), "source"], "turn", after=-1
    )
    weight_index = (F.col("turn") % len(cycle)).cast("int")
    return indexed_sources.select(
        "source", F.get(F.lit(list(cycle)), weight_index).alias("weight")
    )


def plan_mix(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Compute how many words to sample from each row, without shuffling any text.

    The total budget is `total_share` (default 1) times the corpus word count, split by each
    `source`'s `weight` in `weights`. A source is capped at `max_epochs` (default 3) times its own
    word count, and any excess is redistributed. `seed` (default 0) determines the random order.

    Returns `doc_id`, `source`, `size` (words), `source_size`, the source's `target`, and `taken`
    (words sampled across all epochs). Per source, `taken` sums to the rounded target. Null is
    treated as a regular source. Texts with no words and sources without a positive weight are not
    sampled. Multiple weights for a source are summed, and duplicate rows are counted separately.
    Texts are read in full, other columns are ignored, and empty input produces empty output.
    """
    plan = _build_mix_plan(
        docs.select("doc_id", "source", "text"), weights, F.struct("doc_id"), **options
    )
    return plan.select(
        "row.doc_id", "origin.source", "size", "source_size", "target", "taken"
    )


def mix_documents(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Build the mix from `plan_mix`, emitting each row with all columns once per sampled epoch.

    The row that exhausts a source's budget is truncated after the last word that fits. Its
    `n_chars` column, if present, is updated to the truncated length.
    """
    num_epochs = F.ceil(F.try_divide("taken", "size")).cast("int")
    sampled_docs = _build_mix_plan(docs, weights, F.struct("*"), **options).select(
        "row", "size", "taken", F.explode(index_range(num_epochs)).alias("epoch")
    )
    remaining_words = F.col("taken") - F.col("epoch") * F.col("size")
    words = F.split(F.col("row.text").cast("string"), _WORD_END)
    truncated_text = F.array_join(F.slice(words, 1, remaining_words.cast("int")), "")
    truncated_row = F.col("row").withField("text", truncated_text)
    if "n_chars" in docs.columns:
        length = F.length(truncated_text).cast(docs.schema["n_chars"].dataType)
        truncated_row = truncated_row.withField("n_chars", length)
    row = F.when(remaining_words < F.col("size"), truncated_row).otherwise(F.col("row"))
    return sampled_docs.select(row.alias("row")).select("row.*")


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    payload: Column,
    total_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    range_width = 2**63 // (get_shuffle_partitions(docs) * _RANGES_PER_PARTITION) + 1
    keyed_docs = docs.select(
        payload.alias("row"),
        _source_join_key(),
        F.size(split_words(text_or_empty())).cast("long").alias("size"),
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 1
        ).alias("key"),
    ).withColumn("range", F.expr(f"key div {range_width}"))

    ranges = materialize(
        keyed_docs.groupBy("origin", "range").agg(F.sum("size").alias("size"))
    )
    sources = ranges.groupBy("origin").agg(F.sum("size").alias("source_size"))
    offsets = (
        ranges.withColumn(
            "offset",
            _cumulative_size_before(Window.partitionBy("origin").orderBy("range")),
        )
        .drop("size")
        .join(
            _allocate_source_targets(sources, weights, total_share, max_epochs),
            "origin",
        )
        .withColumn("budget", F.round("target").cast("long"))
    )

    range_window = Window.partitionBy("origin", "range").orderBy(
        "key", "row.doc_id", "size"
    )
    word_offset = F.col("offset") + _cumulative_size_before(range_window)
    full_epochs = F.expr("budget div greatest(source_size, 1)")
    remaining_budget = (
        F.col("budget") - full_epochs * F.col("source_size") - word_offset
    )
    partial_epoch_words = F.least(F.greatest(remaining_budget, F.lit(0)), F.col("size"))
    return keyed_docs.join(offsets, ["origin", "range"]).withColumn(
        "taken", full_epochs * F.col("size") + partial_epoch_words
    )


def _allocate_source_targets(
    sources: DataFrame, weights: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target`: its weight times a common scale factor, up to its word cap.

    Uses water-filling: the scale grows as sources reach their caps and the excess is redistributed.
    """
    # Decimal sums are order-independent, so reruns produce identical results.
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum(F.col("weight").cast("decimal(28,12)")).alias("weight")
    )
    sources = materialize(sources.join(source_weights, "origin", "left"))
    weight = F.greatest("weight", F.lit(0))
    word_cap = F.col("source_size") * max_epochs

    scale = 0.0
    while True:
        is_capped = word_cap <= weight * scale
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, word_cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (total_words * total_share - (capped_words or 0)) / float(uncapped_weight)
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn(
                "target", F.least(word_cap.cast("double"), weight * scale)
            )
        scale = next_scale


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _cumulative_size_before(window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("size").over(running_window) - F.col("size")

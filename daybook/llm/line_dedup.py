"""Line-level deduplication of repeated passages across a corpus.

Each sliding window of three lines is hashed. When a window repeats, within or across documents,
its first occurrence is kept and the lines covered by later ones are removed. Only hashes and
positions are shuffled to find duplicates; the text is shuffled once, to remove the lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.columns import WHITESPACE, bind_once, map_sliding_windows, hash128
from daybook.llm.documents import select_keyed_texts
from daybook.operators.keyed import join_summary
from daybook.session import materialize, step_tables


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove all but the first occurrence of each sequence of `window` lines.

    Returns one row per document: `doc_id`, the remaining `text`, `n_lines`, `n_removed_lines` and
    `removed`, the merged ranges of removed lines (zero-based, end-exclusive).

    Lines are split on line feeds and trimmed for comparison. Blank lines do not count towards a
    window, but are removed along with a window that spans them. Occurrences are ordered by `doc_id`
    (nulls last) and then by position, so every non-blank line is retained at least once.
    Null texts become empty, and texts with too few lines are unchanged. Rows with the same ID and
    text count as one document, not as repeats of each other.
    Texts are read in full, other columns are ignored, and empty input produces empty output.
    """
    texts = select_keyed_texts(docs)
    lines = F.split("text", "\n")
    with step_tables(docs.sparkSession) as store:
        line_windows = store(
            texts.select("document", F.inline(_hash_line_windows(lines, window)))
        )
        removed_ranges = materialize(
            _merge_line_ranges(_find_duplicate_windows(line_windows))
        )

    return (
        texts.dropDuplicates(["document"])
        .join(removed_ranges, "document", "left")
        .withColumn("removed", F.coalesce("removed", F.array()))
        .withColumn(
            "result",
            bind_once(
                lines, lambda items: _remove_line_ranges(items, F.col("removed"))
            ),
        )
        .select("document.doc_id", "result.*", "removed")
    )


def _hash_line_windows(lines: Column, window: int) -> Column:
    """Return the hash and line range of each sliding window of non-blank lines."""
    trimmed_lines = F.transform(
        lines,
        lambda line, line_number: F.struct(
            F.btrim(line, F.lit(WHITESPACE)).alias("content"),
            line_number.alias("number"),
        ),
    )

    def hash_window(window_lines: Column, _: Column) -> Column:
        return F.struct(
            hash128(window_lines["content"]).alias("digest"),
            window_lines[0]["number"].alias("start"),
            (window_lines[window - 1]["number"] + 1).alias("end"),
        )

    non_blank_lines = F.filter(trimmed_lines, lambda line: line["content"] != "")
    return bind_once(
        non_blank_lines, lambda items: map_sliding_windows(items, window, hash_window)
    )


def _find_duplicate_windows(line_windows: DataFrame) -> DataFrame:
    position = F.struct("document", "start")
    duplicate_digests = (
        line_windows.groupBy("digest")
        .agg(F.min(position).alias("first"), F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    duplicates = join_summary(line_windows, duplicate_digests, ["digest"]).filter(
        position != F.col("first")
    )
    return duplicates.select("document", "start", "end").distinct()


def _merge_line_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent line ranges within each document."""
    doc_window = Window.partitionBy("document").orderBy("start")
    return (
        ranges.withColumn("after_gap", F.col("start") > F.lag("end").over(doc_window))
        .withColumn("range", F.count_if("after_gap").over(doc_window))
        .groupBy("document", "range")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("document")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    )


def _remove_line_ranges(lines: Column, removed_ranges: Column) -> Column:
    starts = F.array_prepend(removed_ranges["end"], 0)
    ends = F.array_append(removed_ranges["start"], F.size(lines))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return bind_once(
        F.flatten(segments),
        lambda remaining_lines: F.struct(
            F.array_join(remaining_lines, "\n").alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(remaining_lines))
            .cast("long")
            .alias("n_removed_lines"),
        ),
    )

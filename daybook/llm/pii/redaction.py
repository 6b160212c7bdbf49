"""PII detection and redaction for documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.columns import bind_once
from daybook.llm.documents import select_keyed_texts
from daybook.llm.pii.candidates import PII_TYPES, may_contain_pii, find_candidate_spans
from daybook.llm.pii.model import SpanModel


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each document's `doc_id` and PII `spans`, sorted by start, then `PII_TYPES` order.

    Each span has a `kind`, `start` and exclusive `end` offsets in code points, the model's `score`
    and a `certain` flag. `certain` spans are always kept. Model-selected spans are dropped only
    when contained in another span, so spans may overlap. Null and empty texts have no spans.
    Rows with the same id and text count as one document. Only keys and spans are shuffled.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    texts = select_keyed_texts(docs)
    doc_spans = (
        texts.select("document")
        .distinct()
        .join(_detect_spans(texts, model), "document", "left")
    )
    return doc_spans.select(
        "document.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's `doc_id` and `text`, with PII replaced by placeholders such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder. Null texts become empty
    strings. Texts rejected by the prefilter are not shuffled.
    """
    texts = select_keyed_texts(docs)
    passes_prefilter = may_contain_pii(F.col("text"))
    redacted_text = F.coalesce(_replace_spans(F.col("text"), F.col("spans")), "text")
    with_spans = texts.filter(passes_prefilter).join(
        _detect_spans(texts, model), "document", "left"
    )
    return (
        with_spans.select("document", redacted_text.alias("text"))
        .unionByName(texts.filter(~passes_prefilter))
        .select("document.doc_id", "text")
    )


def _detect_spans(texts: DataFrame, model: SpanModel) -> DataFrame:
    """Return the `spans` of each `document`, omitting documents without any."""
    fields = ["kind", "start", "end", "score", "certain"]
    selected = (
        model.select(find_candidate_spans(texts)).select("document", *fields).distinct()
    )
    span_window = Window.partitionBy("document").orderBy(
        "start", F.desc("end"), F.desc("certain"), F.desc("score"), "kind"
    )
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    kind_order = F.array_position(F.lit(PII_TYPES), F.col("kind"))
    sortable_span = F.struct(
        "start", kind_order, "end", F.struct(*fields).alias("span")
    )
    return (
        selected.withColumn("reach", F.coalesce(max_prev_end, F.lit(0)))
        .filter("certain or end > reach")
        .groupBy("document")
        .agg(F.sort_array(F.collect_list(sortable_span))["span"].alias("spans"))
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, or return null if `spans` is null.

    Starts and ends are sorted independently, so gaps occur only where no span covers the text.
    """

    def rebuild_text(characters: Column, ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(ends, index - 1), F.lit(0))
            gap = F.array_join(
                F.slice(characters, prev_end + 1, span["start"] - prev_end), ""
            )
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(span["start"] >= prev_end, F.concat(gap, placeholder))

        tail = F.slice(characters, F.array_max(ends) + 1, F.size(characters))
        return F.array_join(F.concat(F.transform(spans, build_segment), tail), "")

    characters = F.split(F.make_valid_utf8(text), "")
    redacted = bind_once(
        characters,
        lambda c: bind_once(F.sort_array(spans["end"]), lambda e: rebuild_text(c, e)),
    )
    return F.when(spans.isNotNull(), redacted)

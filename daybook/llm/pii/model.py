"""Gradient-boosted PII span classifier, with per-type thresholds calibrated on held-out data."""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.columns import text_or_empty
from daybook.llm.documents import document_key
from daybook.llm.pii.candidates import PII_TYPES, find_candidate_spans
from daybook.llm.pii.features import feature_vector
from daybook.session import materialize

_CALIBRATION_MODULUS = 4
_UNCALIBRATED_THRESHOLD = 0.5


@dataclass(frozen=True)
class SpanModel:
    """A GBT model that scores candidates from 0 to 1, with a decision threshold per PII type."""

    trees: GBTClassificationModel
    thresholds: dict[str, float]

    def select(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that are `certain` or meet their threshold, with their `score`."""
        threshold_cols = [
            F.when(F.col("kind") == kind, self.thresholds[kind]) for kind in PII_TYPES
        ]
        scored = _score(self.trees, candidates.withColumn("features", feature_vector()))
        return scored.filter(
            F.col("certain") | (F.col("score") >= F.coalesce(*threshold_cols))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new directory."""
        self.trees.save(f"{folder}/trees")
        threshold_cols = [
            F.lit(threshold).alias(kind) for kind, threshold in self.thresholds.items()
        ]
        spark.range(1).select(*threshold_cols).write.parquet(f"{folder}/thresholds")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SpanModel":
        """Load a saved model."""
        thresholds = spark.read.parquet(f"{folder}/thresholds").first().asDict()
        return cls(GBTClassificationModel.load(f"{folder}/trees"), thresholds)


def fit_span_model(
    examples: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 20,
    false_negative_cost: float = 1.0,
) -> SpanModel:
    """Train on labelled texts with `doc_id`, `text` and `spans` (`kind`, `start`, `end`).

    Samples the `max_examples` texts with the lowest hashes. A candidate is positive if it exactly
    matches a labelled span. Three quarters of the texts are used for training. The rest are held
    out to choose the lowest-cost threshold per PII type, where a false negative costs
    `false_negative_cost` times as much as a false positive.
    """
    span_keys = F.transform(
        "spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    sample = materialize(
        examples.select(
            document_key(examples),
            text_or_empty().alias("text"),
            span_keys.alias("spans"),
        )
        .dropDuplicates(["document"])
        .orderBy(F.xxhash64("document"), "document")
        .limit(max_examples)
    )
    is_positive = F.array_contains("spans", F.concat_ws(":", "kind", "start", "end"))
    # Use a single sorted partition so training is reproducible on any cluster.
    labelled = materialize(
        find_candidate_spans(sample)
        .join(sample.drop("text"), "document")
        .repartition(1)
        .sortWithinPartitions("document", "kind", "start", "end")
        .select(
            "kind",
            feature_vector().alias("features"),
            F.coalesce(is_positive.cast("double"), F.lit(0.0)).alias("label"),
            (F.pmod(F.hash("document"), _CALIBRATION_MODULUS) == 0).alias("held_out"),
        )
    )
    training = labelled.filter("not held_out")
    if training.isEmpty():
        raise ValueError("the examples hold no candidates to learn from")
    classifier = GBTClassifier(
        maxIter=num_trees, maxDepth=7, stepSize=0.3, minInstancesPerNode=4, seed=0
    )
    model = classifier.fit(training)
    thresholds = _calibrate_thresholds(
        _score(model, labelled.filter("held_out")), false_negative_cost
    )
    return SpanModel(
        model, dict.fromkeys(PII_TYPES, _UNCALIBRATED_THRESHOLD) | thresholds
    )


def _score(model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    score = vector_to_array(F.col("probability"))[1].alias("score")
    return model.transform(df).select(*df.drop("features").columns, score)


def _calibrate_thresholds(
    scored: DataFrame, false_negative_cost: float
) -> dict[str, float]:
    """Return the highest-gain threshold per PII type, as the midpoint between adjacent scores.

    The sample size is bounded, so candidates are ranked in a single partition.
    """
    score_window = Window.partitionBy("kind").orderBy(F.desc("score"))
    gain = F.when(F.col("label") == 1, false_negative_cost).otherwise(-1.0)
    cutoffs = (
        scored.coalesce(1)
        .groupBy("kind", "score")
        .agg(F.sum(gain).alias("gain"))
        .select(
            "kind",
            F.sum("gain").over(score_window).alias("gain"),
            ((F.col("score") + F.lead("score", 1, 0.0).over(score_window)) / 2).alias(
                "threshold"
            ),
        )
    )
    best_cutoffs = (
        cutoffs.filter("gain > 0")
        .groupBy("kind")
        .agg(F.max(F.struct("gain", "threshold")))
    )
    return {kind: cutoff.threshold for kind, cutoff in best_cutoffs.collect()}

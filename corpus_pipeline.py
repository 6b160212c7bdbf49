"""Turn raw documents into training tokens: filter, deduplicate, mix and encode.

Run it as `spark-submit corpus_pipeline.py DATA OUT`. Each stage is checkpointed as Parquet and
read back by the next, so a job restarted with the same OUT resumes after its last completed
stage.

Every stage processes texts without truncation, accepts nulls in any column and returns an empty
table for empty input. All but the last preserve every input column, including extra ones.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from daybook.llm import byte_bpe, mixing, quality, queries
from daybook.llm.exact_dedup import drop_exact_duplicates
from daybook.llm.jaccard_join import drop_near_duplicates
from daybook.session import build_session, new_scratch_path
from daybook.sources.files import Folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or unlike the trusted examples.

    Null and empty texts count as too short. Duplicate rows are kept or dropped together.
    """
    model = quality.fit_quality_model(docs, queries.trusted_ids(spark, sf_dir))
    return quality.filter_by_quality(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, including duplicate rows.

    Keeps the longest document, breaking ties by smallest id. Null text is treated as empty.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, based on five-word shingle overlap.

    Keeps the smallest id, nulls last. Texts without words are kept; duplicate rows are dropped.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights.

    Null is a separate source. Texts without words are dropped; duplicate rows count separately.
    """
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its token ids and digests of the ids and the decoded text.

    Null and empty texts produce no tokens. Duplicate rows are encoded separately.
    """
    vocabulary = queries.standard_vocabulary()
    encoded = byte_bpe.encode(docs, vocabulary, offsets=False)
    return encoded.select("doc_id", *queries.token_digests(vocabulary), "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the last stage's output.

    Each stage writes to `output_dir/<stage>/attempt-<n>` and then adds a completion marker.
    `output_dir` defaults to a new directory under the session's shared scratch directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = Folder(spark, f"{output_dir}/{name}")
        if completion_markers := stage_dir.matches("attempt-*/_finished"):
            path = completion_markers[0].removesuffix("/_finished")
        else:
            path = f"{output_dir}/{name}/attempt-{len(stage_dir.names()) + 1}"
            stage(spark, docs, sf_dir).write.parquet(path)
            Folder(spark, path).add_marker("_finished")
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="the folder for the stages' results")
    args = parser.parse_args()
    run(build_session(), args.data, args.out)


if __name__ == "__main__":
    main()

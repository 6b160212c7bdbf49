"""Utilities for starting streams over landing directories and replaying stored tables."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from daybook import schemas
from daybook.session import run_concurrently
from daybook.sources.inputs import scan_table
from daybook.sources.table import (
    APPEND_MARKER_GLOB,
    COMMITS_DIR,
    Table,
    is_table,
    label_of,
)

NUM_REPLAY_BATCHES = 3

_MARKER_COLUMN = "_marker"


def read_stream(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read `folder` as a stream with an input table's schema, for use with `start_stream`.

    Plain Parquet files are read as they appear. A `Table`'s files are visible only after commit,
    so in that case the stream reads the commit markers of appends, and `start_stream` loads the
    corresponding rows.
    """
    schema = StructType.fromDDL(schemas.SCHEMAS_BY_TABLE[table_name])
    if not is_table(spark, folder):
        return spark.readStream.schema(schema).parquet(folder, recursiveFileLookup=True)
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    markers = spark.readStream.text(
        f"{folder}/{COMMITS_DIR}", pathGlobFilter=APPEND_MARKER_GLOB
    )
    return markers.select(
        *null_cols, F.col("_metadata.file_path").alias(_MARKER_COLUMN)
    )


def start_stream(
    streams: Sequence[DataFrame],
    checkpoint_dir: str,
    batch_handler: Callable[..., None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call `batch_handler` per micro-batch with each stream's new rows and a commit label.

    A micro-batch retried after a restart gets the same label, making writes under that label
    idempotent. If `trigger_interval` is set (e.g. `1 minute`), the query keeps running; otherwise
    it processes the available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        input_dfs = [
            batch_df.filter(F.col(name).isNotNull()).select(f"{name}.*")
            for name in batch_df.columns
        ]
        batch_handler(*map(_resolve_batch_rows, input_dfs), f"{query_id}-{batch_id}")

    struct_dfs = [
        stream.select(F.struct("*").alias(f"input{i}"))
        for i, stream in enumerate(streams)
    ]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), struct_dfs
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = union_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Mapping[str, str],
    folder: str,
    start_query: Callable[..., StreamingQuery],
    num_batches: int = NUM_REPLAY_BATCHES,
) -> None:
    """Replay entire input tables through a streaming query to simulate incremental arrival.

    `tables` maps each table name to the id column that defines its arrival order. Rows are written
    under `folder` in `num_batches` batches. After each batch, `start_query` is called with one
    stream per table and resumes from its checkpoint.
    """
    landing_dirs = {table: f"{folder}/inbox/{table}" for table in tables}

    def build_write_tasks(table: str) -> list[Callable[[], None]]:
        batches = _split_by_id_range(
            scan_table(spark, data_dir, table), tables[table], num_batches
        )
        return [
            partial(df.write.mode("append").parquet, landing_dirs[table])
            for df in batches
        ]

    for write_tasks in zip(*map(build_write_tasks, tables), strict=True):
        run_concurrently(spark, *write_tasks)
        streams = [
            read_stream(spark, path, table) for table, path in landing_dirs.items()
        ]
        start_query(*streams).awaitTermination()


def _resolve_batch_rows(batch: DataFrame) -> DataFrame:
    """Load the rows referenced by a batch of commit markers; return a data batch unchanged."""
    if _MARKER_COLUMN not in batch.columns:
        return batch
    placeholder_df = batch.drop(_MARKER_COLUMN)
    markers = [unquote(path) for (path,) in batch.select(_MARKER_COLUMN).collect()]
    if not markers:
        return placeholder_df
    table = Table(
        batch.sparkSession,
        markers[0].rpartition(f"/{COMMITS_DIR}/")[0],
        placeholder_df.schema,
    )
    return table.written(*map(label_of, markers))


def _split_by_id_range(df: DataFrame, id_col: str, num_splits: int) -> list[DataFrame]:
    """Split a DataFrame into consecutive id ranges with roughly equal row counts."""
    quantiles = [index / num_splits for index in range(1, num_splits)]
    boundaries = (
        df.agg(F.percentile_approx(id_col, quantiles, 100)).first()[0]
        if quantiles
        else []
    )
    splits = []
    for low, high in pairwise([None, *(boundaries or [0] * len(quantiles)), None]):
        filtered_df = df if low is None else df.filter(F.col(id_col) > low)
        splits.append(
            filtered_df if high is None else filtered_df.filter(F.col(id_col) <= high)
        )
    return splits

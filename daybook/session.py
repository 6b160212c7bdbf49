"""Spark session configuration, checkpointing and helpers for running the steps of a job."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, wraps
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from daybook.sources.files import temporary_folder

ALLOW_DUPLICATE_JSON_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a call site for every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams and daily loads reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hourly loads and micro-batches are small, and would otherwise be coalesced into one partition.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Without this, checkpoint files accumulate with every micro-batch of a stream.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    ALLOW_DUPLICATE_JSON_KEYS_CONF: "true",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    conf = RECOMMENDED_SETTINGS | (settings or {})
    return SparkSession.builder.appName("daybook").config(map=conf).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="daybook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_partitioned(df: DataFrame) -> DataFrame:
    """Like `materialize`, but preserve the partitioning and sort order of `df` for later joins.

    A checkpoint records these only if it is planned without adaptive query execution, so AQE is
    disabled for this step.
    """
    conf = df.sparkSession.conf
    if conf.get(_AQE_ENABLED_CONF) == "false":
        return materialize(df)
    conf.set(_AQE_ENABLED_CONF, "false")
    try:
        return materialize(df)
    finally:
        conf.set(_AQE_ENABLED_CONF, "true")


@contextmanager
def step_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a DataFrame as a Parquet table that is deleted on exit.

    A step's shuffle files are released as soon as its table is written, so a multi-step job only
    needs disk space for its largest shuffle. Spark also gets accurate size statistics, which
    iterative jobs need: a checkpoint keeps an estimate, and every join multiplies estimates.
    Results needed after the context exits must be written elsewhere or passed to `materialize`.
    """
    with temporary_folder(spark, get_checkpoint_dir(spark)) as temp_dir:

        def materialize_step(df: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{uuid.uuid4().hex}"
            with _temporarily_enable(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
                df.write.parquet(path)
            return df.sparkSession.read.schema(df.schema).parquet(path)

        yield materialize_step


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def built_once(builder: Callable[..., Any]) -> Callable[..., Any]:
    """Memoize a column builder per SparkContext, so streams don't rebuild columns every batch."""
    cached = lru_cache(lambda _sc, *args: builder(*args))
    return wraps(builder)(lambda *args: cached(SparkContext.getOrCreate(), *args))


@contextmanager
def _temporarily_enable(spark: SparkSession, conf_key: str) -> Iterator[None]:
    """Enable a boolean config for the duration of the context.

    Only a caller that found it disabled changes it, so concurrent threads cannot leave it enabled.
    """
    was_disabled = spark.conf.get(conf_key) != "true"
    if was_disabled:
        spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(conf_key, "false")

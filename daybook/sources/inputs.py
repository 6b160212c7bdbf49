"""Read input tables, stored as `<name>.parquet` files or directories in one data directory."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from daybook import schemas
from daybook.sources.files import Folder


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full input table with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def scan_payloads(
    spark: SparkSession, data_dir: str, name: str = "payloads"
) -> DataFrame:
    """Read the raw responses, partitioned across all cores because parsing dominates the cost."""
    return spread(scan_table(spark, data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Repartition `df` to the default parallelism if it has fewer partitions than that."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each input table found in `data_dir` as a temporary view of the same name."""
    existing_names = Folder(spark, data_dir).names()
    for name in schemas.SCHEMAS_BY_TABLE:
        if f"{name}.parquet" in existing_names:
            scan_table(spark, data_dir, name).createOrReplaceTempView(name)


def run_query(
    spark: SparkSession,
    sql: str,
    params: Mapping[str, Any] | Sequence[Any] = (),
    **tables: DataFrame,
) -> DataFrame:
    """Run SQL with `params` bound to its `:name` or `?` placeholders, never interpolated.

    The query may use views and catalog tables, or refer to a DataFrame in `tables` as `{name}`.
    """
    bound_params = dict(params) if isinstance(params, Mapping) else list(params)
    return spark.sql(sql, args=bound_params, **tables)

"""Entry points for the registry jobs and searches, run on a directory of input tables.

Inputs are never modified: each job uses a copy in a new directory under `spark.checkpoint.dir`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.clock import between_symmetric
from daybook.plans.registry import intake, search
from daybook.session import new_scratch_path
from daybook.sources.inputs import scan_table


def pet_registry_job(
    spark: SparkSession,
    data_dir: str,
    begin_date: date = date(2020, 1, 1),
    end_date: date = date(2020, 12, 31),
) -> DataFrame:
    """Load the intake lines and return all pets with a `born_in_range` flag."""
    registry_path = _copy_registry(spark, data_dir)
    intake_path = f"{data_dir}/pet_intake.parquet"
    results = intake.run_pet_registry(
        spark, begin_date, end_date, intake_path, registry_path
    )
    is_in_range = between_symmetric(
        F.col("birth_date"), F.lit(begin_date), F.lit(end_date)
    )
    return results.all_pets.withColumn("born_in_range", is_in_range)


def pet_intake_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only the pets that are not yet registered, and return each line's merge action."""
    lines = scan_table(spark, data_dir, "pet_intake")
    return intake.merge_intake(lines, _copy_registry(spark, data_dir))


def pet_intake_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registry constraint violations in the intake lines."""
    violations = intake.find_intake_violations(
        scan_table(spark, data_dir, "pet_intake")
    )
    return violations.select("line_id", "column_name", "rule", "bad_value")


def pets_born_between(
    spark: SparkSession,
    data_dir: str,
    begin_date: date = date(2020, 12, 31),
    end_date: date = date(2020, 1, 1),
) -> DataFrame:
    """Return the pets born between two dates, given in either order."""
    return search.filter_born_between(
        scan_table(spark, data_dir, "pet"), begin_date, end_date
    )


def pet_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute aggregate results for a table of birth-date searches in one batch."""
    searches = scan_table(spark, data_dir, "pet_searches")
    return search.aggregate_search_results(searches, scan_table(spark, data_dir, "pet"))


def pet_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate registrations, ignoring differences in case and spacing."""
    return search.find_duplicates(scan_table(spark, data_dir, "pet"))


def _copy_registry(spark: SparkSession, data_dir: str) -> str:
    registry_path = new_scratch_path(spark, "registry")
    intake.pet_table(spark, registry_path).append(scan_table(spark, data_dir, "pet"))
    return registry_path

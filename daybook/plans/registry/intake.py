"""Validate raw intake lines and load them into the registry."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.clock import parse_iso_date
from daybook.operators.constraints import Rule, check_constraints, not_null, satisfies
from daybook.operators.keyed import join_summary
from daybook.plans.registry.search import filter_born_between
from daybook.session import materialize, run_concurrently
from daybook.sources.table import Table, publish, read_rows

PET_ATTRIBUTE_COLUMNS = ["name", "pet_type", "birth_date", "owner"]


class RegistryResults(NamedTuple):
    """Outputs of the registry job."""

    all_pets: DataFrame
    pets_in_range: DataFrame


def pet_table(spark: SparkSession, folder: str) -> Table:
    """Return the registry table stored under `folder`."""
    return Table(spark, f"{folder}/pet", schemas.PET, serial="pet_id")


def get_quarantine_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of rejected lines: one row per invalid column, with the violated `rule`."""
    schema = f"{schemas.PET_INTAKE}, column_name string, rule string"
    return Table(
        spark, f"{folder}/rejected_lines", schema, key=["line_id", "column_name"]
    )


def build_intake_rules() -> list[Rule]:
    """Build rules requiring non-null attributes and a valid `YYYY-MM-DD` birth date."""
    birth_date = F.col("birth_date")
    is_invalid_date = birth_date.isNotNull() & parse_iso_date(birth_date).isNull()
    return [
        *map(not_null, PET_ATTRIBUTE_COLUMNS),
        Rule("bad_date", "birth_date", is_invalid_date),
    ]


def find_intake_violations(lines: DataFrame) -> DataFrame:
    """Return one row for each intake line and column that violates a rule."""
    return check_constraints(lines, build_intake_rules())


def run_pet_registry(
    spark: SparkSession,
    begin_date: date | None,
    end_date: date | None,
    intake_path: str,
    folder: str,
    label: str | None = None,
) -> RegistryResults:
    """Append valid lines with sequential ids, then return all pets and those born in the range.

    Lines are not deduplicated. Pass a `label` to make the load idempotent across reruns.
    The pets in the range are also written to `pets_in_range`.
    """
    registry = pet_table(spark, folder)
    lines = read_rows(spark, intake_path, schemas.PET_INTAKE)
    run_concurrently(
        spark,
        lambda: registry.insert(_filter_valid_lines(lines), ["line_id"], label),
        lambda: _quarantine_invalid_lines(lines, folder),
    )
    all_pets = registry.read()
    pets_in_range = publish(
        filter_born_between(all_pets, begin_date, end_date), f"{folder}/pets_in_range"
    )
    return RegistryResults(all_pets, pets_in_range)


def merge_intake(lines: DataFrame, folder: str) -> DataFrame:
    """Insert only the pets that are not yet registered, making the load idempotent.

    Returns each line's `pet_id` and `action`: `rejected`, `known` (already registered),
    `repeated` (duplicate of an earlier line) or `inserted`.
    """
    spark = lines.sparkSession
    registry = pet_table(spark, folder)
    valid_lines = _filter_valid_lines(lines)
    candidates = materialize(
        valid_lines.unionByName(registry.read(), allowMissingColumns=True)
        .groupBy(*PET_ATTRIBUTE_COLUMNS)
        .agg(F.min("line_id").alias("first_line"), F.min("pet_id").alias("known_id"))
        .filter(F.col("first_line").isNotNull())
    )
    is_registered = F.col("known_id").isNotNull()
    label, _ = run_concurrently(
        spark,
        lambda: registry.insert(candidates.filter(~is_registered), ["first_line"]),
        lambda: _quarantine_invalid_lines(lines, folder),
    )

    outcomes = candidates.join(registry.written(label), PET_ATTRIBUTE_COLUMNS, "left")
    action = (
        F.when(is_registered, "known")
        .when(F.col("line_id") > F.col("first_line"), "repeated")
        .otherwise("inserted")
    )
    accepted = join_summary(valid_lines, outcomes, PET_ATTRIBUTE_COLUMNS).select(
        "line_id",
        action.alias("action"),
        F.coalesce("known_id", "pet_id").alias("pet_id"),
    )
    invalid_lines = lines.filter(~satisfies(build_intake_rules()))
    rejected = invalid_lines.select("line_id", F.lit("rejected").alias("action"))
    return accepted.unionByName(rejected, allowMissingColumns=True)


def _filter_valid_lines(lines: DataFrame) -> DataFrame:
    valid_lines = lines.filter(satisfies(build_intake_rules()))
    return valid_lines.withColumn("birth_date", parse_iso_date(F.col("birth_date")))


def _quarantine_invalid_lines(lines: DataFrame, folder: str) -> None:
    get_quarantine_table(lines.sparkSession, folder).append_missing(
        find_intake_violations(lines)
    )

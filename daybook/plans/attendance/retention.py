"""Purge all stored data on former interns.

Parquet files are immutable, and this library only deletes files it has just created. A purge
therefore writes a new version of the tables to a separate directory. Purged rows are never written
there, even by an interrupted write. The owner is responsible for removing the previous directory.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.session import materialize, run_concurrently
from daybook.sources.table import Table, read_rows

# Tables containing personal data, mapped to the join key that links their rows to a person.
_PURGE_KEYS = {
    "interns": "person_id",
    "intern_attendance": "person_id",
    "attendance_events": "person_id",
    "attendance_closures": "record_id",
    "attendance_changes": "record_id",
}


def purge_former_interns(
    spark: SparkSession, cutoff: date, source_dir: str, target_dir: str
) -> DataFrame:
    """Copy the attendance tables, excluding interns whose term ended before `cutoff`.

    Drops their roster entries, records and events, along with the closures and corrections of
    those records. Orphaned rows are retained. Both directories use the `<table>.parquet` layout,
    so the output of one purge can be the source of the next. Rerun an interrupted purge to
    complete it.

    Returns a reconciliation with `rows_before` and `rows_after` for each table and `row_id`.
    """
    label = f"purge-{cutoff}"
    sources, targets = {}, {}
    for name in _PURGE_KEYS:
        sources[name] = read_rows(
            spark, f"{source_dir}/{name}.parquet", schemas.SCHEMAS_BY_TABLE[name]
        )
        targets[name] = Table(
            spark, f"{target_dir}/{name}.parquet", schemas.SCHEMAS_BY_TABLE[name]
        )
        if set(targets[name].labels()) - {label}:
            raise ValueError(
                f"{target_dir} holds rows from before this purge; use a new folder"
            )

    former_interns = (
        sources["interns"].filter(F.col("end_date") < cutoff).select("person_id")
    )
    expired_records = sources["intern_attendance"].join(
        former_interns, "person_id", "left_semi"
    )
    expired_ids = {
        "person_id": former_interns,
        "record_id": materialize(expired_records.selectExpr("id AS record_id")),
    }

    def purge_table(name: str, join_key: str) -> None:
        targets[name].append(
            sources[name].join(expired_ids[join_key], join_key, "left_anti"), label
        )

    run_concurrently(
        spark, *[partial(purge_table, *entry) for entry in _PURGE_KEYS.items()]
    )
    reconciliations = [
        _reconcile_row_counts(name, sources[name], targets[name].read())
        for name in _PURGE_KEYS
    ]
    return reduce(DataFrame.unionByName, reconciliations)


def _reconcile_row_counts(
    table_name: str, before: DataFrame, after: DataFrame
) -> DataFrame:
    row_id = F.col(before.columns[0]).alias("row_id")
    is_after_purge = F.col("stays")
    return (
        before.select(row_id, F.lit(False).alias("stays"))
        .union(after.select(row_id, F.lit(True)))
        .groupBy(F.lit(table_name).alias("table_name"), "row_id")
        .agg(
            F.count_if(~is_after_purge).alias("rows_before"),
            F.count_if(is_after_purge).alias("rows_after"),
        )
    )

"""Birth-date search and duplicate detection for the pet registry."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.keyed import join_summary
from daybook.operators.ordered import with_ordered_folds, last_before, sum_before
from daybook.operators.ranges import count_contained
from daybook.session import materialize, run_concurrently
from daybook.sources.inputs import run_query

BORN_BETWEEN_SQL = """
    SELECT pet_id, name, pet_type, birth_date, owner
    FROM {pets}
    WHERE birth_date >= :begin_date AND birth_date <= :end_date
       OR birth_date >= :end_date AND birth_date <= :begin_date
"""


def filter_born_between(
    pets: DataFrame, begin_date: date | None, end_date: date | None
) -> DataFrame:
    """Return the pets born between two inclusive bounds, given in either order.

    The result is empty if either bound is null.
    """
    params = {"begin_date": begin_date, "end_date": end_date}
    return run_query(pets.sparkSession, BORN_BETWEEN_SQL, params, pets=pets)


def aggregate_search_results(searches: DataFrame, pets: DataFrame) -> DataFrame:
    """Return the pet count, distinct type count and first and last birth date per search range.

    Counts are differences of running totals by date, which avoids a range join between searches
    and pets. The cost scales with the sum of the two row counts rather than their product.
    """
    birth_counts = materialize(
        pets.groupBy("pet_type", F.unix_date("birth_date").alias("day")).count()
    )
    begin = F.unix_date("begin_date")
    end = F.unix_date("end_date")
    is_bounded = begin.isNotNull() & end.isNotNull()
    search_bounds = searches.select(
        "search_id",
        F.when(is_bounded, F.least(begin, end)).alias("low"),
        F.when(is_bounded, F.greatest(begin, end)).alias("high"),
    )
    ranges = search_bounds.select("low", "high").dropna()

    # A type with k birth dates in a range has k - 1 intervals between consecutive dates inside it.
    # So the distinct type count is the (type, date) pair count minus the contained interval count.
    previous_day = F.lag("day").over(Window.partitionBy("pet_type").orderBy("day"))
    intervals = birth_counts.select(
        previous_day.alias("low"), F.col("day").alias("high")
    ).dropna()

    running_totals, interval_counts = run_concurrently(
        pets.sparkSession,
        lambda: _compute_running_totals(birth_counts, ranges),
        lambda: count_contained(intervals, ranges),
    )
    n_pets = F.col("last.pets_before") + F.col("last.pets") - F.col("first.pets_before")
    n_pairs = (
        F.col("last.pairs_before") + F.col("last.pairs") - F.col("first.pairs_before")
    )
    range_stats = (
        interval_counts.join(
            running_totals.alias("first"), F.col("low") == F.col("first.day")
        )
        .join(running_totals.alias("last"), F.col("high") == F.col("last.day"))
        .filter(n_pets > 0)
        .select(
            "low",
            "high",
            n_pets.alias("n_pets"),
            (n_pairs - F.col("contained")).alias("n_types"),
            F.date_from_unix_date("first.next_birth").alias("first_birth"),
            F.date_from_unix_date("last.last_birth").alias("last_birth"),
        )
    )
    results = join_summary(search_bounds, range_stats, ["low", "high"], "left").drop(
        "low", "high"
    )
    return results.fillna(0, ["n_pets", "n_types"])


def find_duplicates(pets: DataFrame) -> DataFrame:
    """Return duplicate pets, ignoring case and spacing, with the id to keep for each group."""
    text_columns = ["name", "pet_type", "owner"]
    dedup_keys = [*text_columns, "birth_date"]
    normalized = pets.withColumns(
        {name: _normalize_text(F.col(name)) for name in text_columns}
    )
    duplicate_groups = (
        normalized.groupBy(*dedup_keys)
        .agg(F.min("pet_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    return join_summary(normalized, duplicate_groups, dedup_keys).select(
        "pet_id", "keep_id", "group_size"
    )


def _normalize_text(text: Column) -> Column:
    return F.regexp_replace(F.trim(F.lower(text)), " {2,}", " ")


def _compute_running_totals(birth_counts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute running totals for each birth date and search bound.

    Each row also gets the nearest birth date on or before, and on or after, its day.
    """
    bounds = ranges.select(F.explode(F.array("low", "high")).alias("day"))
    daily_counts = materialize(
        birth_counts.unionByName(bounds, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            F.zeroifnull(F.sum("count")).alias("pets"), F.count("count").alias("pairs")
        )
    )
    birth_day = F.when(F.col("pets") > 0, F.col("day"))
    running_totals = with_ordered_folds(
        daily_counts,
        [],
        ["day"],
        pets_before=sum_before(F.col("pets")),
        pairs_before=sum_before(F.col("pairs")),
        last_birth=last_before(birth_day),
    )
    with_next_birth = with_ordered_folds(
        materialize(running_totals),
        [],
        [-F.col("day")],
        next_birth=last_before(birth_day),
    )
    return with_next_birth.withColumns(
        {name: F.coalesce(birth_day, name) for name in ("last_birth", "next_birth")}
    )

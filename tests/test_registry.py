from datetime import date

import pytest

from daybook import schemas
from daybook.plans.registry import intake, search
from daybook.sources.inputs import run_query
from tests.helpers import create_df, stop_before_finishing, to_sorted_tuples, write_rows

# Synthetic pet and owner records.
INTAKE_LINES = [
    (10, "Biscuit", "Dog", "2018-03-14", "Ola"),
    (20, "Pepper", "Hamster", "2020-06-23", "Tam"),
    (30, None, "Cat", "2021-02-29", "Ola"),
    (40, "Pepper", "Hamster", "2020-06-23", "Tam"),
]
FIRST = date(2020, 1, 1)
BIRTHDAY = date(2020, 6, 23)
LAST = date(2020, 12, 31)
PETS = [
    (1, "Biscuit", "Dog", date(2018, 3, 14), "Ola"),
    (2, "Pepper", "Hamster", BIRTHDAY, "Tam"),
]


def test_registry_job_creates_table_and_appends_on_every_run(spark, tmp_path):
    intake_path = write_rows(tmp_path / "in.parquet", "pet_intake", INTAKE_LINES)
    store_dir = str(tmp_path / "store")
    for _ in range(2):
        results = intake.run_pet_registry(spark, LAST, FIRST, intake_path, store_dir)
    assert to_sorted_tuples(results.all_pets, "pet_id") == [
        (pet_id,) for pet_id in range(1, 7)
    ]
    assert to_sorted_tuples(results.pets_in_range, "pet_id") == [(2,), (3,), (5,), (6,)]
    rejected = to_sorted_tuples(
        intake.get_quarantine_table(spark, store_dir).read(),
        "line_id",
        "column_name",
        "rule",
    )
    assert rejected == [(30, "birth_date", "bad_date"), (30, "name", "not_null")]


def test_labelled_load_is_idempotent_after_interruption(spark, tmp_path):
    intake_path = write_rows(tmp_path / "in.parquet", "pet_intake", INTAKE_LINES)
    store_dir = str(tmp_path / "store")
    with stop_before_finishing("pets_in_range"):
        intake.run_pet_registry(spark, FIRST, LAST, intake_path, store_dir, "monday")
    results = intake.run_pet_registry(
        spark, FIRST, LAST, intake_path, store_dir, "monday"
    )
    assert results.all_pets.count() == 3


def test_repeated_merge_inserts_no_rows(spark, tmp_path):
    intake_df = create_df(spark, schemas.PET_INTAKE, INTAKE_LINES)
    first_outcomes = [
        (10, "inserted", 1),
        (20, "inserted", 2),
        (30, "rejected", None),
        (40, "repeated", 2),
    ]
    second_outcomes = [
        (10, "known", 1),
        (20, "known", 2),
        (30, "rejected", None),
        (40, "known", 2),
    ]
    for expected in (first_outcomes, second_outcomes):
        assert (
            to_sorted_tuples(intake.merge_intake(intake_df, str(tmp_path))) == expected
        )
    assert to_sorted_tuples(intake.pet_table(spark, str(tmp_path)).read()) == PETS


@pytest.mark.parametrize(
    ("begin", "end", "expected"),
    [
        (FIRST, LAST, PETS[1:]),
        (LAST, FIRST, PETS[1:]),
        (BIRTHDAY, BIRTHDAY, PETS[1:]),
        (BIRTHDAY, None, []),
        (None, BIRTHDAY, []),
    ],
)
def test_filters_by_birth_date_range(spark, begin, end, expected):
    assert (
        to_sorted_tuples(
            search.filter_born_between(create_df(spark, schemas.PET, PETS), begin, end)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("owner", "expected"), [("Tam", PETS[1:]), ("x' OR 'a' = 'a", [])]
)
def test_bound_parameters_prevent_sql_injection(spark, owner, expected):
    pets = create_df(spark, schemas.PET, PETS)
    sql = "SELECT * FROM {pets} WHERE owner = "
    assert to_sorted_tuples(run_query(spark, sql + "?", [owner], pets=pets)) == expected
    assert (
        to_sorted_tuples(run_query(spark, sql + ":owner", {"owner": owner}, pets=pets))
        == expected
    )

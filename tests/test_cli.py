from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from daybook.cli import main
from daybook.sources.http import Response
from tests.helpers import to_sorted_tuples, write_rows, write_tables

# Synthetic pet and owner data.
PET = (7, "Biscuit", "Dog", date(2020, 3, 14), "Ola")
INTAKE_LINE = (1, "Pepper", "Hamster", "2020-06-23", "Tam")


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a function that runs a CLI command and returns its output rows, if any."""

    def run_command(*args):
        output_path = tmp_path_factory.mktemp("cli") / "result"
        main(["--out", str(output_path), *map(str, args)], spark)
        return (
            to_sorted_tuples(pq.read_table(output_path))
            if output_path.exists()
            else None
        )

    return run_command


def test_registry_import_load_compact_and_read(run, tmp_path):
    data_dir = write_tables(tmp_path / "data", pet=[PET], pet_intake=[INTAKE_LINE])
    store_dir = tmp_path / "store"
    import_args = [
        "import",
        "pet",
        "--source",
        f"{data_dir}/pet.parquet",
        "--store",
        store_dir,
    ]
    run(*import_args)
    with pytest.raises(SystemExit, match="already"):
        run(*import_args)

    date_args = ["--begin", "2020-12-31", "--end", "2020-06-01"]
    inserted_row = (8, "Pepper", "Hamster", date(2020, 6, 23), "Tam")
    intake_path = f"{data_dir}/pet_intake.parquet"
    assert run(
        "pet-registry", "--intake", intake_path, "--store", store_dir, *date_args
    ) == [inserted_row]
    run("compact", "pet", "--store", store_dir)
    assert run("read", "pet", "--store", store_dir) == [PET, inserted_row]


def test_sql_and_predefined_queries(run, tmp_path):
    data_dir = write_tables(tmp_path, pet=[PET])
    sql = "SELECT * FROM pet WHERE birth_date > "
    assert run("sql", sql + "?", "--data", data_dir, "--value", "2020-01-01") == [PET]
    assert (
        run("sql", sql + ":day", "--data", data_dir, "--named", "day", "2021-01-01")
        == []
    )
    assert run("query", "pets_born_between", "--data", data_dir) == [PET]


def make_stub_transport(body):
    """Return a stub transport that responds to every call with HTTP 200 and the given body."""
    return lambda attempt: Response(200, body)


provider = make_stub_transport('{"price": 2}')


def test_price_jobs_and_stream_ingest_polled_responses(run, tmp_path):
    run_ts = datetime(2025, 3, 3, 23)
    request = (1, 1, "gold", run_ts, "https://prices.invalid/", None, None)
    requests_path = write_rows(
        tmp_path / "requests.parquet", "feed_requests", [request]
    )
    landing_dir = tmp_path / "inbox/payloads"
    transport = f"{__name__}:provider"
    options = [
        "--landing",
        landing_dir,
        "--transport",
        transport,
        "--now",
        "2025-03-03T23:10",
    ]
    (outcome,) = run("poll", "--requests", requests_path, *options)
    assert outcome == (1, "gold", run_ts, 1, 1, True, *provider(None))

    run("hourly-prices", "--payloads", landing_dir, "--store", tmp_path / "hourly")
    run(
        "load-days",
        "--landing",
        landing_dir,
        "--store",
        tmp_path / "daily",
        "--before",
        "9999-01-01",
    )
    run(
        "stream",
        "prices",
        "--inbox",
        tmp_path / "inbox",
        "--store",
        tmp_path / "streamed",
    )
    for store_name in ("hourly", "daily", "streamed"):
        assert run("read", "gold_price", "--store", tmp_path / store_name) == [
            (1, 1, 2, run_ts)
        ]


def test_daily_attendance_runs_for_one_date(run, tmp_path):
    interns_path = write_rows(
        tmp_path / "in.parquet", "interns", [(1, None, date(2025, 1, 1), None)]
    )
    path_args = ["--interns", interns_path, "--store", tmp_path / "store"]
    (report,) = run("daily-attendance", *path_args, "--first", "2025-01-06")
    assert report[:6] == (1, date(2025, 1, 6), 1, 1, 9.0, 1)

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from daybook.sources import table as table_module
from daybook.sources.files import Folder
from daybook.sources.table import Partitioning, Table, read_rows, unread_rows
from tests.helpers import Stopped, create_df, stop_before_finishing, to_sorted_tuples

SCHEMA = "id bigint, day date, note string"
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


@pytest.fixture
def open_table(spark, tmp_path):
    path = str(tmp_path / "my data" / "notes")
    return lambda: Table(
        spark, path, SCHEMA, serial="id", partitioning=Partitioning("day")
    )


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, values)


def test_open_creates_empty_table_and_reopen_preserves_rows(open_table, rows):
    assert to_sorted_tuples(open_table().read()) == []
    open_table().append(rows((1, MONDAY, "a")).select("note", "day", "id"))
    assert to_sorted_tuples(open_table().read()) == [(1, MONDAY, "a")]


def test_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "precious.parquet").write_text("")
    with pytest.raises(ValueError, match="holds other files"):
        Table(spark, str(tmp_path), SCHEMA)


def test_labeled_writes_are_idempotent(open_table, rows):
    table = open_table()
    df = rows((0, MONDAY, "a")).drop("id")
    for label in ("load", "load", None, None):
        table.insert(df, ["day"], label)
    assert to_sorted_tuples(table.read(), "id") == [(1,), (2,), (3,)]


def test_rejects_path_traversal_in_label(open_table, rows):
    with pytest.raises(ValueError, match="label"):
        open_table().append(rows(), "../elsewhere")


def test_generated_ids_continue_from_max_id_across_writes(open_table, rows):
    table = open_table()
    for batch in ([(40, MONDAY, "a")], [(7, MONDAY, "b")], []):
        table.append(rows(*batch))
    label = table.insert(
        rows((0, TUESDAY, "late"), (0, MONDAY, "early")).drop("id"), ["day"]
    )
    assert to_sorted_tuples(table.written(label), "id", "note") == [
        (41, "early"),
        (42, "late"),
    ]


def test_uncommitted_write_is_invisible_and_can_be_retried(spark, open_table, rows):
    table = open_table()
    table.append(rows((1, MONDAY, "old")))
    with stop_before_finishing("notes"):
        table.append(rows((2, MONDAY, "new")), "second")
    assert to_sorted_tuples(read_rows(spark, table.path, SCHEMA), "note") == [("old",)]
    open_table().append(rows((2, MONDAY, "new")), "second")
    assert to_sorted_tuples(table.read(), "note") == [("new",), ("old",)]


def test_write_fails_when_concurrent_write_commits_first(open_table, rows, monkeypatch):
    def write_with_concurrent_append(writer, path):
        monkeypatch.undo()
        writer.parquet(path)
        open_table().append(rows((1, MONDAY, "rival")))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_concurrent_append)
    with pytest.raises(RuntimeError, match="another job"):
        open_table().append(rows((1, MONDAY, "slow")))
    assert to_sorted_tuples(open_table().read(), "note") == [("rival",)]


def test_merge_updates_and_inserts_in_one_write(open_table, rows):
    table = open_table()
    table.append(rows((1, MONDAY, "a"), (2, None, "b")))
    table.merge(rows((2, None, None)), rows((0, TUESDAY, "c")).drop("id"), ["day"])
    assert to_sorted_tuples(table.read_with_last_effect(), "id", "note", "action") == [
        (1, "a", "kept"),
        (2, None, "updated"),
        (3, "c", "inserted"),
    ]


def test_deleted_row_is_absent_until_reinserted(open_table, rows):
    table = open_table()
    table.append(rows((1, MONDAY, "a"), (2, MONDAY, "b")))
    table.upsert(
        rows((1, MONDAY, "a and b"), (2, MONDAY, None)), withdraw=F.col("id") == 2
    )
    assert to_sorted_tuples(table.read(), "id", "note") == [(1, "a and b")]
    table.upsert(rows((2, MONDAY, "back")))
    assert to_sorted_tuples(table.read(), "id", "note") == [(1, "a and b"), (2, "back")]


def test_read_prunes_unrequested_partitions(open_table, rows):
    table = open_table()
    table.append(rows((1, MONDAY, "a"), (2, TUESDAY, "b"), (3, None, "c")))
    table.upsert(rows((1, MONDAY, "changed")))
    pruned_df = table.read([MONDAY, None])
    assert to_sorted_tuples(pruned_df, "note") == [("c",), ("changed",)]
    assert not any(str(TUESDAY) in path for path in pruned_df.inputFiles())


def test_repeated_upserts_trigger_compaction_without_deleting_files(
    open_table, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "_UPSERTS_BEFORE_COMPACTION", 2)
    table = open_table()
    for row in [(9, MONDAY, "a"), (1, MONDAY, "b"), (1, MONDAY, "c")]:
        table.upsert(rows(row))
    assert to_sorted_tuples(table.read(), "id", "note") == [(1, "c"), (9, "a")]
    assert table.highest_id() == 9
    assert not any("batch=1" in path for path in table.read().inputFiles())
    assert list(tmp_path.glob("*/notes/batch=1/*/*.parquet"))


def test_compaction_rewrites_only_partitions_with_upserts(
    open_table, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "_UPSERTS_BEFORE_COMPACTION", 2)
    table = open_table()
    table.append(rows((1, MONDAY, "a"), (2, TUESDAY, "b"), (3, None, "c")))
    tuesday_files = table.read([TUESDAY]).inputFiles()
    table.upsert(rows((3, None, None)), withdraw=F.lit(True))
    for note in "wxyz":
        table.upsert(rows((1, MONDAY, note)))
    assert to_sorted_tuples(table.read(), "id", "note") == [(1, "z"), (2, "b")]
    assert table.read([TUESDAY]).inputFiles() == tuesday_files
    assert len(table.read([MONDAY]).inputFiles()) == 2


def test_read_lists_only_batches_that_may_contain_partition(
    open_table, rows, monkeypatch
):
    table, patterns = open_table(), []
    for batch in ([(1, MONDAY, "a")], [], [(2, TUESDAY, "b"), (3, None, "c")]):
        table.append(rows(*batch))
    monkeypatch.setattr(
        Folder, "matches", lambda _, pattern: patterns.append(pattern) or []
    )
    table.read([MONDAY])
    assert patterns == ["{batch=1}/period={2025-01-06}"]


def test_supports_partitions_outside_python_date_range(spark, open_table):
    days = ["-0044-03-15", "2025-01-06", "+20250-01-06"]
    day_col = F.get(F.lit(days), F.col("id").cast("int")).cast("date")
    dates_df = spark.range(3).select("id", day_col.alias("day"))
    table = open_table()
    table.append(dates_df.withColumn("note", F.lit(None)))
    assert list(table.periods()) == days
    assert list(table.periods(since="2025-01-07")) == days[2:]
    assert to_sorted_tuples(
        table.read_periods_of(dates_df.filter("id != 1")), "id"
    ) == [(0,), (2,)]


def test_bookmark_advances_only_after_successful_read(
    spark, open_table, rows, tmp_path
):
    table = open_table()

    def read_new_ids(fail=False):
        with unread_rows(
            spark, table.path, SCHEMA, str(tmp_path / "bookmarks")
        ) as unread_df:
            if fail:
                raise Stopped
            return to_sorted_tuples(unread_df, "id")

    table.append(rows((1, MONDAY, "a")))
    assert read_new_ids() == [(1,)]
    table.append(rows((2, MONDAY, "b")))
    with pytest.raises(Stopped):
        read_new_ids(fail=True)
    table.compact()
    assert (read_new_ids(), read_new_ids()) == ([(2,)], [])


@pytest.mark.parametrize(("changed", "broadcast"), [(10, True), (300_000, False)])
def test_upserted_keys_are_broadcast_only_below_threshold(
    spark, tmp_path, capsys, changed, broadcast
):
    table = Table(spark, str(tmp_path), "id bigint, version int", key=["id"])
    table.append(spark.range(changed + 5).withColumn("version", F.lit(1)))
    table.upsert(spark.range(changed).withColumn("version", F.lit(2)))
    current_df = table.read()
    current_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == broadcast
    assert to_sorted_tuples(current_df.groupBy("version").count()) == [
        (1, 5),
        (2, changed),
    ]

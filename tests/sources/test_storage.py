from pathlib import Path

import pytest

from tabloom.plans.reset import MAIN_ZONE, RAW_ZONE, reset_before_reload
from tabloom.session import scoped_settings
from tabloom.sources.appends import AppendTable
from tabloom.sources.jdbc import Database, open_database
from tabloom.sources.loads import LoadedTable
from tabloom.sources.tables import replace_table, require_non_empty
from tabloom.sources.zones import Zones
from tests.support import assert_same_rows, column

COLUMNS = {"id": "bigint", "word": "string"}
SCHEMA = "id bigint, word string"


def test_replace_table_overwrites_schema(spark, frame, out):
    replace_table(frame(SCHEMA, [(1, "a")]), out, partition_by=["word"])
    replace_table(spark.range(2).toDF("other"), out)
    assert_same_rows(spark.read.parquet(out), [{"other": 0}, {"other": 1}])
    with pytest.raises(ValueError, match="No rows"):
        require_non_empty(
            replace_table(frame(SCHEMA, []), out, partition_by=["word"]), "the table"
        )


def test_serial_ids_stay_contiguous_across_loads_including_empty_ones(
    spark, frame, out
):
    table = AppendTable(spark, out, COLUMNS)
    for words in ("ba", "", "dc"):
        table.append_with_ids(frame("word string", zip(words)), order_by=["word"])
    assert_same_rows(table.read(), frame(SCHEMA, enumerate("abcd", start=1)))


def test_failed_load_commits_no_partial_data(spark, frame, out):
    table = LoadedTable(spark, out, COLUMNS, required=["word"])
    table.append(frame(SCHEMA, [(1, "a")]))
    with pytest.raises(Exception, match="Required column word is null"):
        table.append(frame(SCHEMA, [(2, "b"), (3, None)]).repartition(2))
    assert column(table.read(), "word") == ["a"]
    table.append(frame(SCHEMA, [(2, "b")]))
    assert (column(table.read(), "word"), table.loads()) == (["a", "b"], [0, 1])


def test_rewriting_load_overwrites_its_partition(spark, frame, out):
    table = LoadedTable(spark, out, COLUMNS)
    assert table.read().isEmpty()
    table.write(frame(SCHEMA, [(1, "old")]), 9)
    for _ in range(2):
        table.write(frame(SCHEMA, [(2, "new")]), 10)
    assert (column(table.read(), "word"), column(table.read_last(), "word")) == (
        ["old", "new"],
        ["new"],
    )


def test_clear_truncates_table_and_resets_ids(spark, frame, out):
    table = AppendTable(spark, out, COLUMNS)
    for word in "ab":
        table.append_with_ids(frame("word string", [(word,)]))
    table.clear()
    assert table.read().isEmpty() and table.read().columns == list(COLUMNS)
    table.append_with_ids(frame("word string", [("c",)]))
    assert_same_rows(table.read(), [{"id": 1, "word": "c"}])


def test_database_round_trip_with_skewed_ids(spark, frame, out):
    df = frame(SCHEMA, [(-5, ""), (0, "Peña "), (1, "a"), (2**62, "a")])
    with open_database(spark, out) as database:
        for _ in range(2):
            database.replace_table(df, "words", {"id": "bigint", "word": "varchar(20)"})
        assert_same_rows(
            database.scan_table(spark, "words", "id", boundaries=[0, 0, 1]), df
        )
        assert_same_rows(database.scan_table(spark, "words"), df)


def test_database_deduplicates_rows_from_retried_tasks(spark, frame, out, monkeypatch):
    source_df = frame(SCHEMA, [(1, "a"), (2, "a"), (3, "a ")])
    original_load = Database._load
    monkeypatch.setattr(
        Database,
        "_load",
        lambda self, df, *args: original_load(
            self, df.union(df.filter("id > 1")), *args
        ),
    )
    with open_database(spark, out) as database:
        database.replace_table(
            source_df, "words", {"id": "bigint", "word": "varchar(20)"}
        )
        assert_same_rows(database.scan_table(spark, "words"), source_df)


def test_jdbc_settings_come_from_session_config(spark, out):
    # Dummy JDBC URL and user; no connection is opened.
    settings = {
        "spark.tabloom.jdbc.url": "jdbc:example:plots",
        "spark.tabloom.jdbc.user": "nobody",
    }
    with scoped_settings(spark, settings), open_database(spark, out) as database:
        assert (database.url, database.properties) == (
            "jdbc:example:plots",
            {"user": "nobody"},
        )
        assert "nobody" not in repr(database)


def test_reset_affects_only_targeted_tables(spark, frame, tmp_path):
    df = frame(SCHEMA, [(1, "a"), (1, "a")])
    zones = Zones(spark, str(tmp_path / "ours"))
    other_zones = Zones(spark, str(tmp_path / "theirs"))
    zone_by_table = {
        "houses": RAW_ZONE,
        "forest_cover": MAIN_ZONE,
        "penguins": MAIN_ZONE,
        "encounters": MAIN_ZONE,
    }
    other_zones.store(df, RAW_ZONE, "houses")
    for table, zone in zone_by_table.items():
        zones.store(df, zone, table)
    expected_states = [(False, None), (True, 0), (False, None), (True, 2)]
    assert [row[1:] for row in reset_before_reload(zones, zone_by_table).collect()] == [
        (2, *state) for state in expected_states
    ]
    assert [
        row[2:] for row in reset_before_reload(zones, zone_by_table).collect()
    ] == expected_states
    assert zones.read(MAIN_ZONE, "forest_cover").schema == df.schema
    assert not Path(zones.folder(RAW_ZONE)).exists()
    assert other_zones.read(RAW_ZONE, "houses").count() == 2


def test_create_zone_rejects_path_traversal(spark, out):
    with pytest.raises(ValueError, match="identifiers"):
        Zones(spark, out).create("../elsewhere")


def test_create_zone_rejects_folder_with_existing_files(spark, tmp_path):
    (tmp_path / RAW_ZONE).mkdir()
    (tmp_path / RAW_ZONE / "notes.txt").write_text("not ours")
    with pytest.raises(FileExistsError):
        Zones(spark, str(tmp_path)).create(RAW_ZONE)

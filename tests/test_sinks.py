"""Test table sinks, archives and file formats."""

from datetime import date, datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest

from gaugeline import storage
from gaugeline.formats import JSON_LINES, PARQUET, csv_format
from gaugeline.sinks import connectors
from gaugeline.sinks.archive import DailyArchive
from gaugeline.sinks.tables import AppendTable, KeyedTable, SnapshotTable
from gaugeline.sources.files import read_csv
from gaugeline.sources.tables import create_literal_table
from tests.awkward_tables import EDGE_CASE_LABELS
from tests.support import INF, NAN, assert_rows, at, write_parquet

KEYED_SCHEMA = "k string, a int, b int"
DAY_1, DAY_2, DAY_3 = (date(2025, 3, day) for day in (1, 2, 3))


def list_data_files(folder) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


@pytest.mark.parametrize(
    "file_format",
    [PARQUET, JSON_LINES, csv_format(True), csv_format(False), csv_format(True, ";")],
)
def test_export_round_trips_edge_case_values(
    spark, tmp_path, unusual_session, file_format
):
    # Synthetic parser edge cases, also written one row per file so that each appears at the start of a file.
    strings = [
        "text",
        "\r",
        "\n",
        "\r\n",
        "a\x00b",
        "\ufeffmark",
        "\u2028",
        "a;b",
        '"a"b',
        " , ",
    ]
    strings += filter(None, EDGE_CASE_LABELS)
    numbers = [NAN, INF, -INF, 5e-324, 0.1 + 0.2, 1.7976931348623157e308, None]
    timestamps = [
        at(1e-6),
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
        datetime(9999, 12, 31, 23, 59, 59, 999_999),
        None,
    ]
    rows = [
        (text, numbers[n % 7], timestamps[n % 5], 2**63 - 1 - n, text)
        for n, text in enumerate(strings)
    ] + [(None,) * 5]
    table = SnapshotTable(spark, str(tmp_path), file_format=file_format)
    df = create_literal_table(
        spark,
        rows,
        "text string, number double, time timestamp, whole bigint, last string",
    )
    for num_files in (1, len(rows)):
        table.write(df.coalesce(1).repartition(num_files))
        assert_rows(table.read(), rows, tolerance=0)


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trips_special_character_combinations(spark, tmp_path, header):
    alphabet = 'a ,"\\#\r\n\x00\N{BYTE ORDER MARK}'
    rows = [
        ("".join(chars),) * 3
        for length in range(1, 5)
        for chars in product(alphabet, repeat=length)
    ]
    schema = "first string, middle string, last string"
    table = SnapshotTable(spark, str(tmp_path), file_format=csv_format(header))
    table.write(create_literal_table(spark, rows, schema))
    assert_rows(table.read(), rows)
    if header:
        assert_rows(read_csv(spark, table.path, schema, line_breaks=True), rows)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.write(spark.range(3))
    with pytest.raises(Exception, match="broken row"):
        table.write(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('broken row')) AS id")
        )
    assert table.read().count() == 3
    table.write(spark.range(5))
    assert SnapshotTable(spark, str(tmp_path)).read().count() == 5


def test_overwrite_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    table = SnapshotTable(spark, str(tmp_path))
    table.write(spark.range(3))
    table.write(spark.range(2))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    assert table.read().count() == 2


def test_write_rejects_folder_with_externally_written_data(spark, tmp_path):
    write_parquet(tmp_path / "part-0.parquet", [(1,)], "id long")
    with pytest.raises(FileExistsError):
        SnapshotTable(spark, str(tmp_path)).write(spark.range(3))
    assert [path.name for path in tmp_path.iterdir()] == ["part-0.parquet"]


def test_upserts_into_externally_written_table_unless_a_column_would_be_dropped(
    spark, tmp_path
):
    write_parquet(
        tmp_path / "table" / "my rows.parquet", [("x", 1, 1), ("y", 2, 2)], KEYED_SCHEMA
    )
    updates_df = create_literal_table(spark, [("x", 5, 5)], KEYED_SCHEMA)
    with pytest.raises(FileExistsError, match="'b'"):
        KeyedTable(spark, str(tmp_path / "table"), ["k"]).write(updates_df.drop("b"))
    KeyedTable(spark, str(tmp_path / "table"), ["k"]).write(updates_df)
    assert_rows(spark.read.parquet(str(tmp_path / "table")), [("x", 5, 5), ("y", 2, 2)])
    assert (tmp_path / "table.replaced" / "my rows.parquet").exists()


@pytest.mark.parametrize("file_format", [PARQUET, JSON_LINES, csv_format(header=True)])
@pytest.mark.parametrize("kind", [SnapshotTable, DailyArchive])
def test_external_readers_see_no_stale_rows_after_overwrite(
    spark, tmp_path, kind, file_format
):
    rows = [("a", DAY_1), ("b", DAY_2)]
    schema = "name string, date date"
    for batch in ([*rows, ("gone", DAY_3)], rows):
        kind(spark, str(tmp_path), file_format=file_format).write(
            create_literal_table(spark, batch, schema)
        )
    assert_rows(
        spark.read.load(str(tmp_path), file_format.name, schema, header=True), rows
    )
    assert_rows(
        duckdb.sql(
            f"SELECT name, date FROM '{tmp_path}/**/*.{file_format.name}'"
        ).fetchall(),
        rows,
    )


def test_replaced_files_are_deleted_only_if_written_by_current_run(
    spark, tmp_path, monkeypatch
):
    table = SnapshotTable(spark, str(tmp_path / "table"))
    with monkeypatch.context() as patch:
        patch.setattr(storage, "_RUN_MARK", "earlier")
        table.write(spark.range(3))
    previous_run_files = {path.name for path in list_data_files(tmp_path)}
    table.write(spark.range(4))
    table.write(spark.range(5))
    assert {
        path.name for path in list_data_files(tmp_path / "table.replaced")
    } == previous_run_files
    assert duckdb.sql(
        f"SELECT count(*) FROM '{tmp_path}/table/**/*.parquet'"
    ).fetchall() == [(5,)]


@pytest.mark.parametrize("moves_made", range(4))
def test_write_interrupted_between_file_moves_is_applied_once_on_replay(
    spark, tmp_path, monkeypatch, moves_made
):
    def open_totals_table():
        return KeyedTable(
            spark,
            str(tmp_path),
            ["date"],
            schema,
            combine=sum_by_date,
            partitions=["date"],
        )

    def sum_by_date(versions_df):
        return versions_df.groupBy("date").sum("n").withColumnRenamed("sum(n)", "n")

    def move_or_fail(*args):
        next(remaining_moves)
        original_move(*args)

    schema = "n long, date date"
    remaining_moves = iter(range(moves_made))
    original_move = storage.move
    batch_df = create_literal_table(spark, [(1, DAY_1), (1, DAY_2)], schema)
    open_totals_table().write(batch_df, "first")
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(storage, "move", move_or_fail)
        open_totals_table().write(batch_df, "second")
    open_totals_table().write(batch_df, "second")
    assert_rows(spark.read.parquet(str(tmp_path)), [(2, DAY_1), (2, DAY_2)])


def test_append_does_not_list_existing_files(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path))
    listed_folders = []
    original_find = storage.find
    table.write(spark.range(1), "job-0")
    monkeypatch.setattr(
        storage,
        "find",
        lambda *args: listed_folders.append(args[1]) or original_find(*args),
    )
    for token in ("job-1", "job-0"):
        table.write(spark.range(1), token)
    assert [Path(folder).parent for folder in listed_folders] == [tmp_path]
    assert table.read().count() == 2


def test_append_is_idempotent_per_token(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "a folder.with odd=name"))
    for token in ("job-1", "job-11", "job-1", None, None):
        table.write(spark.range(1), token)
    assert table.read().count() == 4
    with pytest.raises(ValueError, match="token"):
        table.write(spark.range(1), "../elsewhere")


def test_unwritten_table_reads_as_empty_only_if_schema_is_known(spark, tmp_path):
    assert KeyedTable(spark, str(tmp_path), ["k"], KEYED_SCHEMA).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        AppendTable(spark, str(tmp_path / "missing")).read()


@pytest.mark.parametrize(
    ("keep_fields", "expected"),
    [
        (False, [("x", None, 5), (None, 7, None), ("y", 3, 3), ("z", None, None)]),
        (True, [("x", 4, 5), (None, 7, 2), ("y", 3, 3), ("z", None, None)]),
    ],
)
def test_keyed_table_upserts(spark, tmp_path, keep_fields, expected):
    table = KeyedTable(spark, str(tmp_path), ["k"], keep_fields=keep_fields)
    table.write(
        create_literal_table(
            spark, [("x", 1, 1), (None, 2, 2), ("y", 3, 3)], KEYED_SCHEMA
        )
    )
    table.write(
        create_literal_table(spark, [("x", 4, None), ("z", None, None)], KEYED_SCHEMA)
    )
    table.write(
        create_literal_table(spark, [("x", None, 5), (None, 7, None)], KEYED_SCHEMA)
    )
    assert_rows(table.read(), expected)
    assert_rows(spark.read.parquet(str(tmp_path)), expected)


@pytest.mark.parametrize("keep_fields", [False, True])
def test_small_upserts_do_not_rewrite_entire_table(spark, tmp_path, keep_fields):
    table = KeyedTable(spark, str(tmp_path), ["k"], keep_fields=keep_fields)
    table.write(
        spark.range(0, 100_000, 1, 10).selectExpr(
            "string(id) AS k", "int(id) AS a", "0 AS b"
        )
    )
    files_before = list_data_files(tmp_path)
    for step in range(6):
        table.write(
            create_literal_table(
                spark, [(str(step), None, 1), ("new", step, 1)], KEYED_SCHEMA
            )
        )
    assert len(files_before & list_data_files(tmp_path)) == 9
    assert len(list_data_files(tmp_path)) <= 11
    assert table.read().count() == 100_001
    updated_rows = [(str(step), step if keep_fields else None, 1) for step in range(6)]
    assert_rows(table.read().filter("b = 1"), [*updated_rows, ("new", 5, 1)])


def test_archive_merge_writes_only_to_partitions_with_new_rows(spark, tmp_path):
    schema = "name string, value double, date date"
    existing_rows = [
        (None, NAN, DAY_1),
        ("a", 0.0, DAY_1),
        ("a", 1.0, DAY_2),
        ("a", 1.0, None),
    ]
    new_rows = [("b", None, DAY_2), ("a", 1.0, DAY_3), ("b", 1.0, None)]
    DailyArchive(spark, str(tmp_path)).write(
        create_literal_table(spark, existing_rows, schema)
    )
    files_before = list_data_files(tmp_path)

    archive = DailyArchive(spark, str(tmp_path))
    incoming_df = create_literal_table(
        spark, [*existing_rows, ("a", -0.0, DAY_1), *new_rows, *new_rows], schema
    )
    archive.add_missing(incoming_df)
    files_after = list_data_files(tmp_path)
    archive.add_missing(incoming_df)

    assert_rows(archive.read(), existing_rows + new_rows)
    assert files_before < files_after == list_data_files(tmp_path)
    assert f"date={DAY_1}" not in {
        path.parent.name for path in files_after - files_before
    }


def test_archive_ignores_staged_files_from_aborted_merge(spark, tmp_path):
    archive = DailyArchive(spark, str(tmp_path))
    archive.write(
        create_literal_table(spark, [("old", DAY_1)], "name string, date date")
    )
    write_parquet(
        tmp_path / "_staged-by-a-killed-run" / f"date={DAY_1}" / "part-0.parquet",
        [("new",)],
        "name string",
    )
    archive.add_missing(
        create_literal_table(spark, [("new", DAY_1)], "name string, date date")
    )
    assert_rows(archive.read(), [("old", DAY_1), ("new", DAY_1)])


def test_scratch_folders_are_created_under_shared_root(spark):
    cluster_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=None
    )
    assert storage.shared_root(cluster_session) == "hdfs:///shared"
    first = storage.create_scratch_folder(spark, "test")
    second = storage.create_scratch_folder(spark, "test")
    assert first != second
    assert first.startswith(storage.shared_root(spark))


def test_temporary_folder_is_deleted_on_context_exit(spark):
    with storage.temporary_folder(spark, "test") as folder:
        storage.write_bytes(spark, f"{folder}/note", b"text")
    assert not storage.exists(spark, folder)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_connector_appends_and_reads_through_data_source(spark, tmp_path):
    connector = connectors.Connector("orc", {"path": str(tmp_path / "store")})
    connector.write(spark.range(2))
    connector.write(spark.range(1))
    assert_rows(connector.read(spark), [(0,), (0,), (1,)])


@pytest.mark.parametrize(
    ("key", "keep_fields", "operation"),
    [
        ((), False, "insert"),
        (["a", "b"], False, "replace"),
        (["a", "b"], True, "update"),
    ],
)
def test_mongo_options(key, keep_fields, operation):
    options = connectors.mongo_collection(
        "mongodb://db.example", "plant", "readings", key, keep_fields
    ).options
    assert (options["operationType"], options.get("idFieldList", "")) == (
        operation,
        ",".join(key),
    )
    assert (options["database"], options["collection"], options["ordered"]) == (
        "plant",
        "readings",
        "false",
    )


def test_connector_repr_omits_connection_uri():
    assert "db.example" not in repr(
        connectors.mongo_collection("mongodb://db.example", "plant", "readings")
    )

"""Tests for batch jobs and the CLI: side outputs, idempotency and failure handling."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from gaugeline import cli, schemas, targets
from gaugeline.formats import csv_format
from gaugeline.jobs import archiving, documents, loads
from gaugeline.jobs.plant_run import run_plant
from gaugeline.jobs.retention import read_tiers
from gaugeline.jobs.scoring import SCORERS
from gaugeline.models.linear import LinearModel
from gaugeline.operators.decoding import decode_telemetry_lines
from gaugeline.operators.ordering import sort_into_range_partitions
from gaugeline.plans import catalog
from gaugeline.plans.sql import build_statement
from gaugeline.sinks.archive import DailyArchive
from gaugeline.sinks.connectors import Connector
from gaugeline.sinks.tables import (
    AppendTable,
    KeyedTable,
    SnapshotTable,
    file_topic,
    wide_column_table,
)
from gaugeline.sources.replay import write_scratch_files
from gaugeline.sources.tables import read_table, table_path
from tests.awkward_tables import generate_edge_case_tables
from tests.support import query_duckdb, assert_rows, collect_rows, write_tables


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def output(spark, tmp_path):
    return lambda name: SnapshotTable(spark, str(tmp_path / name))


def test_upsert_documents_is_idempotent(spark, tmp_path, table, output, expected):
    collection = KeyedTable(
        spark, str(tmp_path / "documents"), ["doc_id"], keep_fields=True
    )
    collection.write(table("iot_documents"))
    for _ in range(2):
        documents.upsert_documents(table("iot_updates"), collection, output("rejects"))
    assert_rows(collection.read(), expected("document_upsert"))
    assert_rows(
        output("rejects").read(),
        [row for row in generate_edge_case_tables()["iot_updates"] if row[1] is None],
    )


def test_append_readings_is_idempotent(spark, tmp_path, table, output, expected):
    readings_table = wide_column_table(
        spark, str(tmp_path), "plant", "readings", documents.READING_KEY
    )
    for _ in range(2):
        documents.append_readings(
            table("stored_readings"), readings_table, output("rejects")
        )
    assert_rows(readings_table.read(), expected("keyed_table_append"))
    missing_key_rows = [
        row
        for row in generate_edge_case_tables()["stored_readings"]
        if not (row[1] and row[2])
    ]
    assert_rows(output("rejects").read(), missing_key_rows)


def test_empty_response_includes_requested_range(tmp_path, table):
    page_df = documents.write_range_response(
        table("iot_documents"), "20300101000000to20300102000000", str(tmp_path)
    )
    [response_file] = tmp_path.rglob("part-*.json")
    assert page_df.isEmpty()
    assert json.loads(response_file.read_text()) == {
        "range": ["20300101000000", "20300102000000"],
        "response": [],
    }


def test_every_non_empty_line_is_accepted_or_quarantined(table, output):
    loads.validate_telemetry_files(
        table("telemetry_lines"), output("good"), output("bad")
    )
    lines = {
        (file_name, line_no): text
        for file_name, line_no, _, text in generate_edge_case_tables()[
            "telemetry_lines"
        ]
        if text
    }
    accepted_rows = collect_rows(output("good").read())
    quarantined_rows = collect_rows(output("bad").read())
    assert sorted(row[:2] for row in accepted_rows + quarantined_rows) == sorted(lines)
    assert all(
        text == lines[file_name, line_no]
        for file_name, line_no, text, _ in quarantined_rows
    )
    assert {row[3] for row in quarantined_rows} == {
        "wrong_width",
        "bad_measure",
        "bad_key",
    }


def test_archive_telemetry_is_idempotent(spark, tmp_path, table, expected):
    archive = DailyArchive(spark, str(tmp_path), file_format=csv_format(header=False))
    for _ in range(2):
        archiving.archive_telemetry(table("telemetry"), archive)
    assert_rows(archive.read(), expected("telemetry_daily_archive"))
    assert list(tmp_path.glob("date=2025-03-02/*.csv"))


def test_backfill_is_idempotent(spark, tmp_path, table):
    archive = DailyArchive(spark, str(tmp_path))
    archive.add_missing(archiving.normalize_readings(table("telemetry")))
    incoming_df = decode_telemetry_lines(table("telemetry_lines"))
    first_run_counts = collect_rows(archiving.backfill(archive, incoming_df))
    assert_rows(
        archiving.backfill(archive, incoming_df),
        [
            (day, rows_after, 0, rows_after)
            for day, _, _, rows_after in first_run_counts
        ],
    )


def test_range_partitioned_files_are_globally_sorted(
    spark, tmp_path, output, uncoalesced
):
    output("sorted").write(
        sort_into_range_partitions(
            spark.range(5000).selectExpr("id * 7919 % 5000 AS n"), ["n"]
        )
    )
    paths = sorted(tmp_path.rglob("part-*.parquet"))
    assert len(paths) > 1
    assert [n for path in paths for n in pq.read_table(path)["n"].to_pylist()] == list(
        range(5000)
    )


@pytest.mark.parametrize(
    "name", ["minute_temperature_report", "per_second_temperature"]
)
def test_reports_are_sorted_by_time_descending(spark, tiny_dir, name):
    timestamps = [row[1] for row in collect_rows(catalog()[name](spark, tiny_dir))]
    sorted_non_null = sorted(filter(None, timestamps), reverse=True)
    assert timestamps[: len(sorted_non_null)] == sorted_non_null


def test_plant_run_can_be_rerun_after_partial_failure(spark, tmp_path, expected):
    tables = generate_edge_case_tables()
    missing_tables = {"shop_floor": tables.pop("shop_floor")}
    data_dir = write_tables(tmp_path / "data", tables)
    results_dir = str(tmp_path / "results")
    with pytest.raises(Exception, match="shop_floor"):
        run_plant(spark, data_dir, results_dir)
    write_tables(tmp_path / "data", missing_tables)
    assert_rows(run_plant(spark, data_dir, results_dir), expected("staged_plant_run"))


def test_plant_run_rejects_unknown_stages(spark, tmp_path, awkward_dir):
    with pytest.raises(ValueError, match="choose stages"):
        run_plant(spark, awkward_dir, str(tmp_path), ["transfrom"])


def stream_arguments(tmp_path: Path, source: str) -> list[str]:
    return [
        "--source",
        source,
        "--target",
        str(tmp_path / "out"),
        "--checkpoint",
        str(tmp_path / "progress"),
        "--once",
    ]


def test_cli_ingest_supports_custom_feeds(spark, tmp_path, awkward_dir, expected):
    messages_path = table_path(awkward_dir, "sensor_messages")
    for _ in range(2):
        cli.main(
            [
                "ingest",
                *stream_arguments(tmp_path, messages_path),
                "--feed",
                r"machine\d|topic-\d",
                "temp",
                "heat",
            ]
        )
    stored_df = AppendTable(spark, str(tmp_path / "out")).read()
    assert_rows(
        stored_df.select("timestamp", "machine", "heat"),
        expected("temperature_stream_store"),
    )


def test_cli_ingest_accepts_or_quarantines_every_message(
    spark, tmp_path, awkward_dir, expected
):
    messages_path = table_path(awkward_dir, "sensor_messages")
    cli.main(
        [
            "ingest",
            *stream_arguments(tmp_path, messages_path),
            "--quarantine",
            str(tmp_path / "bad"),
        ]
    )
    accepted_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("out", "bad")
    )
    assert_rows(quarantined_df, expected("message_quarantine"))
    assert accepted_df.count() + quarantined_df.count() == len(
        generate_edge_case_tables()["sensor_messages"]
    )


def test_cli_ingest_reads_from_named_provider(spark, tmp_path, table, expected):
    table("sensor_messages").write.orc(str(tmp_path / "log"))
    provider_args = ["--provider", "orc", "--option", "maxFilesPerTrigger=2"]
    cli.main(
        ["ingest", *stream_arguments(tmp_path, str(tmp_path / "log")), *provider_args]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")), expected("multi_topic_ingest")
    )


def read_printed_rows(capsys) -> list[dict]:
    return [
        json.loads(line)
        for line in capsys.readouterr().out.split("\n")
        if line.startswith("{")
    ]


def test_cli_report_prints_stored_view_newest_first(spark, tmp_path, tiny_dir, capsys):
    cli.main(
        [
            "view",
            "minute-report",
            *stream_arguments(tmp_path, table_path(tiny_dir, "sensor_messages")),
        ]
    )
    cli.main(["report", "minute-report", "--table", str(tmp_path / "out")])
    window_starts = [row["window_start"] for row in read_printed_rows(capsys)]
    assert window_starts == sorted(window_starts, reverse=True)
    assert (
        len(window_starts)
        == query_duckdb(tiny_dir, build_statement("minute_temperature_report")).num_rows
    )


def test_cli_republish_reads_append_table_incrementally(spark, tmp_path, table):
    collection = AppendTable(spark, str(tmp_path / "readings"))
    for bucket in (0, 1):
        collection.write(
            table("stored_readings").filter(f"pmod(hash(doc_id), 2) = {bucket}")
        )
        cli.main(
            [
                "republish",
                *stream_arguments(tmp_path, collection.path),
                "--topic",
                "outgoing",
            ]
        )
    published_df = spark.read.parquet(str(tmp_path / "out" / "outgoing"))
    assert_rows(published_df.select("key"), table("stored_readings").select("doc_id"))


def test_cli_loads_and_inspects_csv_exports(spark, tmp_path, table, expected, capsys):
    events_df = table("shop_floor").toDF(
        *StructType.fromDDL(schemas.SHOP_FLOOR_EXPORT).names
    )
    event_files = write_scratch_files(events_df, csv_format(header=True))
    reading_files = write_scratch_files(
        table("process_sensors"), csv_format(header=True)
    )
    cli.main(
        ["load-events", "--source", event_files, "--target", str(tmp_path / "events")]
    )
    cli.main(["load-process", "--source", reading_files, "--output", str(tmp_path)])
    cli.main(["inspect", event_files])
    assert_rows(
        spark.read.parquet(str(tmp_path / "events")), expected("shop_floor_transitions")
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "readings")),
        expected("process_sensor_ingest"),
    )
    assert sorted(row["column_name"] for row in read_printed_rows(capsys)) == sorted(
        events_df.columns
    )


def test_cli_archive_overwrites_output_directory(spark, tmp_path):
    (tmp_path / "a.csv").write_text("2025-03-01 00:00:00,m,1,2,3,4\nnever,m,1,2,3,4\n")
    for _ in range(2):
        cli.main(
            [
                "archive",
                "--source",
                str(tmp_path / "a.csv"),
                "--archive",
                str(tmp_path / "out"),
            ]
        )
    assert_rows(
        spark.read.csv(str(tmp_path / "out")).selectExpr("string(date)"),
        [("2025-03-01",), (None,)],
    )


def test_cli_upserts_and_paginates_stored_collection(
    spark, tmp_path, awkward_dir, table, expected
):
    collection = documents.document_collection(spark, str(tmp_path / "documents"))
    collection.write(table("iot_documents"))
    page_args = [
        "page",
        "--collection",
        collection.path,
        "--answer",
        str(tmp_path / "answer"),
        "--size",
        "3",
    ]
    cli.main(page_args)
    assert spark.read.json(str(tmp_path / "answer")).count() == 3

    updates_path = table_path(awkward_dir, "iot_updates")
    cli.main(
        [
            "upsert",
            "--source",
            updates_path,
            "--target",
            collection.path,
            "--rejects",
            str(tmp_path / "rejects"),
        ]
    )
    assert_rows(spark.read.parquet(collection.path), expected("document_upsert"))

    cli.main([*page_args, "--span", "20250101000000to20260101000000", "--all-pages"])
    part_files = sorted((tmp_path / "answer").glob("part-*"))
    response_rows = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]
    timestamps = [
        ts
        for ts in expected("document_upsert")["stamp"].to_pylist()
        if (ts or 0) // 10**10 == 2025
    ]
    assert [row["stamp"] for row in response_rows] == sorted(timestamps, reverse=True)
    assert [row["page"] for row in response_rows] == [
        index // 3 + 1 for index in range(len(timestamps))
    ]
    with pytest.raises(SystemExit):
        cli.main([*page_args, "--span", "20250101to20260101"])


def test_cli_publish_means_writes_response_on_rerun_without_new_data(
    spark, tmp_path, tiny_dir
):
    read_table(spark, tiny_dir, "iot_documents").write.parquet(str(tmp_path / "out"))
    request_args = [
        "--span",
        "20250307060000to20250309180000",
        "--answer",
        str(tmp_path / "answer"),
    ]
    columns = ["position", "page", "stamp", "machine"]
    for _ in range(2):
        cli.main(
            [
                "publish-means",
                *stream_arguments(tmp_path, table_path(tiny_dir, "sensor_messages")),
                *request_args,
            ]
        )
        response_df = spark.read.json(str(tmp_path / "answer")).select(columns)
        assert_rows(
            response_df,
            query_duckdb(tiny_dir, build_statement("live_report_serving")).select(
                columns
            ),
        )


def test_cli_monitor_scores_incoming_files_with_saved_regression_models(
    spark, tmp_path
):
    training_rows = [(None, "m", n, n % 4, n % 5, 3 + 2 * n) for n in range(12)]
    data_dir = write_tables(tmp_path, {"telemetry": training_rows})
    model_path = str(tmp_path / "model")
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("2025-03-01 00:00:00,m,1,0,0,7\n")
    cli.main(
        ["query", "vibration_regression", "--data", data_dir, "--output", model_path]
    )
    cli.main(
        [
            "monitor",
            *stream_arguments(tmp_path, str(tmp_path / "in")),
            "--model",
            model_path,
        ]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")).select("avg_predicted", "rmse"),
        [(5.0, 2.0)],
    )


def test_database_reads_and_updates_use_connector(spark, monkeypatch):
    uri = "mongodb://db.example/plant.documents"
    assert (
        targets.open_external(uri, ["doc_id"], keep_fields=True).options[
            "operationType"
        ]
        == "update"
    )
    monkeypatch.setattr(
        Connector,
        "read",
        lambda connector, *_: (connector.provider, connector.options["collection"]),
    )
    assert targets.read_collection(spark, uri, schemas.DOCUMENTS) == (
        "mongodb",
        "documents",
    )


def test_cli_expire_deletes_expired_documents_and_is_idempotent(
    spark, tmp_path, table, expected
):
    readings_dir = tmp_path / "readings"
    table("stored_readings").write.parquet(str(readings_dir))
    for _ in range(2):
        cli.main(
            ["expire", "--collection", str(readings_dir), "--before", "2025-03-03"]
        )
        assert_rows(
            read_tiers(spark, str(readings_dir)), expected("readings_retention")
        )
    ids_on_disk = {
        doc_id
        for path in readings_dir.rglob("*.parquet")
        for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    }
    assert ids_on_disk == set(expected("readings_retention")["doc_id"].to_pylist())


@pytest.mark.parametrize("name", SCORERS)
def test_cli_score_reproduces_training_query_output(spark, tmp_path, tiny_dir, name):
    model_path, trained_path, scored_path = (
        str(tmp_path / subdir) for subdir in ("model", "trained", "scored")
    )
    cli.main(
        [
            "query",
            name,
            "--data",
            tiny_dir,
            "--set",
            f"model_path={model_path}",
            "--output",
            trained_path,
        ]
    )
    cli.main(
        [
            "score",
            name,
            "--data",
            tiny_dir,
            "--model",
            model_path,
            "--output",
            scored_path,
        ]
    )
    expected_df = spark.read.parquet(trained_path)
    rounded_exprs = [
        f"round({column}, 6)" if dtype == "double" else column
        for column, dtype in expected_df.dtypes
    ]
    assert not expected_df.isEmpty()
    assert (
        expected_df.selectExpr(rounded_exprs)
        .subtract(spark.read.parquet(scored_path).selectExpr(rounded_exprs))
        .isEmpty()
    )


def test_cli_query_accepts_parameters(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        {"telemetry": [(None, "m", volt, None, None, None) for volt in (1.0, 300.0)]},
    )
    query_args = ["query", "high_voltage_readings", "--data", data_dir]
    cli.main([*query_args, "--set", "condition=volt <= 1", "--set", 'names=["volt"]'])
    assert read_printed_rows(capsys) == [{"volt": 1.0}]
    with pytest.raises(ValueError, match="no parameter 'limit'"):
        cli.main([*query_args, "--set", "limit=3"])


def test_cli_view_materializes_latest_values(spark, tmp_path, plant_dir):
    cli.main(
        [
            "view",
            "latest-values",
            *stream_arguments(tmp_path, table_path(plant_dir, "sensor_messages")),
        ]
    )
    stored_df = KeyedTable(spark, str(tmp_path / "out"), ["machine", "measure"]).read()
    assert_rows(
        stored_df, query_duckdb(plant_dir, build_statement("latest_machine_state"))
    )


@pytest.mark.parametrize(("command", "rows"), [("profile", 1), ("lines", 3)])
def test_cli_processes_directory_of_text_files(spark, tmp_path, command, rows):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(",m,1,2,3,4\nlogger restarted\n,m,4,3,2,1\n")
    cli.main([command, *stream_arguments(tmp_path, str(tmp_path / "in"))])
    assert AppendTable(spark, str(tmp_path / "out")).read().count() == rows


def test_cli_republish_sends_each_reading_once(spark, tmp_path, awkward_dir, table):
    readings_path = table_path(awkward_dir, "stored_readings")
    for _ in range(2):
        cli.main(
            [
                "republish",
                *stream_arguments(tmp_path, readings_path),
                "--topic",
                "outgoing",
            ]
        )
    published_df = file_topic(spark, str(tmp_path / "out"), "outgoing").read()
    assert_rows(published_df.select("key"), table("stored_readings").select("doc_id"))


def test_cli_validate_reports_invalid_line_number(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "2025-03-01 00:00:00,m,1,2,3,4\n\n2025-03-01 00:00:00,m,1V,2,3,4\n"
    )
    cli.main(
        [
            "validate",
            "--source",
            str(tmp_path / "a.csv"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    quarantined_df = SnapshotTable(spark, str(tmp_path / "out" / "quarantine")).read()
    assert_rows(quarantined_df.select("line_no", "reason"), [(3, "bad_measure")])


def test_cli_backfill_creates_and_extends_archive(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for day in (1, 2):
        (tmp_path / "in" / f"{day}.csv").write_text(
            f"2025-03-0{day} 00:00:00,m,1,2,3,4\n" * 2
        )
        cli.main(
            [
                "backfill",
                "--source",
                str(tmp_path / "in"),
                "--archive",
                str(tmp_path / "archive"),
            ]
        )
        assert DailyArchive(spark, str(tmp_path / "archive")).read().count() == day


def test_cli_run_executes_only_selected_stages(spark, tmp_path, tiny_dir, capsys):
    cli.main(
        ["run", "--data", tiny_dir, "--output", str(tmp_path), "--stages", "transform"]
    )
    assert [path.name for path in tmp_path.iterdir()] == ["transform"]
    assert "transform" in capsys.readouterr().out


def test_cli_query_writes_result(spark, tmp_path, awkward_dir, expected):
    cli.main(
        [
            "query",
            "telemetry_distinct_count",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert_rows(spark.read.parquet(str(tmp_path)), expected("telemetry_distinct_count"))


def test_cli_query_can_save_trained_model_and_rmse(spark, tmp_path, tiny_dir):
    cli.main(
        ["query", "process_soft_sensor", "--data", tiny_dir, "--keep", str(tmp_path)]
    )
    [artifacts_dir] = tmp_path.iterdir()
    assert len(LinearModel.load(spark, str(artifacts_dir / "model")).terms) == 10
    assert SnapshotTable(spark, str(artifacts_dir / "report")).read().first().rmse > 0


def test_cli_list_describes_every_query(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog()
    )


def test_target_uris_resolve_to_connector_options(spark):
    mongo_sink = targets.open_sink(
        spark, "mongodb://db.example:27017/plant.readings?w=1", ["k"]
    )
    assert mongo_sink.options["connection.uri"] == "mongodb://db.example:27017/?w=1"
    assert mongo_sink.options["collection"] == "readings"
    assert (
        targets.open_sink(spark, "cassandra://db.example/plant.readings").options[
            "keyspace"
        ]
        == "plant"
    )
    assert targets.open_topic(
        spark, "kafka://broker.example:9092", "outgoing"
    ).options == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "outgoing",
    }
    with pytest.raises(ValueError, match="database.table"):
        targets.open_sink(spark, "mongodb://db.example/plant")

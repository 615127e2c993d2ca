"""Test file readers and the configuration of Kafka and other streaming sources."""

import re

import pytest

from gaugeline import schemas
from gaugeline.jobs.loads import inspect_csv_files, load_process_sensors
from gaugeline.plans.ingest import provider_stream_scan, socket_line_ingest
from gaugeline.session import session_settings
from gaugeline.settings import HOT_KEY_ROWS
from gaugeline.sinks.tables import SnapshotTable
from gaugeline.sources import files, streams
from gaugeline.sources.tables import create_literal_table, repartition_single_file
from gaugeline.streaming.runner import WRITE_INTERVAL, Run
from tests.support import NAN, assert_rows, at, physical_plan, write_parquet

EXPORT_HEADER = "_id,ofId,lineId,lineLabel,shopFloorType,dateStart,dateFinish,data.quantity,data.type,_class,prodStatus"


def test_reads_shop_floor_export_with_crlf_line_endings(
    spark, tmp_path, unusual_session
):
    event = 'e1,o1,3,"Hall ""B"",\nleft",cell,2025-03-01T01:00:00.250+01:00,2025-03-01 00:00:09,,setup,x,true'
    (tmp_path / "export.csv").write_bytes(f"{EXPORT_HEADER}\r\n{event}\r\n".encode())
    assert_rows(
        files.read_shop_floor_export(spark, str(tmp_path)),
        [
            (
                "e1",
                "o1",
                3,
                'Hall "B",\nleft',
                "cell",
                at(0.25),
                at(9),
                None,
                "setup",
                "x",
                True,
            )
        ],
    )


def test_rejects_export_with_mismatched_header(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        EXPORT_HEADER.replace("_id,ofId", "ofId,_id") + "\no1,e1,,,,,,,,,\n"
    )
    with pytest.raises(Exception, match="export.csv"):
        files.read_shop_floor_export(spark, str(tmp_path)).collect()


def test_process_sensor_types_are_inferred_from_all_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "T_data_1_1,moisture,H_data\n-1,,1\n251,,2\n"
    )
    (tmp_path / "in" / "b.csv").write_text("T_data_1_1,moisture,H_data\n,,2.5\n")
    summary = SnapshotTable(spark, str(tmp_path / "summary"))
    readings = load_process_sensors(spark, str(tmp_path / "in"), summary)
    assert [dtype for _, dtype in readings.dtypes] == [
        "int",
        "double",
        "double",
        "boolean",
        "int",
    ]
    assert_rows(readings, [(251, None, 2.0, True, 1), (None, None, 2.5, None, 0)])
    assert_rows(
        summary.read(),
        [("T_data_1_1", 1, 251.0, None, 251.0, 251.0), ("moisture", 0, *[None] * 4)],
    )


def test_read_documents_preserves_all_fields(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"doc_id": "a", "value": 1}\n' * 5000 + '{"value": "NaN", "rare": true}\n'
    )
    documents = files.read_documents(
        spark, str(tmp_path), "doc_id string, value double, never int"
    )
    assert_rows(documents.distinct(), [("a", 1.0, None, None), (None, NAN, None, True)])


@pytest.mark.parametrize("hot_key_rows", ["100", "100000"])
def test_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, uncoalesced, hot_key_rows
):
    for name, count in [("large", 3000), ("small", 40)]:
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, count + 1))
        )
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "1000", HOT_KEY_ROWS: hot_key_rows}
    ):
        lines = files.read_numbered_lines(spark, str(tmp_path))
        assert (
            lines.dtypes
            == create_literal_table(spark, [], schemas.TELEMETRY_LINES).dtypes
        )
        assert_rows(
            lines.selectExpr("count(*)", "count_if(string(line_no) = line_text)"),
            [(3040, 3040)],
        )


def test_repartitions_only_single_file_inputs(spark, tmp_path):
    path = tmp_path / "folder" / "rows.parquet"
    write_parquet(path, [(n / 7,) for n in range(200_000)], "value double")
    df = spark.read.parquet(str(path))
    assert "Exchange" in physical_plan(repartition_single_file(df, str(path)))
    assert repartition_single_file(df, str(path.parent)) is df


def test_kafka_subscribes_to_topics_from_earliest_offset():
    assert streams.kafka_options("broker.example:9092", topics=["a", "b"]) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "startingOffsets": "earliest",
        "subscribe": "a,b",
    }


def test_kafka_pattern_and_log_filter_select_same_topics(spark):
    topics = ["a.b", "axb", "line-1", "line-10", "Line-1", "x-line-1"]
    subscription = {"topics": ["a.b"], "patterns": [r"line-\d"]}
    pattern = streams.kafka_options("broker.example:9092", **subscription)[
        "subscribePattern"
    ]
    assert [topic for topic in topics if re.fullmatch(pattern, topic)] == [
        "a.b",
        "line-1",
    ]
    log_df = create_literal_table(spark, [(topic,) for topic in topics], "topic string")
    assert_rows(streams.filter_topics(log_df, **subscription), [("a.b",), ("line-1",)])


def test_kafka_records_map_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records = create_literal_table(spark, [(None, b"{}", "t", 1, 7, at(0))], schema)
    messages = streams.to_message_schema(records, streams.KAFKA_COLUMNS)
    assert messages.dtypes == create_literal_table(spark, [], schemas.MESSAGES).dtypes
    assert_rows(messages, [("t", 1, 7, at(0), b"{}")])


def test_provider_stream_maps_to_message_schema(spark):
    rate_df = streams.read_provider_stream(
        spark, "rate", options={"rowsPerSecond": "1"}
    )
    with pytest.raises(ValueError, match="payload"):
        streams.to_message_schema(rate_df)
    messages = streams.to_message_schema(
        rate_df,
        {"topic": "'ticks'", "received_at": "timestamp", "payload": "string(value)"},
    )
    assert messages.isStreaming
    assert messages.dtypes == create_literal_table(spark, [], schemas.MESSAGES).dtypes


def test_ingests_readings_from_alternative_provider(spark, tmp_path):
    # The source emits consecutive values from 0, and each is wrapped in a JSON payload.
    column_mapping = {
        "topic": "'machine1'",
        "payload": "to_json(named_struct('machine_name', 'tick', 'temp', value))",
    }
    stored = provider_stream_scan(
        spark,
        str(tmp_path),
        "rate-micro-batch",
        None,
        {"rowsPerBatch": "3"},
        column_mapping,
    )
    assert_rows(
        stored.select("machine", "temperature"),
        [("tick", 0.0), ("tick", 1.0), ("tick", 2.0)],
    )


def test_socket_ingest_uses_processing_time_trigger(spark, tmp_path, monkeypatch):
    # Stub the socket with a file source to avoid opening a port.
    (tmp_path / "feed.txt").write_text("a\n")
    lines = streams.line_stream(spark, str(tmp_path))
    trigger_intervals = []
    original_into = Run.into

    def spy_into(runner, *args):
        trigger_intervals.append(runner.every)
        query = original_into(runner, *args)
        query.processAllAvailable()
        return query

    monkeypatch.setattr(streams, "line_stream", lambda *_: lines)
    monkeypatch.setattr(Run, "into", spy_into)
    assert_rows(
        socket_line_ingest(
            spark, "", "socket://gateway.example:9999", follow_seconds=1
        ),
        [("a",)],
    )
    assert trigger_intervals == [WRITE_INTERVAL] and not spark.streams.active


def test_csv_inspection_profiles_types_and_values_consistently_across_files(
    spark, tmp_path, unusual_session
):
    header = "n;x.y;when;flag;note;void\n"
    (tmp_path / "a.csv").write_text(
        f'{header}7;0;2025-03-01 01:00:00;true;1;\n007;-0.0;;TRUE;"a;\n""b""";\n'
    )
    (tmp_path / "b.csv").write_text(
        f"{header}-2;NaN;2025-03-01T02:00:00+01:00;false; 1;\n;Infinity;2025-03-01;;1;\n"
    )
    assert_rows(
        inspect_csv_files(spark, {"mine": str(tmp_path)}, ";").drop("source"),
        [
            (1, "n", "integer", 4, 1, 2, -2.0, 7.0),
            (2, "x.y", "number", 4, 0, 3, 0.0, 0.0),
            (3, "when", "timestamp", 4, 1, 2, None, None),
            (4, "flag", "boolean", 4, 1, 2, None, None),
            (5, "note", "text", 4, 0, 3, None, None),
            (6, "void", "text", 4, 4, 0, None, None),
        ],
    )


def test_socket_and_file_sources_have_same_schema(spark, tmp_path):
    assert streams.line_stream(spark, "socket://gateway.example:9999").dtypes == [
        ("value", "string")
    ]
    assert streams.line_stream(spark, str(tmp_path)).dtypes == [("value", "string")]
    with pytest.raises(ValueError, match="host:port"):
        streams.line_stream(spark, "socket://gateway.example")

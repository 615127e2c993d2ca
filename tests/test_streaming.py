"""Test that streaming results are unaffected by micro-batch boundaries, restarts and crashes after a write."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gaugeline import schemas
from gaugeline.jobs.documents import document_collection
from gaugeline.operators import moments
from gaugeline.operators.decoding import decode_readings
from gaugeline.plans.live import console_stream_preview
from gaugeline.plans.models import stored_model_monitoring
from gaugeline.sinks.archive import DailyArchive
from gaugeline.sinks.console import Console
from gaugeline.sinks.tables import AppendTable, SnapshotTable
from gaugeline.sources.streams import line_stream, read_message_stream, stream_table
from gaugeline.sources.tables import create_literal_table, read_table
from gaugeline.streaming import aggregates, ingest, telemetry, views
from gaugeline.streaming.monitoring import open_residual_report, monitor_vibration
from gaugeline.streaming.recovery import simulate_crash_after_write
from gaugeline.streaming.runner import Run
from gaugeline.streaming.serving import publish_minute_means
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_rows, at, collect_rows, write_parquet


class RecordingSink:
    """A sink that records the rows of each write."""

    def __init__(self):
        self.writes = []

    def write(self, df, token=None):
        self.writes.append(collect_rows(df))


class FailingSink:
    """A sink that raises on every write."""

    def write(self, df, token=None):
        raise OSError("the store is down")


@pytest.fixture
def run(tmp_path):
    return Run(str(tmp_path / "progress"))


@pytest.fixture
def log(tmp_path):
    log_dir = tmp_path / "sensor_messages.parquet"
    log_dir.mkdir()
    return log_dir


def write_table_in_batches(data_dir: Path, table_name: str):
    """Write an edge-case table to the data directory in three batches, yielding after each."""
    rows = generate_edge_case_tables()[table_name]
    for batch_id in range(3):
        write_parquet(
            data_dir / f"{table_name}.parquet" / f"{batch_id}.parquet",
            rows[batch_id::3],
            schemas.TABLES[table_name],
        )
        yield batch_id


def write_csv_in_batches(input_dir: Path):
    """Write the edge-case telemetry lines as three CSV files, yielding after each."""
    lines = [row[-1] for row in generate_edge_case_tables()["telemetry_lines"]]
    input_dir.mkdir()
    for batch_id in range(3):
        (input_dir / f"{batch_id}.csv").write_text(
            "\n".join(lines[batch_id::3]), encoding="utf-8"
        )
        yield batch_id


def run_with_simulated_crash(batch_ids, start_query, sink):
    """Restart the query for each batch, simulating a crash between the second batch's write and its commit."""
    for batch_id in batch_ids:
        if batch_id == 1:
            simulate_crash_after_write(start_query, sink)
        else:
            start_query(sink).awaitTermination()


def append_readings(log: Path, *readings):
    """Append temperature messages, given as (seconds, machine, value), to a log."""
    batch_id = len(list(log.iterdir()))
    payloads = [
        json.dumps({"ts": str(at(seconds)), "machine_name": machine, "temp": value})
        for seconds, machine, value in readings
    ]
    rows = [
        ("topic-machine1", batch_id, offset, at(0), payload.encode())
        for offset, payload in enumerate(payloads)
    ]
    write_parquet(log / f"{batch_id}.parquet", rows, schemas.MESSAGES)


def test_topic_ingest_writes_exactly_once(spark, tmp_path, log, run, expected):
    def start_query(sink):
        return ingest.ingest_topics(read_message_stream(spark, str(log)), sink, run)

    table = AppendTable(spark, str(tmp_path / "out"))
    run_with_simulated_crash(
        write_table_in_batches(tmp_path, "sensor_messages"), start_query, table
    )
    assert len(list((tmp_path / "out" / "_writes").glob("[!.]*"))) == 3
    assert_rows(table.read(), expected("multi_topic_ingest"))


def test_csv_ingest_writes_exactly_once(spark, tmp_path, run, expected):
    def start_query(sink):
        return ingest.ingest_csv_messages(
            stream_table(spark, str(tmp_path), "csv_messages"), sink, run
        )

    table = AppendTable(spark, str(tmp_path / "out"))
    run_with_simulated_crash(
        write_table_in_batches(tmp_path, "csv_messages"), start_query, table
    )
    assert_rows(table.read(), expected("csv_message_ingest"))


def test_write_failure_fails_query_without_data_loss(spark, tmp_path, log, run):
    append_readings(log, (0, "m", 1))
    messages = read_message_stream(spark, str(log))
    with pytest.raises(StreamingQueryException, match="the store is down"):
        simulate_crash_after_write(
            lambda sink: ingest.ingest_topics(messages, sink, run), FailingSink()
        )
    table = AppendTable(spark, str(tmp_path / "out"))
    ingest.ingest_topics(messages, table, run).awaitTermination()
    assert table.read().count() == 1


def test_new_checkpoint_is_not_treated_as_replay(spark, tmp_path, log):
    append_readings(log, (0, "m", 1))
    table = AppendTable(spark, str(tmp_path / "out"))
    for name in ("first", "second"):
        ingest.ingest_topics(
            read_message_stream(spark, str(log)), table, Run(str(tmp_path / name))
        ).awaitTermination()
    assert table.read().count() == 2


def test_quarantine_recovers_from_crash_between_sink_writes(
    spark, tmp_path, log, run, expected
):
    accepted = AppendTable(spark, str(tmp_path / "good"))
    quarantine = AppendTable(spark, str(tmp_path / "bad"))

    def start_query(sink):
        return ingest.ingest_with_quarantine(
            read_message_stream(spark, str(log)), sink, quarantine, run
        )

    run_with_simulated_crash(
        write_table_in_batches(tmp_path, "sensor_messages"), start_query, accepted
    )
    assert_rows(quarantine.read(), expected("message_quarantine"))
    written_keys = (
        accepted.read()
        .select(*ingest.MESSAGE_KEY)
        .union(quarantine.read().select(*ingest.MESSAGE_KEY))
    )
    assert_rows(
        written_keys,
        [row[:3] for row in generate_edge_case_tables()["sensor_messages"]],
    )


@pytest.mark.parametrize(
    ("view", "query"),
    [
        (views.MINUTE_REPORT, "minute_temperature_report"),
        (views.SECOND_AVERAGES, "per_second_temperature"),
        (views.MEASURE_TOTALS, "changed_rows_sink"),
        (views.LATEST_VALUES, "latest_machine_state"),
        (views.MEASURES_BY_MINUTE, "minute_measures_wide"),
        (views.ACTIVITY_SESSIONS, "machine_activity_sessions"),
    ],
)
def test_live_views_survive_restarts(spark, tmp_path, log, run, expected, view, query):
    def start_query(sink):
        return view.keep_current(
            view.subscribe(spark, str(log)), sink, run.checkpoint, every=None
        )

    table = view.table(spark, str(tmp_path / "out"))
    run_with_simulated_crash(
        write_table_in_batches(tmp_path, "sensor_messages"), start_query, table
    )
    assert_rows(view.read(view.table(spark, str(tmp_path / "out"))), expected(query))


def test_late_message_updates_row_without_state_or_rewriting_other_partitions(
    spark, tmp_path, log, run
):
    view = views.MINUTE_REPORT
    output_dir = tmp_path / "out"
    table = view.table(spark, str(output_dir))
    thirty_days = 30 * 86400

    def process_batch(*readings):
        append_readings(log, *readings)
        query = view.keep_current(
            read_message_stream(spark, str(log)), table, run.checkpoint, every=None
        )
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
        return set(output_dir.glob("date=2025-03-31/part-*"))

    assert (
        process_batch((0, "m", 1), (1, "m", 2), (thirty_days, "m", 5))
        == process_batch((59, "m", 9))
        != set()
    )
    assert collect_rows(view.read(table).select("window_start", "avg_temperature")) == [
        (at(thirty_days), 5.0),
        (at(0), 4.0),
    ]


def test_forwards_changed_windows_newest_first_even_after_crash(spark, log, run):
    def start_query(sink):
        target = views.MINUTE_REPORT.forwarding_to(spark, sink, run.checkpoint)
        return views.MINUTE_REPORT.keep_current(
            read_message_stream(spark, str(log)), target, run.checkpoint, every=None
        )

    sink = RecordingSink()
    append_readings(log, (0, "m", 1), (60, "m", 2))
    start_query(sink).awaitTermination()
    append_readings(log, (1, "m", 3), (120, "m", 7))
    simulate_crash_after_write(start_query, RecordingSink())
    start_query(sink).awaitTermination()
    forwarded = [[(row[1], row[-1]) for row in rows] for rows in sink.writes]
    assert forwarded == [[(at(60), 2.0), (at(0), 1.0)], [(at(120), 7.0), (at(0), 2.0)]]


def test_publish_minute_means_upserts_and_preserves_other_fields(
    spark, tmp_path, log, run
):
    collection = document_collection(spark, str(tmp_path / "out"))
    existing_document = ("a", "public", 20250301000000, "m", 0.0, 55.0, None, at(0))
    collection.write(
        create_literal_table(spark, [existing_document], schemas.DOCUMENTS)
    )
    for value in (1, 3):
        append_readings(log, (5, "m", value), (65, "m", 10 * value))
        publish_minute_means(
            read_message_stream(spark, str(log)), collection, run
        ).awaitTermination()
    assert_rows(
        collection.read().drop("doc_id"),
        [
            ("public", 20250301000000, "m", 2.0, 55.0, None, at(0)),
            (None, 20250301000100, "m", 20.0, None, None, None),
        ],
    )


def test_residual_report_is_unaffected_by_batching_or_crashes(
    spark, tmp_path, awkward_dir, run
):
    def start_query(sink):
        return monitor_vibration(
            telemetry.read_telemetry_stream(spark, str(tmp_path / "in")),
            model_path,
            sink,
            run,
        )

    model_path = str(tmp_path / "model")
    single_batch_df = stored_model_monitoring(spark, awkward_dir, model_path)
    report = open_residual_report(spark, str(tmp_path / "out"))
    run_with_simulated_crash(write_csv_in_batches(tmp_path / "in"), start_query, report)
    assert_rows(report.read().select(single_batch_df.columns), single_batch_df)


def test_view_with_processing_time_trigger_writes_only_changed_rows(spark, log, run):
    append_readings(log, (0, "a", 1), (0, "b", 5))
    sink = RecordingSink()
    query = views.MEASURE_TOTALS.keep_current(
        read_message_stream(spark, str(log)), sink, run.checkpoint, "1 second"
    )
    try:
        query.processAllAvailable()
        append_readings(log, (1, "a", 3))
        query.processAllAvailable()
    finally:
        query.stop()
    assert [len(rows) for rows in sink.writes] == [2, 1]
    assert sink.writes[1] == [("a", "temperature", 2, 2.0, 1.0, 3.0)]


@pytest.fixture
def sessions_after(spark, tmp_path, log, run):
    view = views.ACTIVITY_SESSIONS
    table = view.table(spark, str(tmp_path / "out"))

    def process_batch(*readings):
        append_readings(log, *readings)
        view.keep_current(
            read_message_stream(spark, str(log)), table, run.checkpoint, every=None
        ).awaitTermination()
        return view.read(table)

    return process_batch


def test_sessions_span_midnight_and_include_late_messages(sessions_after):
    day = 86400
    sessions_after(
        *((second, "m", 1) for second in range(day - 60, 2 * day + 1, 60)),
        (day - 60.5, "n", 1),
    )
    assert_rows(
        sessions_after((day + 90, "m", 1), (day + 9000, "m", 1), (day, "n", 1)),
        [
            ("m", at(day - 60), at(2 * day), 1444),
            ("n", at(day - 60.5), at(day - 60.5), 1),
            ("n", at(day), at(day), 1),
        ],
    )


def test_late_message_merges_two_sessions(sessions_after):
    assert (
        sessions_after((10, "m", 1), (130, "m", 1), (190.000001, "m", 1)).count() == 3
    )
    assert_rows(
        sessions_after((70, "m", 1)),
        [("m", at(10), at(130), 3), ("m", at(190.000001), at(190.000001), 1)],
    )


def test_closed_windows_are_emitted_once_and_evicted_from_state(spark, log, run):
    minute_averages = aggregates.closed_window_averages(
        decode_readings(read_message_stream(spark, str(log)))
    )

    def process_batch(*readings):
        append_readings(log, *readings)
        sink = RecordingSink()
        query = run.into(minute_averages, sink)
        query.awaitTermination()
        return [
            row for rows in sink.writes for row in rows
        ], query.lastProgress.stateOperators[0].numRowsTotal

    assert process_batch((10, "m", 1), (179.999, "other", 0)) == ([], 2)
    assert process_batch((59, "m", 3), (180, "other", 0)) == (
        [("m", at(0), at(60), 2, 2.0)],
        2,
    )
    assert process_batch((30, "m", 99), (60, "m", 7)) == ([], 3)
    assert process_batch((240, "other", 0)) == ([("m", at(60), at(120), 1, 7.0)], 3)


def test_deduplicates_across_restarts_and_checkpoint_loss(
    spark, tmp_path, log, run, expected
):
    archive = DailyArchive(
        spark, str(tmp_path / "out"), ingest.UNIQUE_READING_SCHEMA, hourly=True
    )
    messages = read_message_stream(spark, str(log))
    for _ in write_table_in_batches(tmp_path, "sensor_messages"):
        ingest.ingest_deduplicated(messages, archive, run).awaitTermination()
    ingest.ingest_deduplicated(
        messages, archive, Run(str(tmp_path / "again"))
    ).awaitTermination()
    assert_rows(
        archive.read().drop("date", "hour"), expected("stream_deduplicate_readings")
    )


def test_deduplication_prunes_hour_partitions_outside_batch(spark, tmp_path, log, run):
    archive = DailyArchive(
        spark, str(tmp_path / "out"), ingest.UNIQUE_READING_SCHEMA, hourly=True
    )
    append_readings(log, (0, "m", 1), (3600, "m", 2))
    ingest.ingest_deduplicated(
        read_message_stream(spark, str(log)), archive, run
    ).awaitTermination()
    # Add a corrupt file that would fail the query if its partition were scanned.
    (tmp_path / "out/date=2025-03-01/hour=0/part-broken.parquet").write_text(
        "not Parquet"
    )
    append_readings(log, (3600, "m", 2), (3601, "m", 3))
    ingest.ingest_deduplicated(
        read_message_stream(spark, str(log)), archive, run
    ).awaitTermination()
    assert_rows(archive.read().filter("hour = 1").select("value"), [(2.0,), (3.0,)])


def test_watermark_alone_drops_no_rows(spark, tmp_path, log, run, expected):
    table = AppendTable(spark, str(tmp_path / "out"))
    readings = aggregates.with_second_watermark(
        decode_readings(read_message_stream(spark, str(log), ["topic-machine1"]))
    )
    assert readings.schema["timestamp_update"].metadata == {
        "spark.watermarkDelayMs": 60_000
    }
    for _ in write_table_in_batches(tmp_path, "sensor_messages"):
        run.into(readings, table).awaitTermination()
    assert_rows(table.read(), expected("watermarked_readings"))


def test_writes_one_profile_snapshot_per_batch(spark, tmp_path, run, expected):
    def start_query(sink):
        return telemetry.store_running_profiles(
            telemetry.read_telemetry_stream(spark, str(tmp_path / "in")), sink, run
        )

    snapshots = AppendTable(spark, str(tmp_path / "out"))
    run_with_simulated_crash(
        write_csv_in_batches(tmp_path / "in"), start_query, snapshots
    )
    assert_rows(
        snapshots.read().filter("machine_id = 'm-1'").select("batch_id"),
        [(0,), (1,), (2,)],
    )
    assert_rows(
        snapshots.read_last_write().drop("batch_id"),
        expected("running_telemetry_profile"),
    )


def test_refreshed_statistics_count_each_file_once(
    spark, tmp_path, awkward_dir, run, expected
):
    class CrashOnceTable(SnapshotTable):
        crashed = False

        def write(self, df, token=None):
            super().write(df, token)
            if token and not self.crashed:
                self.crashed = True
                raise OSError("cut off after the write")

    def refresh():
        stream_df = telemetry.read_telemetry_stream(spark, str(tmp_path / "in"))
        telemetry.refresh_statistics(stream_df, summary, run).awaitTermination()

    summary = CrashOnceTable(spark, str(tmp_path / "out"))
    summary.write(moments.summarize(read_table(spark, awkward_dir, "telemetry")))
    for batch_id in write_csv_in_batches(tmp_path / "in"):
        if batch_id == 0:
            pytest.raises(StreamingQueryException, refresh)
        refresh()
    refresh()
    assert_rows(
        moments.summary_to_statistics(summary.read()),
        expected("incremental_stats_refresh"),
    )


def test_alerts_are_raised_once(spark, tmp_path, awkward_dir, run, expected):
    def start_query(sink):
        lines = stream_table(spark, str(tmp_path), "telemetry_lines")
        return telemetry.raise_range_alerts(
            lines, read_table(spark, awkward_dir, "telemetry"), sink, run
        )

    alerts = AppendTable(spark, str(tmp_path / "out"))
    run_with_simulated_crash(
        write_table_in_batches(tmp_path, "telemetry_lines"), start_query, alerts
    )
    assert_rows(alerts.read(), expected("stream_range_alerts"))


def test_line_stream_splits_on_cr_lf_and_crlf(spark, log, run):
    (log / "feed.txt").write_bytes(" a \r\nb\rc\n\né,\n".encode())
    sink = RecordingSink()
    run.into(line_stream(spark, str(log)), sink).awaitTermination()
    assert_rows(sink.writes[0], [(" a ",), ("b",), ("c",), ("",), ("é,",)])


def test_console_prints_entire_batch(spark, log, run, capsys):
    append_readings(log, *((n, "printed-machine", n) for n in range(50)))
    ingest.ingest_topics(
        read_message_stream(spark, str(log)), Console(), run
    ).awaitTermination()
    _, *lines = capsys.readouterr().out.splitlines()
    assert [json.loads(line)["temperature"] for line in lines] == list(range(50))


@pytest.mark.parametrize(("mode", "rows"), [("complete", 1), ("append", 30)])
def test_preview_respects_output_mode(spark, tmp_path, log, capsys, mode, rows):
    append_readings(log, *((n, "m", n) for n in range(30)))
    assert console_stream_preview(spark, str(tmp_path), mode).count() == rows
    assert capsys.readouterr().out.count("topic-machine1") == rows


def test_console_limits_printed_rows_and_forwards_entire_batch(spark, log, run, capsys):
    append_readings(log, *((n, "printed-machine", n) for n in range(5)))
    sink = RecordingSink()
    ingest.ingest_topics(
        read_message_stream(spark, str(log)), Console(max_rows=2, then=sink), run
    ).awaitTermination()
    output = capsys.readouterr().out
    assert "5 rows" in output and output.count("printed-machine") == 2
    assert len(sink.writes[0]) == 5


def test_starting_stream_preserves_session_config(spark, log, run):
    original_conf = spark.conf.getAll
    run.into(line_stream(spark, str(log)), RecordingSink()).awaitTermination()
    assert spark.conf.getAll == original_conf

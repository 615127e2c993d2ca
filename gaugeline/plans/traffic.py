"""Queries that audit the broker's message log."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import sketches, traffic
from gaugeline.operators.decoding import decode_readings
from gaugeline.plant import ANY_TOPIC_FEED, TEMPERATURE_FEED
from gaugeline.sources.streams import filter_topics
from gaugeline.sources.tables import read_table


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput in messages/s and MiB/s per topic and minute."""
    return traffic.compute_throughput(read_table(spark, data_dir, "sensor_messages"))


def late_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order temperature readings per machine."""
    messages = read_table(spark, data_dir, "sensor_messages", spread=True)
    return traffic.compute_lateness(
        filter_topics(messages, patterns=[TEMPERATURE_FEED.pattern])
    )


def device_clock_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each device's clock ran ahead, had been reset or had only whole-second precision."""
    messages = read_table(spark, data_dir, "sensor_messages", spread=True)
    return traffic.compute_clock_health(decode_readings(messages, [ANY_TOPIC_FEED]))


def message_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lost messages, resends and restarts per device using the message counters."""
    return traffic.count_message_losses(
        read_table(spark, data_dir, "csv_messages", spread=True)
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail device-to-broker latency per topic and hour."""
    messages = read_table(spark, data_dir, "sensor_messages", spread=True)
    return sketches.compute_latency_percentiles(
        decode_readings(messages, [ANY_TOPIC_FEED])
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that send at least 1% of all messages."""
    messages = read_table(spark, data_dir, "sensor_messages", spread=True)
    return sketches.find_heavy_hitters(decode_readings(messages, [ANY_TOPIC_FEED]))

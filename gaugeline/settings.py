"""Library settings, read from the Spark session config so they can be set cluster-wide."""

import re

from pyspark.sql import SparkSession

# A key with at most this many rows is never split across tasks.
HOT_KEY_ROWS = "spark.gaugeline.hotKeyRows"
# Size limit for broadcasting a per-key lookup table.
BROADCAST_BYTES = "spark.gaugeline.broadcastBytes"
# Overrides ``state_partitions``.
STATE_PARTITIONS = "spark.gaugeline.statePartitions"
# Directory where named queries persist their models, rejected records and other side outputs.
OUTPUT_DIR = "spark.gaugeline.keepDir"

_DEFAULTS = {HOT_KEY_ROWS: 50_000, BROADCAST_BYTES: 64 * 1024 * 1024}
_INPUT_BYTES_PER_STORE = 4 * 1024 * 1024


def threshold(spark: SparkSession, key: str) -> int:
    """Return the configured value of a threshold, or its default if unset."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution (AQE) coalesces small ones."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def state_partitions(spark: SparkSession, input_bytes: int | None = None) -> int:
    """Return the number of state store partitions for a new stream. It cannot be changed later.

    State partitions are checkpointed after every micro-batch and never coalesced, so local mode
    uses one per core. A cluster may still scale out, so it uses at least its shuffle partition count.
    If the total input size is known, as in a replay, the count is capped based on ``input_bytes``.
    """
    sc = spark.sparkContext
    is_local = re.fullmatch(r"local(\[.*\])?", sc.master)
    num_partitions = (
        sc.defaultParallelism
        if is_local
        else max(sc.defaultParallelism, shuffle_partitions(spark))
    )
    if input_bytes is not None:
        num_partitions = min(num_partitions, 2 + input_bytes // _INPUT_BYTES_PER_STORE)
    return int(spark.conf.get(STATE_PARTITIONS, str(num_partitions)))

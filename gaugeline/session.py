"""SparkSession setup for the CLI and scripts."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    name: str = "gaugeline",
    master: str | None = None,
    packages: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession.

    ``packages`` are the Maven coordinates of the connectors that the job needs. Leave
    ``master`` unset under ``spark-submit``. The library works with any session, regardless
    of its time zone or ANSI mode.
    """
    conf = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
    if master:
        conf["spark.master"] = master
    if packages:
        conf["spark.jars.packages"] = ",".join(packages)
    return (
        SparkSession.builder.appName(name)
        .config(map={**conf, **(options or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

"""Spark session creation and configuration.

Results do not depend on the session's time zone or ANSI mode, and jobs apply the few settings they
need themselves, so the library runs on any classic session.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming and iterative jobs repeat the same plans. These let them reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of each column expression costs several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "reelpulse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session in UTC. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession,
    required: Mapping[str, str],
    preferred: Mapping[str, str] | None = None,
) -> Iterator[None]:
    """Temporarily override session settings. `preferred` values apply only to unset keys."""
    original = {
        key: spark.conf.get(key, None) for key in {**(preferred or {}), **required}
    }
    overrides = {
        key: value for key, value in (preferred or {}).items() if original[key] is None
    }
    overrides.update(required)
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in overrides:
            if original[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original[key])

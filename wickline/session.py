"""A SparkSession tuned for these jobs. Results do not depend on this configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from wickline.operators.segments import DEFAULT_SEGMENT_ROWS

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Spark renders the plan for the event log at every adaptive query execution (AQE) step.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Unlike INT96, microsecond timestamps have statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A window partition is at most one segment, which is small enough to buffer in memory.
    "spark.sql.windowExec.buffer.in.memory.threshold": str(DEFAULT_SEGMENT_ROWS),
    # Avoid recompilation: a micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "wickline", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying `overrides` on top of `SESSION_DEFAULTS`."""
    conf = {**SESSION_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()

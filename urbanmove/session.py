"""A SparkSession configured for these jobs.

Clusters normally provide their own session; this helper is for command-line
runs, notebooks and tests. Settings that matter at scale:

* adaptive execution re-plans joins and partition counts from measured sizes
  and splits skewed join partitions;
* the UI stays off for batch runs;
* the session time zone is UTC so that zone-less timestamps print as stored;
* checkpoint files are removed once the data they hold is no longer referenced.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "urbanmove", conf: dict | None = None) -> SparkSession:
    """Get or create a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()

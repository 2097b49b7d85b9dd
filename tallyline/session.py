"""SparkSession configuration for the CLI."""

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.app.name": "tallyline",
    "spark.ui.enabled": "false",
    # Streams reuse more generated classes than the default cache holds; avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default encoding has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams retain state to handle late data, so the state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Build a session, applying recommended settings unless the cluster or ``overrides`` set them.

    These settings do not affect query results.
    """
    spark = SparkSession.builder.config(
        map=STARTUP_SETTINGS | (overrides or {})
    ).getOrCreate()
    for key, value in SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark

"""SparkSession setup for the CLI. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that Spark reads only at startup.
STARTUP_SETTINGS = {
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs rerun the same plans; the default caches only 100 compiled stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or spark-submit.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming state off the executors' heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "jobtrail", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the defaults above. Values in ``settings`` take highest precedence."""
    builder_settings = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=builder_settings)
        .getOrCreate()
    )
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark

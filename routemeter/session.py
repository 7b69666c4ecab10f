"""A Spark session configured for the adherence jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the plans are designed for: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, splits skewed join partitions,
# and reads Parquet in splits that fit executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.showConsoleProgress": "false",
    # Remove checkpoint files once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "routemeter",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings; ``conf`` overrides
    them (for example ``spark.checkpoint.dir`` naming the cluster's shared folder).

    ``shuffle_partitions`` sizes the first shuffle of the daily bases: about one
    partition per 128 MB of aggregated input, so partitions fit executor memory."""
    builder = SparkSession.builder.appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()

"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of each column costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Prevent AQE from coalescing a small write into one task that creates its files serially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Set master and resources via ``spark-submit`` or ``settings``."""
    conf = SparkConf().setAll(list({**SESSION_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.appName("barmill").config(conf=conf).getOrCreate()

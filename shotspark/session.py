"""SparkSession factory with default settings for the shotspark jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, in local mode if ``local_cores`` is given.

    Without ``local_cores``, the master and resources are left to ``spark-submit``. The jobs
    also run in an externally created session: none of these settings affects results.
    """
    builder = SparkSession.builder.appName("shotspark").config(map=DEFAULT_SETTINGS)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
        # Local files are cheap to open, and a small input should still keep all cores busy.
        builder = builder.config("spark.sql.files.openCostInBytes", "1m")
    return builder.config(map=dict(settings or {})).getOrCreate()

"""SparkSession setup for the CLI. Operators work with any session."""

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    app_name: str, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the Spark UI and progress bars disabled and checkpoint cleanup enabled.

    ``extra_conf`` takes precedence over settings passed to ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map=_DEFAULT_SPARK_CONF | (extra_conf or {})
    )
    spark = builder.getOrCreate()
    set_default_arrow_batch_size(spark)
    return spark


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB, unless a size is already configured.

    This bounds Python worker memory and lets the workers run concurrently with the JVM.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")

"""Session settings and the locations the jobs write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Session settings the jobs rely on: UTC so that NTZ arithmetic never meets a DST gap,
# adaptive execution for runtime re-planning (coalescing, skew splits), ANSI arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}

OUTPUT_DIR_KEY = "spark.rentwise.output.dir"
#: Most files that one micro-batch of a stream takes.
STREAM_FILES_KEY = "spark.rentwise.stream.files"
#: The time a run counts as "now", for example to close old sessions or to find future dates.
AS_OF_KEY = "spark.rentwise.as.of"


def build_session(master: str | None = None, app_name: str = "rentwise", **conf: str) -> SparkSession:
    """Create or return a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_dir(spark: SparkSession) -> str:
    """Root folder of published tables and reports.

    ``spark.rentwise.output.dir`` when set, else the session's warehouse folder, so that on a
    cluster the output lands in the shared warehouse storage.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    return f"{output_dir(spark)}/{name}"


def report_path(spark: SparkSession, name: str) -> str:
    return f"{output_dir(spark)}/reports/{name}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, taken from ``spark.checkpoint.dir``.

    A local session that names none uses a folder beside the published tables; a cluster must
    name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    chosen = configured or f"{output_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(chosen)
    return sc.getCheckpointDir() or chosen


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Checkpoint location of one streaming query, under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}"

"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every session of this library wants: adaptive execution for runtime
# re-planning and skew handling, UTC for anything zone-aware, Arrow for the few
# Python steps, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "lotwise") -> SparkSession:
    """Build (or reuse) a local session configured for this library."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", os.environ.get("LOTWISE_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session that
    has none gets a fresh private folder, which is then registered as the
    session's checkpoint folder so that later calls agree.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if conf_dir:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lotwise-"))
    return sc.getCheckpointDir().rstrip("/")


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps neither
    recompute it nor depend on the executor that made it."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def by_shuffle(df: DataFrame) -> DataFrame:
    """``df`` to be joined by moving its rows between executors.

    For tables that grow with the data: a broadcast gathers the whole table in Spark's
    driver, and takes many times the size of the compressed files it is chosen by.
    """
    return df.hint("merge")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder for one run's output."""
    import uuid

    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"

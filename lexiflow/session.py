"""Spark session set-up and the shared working folder used for checkpoints and job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "lexiflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for.

    Adaptive query execution stays on so that shuffle partitions coalesce and
    skewed join partitions (a hot word such as a frequent article) are split at
    run time. Shuffles have as many partitions as the cluster's own setting says
    unless ``shuffle_partitions`` is given. Time zone is pinned to UTC so that printed timestamps match the data.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    value = sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not value:
        value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not value:
        value = sc.getCheckpointDir()
    return value or None


def work_root(spark: SparkSession) -> str:
    """Folder for checkpoints, stream state and job outputs.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``;
    the job refuses to run without it. Only a local-mode session (tests, a
    laptop) without that setting gets a fresh temporary folder of its own.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="lexiflow-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under :func:`work_root` for one run of one job."""
    return f"{work_root(spark)}/lexiflow/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a folder of its own and read back, for results that a job reads more than once."""
    folder = new_work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)

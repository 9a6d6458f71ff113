"""Spark session helpers and the shared folder that writing jobs use."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings that suit every job here: adaptive execution re-plans joins and
# shuffle sizes at run time and splits skewed join partitions; UTC keeps date
# arithmetic on timestamps independent of the machine's zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "profitmart",
    shuffle_partitions: int = 8,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs and checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``. When that is
    unset, a local session uses the SQL warehouse folder; on a cluster that may
    be a different disk on each machine, so the job stops with an error.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    base = base.rstrip("/")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base + "/rdd-checkpoints")
    return base


def job_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for one job's outputs under :func:`shared_dir`."""
    return "/".join([shared_dir(spark), "profitmart", *parts])


def output_root(spark: SparkSession, source_dir: str) -> str:
    """Folder for the tables a job builds from ``source_dir``.

    One folder per input folder, under :func:`job_dir`: a readable name and a
    hash of the full path, so runs over different inputs never meet.
    """
    source_dir = source_dir.rstrip("/")
    name = "".join(ch if ch.isalnum() else "_" for ch in source_dir.rsplit("/", 1)[-1])
    return job_dir(spark, "out", f"{name}-{hashlib.sha256(source_dir.encode()).hexdigest()[:16]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))

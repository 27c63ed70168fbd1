"""Session helpers: a local session for development, and the shared work folder.

On a cluster the caller owns the session.  Intermediate tables, checkpoints and
job outputs go below the folder named by ``spark.checkpoint.dir`` (a shared file
system path visible to every executor); only a local session gets a private
scratch folder when that setting is missing.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "spark.lexigraph.outputRoot"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "lexigraph",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session tuned for small dumps: AQE on, no UI, few shuffle partitions."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``.  A local session without one gets a fresh
    private folder; a cluster session without one is an error, since executors
    cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running lexicon jobs"
            )
        configured = tempfile.mkdtemp(prefix="lexigraph-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Where jobs write their outputs: ``spark.lexigraph.outputRoot`` when set,
    else a folder below the shared checkpoint folder."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root
    root = os.path.join(shared_dir(spark), "lexigraph-output")
    spark.conf.set(OUTPUT_ROOT_CONF, root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared folder for one run's tables."""
    return os.path.join(shared_dir(spark), "work", f"{name}-{uuid.uuid4().hex[:12]}")

"""Session construction and shared work locations.

Jobs that persist intermediate results (tables, models, stream checkpoints)
put them under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is read from the session; a local session built here sets one
only when none is configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(
    cores: int = 8,
    shuffle_partitions: int | None = None,
    app_name: str = "tabulant",
    scratch_dir: str | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """Build (or reuse) a local-mode session for tests and single-node runs.

    Adaptive execution stays on so joins fall back to broadcast only when the
    runtime size of a side is below the threshold, and skewed partitions are
    split. The web UI is disabled. A scratch folder is created for the
    warehouse and the checkpoint folder only when the caller gives none and
    the session has none configured.
    """
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    existing = SparkSession.getActiveSession()
    if existing is None:
        scratch = scratch_dir or tempfile.mkdtemp(prefix="tabulant-")
        builder = builder.config(
            "spark.sql.warehouse.dir", os.path.join(scratch, "warehouse")
        )
        spark = builder.getOrCreate()
        if not _configured_checkpoint(spark):
            spark.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
            spark.conf.set(CHECKPOINT_CONF, os.path.join(scratch, "checkpoints"))
    else:
        spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_checkpoint(spark: SparkSession) -> str | None:
    try:
        value = spark.conf.get(CHECKPOINT_CONF, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data of this session.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder); when
    neither is configured it falls back to a folder inside the catalog
    warehouse, which a cluster places on shared storage as well.
    """
    root = _configured_checkpoint(spark)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_work"
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the work root for one run of one job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"

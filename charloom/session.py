"""Session helpers: a local session for scripts and tests, and the shared
scratch folder jobs use to cut lineage or stage intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "charloom",
                  extra: dict | None = None) -> SparkSession:
    """A local[cores] session with the settings the jobs assume: UTC session time,
    AQE on, Arrow on, one BLAS thread per Python worker, the web UI off. On a
    cluster set the same `spark.executorEnv.*_NUM_THREADS` values."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        # Tasks already run one per core: NumPy's BLAS must not start its
        # own threads in every Python worker.
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
        .config("spark.executorEnv.MKL_NUM_THREADS", "1")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir).

    Jobs never invent a machine-local folder: on a cluster every executor must
    see what another one wrote, so the folder has to come from the session."""
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can "
                "reach (for example on the cluster's shared file system)")
        # A single-machine session: every task sees the same local disk.
        path = tempfile.mkdtemp(prefix="charloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared scratch root for one job run."""
    return f"{scratch_root(spark)}/charloom-{label}-{uuid.uuid4().hex[:12]}"

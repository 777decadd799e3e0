"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(
    app_name: str = "fracstat",
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Build (or reuse) a local session tuned for small data and tests.

    On a cluster, build the session with the cluster's own settings instead;
    the library reads everything it needs from the session it is given.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their state, checkpoints and intermediate tables below it, so
    every executor (and a restarted driver) sees the same files. The setting
    is read from the session; only a local-mode session without it gets a
    fresh temporary folder, since there every executor shares the machine.
    The folder is also made the SparkContext's checkpoint folder, so that
    ``DataFrame.checkpoint()`` writes there.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; name a shared folder for job state")
        path = tempfile.mkdtemp(prefix="fracstat-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """A folder for one job below the shared folder.

    ``fresh=True`` gives a new, unique folder (for one-off runs); otherwise
    the folder is stable across runs so that restarts find their progress.
    """
    base = shared_dir(spark).rstrip("/")
    name = f"{job}-{uuid.uuid4().hex[:12]}" if fresh else job
    return f"{base}/fracstat/{name}"

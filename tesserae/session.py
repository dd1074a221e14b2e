"""Session helpers: builder defaults for local runs and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tesserae") -> SparkSession:
    """A local session with the settings the jobs are written for (AQE on, UTC, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one.  Only a local-mode session
    without that setting gets a fresh temporary folder of its own; a cluster session
    without it is an error, because a machine-local folder would not survive an
    executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
        configured = tempfile.mkdtemp(prefix="tesserae-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint root for a written table."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


_WRITTEN: set[str] = set()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used between rounds of iterative operators: the returned frame's plan is a plain
    scan, so plans (and the optimizer's work on them) stay small however many rounds
    run, and a lost executor recomputes from the last written round, not from the
    original inputs.
    """
    path = scratch_path(df.sparkSession, "round")
    df.write.mode("errorifexists").parquet(path)
    _WRITTEN.add(path)
    out = df.sparkSession.read.parquet(path)
    out._round_path = path
    return out


def release(df: DataFrame) -> None:
    """Delete the table behind ``df`` if :func:`cut_lineage` wrote it in this process.

    Iterative operators call this on a round's table once the next round has been
    written, so disk use stays at a few rounds.  Frames read from anywhere else are
    never touched.
    """
    path = getattr(df, "_round_path", None)
    if path is None or path not in _WRITTEN:
        return
    jvm = df.sparkSession.sparkContext._jvm
    conf = df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(conf).delete(hpath, True)
    _WRITTEN.discard(path)

"""Session set-up and the shared working folder for staged tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "varloom",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir``. A local session without one gets a
    fresh folder of its own; a cluster session without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        root = tempfile.mkdtemp(prefix="varloom-checkpoints-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running varloom jobs")


#: Folders that this process has named and may remove again.
_own_folders: set[str] = set()


def new_folder(parent: str, name: str) -> str:
    """The path of a fresh, unique folder in ``parent``, which the caller makes by writing to it."""
    path = f"{parent.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    _own_folders.add(path)
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's tables."""
    return new_folder(f"{checkpoint_root(spark)}/varloom", name)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`new_folder` named in this process, once nothing reads it any more."""
    if path not in _own_folders:
        raise ValueError(f"{path} was not made by this run")
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
    _own_folders.discard(path)


def staged(rows: DataFrame, path: str) -> DataFrame:
    """The same rows, written to ``path`` once and read back.

    What reads them doesn't depend on how they were made, so a lost executor costs no
    earlier step again. A reliable checkpoint would do the same but make the rows twice.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

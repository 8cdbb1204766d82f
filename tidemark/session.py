"""Session helpers: shared work folders, temporary conf changes, bounded driver reads."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every job that has to write intermediate state (staging, tables, checkpoints,
    streaming progress) writes below this folder, so that the data survives the loss
    of any executor and is visible to all of them. The setting is read from the
    session. Only a local-mode session without the setting gets a fresh folder of
    its own; on a cluster the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        # In local mode every task runs on this machine, so a local folder is shared.
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set(CHECKPOINT_CONF, root)
    # checkpoint() needs the SparkContext to know the folder as well.
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable, eager checkpoint into the shared checkpoint folder (cuts the lineage,
    survives lost executors)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tidemark/{purpose}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def conf_override(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set session confs for the duration of a block and restore them afterwards.

    A setting that was unset before is unset again afterwards, so callers find the
    session exactly as they left it.
    """
    saved: dict[str, str | None] = {}
    for key, value in settings.items():
        saved[key] = spark.conf.get(key, None)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, old in saved.items():
            if old is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old)


def bounded_rows(df: DataFrame, cap: int, what: str) -> list:
    """Collect a small configuration table, refusing it when it exceeds ``cap`` rows.

    Used only for metadata (schema registries, watch lists, stored placements) whose
    size is independent of the data volume; the cap makes that assumption explicit.
    """
    rows = df.limit(cap + 1).collect()
    if len(rows) > cap:
        raise ValueError(f"{what} has more than {cap} rows; refusing to bring it to the driver")
    return rows


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a job has written ``path`` to its end."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has made in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)

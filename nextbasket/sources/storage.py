"""Shared folders for job outputs, checkpoints and intermediate tables.

Jobs never write to a machine-local temporary folder: every output lands under
a folder the caller names, or else under the session's shared checkpoint
folder (``spark.checkpoint.dir``), which a cluster points at shared storage.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "nextbasket.output.dir"
# Settings while rows are stored. They are read from their files from then on, so the
# shuffles behind them would only fill the disks; and Python functions get long texts
# in small batches, of which executors hold several copies.
WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}

# For each session with writes under way, their number and its own values of these settings.
_writes: WeakKeyDictionary[SparkSession, tuple[int, dict[str, str | None]]] = WeakKeyDictionary()
_lock = threading.Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from the context, else from ``spark.checkpoint.dir``. A session in
    local mode (one machine, so every executor sees the same disk) without
    either gets a fresh folder of its own; on a cluster a missing setting is
    an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
        if not root and sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="nextbasket-")
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or "
            f"{OUTPUT_CONF}) to a folder every executor can reach")
    return root


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``nextbasket.output.dir`` or the checkpoint folder."""
    root = spark.conf.get(OUTPUT_CONF, None)
    return root.rstrip("/") if root else checkpoint_root(spark).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def storing(spark: SparkSession) -> Iterator[None]:
    """Set ``WRITE_CONF`` inside; the session's own values come back after the last of several writes at once."""
    with _lock:
        n, before = _writes.get(spark, (0, {}))
        if not n:
            before = {key: spark.conf.get(key, None) for key in WRITE_CONF}
            for key, value in WRITE_CONF.items():
                spark.conf.set(key, value)
        _writes[spark] = n + 1, before
    try:
        yield
    finally:
        with _lock:
            n, before = _writes.pop(spark)
            if n > 1:
                _writes[spark] = n - 1, before
            else:
                for key, value in before.items():
                    spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, keep its rows in the shared folder and return a DataFrame that reads them.

    The rows are stored as Parquet: packed by column, they take a small part of
    the space of an RDD checkpoint, and later steps read only the columns they use.
    """
    path = run_folder(df.sparkSession, "rows")
    with storing(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads it back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with storing(df.sparkSession):
        writer.parquet(path)
    return df.sparkSession.read.parquet(path)

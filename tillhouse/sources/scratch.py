"""Scratch folders on storage shared by all executors.

Intermediate results are written to shared storage instead of being kept on executors, so that
results with truncated lineage survive executor loss.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import join_path, resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class ScratchFolder:
    """A uniquely named folder created by this run. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._spark = spark
        self.path = join_path(parent, f"{label}-{uuid.uuid4().hex}")
        file_system, hadoop_path = resolve_hadoop_path(spark, self.path)
        file_system.mkdirs(hadoop_path)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(f"file:{temp_folder}")
    return sc.getCheckpointDir()


def create_output_folder(spark: SparkSession, label: str) -> str:
    """Create a unique shared folder for output that must outlive the call because it is read lazily."""
    return ScratchFolder(spark, get_checkpoint_folder(spark), label).path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique shared folder and delete it on exit."""
    folder = ScratchFolder(spark, get_checkpoint_folder(spark), label)
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(rows: DataFrame, folder: str) -> DataFrame:
    """Write `rows` under `folder` and read them back to truncate lineage and get accurate size statistics."""
    path = join_path(folder, uuid.uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

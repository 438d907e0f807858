"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Mapping
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from playledger.session import run_concurrently, is_single_machine

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one on a single machine."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="playledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


class _TempFolder:
    """A randomly named directory. It is private to this process, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent}/playledger-{uuid.uuid4().hex}"
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def remove(self) -> None:
        # Cleanup must not fail a successful job or mask the error of a failed one.
        with suppress(Py4JError, ConnectionError):
            self._fs.delete(self._path, True)


_process_temp_folders: dict[str, _TempFolder] = {}


def allocate_temp_folder(spark: SparkSession) -> str:
    """Return an unused path under the scratch root that is cleaned up when the process exits."""
    scratch_root = get_scratch_root(spark)
    if scratch_root not in _process_temp_folders:
        temp_dir = _process_temp_folders[scratch_root] = _TempFolder(
            spark, scratch_root
        )
        atexit.register(temp_dir.remove)
    return f"{_process_temp_folders[scratch_root].location}/{uuid.uuid4().hex}"


class ScratchSpace:
    """A temporary directory for one job's intermediate tables, deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = _TempFolder(spark, get_scratch_root(spark))

    def materialize(
        self, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Materialize ``rows`` like the module-level ``materialize``, but scoped to this job."""
        location = f"{self._folder.location}/{uuid.uuid4().hex}"
        rows.write.parquet(location, partitionBy=partition_by)
        return self.spark.read.schema(rows.schema).parquet(location)

    def materialize_all(
        self, tables: Mapping[str, DataFrame], partition_by: str | None = None
    ) -> dict[str, DataFrame]:
        """Materialize several tables concurrently."""
        return run_concurrently(
            self.spark,
            lambda name: self.materialize(tables[name], partition_by),
            tables,
        )

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet under the scratch root and read it back, so it is computed once.

    This truncates the lineage and gives downstream joins accurate size statistics.
    """
    location = allocate_temp_folder(rows.sparkSession)
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)

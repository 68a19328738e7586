"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardbook.sources.folders import Folder, OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PROCESS_ID = uuid.uuid4()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Return a unique scratch folder that is accessible to all executors and survives executor loss."""
    return OwnedFolder(_get_app_scratch_root(spark), purpose)


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete all of this application's scratch data. Call only after all results have been read."""
    _get_app_scratch_root(spark).discard()


def _get_app_scratch_root(spark: SparkSession) -> OwnedFolder:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardbook-"))
        root = sc.getCheckpointDir()
    return OwnedFolder(Folder(spark, root), "wardbook", _PROCESS_ID)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, which avoids recomputation and truncates lineage."""
    return _stored(rows, create_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch data when the block exits."""
    folder = create_scratch_folder(rows.sparkSession, purpose)
    try:
        yield _stored(rows, folder)
    finally:
        folder.discard()


class IterationCheckpointer:
    """Checkpoints an iterative computation, storing at most two iterations at a time."""

    def __init__(self) -> None:
        self._latest: dict[str, OwnedFolder] = {}

    def store(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Materialize ``rows``, then delete the previous checkpoint for ``purpose``, invalidating its DataFrame."""
        folder = create_scratch_folder(rows.sparkSession, purpose)
        checkpoint_df = _stored(rows, folder)
        if purpose in self._latest:
            self._latest[purpose].discard()
        self._latest[purpose] = folder
        return checkpoint_df


def _stored(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)

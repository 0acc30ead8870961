"""Materialize intermediate results to shared storage so they survive executor loss.

Materializing also truncates lineage, freezes values that depend on partitioning, and gives the
planner accurate size statistics, so Spark broadcasts a result only if it is actually small.
"""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tiffin.storage.files import Folder, generate_unique_token

# Scratch folders, keyed by (application ID, checkpoint directory).
_app_folders: dict[tuple[str, str], Folder] = {}
_app_folders_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may go without one.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master == "local" or context.master.startswith("local["):
        return f"file://{tempfile.gettempdir()}"
    raise ValueError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the application's scratch folder, which is deleted on exit."""
    return f"{_get_app_folder(spark).location}/{purpose}-{generate_unique_token()}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch space and read them back. Files are kept until application exit."""
    return _write_and_read_back(rows, make_scratch_path(rows.sparkSession, purpose))


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the context exits."""
    with _get_app_folder(rows.sparkSession).temporary(purpose) as path:
        yield _write_and_read_back(rows, path)


class IterationCheckpointer(ExitStack):
    """Checkpoints each iteration of a loop, deleting each checkpoint once the next is written."""

    def advance(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Materialize ``rows``, then delete the previous checkpoint, which they may depend on."""
        with self.pop_all():
            return self.enter_context(materialized(rows, purpose))


def _get_app_folder(spark: SparkSession) -> Folder:
    app_id = spark.sparkContext.applicationId
    checkpoint_dir = get_checkpoint_dir(spark)
    with _app_folders_lock:
        if (app_id, checkpoint_dir) not in _app_folders:
            location = Folder(spark, checkpoint_dir).make_until_exit("tiffin")
            _app_folders[app_id, checkpoint_dir] = Folder(spark, location)
        return _app_folders[app_id, checkpoint_dir]


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

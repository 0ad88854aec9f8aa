"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage and survives executor loss. Unlike a checkpoint, it supports
column pruning and gives Spark accurate size statistics for join planning.

Each scratch directory gets a unique random name, and only these directories are ever deleted.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from policymart import storage

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(rows: DataFrame, label: str, dense: bool = False) -> DataFrame:
    """Write ``rows`` to a scratch directory (see `new_folder`) and read them back."""
    folder = new_folder(rows.sparkSession, label)
    write = storage.write_dense if dense else storage.write_table
    write(rows, folder, mode="append")
    materialized_df = storage.read_table(rows.sparkSession, folder, rows.schema)
    _folders[materialized_df] = folder
    return materialized_df


def replace_materialized(
    previous_df: DataFrame, rows: DataFrame, label: str
) -> DataFrame:
    """Materialize the next iteration of a loop, then delete the files behind ``previous_df``."""
    next_df = materialize(rows, label)
    file_system, folder = storage.hadoop_path(
        previous_df.sparkSession, _folders.pop(previous_df)
    )
    file_system.delete(folder, True)
    return next_df


def new_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory.

    It is deleted when the active `scratch_scope` exits, or at application exit if there is none.
    """
    path = storage.join_path(
        _get_checkpoint_dir(spark), f"policymart-{label}-{uuid.uuid4().hex}"
    )
    file_system, qualified_path = storage.hadoop_path(spark, path)
    file_system.mkdirs(qualified_path)
    if scope := _active_scope.get():
        scope.callback(file_system.delete, qualified_path, True)
    else:
        file_system.deleteOnExit(qualified_path)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit. Write out any results first."""
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="policymart-"))
    return sc.getCheckpointDir()

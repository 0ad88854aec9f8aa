"""Helpers for running NumPy kernels on size-bounded blocks inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextvars import Context
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from policymart import storage
from policymart.llm.ragged import batch_slices
from policymart.scratch import new_folder

BLOCK_BYTES = 8 * 1024 * 1024

_PACKAGE = Path(storage.__file__).parent
_ARCHIVE_NAME = "policymart-tasks.zip"
_SHIP_PACKAGE_LOCK = Lock()


def map_blocks(
    df: DataFrame,
    values: Column,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``kernel`` to blocks of ``values`` as an Arrow UDF, with one result per value.

    The values must be text (string or binary), or structs whose first field is text.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.field(0) if pa.types.is_struct(batch.type) else batch
            for block in block_slices(texts, block_bytes):
                yield kernel(batch[block])

    ship_package(df.sparkSession)
    return F.arrow_udf(apply_kernel, return_type)(values)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each partition, in blocks bounded by the first column's byte size."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return kernel(
            batch[block]
            for batch in batches
            for block in block_slices(batch[0], block_bytes)
        )

    ship_package(df.sparkSession)
    return df.mapInArrow(apply_kernel, schema)


def block_slices(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Yield slices of at most ``block_bytes``. An oversized text gets its own slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    for block in batch_slices(sizes, block_bytes):
        yield block
        # Workers are reused across tasks and would otherwise retain each kernel's peak memory.
        pa.default_memory_pool().release_unused()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors even if it is installed only on the driver."""
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if not _PACKAGE.is_dir() or any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
                )
        # Executors that start later fetch the archive too, so it must outlive any scratch scope.
        path = storage.join_path(
            Context().run(new_folder, spark, "code"), _ARCHIVE_NAME
        )
        storage.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(storage.hadoop_path(spark, path)[1].toString())

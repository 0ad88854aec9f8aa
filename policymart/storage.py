"""File and Parquet I/O through the Hadoop FileSystem API, supporting HDFS and object stores."""

import json
import re
from collections.abc import Sequence
from typing import Any, NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"


class ListedFile(NamedTuple):
    """A file's name, size in bytes and modification time in epoch milliseconds."""

    name: str
    size: int
    modified: int


def join_path(folder: str, *names: str) -> str:
    """Join ``folder`` and ``names`` into a path."""
    return "/".join([folder.rstrip("/"), *names])


def path_safe(identifier: str) -> str:
    """Validate and return an id for use as a path component, preventing path traversal."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", identifier):
        raise ValueError(
            f"{identifier!r} is not a valid id: use letters, digits, '.', '_' and '-'"
        )
    return identifier


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path``, since Spark readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and fully qualified Path for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(jvm_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, qualified_path = hadoop_path(spark, path)
    return file_system.exists(qualified_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    file_system, qualified_path = hadoop_path(spark, path)
    return file_system.isDirectory(qualified_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    file_system, qualified_path = hadoop_path(spark, path)
    file_system.createNewFile(qualified_path)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Serialize a small value to a JSON file."""
    write_bytes(spark, path, json.dumps(value).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file with ``content``."""
    file_system, qualified_path = hadoop_path(spark, path)
    stream = file_system.create(qualified_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value written by `write_json`. Return None if the file is missing or incomplete."""
    file_system, qualified_path = hadoop_path(spark, path)
    if not file_system.exists(qualified_path):
        return None
    stream = file_system.open(qualified_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def list_files(spark: SparkSession, folder: str, suffix: str) -> list[ListedFile]:
    """List the files directly in ``folder`` that end in ``suffix``, sorted by name.

    Hidden files are included.
    """
    file_system, dir_path = hadoop_path(spark, folder)
    statuses = (
        file_system.listStatus(dir_path) if file_system.isDirectory(dir_path) else []
    )
    named_statuses = ((status.getPath().getName(), status) for status in statuses)
    return sorted(
        ListedFile(name, status.getLen(), status.getModificationTime())
        for name, status in named_statuses
        if name.endswith(suffix) and status.isFile()
    )


def list_matching_names(spark: SparkSession, folder: str, glob: str) -> list[str]:
    """List the names of entries directly in ``folder`` that match ``glob``."""
    return sorted(path.getName() for path in _glob_paths(spark, folder, glob))


def list_subfolders_containing(
    spark: SparkSession, folder: str, glob: str
) -> list[str]:
    """List the names of immediate subdirectories of ``folder`` with an entry matching ``glob``."""
    return sorted(
        {path.getParent().getName() for path in _glob_paths(spark, folder, f"*/{glob}")}
    )


def find_folders_containing(spark: SparkSession, folder: str, glob: str) -> list[str]:
    """Return the parent directory paths of entries matching ``glob`` under ``folder``."""
    return sorted(
        {path.getParent().toString() for path in _glob_paths(spark, folder, glob)}
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the last write to ``path`` completed, based on its success marker."""
    return exists(spark, join_path(path, SUCCESS_MARKER))


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    compression: str | None = None,
) -> None:
    """Write a Parquet table with a success marker, even if the cluster disables markers."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.option("partitionOverwriteMode", "static")
    writer.parquet(
        path, mode=mode, partitionBy=list(partition_by) or None, compression=compression
    )


def write_dense(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write a table with Zstandard, which stores events in about two thirds of Snappy's space."""
    write_table(rows, path, partition_by, mode, compression="zstd")


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table written by `write_table`. Raise if it is missing or partially written."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"No completely written table at {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(escape_glob(path))


def file_stream(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Create a streaming reader for incoming files.

    By default, Spark skips files more than a week older than the newest one. Files moved into the
    directory keep their modification time, so ``maxFileAge`` is raised to avoid missing them.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def _glob_paths(spark: SparkSession, folder: str, glob: str) -> list[JavaObject]:
    file_system, pattern = hadoop_path(spark, join_path(escape_glob(folder), glob))
    return [status.getPath() for status in file_system.globStatus(pattern) or []]

"""Scan text files, including those with names that Spark cannot read directly.

Spark's file sources skip names starting with ``.`` or ``_``, and Hadoop treats a colon as a URI
scheme separator. These files are read in place through ViewFs, which mounts each one under a safe
alias. They are split across tasks like any other file.
"""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policymart import storage
from policymart.operators.frames import union_all

_UNSUPPORTED_NAME_PATTERN = re.compile(r"\A[._]|:")


def scan_files(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """Read the named files as ``line_text`` rows with source metadata.

    File names must have an extension. The metadata columns are ``file_name`` (decoded by
    `original_file_name`), ``file_modification_time``, the ``file_block_start`` of the line's
    split, and a ``scan_id`` that increments within each split.
    """
    unsupported_names = [
        name for name in names if _UNSUPPORTED_NAME_PATTERN.search(name)
    ]
    scan_dfs = (
        [_scan_by_alias(spark, folder, unsupported_names)] if unsupported_names else []
    )
    if supported_names := sorted(set(names).difference(unsupported_names)):
        paths = [
            storage.escape_glob(storage.join_path(folder, name))
            for name in supported_names
        ]
        scan_dfs.append(spark.read.text(paths, lineSep="\n"))
    metadata_cols = ("file_name", "file_block_start", "file_modification_time")
    return union_all(
        scan_df.select(
            *(f"_metadata.{name}" for name in metadata_cols),
            F.monotonically_increasing_id().alias("scan_id"),
            F.col("value").alias("line_text"),
        )
        for scan_df in scan_dfs
    )


def original_file_name() -> Column:
    """Decode a scanned ``file_name``, which is either a hex alias or percent-encoded."""
    name = F.col("file_name")
    # Spark does not encode "+", so escape it to keep url_decode from turning it into a space.
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("."), decoded).otherwise(F.unhex(name).cast("string"))


def _scan_by_alias(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    mount_table = f"input{uuid.uuid4().hex}"
    # Hadoop's checksummed local file system cannot open file names containing a colon.
    options = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem"}
    paths = []
    for name in names:
        alias = name.encode().hex()
        _, target = storage.hadoop_path(spark, storage.join_path(folder, name))
        options[f"fs.viewfs.mounttable.{mount_table}.link./{alias}"] = (
            target.toUri().toString()
        )
        paths.append(f"viewfs://{mount_table}/{alias}")
    return spark.read.options(**options).text(paths, lineSep="\n")

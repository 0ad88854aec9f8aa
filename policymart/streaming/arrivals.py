"""Track new files in an input directory through file notifications.

Spark's file stream source skips names that start with ``.`` or ``_`` and cannot number lines.
Instead, each new file is recorded once in a notification directory. The stream reads those
notifications, and each micro-batch reads the referenced files the same way a full load does.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from policymart import storage
from policymart.schemas import TEXT, schema
from policymart.sources.json_lines import INPUT_SUFFIX

_NOTIFICATION_SCHEMA = schema(source_file=TEXT)


@dataclass(frozen=True)
class FileArrivals:
    """Tracks files in ``input_dir`` by writing notifications to the ``notices`` directory."""

    spark: SparkSession
    input_dir: str
    notices: str
    files_per_batch: int

    def stream(self) -> DataFrame:
        """Stream each notification's ``source_file``, at most ``files_per_batch`` per batch."""
        storage.touch(self.spark, storage.join_path(self.notices, "_CREATED"))
        reader = storage.file_stream(self.spark, files_per_batch=1).schema(
            _NOTIFICATION_SCHEMA
        )
        return reader.parquet(storage.escape_glob(self.notices))

    def announce(self) -> None:
        """Write notifications for input files that have not been recorded yet."""
        file_names = [
            file.name
            for file in storage.list_files(self.spark, self.input_dir, INPUT_SUFFIX)
        ]
        listed_files = self.spark.createDataFrame(
            pa.table({"source_file": pa.array(file_names, pa.string())})
        )
        known_files = self.spark.read.schema(_NOTIFICATION_SCHEMA).parquet(
            storage.escape_glob(self.notices)
        )
        new_files = listed_files.join(known_files, "source_file", "anti")
        if not new_files.isEmpty():
            writer = new_files.repartition(1).sortWithinPartitions("source_file").write
            writer.option("maxRecordsPerFile", self.files_per_batch).parquet(
                self.notices, "append"
            )

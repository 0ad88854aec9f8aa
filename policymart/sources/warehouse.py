"""The output directory of a load: table paths, storage layout and SQL view names.

    staging/raw_events_<run id>.parquet       raw records read by a run
    staging/corrupt_lines_<run id>.parquet    lines from that run that are not JSON objects
    staging/run_<run id>.json                 the run's input files and completion status
    warehouse/<table>.parquet                 dimensions, fact table and marts
    quarantine/quarantined_events.parquet     rejected events with reasons and original text
    clean/clean_events.parquet                clean events, if the load is configured to keep them
    journal/<load id>/                        prepared updates and surrogate key high-water marks
    audit/<load id>/                          audit log of loads and merges

A *load id* is the id of the run that loaded the tables. If the run read a directory, the id is
suffixed with ``@`` and a token to distinguish loads that reuse the same run id.

Large mutable tables are partitioned into *segments*, and an update rewrites only the affected ones.
A segment covers a range of ``event_sk`` in the fact table, of source files in the other event
tables, and of ``policy_sk`` in the status mart. Merged events are written to new segments.

To speed up queries, the fact table is also partitioned by event type and year, and sorted within
partitions by product type and timestamp. Declared table schemas exclude the added storage columns.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from policymart import storage
from policymart.operators.frames import conform_to_schema, count_rows
from policymart.operators.joins import lookup
from policymart.operators.ordering import Ordering, sum_before
from policymart.schemas import (
    CLEAN,
    DIMENSION_TABLES,
    FACT,
    LONG,
    MODEL_TABLES,
    QUARANTINE,
    RENEWALS_MART,
    STATUS_MART,
    TABLE_SCHEMAS,
    schema,
)
from policymart.scratch import materialize, scratch_scope

# Marker files that record the state of a journal entry.
PREPARED_MARKER = "_PREPARED"
APPLIED_MARKER = "_APPLIED"

# The fact table stores line numbers as a tiebreaker, since event_sk cannot be one after a replay.
_ROW_SCHEMAS = {
    **TABLE_SCHEMAS,
    FACT: StructType([*TABLE_SCHEMAS[FACT], *schema(source_pos=LONG)]),
}
SEGMENTED_SCHEMAS = {
    name: StructType([*_ROW_SCHEMAS[name], *schema(segment=IntegerType())])
    for name in (FACT, CLEAN, QUARANTINE, STATUS_MART)
}

_STORED_SCHEMAS = {
    **TABLE_SCHEMAS,
    **SEGMENTED_SCHEMAS,
    FACT: StructType([*SEGMENTED_SCHEMAS[FACT], *schema(event_year=IntegerType())]),
}
_PARTITION_COLUMNS = {
    FACT: ("segment", "event_type", "event_year"),
    CLEAN: ("segment",),
    QUARANTINE: ("segment",),
    STATUS_MART: ("segment", "status"),
}
_FOLDERS = {QUARANTINE: "quarantine", CLEAN: "clean"}
_DATA_GLOB = "[^._]*"
_RUN_MARKER = "_RUN_"
_SMALL_FILE_ROWS = 10_000


@dataclass(frozen=True)
class Warehouse:
    """Access to the tables stored under ``root``. Creating an instance performs no I/O.

    Reads fail while any update other than ``own_update`` is partially applied.
    """

    spark: SparkSession
    root: str
    first_segment_rows: int = 100_000
    own_update: str | None = None

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return storage.join_path(
            self.root, _FOLDERS.get(name, "warehouse"), f"{name}.parquet"
        )

    def staging_path(self, name: str, run_id: str) -> str:
        """Return the path of a run's staging table."""
        return storage.join_path(
            self.root, "staging", f"{name}_{storage.path_safe(run_id)}.parquet"
        )

    def journal_path(self, *load_id: str) -> str:
        """Return the path of a load's update journal, or the journal root if no load is given."""
        return storage.join_path(self.root, "journal", *load_id)

    def staged_runs(self) -> list[str]:
        """Return the ids of the runs that have a staged snapshot."""
        staging_dir = storage.join_path(self.root, "staging")
        tables = storage.list_subfolders_containing(
            self.spark, staging_dir, storage.SUCCESS_MARKER
        )
        return [
            match[1]
            for name in tables
            if (match := re.match(r"raw_events_(.*)\.", name))
        ]

    def snapshot(self, run_id: str) -> DataFrame:
        """Read the raw events staged by a run."""
        return storage.read_table(self.spark, self.staging_path("raw_events", run_id))

    def has(self, name: str) -> bool:
        """Return whether a table exists and was fully written."""
        return storage.is_complete(self.spark, self.path(name))

    def loaded_by(self, name: str) -> str | None:
        """Return the id of the load that wrote a table, or None if no load completed it."""
        markers = storage.list_matching_names(
            self.spark, self.path(name), f"{_RUN_MARKER}*"
        )
        return (
            markers[0].removeprefix(_RUN_MARKER) if markers and self.has(name) else None
        )

    def current_load(self) -> str:
        """Return the load id shared by all stored tables. Raise unless there is exactly one."""
        load_ids = {self.loaded_by(name) for name in TABLE_SCHEMAS} - {None}
        if not load_ids:
            raise FileNotFoundError(f"No loaded warehouse in {self.root}")
        if len(load_ids) > 1:
            raise RuntimeError(
                f"A load stopped halfway: {self.root} mixes {sorted(load_ids)}"
            )
        return load_ids.pop()

    def current_run(self) -> str:
        """Return the run id of the `current_load`."""
        return self.current_load().partition("@")[0]

    def require_settled(self) -> None:
        """Raise if an update other than ``own_update`` was prepared but not fully applied."""
        if not storage.exists(self.spark, self.journal_path()):
            return
        prepared, applied = (
            storage.find_folders_containing(
                self.spark, self.journal_path(), f"*/*/{marker}"
            )
            for marker in (PREPARED_MARKER, APPLIED_MARKER)
        )
        for entry in set(prepared).difference(applied):
            *_, load_id, update_id = entry.split("/")
            # The update is obsolete once another load has started overwriting the tables.
            load_ids = {self.loaded_by(name) for name in TABLE_SCHEMAS} - {None}
            if update_id != self.own_update and load_ids == {load_id}:
                raise RuntimeError(f"Run {update_id} again first: it stopped halfway")

    def last_key(self, name: str) -> int:
        """Return the highest surrogate key ever assigned in a fact or dimension table, or 0."""
        if name == FACT:
            df = self.segmented(FACT).filter(
                F.col("segment") == self.last_segment(FACT)
            )
        else:
            df = self.read(name)
        key_col = next(column for column in df.columns if column.endswith("_sk"))
        journal_dir = self.journal_path(self.loaded_by(name))
        markers = storage.list_matching_names(
            self.spark, journal_dir, f"_SPENT_{name}_*"
        )
        reserved_keys = (int(marker.rpartition("_")[2]) for marker in markers)
        return max([df.agg(F.max(key_col)).first()[0] or 0, *reserved_keys])

    def reserve_keys(self, name: str) -> int:
        """Persist and return a table's `last_key` so it is not reused if its row is deleted."""
        max_key = self.last_key(name)
        journal_dir = self.journal_path(self.loaded_by(name))
        storage.touch(
            self.spark, storage.join_path(journal_dir, f"_SPENT_{name}_{max_key}")
        )
        return max_key

    @scratch_scope()
    def write(
        self, name: str, df: DataFrame, load_id: str, clustered: bool = False
    ) -> None:
        """Overwrite a table, then record its load id in a marker file.

        Set ``clustered`` to skip the shuffle for fact rows already clustered by ``event_sk`` range.
        """
        path = self.path(name)
        marker = "@".join(map(storage.path_safe, load_id.split("@")))
        segmented_df = self._with_segment(
            name, conform_to_schema(df, _ROW_SCHEMAS[name])
        )
        output_df = self._arranged(name, segmented_df, clustered)
        storage.write_dense(output_df, path, _PARTITION_COLUMNS.get(name, ()))
        if name in _PARTITION_COLUMNS and not storage.list_matching_names(
            self.spark, path, _DATA_GLOB
        ):
            # An empty partitioned table has no data files. Add one so readers can infer the schema.
            storage.write_dense(
                conform_to_schema(df, TABLE_SCHEMAS[name]).limit(0), path, mode="append"
            )
        storage.touch(self.spark, storage.join_path(path, _RUN_MARKER + marker))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an unpartitioned table."""
        storage.write_dense(
            conform_to_schema(df, TABLE_SCHEMAS[name]), self.path(name), mode="append"
        )

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, even if it is empty."""
        return self._stored(name).select(*TABLE_SCHEMAS[name].names)

    def dimensions(self) -> dict[str, DataFrame]:
        """Return the four dimension tables, keyed by name."""
        return {name: self.read(name) for name in DIMENSION_TABLES}

    def fact_slice(
        self, event_type: str, product_type: str, start: date, end: date
    ) -> DataFrame:
        """Read the fact rows for an event type and product type with dates in ``[start, end)``."""
        year_filter = F.col("event_year").between(
            start.year, (end - timedelta(days=1)).year
        )
        date_filter = (F.col("event_date") >= start) & (F.col("event_date") < end)
        type_filter = (F.col("event_type") == event_type) & (
            F.col("product_type") == product_type
        )
        return (
            self._stored(FACT)
            .filter(year_filter & date_filter & type_filter)
            .select(*TABLE_SCHEMAS[FACT].names)
        )

    def fact_partitions(self) -> DataFrame:
        """Return the row count and date range of each fact table partition."""
        return (
            self._stored(FACT)
            .groupBy(*_PARTITION_COLUMNS[FACT])
            .agg(
                F.count("*").alias("row_count"),
                F.min("event_date").alias("first_date"),
                F.max("event_date").alias("last_date"),
            )
        )

    def segmented(self, name: str) -> DataFrame:
        """Read a segmented table, including its ``segment`` partition column."""
        return self._stored(name).select(*SEGMENTED_SCHEMAS[name].names)

    def segment_of(self, sequence_col: str, after: int = 0) -> Column:
        """Compute the 0-based segment from ``sequence_col``, whose values start at ``after + 1``.

        Each segment is larger than the previous one, so both segment count and size grow with the
        square root of the row count. 400 billion rows produce 2,000 segments.
        """
        return F.sqrt((F.col(sequence_col) - after - 1) / self.first_segment_rows).cast(
            "int"
        )

    def last_segment(self, name: str) -> int:
        """Return the highest non-empty segment, or 0 for an empty table."""
        folders = storage.list_subfolders_containing(
            self.spark, self.path(name), _DATA_GLOB
        )
        segments = (
            int(f.removeprefix("segment=")) for f in folders if f.startswith("segment=")
        )
        return max(segments, default=0)

    def scattered_segments(self, name: str, materialized_df: DataFrame) -> set[int]:
        """Return the segments where writing without a shuffle would put most rows in small files.

        A partition held in a single file of ``materialized_df`` never counts as fragmented,
        regardless of its size.
        """
        partition_cols = _PARTITION_COLUMNS[name]
        row_count = F.col("count")
        if len(partition_cols) == 1:
            return set()
        df = _with_year(materialized_df) if name == FACT else materialized_df
        fragments_df = (
            df.withColumn("file", F.input_file_name())
            .groupBy(*partition_cols, "file")
            .count()
        )
        small_file_rows = F.when(
            F.count("*") > 1, F.sum(F.when(row_count < _SMALL_FILE_ROWS, row_count))
        )
        sizes_df = fragments_df.groupBy(*partition_cols).agg(
            small_file_rows.alias("small"), F.sum(row_count).alias("rows")
        )
        ratios_df = sizes_df.groupBy("segment").agg(
            (F.sum("small") / F.sum("rows")).alias("share")
        )
        return {row.segment for row in ratios_df.filter(F.col("share") > 0.5).collect()}

    def replace_segment(
        self, name: str, segment: int, df: DataFrame, clustered: bool = False
    ) -> None:
        """Overwrite one segment with ``df``, skipping the shuffle if it is ``clustered``."""
        output_df = self._arranged(
            name, conform_to_schema(df, SEGMENTED_SCHEMAS[name]), clustered
        )
        folder = storage.join_path(self.path(name), f"segment={segment}")
        storage.write_dense(
            output_df.drop("segment"), folder, _PARTITION_COLUMNS[name][1:]
        )

    def publish(self) -> None:
        """Register the stored model tables as temporary views in this session."""
        for name in MODEL_TABLES:
            if self.has(name):
                self.read(name).createOrReplaceTempView(name)
            else:
                self.spark.catalog.dropTempView(name)

    def row_counts(self, names: Iterable[str] = MODEL_TABLES) -> DataFrame:
        """Return the row count of each named table."""
        return count_rows({name: self.read(name) for name in names})

    def _stored(self, name: str) -> DataFrame:
        self.require_settled()
        return storage.read_table(self.spark, self.path(name), _STORED_SCHEMAS[name])

    def _with_segment(self, name: str, df: DataFrame) -> DataFrame:
        if name in (FACT, STATUS_MART):
            return df.withColumn("segment", self.segment_of(df.columns[0]))
        if name not in SEGMENTED_SCHEMAS:
            return df
        counts_df = materialize(df.groupBy("source_file").count(), "file-sizes")
        offsets_df = Ordering.of(counts_df, (), ["source_file"]).scan(
            counts_df, earlier=sum_before("count")
        )
        segments_df = offsets_df.select(
            "source_file", self.segment_of("earlier", after=-1).alias("segment")
        )
        row_id = ["source_file", "source_pos"]
        return lookup(
            df, materialize(segments_df, "file-ranges"), ["source_file"], row_id=row_id
        )

    def _arranged(self, name: str, df: DataFrame, clustered: bool = False) -> DataFrame:
        """Cluster and sort rows for writing. Rebalancing splits skewed partitions."""
        partition_cols = _PARTITION_COLUMNS.get(name, ())
        if name == FACT:
            with_year_df = _with_year(df)
            clustered_df = (
                with_year_df
                if clustered
                else with_year_df.hint("rebalance", *partition_cols)
            )
            return clustered_df.sortWithinPartitions(
                *partition_cols, "product_type", "event_timestamp"
            )
        if name == STATUS_MART:
            clustered_df = df if clustered else df.hint("rebalance", *partition_cols)
            return clustered_df.sortWithinPartitions(*partition_cols, "policy_sk")
        if name == RENEWALS_MART:
            by_year_df = df.withColumn("year", F.year("event_date")).hint(
                "rebalance", "year"
            )
            return by_year_df.drop("year").sortWithinPartitions(
                "event_date", "product_type"
            )
        return df


def _with_year(fact_df: DataFrame) -> DataFrame:
    return fact_df.withColumn("event_year", F.year("event_date"))

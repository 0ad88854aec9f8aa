"""Parquet tables written in numbered batches, with one directory per batch.

Writes are idempotent: rewriting a batch overwrites it, so a retry after a failure neither loses nor
duplicates rows. Readers only see committed batches.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from policymart import storage
from policymart.operators.frames import conform_to_schema
from policymart.operators.joins import lookup
from policymart.schemas import LONG, schema

_BATCH_PREFIX = "batch-"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table, read as the union of its batches."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the given batch."""
        storage.write_table(conform_to_schema(df, self.schema), self._folder(batch_id))

    def batch_ids(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        folders = storage.list_subfolders_containing(
            self.spark, self.path, storage.SUCCESS_MARKER
        )
        return sorted(int(name.removeprefix(_BATCH_PREFIX)) for name in folders)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        selected_ids = self.batch_ids() if batch_ids is None else batch_ids
        return _read_folders(
            self.spark, list(map(self._folder, selected_ids)), self.schema
        )

    def _folder(self, batch_id: int) -> str:
        return storage.join_path(self.path, f"{_BATCH_PREFIX}{batch_id}")


@dataclass(frozen=True)
class PeriodTable:
    """An append-only history table, partitioned into periods by the date in its ``day`` column.

    Each batch writes one fragment per affected period, then a manifest of all current fragments.
    A period that already has ``max_pieces`` fragments is compacted instead. Reads therefore open
    only a few directories, all in the requested periods, regardless of the number of batches.
    Superseded fragments are left for a retention policy to delete.
    """

    spark: SparkSession
    path: str
    schema: StructType
    day: str
    period_days: int
    max_pieces: int = 8

    @property
    def period(self) -> Column:
        """Column expression for a row's period number."""
        return F.floor(F.unix_date(self.day) / self.period_days)

    def append(self, df: DataFrame, batch_id: int) -> list[int]:
        """Write an already materialized ``df`` and return its periods. Batch ids start at 0."""
        manifest = self._catalogue(batch_id - 1)
        periods = [period for (period,) in df.select(self.period).distinct().collect()]
        to_compact = [
            period
            for period in periods
            if len(manifest.get(period, ())) >= self.max_pieces
        ]
        output_df = conform_to_schema(df, self.schema).union(
            self.read(to_compact, batch_id - 1)
        )
        rebalanced_df = output_df.withColumn("period", self.period).hint(
            "rebalance", "period"
        )
        folder = storage.join_path(self.path, f"{_BATCH_PREFIX}{batch_id}")
        storage.write_table(
            rebalanced_df.sortWithinPartitions("period", self.day), folder, ["period"]
        )
        for period in periods:
            prior_batch_ids = [] if period in to_compact else manifest.get(period, [])
            manifest[period] = [*prior_batch_ids, batch_id]
        storage.write_json(
            self.spark, self._catalogue_path(batch_id), sorted(manifest.items())
        )
        return periods

    def read(self, periods: Iterable[int], batch_id: int) -> DataFrame:
        """Read the given periods as of ``batch_id``, inclusive."""
        manifest = self._catalogue(batch_id)
        folders = [
            storage.join_path(
                self.path, f"{_BATCH_PREFIX}{fragment_batch_id}", f"period={period}"
            )
            for period in set(periods)
            for fragment_batch_id in manifest.get(period, ())
        ]
        return _read_folders(self.spark, folders, self.schema)

    def _catalogue(self, batch_id: int) -> dict[int, list[int]]:
        """Load the manifest that maps each period to the batches containing its fragments.

        Its size is bounded by the number of calendar periods.
        """
        if batch_id < 0:
            return {}
        entries = storage.read_json(self.spark, self._catalogue_path(batch_id))
        if entries is None:
            raise FileNotFoundError(f"{self.path} has no complete batch {batch_id}")
        return dict(entries)

    def _catalogue_path(self, batch_id: int) -> str:
        return storage.join_path(
            self.path, f"{_BATCH_PREFIX}{batch_id}", "_catalogue.json"
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts.

    Each batch stores only changed rows, and reads select the latest version per key. Every
    ``compact_every``-th batch writes a full snapshot instead, so reads never scan past the last
    snapshot. Older batches are left for a retention policy to delete.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    compact_every: int = 32

    def upsert(
        self, df: DataFrame, batch_id: int, remove: DataFrame | None = None
    ) -> None:
        """Upsert ``df``. Keys in ``remove`` are deleted unless they also appear in ``df``."""
        changes_df = self._marked(df, batch_id, live=True)
        if remove is not None:
            changes_df = changes_df.union(
                self._marked(remove.select(*self.key), batch_id, live=False)
            )
        if batch_id % self.compact_every == 0 and (
            prior_ids := self._current_batches(batch_id)
        ):
            snapshot_df = self._latest(self._log.read(prior_ids).union(changes_df))
            changes_df = self._marked(snapshot_df, batch_id, live=True)
        self._log.append(changes_df, batch_id)

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table state just prior to batch ``before``.

        If given, ``among`` filters the result with a semi join on its columns, which must be some
        or all of the key columns.
        """
        versions_df = self.versions(before)
        if among is not None:
            versions_df = lookup(versions_df, among, among.columns, "semi")
        return self._latest(versions_df)

    def versions(self, before: int | None = None) -> DataFrame:
        """Read current and recently superseded row versions without a shuffle."""
        return self._log.read(self._current_batches(before))

    def next_batch_id(self) -> int:
        """Return the id following the last committed batch."""
        return max(self._log.batch_ids(), default=-1) + 1

    @property
    def _log(self) -> AppendTable:
        log_schema = StructType(
            [*self.schema, *schema(_batch_id=LONG, _live=BooleanType())]
        )
        return AppendTable(self.spark, self.path, log_schema)

    def _current_batches(self, before: int | None) -> list[int]:
        batches = [
            batch for batch in self._log.batch_ids() if before is None or batch < before
        ]
        snapshot_id = max(
            (batch for batch in batches if batch % self.compact_every == 0), default=0
        )
        return [batch for batch in batches if batch >= snapshot_id]

    def _marked(self, df: DataFrame, batch_id: int, live: bool) -> DataFrame:
        versioned_df = df.withColumns(
            {"_batch_id": F.lit(batch_id), "_live": F.lit(live)}
        )
        return conform_to_schema(versioned_df, self._log.schema)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in self.key]
        return (
            versions_df.groupBy(*self.key)
            .agg(F.max(F.struct("_batch_id", "_live", *value_cols)).alias("_latest"))
            .filter("_latest._live")
            .select(*self.key, "_latest.*")
            .select(*self.schema.names)
        )


def _read_folders(
    spark: SparkSession, folders: Sequence[str], table_schema: StructType
) -> DataFrame:
    if not folders:
        return conform_to_schema(spark.range(0).drop("id"), table_schema)
    return spark.read.schema(table_schema).parquet(*map(storage.escape_glob, folders))

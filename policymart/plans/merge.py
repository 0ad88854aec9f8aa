"""Incremental merge of a new delivery into an existing warehouse.

A redelivered file replaces all rows previously loaded under that file name. Existing surrogate keys
never change: new dimension members and events continue from the highest key ever issued. Only the
segments, policies and days affected by the delivery are recomputed.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymart.model import mart_updates
from policymart.model.build import select_model_columns
from policymart.model.cleaning import DEFAULT_RULES, ValidationRules, split_events
from policymart.model.mart_updates import POLICY_KEYS, FactChange
from policymart.model.marts import DAILY_GROUP_KEYS
from policymart.model.star import DIMENSIONS, build_fact, event_numbering
from policymart.operators.frames import conform_to_schema
from policymart.operators.joins import lookup, null_safe_join
from policymart.schemas import (
    CLEAN,
    FACT,
    QUARANTINE,
    RAW_EVENTS,
    RENEWALS_MART,
    STATUS_MART,
    TABLE_SCHEMAS,
)
from policymart.scratch import materialize
from policymart.session import run_concurrently
from policymart.sources.journal import JournalEntry
from policymart.sources.warehouse import SEGMENTED_SCHEMAS, Warehouse


class Merge:
    """Stages and applies a single merge, and reports on its changes.

    The reports compare the stored marts with their state before this merge, so generate them
    before merging the next delivery.
    """

    def __init__(self, entry: JournalEntry) -> None:
        self._warehouse = entry.warehouse
        self._entry = entry

    def prepare(
        self, events_by_table: Mapping[str, DataFrame], files: DataFrame
    ) -> None:
        """Stage in the journal the changes that replace the rows from ``files`` with new events.

        ``events_by_table`` maps each event table to its new rows. Tables missing from the warehouse
        are skipped. The fact table's events also update the dimensions and the stored marts.
        """

        def prepare_table(name: str) -> None:
            if name == FACT:
                self._prepare_model(events_by_table[name], files)
            else:
                self._save_added(name, events_by_table[name], segment=F.lit(0))
                self._save_withdrawn(name, files)

        existing_tables = filter(self._warehouse.has, events_by_table)
        run_concurrently(
            self._warehouse.spark,
            {name: partial(prepare_table, name) for name in existing_tables},
        )

    def apply(self) -> None:
        """Apply the staged changes to the warehouse."""
        warehouse, entry = self._warehouse, self._entry
        writes = {
            name: partial(self._add_members, name)
            for name in filter(entry.has, DIMENSIONS)
        }
        writes["segments"] = entry.replace_segments
        if entry.has(RENEWALS_MART):
            mart_df = entry.saved(RENEWALS_MART, TABLE_SCHEMAS[RENEWALS_MART])
            writes[RENEWALS_MART] = partial(
                warehouse.write, RENEWALS_MART, mart_df, entry.load_id
            )
        run_concurrently(warehouse.spark, writes)

    def removed_count(self) -> int:
        """Return the number of fact rows removed because their source files were redelivered."""
        return self._entry.saved(f"{FACT}-withdrawn").count()

    def status_report(self) -> DataFrame:
        """Return every policy with a status before or after the merge, with its change type."""
        mart_df, customers_df = map(self._warehouse.read, (STATUS_MART, "dim_customer"))
        enriched_df = lookup(
            mart_df, customers_df, ["customer_sk"], row_id=["policy_sk"]
        )
        changes_df = self._entry.saved("changes").select(
            *POLICY_KEYS, "previous_status", "change"
        )
        is_unaffected = F.isnull("change")
        previous_status = F.when(is_unaffected, F.col("status")).otherwise(
            F.col("previous_status")
        )
        return enriched_df.join(changes_df, POLICY_KEYS, "full").select(
            "policy_id",
            previous_status.alias("previous_status"),
            "status",
            "customer_id",
            "last_event_at",
            "last_event_type",
            F.coalesce("change", F.lit("unchanged")).alias("change"),
        )

    def renewals_report(self) -> DataFrame:
        """Return the stored daily renewals mart with each group's pre-merge metrics."""
        previous_df = self._entry.saved("previous_renewals").withColumnsRenamed(
            {"renewal_count": "previous_count", "median_premium": "previous_median"}
        )
        joined_df = null_safe_join(
            self._warehouse.read(RENEWALS_MART), previous_df, DAILY_GROUP_KEYS, "left"
        )
        return joined_df.fillna({"previous_count": 0})

    def _prepare_model(self, clean_df: DataFrame, files: DataFrame) -> None:
        warehouse = self._warehouse
        fact_tasks = {
            "added": partial(self._prepare_fact_rows, clean_df),
            "withdrawn": partial(self._save_withdrawn, FACT, files),
        }
        retained_df = _exclude_files(warehouse.segmented(FACT), files)
        change = FactChange(
            retained_df, **run_concurrently(warehouse.spark, fact_tasks)
        )
        mart_updaters = {
            STATUS_MART: self._prepare_status,
            RENEWALS_MART: self._prepare_renewals,
        }
        mart_tasks = {
            name: partial(mart_updaters[name], change)
            for name in filter(warehouse.has, mart_updaters)
        }
        run_concurrently(warehouse.spark, mart_tasks)

    def _prepare_fact_rows(self, clean_df: DataFrame) -> DataFrame:
        """Stage the new members of each dimension, then the new fact rows."""
        warehouse = self._warehouse
        events_df = materialize(
            select_model_columns(clean_df), "clean-events", dense=True
        )

        def extend_dimension(name: str) -> DataFrame:
            existing_df = warehouse.read(name)
            new_members_df = DIMENSIONS[name].additions(
                events_df, existing_df, warehouse.last_key(name)
            )
            return existing_df.unionByName(self._entry.save(name, new_members_df))

        last_key = warehouse.reserve_keys(FACT)
        tasks = {name: partial(extend_dimension, name) for name in DIMENSIONS}
        tasks["numbering"] = partial(event_numbering, events_df, after=last_key)
        results = run_concurrently(warehouse.spark, tasks)
        fact_df = build_fact(
            events_df,
            results["numbering"],
            {name: results[name] for name in DIMENSIONS},
        )
        return self._save_added(
            FACT, fact_df, warehouse.segment_of("event_sk", after=last_key)
        )

    def _save_added(self, name: str, rows: DataFrame, segment: Column) -> DataFrame:
        """Stage new rows. ``segment`` is an offset: 0 is the segment after the last stored one."""
        segmented_df = rows.withColumn(
            "segment", self._warehouse.last_segment(name) + 1 + segment
        )
        return self._entry.save(
            name, conform_to_schema(segmented_df, SEGMENTED_SCHEMAS[name])
        )

    def _save_withdrawn(self, name: str, files: DataFrame) -> DataFrame:
        """Stage the rows from ``files`` for removal and, separately, the rest of their segments."""
        removed_df = _filter_to_files(self._warehouse.segmented(name), files)
        affected_df = self._entry.save_segments(
            name, removed_df, partial(_exclude_files, files=files)
        )
        return self._entry.save(
            f"{name}-withdrawn", _filter_to_files(affected_df, files)
        )

    def _prepare_status(self, change: FactChange) -> None:
        """Stage the changed status rows and the remaining rows in their key ranges."""
        warehouse, entry = self._warehouse, self._entry
        changes_df = mart_updates.status_changes(warehouse.read(STATUS_MART), change)
        modified_df = (
            entry.save("changes", changes_df)
            .filter(F.col("change") != "unchanged")
            .withColumn("segment", warehouse.segment_of("policy_sk"))
        )
        upserts_df = modified_df.filter(F.isnotnull("status"))
        entry.save(
            STATUS_MART, conform_to_schema(upserts_df, SEGMENTED_SCHEMAS[STATUS_MART])
        )
        exclude_modified = partial(
            lookup, table=modified_df.select("policy_sk"), on=["policy_sk"], how="anti"
        )
        entry.save_segments(STATUS_MART, modified_df, keep=exclude_modified)

    def _prepare_renewals(self, change: FactChange) -> None:
        previous_df = self._entry.save(
            "previous_renewals", self._warehouse.read(RENEWALS_MART)
        )
        self._entry.save(
            RENEWALS_MART, mart_updates.restated_renewals_mart(previous_df, change)
        )

    def _add_members(self, name: str) -> None:
        """Append new dimension members, skipping any already written by an interrupted attempt."""
        surrogate_key = DIMENSIONS[name].surrogate_key
        new_members_df = self._entry.saved(name, TABLE_SCHEMAS[name])
        min_key = new_members_df.agg(F.min(surrogate_key)).first()[0]
        if min_key is not None:
            existing_df = self._warehouse.read(name).filter(
                F.col(surrogate_key) >= min_key
            )
            self._warehouse.append(
                name, new_members_df.join(existing_df, surrogate_key, "anti")
            )


def merge_delivery(
    warehouse: Warehouse,
    delivery_df: DataFrame,
    delivery_id: str | None = None,
    rules: ValidationRules = DEFAULT_RULES,
) -> Merge:
    """Merge a delivery into the fact table, the dimensions and all other existing warehouse tables.

    ``delivery_df`` holds raw events with their source file and line. ``delivery_id`` identifies it
    and defaults to a digest of its rows. The merge is idempotent: rerunning it is a no-op, or
    completes an interrupted attempt.
    """
    entry = JournalEntry(warehouse, f"merge-{delivery_id or _digest(delivery_df)}")
    merge = Merge(entry)

    def prepare() -> None:
        if not warehouse.has(FACT):
            raise FileNotFoundError(
                f"{warehouse.root} has no complete fact to merge into"
            )
        clean_df, rejected_df = split_events(delivery_df, rules)
        files = materialize(
            delivery_df.select("source_file").distinct(), "delivered-files"
        )
        merge.prepare({FACT: clean_df, CLEAN: clean_df, QUARANTINE: rejected_df}, files)

    entry.run(prepare, merge.apply)
    warehouse.publish()
    return merge


def _exclude_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    return lookup(rows, files, ["source_file"], "anti")


def _filter_to_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    return lookup(rows, files, ["source_file"], "semi")


def _digest(delivery_df: DataFrame) -> str:
    """Return a short, order-independent fingerprint of the delivery's rows."""
    raw_cols = [name for name in RAW_EVENTS.names if name in delivery_df.columns]
    row_hash = F.xxhash64(*raw_cols, *map(F.isnull, raw_cols))
    row_count, digest = delivery_df.agg(
        F.count("*"), F.hex(F.bit_xor(row_hash))
    ).first()
    return f"{row_count}-{digest or 0}"

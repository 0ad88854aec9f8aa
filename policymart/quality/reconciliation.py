"""Reconcile staged files with the warehouse, and redelivered files with their earlier versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymart.model.cleaning import (
    DEFAULT_RULES,
    ValidationRules,
    validate_events,
    cast_events,
)
from policymart.model.events import INPUT_ORDER
from policymart.operators.frames import union_labelled
from policymart.operators.joins import lookup
from policymart.schemas import EVENT_FIELDS, FACT, QUARANTINE, TYPED_FIELDS
from policymart.scratch import materialize
from policymart.sources.warehouse import Warehouse


def reconcile_load(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return row count and premium control totals per file for staging, fact and quarantine.

    A file is ``balanced`` if the fact and quarantine tables together contain exactly its staged
    events. The comparison uses a checksum of all typed fields, so it also detects offsetting errors.
    """
    tables = {
        "staged": cast_events(raw),
        "fact": warehouse.read(FACT),
        "quarantine": warehouse.read(QUARANTINE),
    }
    projected = {
        name: df.select("source_file", *TYPED_FIELDS) for name, df in tables.items()
    }
    events = union_labelled(projected, "table")
    checksum = F.xxhash64(*TYPED_FIELDS, *map(F.isnull, TYPED_FIELDS)).cast(
        "decimal(20, 0)"
    )

    def sum_for_tables(value: Column, *table_names: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("table").isin(*table_names), value)))

    return events.groupBy("source_file").agg(
        *(sum_for_tables(F.lit(1), name).alias(f"{name}_rows") for name in tables),
        *(
            sum_for_tables(F.col("premium_amount"), name).alias(f"{name}_premium")
            for name in tables
        ),
        (
            sum_for_tables(checksum, "staged")
            == sum_for_tables(checksum, "fact", "quarantine")
        ).alias("balanced"),
    )


def diff_redelivered_lines(
    history: DataFrame, delivery: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Return the lines a delivery adds, removes or changes in previously delivered files.

    A merge replaces redelivered files in full, so this previews what it would overwrite.
    """
    existing_files, incoming_files = (
        df.select("source_file").distinct() for df in (history, delivery)
    )
    redelivered_files = materialize(
        existing_files.join(incoming_files, "source_file"), "redelivered-files"
    )

    def build_version(raw: DataFrame, name: str) -> DataFrame:
        lines = lookup(
            raw, redelivered_files, ["source_file"], "semi", row_id=INPUT_ORDER
        )
        content = F.struct("original", "is_valid").alias(name)
        return validate_events(lines, rules).select(*INPUT_ORDER, content)

    old = F.col("old.original")
    new = F.col("new.original")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "withdrawn")
        .otherwise("changed")
    )
    changed_fields = (
        F.when(~old[name].eqNullSafe(new[name]), name) for name in EVENT_FIELDS
    )
    return (
        build_version(history, "old")
        .join(build_version(delivery, "new"), list(INPUT_ORDER), "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *INPUT_ORDER,
            change_type.alias("change"),
            F.when(change_type == "changed", F.concat_ws(",", *changed_fields)).alias(
                "changed_fields"
            ),
            F.col("old.is_valid").alias("was_valid"),
            "new.is_valid",
        )
    )

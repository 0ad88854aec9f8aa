"""Reprocess quarantined rows with the fixes submitted by data stewards."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policymart.model.cleaning import DEFAULT_RULES, ValidationRules, validate_events
from policymart.model.events import INPUT_ORDER
from policymart.operators.joins import lookup, null_safe_join
from policymart.plans.merge import Merge
from policymart.schemas import CLEAN, EVENT_FIELDS, FACT, QUARANTINE, TYPED_FIELDS
from policymart.sources.journal import JournalEntry
from policymart.sources.warehouse import Warehouse


def replay_quarantine(
    warehouse: Warehouse,
    fixes: DataFrame,
    replay_id: str,
    rules: ValidationRules = DEFAULT_RULES,
) -> DataFrame:
    """Apply ``fixes`` to quarantined rows and merge the valid ones into the clean and model tables.

    Rows that still fail validation remain in quarantine unchanged, so pass all fixes submitted so
    far. Replays are idempotent: neither a retry nor a later replay releases a row twice. Returns
    one row per previously quarantined row, with its values and issues after applying the fixes.
    """
    entry = JournalEntry(warehouse, f"replay-{replay_id}")
    merge = Merge(entry)

    def prepare() -> None:
        if not (warehouse.has(FACT) or warehouse.has(CLEAN)):
            raise FileNotFoundError(
                f"{warehouse.root} has no table to release rows into"
            )
        result = entry.save(
            "outcome", apply_fixes(warehouse.read(QUARANTINE), fixes, rules)
        )
        recovered = result.filter("recovered")
        no_files = result.select("source_file").limit(0)
        merge.prepare({FACT: recovered, CLEAN: recovered}, no_files)
        join_recovered = partial(
            lookup, table=recovered.select(*INPUT_ORDER), on=INPUT_ORDER
        )
        affected_rows = join_recovered(warehouse.segmented(QUARANTINE), how="semi")
        entry.save_segments(
            QUARANTINE, affected_rows, keep=partial(join_recovered, how="anti")
        )

    entry.run(prepare, merge.apply)
    warehouse.publish()
    return entry.saved("outcome").drop("event_date")


def apply_fixes(
    quarantine: DataFrame, fixes: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Override each field's raw value with its latest fix, then cast and validate the row again."""
    joined = null_safe_join(quarantine, _get_latest_fixes(fixes), INPUT_ORDER, "left")
    fix_by_field = {name: F.col("fixes")[name] for name in EVENT_FIELDS}
    corrected = joined.select(
        *INPUT_ORDER,
        *(
            F.when(fix_by_field[name].isNull(), F.col("original")[name])
            .otherwise(fix_by_field[name]["new_value"])
            .alias(name)
            for name in EVENT_FIELDS
        ),
        sum(fix.isNotNull().cast("long") for fix in fix_by_field.values()).alias(
            "fields_fixed"
        ),
    )
    return validate_events(corrected, rules).select(
        *INPUT_ORDER,
        "fields_fixed",
        F.col("is_valid").alias("recovered"),
        "validation_issues",
        *TYPED_FIELDS,
        "event_date",
    )


def _get_latest_fixes(fixes: DataFrame) -> DataFrame:
    """Return a struct of each field's latest fix per row, breaking ties by highest ``fix_id``."""
    fix_struct = F.struct("fixed_at", "fix_id", "new_value")
    latest_fixes = (
        F.max(F.when(F.col("field_name") == n, fix_struct)).alias(n)
        for n in EVENT_FIELDS
    )
    return fixes.groupBy(*INPUT_ORDER).agg(F.struct(*latest_fixes).alias("fixes"))

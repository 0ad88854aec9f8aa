"""Build the full model as DataFrames, for callers that do not need a persisted warehouse."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policymart.model.cleaning import DEFAULT_RULES, ValidationRules, split_events
from policymart.model.events import INPUT_ORDER
from policymart.model.marts import renewals_daily, build_status_mart
from policymart.model.star import (
    DIMENSIONS,
    build_fact,
    event_numbering,
    build_key_crosswalk,
)
from policymart.operators.frames import union_all
from policymart.operators.joins import lookup
from policymart.schemas import (
    CLEAN,
    CLEAN_EVENTS,
    DIMENSION_TABLES,
    FACT,
    QUARANTINE,
    RENEWALS_MART,
    STATUS_MART,
)
from policymart.scratch import materialize
from policymart.session import run_concurrently


def with_lineage(raw: DataFrame) -> DataFrame:
    """Add any missing lineage columns, using the current row order as the input order."""
    if "source_file" not in raw.columns:
        raw = raw.withColumn("source_file", F.lit(None).cast("string"))
    if "source_pos" not in raw.columns:
        raw = materialize(
            raw.withColumn("source_pos", F.monotonically_increasing_id()), "ordered"
        )
    return raw


def select_model_columns(clean: DataFrame) -> DataFrame:
    """Select the clean event columns that the model is built from."""
    return clean.select(*CLEAN_EVENTS.names, "event_date")


def build_dimensions(events: DataFrame) -> dict[str, DataFrame]:
    """Build the four dimension tables from clean events, keyed by table name."""
    builders = {
        name: partial(dimension.build, events) for name, dimension in DIMENSIONS.items()
    }
    return run_concurrently(events.sparkSession, builders)


def build_keys(
    events: DataFrame, names: Iterable[str] = DIMENSION_TABLES
) -> dict[str, DataFrame]:
    """Build only the natural and surrogate keys of the named dimensions."""
    builders = {name: partial(DIMENSIONS[name].build_keys, events) for name in names}
    return run_concurrently(events.sparkSession, builders)


def rebuild_crosswalk(
    history: DataFrame, delivery: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Map surrogate keys built from ``history`` to those of a rebuild that includes ``delivery``.

    A redelivered file replaces its earlier version, so dimension members can also be removed.
    """
    delivered_files = materialize(
        delivery.groupBy("source_file").count(), "delivered-files"
    )
    existing = lookup(history, delivered_files, ["source_file"], row_id=INPUT_ORDER)
    build_flags = {"old": F.lit(True), "new": F.isnull("count")}
    tagged = union_all(
        [existing.withColumns(build_flags), delivery.withColumn("new", F.lit(True))]
    )
    natural_keys = [
        name for dimension in DIMENSIONS.values() for name in dimension.natural_key
    ]
    clean = split_events(tagged, rules).clean
    members = materialize(clean.select(*build_flags, *natural_keys), "natural-keys")
    builders = {name: partial(build_keys, members.filter(name)) for name in build_flags}
    return build_key_crosswalk(**run_concurrently(history.sparkSession, builders))


def build_model(
    raw: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Build the clean events, quarantine and seven model tables from raw events, keyed by name."""
    clean, quarantine = split_events(with_lineage(raw), rules)
    events = materialize(select_model_columns(clean), "clean-events")
    writers = {
        n: partial(materialize, table, n)
        for n, table in build_dimensions(events).items()
    }
    dimensions = run_concurrently(raw.sparkSession, writers)
    fact = materialize(build_fact(events, event_numbering(events), dimensions), FACT)
    marts = {
        STATUS_MART: build_status_mart(fact),
        RENEWALS_MART: renewals_daily(events),
    }
    star_tables = {**dimensions, FACT: fact.drop("source_pos")}
    return {CLEAN: events, QUARANTINE: quarantine, **star_tables, **marts}

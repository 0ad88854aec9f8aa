"""An SCD Type 2 policy dimension, with one version per period of unchanged attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policymart.model.events import EVENT_ORDER, POLICY_ATTRIBUTES, policy_timeline
from policymart.operators.ordering import count_before, following, previous


def build_policy_versions(events: DataFrame) -> DataFrame:
    """Build policy versions, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    Null attributes are forward-filled from earlier events. When events share a timestamp, only the
    state after the last one is used, so no version has zero duration.
    """
    timeline = policy_timeline(events)
    with_previous = timeline.scan(
        timeline.stored(events.select("policy_id", *EVENT_ORDER, *POLICY_ATTRIBUTES)),
        next_at=following("event_timestamp"),
        **{f"earlier_{name}": previous(name) for name in POLICY_ATTRIBUTES},
    )
    state = F.struct(
        *(F.coalesce(n, f"earlier_{n}").alias(n) for n in POLICY_ATTRIBUTES)
    )
    is_last_at_ts = ~F.col("next_at").eqNullSafe(F.col("event_timestamp"))
    snapshots = timeline.scan(
        with_previous.filter(is_last_at_ts).withColumn("state", state),
        earlier_state=previous("state"),
    )
    versions = timeline.scan(
        snapshots.filter(~F.col("state").eqNullSafe(F.col("earlier_state"))),
        earlier_versions=count_before(),
        valid_to=following("event_timestamp"),
    )
    return versions.select(
        "policy_id",
        (F.col("earlier_versions") + 1).alias("version_no"),
        F.col("event_timestamp").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
        "state.*",
    )

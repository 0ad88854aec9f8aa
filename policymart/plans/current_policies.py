"""An SCD Type 1 policy dimension, updated incrementally with each delivery.

Each attribute is stored with the timestamp of the event that set it. This is enough to handle
late-arriving events without rereading earlier deliveries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policymart.functions.aggregates import last_known
from policymart.model.events import EVENT_ORDER, POLICY_ATTRIBUTES
from policymart.model.star import DIMENSIONS, get_max_key
from policymart.schemas import TIMESTAMP, LONG, TEXT, schema
from policymart.scratch import materialize, scratch_scope
from policymart.sources.batch_tables import KeyedTable

_SCHEMA = schema(
    policy_id=TEXT,
    policy_sk=LONG,
    **dict.fromkeys(POLICY_ATTRIBUTES, schema(value=TEXT, set_at=TIMESTAMP)),
    change=TEXT,
    delivery_no=LONG,
)


class CurrentPolicies:
    """The SCD Type 1 policy dimension stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, _SCHEMA, key=("policy_id",))

    @scratch_scope()
    def upsert(self, events_df: DataFrame) -> None:
        """Upsert a delivery's clean events, writing only the policies in that delivery.

        Each attribute takes its latest non-null value by event time; ties go to the later delivery.
        Existing policies keep their surrogate keys, and new keys continue from the current maximum.
        """
        delivery_no = self._table.next_batch_id()
        incoming_df = materialize(_latest_attributes(events_df), "delivered-policies")
        existing_df = self._table.read(among=incoming_df.select("policy_id")).select(
            "policy_id", "policy_sk", F.struct(*POLICY_ATTRIBUTES).alias("old")
        )
        # Policies are never deleted, so a policy with any stored version has a surrogate key.
        versions_df = self._table.versions()
        inserts_df = DIMENSIONS["dim_policy"].numbered(
            incoming_df.join(versions_df, "policy_id", "anti").withColumn(
                "change", F.lit("inserted")
            ),
            after=get_max_key(versions_df, "policy_sk"),
        )
        upserts_df = _apply_updates(
            incoming_df.join(existing_df, "policy_id")
        ).unionByName(inserts_df)
        self._table.upsert(
            upserts_df.withColumn("delivery_no", F.lit(delivery_no)), delivery_no
        )

    def read(self) -> DataFrame:
        """Return the dimension, with the ``change`` the latest delivery made to each policy."""
        in_latest_delivery = F.col("delivery_no") == self._table.next_batch_id() - 1
        return self._table.read().select(
            "policy_id",
            "policy_sk",
            *(F.col(name)["value"].alias(name) for name in POLICY_ATTRIBUTES),
            F.when(in_latest_delivery, F.col("change"))
            .otherwise("unchanged")
            .alias("change"),
        )


def _latest_attributes(events_df: DataFrame) -> DataFrame:
    def get_latest_value(name: str) -> Column:
        timestamped = F.struct(
            F.col(name).alias("value"), F.col("event_timestamp").alias("set_at")
        )
        return last_known(F.when(F.isnotnull(name), timestamped), EVENT_ORDER).alias(
            name
        )

    return events_df.groupBy("policy_id").agg(*map(get_latest_value, POLICY_ATTRIBUTES))


def _apply_updates(matched_df: DataFrame) -> DataFrame:
    def merge_attribute(name: str) -> Column:
        old, new = F.col("old")[name], F.col(name)
        return F.when(old["set_at"] > new["set_at"], old).otherwise(
            F.coalesce(new, old)
        )

    old_values = F.array(*(F.col("old")[name]["value"] for name in POLICY_ATTRIBUTES))
    new_values = F.array(*(F.col(name)["value"] for name in POLICY_ATTRIBUTES))
    return (
        matched_df.withColumns(
            {name: merge_attribute(name) for name in POLICY_ATTRIBUTES}
        )
        .withColumn(
            "change",
            F.when(old_values.eqNullSafe(new_values), "unchanged").otherwise("updated"),
        )
        .drop("old")
    )

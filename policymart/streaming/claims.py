"""Streaming detection of early claims and claim bursts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from policymart import storage
from policymart.analytics.claims import claim_days, early_claims, merge_claim_runs
from policymart.functions.dates import utc_date
from policymart.model.events import (
    CLAIM,
    EVENT_ORDER,
    INPUT_ORDER,
    PURCHASE,
    is_event_type,
)
from policymart.operators.joins import lookup
from policymart.schemas import DATE, TIMESTAMP, LONG, TEXT, schema
from policymart.scratch import materialize
from policymart.sources.batch_tables import KeyedTable, PeriodTable
from policymart.streaming.job import StreamJob

_EARLY_CLAIMS_SCHEMA = schema(
    source_file=TEXT,
    source_pos=LONG,
    policy_id=TEXT,
    customer_id=TEXT,
    claimed_at=TIMESTAMP,
    purchased_at=TIMESTAMP,
)
_CLAIM_SESSIONS_SCHEMA = schema(
    policy_id=TEXT, first_claim_at=TIMESTAMP, last_claim_at=TIMESTAMP, claim_count=LONG
)


def flag_early_claims(
    events: DataFrame, folder: str, within_days: int = 30
) -> StreamJob:
    """Flag claims made at most ``within_days`` after a purchase, regardless of arrival order.

    A stream-stream join would pair every claim of a hot policy with each of its purchases.
    Instead, both are stored by period, and each batch reprocesses only the periods in which its
    policies have new events, plus the adjacent periods.
    """
    spark = events.sparkSession
    purchases_and_claims = events.filter(is_event_type(PURCHASE, CLAIM)).select(
        "policy_id", "customer_id", "event_type", *EVENT_ORDER, "event_date"
    )
    history_path = storage.join_path(folder, "purchases_and_claims")
    history_table = PeriodTable(
        spark,
        history_path,
        purchases_and_claims.schema,
        "event_date",
        period_days=within_days + 1,
    )
    early_claims_table = KeyedTable(
        spark,
        storage.join_path(folder, "early_claims"),
        _EARLY_CLAIMS_SCHEMA,
        INPUT_ORDER,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = materialize(batch_df, "purchases-and-claims")
        candidate_events = _append_and_read_history(
            history_table, new_events, batch_id
        ).unionByName(new_events)
        early_claims_table.upsert(early_claims(candidate_events, within_days), batch_id)

    return StreamJob(purchases_and_claims, write_batch, early_claims_table.read, folder)


def claim_bursts(
    events: DataFrame, folder: str, gap_days: int = 7, min_claims: int = 3
) -> StreamJob:
    """Find per-policy sessions of ``min_claims`` or more claims at most ``gap_days`` apart.

    A late claim can extend a burst, merge two bursts, or turn a shorter session into one. Such a
    session spans less than one history period, so each batch reads only the periods it has claims
    in, the adjacent periods, and the existing bursts of its policies. Only changed bursts are
    written.
    """
    spark = events.sparkSession
    key_columns = ("policy_id", "first_claim_at")
    history_table = PeriodTable(
        spark,
        storage.join_path(folder, "claim_days"),
        StructType([*_CLAIM_SESSIONS_SCHEMA, *schema(day=DATE)]),
        "day",
        period_days=max((min_claims - 1) * gap_days + 1, 28),
    )
    bursts_table = KeyedTable(
        spark,
        storage.join_path(folder, "claim_bursts"),
        _CLAIM_SESSIONS_SCHEMA,
        key_columns,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_claim_days = materialize(
            claim_days(batch_df).withColumn("day", utc_date("first_claim_at")), "days"
        )
        existing_bursts = materialize(
            bursts_table.read(
                before=batch_id, among=new_claim_days.select("policy_id")
            ),
            "bursts",
        )
        burst_ranges = existing_bursts.select(*key_columns, "last_claim_at").toDF(
            "of_policy", "since", "until"
        )
        in_existing_burst = (F.col("policy_id") == F.col("of_policy")) & F.expr(
            "first_claim_at BETWEEN since AND until"
        )
        unmatched_claim_days = _append_and_read_history(
            history_table, new_claim_days, batch_id
        ).join(burst_ranges, in_existing_burst, "anti")
        sessions = merge_claim_runs(
            existing_bursts.unionByName(
                unmatched_claim_days.unionByName(new_claim_days).drop("day")
            ),
            gap_days,
        )
        current_bursts = materialize(
            sessions.filter(F.col("claim_count") >= min_claims), "bursts"
        )
        bursts_table.upsert(
            current_bursts.subtract(existing_bursts),
            batch_id,
            remove=existing_bursts.subtract(current_bursts),
        )

    claims = events.filter(is_event_type(CLAIM)).select(
        "policy_id", "event_type", "event_timestamp"
    )
    return StreamJob(claims, write_batch, bursts_table.read, folder)


def _append_and_read_history(
    history_table: PeriodTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Append a batch and return its policies' earlier rows from the same and adjacent periods."""
    offsets = [-1, 0, 1]
    periods = [
        period + offset
        for period in history_table.append(batch_df, batch_id)
        for offset in offsets
    ]
    period_column = F.explode(
        F.array(*(history_table.period + offset for offset in offsets))
    ).alias("period")
    affected_keys = materialize(
        batch_df.select("policy_id", period_column).distinct(), "touched-periods"
    )
    history_df = history_table.read(periods, batch_id - 1).withColumn(
        "period", history_table.period
    )
    return lookup(history_df, affected_keys, affected_keys.columns, "semi").drop(
        "period"
    )

"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from policymart import storage
from policymart.analytics import queries as analytics
from policymart.model import queries as model
from policymart.plans import queries as plans
from policymart.quality import queries as quality
from policymart.schemas import FACT
from tests.comparing import final_plan
from tests.settings import sql_settings


@pytest.fixture
def plan_of(spark, odd_dir):
    with sql_settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        yield lambda job: final_plan(job(spark, odd_dir))


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each table written during the test, keyed by path."""
    plans_by_path = {}
    write_table = storage.write_table

    def record_plan_and_write(df, path, *args, **kwargs):
        plans_by_path[path] = df._jdf.queryExecution().executedPlan().toString()
        write_table(df, path, *args, **kwargs)

    monkeypatch.setattr(storage, "write_table", record_plan_and_write)
    return plans_by_path


def test_cleaning_has_no_shuffle_or_python_udf(plan_of):
    plan = plan_of(model.clean_events)
    assert "Exchange" not in plan and "Python" not in plan


def test_timestamp_is_parsed_once_across_predicates(plan_of):
    assert plan_of(model.filter_time_range).count("as timestamp)") == 1


def test_report_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(model.active_customers)
    (columns,) = re.findall("ReadSchema: (.*)", plan)
    assert not re.search(
        "policy_type|premium_amount|age_of_insured|region|landed_at", columns
    )
    assert "In(event_type, [cancellation,purchase,renewal])" in plan


def test_latest_status_uses_partial_aggregation(plan_of):
    plan = plan_of(model.latest_per_policy)
    assert "partial_max" in plan and "Window" not in plan


def test_chained_scans_share_one_shuffle(plan_of):
    assert plan_of(model.dim_policy_history).count("Exchange ") == 1


def test_fact_key_assignment_has_no_window_or_shuffle(plan_of):
    assert not re.search("Window|ShuffleQueryStage", plan_of(model.fact_policy_events))


@pytest.mark.parametrize(
    "job", [model.dim_policy, model.sort_events_by_time, analytics.policy_active_spells]
)
def test_event_windows_are_partitioned_by_slice(plan_of, as_if_large, job):
    plan = plan_of(job)
    windows = re.findall(r"Window \[.*", plan)
    assert windows and all("_slice_" in window for window in windows)
    assert not re.search("CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "job",
    [
        model.build_dimensions,
        model.surrogate_keys,
        model.mart_policy_status,
        model.dim_policy_history,
        analytics.policy_active_spells,
        analytics.renewal_price_change,
        analytics.claim_frequency_by_segment,
        quality.late_arrival_profile,
    ],
)
def test_raw_events_are_scanned_once_with_hot_key(
    plan_of, written_plans, as_if_large, job
):
    all_plans = plan_of(job) + "".join(written_plans.values())
    assert all_plans.count("/raw_events.parquet") == 1


def test_large_fact_is_numbered_and_clustered_in_one_shuffle(
    plan_of, written_plans, as_if_large
):
    plan_of(plans.fact_partitions)
    (plan,) = (
        plan for path, plan in written_plans.items() if path.endswith(f"{FACT}.parquet")
    )
    assert "REBALANCE" not in plan and "_block" not in plan
    # One of the two exchanges shuffles only per-slice row counts.
    assert plan.count("Exchange hashpartitioning(_slice_") == 2

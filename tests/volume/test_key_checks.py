"""Tests for checking warehouse key integrity without shuffling the key columns."""

from types import SimpleNamespace

import pytest

from policymart.operators.frames import conform_to_schema
from policymart.quality.integrity import check_warehouse
from policymart.schemas import FACT, MODEL_TABLES, STATUS_MART, TABLE_SCHEMAS
from tests.comparing import rows
from tests.volume.plans import shuffled_columns

FAILURES = [
    ("customer_matches_policy", 8, 2),
    ("event_key_unique", 8, 4),
    ("foreign_keys_exist", 8, 3),
    ("policy_has_status", 5, 2),
    ("product_known", 8, 8),
    ("region_known", 8, 8),
]


@pytest.fixture
def damaged(spark):
    # Synthetic integrity violations: duplicate, null, negative and orphaned keys.
    facts = [
        (63, 63, 1, "C1"),
        (63, 63, 1, "C2"),
        (62, 62, 1, "C1"),
        (64, 64, 65, "C1"),
        (-1, -1, None, "C1"),
        (2**63 - 1, 127, 2, "C1"),
        (None, None, 1, "C2"),
        (None, 64, 1, None),
    ]
    policies = [(63, "C1"), (63, "C3"), (64, "C1"), (-1, None), (None, "C1")]
    table_specs = {
        FACT: (
            facts,
            "event_sk long, policy_sk long, customer_sk long, customer_id string",
        ),
        "dim_policy": (policies, "policy_sk long, customer_id string"),
        "dim_customer": ([(1,), (1,), (None,)], "customer_sk long"),
        STATUS_MART: ([(63,), (-1,), (0,), (None,)], "policy_sk long"),
    }
    tables = {}
    for name in MODEL_TABLES:
        df = spark.createDataFrame(*table_specs.get(name, ([], TABLE_SCHEMAS[name])))
        tables[name] = conform_to_schema(df, TABLE_SCHEMAS[name])
    return SimpleNamespace(read=tables.get)


def test_integrity_checks_do_not_shuffle_surrogate_keys(damaged):
    results_df = check_warehouse(damaged)
    shuffled = {name for columns in shuffled_columns(results_df) for name in columns}
    assert rows(results_df.filter("NOT passed").drop("passed")) == FAILURES
    assert not shuffled & {
        "event_sk",
        "policy_sk",
        "customer_sk",
        "product_sk",
        "region_sk",
    }


def test_integrity_checks_report_same_failures_above_broadcast_limit(
    damaged, as_if_large
):
    assert (
        rows(check_warehouse(damaged).filter("NOT passed").drop("passed")) == FAILURES
    )

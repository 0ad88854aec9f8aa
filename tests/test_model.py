"""Tests for validation, the star schema, marts and reports against hand-computed results."""

from datetime import date

import pytest

from policymart.model import reports
from policymart.model.build import build_model
from policymart.model.cleaning import ValidationRules, validate_events, split_events
from policymart.model.history import build_policy_versions
from policymart.model.marts import policy_status, renewals_daily
from policymart.schemas import CLEAN, FACT, MODEL_TABLES, QUARANTINE, TABLE_SCHEMAS
from tests.comparing import rows
from tests.made_up import clean_frame, event, product, raw_frame, utc

TIMESTAMP_ISSUES = ["missing_event_timestamp", "invalid_event_timestamp"]


def test_validation_lists_every_failed_rule(spark):
    cases = [
        (event(), []),
        (event(policy=None), ["missing_policy_id"]),
        (event(policy=" ", customer_id=""), ["missing_customer_id"]),
        (event(kind=None), ["missing_event_type"]),
        (event(kind=""), ["missing_event_type", "invalid_event_type"]),
        (event(kind="Renewal"), ["invalid_event_type"]),
        (event(at=None), TIMESTAMP_ISSUES),
        (event(at="2024-02-30"), TIMESTAMP_ISSUES),
        (event(coverage_amount="-2147483649"), ["invalid_coverage_amount"]),
        (event(coverage_amount="-1000000000"), ["invalid_coverage_amount"]),
        (event(coverage_amount="-999999999"), []),
        (
            event(
                coverage_amount=None, premium_amount="tbc", policy_type="?", region=None
            ),
            [],
        ),
    ]
    validated = validate_events(raw_frame(spark, [record for record, _ in cases]))
    expected = [(n, issues, not issues) for n, (_, issues) in enumerate(cases, start=1)]
    assert rows(validated, "source_pos", "validation_issues", "is_valid") == expected


def test_validation_rules_are_configurable(spark):
    raw = raw_frame(
        spark, [event(kind="quote"), event(kind="quote", coverage_amount="0"), event()]
    )
    clean, quarantine = split_events(
        raw, ValidationRules(event_types=("quote",), coverage_overflow=0)
    )
    assert (rows(clean, "source_pos"), rows(quarantine, "source_pos")) == (
        [(1,)],
        [(2,), (3,)],
    )


def test_build_model_accepts_input_without_lineage_or_optional_columns(spark):
    raw = spark.createDataFrame(
        [(9, "C1", "renewal", "2024-05-06", 80), (7, "C2", "claim", "2024-05-01", None)]
        * 2
        + [(None, "C3", "claim", "2024-05-01", 1)],
        "policy_id int, customer_id string, event_type string, event_timestamp string,"
        " premium_amount int",
    )
    model = build_model(raw)
    assert set(model) == {*MODEL_TABLES, CLEAN, QUARANTINE}
    assert rows(model[FACT], "event_sk", "policy_id") == [
        (1, "9"),
        (2, "7"),
        (3, "9"),
        (4, "7"),
    ]
    assert rows(model[QUARANTINE], "validation_issues") == [(["missing_policy_id"],)]
    assert rows(model["mart_renewals_daily"]) == [(date(2024, 5, 6), None, 2, 80.0)]


@pytest.fixture(scope="module")
def model(spark):
    events = [
        event("P2", "purchase", "2024-03-01", region=None, policy_type=None),
        event("P2", "renewal", "2024-04-01", region="Fenmoor", customer_id="C2"),
        event(
            "P2",
            "claim",
            "2024-01-01",
            region="Ashby",
            policy_type=product("pet", None),
        ),
        event("P10", "claim", "2023-01-01", region="", customer_id="C10"),
        event("P10", "claim", "2023-01-01", region="", customer_id="C10"),
        event("P3", "quote", customer_id="rejected", region="rejected"),
    ]
    return build_model(raw_frame(spark, events).repartition(3))


def test_tables_match_declared_schemas(model):
    for name in MODEL_TABLES:
        assert model[name].schema.simpleString() == TABLE_SCHEMAS[name].simpleString()


def test_surrogate_keys_follow_lexicographic_order_with_nulls_last(model):
    assert rows(model["dim_customer"]) == [("C1", 1), ("C10", 2), ("C2", 3)]
    assert rows(model["dim_region"]) == [("", 1), ("Ashby", 2), ("Fenmoor", 3)]
    assert rows(model["dim_product"]) == [
        ("auto", "Larkspur", 1),
        ("pet", None, 2),
        (None, None, 3),
    ]


def test_policy_dimension_uses_first_non_null_values_in_input_order(model):
    assert rows(model["dim_policy"]) == [
        ("P10", "C10", "auto", "Larkspur", "", 1),
        ("P2", "C1", "auto", "Larkspur", "Fenmoor", 2),
    ]


def test_fact_table_keeps_every_event_with_event_level_dimension_keys(model):
    key_columns = ["event_sk", "policy_sk", "customer_sk", "product_sk", "region_sk"]
    assert rows(model[FACT], *key_columns) == [
        (1, 2, 1, 3, None),
        (2, 2, 3, 1, 3),
        (3, 2, 1, 2, 2),
        (4, 1, 2, 1, 1),
        (5, 1, 2, 1, 1),
    ]


def test_status_mart_uses_customer_from_latest_lifecycle_event(model):
    assert rows(model["mart_policy_status"]) == [
        (2, "P2", 3, "active", utc("2024-04-01"), "renewal")
    ]


def test_latest_lifecycle_event_determines_status(spark):
    histories = {
        "bought": [("purchase", 1)],
        "cancelled late in the file": [("purchase", 2), ("cancellation", 1)],
        "claim after cancellation": [("cancellation", 1), ("claim", 2)],
        "claims only": [("claim", 1)],
        "reactivated": [("cancellation", 1), ("renewal", 2)],
        "tie": [("renewal", 1), ("cancellation", 1)],
    }
    events = [
        event(p, kind, f"2024-01-0{day}")
        for p in histories
        for kind, day in histories[p]
    ]
    assert dict(
        rows(policy_status(clean_frame(spark, events)), "policy_id", "status")
    ) == {
        "bought": "active",
        "cancelled late in the file": "active",
        "claim after cancellation": "inactive",
        "reactivated": "active",
        "tie": "inactive",
    }


def test_renewals_without_premium_are_counted_but_excluded_from_median(spark):
    premiums = [(1, "100"), (1, "200"), (1, None), (2, "NaN")]
    events = [
        event("P1", "renewal", f"2024-01-0{day}", premium_amount=p)
        for day, p in premiums
    ]
    assert rows(renewals_daily(clean_frame(spark, [*events, event()]))) == [
        (date(2024, 1, 1), "auto", 3, 150.0),
        (date(2024, 1, 2), "auto", 1, None),
    ]


def test_yearly_report_separates_null_product_from_literal_unknown(spark):
    product_types = ["pet", "pet", None, None, "unknown", "auto"]
    events = [
        event(kind="renewal", policy_type=product(name)) for name in product_types
    ]
    events.append(event(kind="renewal", at="2024-12-31T23:30:00-02:00"))
    assert rows(reports.renewals_by_type(clean_frame(spark, events), 2024)) == [
        (1, "pet", 2),
        (2, "unknown", 2),
        (3, "auto", 1),
        (4, "unknown", 1),
    ]


def test_policy_versions_ignore_changes_reverted_at_same_timestamp(spark):
    regions = [(1, "Ashby"), (2, None), (3, "Fenmoor"), (3, "Ashby"), (4, "")]
    events = clean_frame(
        spark, [event(at=f"2024-01-0{day}", region=name) for day, name in regions]
    )
    assert rows(
        build_policy_versions(events), "version_no", "valid_to", "is_current", "region"
    ) == [
        (1, utc("2024-01-04"), False, "Ashby"),
        (2, None, True, ""),
    ]

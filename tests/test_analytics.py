"""Brute-force checks for analytics with no SQL equivalent, plus hand-computed boundary cases."""

import hashlib
import math
from collections import Counter, defaultdict

import pytest

from policymart.analytics import claims, lifecycle, queries
from policymart.model.queries import staged_events
from tests.comparing import rows
from tests.made_up import clean_frame, event, product, utc


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, sample_data, odd_dir):
    return odd_dir if request.param == "odd" else str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def events(spark, data_dir):
    return staged_events(spark, data_dir).collect()


def group_by_key(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def test_fitted_premiums_match_observed_totals_per_factor_level(
    spark, data_dir, events
):
    factors = ("product_type", "brand", "region")
    rated_events = [
        e
        for e in events
        if e.event_type in ("purchase", "renewal") and (e.premium_amount or 0) > 0
        if all(e[factor] is not None for factor in factors)
    ]
    cells = queries.premium_rating_fit(spark, data_dir).collect()
    counts = Counter(tuple(e[factor] for factor in factors) for e in rated_events)
    assert {cell[:3]: cell.event_count for cell in cells} == counts
    for factor in factors:
        observed, fitted = Counter(), Counter()
        for e in rated_events:
            observed[e[factor]] += e.premium_amount
        for cell in cells:
            fitted[cell[factor]] += cell.fitted_premium * cell.event_count
        assert fitted == pytest.approx(observed, rel=1e-9)


def test_approx_customer_counts_are_within_five_percent(spark, data_dir, events):
    periods = {
        **group_by_key(
            events, lambda e: ("month", e.event_date.replace(day=1), e.product_type)
        ),
        **group_by_key(
            events,
            lambda e: ("year", e.event_date.replace(month=1, day=1), e.product_type),
        ),
        **group_by_key(events, lambda e: ("all", None, e.product_type)),
    }
    actual = {
        row[:3]: row
        for row in queries.approx_customer_counts(spark, data_dir).collect()
    }
    assert actual.keys() == periods.keys()
    for period, period_events in periods.items():
        customer_count = len({e.customer_id for e in period_events})
        assert actual[period].event_count == len(period_events)
        assert actual[period].approx_customers == pytest.approx(
            customer_count, rel=0.05, abs=2
        )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir, events):
    renewals = [
        e for e in events if e.event_type == "renewal" and e.premium_amount is not None
    ]
    groups = group_by_key(renewals, lambda e: (e.event_date.year, e.product_type))
    actual = queries.approx_renewal_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.premium_count for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        premiums = [e.premium_amount for e in groups[row[:2]]]
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert sum(p < estimate for p in premiums) <= (quantile + 0.005) * len(
                premiums
            )
            assert sum(p <= estimate for p in premiums) >= (quantile - 0.005) * len(
                premiums
            )


def test_audit_sample_is_reproducible(spark, data_dir, events):
    def compute_sampling_hash(e) -> str:
        return hashlib.sha256(
            f"audit:{e.source_file}:{e.source_pos}".encode()
        ).hexdigest()

    expected = [
        (e.source_file, e.source_pos, len(stratum))
        for stratum in group_by_key(
            events, lambda e: (e.event_type, e.product_type)
        ).values()
        for e in sorted(stratum, key=compute_sampling_hash)[
            : math.ceil(len(stratum) / 100)
        ]
    ]
    sample_df = queries.audit_sample(spark, data_dir)
    assert rows(sample_df, "source_file", "source_pos", "stratum_size") == sorted(
        expected
    )


def test_policy_replaces_latest_match_with_earlier_start(spark):
    policy_periods = {
        "P5": ("2024-01-01", "2024-02-01"),
        "P6": ("2024-01-01", "2024-02-01"),
        "P1": ("2024-02-01", "2024-02-01"),
        "P2": ("2024-03-02", "2024-06-01"),
        "P3": ("2024-03-02T00:00:00.000001Z", None),
    }
    events = [
        event(policy_id, "purchase", start)
        for policy_id, (start, _) in policy_periods.items()
    ]
    events += [
        event(policy_id, "cancellation", end)
        for policy_id, (_, end) in policy_periods.items()
        if end
    ]
    events.append(event("P4", "purchase", "2024-06-02", policy_type=product("pet")))
    chains = lifecycle.build_replacement_chains(clean_frame(spark, events))
    assert rows(chains.drop("root_started_at")) == [
        ("P1", "P5", "P5", 1),
        ("P2", "P1", "P5", 2),
        *((policy_id, None, policy_id, 0) for policy_id in ("P3", "P4", "P5", "P6")),
    ]


def test_cancellation_closes_only_an_open_active_period(spark):
    history = [
        "cancellation",
        "renewal",
        "purchase",
        "cancellation",
        "cancellation",
        "purchase",
    ]
    events = [
        event("P1", kind, f"2024-01-0{day}")
        for day, kind in enumerate(history, start=1)
    ]
    assert rows(lifecycle.build_active_periods(clean_frame(spark, events))) == [
        ("P1", 1, utc("2024-01-02"), utc("2024-01-04"), "renewal", 1),
        ("P1", 2, utc("2024-01-06"), None, "purchase", 0),
    ]


def test_status_at_claim_includes_lifecycle_events_with_same_timestamp(spark):
    history = [
        ("claim", 1),
        ("claim", 2),
        ("purchase", 2),
        ("claim", 3),
        ("cancellation", 3),
    ]
    events = clean_frame(
        spark, [event("P1", kind, f"2024-01-0{day}") for kind, day in history]
    )
    columns = ("source_pos", "status_at_claim", "coverage_in_force")
    assert rows(claims.claims_with_status(events), *columns) == [
        (1, "unknown", None),
        (2, "active", 18000.0),
        (4, "inactive", None),
    ]

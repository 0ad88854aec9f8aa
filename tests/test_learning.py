"""Tests for the ML models: holdout accuracy, temporal data leakage and edge cases."""

import math
import random
from datetime import date, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from policymart.learning import policy_risk, premiums, queries
from policymart.learning.claim_scores import score_claims
from policymart.learning.forecast import forecast_renewals
from policymart.learning.segments import segment_customers
from policymart.model.events import happened_before, is_activating
from policymart.model.queries import staged_events
from tests.comparing import assert_same_rows, rows
from tests.made_up import clean_frame, event, product

CUTOFF = date(2024, 7, 1)


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.01")


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_predicted_premiums_beat_product_median_baseline(spark, data_dir):
    terms = staged_events(spark, data_dir).where(
        is_activating() & (F.col("premium_amount") > 0)
    )
    training = terms.where(happened_before(date(2025, 1, 1))).toPandas()
    predicted = queries.premium_imputation_model(spark, data_dir).drop("premium_amount")
    holdout = predicted.join(terms, ["source_file", "source_pos"]).toPandas()
    medians = holdout.product_type.map(
        training.groupby("product_type").premium_amount.median()
    )
    baseline = medians.fillna(training.premium_amount.median())
    baseline_error = (baseline - holdout.premium_amount).abs()
    error = (holdout.predicted_premium - holdout.premium_amount).abs()
    assert error.median() <= 0.6 * baseline_error.median()


def test_cancellation_risk_meets_auc_and_calibration_thresholds(spark, data_dir):
    scored = queries.cancellation_risk_model(spark, data_dir).toPandas()
    assert area_under_curve(scored.risk, scored.cancelled) >= 0.6
    assert scored.risk.mean() == pytest.approx(scored.cancelled.mean(), abs=0.05)


def test_expected_claims_meet_auc_and_calibration_thresholds(spark, data_dir):
    scored = queries.claim_frequency_model(spark, data_dir).toPandas()
    assert area_under_curve(scored.expected_claims, scored.claim_count > 0) >= 0.62
    totals = scored[["expected_claims", "claim_count"]].clip(upper=10).sum()
    assert 0.5 <= totals.expected_claims / totals.claim_count <= 2


def test_forecast_beats_yearly_mean_baseline(spark, data_dir):
    renewals = staged_events(spark, data_dir).where(
        "event_type = 'renewal' AND year(event_date) = 2024"
    )
    yearly_counts = dict(rows(renewals.groupBy("product_type").count()))
    days = queries.renewal_volume_forecast(spark, data_dir).collect()
    assert len(days) == 90 * len(yearly_counts)
    error = sum(abs(day.forecast_count - day.actual_count) for day in days)
    assert error <= 0.8 * sum(
        abs(yearly_counts[d.product_type] / 366 - d.actual_count) for d in days
    )


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (policy_risk.cancellation_risk, "cancelled"),
        (policy_risk.expected_claims, "claim_count"),
        (partial(forecast_renewals, days=30), "actual_count"),
    ],
)
def test_future_events_do_not_leak_into_predictions(spark, odd_dir, model, outcome):
    events = staged_events(spark, odd_dir)
    predicted = model(events, CUTOFF).drop(outcome)
    assert_same_rows(
        predicted, model(events.where(happened_before(CUTOFF)), CUTOFF).drop(outcome)
    )
    assert all(0 <= row[-1] < math.inf for row in predicted.collect())


def test_future_premiums_do_not_leak_into_imputation(spark, odd_dir):
    events = staged_events(spark, odd_dir)
    masked = events.withColumn(
        "premium_amount", F.when(happened_before(CUTOFF), F.col("premium_amount"))
    )
    predicted = premiums.impute_premiums(events, CUTOFF).drop("premium_amount")
    assert_same_rows(
        predicted, premiums.impute_premiums(masked, CUTOFF).drop("premium_amount")
    )
    assert all(0 < row.predicted_premium < math.inf for row in predicted.collect())


@pytest.mark.parametrize("history", [[], ["2024-06-01"], ["2022-06-01"]])
def test_models_handle_empty_or_minimal_training_data(spark, history):
    records = [
        event("P1", "renewal", day, premium_amount=p)
        for day in history
        for p in ("80", None)
    ]
    events = clean_frame(spark, records)
    models = (
        premiums.impute_premiums,
        policy_risk.cancellation_risk,
        policy_risk.expected_claims,
    )
    for model in models:
        predictions = [row[-1] for row in model(events, CUTOFF).collect()]
        assert len(predictions) == len(history) and all(
            0 <= p <= 81 for p in predictions
        )
    assert rows(segment_customers(events)) == [("C1", 0, 1)] * len(history)
    assert premiums.price_sensitivity(events, CUTOFF).isEmpty()


def test_forecast_reproduces_weekly_seasonality(spark):
    mondays = [date(2024, 7, 1) + timedelta(weeks=weeks) for weeks in range(-70, 2)]
    events = clean_frame(
        spark, [event(kind="renewal", at=str(day)) for day in mondays * 3]
    )
    days = forecast_renewals(events, CUTOFF, 14).collect()
    assert [day.forecast_count for day in days] == pytest.approx(
        [day.actual_count for day in days]
    )


def test_forecast_is_robust_to_one_off_spike_of_duplicates(spark):
    dates = [CUTOFF - timedelta(days=days) for days in range(1, 500)]
    records = [
        event(kind="renewal", at=str(day)) for day in dates + [dates[360]] * 5000
    ]
    days = forecast_renewals(clean_frame(spark, records), CUTOFF, 14).collect()
    assert [day.forecast_count for day in days] == pytest.approx([1] * 14, abs=0.2)


def test_forecast_captures_annual_peak_per_product(spark):
    records = [
        event(kind="renewal", at=str(CUTOFF - timedelta(days=n)))
        for n in range(1, 1100)
    ]
    fleet_renewal = partial(event, kind="renewal", policy_type=product("fleet"))
    records += [fleet_renewal(at=f"{year}-07-03") for year in (2021, 2022, 2023)] * 200
    days = rows(forecast_renewals(clean_frame(spark, records), CUTOFF, 4))
    assert [day[-1] for day in days] == pytest.approx([1, 0, 1, 0, 1, 200, 1, 0], abs=1)


def test_models_learn_price_and_risk_for_each_of_100_frequent_regions(spark):
    records = []
    for i in range(3000):
        region = i % 100
        policy_event = partial(
            event, f"P{i}", region=f"R{region}", premium_amount=str(100 + region)
        )
        records.append(policy_event("purchase", "2023-01-01"))
        if region % 2 and i < 2000:
            records += [
                policy_event(k, "2024-01-01")
                for k in ("claim", "cancellation", "renewal")
            ]
        if i < 100:
            records.append(policy_event("renewal", "2024-08-01"))
    events = clean_frame(spark, records)
    prices = rows(
        premiums.impute_premiums(events, CUTOFF), "premium_amount", "predicted_premium"
    )
    assert [predicted for _, predicted in prices] == pytest.approx(
        range(100, 200), rel=0.03
    )
    for model in (policy_risk.cancellation_risk, policy_risk.expected_claims):
        scores = {policy: score for policy, _, score in model(events, CUTOFF).collect()}
        low_risk, high_risk = (
            [scores[f"P{n}"] for n in range(start, 3000, 2)] for start in (2900, 2901)
        )
        assert min(high_risk) > 3 * max(low_risk)


def test_expected_claims_reflect_history_of_high_frequency_policy(spark):
    records = [event(f"P{i}", "purchase", "2022-01-01") for i in range(200)]
    records += [event(f"P{i}", "claim", "2024-01-01") for i in range(1, 21)]
    for year in (2023, 2024):
        records += [
            event("P0", "claim", f"{year}-03-01T00:{minute:02}") for minute in range(50)
        ]
    predicted = policy_risk.expected_claims(clean_frame(spark, records), CUTOFF)
    actual = dict(rows(predicted, "policy_id", "expected_claims"))
    assert actual["P0"] == pytest.approx(50, rel=0.1) and actual[
        "P99"
    ] == pytest.approx(0.1, rel=0.2)


def test_price_sensitivity_keeps_large_increases_and_short_terms_and_is_robust_to_outlier(
    spark,
):
    renewals = [(100, False)] * 40 + [(300, True)] * 40 + [(10_000, False)]
    records = []
    for i, (price, cancelled) in enumerate(renewals):
        records.append(event(f"P{i}", "purchase", "2022-12-30", premium_amount="100"))
        records.append(
            event(f"P{i}", "renewal", "2023-01-01", premium_amount=str(price))
        )
        records += [event(f"P{i}", "cancellation", "2023-02-01")] * cancelled
    (group,) = premiums.price_sensitivity(clean_frame(spark, records), CUTOFF).collect()
    assert group.renewal_count == 81
    assert group.effect == pytest.approx(math.log(1.1) / math.log(3), rel=0.06)


def test_price_sensitivity_recovers_simulated_effect(spark):
    rng = random.Random(0)
    true_effects = {"auto": 0.2, "home": 0.0}
    records = []
    for i in range(4000):
        product_type = rng.choice(list(true_effects))
        steps = rng.choice([0, 1, 2])
        policy_event = partial(event, f"P{i}", policy_type=product(product_type))
        renewal = policy_event(
            "renewal", "2023-01-01", premium_amount=str(100 * 1.1**steps)
        )
        records += [
            policy_event("purchase", "2022-01-01", premium_amount="100"),
            renewal,
            renewal,
        ]
        if rng.random() < 0.1 + true_effects[product_type] * steps:
            records.append(policy_event("cancellation", "2023-02-01"))
    fleet_prices = [(f"2023-01-{day:02}", str(100 + day)) for day in range(1, 29)]
    records += [
        event("fleet", "renewal", day, premium_amount=price)
        for day, price in fleet_prices
    ]
    estimates = premiums.price_sensitivity(
        clean_frame(spark, records), CUTOFF
    ).collect()
    assert sum(group.renewal_count for group in estimates) == 4000 + 27
    for group in estimates:
        assert group.standard_error < 0.02
        assert group.credible_effect == pytest.approx(
            true_effects[group.product_type], abs=0.04
        )


def test_anomalous_claims_rank_first_with_reason_codes(spark):
    records = []
    for i in range(60):
        policy_event = partial(event, f"P{i}", customer_id=f"C{i}")
        records += [
            policy_event("purchase", "2023-01-01"),
            policy_event("claim", "2023-09-01"),
        ]
    records += [
        event("P0", "cancellation", "2023-08-01", customer_id="C0"),
        event("early", "purchase", "2023-09-01", customer_id="early"),
        *[event("early", "claim", "2023-09-02", customer_id="early")] * 2,
        event(
            "bare", "claim", customer_id="bare", policy_type=None, coverage_amount=None
        ),
    ]
    ranked = rows(
        score_claims(clean_frame(spark, records)),
        "review_rank",
        "policy_id",
        "main_reason",
    )
    assert ranked[:2] == [
        (1, "P0", "after_cancellation"),
        (2, "early", "soon_after_purchase"),
    ]
    assert [(rank, reason) for rank, _, reason in ranked[2:]] == [
        (n, None) for n in range(3, 63)
    ]

"""Hand-computed edge cases: midnight boundaries, ties, thresholds and null groups."""

from datetime import date
from functools import partial

from pytest import approx

from policymart.analytics import claims, lifecycle, portfolio, pricing
from policymart.model import queries as model
from policymart.model.build import rebuild_crosswalk
from policymart.quality import consistency, monitoring, reconciliation
from tests.comparing import rows
from tests.made_up import clean_frame, event, product, raw_frame, utc, write_tables

NEW_YEAR = date(2025, 1, 1)
LAST_INSTANT = "T23:59:59.999999"


def test_status_as_of_cutoff_is_exclusive_for_event_and_arrival_time(spark):
    records = [
        event("P1", "purchase", "2024-06-01"),
        event("P1", "cancellation", "2025-01-01"),
        event("P2", "purchase", "2024-06-01"),
        event("P2", "cancellation", "2024-06-01", landed_at=utc("2025-01-01")),
        event(
            "P3", "renewal", "2024-12-31" + LAST_INSTANT, landed_at=utc("2025-01-02")
        ),
    ]
    assert rows(lifecycle.status_as_of(clean_frame(spark, records), NEW_YEAR)) == [
        ("P1", "active", "C1", utc("2024-06-01"), "active", False),
        ("P2", "inactive", "C1", utc("2024-06-01"), "active", True),
        ("P3", "active", "C1", utc("2024-12-31" + LAST_INSTANT), None, True),
    ]


def test_renewal_is_due_within_30_days_and_overdue_after_due_date(spark):
    starts = ["2024-01-01", "2024-01-02", "2024-02-01", "2024-02-02"]
    events = clean_frame(
        spark, [event(f"P{n}", "purchase", day) for n, day in enumerate(starts)]
    )
    assert rows(
        lifecycle.renewals_due(events, NEW_YEAR), "due_date", "days_left", "due_state"
    ) == [
        (date(2024, 12, 31), -1, "overdue"),
        (date(2025, 1, 1), 0, "due"),
        (date(2025, 1, 31), 30, "due"),
    ]


def test_daily_active_policies_uses_end_of_day_status(spark):
    records = [
        event("P1", "purchase", "2020-05-05"),
        event("P1", "cancellation", "2024-01-03"),
        *(event("P2", kind, "2024-01-02") for kind in ("purchase", "cancellation")),
        event("P3", "renewal", "2024-01-02" + LAST_INSTANT, policy_type=None),
    ]
    days = rows(portfolio.active_policies_daily(clean_frame(spark, records), 2024))
    assert len(days) == 2 * 366
    assert [day[1:] for day in days[:6]] == [
        *[("auto", 1), (None, 0)],
        *[("auto", 1), (None, 1)],
        *[("auto", 0), (None, 1)],
    ]


def test_policy_transfer_counts_one_lost_and_one_gained_customer(spark):
    records = [
        event("P1", "purchase", "2023-12-31" + LAST_INSTANT),
        event("P1", "renewal", "2024-02-01", customer_id="C2"),
        event("P2", "purchase", "2024-02-29", customer_id="C2"),
        event("P1", "cancellation", "2024-03-01", customer_id="C2"),
    ]
    months = rows(portfolio.active_customers_monthly(clean_frame(spark, records), 2024))
    assert [month[1:] for month in months] == [(1, 0, 0), (1, 1, 1)] + [(1, 0, 0)] * 10


def test_movements_ignore_repeat_cancellations_and_split_reactivations_from_new_business(
    spark,
):
    records = [
        event("P1", "purchase", "2023-12-31" + LAST_INSTANT),
        *[event("P1", "cancellation", "2024-01-01")] * 2,
        event("P1", "purchase", "2024-02-01"),
        *(event("P2", kind, "2024-02-10") for kind in ("cancellation", "renewal")),
    ]
    assert rows(portfolio.movement_monthly(clean_frame(spark, records), 2024))[:2] == [
        (date(2024, 1, 1), "auto", 1, 0, 0, 1, 0, 1.0),
        (date(2024, 2, 1), "auto", 0, 1, 1, 0, 2, None),
    ]


def test_cohort_retention_keeps_cohort_size_fixed_and_counts_reactivations(spark):
    records = [
        event("P1", "purchase", "2024-10-31" + LAST_INSTANT),
        *(event("P2", kind, "2024-10-01") for kind in ("purchase", "cancellation")),
        event("P2", "purchase", "2024-12-01"),
        event("P3", "renewal", "2024-10-05"),
    ]
    actual = rows(portfolio.cohort_retention(clean_frame(spark, records), NEW_YEAR))
    october = date(2024, 10, 1)
    assert actual == [
        (october, 0, 2, 1, 0.5),
        (october, 1, 2, 1, 0.5),
        (october, 2, 2, 2, 1.0),
    ]


def test_survival_curve_counts_policy_censored_on_cancellation_day_as_at_risk(spark):
    records = [
        *(event("P1", kind, "2024-01-01") for kind in ("purchase", "cancellation")),
        event("P2", "purchase", "2024-01-01"),
        event("P2", "cancellation", "2024-01-11"),
        event("P3", "purchase", "2024-12-22"),
        *(event("P4", kind, "2024-01-01") for kind in ("cancellation", "purchase")),
    ]
    curve = rows(portfolio.survival_curve(clean_frame(spark, records), NEW_YEAR))
    assert curve == [("auto", 0, 4, 1, 0.75), ("auto", 10, 3, 1, approx(0.5))]


def test_claim_frequency_is_null_without_exposure(spark):
    records = [
        event("P1", "purchase", "2023-05-01"),
        event("P1", "cancellation", "2024-07-02"),
        *(
            event("P1", "claim", day)
            for day in ("2024-01-01", "2024-12-31", "2025-01-01")
        ),
        event("P2", "claim", region=None),
    ]
    assert rows(
        claims.claim_frequency_by_segment(clean_frame(spark, records), 2024)
    ) == [
        ("auto", "Fenmoor", 1, 0.5, 2, 4.0),
        ("auto", None, 0, 0.0, 1, None),
    ]


def test_tail_factor_uses_oldest_of_48_months_and_ignores_outlier_date(spark):
    months = [f"{2021 + n // 12}-{n % 12 + 1:02}-01" for n in range(48)]
    records = [
        event(f"P{n}", "claim", day, landed_at=utc(day))
        for day in months
        for n in range(4)
    ]
    records += [
        event("late", "claim", day)
        for day in ("2021-01-31", "2021-01-31", "1970-01-01")
    ]
    actual = rows(claims.unreported_claims(clean_frame(spark, records), NEW_YEAR))
    assert actual[:2] == [
        (date(1970, 1, 1), 1, 1.0, 0.0),
        (date(2021, 1, 1), 5, 1.0, 0.0),
    ]
    assert [month[1:] for month in actual[2:]] == [(4, 1.25, 1.0)] * 47


def test_premium_cube_distinguishes_null_region_from_grand_total(spark):
    records = [event(premium_amount="10"), event(region=None, premium_amount=None)]
    records.append(event(kind="claim"))
    cube = pricing.premium_cube(clean_frame(spark, records)).filter(
        "rollup_level >= 14"
    )
    assert rows(cube.drop("event_year", "product_type", "brand")) == [
        (14, "Fenmoor", 1, 1, 10.0, 10.0),
        (14, None, 1, 1, None, None),
        (15, None, 2, 1, 10.0, 10.0),
    ]


def test_price_change_uses_latest_premium_with_strictly_earlier_timestamp(spark):
    prices = [
        ("2021", "0"),
        ("2022", "100"),
        ("2022", "80"),
        ("2023", None),
        ("2024", "120"),
    ]
    records = [
        event("P1", "renewal", f"{year}-01-01", premium_amount=p) for year, p in prices
    ]
    changes = pricing.price_changes(clean_frame(spark, records))
    assert rows(changes, "source_pos", "previous_premium", "price_ratio") == [
        *[(1, None, None), (2, 0.0, None), (3, 0.0, None)],
        *[(4, 80.0, None), (5, 80.0, 1.5)],
    ]


def test_year_over_year_keeps_months_present_in_only_one_year(spark):
    prices = [
        ("2023-01-01", "10"),
        ("2024-01-31", "20"),
        ("2024-01-31" + LAST_INSTANT, "50"),
    ]
    prices += [("2024-02-01", None), ("2023-12-31", "7"), ("2025-01-01", "9")]
    records = [
        event("P1", "renewal", ts, premium_amount=p, policy_type=None)
        for ts, p in prices
    ]
    assert rows(pricing.renewals_year_over_year(clean_frame(spark, records), 2024)) == [
        (1, None, 2, 1, 2.0, 35.0, 10.0),
        (2, None, 1, 0, None, None, None),
        (12, None, 0, 1, 0.0, None, 7.0),
    ]


def test_premium_on_iqr_fence_is_not_an_outlier(spark):
    amounts = [69.99, 70, 100, 102, 105, 108, 110, 140, 140.01]
    events = clean_frame(
        spark, [event(premium_amount=str(p), policy_type=None) for p in amounts]
    )
    actual = rows(
        pricing.premium_outliers(events), "premium_amount", "q1", "q3", "side"
    )
    assert actual == [(69.99, 100, 110, "low"), (140.01, 100, 110, "high")]


def test_premium_is_earned_until_next_event_without_counting_duplicates(spark):
    records = [
        *[event("P1", "purchase", "2024-01-30", premium_amount="50")] * 2,
        event("P1", "cancellation", "2024-02-04"),
        event("P2", "renewal", "2023-01-02", premium_amount="365"),
        event("P3", "renewal", "2023-01-01"),
    ]
    assert rows(pricing.earned_premium_monthly(clean_frame(spark, records), 2024)) == [
        (date(2024, 1, 1), "auto", 2, 21.0),
        (date(2024, 2, 1), "auto", 1, 30.0),
    ]


def test_issues_are_grouped_by_utc_arrival_month(spark):
    jan_event = partial(event, landed_at=utc("2024-01-31" + LAST_INSTANT))
    records = [
        jan_event(None),
        jan_event(None, source_file="b.json"),
        jan_event(),
        jan_event(),
    ]
    raw = raw_frame(spark, [*records, event(kind="", landed_at=utc("2024-02-01"))])
    assert rows(monitoring.issues_by_month(raw)) == [
        (date(2024, 1, 1), "missing_policy_id", 2, 2, 0.5),
        (date(2024, 2, 1), "invalid_event_type", 1, 1, 1.0),
        (date(2024, 2, 1), "missing_event_type", 1, 1, 1.0),
    ]


def test_14_day_delay_is_not_late_and_simultaneous_arrivals_are_in_order(spark):
    days = [(20, 15), (1, 15), (2, 17), (20, 21)]
    records = [
        event(at=f"2024-03-{day:02}", landed_at=utc(f"2024-03-{arrival}"))
        for day, arrival in days
    ]
    actual = rows(monitoring.arrival_delays(clean_frame(spark, records)))
    assert actual == [(date(2024, 3, 1), 4, 1, 1, 7.5, 1)]


def test_attribute_conflicts_ignore_nulls_but_not_empty_strings(spark):
    regions = [
        ("P1", None),
        ("P1", "Ashby"),
        ("P1", ""),
        ("P1", ""),
        ("P2", None),
        ("P2", "Ashby"),
    ]
    events = clean_frame(
        spark, [event(policy, region=region) for policy, region in regions]
    )
    actual = rows(consistency.attribute_conflicts(events))
    assert actual == [("P1", "region", 2, "Ashby", "", 2, True)]


def test_sequence_check_breaks_timestamp_ties_by_input_order(spark):
    kinds = [
        "renewal",
        "purchase",
        "cancellation",
        "claim",
        "cancellation",
        "renewal",
        "renewal",
    ]
    actual = consistency.out_of_sequence_events(
        clean_frame(spark, [event(kind=k) for k in kinds])
    )
    assert rows(actual, "source_pos", "anomaly", "previous_type") == [
        (1, "no_purchase", None),
        (2, "purchase_while_active", "renewal"),
        (5, "repeat_cancellation", "cancellation"),
        (6, "renewal_after_cancellation", "cancellation"),
    ]


def test_redelivery_diff_compares_raw_values_line_by_line(spark):
    history = [event(), event(None), event("P3"), event(source_file="only-before.json")]
    delivery = [
        event(),
        event(premium_amount="250.50"),
        event(source_file="new.json"),
        event(""),
    ]
    dfs = (raw_frame(spark, records) for records in (history, delivery))
    assert rows(reconciliation.diff_redelivered_lines(*dfs)) == [
        ("a.json", 2, "changed", "policy_id,premium_amount", False, True),
        ("a.json", 3, "withdrawn", None, True, None),
        ("a.json", 4, "added", None, None, False),
    ]


def test_crosswalk_maps_rekeyed_added_and_removed_members(spark):
    history = [
        event("P2", policy_type=None),
        event("P3", source_file="b.json", region="Ashby"),
    ]
    delivery = raw_frame(spark, [event("P10", policy_type=None, region=None)], "b.json")
    assert rows(
        rebuild_crosswalk(raw_frame(spark, history), delivery).drop("dimension")
    ) == [
        ("Ashby", None, 1, None),
        ("C1", None, 1, 1),
        ("Fenmoor", None, 2, 1),
        ("P10", None, None, 1),
        ("P2", None, 1, 2),
        ("P3", None, 2, None),
        ("auto", "Larkspur", 1, None),
        (None, None, 2, 1),
    ]


def test_union_keeps_duplicates_and_fills_missing_columns_with_null(spark, tmp_path):
    typed_record = {
        "policy_type": {"type": "pet"},
        "age_of_insured": 44,
        "sales_channel": "web",
    }
    input_dir = write_tables(tmp_path, [event(None)], [], [typed_record, typed_record])
    columns = [
        "origin",
        "source_pos",
        "product_type",
        "age_of_insured",
        "region",
        "sales_channel",
    ]
    assert rows(model.union_by_name(spark, input_dir), *columns) == [
        ("raw_events", 1, "auto", 37.0, "Fenmoor", None),
        *[("typed_events", None, "pet", 44.0, None, "web")] * 2,
    ]


def test_sort_breaks_timestamp_ties_by_input_order_regardless_of_format(
    spark, tmp_path
):
    timestamps = [
        "2024-01-01T01:00+01:00",
        "2024-01-01",
        "soon",
        "2023-12-31" + LAST_INSTANT,
    ]
    input_dir = write_tables(
        tmp_path, [event(f"P{n}", at=ts) for n, ts in enumerate(timestamps)]
    )
    actual = rows(
        model.sort_events_by_time(spark, input_dir), "row_no", "event_sk", "policy_id"
    )
    assert actual == [(1, 3, "P3"), (2, 1, "P0"), (3, 2, "P1")]

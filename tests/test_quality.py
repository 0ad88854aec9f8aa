"""Test data quality reports that have no exact SQL equivalent, and their edge cases."""

import pytest

from policymart import crosscheck
from policymart.quality.consistency import spelling_variants
from policymart.quality.monitoring import distribution_drift, rejects_by_file
from policymart.quality.profiling import find_frequent_values, profile_fields
from policymart.schemas import EVENT_FIELDS
from policymart.sources import tables
from tests.comparing import rows, run_sql
from tests.made_up import clean_frame, event, raw_frame


@pytest.mark.parametrize("partitions", [1, 13])
def test_frequent_value_estimates_are_within_error_bounds(
    spark, sample_data, partitions
):
    data_dir = str(sample_data / "sf0.1")
    raw_df = tables.raw_events(spark, data_dir)
    tolerance = raw_df.count() / 1000
    columns = (
        run_sql(data_dir, crosscheck.statement("id_frequencies")).to_pydict().values()
    )
    exact = {(field, value): count for field, value, count in zip(*columns)}
    approx = {
        row[:2]: row[2]
        for row in rows(find_frequent_values(raw_df.repartition(partitions)))
    }
    assert {
        value for value, count in exact.items() if count >= 2 * tolerance
    } <= approx.keys()
    for value, estimate in approx.items():
        assert exact[value] >= tolerance and abs(estimate - exact[value]) <= tolerance


def test_variants_map_to_most_frequent_spelling(spark):
    variants = ["LÉVEN", "Le\N{COMBINING ACUTE ACCENT}ven", "Leven ", "Ｌéven"]
    regions = ["Léven", "Léven", *variants, "Levens", "", None]
    variants_df = spelling_variants(
        clean_frame(spark, [event(region=name) for name in regions])
    )
    assert rows(variants_df) == [
        ("region", name, 1, "Léven", 2) for name in sorted(variants)
    ]


def test_file_alert_requires_both_row_count_and_reject_rate_thresholds(spark):
    file_counts = {"at the rate": (20, 4), "beyond": (20, 5), "too small": (19, 19)}
    events = [
        event(None if line < reject_count else "P1", source_file=name)
        for name, (line_count, reject_count) in file_counts.items()
        for line in range(line_count)
    ]
    alerts_df = rejects_by_file(raw_frame(spark, events)).filter("alert")
    assert rows(alerts_df) == [("beyond", 20, 5, 0.25, "missing_policy_id", True)]


def test_profile_of_empty_extract_includes_all_fields(spark):
    expected = [(name, 0, 0, 0, None, None, 0, 0) for name in sorted(EVENT_FIELDS)]
    assert rows(profile_fields(raw_frame(spark, []))) == expected


def test_drift_reports_zero_shares_for_empty_delivery(spark):
    drift_df = distribution_drift(
        clean_frame(spark, [event()]), clean_frame(spark, []), ["region"]
    )
    assert rows(drift_df) == [("region", "Fenmoor", 1, 0, 1.0, 0.0, 0.5)]

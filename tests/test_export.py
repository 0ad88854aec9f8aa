"""Tests for the pseudonymised export. All secrets are dummy values."""

import hmac

import pytest

from policymart.plans.export import export_masked_events, mask_events
from tests.comparing import final_plan, rows
from tests.made_up import clean_frame, event


@pytest.mark.parametrize("secret", ["made-up secret", "longer than one block é" * 5])
def test_tokens_match_hmac_of_id(spark, secret):
    def hmac_token(identifier: str) -> str:
        return hmac.new(secret.encode(), identifier.encode(), "sha256").hexdigest()

    ids = ["P1", "p1", "P1 ", "🌊", "P1"]
    masked = mask_events(clean_frame(spark, map(event, ids)), secret)
    expected = [
        (n, hmac_token(policy), hmac_token("C1"))
        for n, policy in enumerate(ids, start=1)
    ]
    assert rows(masked, "event_sk", "policy_token", "customer_token") == expected


def test_secret_does_not_leak_into_query_plan(spark):
    plan = final_plan(mask_events(clean_frame(spark, [event()]), "made-up secret"))
    assert "made-up secret" not in plan and "3636363636" not in plan


def test_rejects_empty_secret(spark):
    with pytest.raises(ValueError, match="secret"):
        mask_events(clean_frame(spark, [event()]), "")


def test_export_omits_raw_ids_timestamps_exact_ages_and_regions(spark, tmp_path):
    bands = {
        "-0.5": None,
        "0": 0,
        "39.9": 30,
        "119": 110,
        "120": None,
        "1e300": None,
        None: None,
    }
    events = clean_frame(spark, [event(age_of_insured=age) for age in bands])
    exported = export_masked_events(events, str(tmp_path / "export"), "made-up secret")
    assert [band for _, band in rows(exported, "event_sk", "age_band")] == list(
        bands.values()
    )
    assert spark.read.parquet(str(tmp_path / "export")).columns == [
        *("event_sk", "policy_token", "customer_token", "event_date", "event_type"),
        *("product_type", "brand", "age_band", "premium_amount"),
    ]

"""Tests for shuffle volume when loads and merges update the fact table and daily medians."""

import math
import random

import pytest

from policymart import storage
from policymart.model import star
from policymart.model.build import build_keys, select_model_columns
from policymart.model.queries import staged_events
from policymart.operators import joins, quantiles
from policymart.plans.merge import merge_delivery
from policymart.plans.refresh import load_extract
from policymart.schemas import FACT, RENEWALS_MART
from policymart.scratch import materialize
from policymart.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, rows
from tests.made_up import event, raw_frame
from tests.volume.plans import shuffled_columns


@pytest.fixture
def ranked_values(monkeypatch):
    """Record how many distinct values each quantile call ranks, with ``is_tiny`` forced False."""
    counts = []

    def spy_materialize(df, label):
        materialized_df = materialize(df, label)
        if label == "value-counts":
            counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(joins, "is_tiny", lambda df: False)
    monkeypatch.setattr(quantiles, "materialize", spy_materialize)
    return counts


def test_merge_does_not_shuffle_tail_premiums_or_new_segment(
    spark, tmp_path, monkeypatch, ranked_values
):
    warehouse = Warehouse(spark, str(tmp_path))
    shuffles = []
    original_write = storage.write_table

    def make_renewals(name, premiums):
        data = [
            event("P1", "renewal", premium_amount=str(p), source_file=name)
            for p in premiums
        ]
        return raw_frame(spark, data).coalesce(1)

    def spy_write_table(df, path, *args, **kwargs):
        if f"{FACT}.parquet/segment=" in path:
            shuffles.append(shuffled_columns(df))
        original_write(df, path, *args, **kwargs)

    monkeypatch.setattr(storage, "write_table", spy_write_table)
    load_extract(warehouse, make_renewals("a.json", range(1, 201)))
    merge_delivery(warehouse, make_renewals("b.json", range(201, 301)))
    assert rows(warehouse.read(RENEWALS_MART), "renewal_count", "median_premium") == [
        (300, 150.5)
    ]
    assert len(ranked_values) == 2 and max(ranked_values) < 30
    assert shuffles == [[]] and warehouse.read(FACT).count() == 300


@pytest.mark.parametrize("wanted", [{"median": 0.5}, {"low": 0.25, "high": 0.9}])
def test_tail_pruning_does_not_change_quantiles(spark, ranked_values, wanted):
    rng = random.Random(0)
    edge_cases = [
        None,
        0.0,
        -0.0,
        7.0,
        7.0,
        1e308,
        -1e308,
        math.inf,
        -math.inf,
        math.nan,
    ]
    data = [(rng.randrange(60), rng.choice(edge_cases)) for _ in range(200)] + [
        (-1, None)
    ]
    data += [
        (rng.choice([None, *range(30)]), rng.uniform(-50, 200)) for _ in range(600)
    ]
    df = spark.createDataFrame(data, "key int, value double")
    unpruned, pruned = (
        quantiles.exact_quantiles(df, ["key"], "value", wanted, stored=stored).collect()
        for stored in (False, True)
    )
    assert sorted(map(repr, pruned)) == sorted(map(repr, unpruned))
    assert ranked_values[1] < ranked_values[0]


def test_matched_products_and_regions_are_shuffled_as_surrogate_keys(
    spark, odd_dir, monkeypatch
):
    events = materialize(
        select_model_columns(staged_events(spark, odd_dir)).distinct(), "events"
    )
    unmatched_region = events.selectExpr("min(region)").first()[0]
    keys = build_keys(events)
    keys["dim_region"] = keys["dim_region"].filter(
        keys["dim_region"].region != unmatched_region
    )
    lookup_inputs = []
    original_lookup = joins.lookup_in_runs

    def spy_lookup_in_runs(df, *args):
        lookup_inputs.append(df)
        return original_lookup(df, *args)

    monkeypatch.setattr(joins, "lookup_in_runs", spy_lookup_in_runs)
    monkeypatch.setattr(
        joins, "fits_in", lambda df, limit: "policy_sk" not in df.columns
    )
    fact = star.build_fact(events, star.event_numbering(events), keys)
    assert set(rows(lookup_inputs[0], "product_type", "brand", "region")) == {
        (None, None, None),
        (None, None, unmatched_region),
    }
    (payload_cols,) = (
        columns for columns in shuffled_columns(fact) if "premium_amount" in columns
    )
    assert "event_date" not in payload_cols
    assert_same_rows(
        fact,
        star.attach_keys(star.assign_event_keys(events), keys).select(*fact.columns),
    )

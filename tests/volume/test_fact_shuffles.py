"""Tests for building the fact table when the dimensions are too large to broadcast."""

import pytest

from policymart.model import star
from policymart.model.build import build_keys, select_model_columns
from policymart.model.queries import staged_events
from policymart.operators import joins, numbering
from policymart.scratch import materialize
from tests.comparing import assert_same_rows
from tests.volume.plans import shuffled_columns


@pytest.mark.parametrize("block_limit", [-1, 2**27])
def test_full_event_rows_are_shuffled_once(
    spark, odd_dir, as_if_large, monkeypatch, block_limit
):
    events = materialize(
        select_model_columns(staged_events(spark, odd_dir)).distinct(), "events"
    )
    with monkeypatch.context() as patch:
        patch.setattr(numbering, "RUN_ROWS", 100, raising=False)
        patch.setattr(joins, "BROADCAST_LIMIT_BYTES", 2**27)
        partial_keys = build_keys(events.filter("source_pos % 5 = 0"))
        expected = star.attach_keys(star.assign_event_keys(events), partial_keys)
        patch.setattr(joins, "BROADCAST_LIMIT_BYTES", block_limit)
        event_numbers = star.event_numbering(events)
        patch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
        fact = star.build_fact(events, event_numbers, partial_keys)
    assert sum("premium_amount" in columns for columns in shuffled_columns(fact)) == 1
    assert_same_rows(fact, expected.select(*fact.columns))

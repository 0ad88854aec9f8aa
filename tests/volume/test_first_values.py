"""Tests for minimizing shuffled columns when finding each policy's first non-null attributes."""

import random
import re

from policymart.functions.aggregates import first_known
from policymart.model.events import INPUT_ORDER, POLICY_ATTRIBUTES
from policymart.model.star import DIMENSIONS
from tests.comparing import assert_same_rows
from tests.volume.plans import explain_plan


def test_complete_events_use_one_aggregate_for_all_attributes(spark):
    rng = random.Random(0)
    data = [
        (
            f"P{rng.randrange(150)}",
            rng.choice(["a.json", "b.json", None]),
            rng.choice([pos, pos, None]),
            *(rng.choice(["", "x", "y", "z", None]) for _ in POLICY_ATTRIBUTES),
        )
        for pos in range(600)
    ]
    attributes_ddl = ", ".join(f"{name} string" for name in POLICY_ATTRIBUTES)
    schema = f"policy_id string, source_file string, source_pos long, {attributes_ddl}"
    events = spark.createDataFrame(data + data[:50], schema)
    members = DIMENSIONS["dim_policy"].members(events)
    agg_exprs = (
        first_known(name, INPUT_ORDER).alias(name) for name in POLICY_ATTRIBUTES
    )
    assert_same_rows(members, events.groupBy("policy_id").agg(*agg_exprs))
    partial_aggs = re.search(r"\[partial_min.*", explain_plan(members))[0]
    pattern = ", ".join(
        rf"{name}, {name}#\w+" for name in (*INPUT_ORDER, *POLICY_ATTRIBUTES)
    )
    assert len(re.findall(pattern, partial_aggs)) == 1

"""Test data builders. All events, ids and brands are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from policymart.model.cleaning import split_events
from policymart.schemas import EVENT_FIELDS, EVENT_FIXES, RAW_EVENTS

RAW_COLUMNS = to_arrow_schema(RAW_EVENTS)
TYPED_COLUMNS = pa.schema(
    {
        "customer_id": pa.string(),
        "policy_id": pa.string(),
        "event_timestamp": pa.timestamp("us", "UTC"),
        "event_type": pa.string(),
        "policy_type": pa.struct({"type": pa.string(), "brand": pa.string()}),
        "coverage_amount": pa.int64(),
        "premium_amount": pa.float64(),
        "age_of_insured": pa.int32(),
        "sales_channel": pa.string(),
    }
)


def utc(text: str) -> datetime:
    """Parse an ISO date or datetime as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def event(
    policy: str | None = "P1",
    kind: str | None = "purchase",
    at: str | None = "2024-03-04",
    **fields,
) -> dict:
    """Build a raw event whose default values pass validation."""
    return {
        "policy_id": policy,
        "customer_id": "C1",
        "event_type": kind,
        "event_timestamp": at,
        "policy_type": product("auto"),
        "premium_amount": "250.5",
        "coverage_amount": "18000",
        "age_of_insured": "37",
        "region": "Fenmoor",
        **fields,
    }


def product(product_type: str | None, brand: str | None = "Larkspur") -> str:
    """Format a product as the dict literal that source systems send."""
    return str({"type": product_type, "brand": brand})


def raw_table(events: Iterable[Mapping], source_file: str = "a.json") -> pa.Table:
    """Build a staged Arrow table of events. Lineage defaults to consecutive lines of one file."""
    lineage = {"source_file": source_file, "landed_at": utc("2024-12-01")}
    rows = [
        {**lineage, "source_pos": line, **row}
        for line, row in enumerate(events, start=1)
    ]
    return pa.Table.from_pylist(rows, RAW_COLUMNS)


def raw_frame(
    spark: SparkSession, events: Iterable[Mapping], source_file: str = "a.json"
) -> DataFrame:
    """Return the output of `raw_table` as a Spark DataFrame."""
    return spark.createDataFrame(raw_table(events, source_file), RAW_EVENTS)


def clean_frame(spark: SparkSession, events: Iterable[Mapping]) -> DataFrame:
    """Validate raw events and return the clean rows as a DataFrame."""
    return split_events(raw_frame(spark, events)).clean


def write_lines(input_dir: Path, files: Mapping[str, Iterable[str | Mapping]]) -> str:
    """Write input files and return their directory. Mappings become JSON; strings are unchanged."""
    input_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        path = input_dir / name
        path.parent.mkdir(exist_ok=True)
        serialized = (
            line if isinstance(line, str) else json.dumps(line) for line in lines
        )
        path.write_bytes("".join(f"{text}\n" for text in serialized).encode())
    return str(input_dir)


def generate_edge_case_events(
    seed: int, count: int, files: list[str], policies: int = 150
) -> list[dict]:
    """Generate raw events with few distinct timestamps, many on date boundaries.

    The data is skewed: one policy has about a third of the events.
    """
    rng = random.Random(seed)
    boundaries = [
        "2023-01-01",
        "2023-07-01",
        "2024-01-01",
        "2024-03-01",
        "2025-01-01",
        "2025-07-01",
    ]
    day_offsets = [
        timedelta(days=days) for days in (0, 0, 7, 14, 27, 28, 30, -335, -365)
    ]
    jitter = [timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1)]

    def maybe_replace(default: object, *edge_cases: object) -> object:
        return (
            rng.choice(edge_cases) if rng.random() < 0.03 * len(edge_cases) else default
        )

    def generate_event(line: int) -> dict:
        policy = 0 if rng.random() < 1 / 3 else rng.randrange(policies)
        timestamp = (
            utc(rng.choice(boundaries)) + rng.choice(day_offsets) + rng.choice(jitter)
        )
        event_type = rng.choice(
            ["purchase", "renewal", "renewal", "cancellation", "claim"]
        )
        product_type = maybe_replace(
            ["auto", "home", "pet"][policy % 3], None, "", "unknown", "Auto"
        )
        return {
            "source_file": rng.choice(files),
            "source_pos": 3 * line + 1,
            "landed_at": timestamp
            + timedelta(days=rng.choice([-1, 0, 1, 14, 15, 400])),
            "policy_id": maybe_replace(f"P{policy}", rng.choice([None, "", " ", "p1"])),
            "customer_id": maybe_replace(
                f"C{policy % 20}", rng.choice([None, "", " "]), f"C{line}"
            ),
            "event_type": maybe_replace(event_type, rng.choice([None, "", "Renewal"])),
            "event_timestamp": maybe_replace(
                timestamp.isoformat(),
                timestamp.astimezone(
                    timezone(timedelta(hours=-9, minutes=-30))
                ).isoformat(),
                rng.choice([None, "", "soon", "1969-12-31 23:59", "2096-02-29"]),
            ),
            "policy_type": maybe_replace(
                product(
                    product_type, maybe_replace("Larkspur", None, "O'Dell", "Émeraude")
                ),
                None,
                "{",
            ),
            "premium_amount": maybe_replace(
                str(rng.randrange(400, 440) / 4), None, "", "0", "-5", "9e4"
            ),
            "coverage_amount": maybe_replace(
                str(rng.choice([5000, 9000])), None, "-1e9", "-3", "lots"
            ),
            "age_of_insured": maybe_replace(
                str(20 + policy % 60), None, "-1", "120", "0", "59.9"
            ),
            "region": maybe_replace(
                ["Fenmoor", "Ashby"][policy % 2], None, "", "Ａshby", "🌊", "ashby"
            ),
        }

    return [generate_event(line) for line in range(count)]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write all staged tables with edge-case rows and return the directory path."""
    rng = random.Random(0)
    history = generate_edge_case_events(
        1, 900, ["a.json", "B.json", "c 1+%.json", "é.json", "z.json"]
    )
    next_batch = generate_edge_case_events(2, 200, ["B.json", "d.json"], policies=170)
    next_batch.append({**next_batch[0], "source_file": "z.json", "policy_id": None})
    fixes = [
        {
            "fix_id": fix_id,
            "source_file": row["source_file"],
            "source_pos": row["source_pos"],
            "field_name": rng.choice([name, name, name, name.upper()]),
            "new_value": rng.choice(history)[name],
            "fixed_at": utc(rng.choice(["2025-08-01", "2025-08-02"])),
        }
        for fix_id, (row, name) in enumerate(
            (rng.choice(history), rng.choice(EVENT_FIELDS)) for _ in range(8000)
        )
    ]
    typed_events = [
        {
            **{name: row[name] for name in ("customer_id", "policy_id", "event_type")},
            "event_timestamp": rng.choice([row["landed_at"], None]),
            "policy_type": rng.choice(
                [None, {"type": "None"}, {"type": "pet", "brand": "null"}]
            ),
            "coverage_amount": rng.choice([None, 7, -999_999_999, -1_000_000_000]),
            "premium_amount": rng.choice([None, 1.5, float("nan"), float("-inf")]),
            "age_of_insured": rng.choice([None, -1, 44]),
            "sales_channel": rng.choice([None, "web"]),
        }
        for row in history[:60]
    ]
    return write_tables(
        data_dir,
        history,
        next_batch,
        typed_events + typed_events[:5],
        fixes + fixes[:100],
    )


def write_tables(
    data_dir: Path, history=(), next_batch=(), typed_events=(), fixes=()
) -> str:
    """Write the given rows as staged Parquet tables and return the directory path."""
    tables = {
        "raw_events": raw_table(history),
        "raw_events_next": raw_table(next_batch),
        "typed_events": pa.Table.from_pylist(list(typed_events), TYPED_COLUMNS),
        "event_fixes": pa.Table.from_pylist(list(fixes), to_arrow_schema(EVENT_FIXES)),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)

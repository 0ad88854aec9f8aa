"""Small synthetic corpora and shared assertions for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names used internally by the operators and their helpers.
INTERNAL_COLUMN_NAMES = [
    "row",
    "id",
    "text_hash",
    "host",
    "places",
    "matches",
    "index",
    "rank",
    "count",
    "found",
    "verdict",
    "fingerprint",
    "leads",
    "reusable",
    "encoded",
    "number",
    "_salt",
    "_point",
    "a.b",
]

SYLLABLES = {
    "aa": ["the", "ing", "wh", "ly", "ed", "sh"],
    "bb": ["sch", "ung", "keit", "über", "ß", "ge"],
    "cc": ["да", "нет", "ров", "ски", "жи", "ка"],
}


def generate_text(seed: int, word_count: int, lang: str = "aa") -> str:
    """Generate a deterministic line of synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(word_count)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text, language, source) tuples. The last two are optional."""
    rows_with_defaults = [(*row, *("aa", "site")[len(row) - 2 :]) for row in rows]
    rows_with_lengths = [
        (*row, None if row[1] is None else len(row[1])) for row in rows_with_defaults
    ]
    return spark.createDataFrame(rows_with_lengths, DOCUMENTS_SCHEMA).coalesce(2)


def edge_case_rows() -> list[tuple]:
    """Return edge cases: nulls in every column, empty/blank/long texts, duplicate rows and ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, generate_text(4, 40_000)),
        (5, generate_text(5, 300)),
        (5, generate_text(5, 300)),
        (5, generate_text(6, 300, "bb"), "bb"),
        (None, generate_text(7, 300, "cc"), "cc"),
        (None, None, None, None),
        (8, generate_text(8, 300) + " 🙂\x00\u2028 end", None, None),
    ]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of `INTERNAL_COLUMN_NAMES`, with the column name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES))


def assert_colliding_columns_preserved(result: DataFrame) -> None:
    """Assert that the columns added by `with_colliding_columns` are unchanged."""
    first_row = result.select(*(f"`{name}`" for name in INTERNAL_COLUMN_NAMES)).first()
    assert list(first_row) == INTERNAL_COLUMN_NAMES


def assert_no_python_udfs(result: DataFrame) -> None:
    """Assert that the physical plan has no Python, Pandas or Arrow nodes."""
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow"))

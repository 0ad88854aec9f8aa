"""Helpers for inspecting shuffles in a physical plan."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def explain_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including each node's input columns."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_node_input_columns(df: DataFrame, node_pattern: str) -> list[list[str]]:
    """Return the input column names of each plan node whose name matches ``node_pattern``."""
    matches = re.findall(
        rf"\) (?:{node_pattern})\b.*\nInput \[\d+\]: (.*)", explain_plan(df)
    )
    return [re.findall(r"(\w+)#", columns) for columns in matches]


def shuffled_columns(df: DataFrame) -> list[list[str]]:
    """Return the input column names of each shuffle."""
    return get_node_input_columns(df, "Exchange")

"""Helpers for labeling rows with the failure conditions they match."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


def label_failures(
    df: DataFrame, conditions: Mapping[str, str], label_col: str = "failure"
) -> DataFrame:
    """Return one row per input row and matching condition, labeled with the condition's name, in a single pass."""
    label_exprs = ", ".join(
        f"IF({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
    return df.selectExpr("*", f"explode(array({label_exprs})) AS {label_col}").filter(
        f"{label_col} IS NOT NULL"
    )

"""Build the settlement population: each year's final rosters, published separately and never affecting enrollment."""

from pyspark.sql import DataFrame

from rosterflow.functions.packing import flatten
from rosterflow.operators.enrichment import DETAIL_COLUMNS
from rosterflow.operators.staging import staged_columns

SETTLEMENT_COLUMNS = [
    *staged_columns("raw_assigned"),
    "aco_id",
    "t_stamp",
    "is_latest_delivery",
    "report_year",
    "period_start_date",
    "period_end_date",
    *DETAIL_COLUMNS,
]


def settlement_table(settled: DataFrame) -> DataFrame:
    """Flatten enriched settlement rows into the settlement table. The twelve months remain in wide format."""
    return flatten(settled, SETTLEMENT_COLUMNS)

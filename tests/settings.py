"""Context managers that temporarily override the Spark session's query planning settings."""

from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from rosterflow.operators import pruning
from rosterflow.sources import scratch


@contextmanager
def settings_of(spark: SparkSession, settings: dict[str, str]):
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@contextmanager
def planning_for_large_tables(spark: SparkSession):
    """Plan queries as if no table were small enough to broadcast and no partition small enough to coalesce."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with (
        settings_of(spark, settings),
        patch.object(scratch, "BROADCAST_LIMIT_BYTES", 0),
        patch.object(pruning, "PUSHED_NAMES", 0),
    ):
        yield

"""Helpers for running jobs ahead of the tests that check them. On small tables, jobs run well concurrently."""

import inspect
from dataclasses import dataclass

import pyarrow as pa
import pytest
from pyspark.sql import Row, SparkSession

from rosterflow.plans.output import Output
from rosterflow.registry import JOBS


@dataclass(frozen=True)
class JobOutcome:
    """A job's result table and the output location it published to."""

    table: pa.Table
    output: Output

    @property
    def rows(self) -> list[Row]:
        return [Row(**row) for row in self.table.to_pylist()]


def run_job(spark: SparkSession, job: str, source: str, folder: str) -> JobOutcome:
    options = (
        {"output": folder}
        if "output" in inspect.signature(JOBS[job]).parameters
        else {}
    )
    return JobOutcome(
        JOBS[job](spark, source, **options).toArrow(), Output(spark, folder)
    )


def parametrize_jobs(*jobs: str):
    """Parametrize a test so it receives an ``outcome`` for each of these jobs on each source."""
    return pytest.mark.parametrize("job", jobs)

"""Test running jobs in an externally created SparkSession."""

import pytest
from rosterflow.session import tuned

_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_READER_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"


@pytest.fixture
def foreign(spark):
    session = spark.newSession()
    session.conf.unset(_MAX_WRITERS_KEY)
    session.conf.unset(_LISTING_PARALLELISM_KEY)
    session.conf.set(_READER_BATCH_SIZE_KEY, "1000")
    return session


def settings(session) -> list[str | None]:
    return [
        session.conf.get(key, None)
        for key in (_MAX_WRITERS_KEY, _LISTING_PARALLELISM_KEY, _READER_BATCH_SIZE_KEY)
    ]


def test_config_is_restored_only_after_outermost_job_ends(foreign):
    @tuned
    def outer_job(spark):
        return tuned(settings)(spark), settings(spark)

    assert outer_job(spark=foreign) == (["25", "32", "1000"],) * 2
    assert settings(foreign) == [None, None, "1000"]

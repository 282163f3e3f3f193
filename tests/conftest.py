import os
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from functools import cache, partial
from inspect import signature
from pathlib import Path
from unittest.mock import patch

import pytest

from rosterflow.session import start_session
from rosterflow.sources.folders import Folder
from tests.expected import Expected
from tests.made_up import InputsBuilder
from tests.outcomes import JobOutcome, run_job
from tests.settings import settings_of
from tests.unruly import generate_fuzzed_inputs

# Spark's code generation compiles many thousands of classes during the tests.
_JVM_OPTIONS = (
    "-XX:ReservedCodeCacheSize=768m -XX:MetaspaceSize=1g -XX:+UseParallelGC -Xms3g"
)
# Read-only fixtures that concurrent tests can safely share.
_SHAREABLE_FIXTURES = {"spark", "sources", "corpus", "vocabulary", "ids_of"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module")
def interpreted(spark):
    """Disable code generation, for modules that run many wide plans on very few rows."""
    settings = {
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    }
    with settings_of(spark, settings):
        yield


@pytest.fixture(scope="session")
def sources(tmp_path_factory) -> dict[str, str]:
    """Return the input folders for the realistic, fuzzed and empty datasets."""
    empty_inputs = InputsBuilder()
    empty_inputs.rows.clear()
    return {
        "realistic": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "unruly": generate_fuzzed_inputs(seed=1).write(
            tmp_path_factory.mktemp("unruly")
        ),
        "empty": empty_inputs.write(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session", params=["realistic", "unruly", "empty"])
def source(request, sources) -> str:
    return sources[request.param]


@pytest.fixture(scope="session")
def expected_of():
    return cache(Expected)


@pytest.fixture
def expected(expected_of, source) -> Expected:
    return expected_of(source)


@pytest.fixture(scope="module")
def running_jobs(request, spark, source, tmp_path_factory):
    """Run the jobs of this module's selected tests concurrently and yield their futures by job."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "outcome" in item.fixturenames
    ]
    jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(6)
    yield {
        job: pool.submit(run_job, spark, job, source, str(tmp_path_factory.mktemp(job)))
        for job in jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(running_jobs, job) -> JobOutcome:
    return running_jobs[job].result()


@pytest.fixture(scope="session")
def stop_within():
    """Yield a context manager that injects a failure just before or after a table under a folder commits a given version."""
    original_add_text = Folder.add_text
    failpoints = {}

    def add_text_or_fail(folder: Folder, name: str, text: str) -> None:
        path = f"{folder.location}/{name}"
        when = next(
            (
                when
                for (root, suffix), when in failpoints.copy().items()
                if root in path and path.endswith(suffix)
            ),
            None,
        )
        if when != "before":
            original_add_text(folder, name, text)
        if when:
            raise InterruptedError("stopped by the test")

    @contextmanager
    def inject_failure(root: Path, table: str, version: int, when: str):
        key = f"{root}/", f"/{table}/versions/{version:012}.json"
        failpoints[key] = when
        try:
            yield
        finally:
            del failpoints[key]

    with patch.object(Folder, "add_text", add_text_or_fail):
        yield inject_failure


@pytest.fixture
def stop_at(stop_within, tmp_path):
    return partial(stop_within, tmp_path)


@pytest.fixture(scope="module")
def side_by_side(request, stop_within, tmp_path_factory):
    """Run this module's selected Spark tests concurrently if a separate temp folder is enough to isolate them."""
    pool, futures = ThreadPoolExecutor(6), {}
    for test in (
        item for item in request.session.items if item.module is request.module
    ):
        temp_dir, required_args = (
            tmp_path_factory.mktemp("own"),
            signature(test.function).parameters.keys(),
        )
        provided_args = {
            "tmp_path": temp_dir,
            "stop_at": partial(stop_within, temp_dir),
            "expected_of": cache(Expected),
        }
        provided_args |= test.callspec.params if hasattr(test, "callspec") else {}
        if (
            "spark" in required_args
            and required_args <= provided_args.keys() | _SHAREABLE_FIXTURES
        ):
            kwargs = {
                name: (
                    provided_args[name]
                    if name in provided_args
                    else request.getfixturevalue(name)
                )
                for name in required_args
            }
            futures[test] = pool.submit(test.function, **kwargs)
    yield futures
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem):
    """Report a concurrent test's result from its future. The module's other tests wait for all futures before running."""
    futures = pyfuncitem.funcargs.get("side_by_side", {})
    if future := futures.get(pyfuncitem):
        future.result()
        return True
    wait(futures.values())
    return None

"""Registry of jobs by name, used by the CLI and by schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rosterflow.analytics import jobs as analytics
from rosterflow.audits import jobs as audits
from rosterflow.learning import jobs as learning
from rosterflow.plans import staging, steps

# A job is any public function defined in these modules whose first two parameters are `spark` and `source`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (staging, steps, audits, analytics, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}

"""Registry for looking up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from panelcast.plans import (
    assessment,
    backtests,
    configured,
    datasets,
    directions,
    flattening,
    indicators,
    ingest,
    screens,
    search,
    streams,
    studies,
    training,
)

JOB_MODULES = (
    ingest,
    flattening,
    indicators,
    datasets,
    screens,
    training,
    configured,
    directions,
    studies,
    search,
    backtests,
    assessment,
    streams,
)

# A job is any public function defined in these modules whose first two parameters are spark and data_dir.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

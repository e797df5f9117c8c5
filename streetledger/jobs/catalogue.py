"""Registry of all jobs by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from streetledger.jobs import (
    bulk_loads,
    districts,
    feed,
    hotspots,
    monitoring,
    outcomes,
    postcodes,
    searches,
    service,
    storage,
    streams,
    street_files,
)

_MODULES = (
    bulk_loads,
    street_files,
    feed,
    storage,
    searches,
    service,
    postcodes,
    districts,
    hotspots,
    outcomes,
    monitoring,
    streams,
)

# A job is a public function whose only positional parameters are `spark` and `data_dir`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and inspect.getfullargspec(function).args == ["spark", "data_dir"]
}

"""Job discovery and lookup by name.

A *table job* is a public function whose only required parameters are ``(spark, data_dir)``. A *file job* has the
signature ``run_<name>(spark, source, ...)``.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from gleanery import plans, streaming


def _iter_public_functions() -> Iterator[tuple[Callable, list[str]]]:
    """Yield each public function in the job packages with the names of its required parameters."""
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if function.__module__ == module.name and not name.startswith("_"):
                    parameters = inspect.signature(function).parameters.values()
                    yield function, [
                        parameter.name
                        for parameter in parameters
                        if parameter.default is parameter.empty
                    ]


def get_table_jobs() -> dict[str, Callable]:
    """Return the jobs that read a directory of stored tables, keyed by name."""
    return {
        job.__name__: job
        for job, required in _iter_public_functions()
        if required == ["spark", "data_dir"]
    }


def get_file_jobs() -> dict[str, Callable]:
    """Return the jobs that read raw files, keyed by name without the ``run_`` prefix."""
    jobs = (
        job
        for job, required in _iter_public_functions()
        if required[:2] == ["spark", "source"]
    )
    return {job.__name__.removeprefix("run_"): job for job in jobs}

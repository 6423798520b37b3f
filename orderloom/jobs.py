"""Job discovery for the CLI and schedulers."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from orderloom import models, plans, streaming

_JOB_SUFFIX = "_job"


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the library's ``<name>_job(spark, data_dir, **options)`` functions, keyed by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if name.endswith(_JOB_SUFFIX):
                    jobs[name.removesuffix(_JOB_SUFFIX)] = member
    return jobs

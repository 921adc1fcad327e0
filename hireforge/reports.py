"""Registry of the reports that can be run on a folder of tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hireforge.history import queries as history
from hireforge.marts import queries as marts
from hireforge.models import queries as models
from hireforge.plans import queries as rehearsals
from hireforge.quality import queries as quality
from hireforge.runlog import queries as runlog

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (marts, history, quality, runlog, models, rehearsals)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

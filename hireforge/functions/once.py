"""An optimizer barrier that prevents an expensive expression from being evaluated multiple times per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a single-row generator so that it is evaluated once per row.

    Spark inlines a regular column's expression into every downstream filter that references the column. It does
    not inline through a generator.
    """
    return explode(array(expr))

"""Model each task's run duration as a function of its input row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    regr_intercept,
    regr_slope,
    sqrt,
    when,
)

from hireforge.operators.joins import lookup_join
from hireforge.runlog.runs import TASK, duration_seconds, is_failed
from hireforge.sources.scratch import ScratchFolder

_MIN_RUNS = 3


def fit_durations(run_log: DataFrame) -> DataFrame:
    """Fit a linear regression of duration on input row count for each task, and count the slow outliers.

    A run is slow if its residual exceeds 3 * RMSE + 1 second. Tasks with too few runs or a constant input
    size get nulls. The RMSE is computed directly from the residuals, because the sum-of-squares shortcut
    suffers from catastrophic cancellation when the fit is close.
    """
    scratch = ScratchFolder(run_log.sparkSession)
    valid_runs = run_log.filter(~is_failed() & (col("end_date") >= col("start_date")))
    runs = scratch.materialize(
        valid_runs.distinct().select(
            TASK, "source_count", duration_seconds().alias("seconds")
        )
    )

    can_fit = (count("*") >= _MIN_RUNS) & (
        F.min("source_count") < F.max("source_count")
    )
    coeffs = runs.groupBy(TASK).agg(
        count("*").alias("runs"),
        when(can_fit, regr_intercept("seconds", "source_count")).alias("base_seconds"),
        when(can_fit, regr_slope("seconds", "source_count")).alias("seconds_per_row"),
    )
    # Floating-point sums are order-dependent, so recomputed coefficients could differ slightly.
    coeffs = scratch.materialize(coeffs)

    residual = (
        col("seconds")
        - col("base_seconds")
        - col("seconds_per_row") * col("source_count")
    )
    rmse = sqrt(avg(residual * residual)).alias("rmse")
    models = scratch.materialize(
        lookup_join(runs, coeffs, [TASK], "inner").groupBy(coeffs.columns).agg(rmse)
    )

    slow_runs = F.sum((residual > 3 * col("rmse") + 1).cast("bigint")).alias(
        "slow_runs"
    )
    return (
        lookup_join(runs, models, [TASK], "inner")
        .groupBy(models.columns)
        .agg(slow_runs)
    )

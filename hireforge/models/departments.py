"""Impute missing departments using the most frequent department for each job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, struct, when

from hireforge.operators.joins import lookup_join
from hireforge.sources.scratch import materialize

HOLDOUT_EVERY = 5


@dataclass(frozen=True)
class DepartmentModel:
    """A frequency model of hires per job and department, stored as (job_id, department_id, hires) rows."""

    counts: DataFrame

    @classmethod
    def fit(cls, hires: DataFrame) -> DepartmentModel:
        """Fit the model on hires with non-null job and department ids."""
        pairs = hires.select("job_id", "department_id").dropna()
        return cls(
            materialize(
                pairs.groupBy("job_id", "department_id").agg(count("*").alias("hires"))
            )
        )

    def predict(self, hires: DataFrame) -> DataFrame:
        """Add the most frequent department for each hire's job, falling back to the overall mode for unseen jobs.

        `confidence` is that department's share of the hires, Laplace-smoothed towards 0.5 (the rule of
        succession) to avoid overconfidence for a job seen only once.
        """
        per_job = self.counts.groupBy("job_id").agg(
            _most_frequent_department().alias("_guess")
        )
        overall = (
            self.counts.groupBy("department_id")
            .agg(F.sum("hires").alias("hires"))
            .agg(_most_frequent_department())
        )
        predicted = lookup_join(hires, per_job, ["job_id"]).withColumn(
            "_guess", coalesce("_guess", overall.scalar())
        )
        return predicted.select(*hires.columns, "_guess.*")


def predict_departments(
    hires: DataFrame, holdout_every: int = HOLDOUT_EVERY
) -> DataFrame:
    """Predict departments for hires that have none ('missing') and for an evaluation set ('holdout').

    The holdout consists of hires whose id is a multiple of `holdout_every`, and is excluded from training.
    """
    role = when(isnull("department_id"), "missing").when(
        col("id") % holdout_every == 0, "holdout"
    )
    dataset = hires.filter(isnotnull("job_id")).select(
        "id", "job_id", "department_id", role.alias("role")
    )
    return DepartmentModel.fit(dataset.filter(isnull("role"))).predict(
        dataset.filter(isnotnull("role"))
    )


def _most_frequent_department() -> Column:
    """Build an aggregate over counts that picks the department with the most hires, breaking ties by smallest id."""
    best = F.min(struct((-col("hires")).alias("rarity"), "department_id"))
    confidence = (F.max("hires") + 1) / (F.sum("hires") + 2)
    return struct(
        best["department_id"].alias("predicted_department_id"),
        confidence.alias("confidence"),
    )

"""Tests for exact distinct counts when cardinality exceeds the per-task limit. All names are synthetic."""

from __future__ import annotations

from hireforge.operators.skew import HOT_KEY_ROWS_CONF
from hireforge.quality.values import profile_batches
from tests.support.frames import FEBRUARY, JANUARY, to_multiset, create_df, settings
from tests.support.jobs import collect_stage_metrics


def test_profile_scales_task_count_with_cardinality_and_stays_exact(spark):
    def measure_max_tasks(cardinality):
        names = (
            [f"name {i:04d}" for i in range(cardinality)]
            + ["name 0000"]
            + ["hot", None] * 2000
        )
        rows = [(JANUARY, name) for name in names] + [(FEBRUARY, "hot")]
        bronze_df = create_df(spark, rows, "process_date TIMESTAMP_NTZ, name STRING")
        profile = to_multiset([])
        with settings(
            spark,
            {"spark.hireforge.countedBytesPerTask": "1000", HOT_KEY_ROWS_CONF: "100"},
        ):
            stages = collect_stage_metrics(
                spark,
                lambda: profile.update(
                    to_multiset(profile_batches(bronze_df, ["name"]))
                ),
            )
        null_rate = 2000 / len(names)
        expected_january = (
            JANUARY,
            "name",
            len(names),
            2000,
            cardinality + 1,
            9,
            null_rate,
            None,
        )
        assert profile == to_multiset(
            [expected_january, (FEBRUARY, "name", 1, 0, 1, 3, 0.0, null_rate)]
        )
        assert max(stage.shuffleWriteRecords() for stage in stages) < cardinality + 100
        return max(stage.numTasks() for stage in stages)

    assert measure_max_tasks(2000) > 2 * measure_max_tasks(500)

"""Materialization of intermediate results on shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from hireforge.sources.files import NO_SUCCESS_MARKER, OwnedFolder, StoragePath


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`. Only a local session may lack one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hireforge-"))
    return sc.getCheckpointDir()


class ScratchFolder:
    """A private temporary directory under the shared checkpoint directory.

    When used as a context manager, it is deleted at the end of the block. Otherwise it is kept until the
    application exits, because a DataFrame returned to the caller may still read from it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._numbers = count()
        self.folder = OwnedFolder(
            StoragePath.of(spark, get_checkpoint_dir(spark)), "hireforge"
        )
        self.folder.remove_at_exit()

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.folder.remove()

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write `df` and read it back, to truncate its lineage and give the planner accurate size statistics."""
        path = f"{self.folder}/step-{next(self._numbers)}"
        df.write.options(**NO_SUCCESS_MARKER).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` on shared storage until the application exits."""
    return ScratchFolder(df.sparkSession).materialize(df)

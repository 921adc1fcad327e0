"""Apply NumPy functions to the texts of a DataFrame in size-bounded batches.

Functions receive each text as UTF-8 bytes. Nulls become empty strings, and invalid byte sequences become U+FFFD.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from hireforge.llm.arrays import sizes_to_bounds, runs
from hireforge.sources.scratch import ScratchFolder

Columns = Sequence[Sequence]
"""A batch of rows in columnar form. Each column is a list, a NumPy array or an Arrow array."""

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_SUB_BATCH_BYTES = 1 << 20
_SUB_BATCH_ROWS = 4096


def text_bytes() -> Column:
    return coalesce(make_valid_utf8("text"), lit("")).cast("binary").alias("text")


def iter_sub_batches(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Split a `text_bytes` column into sub-batches of about 1 MiB. Individual texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().clip(_SUB_BATCH_BYTES // _SUB_BATCH_ROWS)
    for row_slice in runs(sizes_to_bounds(sizes)[:-1] // _SUB_BATCH_BYTES):
        yield row_slice, texts[row_slice].to_numpy(zero_copy_only=False).tolist()


def map_texts(
    docs: DataFrame,
    func: Callable[[list[bytes]], Columns],
    columns: str,
    key: str = "doc_id",
) -> DataFrame:
    """Map each row of `docs` to its key and the `columns` that `func` computes from its text, without a shuffle."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice, texts in iter_sub_batches(batch["text"]):
                yield batch[0][row_slice], *func(texts)

    return map_batches(
        docs.select(key, text_bytes()),
        process_batches,
        build_keyed_schema(docs, key, columns),
    )


def build_keyed_schema(rows: DataFrame, key: str, columns: str) -> StructType:
    """Build a schema with the key column of `rows`, preserving its type, followed by the DDL `columns`."""
    return StructType(
        [
            StructField(key, rows.select(key).schema[0].dataType),
            *StructType.fromDDL(columns),
        ]
    )


def map_text_column(
    spark: SparkSession, func: Callable[[list[bytes]], pa.Array], data_type: str
) -> Column:
    """Return an Arrow UDF expression that applies `func` to the `text` column."""

    def process_column(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts) for _, texts in iter_sub_batches(column)] or [func([])]
        )

    _configure_session(spark)
    return arrow_udf(process_column, data_type)(text_bytes())


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields plain columns in `schema` order."""
    spark_schema, arrow_schema = _resolve_schemas(rows.sparkSession, schema)
    return rows.mapInArrow(
        lambda batches: (_batch(columns, arrow_schema) for columns in func(batches)),
        spark_schema,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Run `applyInArrow` with a function that returns columns in `schema` order. The caller must bound group sizes."""
    spark_schema, arrow_schema = _resolve_schemas(rows.sparkSession, schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(_batch(func(group), arrow_schema)), spark_schema
    )


def _resolve_schemas(
    spark: SparkSession, schema: StructType | str
) -> tuple[StructType, pa.Schema]:
    _configure_session(spark)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower() == "true"
    )
    return spark_schema, to_arrow_schema(
        spark_schema, prefers_large_types=use_large_types
    )


def _batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


@lru_cache(maxsize=1)
def _configure_session(spark: SparkSession) -> None:
    """Ship the package and default to small Arrow batches, since each task holds several off-heap copies of a batch."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so that current and future executors can import it without installing it."""
    package_dir = Path(__file__).resolve().parents[1]
    with ZipFile(buffer := BytesIO(), "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = ScratchFolder(spark).folder
    zip_path = folder / f"{folder.name}.zip"
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(str(zip_path))

"""Run Python functions on Arrow batches without installing this library on the executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.files import HadoopFileSystem, unique_path
from tillhouse.sources.workspace import session_folder

Batches = Iterable[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterator[Iterable]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns in schema order."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def make_batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], Iterator[Iterable]], schema_ddl: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that returns a struct. ``func`` yields its fields per input chunk.

    Unlike :func:`map_batches`, it leaves a row's other columns in the JVM.
    """
    ship_library(spark)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply(values: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(values)
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Mark as nondeterministic so Spark does not inline the UDF into filters and evaluate it twice.
    return F.arrow_udf(apply, schema).asNondeterministic()


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute the library's code to the executors, once per session."""
    if not _PACKAGE_DIR.is_dir():
        # The package was imported from an archive that spark-submit has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = unique_path(session_folder(spark), _PACKAGE_DIR.name) + ".zip"
    HadoopFileSystem(spark).publish(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)

"""Utilities for applying Python functions to Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from crashline.session import held_setting

# Python objects use far more memory than Arrow values, so buffer results for only this many input bytes at a time.
_MAX_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits Arrow batches sent to Python to 1 MB, for file-sized rows.

    Spark's default batches reach 64 MB, and a worker uses several times that much memory to build the results.
    """
    return held_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "1m")


def apply_batched_udf(func: Callable, return_type: str, *columns: Column) -> Column:
    """Apply `func` to each row's values as an Arrow UDF. Spark broadcasts the function along with its closure."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(batch: pa.Array) -> pa.Array:
        results = (
            func(*(value.as_py() for value in row))
            for row in zip(*batch.flatten(), strict=True)
        )
        chunk_size = len(batch) * _MAX_BATCH_BYTES // (batch.nbytes + 1) + 1
        return pa.concat_arrays(
            [
                pa.array([], arrow_type),
                *_iter_arrow_arrays(results, arrow_type, chunk_size),
            ]
        )

    arguments = struct(
        *(column.alias(f"argument_{index}") for index, column in enumerate(columns))
    )
    return arrow_udf(process_batch, spark_type)(arguments)


def map_partition_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable],
    schema: str,
    rows_at_once: int,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches and emit its rows in batches of up to `rows_at_once`."""
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            pa.RecordBatch.from_struct_array,
            _iter_arrow_arrays(iter(func(batches)), arrow_type, rows_at_once),
        )

    return df.mapInArrow(process_partition, spark_type)


def _iter_arrow_arrays(
    values: Iterator, arrow_type: pa.DataType, chunk_size: int
) -> Iterator[pa.Array]:
    while chunk := list(islice(values, chunk_size)):
        yield pa.array(chunk, arrow_type)

"""What the text operators share: table readers, written intermediates and Arrow batches."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Hashable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratinglab.session import ensure_checkpoint_dir

T = TypeVar("T")

#: Rows that a task turns into Python values at a time.
BATCH = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once into the shared checkpoint folder and read it back.

    Later steps then scan the written columns they need instead of repeating
    the work, and a lost executor recovers from the shared folder. Each call
    writes a folder of its own.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/text/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(path: str | None, default: str) -> str:
    """``path``, or ``default`` in the folder that TOKENIZER_DIR names where the task runs."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], default)


_held: dict = {}


def held(key: Hashable, make: Callable[[], T]) -> T:
    """``make()``, kept by the worker for the tasks that follow.

    A worker serves one job after another, so what an earlier operator had it
    remember goes when the next one comes.
    """
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def map_batches(df: DataFrame, schema: str, rows: Callable[[dict[str, list]], dict[str, list]]) -> DataFrame:
    """Run ``rows`` over the table, ``BATCH`` rows at a time: columns as lists in, columns as lists out.

    ``schema`` is the DDL of the result; its order names the columns.
    """
    parsed = StructType.fromDDL(schema)
    target = to_arrow_schema(parsed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BATCH):
                out = rows(batch.slice(start, BATCH).to_pydict())
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], type=f.type) for f in target], schema=target)

    return df.mapInArrow(run, parsed)

"""Per-text computations as Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, _parse_datatype_string

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, size: str = "4m") -> None:
    """Let texts reach Python workers in batches of about ``size``, unless the session sets another.

    Spark's own default allows 10,000 rows, which for long texts takes hundreds of
    megabytes per worker.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, size)


def with_text_columns(df: DataFrame, text: str, added: str, compute: Callable[[pa.Array], dict]) -> DataFrame:
    """Replace the column ``text`` by columns computed from it.

    ``added`` is a DDL list of the new columns; ``compute`` takes an Arrow string
    array and returns an array per new column. The other columns stay, but for those
    with the name of a new one, which it replaces.
    """
    new = _parse_datatype_string(added)
    names = [f.name for f in new.fields]
    rest = [f for f in df.schema.fields if f.name != text and f.name not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = compute(batch.column(text))
            columns = [batch.column(f.name) for f in rest] + [pa.array(found[n]) for n in names]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in rest] + names)

    bound_batches(df.sparkSession)
    return df.mapInArrow(run, StructType(rest + new.fields))


def keep_texts(df: DataFrame, text: str, decide: Callable[[pa.Array], object]) -> DataFrame:
    """The rows whose text ``decide`` accepts: it returns a boolean per text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(decide(batch.column(text)), type=pa.bool_()))

    bound_batches(df.sparkSession)
    return df.mapInArrow(run, df.schema)

"""Category vocabularies, indexes, one-hot and ordinal codes.

A vocabulary is a table of values and indexes of any size. It is saved as such
beside a pipeline and joined to the rows; Spark broadcasts it while it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import columns as C
from txnrisk.operators.ordering import number_rows


def present_text(c: str | Column) -> Column:
    """The text, or null when it is null or blank."""
    v = F.col(c) if isinstance(c, str) else c
    return F.when(F.trim(v) != "", v)


def normalized_category(c: str = "category") -> Column:
    return present_text(C.normalize_category(c))


def normalized_gender(c: str = "gender") -> Column:
    return present_text(C.normalize_gender(c))


def fit_vocabulary(df: DataFrame, c: str) -> DataFrame:
    """The present values of ``c`` with their ``index``: by row count descending, then by value."""
    counts = df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    return number_rows(counts, F.desc("rows"), "value", name="index").select("value", "index")


def index_column(df: DataFrame, c: str, vocabulary: DataFrame, output: str) -> DataFrame:
    """Index of each value; missing and unseen values get the size of the vocabulary."""
    size = vocabulary.agg(F.count(F.lit(1)).alias("_size"))
    known = vocabulary.select(F.col("value").alias("_value"), F.col("index").alias("_index"))
    found = df.join(known, F.col(c) == F.col("_value"), "left").crossJoin(F.broadcast(size))
    return found.withColumn(output, F.coalesce("_index", "_size").cast("int")).drop("_value", "_index", "_size")


def one_hot_columns(c: str | Column, labels: list[str], prefix: str) -> list[Column]:
    v = F.col(c) if isinstance(c, str) else c
    return [F.coalesce((v == F.lit(label)).cast("int"), F.lit(0)).alias(f"{prefix}_{label}") for label in labels]

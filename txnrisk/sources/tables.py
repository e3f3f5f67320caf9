"""Reading the project's tables.

``card_txns`` is the raw transaction export. Identical rows share a
``txn_id``, so "identical rows kept once" is a key de-duplication on
``txn_id`` instead of a comparison of all 23 columns; re-sent transactions
keep their new ``txn_id`` and stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 23 columns of the raw export, in file order, every one nullable.
RAW_TXN_SCHEMA = StructType(
    [
        StructField("txn_id", LongType()),
        StructField("trans_date_trans_time", StringType()),
        StructField("cc_num", LongType()),
        StructField("merchant", StringType()),
        StructField("category", StringType()),
        StructField("amt", DoubleType()),
        StructField("first", StringType()),
        StructField("last", StringType()),
        StructField("gender", StringType()),
        StructField("street", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("zip", IntegerType()),
        StructField("lat", DoubleType()),
        StructField("long", DoubleType()),
        StructField("city_pop", IntegerType()),
        StructField("job", StringType()),
        StructField("dob", StringType()),
        StructField("trans_num", StringType()),
        StructField("unix_time", LongType()),
        StructField("merch_lat", DoubleType()),
        StructField("merch_long", DoubleType()),
        StructField("is_fraud", IntegerType()),
    ]
)

TOPIC_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

TABLES = ("card_txns", "txn_messages", "decision_messages", "txn_scores", "name_genders")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def card_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txns")


def base_rows(txns: DataFrame, *columns: str) -> DataFrame:
    """Identical rows of the export kept once, with ``txn_id`` and the named columns (all if none are named).

    Only identical rows share a ``txn_id``, so any one of them stands for the others
    and no other column has to be compared.
    """
    if columns:
        txns = txns.select("txn_id", *[c for c in dict.fromkeys(columns) if c != "txn_id"])
    return txns.dropDuplicates(["txn_id"])


def base_txns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return base_rows(card_txns(spark, data_dir), *columns)


def txn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_scores")


def split_labels(scores: DataFrame) -> DataFrame:
    """One row per scored transaction: ``txn_id``, ``split``, ``fold``, ``is_fraud``.

    Every model of a transaction carries the same split, fold and label; the
    narrow projection is combined map-side before the key shuffle.
    """
    return scores.select("txn_id", "split", "fold", "is_fraud").dropDuplicates(["txn_id"])

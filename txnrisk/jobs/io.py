"""Storage jobs: formats and save modes, the raw CSV export, versioned runs, split tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from txnrisk.functions import columns as C
from txnrisk.sources import files as IO
from txnrisk.sources.tables import RAW_TXN_SCHEMA, base_txns, card_txns, split_labels, txn_scores
from txnrisk.session import configure, materialize, work_dir


def _summary(df: DataFrame, label: str) -> DataFrame:
    amt = C.nan_to_null("amt")
    return df.agg(
        F.lit(label).alias("format"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("txn_id").alias("distinct_txn_ids"),
        F.count_if(amt.isNull()).alias("null_amt"),
        F.sum(amt).alias("sum_amt"),
    )


def scan_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transactions as CSV, JSON and Parquet, load each by its extension, compare counts.

    A path with an unknown extension is rejected before any read.
    """
    configure(spark)
    raw = card_txns(spark, data_dir)
    root = work_dir(spark, "formats")
    parts = []
    for ext in ("csv", "json", "parquet"):
        path = f"{root}/t.{ext}"
        IO.save(raw, path, mode="overwrite")
        schema = RAW_TXN_SCHEMA if ext == "csv" else None
        options = {"nanValue": "NaN"} if ext == "csv" else {}
        parts.append(_summary(IO.load(spark, path, schema=schema, **options), ext))
    try:
        IO.load(spark, f"{root}/t.xyz")
    except ValueError:
        pass
    else:
        raise AssertionError("an unknown extension must be rejected")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SCAN_BY_FORMAT_SQL = """
SELECT f AS format, count(*) AS rows, count(DISTINCT txn_id) AS distinct_txn_ids,
  count(*) FILTER (WHERE amt IS NULL OR isnan(amt)) AS null_amt,
  sum(CASE WHEN isnan(amt) THEN NULL ELSE amt END) AS sum_amt
FROM card_txns, (VALUES ('csv'), ('json'), ('parquet')) v(f) GROUP BY 1
"""

_STEP_SCHEMA = "format string, step string, rows bigint, failed boolean"


def sink_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each format through the save modes error, append, ignore, error again and overwrite.

    The rows are de-duplicated once for all writes. Rows of a card lie side by side, as they share
    most of their texts, and every format is compressed.
    """
    configure(spark)
    base = materialize(base_txns(spark, data_dir).sortWithinPartitions("cc_num", "unix_time"), "sink-rows")
    root = work_dir(spark, "sinks")
    results = []
    for fmt in ("parquet", "csv", "json"):
        path = f"{root}/table.{fmt}"
        schema = RAW_TXN_SCHEMA if fmt == "csv" else None

        def stored() -> int:
            return IO.load(spark, path, schema=schema).count()

        for step, mode in (("write", "error"), ("append", "append"), ("ignore", "ignore"), ("error", "error"),
                           ("overwrite", "overwrite")):
            failed = False
            try:
                IO.save(base, path, mode=mode, compression="gzip")
            except Exception as exc:
                if "already exists" not in str(exc).lower() and "PATH_ALREADY_EXISTS" not in str(exc):
                    raise
                failed = True
            results.append((fmt, step, stored(), failed))
    return spark.createDataFrame(results, _STEP_SCHEMA)


SINK_BY_FORMAT_SQL = """
WITH b AS (SELECT count(DISTINCT txn_id) AS n FROM card_txns),
steps AS (SELECT * FROM (VALUES ('write', 1, false), ('append', 2, false), ('ignore', 2, false),
                                ('error', 2, true), ('overwrite', 1, false)) s(step, k, failed)),
f AS (SELECT * FROM (VALUES ('parquet'), ('csv'), ('json')) f(format))
SELECT format, step, CAST(k * n AS BIGINT) AS rows, failed FROM f, steps, b
"""


def ingest_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the transactions as headered CSV and read them back with the fixed schema."""
    configure(spark)
    raw = card_txns(spark, data_dir)
    path = f"{work_dir(spark, 'raw-export')}/card_txns.csv"
    IO.write_raw_csv(raw, path)
    return IO.read_raw_csv(spark, path)


def _ingest_sql() -> str:
    cols = []
    for f in RAW_TXN_SCHEMA.fields:
        if f.dataType.simpleString() == "string":
            cols.append(f"CASE WHEN trim({f.name}, ' ') = '' THEN NULL ELSE trim({f.name}, ' ') END AS {f.name}")
        else:
            cols.append(f'"{f.name}"')
    return "SELECT " + ", ".join(cols) + " FROM card_txns"


INGEST_RAW_CSV_SQL = _ingest_sql()


def versioned_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two runs of the prepared rows under run ids; the latest read back; unforced rewrite skipped."""
    configure(spark)
    base = base_txns(spark, data_dir)
    root = f"{work_dir(spark, 'runs')}/prepared"
    first, second = "run_20240401_000000", "run_20240701_000000"
    IO.write_run(base.where(F.col("unix_time") < 1711929600), root, first)
    IO.write_run(base, root, second)
    IO.write_run(base, root, first)  # exists and not forced: left as it is
    stored = spark.read.parquet(root).groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"))
    latest = IO.read_run(spark, root).select("run_id").distinct()
    return stored.join(latest.withColumn("is_latest", F.lit(True)), "run_id", "left").select(
        "run_id", "rows", F.coalesce(F.col("is_latest"), F.lit(False)).alias("is_latest")
    )


VERSIONED_RUNS_SQL = """
WITH b AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY txn_id) = 1)
SELECT 'run_20240401_000000' AS run_id, count(*) AS rows, false AS is_latest FROM b WHERE unix_time < 1711929600
UNION ALL SELECT 'run_20240701_000000', count(*), true FROM b
"""

SPLIT_FEATURES = ["amt", "city_pop", "lat", "long", "merch_lat", "merch_long"]
_MANIFEST = StructType([StructField("position", StringType()), StructField("feature", StringType())])


def write_splits(spark: SparkSession, data_dir: str, formats: tuple[str, ...] = ("parquet", "csv")) -> DataFrame:
    """Labelled rows stored as one table partitioned by split, with the ordered feature list."""
    configure(spark)
    base = base_txns(spark, data_dir, "is_fraud", *SPLIT_FEATURES).where(F.col("is_fraud").isNotNull())
    splits = split_labels(txn_scores(spark, data_dir)).select("txn_id", "split")
    rows = base.join(splits, "txn_id").select(
        "txn_id", "split", "is_fraud", C.nan_to_null("amt").alias("amt"), *SPLIT_FEATURES[1:]
    )
    root = work_dir(spark, "splits")
    for fmt in formats:
        IO.save(rows, f"{root}/splits.{fmt}", mode="overwrite", partition_by="split")
    manifest = spark.createDataFrame([(str(i), f) for i, f in enumerate(SPLIT_FEATURES)], _MANIFEST)
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{root}/feature_list")
    stored = spark.read.parquet(f"{root}/splits.parquet")
    features = spark.read.parquet(f"{root}/feature_list").agg(F.count(F.lit(1)).cast("int").alias("feature_count"))
    return stored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_fraud") == 1).alias("positives")
    ).crossJoin(F.broadcast(features))


WRITE_SPLITS_SQL = """
WITH b AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY txn_id) = 1),
s AS (SELECT DISTINCT txn_id, split FROM txn_scores)
SELECT split, count(*) AS rows, count(*) FILTER (WHERE is_fraud = 1) AS positives, 6 AS feature_count
FROM b JOIN s USING (txn_id) WHERE is_fraud IS NOT NULL GROUP BY 1
"""

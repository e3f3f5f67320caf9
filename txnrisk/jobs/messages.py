"""Jobs over the message topics stored as tables: decoding, defaults, decision analytics.

``txn_messages`` is the inbound topic the scorer reads; ``decision_messages``
is the outbound topic it writes. The streaming forms of these jobs live in
``txnrisk.streaming``; the batch forms here read the stored topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions import columns as C
from txnrisk.operators import encoding as E
from txnrisk.session import configure, materialize, work_dir
from txnrisk.sources import messages as MS
from txnrisk.sources.tables import base_txns, read_table

def _topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, name)


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inbound message decoded; malformed ones also go to a reject table.

    Processed and failed counts are written beside the reject table.
    """
    p = F.col("payload")
    # Messages are parsed once; rejects, counts and the result are read from what is written.
    decoded = materialize(MS.decode_payloads(_topic(spark, data_dir, "txn_messages")).select(
        "partition", "offset", "accepted", "wrapped",
        MS.field(p, "event_id").alias("event_id"),
        MS.field(p, "txn_id", "bigint").alias("txn_id"),
        MS.field(p, "cc_num", "bigint").alias("cc_num"),
        MS.field(p, "amt", "double").alias("amt"),
        MS.field(p, "category").alias("category"),
        MS.field(p, "trans_date_trans_time").alias("trans_date_trans_time"),
        "timestamp", F.when(~F.col("accepted"), F.col("value")).alias("value"),
    ), "decoded")
    root = work_dir(spark, "decode")
    rejects = decoded.where(~F.col("accepted")).select("partition", "offset", "timestamp", "value")
    rejects.write.mode("overwrite").parquet(f"{root}/txn_messages_rejected")
    decoded.agg(F.count(F.lit(1)).alias("processed"), F.count_if(~F.col("accepted")).alias("failed")).write.mode(
        "overwrite"
    ).parquet(f"{root}/counts")
    return decoded.drop("timestamp", "value")


_PAYLOAD = """d AS (SELECT *, TRY_CAST(value AS JSON) AS j0 FROM txn_messages),
d2 AS (SELECT *, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM d),
p AS (SELECT *, j IS NOT NULL AS accepted, coalesce(json_type(j, '$.data') = 'OBJECT', false) AS wrapped,
        CASE WHEN json_type(j, '$.data') = 'OBJECT' THEN json_extract(j, '$.data') ELSE j END AS payload FROM d2)"""


def _num(path: str, t: str) -> str:
    s = f"json_extract_string(payload, '$.{path}')"
    if t == "BIGINT":
        return f"coalesce(TRY_CAST({s} AS BIGINT), TRY_CAST(TRY_CAST({s} AS DECIMAL(38,10)) AS BIGINT))"
    return f"TRY_CAST({s} AS {t})"


DECODE_EVENTS_SQL = f"""
WITH {_PAYLOAD}
SELECT "partition", "offset", accepted, wrapped, json_extract_string(payload, '$.event_id') AS event_id,
  {_num('txn_id', 'BIGINT')} AS txn_id, {_num('cc_num', 'BIGINT')} AS cc_num, {_num('amt', 'DOUBLE')} AS amt,
  json_extract_string(payload, '$.category') AS category,
  json_extract_string(payload, '$.trans_date_trans_time') AS trans_date_trans_time
FROM p
"""


def payload_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve scoring fields of each accepted message, with serving defaults."""
    decoded = MS.decode_payloads(_topic(spark, data_dir, "txn_messages")).where("accepted")
    return MS.with_scoring_fields(decoded).select("partition", "offset", *MS.SCORING_DEFAULTS)


def _default_sql() -> str:
    cols = []
    for name, (dtype, default) in MS.SCORING_DEFAULTS.items():
        t = {"string": "VARCHAR", "bigint": "BIGINT", "double": "DOUBLE"}[dtype]
        if name == "trans_date_trans_time":
            fb = "strftime(\"timestamp\" AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')"
        elif dtype == "string":
            fb = f"'{default}'"
        else:
            fb = f"CAST({default} AS {t})"
        v = f"json_extract_string(payload, '$.{name}')" if dtype == "string" else _num(name, t)
        cols.append(f"coalesce({v}, {fb}) AS {name}")
    return f"""
WITH {_PAYLOAD}
SELECT "partition", "offset", {", ".join(cols)} FROM p WHERE accepted
"""


PAYLOAD_DEFAULTS_SQL = _default_sql()


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving rows with exactly the training one-hot columns, in training order."""
    decoded = MS.decode_payloads(_topic(spark, data_dir, "txn_messages")).where("accepted")
    p = F.col("payload")
    cat = E.present_text(C.normalize_category(MS.field(p, "category")))
    gen = E.present_text(C.normalize_gender(MS.field(p, "gender")))
    return decoded.select(
        "partition", "offset",
        *E.one_hot_columns(cat, C.CATEGORIES, "merchant_category"),
        *E.one_hot_columns(gen, C.GENDERS, "gender"),
    )


ALIGN_FEATURES_SQL = f"""
WITH {_PAYLOAD}, n AS (SELECT "partition", "offset",
  translate(lower(trim(json_extract_string(payload, '$.category'), ' ')), ' &/', '___') AS cat,
  upper(trim(json_extract_string(payload, '$.gender'), ' ')) AS gen FROM p WHERE accepted)
SELECT "partition", "offset",
  {", ".join(f"CASE WHEN cat = '{c}' THEN 1 ELSE 0 END AS merchant_category_{c}" for c in C.CATEGORIES)},
  {", ".join(f"CASE WHEN gen = '{g}' THEN 1 ELSE 0 END AS gender_{g}" for g in C.GENDERS)}
FROM n
"""


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = MS.decode_decisions(_topic(spark, data_dir, "decision_messages")).where("is_prediction")
    # Without the message texts, which no later step reads.
    return MS.first_delivery(decoded.drop("key", "value", "topic", "timestamp"), "event_id")


_DEC = """dm AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN CAST(value AS JSON) END AS j
               FROM decision_messages),
dp AS (SELECT "partition", "offset", j->>'$.cc_num' AS msg_cc_num,
         j->>'$.original_data.event_id' AS event_id, TRY_CAST(j->>'$.original_data.txn_id' AS BIGINT) AS txn_id,
         TRY_CAST(j->>'$.original_data.true_fraud_label' AS INTEGER) AS label,
         j->>'$.original_data.category' AS category, TRY_CAST(j->>'$.original_data.amt' AS DOUBLE) AS amt,
         TRY_CAST(j->>'$.prediction.Prediction' AS INTEGER) AS prediction, j->>'$.prediction.Status' AS status,
         j->>'$.prediction.Action' AS action, TRY_CAST(j->>'$.prediction.Probability' AS DOUBLE) AS probability,
         TRY_CAST(j->>'$.inference_time_ms' AS DOUBLE) AS latency_ms
       FROM dm WHERE json_type(j, '$.prediction') = 'OBJECT'),
pr AS (SELECT * FROM dp WHERE event_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY "partition", "offset") = 1
       UNION ALL SELECT * FROM dp WHERE event_id IS NULL)"""


def live_decision_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per action: decisions made, labelled, truly fraud, fraud rate and mean probability."""
    return _predictions(spark, data_dir).groupBy(F.col("action")).agg(
        F.count(F.lit(1)).alias("decisions"),
        F.count("label").alias("labelled"),
        F.count_if(F.col("label") == 1).alias("frauds"),
        F.try_divide(F.count_if(F.col("label") == 1).cast("double"), F.count("label").cast("double")).alias(
            "fraud_rate"
        ),
        F.avg("probability").alias("mean_probability"),
    )


LIVE_DECISION_OUTCOMES_SQL = f"""
WITH {_DEC}
SELECT action, count(*) AS decisions, count(label) AS labelled, count(*) FILTER (WHERE label = 1) AS frauds,
  CASE WHEN count(label) = 0 THEN NULL ELSE count(*) FILTER (WHERE label = 1) / count(label) END AS fraud_rate,
  avg(probability) AS mean_probability
FROM pr GROUP BY 1
"""


def top_risk(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k highest-probability decisions with card, category, amount and status."""
    preds = _predictions(spark, data_dir).where(F.col("probability").isNotNull())
    order = [F.desc("probability"), F.asc_nulls_last("txn_id"), F.asc_nulls_last("event_id")]
    top = preds.orderBy(*order).limit(k)
    return top.select(
        # A window over the k selected rows only.
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col("msg_cc_num").alias("cc_num"), "category", "amt", "status", "probability",
    )


TOP_RISK_SQL = f"""
WITH {_DEC}
SELECT CAST(row_number() OVER (ORDER BY probability DESC, txn_id NULLS LAST, event_id NULLS LAST) AS INTEGER) AS rank,
  msg_cc_num AS cc_num, category, amt, status, probability
FROM pr WHERE probability IS NOT NULL
ORDER BY rank LIMIT 5
"""


def stream_monitor_batches(spark: SparkSession, data_dir: str, batch_size: int = 100) -> DataFrame:
    """Scored output in consecutive groups of 100 predictions: statistics, classes, bands, latency.

    The per-prediction log (record number, batch, probability, class,
    latency) is written beside the batch table.
    """
    from txnrisk.operators.ordering import global_row_number

    preds = _predictions(spark, data_dir).where(F.col("probability").isNotNull())
    numbered = global_row_number(preds, "partition", "offset").withColumn(
        "batch_no", F.floor(F.col("row_number") / batch_size).cast("long")
    )
    log_path = f"{work_dir(spark, 'prediction-log')}/prediction_log"
    numbered.select(
        "row_number", "batch_no", "partition", "offset", "event_id", "txn_id", "probability", "prediction",
        "latency_ms",
    ).write.mode("overwrite").parquet(log_path)
    log = spark.read.parquet(log_path)
    p = F.col("probability")
    return log.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("size"),
        F.avg(p).alias("mean_probability"),
        F.stddev_pop(p).alias("std_probability"),
        F.count_if(F.col("prediction") == 1).alias("flagged"),
        F.count_if(F.col("prediction") == 0).alias("cleared"),
        F.count_if(p > 0.7).alias("high"),
        F.count_if((p > 0.5) & (p <= 0.7)).alias("medium"),
        F.count_if(p <= 0.5).alias("low"),
        F.min("latency_ms").alias("min_latency_ms"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )


STREAM_MONITOR_BATCHES_SQL = f"""
WITH {_DEC}, n AS (SELECT *, (row_number() OVER (ORDER BY "partition", "offset") - 1) // 100 AS batch_no
                   FROM pr WHERE probability IS NOT NULL)
SELECT CAST(batch_no AS BIGINT) AS batch_no, count(*) AS size, avg(probability) AS mean_probability,
  stddev_pop(probability) AS std_probability, count(*) FILTER (WHERE prediction = 1) AS flagged,
  count(*) FILTER (WHERE prediction = 0) AS cleared, count(*) FILTER (WHERE probability > 0.7) AS high,
  count(*) FILTER (WHERE probability > 0.5 AND probability <= 0.7) AS medium,
  count(*) FILTER (WHERE probability <= 0.5) AS low, min(latency_ms) AS min_latency_ms,
  avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
FROM n GROUP BY 1
"""


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base transactions as keyed JSON messages in the inbound topic format, written to a topic folder."""
    from txnrisk.streaming.publish import to_messages

    configure(spark)
    msgs = to_messages(base_txns(spark, data_dir))
    path = f"{work_dir(spark, 'topic')}/card-transactions"
    msgs.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("key", "value")


def decision_latency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of processing time: decisions, flagged share and scoring latency of the outbound topic.

    Prediction records once per event (lowest partition, offset); hour is
    ``processed_at`` truncated to the hour, UTC. Latency quantiles are
    approximate (rank error under 1 %).
    """
    hour = F.date_trunc("hour", F.try_to_timestamp("processed_at"))
    rows = _predictions(spark, data_dir).withColumn("hour", hour)
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.count_if(F.col("prediction") == 1).alias("flagged"),
        F.try_divide(F.count_if(F.col("prediction") == 1).cast("double"), F.count(F.lit(1)).cast("double")).alias(
            "flagged_share"
        ),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.percentile_approx("latency_ms", 0.95, 10000).alias("p95_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )

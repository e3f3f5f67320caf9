"""Scoring inbound messages into decision messages, on streams or tables.

The same functions run on a streaming frame and on a stored topic: decode,
take the twelve scoring fields with defaults, derive the training features
through the engineered-table definitions, apply the saved ``PipelineModel``
and the policy, and build the outbound JSON message.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators import decisions as D
from txnrisk.plans import models as MD
from txnrisk.plans.features import row_features
from txnrisk.sources import messages as MS

ORIGINAL_FIELDS = list(MS.SCORING_DEFAULTS)
CARRIED = ("event_id", "true_fraud_label", "partition", "offset", *ORIGINAL_FIELDS)


def scoring_events(topic: DataFrame) -> DataFrame:
    """Accepted inbound messages with ids, label, event time and the twelve defaulted fields."""
    decoded = MS.decode_payloads(topic).where("accepted")
    p = F.col("payload")
    decoded = decoded.withColumns(
        {
            "event_id": MS.field(p, "event_id"),
            "txn_id": MS.field(p, "txn_id", "bigint"),
            "true_fraud_label": MS.field(p, "true_fraud_label", "int"),
            "unix_time": MS.field(p, "unix_time", "bigint"),
            "payload_cc_num": MS.field(p, "cc_num", "bigint"),
            "payload_velocity": MS.field(p, "velocity_last_24h", "double"),
        }
    )
    return MS.with_scoring_fields(decoded).drop("payload", "value", "key", "topic")


def score_events(events: DataFrame, model: PipelineModel, decision: float, review: float,
                 velocity: Column | None = None) -> DataFrame:
    """Events with ``probability`` and the decision columns.

    ``velocity`` overrides the payload's ``velocity_last_24h`` (for example
    with the value computed from keyed state).
    """
    v = velocity if velocity is not None else F.col("velocity_last_24h")
    raw = events.withColumns(
        {"velocity_last_24h": v.cast("double"), "_city_pop": F.col("city_pop"), "_gender": F.col("gender")}
    )
    feats = row_features(raw.withColumn("city_pop", F.col("city_pop").try_cast("int")))
    eng = feats.withColumns(
        {
            "merchant_category": F.col("category"),
            "city_population": F.col("city_pop"),
            "is_fraud": F.lit(None).cast("int"),
        }
    )
    # Fields the model reads under the same name are restored as sent after scoring.
    carried = [c for c in CARRIED if c not in ("cc_num", "velocity_last_24h", "city_pop", "gender")]
    inputs = MD.model_input(eng, keep=(*carried, "_city_pop", "_gender"))
    scored = MD.fraud_probability(model, inputs)
    cols = D.decision_columns(F.col("probability"), decision, review)
    return scored.withColumns(cols).withColumns({"city_pop": F.col("_city_pop"), "gender": F.col("_gender")})


def decision_message(scored: DataFrame, batch_time: Column | None = None) -> DataFrame:
    """Outbound ``(key, value, event_id)``: cc_num, original_data, prediction, processed_at, batch_id."""
    now = batch_time if batch_time is not None else F.current_timestamp()
    original = F.struct(
        *[F.col(c) for c in ORIGINAL_FIELDS if c not in ("velocity_last_24h",)],
        F.col("velocity_last_24h").alias("velocity_last_24h"),
        "event_id",
        "txn_id",
        "true_fraud_label",
    )
    prediction = F.struct(
        F.col("prediction").alias("Prediction"),
        F.col("status").alias("Status"),
        F.col("action").alias("Action"),
        F.col("probability").alias("Probability"),
        D.confidence_text(F.col("confidence")).alias("Confidence"),
    )
    value = F.to_json(
        F.struct(
            F.col("cc_num").cast("string").alias("cc_num"),
            original.alias("original_data"),
            prediction.alias("prediction"),
            F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("processed_at"),
            F.concat(F.lit("batch_"), F.date_format(now, "yyyyMMdd_HHmmss")).alias("batch_id"),
        ),
        {"ignoreNullFields": "false"},
    )
    return scored.select(F.col("cc_num").cast("string").alias("key"), value.alias("value"), "event_id")

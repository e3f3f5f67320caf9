"""Decoding the inbound transaction topic and the outbound decision topic.

Both topics carry ``(key, value, topic, partition, offset, timestamp)`` rows,
the shape of Spark's Kafka source, so the same code serves a Kafka stream,
a folder stream and a stored table. Values are parsed leniently: a JSON
object becomes a text map (nested objects stay JSON text, numbers become
their text), and fields are read from the map with ``try_cast``, so numbers
sent as text still read as numbers and anything unreadable is null instead
of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import columns as C

TEXT_MAP = "map<string,string>"

# The twelve fields the scorer reads from a payload, with the serving defaults
# used when a field is absent, null or unreadable (time defaults to the broker
# timestamp and is filled separately).
SCORING_DEFAULTS: dict[str, tuple[str, object]] = {
    "trans_date_trans_time": ("string", None),
    "cc_num": ("bigint", 0),
    "amt": ("double", 0.0),
    "category": ("string", "misc_pos"),
    "gender": ("string", "F"),
    "lat": ("double", 40.0),
    "long": ("double", -80.0),
    "city_pop": ("double", 1000.0),
    "dob": ("string", "1990-01-01"),
    "merch_lat": ("double", 40.0),
    "merch_long": ("double", -80.0),
    "velocity_last_24h": ("double", 0.0),
}


def text_map(c: str | Column) -> Column:
    """The fields of a JSON object as texts; null unless the text is one object and nothing else.

    Read as the only element of an array, text after the object is an error.
    """
    listed = F.concat(F.lit("["), c if isinstance(c, Column) else F.col(c), F.lit("]"))
    found = F.from_json(listed, f"array<{TEXT_MAP}>", {"allowSingleQuotes": "false"})
    return F.when(F.size(found) == 1, F.get(found, 0))


def read_number(text: Column, dtype: str) -> Column:
    """A number from JSON text; integers also accept an integral decimal form."""
    if dtype in ("bigint", "int", "long"):
        exact = text.try_cast("decimal(38,10)")
        return F.coalesce(text.try_cast(dtype), F.when(exact == F.floor(exact), exact.try_cast(dtype)))
    return text.try_cast(dtype)


def field(payload: Column, name: str, dtype: str = "string") -> Column:
    v = F.try_element_at(payload, F.lit(name))
    return v if dtype == "string" else read_number(v, dtype)


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Adds ``accepted``, ``wrapped`` and ``payload`` (a text map) to topic rows.

    Accepted rows hold a JSON object; the payload is its ``data`` object when
    present, else the object itself. Rejected rows keep a null payload.
    """
    out = messages.withColumn("_obj", text_map("value"))
    data = F.from_json("value", f"data {TEXT_MAP}")["data"]  # null unless an object
    out = out.withColumns(
        {
            "accepted": F.col("_obj").isNotNull(),
            "wrapped": F.col("_obj").isNotNull() & data.isNotNull(),
        }
    )
    payload = F.when(F.col("wrapped"), data).otherwise(F.col("_obj"))
    return out.withColumn("payload", payload).drop("_obj")


def with_scoring_fields(decoded: DataFrame) -> DataFrame:
    """The twelve scoring fields from the payload, absent / null / unreadable -> default."""
    cols = {}
    for name, (dtype, default) in SCORING_DEFAULTS.items():
        v = field(F.col("payload"), name, dtype)
        if name == "trans_date_trans_time":
            fallback = F.date_format(F.col("timestamp"), C.TIMESTAMP_FORMAT)
        else:
            fallback = F.lit(default).cast(dtype)
        cols[name] = F.coalesce(v, fallback)
    return decoded.withColumns(cols)


def decode_decisions(messages: DataFrame) -> DataFrame:
    """Decision-topic rows with the fields the analytics read.

    Adds ``is_prediction`` (the value is a JSON object with a ``prediction``
    object), ``event_id``, ``txn_id``, ``label``, ``category``, ``amt``,
    ``msg_cc_num``, ``prediction``, ``status``, ``action``, ``probability``,
    ``latency_ms``, ``processed_at`` and ``transaction_time``, the last two as texts.
    """
    top = text_map("value")
    out = messages.withColumn("_top", top)
    pred = text_map(F.try_element_at(F.col("_top"), F.lit("prediction")))
    orig = text_map(F.try_element_at(F.col("_top"), F.lit("original_data")))
    out = out.withColumns({"_pred": pred, "_orig": orig})
    return out.select(
        "*",
        F.col("_pred").isNotNull().alias("is_prediction"),
        field(F.col("_orig"), "event_id").alias("event_id"),
        field(F.col("_orig"), "txn_id", "bigint").alias("txn_id"),
        field(F.col("_orig"), "true_fraud_label", "int").alias("label"),
        field(F.col("_orig"), "category").alias("category"),
        field(F.col("_orig"), "amt", "double").alias("amt"),
        field(F.col("_top"), "cc_num").alias("msg_cc_num"),
        field(F.col("_pred"), "Prediction", "int").alias("prediction"),
        field(F.col("_pred"), "Status").alias("status"),
        field(F.col("_pred"), "Action").alias("action"),
        field(F.col("_pred"), "Probability", "double").alias("probability"),
        field(F.col("_top"), "inference_time_ms", "double").alias("latency_ms"),
        field(F.col("_top"), "processed_at").alias("processed_at"),
        field(F.col("_orig"), "trans_date_trans_time").alias("transaction_time"),
    ).drop("_top", "_pred", "_orig")


def first_delivery(df: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per ``key``: the delivery at the lowest (partition, offset).

    A grouped ``min_by`` combines map-side, and a key has only a few
    deliveries. Rows with a null key are each kept.
    """
    cols = [c for c in df.columns if c != key]
    keyed = df.where(F.col(key).isNotNull())
    best = keyed.groupBy(key).agg(
        F.min_by(F.struct(*cols), F.struct("partition", "offset")).alias("_r")
    ).select(key, "_r.*")
    return best.select(*df.columns).unionByName(df.where(F.col(key).isNull()))

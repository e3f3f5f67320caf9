"""Publishing transaction rows as keyed messages in the inbound topic format."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

LABEL = "is_fraud"


def _json_safe(df: DataFrame, c: str) -> Column:
    """NaN is not valid JSON: send it as null."""
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return F.when(~F.isnan(c), F.col(c)).alias(c)
    return F.col(c)


def to_messages(rows: DataFrame, key_col: str = "cc_num", id_col: str = "txn_id",
                published_at: dt.datetime | None = None) -> DataFrame:
    """``(key, value)`` messages: ``{"timestamp", "data": {...}}`` keyed by card.

    ``data`` holds every column except the label under its own name (nulls
    and NaN as JSON null), plus ``event_id``, ``event_timestamp`` and
    ``true_fraud_label``. The publish time is fixed once per call so a
    re-run of the same publish produces the same messages.
    """
    when = (published_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%S.%f")
    fields = [_json_safe(rows, c) for c in rows.columns if c != LABEL]
    data = F.struct(
        *fields,
        F.concat(F.lit("evt_"), F.col(id_col).cast("string")).alias("event_id"),
        F.lit(when).alias("event_timestamp"),
        F.col(LABEL).alias("true_fraud_label"),
    )
    value = F.to_json(F.struct(F.lit(when).alias("timestamp"), data.alias("data")), {"ignoreNullFields": "false"})
    return rows.select(F.col(key_col).cast("string").alias("key"), value.alias("value"))

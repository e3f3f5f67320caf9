"""Why a model gave a transaction its fraud probability: each input is put back to its typical value in turn."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import columns as C
from txnrisk.operators.quantiles import exact_quantiles
from txnrisk.plans import models as MD

#: Inputs whose typical value is the median, and those with a most frequent value.
MEASURED = ["amount", "customer_age", "distance_to_merchant", "city_population"]
CHOSEN = ["merchant_category", "gender", "transaction_hour", "day_of_week", "velocity_last_24h"]
INPUTS = [*MEASURED, *CHOSEN]


def _derived() -> dict[str, Column]:
    """The model's features that follow from another input."""
    distance, hour, day = F.col("distance_to_merchant"), F.col("transaction_hour"), F.col("day_of_week")
    found = {
        "amount_log": C.log1p_guarded(F.col("amount")),
        "location_mismatch": C.location_mismatch(distance),
        "foreign_transaction": C.foreign_transaction(distance),
        "night_transaction": F.when(hour.isNotNull(), C.night_transaction(hour)),
        "is_weekend": F.when(day.isNotNull(), day.isin(5.0, 6.0)),
    }
    return {name: c.cast("double") for name, c in found.items()}


def typical_values(train: DataFrame) -> DataFrame:
    """One row with each input's typical value in ``train``; missing values don't count."""
    medians = exact_quantiles(train, MEASURED, [0.5]).select(*[F.col(f"{c}__q0").alias(f"typical_{c}") for c in MEASURED])
    return medians.crossJoin(train.agg(*[F.mode(c, True).alias(f"typical_{c}") for c in CHOSEN]))


def strongest_inputs(model: PipelineModel, scored: DataFrame, typical: DataFrame, top: int = 3, key: str = "txn_id") -> DataFrame:
    """The ``top`` inputs per row that raised its ``probability`` most, ranked from 1, ties by name.

    ``scored`` holds model-input rows with the model's ``probability``. Every row is scored once more per
    input with only this input at its typical value; features derived from it follow.
    """
    changed = [F.struct(F.lit(name).alias("input"), *[F.col(f"typical_{c}" if c == name else c).alias(c) for c in INPUTS])
               for name in INPUTS]
    rows = scored.select(key, F.col("probability").alias("_given"), *INPUTS).crossJoin(F.broadcast(typical))
    rows = rows.select(key, "_given", F.inline(F.array(*changed))).withColumns(_derived())
    effects = MD.fraud_probability(model, rows).select(
        key, "input", F.col("_given").alias("probability"), F.col("probability").alias("probability_without"),
        (F.col("_given") - F.col("probability")).alias("effect"))
    place = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("effect"), "input"))
    return effects.withColumn("rank", place).where(F.col("rank") <= top)

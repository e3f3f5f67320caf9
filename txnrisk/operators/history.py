"""Per-card transaction history: 24-hour velocity, prior count and same-second ties.

A plain ``Window.partitionBy(card)`` puts every row of a card on one task, and
one corporate card can hold a large share of all rows. Instead, time is cut into
spans as long as the window, and the widest task holds two days of one card:

* velocity over ``[u - W, u - 1]`` is a range window inside a (card, span). Each
  row is also copied to the next span if a window there can reach back to it.
* prior frequency is the rows before in the span plus the totals of earlier spans,
  whose prefix sums are a window over each card's spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400
HOUR_SECONDS = 3600


def card_history(
    df: DataFrame,
    card: str = "cc_num",
    time: str = "unix_time",
    key: str = "txn_id",
    window_seconds: int = DAY_SECONDS,
    bucket_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """History counts per row with non-null card and time.

    ``df`` must hold one row per ``key``. Returns ``key`` with:
    ``velocity`` (rows of the card in ``[t - window, t - 1]``),
    ``prior_frequency`` (rows before in ``(time, key)`` order),
    ``same_second_before`` (same-second rows with a smaller key) and
    ``same_second_rows`` (rows of the card in that second, itself included).
    """
    span = max(window_seconds, bucket_seconds)
    events = df.where(F.col(card).isNotNull() & F.col(time).isNotNull()).select(
        F.col(card).alias("_c"), F.col(time).cast("long").alias("_t"), F.col(key).alias("_k")
    ).withColumn("_b", F.floor(F.col("_t") / F.lit(span)).cast("long"))
    last = F.floor((F.col("_t") + F.lit(window_seconds)) / F.lit(span)).cast("long")
    placed = events.select("_c", "_t", "_k", F.posexplode(F.sequence("_b", last)).alias("_copy", "_b"))

    # Copies lie before the span begins, so they share no second with its own rows.
    own = (F.col("_copy") == 0).cast("long")
    in_order = Window.partitionBy("_c", "_b").orderBy("_t", "_k").rowsBetween(Window.unboundedPreceding, -1)
    by_second = Window.partitionBy("_c", "_b", "_t")
    window = Window.partitionBy("_c", "_b").orderBy("_t").rangeBetween(-window_seconds, -1)
    rows = placed.select(
        "_c", "_b", "_k", "_copy",
        F.coalesce(F.sum(own).over(in_order), F.lit(0)).alias("_in_span"),
        (F.row_number().over(by_second.orderBy("_k")) - 1).cast("long").alias("same_second_before"),
        F.count(F.lit(1)).over(by_second).alias("same_second_rows"),
        F.count(F.lit(1)).over(window).alias("velocity"),
    ).where("_copy = 0")

    # Rows of the card in earlier spans.
    earlier = Window.partitionBy("_c").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = events.groupBy("_c", "_b").agg(F.count(F.lit(1)).alias("_n")).select(
        "_c", "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return rows.join(offsets, ["_c", "_b"]).select(
        F.col("_k").alias(key), "velocity", (F.col("_offset") + F.col("_in_span")).alias("prior_frequency"),
        "same_second_before", "same_second_rows")


def with_card_history(
    df: DataFrame,
    card: str = "cc_num",
    time: str = "unix_time",
    key: str = "txn_id",
    window_seconds: int = DAY_SECONDS,
    bucket_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """``df`` with the history columns joined back on ``key``; null where time or card is null."""
    hist = card_history(df, card, time, key, window_seconds, bucket_seconds)
    return df.join(hist, key, "left")


def velocity_by_window(
    df: DataFrame, card: str = "cc_num", time: str = "unix_time", window_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Reference form of the 24-hour velocity as one range window per card.

    Simple and exact, but a card is one task; used by tests to cross-check
    ``card_history`` and fine for tables without hot cards.
    """
    w = Window.partitionBy(card).orderBy(F.col(time).cast("long")).rangeBetween(-window_seconds, -1)
    return df.withColumn(
        "velocity", F.when(F.col(time).isNotNull() & F.col(card).isNotNull(), F.count(F.lit(1)).over(w))
    )

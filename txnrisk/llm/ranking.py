"""Positions in a global order, without one task that sees every row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row in these bits, the task above them


def ranked(df: DataFrame, order: list[Column | str], name: str = "rank") -> DataFrame:
    """Add ``name``: the row's position from 0 in ``order``, without gaps.

    The rows are sorted over all tasks and written once, each with its task and
    its row in the task. Only the row counts per task are then summed up in one
    place. Rows that tie in ``order`` get different positions. ``df`` must not
    have columns named ``_at``, ``_task`` or ``_before``.
    """
    stored = materialize(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "ranked")
    stored = stored.withColumn("_task", F.shiftright("_at", _ROW_BITS))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = stored.groupBy("_task").agg(F.count(F.lit(1)).alias("_n")).select(
        "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return stored.join(before, "_task").withColumn(name, place).drop("_at", "_task", "_before")


def with_running(rows: DataFrame, group: str, rank: str, size: int, value: Column, name: str,
                 aggregate: Callable[[Column], Column], combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Add ``name``: ``value`` aggregated over the group's rows up to this one, in the order of ``rank``.

    ``name`` followed by ``_all`` holds it over the whole group. Ranks are whole
    numbers over all rows. Groups are cut into blocks of ``size`` ranks; a block's
    rows and a group's blocks are each summed up in a window, so a group of any size
    is spread over many tasks. ``combine`` adds two aggregates. ``_block``,
    ``_value`` and ``_before`` must be free.
    """
    rows = rows.withColumn("_block", F.expr(f"{rank} div {size}")).withColumn("_value", value)
    blocks = rows.groupBy(group, "_block").agg(aggregate(F.col("_value")).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(group, "_block", aggregate(F.col("_sum")).over(earlier).alias("_before"),
                           aggregate(F.col("_sum")).over(Window.partitionBy(group)).alias(f"{name}_all"))
    inside = Window.partitionBy(group, "_block").orderBy(rank).rowsBetween(Window.unboundedPreceding, 0)
    here = aggregate(F.col("_value")).over(inside)
    return rows.withColumn(name, here).join(blocks, [group, "_block"]).withColumn(
        name, F.when(F.col("_before").isNull(), F.col(name)).otherwise(combine(F.col(name), F.col("_before")))).drop("_block", "_value", "_before")

"""Global row numbers without one task holding every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.session import materialize


def global_row_number(df: DataFrame, major: str, minor: str, block: int = 4096) -> DataFrame:
    """Adds ``row_number`` (from 0) in ``(major, minor)`` order; ``minor`` is numeric.

    Rows fall into blocks of ``block`` consecutive ``minor`` values inside each
    ``major`` value (a topic partition). Offsets come in two levels: the block
    counts of one ``major`` value are ordered in their own window, and only the
    per-``major`` totals (one row per topic partition) share a single window.
    Rows are then numbered inside their own block.
    """
    rows = df.withColumn("_blk", F.floor(F.col(minor) / block).cast("long"))
    blocks = rows.groupBy(major, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    in_major = Window.partitionBy(major).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    block_off = blocks.select(major, "_blk", F.coalesce(F.sum("_n").over(in_major), F.lit(0)).alias("_boff"))
    majors = blocks.groupBy(major).agg(F.sum("_n").alias("_m"))
    before = Window.orderBy(major).rowsBetween(Window.unboundedPreceding, -1)
    major_off = majors.select(major, F.coalesce(F.sum("_m").over(before), F.lit(0)).alias("_moff"))
    # One row per topic partition: a bounded broadcast side.
    offsets = block_off.join(F.broadcast(major_off), major)
    inside = Window.partitionBy(major, "_blk").orderBy(minor)
    return (
        rows.join(offsets, [major, "_blk"])
        .withColumn("row_number", F.col("_moff") + F.col("_boff") + F.row_number().over(inside) - 1)
        .drop("_blk", "_boff", "_moff")
    )


def with_sums_below(df: DataFrame, group: list[str], order: str, values: list[str]) -> DataFrame:
    """Add ``<value>_below`` and ``<value>_all``: sums over the group's rows that come before, and over the whole group.

    ``order`` must leave no ties within a group. Spark sorts the rows into ranges of
    about equal size and they are written once. Only the sums per range, one small row
    each, are added up across ranges; a row costs the same however many ranges there are.
    """
    placed = materialize(df.orderBy(*group, order).withColumn("_place", F.monotonically_increasing_id()), "sorted-rows")
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    key = [*group, "_range"]
    sums = placed.groupBy(*key).agg(*[F.sum(v).alias(v) for v in values])
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*key, *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values],
                       *[F.sum(v).over(whole).alias(f"{v}_all") for v in values])
    inside = Window.partitionBy(*key).orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    here = {f"{v}_below": F.coalesce(F.sum(v).over(inside), F.lit(0)) for v in values}
    return placed.withColumns(here).join(sums, key).withColumns(
        {f"{v}_below": F.col(f"{v}_below") + F.col(f"_{v}") for v in values}).drop("_place", "_range", *[f"_{v}" for v in values])


def number_rows(df: DataFrame, *order: Column | str, name: str = "row_number") -> DataFrame:
    """Adds the position of each row (from 0) in ``order``, which should leave no ties.

    The rows are sorted into ranges by Spark and written once, each with its place
    in its range. What is left is the number of rows in earlier ranges: one small
    row per range.
    """
    placed = materialize(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "ordered-rows")
    # The upper bits of the id are the range, the lower 33 the place in it.
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(before), "_range").withColumn(name, F.col("_before") + place).drop(
        "_range", "_place", "_before")

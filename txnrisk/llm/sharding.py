"""Shards for multidimensional file pruning: runs along a Hilbert curve.

Every dimension is quantised into cells of about equal row counts. The cells of
all dimensions together give a point on a Hilbert curve; neighbours on the curve
are neighbours in every dimension. Rows sorted by curve index and cut into runs
of equal length make shards whose minimum and maximum per column are narrow, so
that readers skip most files for a filter on any of the dimensions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from txnrisk.llm.ranking import ranked, with_running
from txnrisk.session import materialize


def curve_steps(dims: int) -> tuple[list[int], list[int]]:
    """The Hilbert curve of ``dims`` dimensions as a state machine.

    A state is an orientation of the curve inside a cell. For state ``s`` and
    half-cell ``c`` (one bit per dimension), entry ``s * 2**dims + c`` of the
    first list is the position of that half-cell along the curve, and of the
    second list the state inside it.
    """
    size = 1 << dims
    turn = lambda x, by: ((x << by % dims) | (x >> (dims - by % dims))) & (size - 1)
    gray = lambda i: i ^ (i >> 1)
    place = {gray(i): i for i in range(size)}
    trailing_ones = lambda i: ((i + 1) & -(i + 1)).bit_length() - 1
    positions, states = [], []
    for state in range(size * dims):
        entry, axis = divmod(state, dims)
        for cell in range(size):
            w = place[turn(cell ^ entry, dims - (axis + 1) % dims)]
            start = gray((w - 1) // 2 * 2) if w else 0
            step = trailing_ones(w - 1 if w % 2 == 0 else w) % dims if w else 0
            positions.append(w)
            states.append((entry ^ turn(start, axis + 1)) * dims + (axis + step + 1) % dims)
    return positions, states


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Index on the curve of a point with ``bits``-bit coordinates ``cells``."""
    dims = len(cells)
    positions, states = (F.lit(x) for x in curve_steps(dims))

    def step(done: Column, level: Column) -> Column:
        half = F.lit(0)
        for i, cell in enumerate(cells):
            half = half + F.call_function("shiftright", cell, level).bitwiseAND(F.lit(1)) * (1 << i)
        at = done["state"] * (1 << dims) + half
        return F.struct((done["index"] * (1 << dims) + F.get(positions, at)).alias("index"), F.get(states, at).alias("state"))

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state"))
    return F.aggregate(F.lit(list(range(bits - 1, -1, -1))), start, step, lambda done: done["index"])


def value_shares(df: DataFrame, name: str) -> DataFrame:
    """Each value of a column with the share of the rows that have a smaller one, in ``_share``."""
    values = ranked(df.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("_n")), [name], "_rank")
    size = math.isqrt(values.count()) + 1
    upto = with_running(values.withColumn("_all", F.lit(0)), "_all", "_rank", size, F.col("_n"), "_upto", F.sum, lambda a, b: a + b)
    # Written, it is of known size, so that Spark can tell whether the rows need a shuffle.
    return materialize(upto.select(name, ((F.col("_upto") - F.col("_n")) / F.col("_upto_all")).alias("_share")), "value-shares")


def hilbert_shards(df: DataFrame, dimensions: list[str], ties: list[str], shards: int = 16, bits: int = 5) -> DataFrame:
    """Add ``curve``, ``shard`` and ``slot`` to every row.

    Shards hold runs of the curve order and differ by one row at most; ``slot``
    counts from 0 without gaps inside a shard. ``ties`` orders rows of one cell,
    so one cell that holds most rows is still cut evenly. A null dimension falls
    into the lowest cell. Cells of a text column follow the order of its whole
    values, weighted by their rows. An empty table gives an empty result. The added
    names and names with a leading underscore must be free in ``df``.
    """
    numbers = []
    for i, d in enumerate(dimensions):
        number = F.col(d).cast("double")
        if not isinstance(df.schema[d].dataType, NumericType):
            shares = value_shares(df, d).withColumnRenamed("_share", f"_share{i}")
            df, number = df.join(shares, d, "left"), F.col(f"_share{i}")
        numbers.append(number)
    cuts = [i / (1 << bits) for i in range(1, 1 << bits)]
    bounds = df.agg(*[F.percentile_approx(x, cuts, 10_000).alias(f"b{i}") for i, x in enumerate(numbers)]).first()
    cells = []
    for i, x in enumerate(numbers):
        below = F.lit(0)
        for cut in sorted(set(bounds[i] or [])):
            below = below + F.when(x > F.lit(cut), 1).otherwise(0)
        cells.append(below.alias(f"_cell{i}"))
    names = [f"_cell{i}" for i in range(len(cells))]
    placed = df.select("*", *cells).withColumn("curve", hilbert_index([F.col(c) for c in names], bits)).drop(*names)
    placed = placed.drop(*[f"_share{i}" for i in range(len(dimensions))])
    rows = ranked(placed, ["curve", *ties], "_rank")
    n = rows.count()
    shard = F.expr(f"cast((_rank * {shards}L) div {max(n, 1)}L as int)")
    first = F.expr(f"(shard * {n}L + {shards - 1}L) div {shards}L")
    return rows.withColumn("shard", shard).withColumn("slot", F.col("_rank") - first).drop("_rank")

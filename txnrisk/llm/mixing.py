"""Mixing sources to target weights with hash-threshold histograms.

A source's budget is met without sorting its documents: every document has a
fixed random hash, sizes are summed by source and hash bucket, and the bucket in
which the running sum passes the budget is split further until the budget falls
between two hashes. Documents below that threshold are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.ranking import ranked
from txnrisk.llm.texts import with_text_columns
from txnrisk.llm.words import word_counts
from txnrisk.session import materialize

LEVEL_BITS, LEVELS = 15, 4
HASH_BITS = LEVEL_BITS * LEVELS


def draw(*keys: str) -> Column:
    """A fixed pseudo-random number of ``HASH_BITS`` bits from a row's keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys, F.lit("mixture")), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, source: str, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """Budget of each source: ``source``, ``source_size``, ``weight``, ``target``.

    Sources in code-point order, null last, get the ``weights`` in turn. Together
    they share ``share`` times all sizes by weight; a target stops at ``cap``
    times its source's size and the excess goes to the others by weight.
    """
    if share > cap:
        raise ValueError("share must not exceed cap: the sources can't hold that much")
    totals = sizes.groupBy(source).agg(F.sum("size").alias("source_size"))
    order = ranked(totals, [F.col(source).asc_nulls_last()], "_place")
    weight = F.get(F.lit([float(w) for w in weights]), (F.col("_place") % len(weights)).cast("int"))
    order = materialize(order.withColumn("weight", weight).drop("_place"), "mixture-sources")
    limit = F.col("source_size") * F.lit(float(cap))
    whole = float(order.agg(F.sum("source_size")).first()[0] or 0) * share
    level, open_before = 0.0, -1
    while True:  # each pass closes the sources that the present level fills
        full = limit <= F.lit(level) * F.col("weight")
        closed, open_weight, n_open = order.agg(
            F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))), F.count_if(~full)).first()
        if not n_open or n_open == open_before:
            break
        level, open_before = (whole - (closed or 0.0)) / open_weight, n_open
    return order.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")))


def mixture(sizes: DataFrame, source: str = "source", weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
            cap: float = 2.0) -> DataFrame:
    """The plan of a mixture: per source its target, whole copies and hash threshold.

    ``sizes`` has the columns ``source``, ``size`` and ``draw`` (see :func:`draw`).
    A document of the source is taken ``copies`` times, and once more if its draw
    is below ``threshold``. Apply the plan with :func:`copies`. The words taken
    differ from the target by less than the one document at the threshold.
    Documents that share a draw (equal keys) are taken together.
    """
    plan = source_targets(sizes, source, weights, share, cap)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("copies", copies.cast("int"))
    rest = F.col("target") - F.col("copies") * F.col("source_size")
    state = materialize(plan.withColumns({"_rest": rest, "_prefix": F.lit(0).cast("long")}), "mixture-level")
    for level in range(LEVELS):
        below = HASH_BITS - LEVEL_BITS * (level + 1)
        at = state.select(F.col(source).alias("_source"), "_prefix", "_rest")
        inside = sizes.join(at, F.col(source).eqNullSafe(F.col("_source"))
                            & (F.shiftright("draw", below + LEVEL_BITS) == F.col("_prefix")))
        buckets = inside.groupBy("_source", "_rest", F.shiftright("draw", below).alias("_bucket")).agg(
            F.sum("size").alias("_size"))
        upto = Window.partitionBy("_source").orderBy("_bucket")
        passed = buckets.withColumn("_upto", F.sum("_size").over(upto)).where(F.col("_upto") > F.col("_rest"))
        edge = passed.groupBy("_source").agg(
            F.min_by(F.struct("_bucket", (F.col("_rest") - F.col("_upto") + F.col("_size")).alias("left"), "_size"),
                     "_bucket").alias("_edge"))
        after = state.join(edge, F.col(source).eqNullSafe(F.col("_source")), "left")
        # Without an edge the budget is used up: nothing beyond the prefix is taken.
        after = after.withColumn("_prefix", F.coalesce("_edge._bucket", F.shiftleft("_prefix", LEVEL_BITS)))
        if level == LEVELS - 1:  # one hash: its documents come in if that ends nearer to the budget
            after = after.withColumn("_prefix", F.col("_prefix") + F.when(
                F.col("_edge.left") * 2 > F.col("_edge._size"), 1).otherwise(0))
        after = after.withColumn("_rest", F.coalesce("_edge.left", F.lit(0.0))).drop("_source", "_edge")
        state = materialize(after, "mixture-level")
    return state.withColumnRenamed("_prefix", "threshold").drop("_rest")


def copies(df: DataFrame, plan: DataFrame, source: str, chosen: Column) -> DataFrame:
    """Add each row's ``_copies``, ``_source_size`` and ``_target`` by the plan of its source."""
    side = plan.select(F.col(source).alias("_source"), F.col("copies").alias("_whole"), F.col("threshold").alias("_threshold"),
                       F.col("source_size").alias("_source_size"), F.col("target").alias("_target"))
    more = F.when(chosen < F.col("_threshold"), 1).otherwise(0)
    joined = df.join(side, df[source].eqNullSafe(side["_source"]), "left")
    return joined.withColumn("_copies", F.col("_whole") + more).drop("_source", "_whole", "_threshold")


def mixed_documents(docs: DataFrame, key: str, source: str, text: str) -> DataFrame:
    """The rows of a mixture at the default weights, with their columns as they are.

    A row is repeated as often as the plan takes it, or left out. Sizes are words.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.col(text).alias("text"))
    sizes = with_text_columns(rows, "text", "size long", lambda column: {"size": word_counts(column)})
    plan = mixture(materialize(sizes.withColumn("draw", draw("key", "source")), "mixture-sizes"))
    taken = copies(docs, plan, source, draw(key, source))
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select(docs.columns)

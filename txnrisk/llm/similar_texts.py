"""Exact join of texts on the Jaccard similarity of their word shingles.

Two shingle sets as similar as asked for share many tokens, and so they share
tokens near the start of any order in which all sets are sorted. The join uses
two orders, and only sets that pass the filters of both are compared:

1. In hash order, of the first tokens of a set a fixed number must be found in
   other sets. Ordinary texts have few common shingles there and drop out; so far
   only short heads of the sets have been moved.
2. In order of rarity among what is left, a set must share one of its first
   tokens with its partner. Passages that many texts quote come last in this
   order and make no candidates.

Sets that are tied together by the second filter form blocks, and all pairs of a
block are compared exactly. A block above ``TILE`` sets is dealt out as pairs of
tiles, so no task holds a whole group. Equal sets are compared as one, and only
links between different sets leave a task, as trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from txnrisk.llm.components import components, roots_of
from txnrisk.llm.words import mix, shingle_sets
from txnrisk.session import materialize

#: Sets in a tile, and tokens in a column block of its incidence matrix.
TILE, COLUMNS = 512, 4096
#: Keys that are sent to all executors (a few tens of MB); more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def _needed(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Tokens that a set of ``n`` shares at least with one of the similarity asked for."""
    return -(-n * percent // 100)


def _head(n: int, percent: int) -> int:
    """Tokens in the head of a set of ``n``.

    Of them, a tenth of the needed tokens and one more are surely in the head of any
    set as similar as asked for, since two such sets share what the larger one needs.
    """
    needed = _needed(n, percent)
    return n - needed + 1 + needed // 10


def set_code(tokens: np.ndarray) -> int:
    """A 64-bit name of a token set; equal for equal sets."""
    total = int(mix(tokens ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)) + len(tokens)
    return total - (1 << 64) if total % (1 << 64) >= 1 << 63 else total


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), _signed(flat))


def _described(docs: DataFrame, words: int, percent: int, whole: bool) -> DataFrame:
    """Per row ``id``, ``n``, ``code`` and ``tokens``: all of them, or the head in hash order."""
    schema = StructType([docs.schema["id"], *_parse_datatype_string("n long, code long, tokens array<long>").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sets = list(shingle_sets(part.column("text"), words))
                codes = np.array([set_code(s) for s in sets], dtype=np.int64)
                kept = sets if whole else [s[: _head(len(s), percent)] for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(codes), _lists(kept)],
                    names=["id", "n", "code", "tokens"])

    return docs.mapInArrow(run, schema)


def _few(keys: DataFrame) -> DataFrame:
    """Marks a table of keys for broadcast if it has been counted as small; else Spark shuffles."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def _pass_hash_order(sets: DataFrame, heads: DataFrame, percent: int) -> DataFrame:
    """Sets with enough head tokens that other sets have in their heads too."""
    token = heads.select("code", F.explode("tokens").alias("token"))
    alone = token.groupBy("token").agg(F.min("code").alias("code"), F.max("code").alias("other")).where("code = other")
    alone = alone.groupBy("code").agg(F.count(F.lit(1)).alias("alone"))
    spare = F.expr(f"n - (n * {percent} + 99) div 100 + 1")  # the head is this and a tenth of the needed tokens
    return sets.join(alone, "code", "left").where(F.coalesce("alone", F.lit(0)) < spare).drop("alone")


def _pass_rarity_order(tokens: DataFrame, percent: int) -> DataFrame:
    """Ties ``code`` to ``hub`` where sets share one of their first tokens in order of rarity."""
    token = tokens.select("code", "n", F.explode("tokens").alias("token"))
    shared = token.groupBy("token").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    own = Window.partitionBy("code")
    rare = token.join(shared, "token").select(
        "code", "n", "token", F.count(F.lit(1)).over(own).alias("common"),
        F.row_number().over(own.orderBy("holders", "token")).alias("place"))
    # Tokens that no other set has come first and are passed over here.
    first = materialize(rare.where(F.expr(f"n - common + place <= n - (n * {percent} + 99) div 100 + 1")), "first-tokens")
    hubs = first.groupBy("token").agg(F.min("code").alias("hub"))
    return first.join(hubs, "token").where("code != hub").select("code", "hub").distinct()


def linked_sets(tokens: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets reach the similarity, as a matrix."""
    n = len(tokens)
    sizes = np.array([len(t) for t in tokens], dtype=np.int64)
    owner = np.repeat(np.arange(n), sizes)
    _, column, holders = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(holders > 1)
    number = np.full(len(holders), -1)
    number[shared] = np.arange(len(shared))
    column = number[column]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), dtype=np.float32)
    for start in range(0, len(shared), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        inside = np.zeros((n, min(COLUMNS, len(shared) - start)), dtype=np.float32)
        inside[owner[a:b], column[a:b] - start] = 1
        common += inside @ inside.T
    both = common.astype(np.int64)
    return 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)


def _tile_links(table: pa.Table, percent: int) -> pa.Table:
    lists = table.column("tokens").combine_chunks()
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
    codes = table.column("code").to_numpy()
    root = roots_of(linked_sets(np.split(flat, ends[:-1]), percent))
    tied = np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"a": codes[tied], "b": codes[root[tied]]})


def _verified_links(tokens: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Trees ``a``, ``b`` of truly similar sets inside each block."""
    roots = blocks.select("root").distinct().withColumn("node", F.col("root")).select("node", "root")
    member = materialize(blocks.select("node", "root").unionByName(roots), "blocks")
    tiles = member.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    placed = member.join(tiles, "root").withColumn("own", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
    other = F.when(F.col("tiles") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("tiles") - 1), F.col("own")))
    placed = placed.select(F.col("node").alias("code"), "root", "own", F.explode(other).alias("other"))
    rows = tokens.select("code", "tokens").join(placed, "code").select(
        "root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "code", "tokens")

    def compare(tiles: pa.Table) -> pa.Table:
        return _tile_links(tiles, percent)

    return rows.groupBy("root", "i", "j").applyInArrow(compare, "a long, b long")


def text_components(df: DataFrame, key: str, text: str, words: int = 5, percent: int = 80) -> DataFrame:
    """Columns ``key``, ``n_shingles`` and ``component_id`` for every row.

    Texts link when the distinct shingles of ``words`` words that both have are at
    least ``percent`` % of those that either has; A-Z count as lower case. A
    component's id is the smallest key that links reach. All links are found.
    Texts without words have no shingles and link with nothing; rows with equal
    texts are linked. Rows without a key take part only as copies of rows with one.
    """
    docs = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    heads = materialize(_described(docs, words, percent, whole=False), "shingle-heads")
    sets = heads.where("n > 0").groupBy("code", "n").agg(F.min("id").alias("id"))
    sets = materialize(sets, "shingle-sets")
    left = materialize(_pass_hash_order(sets, heads, percent), "similar-candidates")
    texts = docs.join(_few(materialize(left.select("id").distinct(), "candidate-keys")), "id")
    tokens = _described(texts, words, percent, whole=True).join(left.select("code"), "code")
    tokens = materialize(tokens.dropDuplicates(["code"]), "candidate-tokens")
    blocks = components(_pass_rarity_order(tokens, percent), "code", "hub")
    found = components(_verified_links(tokens, blocks, percent), "a", "b")
    classes = sets.join(found.withColumnRenamed("node", "code"), "code", "left").select(
        "code", "id", F.coalesce("root", "code").alias("root"))
    least = classes.where(F.col("id").isNotNull()).groupBy("root").agg(F.min("id").alias("component_id"))
    named = classes.join(least, "root").select("code", "component_id")
    rows = heads.select("id", "n", F.when(F.col("n") > 0, F.col("code")).alias("code"))
    return rows.join(named, "code", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def one_text_of_each(df: DataFrame, key: str, text: str, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows without near-duplicates: of each component, the row with its smallest key.

    Columns stay as they are. Of equal rows one stays. Other rows that share a key
    are judged together: they stay if one of them does. Rows without a key stay.
    Only the keys to remove are joined, so the texts are not shuffled while these
    are few.
    """
    found = text_components(df, key, text, words, percent).groupBy(key).agg(
        F.bool_or(F.col(key) == F.col("component_id")).alias("stays"), F.count(F.lit(1)).alias("rows"))
    found = materialize(found.where(F.col(key).isNotNull() & (~F.col("stays") | (F.col("rows") > 1))), "repeated-keys")
    single = df.join(_few(found.select(key)), key, "left_anti").select(df.columns)
    several = df.join(_few(found.where("stays").select(key)), key, "left_semi").select(df.columns)
    return single.unionByName(several.dropDuplicates([key, text]))

"""Near-duplicate embeddings by a pigeonhole argument over subspaces.

Unit vectors of cosine ``c`` have the squared distance ``2 - 2c``. After a fixed
rotation the coordinates are cut into blocks. If two vectors are close enough, at
least one block holds no more than its share of the squared distance. So each
block is joined on its own under its share of the budget, and the pairs found in
any of them are checked with all coordinates.

A block's range join sorts vectors by one coordinate into tiles of bounded size.
Tiles meet only where that coordinate can be close enough. A pair that several
blocks find counts in the first of them. Tasks return sums and trees, not pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.components import components, tie
from txnrisk.session import materialize

#: Blocks of a vector, and the least coordinates in one. Every block compares all near tiles
#: again, and in many dimensions one coordinate keeps few tiles apart, so few blocks cost least.
BLOCKS, BLOCK_SIZE = 2, 16
#: Vectors in a tile, vectors compared with a tile at once (their distances stay in the cache).
TILE, STRIPE = 8192, 64
#: Rows that a task hands on at once.
SLICE = 8192
#: What rounding may add to a squared distance, in double and in single precision.
ROUNDING, SINGLE_ROUNDING = 1e-6, 1e-5


@lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, which spreads distances evenly over the coordinates."""
    return np.linalg.qr(np.random.Generator(np.random.PCG64(size)).normal(size=(size, size)))[0]


def block_bounds(size: int) -> np.ndarray:
    """Where the blocks of ``size`` coordinates begin, and the end."""
    n = min(BLOCKS, max(1, round(size / BLOCK_SIZE)))
    return np.arange(n + 1) * size // n


def _unit(packed: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(packed), dtype="<f8").reshape(len(packed), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _packed(rows: DataFrame) -> DataFrame:
    """Per row ``id`` and its vector as packed doubles, null if it can't be compared."""
    numbers = F.transform("vector", lambda x: x.cast("double") + F.lit(0.0))  # -0 becomes 0
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = usable & F.exists(numbers, lambda x: x != 0) & F.col("id").isNotNull()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [None if v is None else np.array(v, dtype="<f8").tobytes() for v in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary())], names=["id", "vector"])

    return rows.select(F.col("id").cast("long"), F.when(usable, numbers).alias("vector")).mapInArrow(run, "id long, vector binary")


def _sort_keys(vectors: DataFrame) -> DataFrame:
    """For each vector the first coordinate of each of its blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column("vector").to_pylist()
            sizes = np.array([len(v) // 8 for v in packed])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                starts = block_bounds(size)[:-1]
                keys = _unit([packed[i] for i in at]) @ rotation(size)[:, starts]
                part = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.full(len(at), size, np.int32)), pa.array(keys.tolist(), pa.list_(pa.float64()))],
                    names=["vector", "id", "copies", "size", "keys"])

    return vectors.mapInArrow(run, "vector binary, id long, copies long, size int, keys array<double>")


def _in_tiles(batch: pa.RecordBatch, cuts: dict[tuple[int, int], np.ndarray], budget: float) -> Iterator[pa.RecordBatch]:
    """The vectors of ``batch`` once for each pair of tiles, ``SLICE`` rows at a time.

    The number of pairs grows with the table, so the copies of a whole batch may not fit in memory.
    """
    sizes = batch.column("size").to_numpy()
    for size in np.unique(sizes):
        same = batch.take(pa.array(np.flatnonzero(sizes == size)))
        for start in range(0, len(same), STRIPE):
            part = same.slice(start, STRIPE)
            keys, carried, bounds = np.array(part.column("keys").to_pylist()), part.select(["id", "copies", "size", "vector"]), block_bounds(size)
            found = []
            for b in range(len(bounds) - 1):
                cut = cuts[size, b]
                edges = np.concatenate([[-np.inf], cut, [np.inf]])
                reach = math.sqrt(budget * (bounds[b + 1] - bounds[b]) / size) + ROUNDING
                own = np.searchsorted(cut, keys[:, b], side="right")
                first = np.searchsorted(cut, edges[own] - reach, side="right")
                met = np.searchsorted(cut, edges[own + 1] + reach, side="right") - first + 1
                rows = np.repeat(np.arange(len(part)), met)
                others = np.arange(len(rows)) - np.repeat(np.cumsum(met) - met - first, met)
                found.append(np.stack([rows, np.full(len(rows), b), own[rows], others]))
            found = np.concatenate(found, axis=1)
            found = found[:, np.argsort(found[0], kind="stable")]  # copies of a vector side by side compress well
            for at in range(0, found.shape[1], SLICE):
                rows, block, own, other = found[:, at : at + SLICE]
                columns = [block, own, np.minimum(own, other), np.maximum(own, other)]
                yield pa.RecordBatch.from_arrays(
                    [*carried.take(pa.array(rows)).columns, *[pa.array(c.astype(np.int32)) for c in columns]],
                    names=["id", "copies", "size", "vector", "block", "own", "i", "j"])


def _tile_pairs(vectors: DataFrame, budget: float) -> DataFrame:
    """Every vector once for each pair of tiles that it belongs to, in every block."""
    cuts: dict[tuple[int, int], np.ndarray] = {}
    for size, n in vectors.groupBy("size").count().collect():
        bounds, tiles = block_bounds(size), math.ceil(n / TILE)
        shares = [i / tiles for i in range(1, tiles)] or [0.5]
        same = vectors.where(F.col("size") == size)
        found = same.agg(*[F.percentile_approx(F.get("keys", F.lit(b)), shares) for b in range(len(bounds) - 1)]).first()
        cuts |= {(size, b): np.unique(found[b]) if tiles > 1 else np.zeros(0) for b in range(len(bounds) - 1)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _in_tiles(batch, cuts, budget)

    return vectors.mapInArrow(run, "id long, copies long, size int, vector binary, block int, own int, i int, j int")


def _near_pairs(left: np.ndarray, right: np.ndarray | None, limit: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``left`` and ``right`` of all pairs whose squared distance may be at most ``limit``.

    Without ``right``, pairs within ``left``, each once. One matrix product gives the
    whole distance: each row carries its squared length and a one beside its coordinates.
    """
    within = right is None
    right = left if within else right
    ones = [np.ones((len(rows), 1)) for rows in (left, right)]
    lengths = [np.square(rows).sum(axis=1, keepdims=True) for rows in (left, right)]
    a = np.hstack([-2 * left, lengths[0], ones[0]]).astype(np.float32)
    b = np.ascontiguousarray(np.hstack([right, ones[1], lengths[1]]).astype(np.float32).T)
    for start in range(0, len(a), STRIPE):
        first = start if within else 0
        near = a[start : start + STRIPE] @ b[:, first:] <= np.float32(limit + SINGLE_ROUNDING)
        x, y = np.divmod(np.flatnonzero(near), near.shape[1])
        x, y = x + start, y + first
        yield (x[x < y], y[x < y]) if within else (x, y)


def _tile_links(table: pa.Table, cosine: float) -> pa.Table:
    """Per linked vector: copies linked to it by pairs that count here, and the root of its tree."""
    ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
    block, own = table.column("block")[0].as_py(), table.column("own").to_numpy()
    unit = _unit(table.column("vector").to_pylist())
    turned = unit @ rotation(unit.shape[1])
    bounds, budget = block_bounds(unit.shape[1]), 2 - 2 * cosine
    limits = budget * np.diff(bounds) / unit.shape[1] + ROUNDING
    part = turned[:, bounds[block] : bounds[block + 1]]
    left, right = np.flatnonzero(own == own.min()), np.flatnonzero(own != own.min())
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for a, b in _near_pairs(part[left], part[right] if len(right) else None, limits[block]):
        a, b = left[a], (right if len(right) else left)[b]
        for at in range(0, len(a), 1 << 16):
            x, y = a[at : at + (1 << 16)], b[at : at + (1 << 16)]
            close = np.einsum("ij,ij->i", unit[x], unit[y]) >= cosine
            x, y = x[close], y[close]
            shares = np.add.reduceat((turned[x] - turned[y]) ** 2, bounds[:-1], axis=1) if len(x) else np.zeros((0, len(limits)))
            first = (shares <= limits).argmax(axis=1) == block
            x, y = x[first], y[first]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            tie(root, x, y)
    found = np.flatnonzero(links)
    return pa.table({"id": ids[found], "links": links[found], "hub": ids[root[found]]})


def vector_links(df: DataFrame, key: str, vector: str, cosine: float = 0.9) -> DataFrame:
    """Columns ``key``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``n_links`` is the number of other rows with a cosine of ``cosine`` or more, in
    double precision. ``component_id`` is the smallest key that links reach, and
    the row with it is kept. Vectors that are null, empty or zero, or that hold a
    null or a number that isn't finite, link with nothing, nor do vectors of
    different sizes or rows without a key. Equal vectors are compared as one.
    """
    rows = materialize(_packed(df.select(F.col(key).alias("id"), F.col(vector).alias("vector"))), "packed-vectors")
    copies = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    distinct = materialize(_sort_keys(copies), "vectors")

    def compare(tiles: pa.Table) -> pa.Table:
        return _tile_links(tiles, cosine)

    links = _tile_pairs(distinct, 2 - 2 * cosine).groupBy("size", "block", "i", "j").applyInArrow(
        compare, "id long, links long, hub long")
    links = materialize(links, "vector-links")
    roots = components(links, "id", "hub").withColumnRenamed("node", "id")
    linked = links.groupBy("id").agg(F.sum("links").alias("links"))
    classes = distinct.select("vector", "id", "copies").join(linked, "id", "left").join(roots, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("root"))
    found = rows.join(classes, "vector", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    return found.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))

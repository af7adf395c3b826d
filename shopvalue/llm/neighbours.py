"""Approximate nearest neighbours by cosine, along shifted space-filling curves.

Each curve turns a unit vector (projected onto a few random directions, shifted by a
random offset) into its place on a Hilbert curve, so that vectors which are close in
space are often close on the curve. The places are cut into blocks of about
``BLOCK_ROWS`` vectors. A query is compared with its own block and the ``reach`` blocks on
either side, on every curve; the best of all curves are merged.

How far to reach depends on the data: vectors without structure need much more than
clustered ones. So the true neighbours of a few queries are found by brute force, and
the smallest reach that finds ``RECALL`` of them is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.llm.storage import stored

CURVES = 12
DIMENSIONS = 8
BITS = 4
BLOCK_ROWS = 2048
RECALL = 0.96
# Queries whose true neighbours tell how far to reach.
TRIAL_QUERIES = 128
_FOUND = "query_id long, vec_id long, score double"


def hilbert_place(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of cell coordinates below 2**bits."""
    axes = cells.astype(np.int64).T.copy()
    level = 1 << (bits - 1)
    while level > 1:  # undo the rotations of each level, coarsest first
        low = level - 1
        for axis in axes:
            flip = (axis & level) != 0
            swap = np.where(flip, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(flip, low, swap)
            axis ^= swap
        level >>= 1
    for n in range(1, len(axes)):  # Gray code
        axes[n] ^= axes[n - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turn
    place = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | axis >> bit & 1
    return place


@dataclass
class Curves:
    """Projections and shifts of all curves, drawn from a seed, and what fits them to data."""

    size: int
    mean: np.ndarray | float = 0.0
    spread: np.ndarray | float = 1.0

    def __post_init__(self):
        rng = np.random.default_rng(self.size)
        self.directions = rng.standard_normal((self.size, CURVES * DIMENSIONS)) / np.sqrt(self.size)
        self.shifts = rng.random(CURVES * DIMENSIONS)

    def projected(self, vectors: np.ndarray) -> np.ndarray:
        return unit(vectors) @ self.directions

    def places(self, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """A column of places for each curve. Equal vectors are spread by their ids."""
        # Four standard deviations take half of the grid, which leaves room for the shift.
        inside = np.clip((self.projected(vectors) - self.mean) / self.spread / 4 + 0.5, 0, 1)
        cells = np.minimum((inside + self.shifts) * (1 << BITS) / 2, (1 << BITS) - 1).astype(np.int64)
        with np.errstate(over="ignore"):
            tie = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(34)).astype(np.int64)
        each = np.split(cells, CURVES, axis=1)
        return np.stack([hilbert_place(c, BITS) << 30 | tie for c in each], axis=1)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def nearest(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> pd.DataFrame:
    """The k nearest of ``vectors`` for each query but itself, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    sizes = np.sqrt((vectors * vectors).sum(axis=1))
    out = []
    for start in range(0, len(queries), 256):
        some = queries[start : start + 256]
        rough = np.round(unit(some) @ (vectors / sizes[:, None]).T, 12)
        for query, query_id, scores in zip(some, query_ids[start : start + 256], rough, strict=True):
            scores[ids == query_id] = -np.inf
            limit = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
            near = np.concatenate([np.flatnonzero(scores > limit), np.flatnonzero(scores == limit)[:k]])
            near = near[scores[near] > -np.inf]
            # A matrix product may round equal vectors differently; this doesn't.
            score = (vectors[near] * query).sum(axis=1) / (sizes[near] * np.sqrt((query * query).sum()))
            best = np.lexsort((ids[near], -score))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64)


def _best(found: DataFrame, k: int) -> DataFrame:
    """(query_id, best): the k nearest of each query over all tasks, as (-score, vec_id)."""
    item = F.struct((-F.col("score")).alias("far"), "vec_id")
    return found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_set(item)), 1, k).alias("best"))


def _reach(vectors: DataFrame, queries: DataFrame, curves: Curves, edges: list[np.ndarray], k: int) -> int:
    """The smallest reach that finds ``RECALL`` of the true neighbours of some queries."""
    rows = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIAL_QUERIES).collect()
    own_ids = np.array([r.vec_id for r in rows], dtype=np.int64)
    own = np.array([r.vector for r in rows], dtype=np.float64)
    columns = [f"at{c}" for c in range(CURVES)]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = nearest(own, own_ids, _matrix(batch["vector"]), batch["vec_id"].to_numpy(), k)
            yield found.merge(batch[["vec_id", *columns]].drop_duplicates("vec_id"), on="vec_id")

    placed = [F.col("blocks")[c].alias(name) for c, name in enumerate(columns)]
    found = vectors.select("vec_id", "vector", *placed).mapInPandas(
        search, _FOUND + "".join(f", {c} int" for c in columns)
    )
    item = F.struct((-F.col("score")).alias("far"), "vec_id", F.array(*columns).alias("blocks"))
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_set(item)), 1, k).alias("best")).collect()
    at = dict(zip(own_ids.tolist(), blocks_of(curves.places(own, own_ids), edges), strict=True))
    steps = sorted(int(np.abs(np.array(b.blocks) - at[r.query_id]).min()) for r in best for b in r.best)
    return steps[int(np.ceil(RECALL * len(steps))) - 1] if steps else 0


def blocks_of(places: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, places[:, c], side="right") for c, e in enumerate(edges)], axis=1)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, *, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows found for each query row.

    Vectors that are null, zero, or hold a null or non-finite component take no part, nor
    do rows without an id and vectors of another length than most. Fewer than k rows come
    back where there are fewer candidates. Rows that repeat an id count once.
    """
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    sound = F.forall("vector", lambda x: F.coalesce((x > float("-inf")) & (x < float("inf")), F.lit(False)))
    rows = (
        vectors.select(F.col(vec_id).cast("long").alias("vec_id"), values.alias("vector"), is_query.alias("asks"))
        .where(F.col("vec_id").isNotNull() & sound & F.exists("vector", lambda x: x != 0))
    )
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == sizes["size"])

    # Mean and spread of each projection over all rows.
    curves = Curves(sizes["size"])

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = curves.projected(_matrix(batch["vector"]))
            parts = {"one": found.sum(axis=0), "two": (found**2).sum(axis=0), "n": len(found)}
            yield pd.DataFrame(parts).rename_axis("axis").reset_index()

    total = rows.select("vector").mapInPandas(sums, "axis int, one double, two double, n long")
    total = total.groupBy("axis").agg(*[F.sum(c).alias(c) for c in ("one", "two", "n")]).orderBy("axis").toPandas()
    mean = (total["one"] / total["n"]).to_numpy()
    spread = np.sqrt(np.maximum(total["two"] / total["n"] - mean**2, 1e-12)).to_numpy()
    curves = Curves(sizes["size"], mean, spread)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(places=list(curves.places(_matrix(batch["vector"]), batch["vec_id"].to_numpy())))

    schema = "vec_id long, vector array<double>, asks boolean"
    placed = stored(rows.mapInPandas(place, f"{schema}, places array<long>"), "places")
    blocks = max(1, -(-int(total["n"].iloc[0]) // BLOCK_ROWS))
    edges = [np.array([], dtype=np.int64)] * CURVES
    if blocks > 1:  # one number per block and curve
        shares = [b / blocks for b in range(1, blocks)]
        cuts = placed.agg(*[F.percentile_approx(F.col("places")[c], shares, 20 * blocks) for c in range(CURVES)]).first()
        edges = [np.array(cut, dtype=np.int64) for cut in cuts]

    def find_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = blocks_of(np.array(batch.pop("places").tolist(), dtype=np.int64), edges)
            yield batch.assign(blocks=list(at.astype(np.int32)))

    placed = placed.mapInPandas(find_block, f"{schema}, blocks array<int>")
    queries = placed.where("asks")
    reach = _reach(placed, queries, curves, edges, k) if blocks > 1 else 0

    # Every block meets the queries of the blocks around it.
    members = placed.select("vec_id", "vector", F.posexplode("blocks").alias("curve", "block"))
    asking = queries.select("vec_id", "vector", F.posexplode("blocks").alias("curve", "at")).select(
        "vec_id", "vector", "curve", F.explode(F.sequence(F.col("at") - reach, F.col("at") + reach)).alias("block")
    )
    asking = asking.where(F.col("block").between(0, blocks - 1))

    def search(asks: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asks.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        block, asks = block.drop_duplicates("vec_id"), asks.drop_duplicates("vec_id")
        return nearest(_matrix(asks["vector"]), asks["vec_id"].to_numpy(), _matrix(block["vector"]), block["vec_id"].to_numpy(), k)

    found = asking.groupBy("curve", "block").cogroup(members.groupBy("curve", "block")).applyInPandas(search, _FOUND)
    return _best(found, k).select("query_id", F.posexplode("best").alias("rank", "item")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "item.vec_id", (-F.col("item.far")).alias("score")
    )

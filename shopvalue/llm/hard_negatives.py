"""Hard negatives: rows of another label that score almost as high as a true match.

For each anchor the best rows of its own label are its positives. A hard negative of a
positive scores at least a given share of the positive's score, but not more. Both searches
ask the same question: which are the best rows of the same (or another) label, whose score
lies in a window?

All rows are stored as Parquet blocks along a Hilbert curve through the directions in which
they differ most, so that a block holds similar vectors. A zone map keeps the least and the
greatest value of each dimension in each block. Interval arithmetic turns these into bounds of
all scores that an anchor can reach in a block, and the anchor is sent only to blocks that may
hold something for its windows. An anchor first looks into its own block: what it finds there
narrows the windows. The results are exact; how many blocks are skipped depends on how
clustered the vectors are.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopvalue.llm.neighbours import hilbert_place
from shopvalue.llm.storage import open_store, stored
from shopvalue.llm.whitening import in_steps, leading_components, matrix, products
from shopvalue.session import scratch_path

# Entries of all vectors in one block: 32 MB in a task.
BLOCK_ENTRIES = 1 << 22
CURVE_AXES, CURVE_BITS = 8, 4
# Scores below this are exact in the matrix products of tasks.
LARGEST_SCORE = 1 << 53
_ASKS = "anchor_id long, label long, x array<long>, lows array<long>, highs array<long>"


def _curve(rows: DataFrame, size: int):
    """A function from vectors to their places on the curve."""
    moments = products(rows, lambda x: np.column_stack([x, np.ones(len(x))]), size + 1)
    mean = moments[-1, :-1] / moments[-1, -1]
    covariance = moments[:-1, :-1] / moments[-1, -1] - np.outer(mean, mean)
    values, directions = leading_components(covariance, min(CURVE_AXES, size))
    # Four standard deviations take the whole grid.
    scaled = directions / np.sqrt(np.maximum(values, 1e-9)) / 4

    def place(x: pd.Series) -> pd.Series:
        if x.empty:
            return pd.Series([], dtype="int64")
        cells = np.clip(((matrix(x) - mean) @ scaled + 0.5) * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
        return pd.Series(hilbert_place(cells.astype(np.int64), CURVE_BITS))

    return F.pandas_udf(place, "long")


class Block:
    """The rows of one block, read from the shared folder."""

    def __init__(self, uri: str):
        import pyarrow.parquet as pq

        store, path = open_store(uri)
        with store.open_input_file(path) as file:
            rows = pq.read_table(file, columns=["vec_id", "label", "x"])
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        entries = rows["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        self.x = entries.reshape(len(self.ids), -1).astype(np.float64)

    def best(self, asks: pd.DataFrame, same: bool, k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """The first k rows for each ask and window: (row of ``asks``, window, ids, scores)."""
        for start in range(0, len(asks), 64):
            some = asks.iloc[start : start + 64]
            all_scores = matrix(some["x"]).astype(np.float64) @ self.x.T
            for row, (ask, scores) in enumerate(zip(some.itertuples(), all_scores, strict=True), start):
                wanted = ((self.labels == ask.label) == same) & (self.ids != ask.anchor_id)
                wanted &= (scores >= min(ask.lows)) & (scores <= max(ask.highs))
                ids, scores = self.ids[wanted], scores[wanted]
                for window, (low, high) in enumerate(zip(ask.lows, ask.highs, strict=True)):
                    inside = np.flatnonzero((scores >= low) & (scores <= high))
                    if len(inside) > k:
                        inside = inside[scores[inside] >= np.partition(scores[inside], -k)[-k]]
                    first = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
                    yield row, window, ids[first], scores[first].astype(np.int64)


def _by_block(batch: pd.DataFrame) -> Iterator[tuple[Block, pd.DataFrame]]:
    for uri, asks in batch.groupby("block", sort=False):
        yield Block(uri), asks.drop(columns="block")


def _zone_maps(blocks: DataFrame) -> DataFrame:
    """(block, low, high): the least and greatest value of each dimension in each block."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri in batch["block"]:
                x = Block(uri).x
                yield pd.DataFrame({"block": [uri], "low": [x.min(axis=0)], "high": [x.max(axis=0)]})

    return blocks.select("block").distinct().mapInPandas(measure, "block string, low array<double>, high array<double>")


def _needed(zones: str, same: bool, k: int):
    """A function that sends each ask to the blocks that may hold some of its first k rows."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import dataset

        store, path = open_store(zones)
        for batch in batches:
            for own, asks in _by_block(batch):
                lows = [np.array(low) for low in asks["lows"]]
                for row, window, ids, scores in own.best(asks, same, k):
                    if len(ids) == k:  # what scores less than these can't be among the first
                        lows[row][window] = scores[-1]
                asks = asks.assign(lows=lows)
                for zone in dataset.dataset(path, filesystem=store).to_batches(batch_size=256):
                    low, high = (np.array(zone[c].to_pylist()).T for c in ("low", "high"))
                    for start in range(0, len(asks) if zone.num_rows else 0, 64):
                        some = asks.iloc[start : start + 64]
                        x = matrix(some["x"])
                        up, down = np.maximum(x, 0), np.minimum(x, 0)
                        most, least = up @ high + down @ low, up @ low + down @ high
                        reaches = [
                            ((m >= np.array(ask.lows)[:, None]) & (s <= np.array(ask.highs)[:, None])).any(axis=0)
                            for ask, m, s in zip(some.itertuples(), most, least, strict=True)
                        ]
                        ask, block = np.nonzero(reaches)
                        yield some.iloc[ask].assign(block=zone["block"].to_numpy(zero_copy_only=False)[block])

    return send


def _first(asks: DataFrame, zones: str, parts: int, *, same: bool, k: int) -> DataFrame:
    """(anchor_id, window, rank, vec_id, score): the first k rows in each window of each ask.

    ``asks`` names its own block in ``block``. Tasks read one block after the other and
    compare it with the asks that stream past, a few at a time.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, some in _by_block(batch):
                anchors = some["anchor_id"].to_numpy()
                found = [
                    pd.DataFrame({"anchor_id": anchors[row], "window": window, "vec_id": ids, "score": scores})
                    for row, window, ids, scores in block.best(some, same, k)
                    if len(ids)
                ]
                if found:
                    yield pd.concat(found)

    def near(df: DataFrame, *spread: Column) -> DataFrame:
        return df.repartition(parts, "block", *spread).sortWithinPartitions("block")

    sent = near(asks).mapInPandas(_needed(zones, same, k), f"{_ASKS}, block string")
    # Many anchors may ask for the same block, so they are spread over several tasks.
    found = near(sent, F.pmod(F.xxhash64("anchor_id"), F.lit(16))).mapInPandas(
        search, "anchor_id long, window int, vec_id long, score long"
    )
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 5,
    lowest: int = 80,
    scale: int = 256,
    vec_id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product with the anchor of ``floor(scale * entry)``. Each anchor has
    the ``positives`` best other rows of its label, and each of these the ``negatives`` best
    rows of other labels that score from ``lowest`` percent to all of the positive's score.
    Ties go to the smaller id; there are fewer rows where too few fit, and none below a
    negative positive score.

    Rows with a null id, label or vector, or with an empty vector or a null or non-finite entry
    take no part, nor do vectors of another length than most, nor those whose inner product with
    themselves reaches 2**53. Rows that repeat an id count once: the one with the smallest label,
    then the smallest vector.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
        in_steps(F.col(vector), scale).alias("x"), is_anchor.alias("anchor"),
    )
    square = F.aggregate("x", F.lit(0.0), lambda total, entry: total + entry.cast("double") * entry.cast("double"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("x") > 0) & (square < LARGEST_SCORE))
    rows = stored(rows.groupBy("vec_id").agg(F.min(F.struct("label", "x", "anchor")).alias("row")).select("vec_id", "row.*"), "labelled-vectors")
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        )
    size, rows = sizes["size"], rows.where(F.size("x") == sizes["size"])

    block_rows = max(1, BLOCK_ENTRIES // size)
    blocks = ceil(sizes["count"] / block_rows)
    placed = stored(rows.withColumn("place", _curve(rows, size)("x")), "placed-vectors")
    path = scratch_path(spark, "vector-blocks")
    ordered = placed.repartitionByRange(blocks, "place", "vec_id").sortWithinPartitions("place", "vec_id")
    ordered.write.option("maxRecordsPerFile", 2 * block_rows).parquet(path)
    rows = spark.read.schema(ordered.schema).parquet(path).withColumn("block", F.input_file_name())
    zones = scratch_path(spark, "zone-maps")
    _zone_maps(rows).write.parquet(zones)

    parts = max(blocks, spark.sparkContext.defaultParallelism)
    anchors = rows.where("anchor").select(F.col("vec_id").alias("anchor_id"), "label", "x", "block")
    anywhere = [F.array(F.lit(end * LARGEST_SCORE)).alias(name) for name, end in (("lows", -1), ("highs", 1))]
    matches = stored(_first(anchors.select("*", *anywhere), zones, parts, same=True, k=positives), "positives")
    # From here on a window is that of one positive, counted from 0.
    matches = matches.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    scores = F.transform(F.array_sort(F.collect_list(F.struct("window", "positive_score"))), lambda m: m["positive_score"])
    windows = matches.groupBy("anchor_id").agg(scores.alias("highs"))
    lows = F.transform("highs", lambda s: F.ceil(s * lowest / F.lit(100).cast("decimal(3,0)")).cast("long"))
    asks = anchors.join(windows.withColumn("lows", lows), "anchor_id")
    found = _first(asks.select("anchor_id", "label", "x", "block", "lows", "highs"), zones, parts, same=False, k=negatives)
    return found.join(matches, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )

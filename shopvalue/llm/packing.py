"""Packing documents into training sequences of a fixed length, with few of them.

Documents become pieces that fit a sequence; whole ones fill theirs alone. The others
are dealt into shards of some thousand pieces, and a grouping genetic algorithm packs
each shard. Its individuals are whole packings and its genes are bins:

* the first individuals come from best-fit over differently disturbed orders;
* crossover injects well-filled bins of one parent into the other, drops the bins that
  now hold a piece twice, and puts the pieces which that displaced where they fit best;
* each shard evolves on several islands, which are separate tasks; after each epoch an
  island sends its best packing to the next one.

A packing that reaches the lower bound (all tokens / sequence length, rounded up) can't
be improved, and its island rests.
"""

from __future__ import annotations

import math
import random
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.llm.storage import stored
from shopvalue.llm.token_ids import ID_TYPE, word_ids

SEQUENCE_LENGTH = 2048
SEPARATOR = 0
SHARD_PIECES = 4096
ISLANDS = 2
EPOCHS = 1
GENERATIONS = 6
POPULATION = 4


def token_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    length: int = SEQUENCE_LENGTH,
    separator: int = SEPARATOR,
    with_ids: bool = False,
) -> DataFrame:
    """Each document's token ids and a separator, cut only where they exceed ``length``.

    All pieces of a document have ``length`` tokens but the first, which may be shorter.
    A null text counts as an empty one, whose only token is the separator. Columns:
    doc_id, piece, start, length, ids_crc32 (of the ids as little-endian unsigned 32-bit
    integers), and the ids themselves if asked for. Other columns are ignored.
    """
    end = np.array([separator], dtype=ID_TYPE).tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_ids(tokenizer_file).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.frombuffer(encode(text) + end, dtype=ID_TYPE).astype("<u4")
                first = len(ids) % length or length
                edges = [0, *range(first, len(ids) + 1, length)]
                for piece, (start, stop) in enumerate(zip(edges, edges[1:], strict=False)):
                    part = ids[start:stop]
                    row = (doc_id, piece, start, len(part), zlib.crc32(part))
                    rows.append((*row, part.astype("int32")) if with_ids else row)
            yield pd.DataFrame(rows, columns=names)

    schema = "doc_id string, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    names = [part.split()[0] for part in schema.split(", ")]
    texts = documents.select(
        documents["doc_id"].cast("string").alias("doc_id"), F.coalesce(documents["text"], F.lit("")).alias("text")
    )
    pieces = texts.mapInPandas(cut, schema)
    return pieces.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


class Packing:
    """One individual: bins of item numbers, and the room left in each."""

    def __init__(self, lengths: list[int], size: int):
        self.lengths, self.size = lengths, size
        self.bins: dict[int, list[int]] = {}
        self._room: list[tuple[int, int]] = []
        self._next = 0

    def add_bin(self, items: list[int]) -> None:
        room = self.size - sum(self.lengths[i] for i in items)
        self.bins[self._next] = items
        insort(self._room, (room, self._next))
        self._next += 1

    def best_fit(self, items: list[int]) -> None:
        """Put each item where it leaves the least room, or into a new bin."""
        for item in items:
            need = self.lengths[item]
            at = bisect_left(self._room, (need, -1))
            if at == len(self._room):
                self.add_bin([item])
            else:
                room, number = self._room.pop(at)
                self.bins[number].append(item)
                insort(self._room, (room - need, number))

    def fullest(self) -> list[list[int]]:
        return [self.bins[number] for _, number in self._room]

    def score(self) -> tuple[int, float]:
        """Fewer bins first; then rather some full bins and some empty than all alike."""
        return len(self.bins), -sum((self.size - room) ** 2 for room, _ in self._room)

    def numbers(self) -> list[int]:
        out = [0] * len(self.lengths)
        for number, items in enumerate(self.bins.values()):
            for item in items:
                out[item] = number
        return out


def _restored(lengths: list[int], size: int, numbers: list[int]) -> Packing:
    groups: dict[int, list[int]] = {}
    for item, number in enumerate(numbers):
        groups.setdefault(number, []).append(item)
    packing = Packing(lengths, size)
    for items in groups.values():
        packing.add_bin(items)
    return packing


def _crossed(one: Packing, other: Packing, rng: random.Random) -> Packing:
    """A child with well-filled bins of ``other`` injected into ``one``."""
    full = other.fullest()
    full = full[: max(1, len(full) // 2)]
    injected = rng.sample(full, max(1, len(full) // 4))
    taken = {item for items in injected for item in items}
    child, displaced = Packing(one.lengths, one.size), []
    # Bins with much room are opened as well, and a few others, or nothing could be
    # packed tighter.
    for room, number in one._room:
        items = one.bins[number]
        if taken.isdisjoint(items) and rng.random() > 0.05 + 2 * room / one.size:
            child.add_bin(list(items))
        else:
            displaced += [item for item in items if item not in taken]
    for items in injected:
        child.add_bin(list(items))
    child.best_fit(sorted(displaced, key=one.lengths.__getitem__, reverse=True))
    return child


def evolve(lengths: list[int], size: int, plans: list[list[int]], seed: int) -> list[Packing]:
    """One epoch of one island: its packings after ``GENERATIONS``, best first."""
    rng = random.Random(seed)
    least = -(-sum(lengths) // size)
    people = [_restored(lengths, size, plan) for plan in plans]
    while len(people) < POPULATION and not any(len(p.bins) == least for p in people):
        spread = 0.15 * len(people)
        order = sorted(range(len(lengths)), key=lambda i: -lengths[i] * (1 + spread * rng.random()))
        people.append(Packing(lengths, size))
        people[-1].best_fit(order)
    people.sort(key=Packing.score)
    for _ in range(GENERATIONS):
        if len(people[0].bins) == least:
            break
        one, other = rng.sample(people, 2)
        people += [_crossed(one, other, rng), _crossed(other, one, rng)]
        # Of packings with the same score one is enough, or the population turns uniform.
        people = sorted({p.score(): p for p in people}.values(), key=Packing.score)[:POPULATION]
        if len(people) < 2:
            break
    return people


_ISLAND = "shard long, island int, ids array<long>, lengths array<long>, plans array<array<int>>, bins int"


def _epoch(size: int, first: bool):
    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        shard, island = (int(k) for k in key)
        if first:
            group = group.sort_values("piece_id")
            ids, lengths, plans = group["piece_id"].to_numpy(), group["length"].tolist(), []
        else:  # this island's own packings, and the best one of its neighbour
            ids, lengths = group["ids"].iloc[0], group["lengths"].iloc[0].tolist()
            plans = [plan.tolist() for plans in group["plans"] for plan in plans]
        people = evolve(lengths, size, plans, seed=shard * ISLANDS + island)
        row = (shard, island, ids, lengths, [p.numbers() for p in people], len(people[0].bins))
        return pd.DataFrame([row], columns=["shard", "island", "ids", "lengths", "plans", "bins"])

    return run


def pack(pieces: DataFrame, *, length: int = SEQUENCE_LENGTH, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """``pieces`` (any table with a ``length``) with their sequence_id and offset in it.

    Sequences have at most ``length`` tokens and no gaps. Equal and repeated rows are
    packed one by one; an empty table gives an empty result.
    """
    pieces = stored(pieces.withColumn("piece_id", F.monotonically_increasing_id()), "pieces")
    part = pieces.where(F.col("length") < length).select("piece_id", "length")
    shards = max(1, math.ceil(part.count() / shard_pieces))
    shard = F.pmod(F.xxhash64("piece_id"), F.lit(shards)).alias("shard")
    people = (
        part.select("piece_id", "length", shard, F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"))
        .groupBy("shard", "island")
        .applyInPandas(_epoch(length, first=True), _ISLAND)
    )
    for _ in range(EPOCHS):
        stays = F.struct(F.col("island").alias("to"), F.col("plans").alias("sent"))
        moves = F.struct(
            ((F.col("island") + 1) % ISLANDS).cast("int").alias("to"), F.slice("plans", 1, 1).alias("sent")
        )
        people = (
            people.withColumn("move", F.explode(F.array(stays, moves)))
            .select("shard", F.col("move.to").alias("island"), "ids", "lengths", F.col("move.sent").alias("plans"))
            .groupBy("shard", "island")
            .applyInPandas(_epoch(length, first=False), _ISLAND)
        )
    best = people.groupBy("shard").agg(
        F.min_by(F.struct("ids", "lengths", F.element_at("plans", 1).alias("plan")), F.struct("bins", "island")).alias("b")
    )

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, ids, lengths, plan in batch.itertuples(index=False):
                order = np.argsort(plan, kind="stable")
                ends = np.cumsum(lengths[order])
                starts = ends - lengths[order]
                new = np.diff(plan[order], prepend=-1) > 0
                offset = starts - np.maximum.accumulate(np.where(new, starts, 0))
                yield pd.DataFrame(
                    {"piece_id": ids[order], "sequence_id": (shard << 32) + plan[order].astype("int64"), "offset": offset}
                )

    placed = best.select("shard", "b.*").mapInPandas(place, "piece_id long, sequence_id long, offset long")
    alone = pieces.where(F.col("length") >= length)
    alone = alone.withColumns({"sequence_id": -1 - F.col("piece_id"), "offset": F.lit(0).cast("long")})
    shared = pieces.where(F.col("length") < length).join(placed, "piece_id")
    return shared.unionByName(alone).drop("piece_id")

"""Near-duplicate documents by SimHash fingerprints, matched through Golay-code keys.

A document's 64-bit fingerprint takes, bit by bit, the majority of the hashes of its word
shingles, so texts with most shingles in common differ in few bits. Documents within
``MOST_BITS`` = 3 bits are linked, and linked documents form groups.

Comparing all pairs is out of the question, so fingerprints meet through keys. The 64
bits are cut into segments of 23, 23 and 18 bits. At most 3 differing bits fall on them
in one of two ways:

* a segment has none: its bits and one of four parts of the remaining bits, in which at
  most 3 errors leave one part whole, make a key (12 keys);
* each segment has exactly one: the first is decoded to the nearby Golay code words, of
  which the two values then share one, and one half of each other segment is whole (4
  keys for each of up to 6 code words).

Every key has 29 to 34 bits, so that unlike fingerprints seldom meet. Fingerprints
with a common key are compared exactly. Only links that connect something new are kept:
fewer than the members of a bucket. Crowded buckets are dealt out as pairs of tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopvalue.llm.components import components
from shopvalue.llm.golay import nearby
from shopvalue.llm.storage import stored

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
# Fingerprints of a bucket that one task compares with as many others at a time.
TILE = 2048


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of one text.

    Words are what ASCII white space separates, with A-Z in lower case. A text with fewer
    words than a shingle has its whole sequence as the only one; without words it is 0.
    """
    from xxhash import xxh64_intdigest

    # Bytes: their lower() and split() know ASCII only, as wanted.
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[n:] for n in range(shingle_words)), strict=False) if len(words) > shingle_words else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, simhash) per document; simhash holds the bits as a signed long."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "simhash": found.view(np.int64)})

    texts = documents.select(
        documents["doc_id"].cast("string").alias("doc_id"), F.coalesce(documents["text"], F.lit("")).alias("text")
    )
    found = texts.mapInPandas(run, "doc_id string, simhash long")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def _field(bits: np.ndarray, start: int, width: int) -> np.ndarray:
    return (bits >> np.uint64(start)) & np.uint64((1 << width) - 1)


def _joined(bits: np.ndarray, fields: list[tuple[int, int]]) -> np.ndarray:
    out = np.zeros_like(bits)
    for start, width in fields:
        out = out << np.uint64(width) | _field(bits, start, width)
    return out


def keys(bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, keys) for fingerprints (uint64); those within 3 bits share a key."""
    everyone = np.arange(len(bits))
    segments = [(0, 23), (23, 23), (46, 18)]

    def tagged(kind: int, key: np.ndarray) -> np.ndarray:
        # Kinds of keys are kept apart by mixing; a clash only costs a comparison.
        key = (key ^ np.uint64(kind << 56)) * np.uint64(0x9E3779B97F4A7C15)
        return (key ^ key >> np.uint64(32)).view(np.int64)

    for n, own in enumerate(segments):
        rest = _joined(bits, [s for s in segments if s != own])
        width, whole = 64 - own[1], _field(bits, *own)
        edges = [width * k // 4 for k in range(5)]
        for part, (start, stop) in enumerate(zip(edges, edges[1:], strict=False)):
            key = whole << np.uint64(stop - start) | _field(rest, start, stop - start)
            yield everyone, tagged(4 * n + part, key)
    words, count = nearby(_field(bits, 0, 23))
    for half in range(4):
        second = (23, 11) if half & 1 else (34, 12)
        third = (46, 9) if half & 2 else (55, 9)
        others = _joined(bits, [second, third])
        for column in range(words.shape[1]):
            has = np.flatnonzero(count > column)
            key = tagged(16 + half, others[has] << np.uint64(12) | words[has, column].astype(np.uint64))
            yield has, key


def spanning_links(bits: np.ndarray, most_bits: int = MOST_BITS) -> list[tuple[int, int]]:
    """Positions of linked fingerprints: enough links to connect all that are close."""
    left, found = np.arange(len(bits)), []
    while len(left):
        # Breadth first: whoever is close to the frontier joins it and leaves the rest.
        frontier, left = left[:1], left[1:]
        while len(frontier) and len(left):
            reached = []
            for start in range(0, len(frontier), 64):
                some = frontier[start : start + 64]
                close = np.bitwise_count(bits[left][:, None] ^ bits[some][None, :]) <= most_bits
                hit = close.any(axis=1)
                found += zip(some[close[hit].argmax(axis=1)].tolist(), left[hit].tolist(), strict=True)
                reached.append(left[hit])
                left = left[~hit]
            frontier = np.concatenate(reached)
    return found


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """(a, b) between nodes of ``distinct`` (node: long, simhash) that connect all within 3 bits."""

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            node, own = batch["node"].to_numpy(), batch["simhash"].to_numpy()
            for at, key in keys(own.view(np.uint64)):
                yield pd.DataFrame({"key": key, "node": node[at], "simhash": own[at]})

    met = distinct.select("node", "simhash").mapInPandas(make, "key long, node long, simhash long")
    bucket = Window.partitionBy("key")
    tile = F.floor((F.row_number().over(bucket.orderBy("simhash")) - 1) / TILE).cast("int")
    met = (
        met.withColumns({"low": F.min("simhash").over(bucket), "high": F.max("simhash").over(bucket)})
        .where("low <> high")
        .withColumn("tile", tile)
        .withColumn("tiles", F.max("tile").over(bucket) + 1)
    )
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    tiled = met.select("key", "node", "simhash", "tile", other).select(
        "key", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "node", "simhash"
    )
    groups = tiled.groupBy("key", "i", "j").agg(F.collect_set(F.struct("simhash", "node")).alias("members"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for members in batch["members"]:
                node = [m["node"] for m in members]
                bits = np.array([m["simhash"] for m in members], dtype=np.int64).view(np.uint64)
                out += [(node[a], node[b]) for a, b in spanning_links(bits)]
            yield pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return groups.select("members").mapInPandas(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``documents``.

    component_id is the smallest doc_id of the group. Null and blank texts have
    fingerprint zero and are grouped like any other. A row without doc_id keeps its
    fingerprint, and belongs to the group of the others with that fingerprint, if any.
    Repeated rows stay; an empty table gives an empty result.
    """
    own = stored(fingerprints(documents, shingle_words), "fingerprints")
    # Equal fingerprints are one node, named after the smallest id: copies cost nothing more.
    distinct = stored(own.groupBy("simhash").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL"), "distinct")
    group = components(fingerprint_links(distinct)).withColumnRenamed("component", "component_id")
    named = distinct.join(group, "node", "left").select(
        "simhash", F.coalesce("component_id", "node").alias("component_id")
    )
    joined = own.join(stored(named, "groups"), "simhash", "left")
    return joined.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")

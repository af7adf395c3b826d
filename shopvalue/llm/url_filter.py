"""URL rules over any number of pages, looked up in cascades of Bloom filters.

A rule names a host and the beginning of a path, such as ``example.com`` and ``/en/``. It
fits that host and all its subdomains. Of the rules that fit a URL the longest wins.

Every URL gives a few keys, one for each form of rule in the list: so many labels of the
host, followed by so many characters of the path. The question is which keys are listed.
A Bloom filter alone would take some keys for listed that aren't. But all keys that can be
asked for are known, as they come from the pages. So the first filter holds the listed
keys, the second those other keys that the first lets pass, the third the listed keys that
the second lets pass, and so on until none is left. The filters together answer exactly,
take a few bytes for each listed key, and go to every task, so pages never meet the list in
a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil, log, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.llm.storage import stored

# Listed keys in one cascade, which then takes some 100 MB. Longer lists get several
# cascades, and the pages are looked up in one after the other.
KEYS_PER_CASCADE = 50_000_000
# A filter lets at most one key in 2**PROBES pass by mistake.
PROBES = 6
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HASHES = "one long, two long"


def _mixed(values: np.ndarray, salt: int) -> np.ndarray:
    """Well-mixed 64-bit numbers, different for each salt."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


@dataclass
class BloomFilter:
    """A set of hashed keys that may also hold a few others. ``salt`` sets filters apart."""

    keys: int
    probes: int
    salt: int
    words: np.ndarray = field(init=False)

    def __post_init__(self):
        self.words = np.zeros(max(1, ceil(self.keys * self.probes / log(2) / 64)), dtype=np.uint64)

    def places(self, one: np.ndarray, two: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each probe, the word and the bit of every key."""
        first, step = _mixed(one, self.salt), _mixed(two, self.salt) | np.uint64(1)
        for probe in range(self.probes):
            with np.errstate(over="ignore"):
                place = (first + np.uint64(probe) * step) % np.uint64(64 * len(self.words))
            yield (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63))

    def holds(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        found = np.ones(len(one), dtype=bool)
        for word, bit in self.places(one, two):
            found &= self.words[word] & bit != 0
        return found

    def fill(self, keys: DataFrame) -> BloomFilter:
        """Add the keys of a table. Tasks set bits; only the words of the filter are collected."""

        def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                places = [*self.places(batch["one"].to_numpy(), batch["two"].to_numpy())]
                words, bit = (np.concatenate(part) for part in zip(*places, strict=True))
                order = np.argsort(words, kind="stable")
                at, start = np.unique(words[order], return_index=True)
                merged = np.bitwise_or.reduceat(bit[order], start) if len(at) else bit
                yield pd.DataFrame({"word": at, "bits": merged.view(np.int64)})

        found = keys.mapInPandas(bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
        found = found.toPandas()
        self.words[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64).view(np.uint64)
        return self


@dataclass
class Cascade:
    """Exact membership for all keys that it was built from."""

    filters: list[BloomFilter] = field(default_factory=list)

    def passes(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """How many filters let each key pass before one stops it."""
        passed, left = np.zeros(len(one), dtype=np.int64), np.arange(len(one))
        for bloom in self.filters:
            left = left[bloom.holds(one[left], two[left])]
            passed[left] += 1
        return passed

    def holds(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Filters hold listed and other keys in turn, so an odd number tells a listed key."""
        return self.passes(one, two) % 2 == 1


def build_cascade(listed: DataFrame, others: DataFrame) -> Cascade:
    """The cascade that tells the ``listed`` keys from all ``others`` (tables of one, two).

    No key may stand in both tables. Each filter reads them again, so pass stored tables.
    """
    cascade = Cascade()
    held, waiting, n_held, n_waiting = others, listed, others.count(), listed.count()
    while n_waiting:
        # About half as many keys of the other table pass as this filter holds.
        probes = max(PROBES, ceil(log2(max(1, 2 * n_held / n_waiting))))
        bloom = BloomFilter(n_waiting, probes, len(cascade.filters)).fill(waiting)
        cascade.filters.append(bloom)

        def passing(batches: Iterator[pd.DataFrame], bloom: BloomFilter = bloom) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch[bloom.holds(batch["one"].to_numpy(), batch["two"].to_numpy())]

        held, waiting = waiting, stored(held.mapInPandas(passing, _HASHES), "passing-keys")
        n_held, n_waiting = n_waiting, waiting.count()
    return cascade


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def _first_listed(blocked: Cascade, allowed: Cascade, part: int, parts: int):
    """A function that gives the place (from 1) of a row's first listed key, below zero if it
    is allowed, or 0. It knows only the keys of one part."""

    def find(one: pd.Series, two: pd.Series) -> pd.Series:
        sizes = one.map(len).to_numpy(dtype=np.int64)
        first = np.zeros(len(one), dtype=np.int32)
        if sizes.any():
            ones, twos = np.concatenate(one.tolist()).astype(np.int64), np.concatenate(two.tolist()).astype(np.int64)
            row = np.repeat(np.arange(len(one)), sizes)
            place = np.arange(len(row)) - np.repeat(sizes.cumsum() - sizes, sizes) + 1
            verdict = np.where(blocked.holds(ones, twos), 1, -1 * allowed.holds(ones, twos)) * (ones % parts == part)
            hits = np.flatnonzero(verdict)[::-1]
            first[row[hits]] = (place * verdict)[hits]  # the last one written is the first key
        return pd.Series(first)

    return F.pandas_udf(find, "int")


def judge_urls(pages: DataFrame, rules: DataFrame, *, unlisted: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict (``allow`` or ``block``). ``rule`` is the host and
    path of the longest rule that fits, of equally long ones that with the longest host;
    without any it is null, and the verdict is ``unlisted``.

    Null URLs and those without ``://`` have an empty host and path. Repeated rows and null
    ids stay as they are; other columns are left out. A rule that is listed with both
    verdicts blocks; one with a null or another verdict is ignored. With no rules all URLs are
    unlisted.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels = F.length("host") - F.length(F.replace("host", F.lit("."), F.lit(""))) + 1
    rules = rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict").where(
        "host IS NOT NULL AND (path = '' OR path LIKE '/%') AND verdict IN ('allow', 'block')"
    )
    # A list has few forms: a number of host labels with a length of path.
    forms = rules.select(labels.alias("labels"), F.length("path").alias("length")).distinct().collect()
    if not forms:
        return pages.select("*", F.lit(None).cast("string").alias("rule"), F.lit(unlisted).alias("verdict"))
    form_list = F.array(*[F.struct(F.lit(f.labels).alias("labels"), F.lit(f.length).alias("length")) for f in forms])
    longest_first = """transform(array_sort(transform(
        filter(forms, f -> f.labels <= labels AND f.length <= length(path)),
        f -> named_struct('host', substring_index(host, '.', -f.labels), 'path', left(path, f.length))
    ), (a, b) -> CASE WHEN length(a.host) + length(a.path) = length(b.host) + length(b.path)
        THEN length(b.host) - length(a.host)
        ELSE length(b.host) + length(b.path) - length(a.host) - length(a.path) END
    ), k -> k.host || k.path)"""
    asked = pages.withColumns({"labels": labels, "forms": form_list}).select(
        "page_id", "host", "path", F.expr(longest_first).alias("keys")
    )

    def hashed(keys: DataFrame, *more: str | Column) -> DataFrame:
        return keys.select(F.xxhash64("key").alias("one"), F.xxhash64(F.lit(1), "key").alias("two"), *more)

    # All keys that the pages ask for: 2 if blocked, 1 if allowed, 0 if not listed.
    listed = rules.select(F.concat("host", "path").alias("key"), F.when(F.col("verdict") == "block", 2).otherwise(1).alias("is"))
    keys = hashed(asked.select(F.explode("keys").alias("key")), F.lit(0).alias("is"), F.lit(True).alias("asked")).union(
        hashed(listed, "is", F.lit(False))
    )
    keys = keys.groupBy("one", "two").agg(F.max("is").alias("is"), F.max("asked").alias("asked")).where("asked")
    keys = stored(keys.drop("asked"), "url-keys")
    parts = max(1, ceil(keys.where(F.col("is") > 0).count() / KEYS_PER_CASCADE))

    judged = asked.withColumn("found", F.lit(0))
    hashes = [F.transform("keys", lambda k: F.xxhash64(k)), F.transform("keys", lambda k: F.xxhash64(F.lit(1), k))]
    for part in range(parts):
        own = keys.where(F.pmod("one", F.lit(parts)) == part)
        blocked = build_cascade(own.where("is = 2").drop("is"), own.where("is < 2").drop("is"))
        allowed = build_cascade(own.where("is = 1").drop("is"), own.where("is = 0").drop("is"))
        judged = judged.withColumn("now", _first_listed(blocked, allowed, part, parts)(*hashes))
        better = (F.col("found") == 0) | ((F.col("now") != 0) & (F.abs("now") < F.abs("found")))
        judged = judged.withColumn("found", F.when(better, F.col("now")).otherwise(F.col("found"))).drop("now")
        if parts > 1:
            judged = stored(judged, "judged-urls")
    verdict = F.when(F.col("found") > 0, "block").when(F.col("found") < 0, "allow").otherwise(unlisted)
    rule = F.when(F.col("found") != 0, F.get("keys", F.abs("found") - 1))
    return judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))

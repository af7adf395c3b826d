"""Toxic documents by compression distance.

Text compresses best with a dictionary of its own kind. Two zstandard dictionaries are
made from labelled texts: both hold the same common words, and behind them one has the
word beginnings that tell toxic texts from ordinary ones, the other those that tell
ordinary from toxic. Every window of ``WINDOW_WORDS`` words is compressed with both. The
bytes that the toxic dictionary saves say how toxic the window is: as the common words
are the same, nothing else makes a difference. Windows end after ``WINDOW_BYTES`` even within a
word, as long words and scripts without spaces would leave the dictionaries out of reach.

A document's score comes from its largest savings and from how many windows reach each
saving; a logistic model, fitted on labelled texts that the dictionaries didn't see,
weighs them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.llm.storage import stored

# Labelled texts of each kind to learn from, at most.
MOST_TOXIC = 3000
MOST_ORDINARY = 6000
WINDOW_WORDS = 24
# With a dictionary, well below the 4,096 bytes that the compressor looks back.
WINDOW_BYTES = 1000
# A window cut within a word begins so much earlier that no word beginning is cut in two.
SHARED_BYTES = 44
# Characters at the beginning of a word that may tell the kinds apart.
STEMS = (4, 5, 6, 7, 8, 10)
COMMON_BYTES, TELLING_BYTES = 1500, 600
LEAST_EVIDENCE = 5.0
SAVINGS = (1, 2, 3, 4, 5, 6, 8)


def _stems(text: str) -> set[str]:
    return {" " + word[:n] for word in set(text.lower().split()) for n in STEMS if len(word) >= n}


def _joined(stems: list[str], most_bytes: int) -> str:
    """The first of ``stems`` that fit, without those that another contains, last first."""
    chosen, size = [], 0
    for stem in stems:
        if size >= most_bytes:
            break
        if not any(stem in other for other in chosen):
            chosen.append(stem)
            size += len(stem.encode())
    # Short distances take fewer bits, so the most telling stems come last.
    return "".join(reversed(chosen))


def dictionaries(counts: tuple[Counter, Counter], sizes: list[int]) -> tuple[bytes, bytes]:
    """The contents of the toxic and of the ordinary dictionary.

    ``counts`` says in how many toxic and ordinary texts each stem occurs, ``sizes`` how many
    texts there are.
    """

    def telling(own: int) -> list[str]:
        def odds(stem: str) -> float:
            a, b = ((counts[k][stem] + 0.1) / (sizes[k] + 0.2) for k in (own, 1 - own))
            return math.log(a / b)

        # Evidence grows with documents and odds; stems with little may tell by chance.
        found = {s: odds(s) * n for s, n in counts[own].items() if n >= 3}
        return sorted((s for s in found if found[s] > max(LEAST_EVIDENCE, counts[own][s])), key=lambda s: (-found[s], s))

    common = _joined(sorted(counts[1], key=lambda s: (-counts[1][s], s))[:3000], COMMON_BYTES)
    return tuple((common + _joined(telling(k), TELLING_BYTES)).encode() for k in (0, 1))


def _windows(text: str) -> Iterator[bytes]:
    """A text in parts that the dictionaries reach; an empty one has one too."""
    words = text.lower().split()
    for start in range(0, max(1, len(words)), WINDOW_WORDS):
        window = (" " + " ".join(words[start : start + WINDOW_WORDS])).encode()
        for at in range(0, max(1, len(window) - SHARED_BYTES), WINDOW_BYTES - SHARED_BYTES):
            yield window[at : at + WINDOW_BYTES]


@dataclass
class Model:
    """Two dictionaries and the weights of the features; small enough to send to tasks."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray | None = None
    centre: np.ndarray | float = 0.0
    spread: np.ndarray | float = 1.0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    @cached_property
    def compressors(self) -> list:
        import zstandard as z

        # The shortest frames: no checksum, size or name, and matches from three bytes on.
        settings = z.ZstdCompressionParameters.from_level(
            12, strategy=z.STRATEGY_BTULTRA, min_match=3, window_log=12, hash_log=12, chain_log=12, search_log=5,
            target_length=32, write_content_size=0, write_checksum=0, write_dict_id=0, format=z.FORMAT_ZSTD1_MAGICLESS,
        )
        made = []
        for content in (self.ordinary, self.toxic):
            known = z.ZstdCompressionDict(content or b" " * 8, dict_type=z.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=settings)
            made.append(z.ZstdCompressor(dict_data=known, compression_params=settings).compress)
        return made

    def features(self, text: str) -> list[float]:
        """Largest savings of the toxic dictionary, windows per saving, mean, and length."""
        plain, toxic = self.compressors
        saved = np.sort([len(plain(window)) - len(toxic(window)) for window in _windows(text)])
        counts = [math.log1p((saved >= s).sum()) for s in SAVINGS]
        return [*np.minimum(saved[[-1, max(-2, -len(saved))]], 20), *counts, saved.mean(), math.log1p(len(saved))]

    def fit(self, found: np.ndarray, labels: np.ndarray, odds: float) -> None:
        """Logistic regression on features; ``odds`` of toxic texts in all data, whatever ``labels`` hold."""
        self.centre, self.spread = found.mean(axis=0), found.std(axis=0) + 1e-9
        x = np.c_[np.ones(len(found)), (found - self.centre) / self.spread]
        weight = np.where(labels == 1, odds * (labels == 0).sum() / max(1, (labels == 1).sum()), 1.0)
        w = np.zeros(x.shape[1])
        for _ in range(30):
            p = _sigmoid(x @ w)
            slope = x.T @ (weight * (labels - p)) - np.r_[0, w[1:]]
            w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(len(w)) * 1.0, slope)
        self.weights = w

    def scores(self, texts: list[str]) -> np.ndarray:
        if self.weights is None or not len(texts):
            return np.zeros(len(texts))
        found = (np.array([self.features(t) for t in texts]) - self.centre) / self.spread
        return _sigmoid(np.c_[np.ones(len(found)), found] @ self.weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(documents: DataFrame, labels: DataFrame, usable: Column) -> Model:
    """Learn from at most ``MOST_TOXIC`` and ``MOST_ORDINARY`` of the ``usable`` labelled texts.

    Rows without an id, a text or a label are left out. Without texts of both kinds the
    model scores everything 0.
    """
    known = labels.where(usable & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    texts = documents.select(documents["doc_id"].alias("doc_id"), documents["text"].alias("text")).where("text IS NOT NULL")
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = [known.where(F.col("toxic") == k).orderBy(*order).limit(most) for k, most in ((1, MOST_TOXIC), (0, MOST_ORDINARY))]
    # The chosen ids are few by their limits, whatever the size of the tables. Texts stay in
    # tasks; only counts and features reach the driver.
    sample = stored(texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id"), "labelled-texts")
    # Every third text is kept for the weights.
    kept = F.pmod(F.xxhash64("doc_id", F.lit("weights")), F.lit(3)) == 0

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic, own in batch.groupby("toxic"):
                found = Counter(s for text in own["text"] for s in _stems(text))
                yield pd.DataFrame({"stem": [None, *found], "toxic": toxic, "texts": [len(own), *found.values()]})

    stems = sample.where(~kept).mapInPandas(count, "stem string, toxic int, texts long").groupBy("stem", "toxic").agg(F.sum("texts").alias("texts"))
    counts, learned = (Counter(), Counter()), [0, 0]
    for stem, toxic, n in stems.where("texts > 1 OR stem IS NULL").collect():  # what occurs once tells nothing
        if stem is None:
            learned[1 - toxic] = n
        else:
            counts[1 - toxic][stem] = n
    model = Model(*dictionaries(counts, learned)) if min(learned) else Model(b"", b"")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "features": [model.features(t) for t in batch["text"]]})

    rows = sample.where(kept).mapInPandas(measure, "toxic int, features array<double>").collect() if min(learned) else []
    rows.sort()  # whatever the order of tasks, sums come out the same
    labels_of_rows = np.array([r.toxic for r in rows])
    if len(set(labels_of_rows)) == 2:
        model.fit(np.array([r.features for r in rows]), labels_of_rows, sizes[1] / sizes[0])
    return model


def scored(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with a score from 0 to 1: how likely a text is toxic.

    Null texts count as empty ones. All columns stay; one named ``score`` is replaced.
    """
    schema = [f for f in documents.schema if f.name != "score"]

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.scores(batch.tolist()))

    return documents.select(*[documents[f.name] for f in schema], score(F.coalesce(documents["text"], F.lit(""))).alias("score"))

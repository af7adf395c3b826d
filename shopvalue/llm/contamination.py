"""Documents that hold benchmark items, word for word or paraphrased.

Texts are cut into half-overlapping passages of ``PASSAGE_WORDS`` words, as TF-IDF vectors
over the words of the benchmark; words in more than ``COMMON_SHARE`` of all documents
count nothing. Items longer than a passage are cut in the same way, as a passage that
holds only a small part of a long item is not similar to the whole.

A paraphrase may use other words for the same things. Which words go together is learned from
the corpus by a randomised SVD: tasks multiply their passages with a random matrix and back,
and the sums of all tasks give the ``CORPUS_DIMENSIONS`` main directions, or half as many as
there are telling words if that is less. In this latent space a part also resembles passages
that hold the usual companions of its words. Parts of which less than ``LEAST_KEPT`` lies in the
space are too rare for that and are compared by their own words alone.

Passages that reach ``LEAST_COSINE`` with a part, in the latent space or by its own words, are
candidates for the whole item. So are those that hold ``LEAST_HELD`` of a part's telling words
by squared weight, whatever else they hold: of a copied part, one of two neighbouring
passages always does. Passages whose words can't add up to any of these with any part are
left out before. A candidate is a match if the longest
common subsequence of words covers ``LEAST_COVERED`` of the item, within a stretch not much
longer than the item, and if the stretch also holds half of the item's answer: the words
of the column ``answer``, or else the item's rarest words.

Large benchmarks are searched in blocks of about ``PARTS_AT_ONCE`` parts, each against all
rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.llm.storage import stored

PASSAGE_WORDS = 32
COMMON_SHARE = 0.05
CORPUS_DIMENSIONS = 64
PARTS_AT_ONCE = 1000
# Characters that a task takes apart into words at a time; a longer text stays whole.
PART_CHARACTERS = 1_000_000
LEAST_COSINE = 0.45
LEAST_HELD = 0.5
LEAST_KEPT = 0.5
LEAST_COVERED = 0.75
ANSWER_WORDS = 4
# The rarest words of every part count, however common they are.
TELLING_WORDS = 6
# ASCII letters in lower case, digits and bytes beyond ASCII; the others part words.
_LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

MATCHES = "doc_id string, item_id string, covered double, cosine double, first_word long, last_word long"


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_LETTERS).split()


def parts_of(words: list) -> list[list]:
    """An item in half-overlapping parts no longer than a passage."""
    half = PASSAGE_WORDS // 2
    return [words[at : at + PASSAGE_WORDS] for at in range(0, max(1, len(words) - half), half)]


def common_subsequence(one: list, other: list) -> int:
    """Length of the longest common subsequence, a whole row of the table at a time.

    The bits of one integer say where the row doesn't grow.
    """
    places: dict = {}
    for n, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << n
    full = row = (1 << len(one)) - 1
    for word in other:
        if here := places.get(word, 0) & row:
            row = (row + here | row - here) & full
    return len(one) - row.bit_count()


def main_directions(spread: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The main right singular vectors of a matrix A, from a random ``spread`` and A'A times it.

    This truncated SVD of a matrix too large to hold needs one pass over its rows.
    """
    shift = np.finfo(np.float32).eps * max(np.linalg.norm(sums), 1e-12)
    sums = sums + shift * spread
    inner = spread.T @ sums
    lower = np.linalg.cholesky((inner + inner.T) / 2 + shift * np.eye(len(inner)))
    vectors, values, _ = np.linalg.svd(np.linalg.solve(lower, sums.T).T, full_matrices=False)
    return vectors[:, values**2 > 100 * shift]


class Items:
    """Benchmark items with the weights of their words and a space to compare in."""

    def __init__(self, ids: list[str], texts: list[str], answers: list[str | None]):
        self.ids, self.words = ids, [words_of(t) for t in texts]
        self.answers = [set(words_of(a)) if a else None for a in answers]
        cut = [(n, part) for n, own in enumerate(self.words) for part in parts_of(own)]
        self.item, self.parts = np.array([n for n, _ in cut]), [part for _, part in cut]
        self.number = {w: n for n, w in enumerate(sorted({w for own in self.words for w in own}))}
        self.weight = np.ones(len(self.number))
        self.onto = self.latent = self.most = self.lengths = None

    def weigh(self, frequency: np.ndarray, documents: int) -> None:
        """Set the weights from the number of documents with each word."""
        full = np.maximum(np.log((documents + 1) / (frequency + 0.5)), 0.1)
        self.weight = np.where(frequency > COMMON_SHARE * documents, 0, full)

        def rarest(words: list[bytes], most: int) -> list[bytes]:
            return sorted(set(words), key=lambda w: (-full[self.number[w]], w))[:most]

        self.answers = [set(rarest(own, ANSWER_WORDS)) if a is None else a for own, a in zip(self.words, self.answers, strict=True)]
        for part in self.parts:
            # An item that many documents copy makes its own words common; some must tell.
            few = [self.number[w] for w in rarest(part, TELLING_WORDS)]
            self.weight[few] = full[few]

    def matrix(self) -> np.ndarray:
        """Unit TF-IDF vectors of the parts, one per row."""
        out = np.zeros((len(self.parts), len(self.number)))
        for row, own in zip(out, self.parts, strict=True):
            row[[self.number[w] for w in own]] = 1
        out *= self.weight
        self.lengths = np.maximum(np.sqrt((out * out).sum(axis=1)), 1e-12)
        return out / self.lengths[:, None]

    def passages(self, texts: list[list[bytes]]) -> tuple[np.ndarray, ...]:
        """Sparse unit vectors of all passages with a telling word.

        Returns each entry's passage, word and value, and each passage's text, number and
        length before it was made a unit vector.
        """
        half, get = PASSAGE_WORDS // 2, self.number.get
        text, place, word = [], [], []
        for n, own in enumerate(texts):
            found = np.fromiter((get(w, -1) for w in own), dtype=np.int64, count=len(own))
            at = np.flatnonzero(found >= 0)
            at = at[self.weight[found[at]] > 0]
            text.append(np.full(len(at), n))
            place.append(at // half)
            word.append(found[at])
        text, place, word = map(np.concatenate, (text, place, word))
        # A word in the n-th half belongs to the passages that start with halves n - 1 and n.
        # Batches have up to 10,000 texts and the items up to 2**17 words.
        key = text << 49 | place << 17 | word
        key = np.unique(np.concatenate([key, key + (1 << 17)]))
        passage, row = np.unique(key >> 17, return_inverse=True)
        word = key & 0x1FFFF
        value = self.weight[word]
        size = np.sqrt(np.bincount(row, value**2, minlength=len(passage)))
        return row, word, value / size[row], passage >> 32, (passage & 0xFFFFFFFF) - 1, size

    def project(self, row: np.ndarray, word: np.ndarray, value: np.ndarray, onto: np.ndarray) -> np.ndarray:
        """Passages (entries sorted by row) times a matrix with a row per word."""
        out = np.zeros((row[-1] + 1 if len(row) else 0, onto.shape[1]), dtype=onto.dtype)
        first = np.flatnonzero(np.diff(row, prepend=-1))
        turn = np.arange(len(row)) - first[row]
        order = np.argsort(turn, kind="stable")
        # The first word of every passage, then the second of those that have one, ...
        for some in np.split(order, np.cumsum(np.bincount(turn))[:-1]):
            out[row[some]] += onto[word[some]] * value[some, None].astype(onto.dtype)
        return out

    def random(self) -> np.ndarray:
        return np.random.default_rng(0).standard_normal((len(self.number), CORPUS_DIMENSIONS), dtype=np.float32)

    def span(self, corpus: np.ndarray) -> None:
        """Set the latent space from the corpus sums, and what the parts are in it."""
        own = self.matrix()
        directions = main_directions(self.random().astype(np.float64), corpus.astype(np.float64))
        directions = directions[:, : max(1, np.count_nonzero(self.weight) // 2)]
        latent = own @ directions
        kept = np.sqrt((latent * latent).sum(axis=1))
        latent *= np.where(kept >= LEAST_KEPT, 1 / np.maximum(kept, LEAST_KEPT), 0)[:, None]
        self.onto = np.concatenate([own.T, directions], axis=1).astype(np.float32)
        self.latent = latent.astype(np.float32)
        self.most = own.max(axis=0), (latent @ directions.T).max(axis=0, initial=0)

    def promising(self, row: np.ndarray, word: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Which passages could reach the least cosine with some part, or hold enough of it."""
        similar = np.bincount(row, self.most[0][word] ** 2) >= LEAST_HELD - 1e-3
        for most in self.most:
            similar |= np.bincount(row, value * most[word]) >= LEAST_COSINE - 1e-3
        return similar

    def cosines(self, projected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of passages and parts: by their own words, and in the latent space."""
        plain, latent = np.split(projected, [len(self.parts)], axis=1)
        return plain, latent @ self.latent.T

    def candidates(self, plain: np.ndarray, latent: np.ndarray, size: np.ndarray) -> Iterator[tuple[int, int]]:
        """Passages and parts to compare word by word, from their cosines and the passages' lengths."""
        # The cosine times both lengths is the sum of the squared weights of common words.
        held = plain * size[:, None].astype(plain.dtype) >= (LEAST_HELD - 1e-3) * self.lengths.astype(plain.dtype)
        return zip(*np.nonzero(held | (np.maximum(plain, latent) >= LEAST_COSINE)), strict=True)

    def match(self, item: int, words: list[bytes], passage: int) -> tuple[float, int, int] | None:
        """How much of an item the text around a passage covers, and where."""
        own = self.words[item]
        start = max(0, passage * PASSAGE_WORDS // 2 - len(own))
        around = words[start : start + PASSAGE_WORDS + 2 * len(own) + PASSAGE_WORDS // 2]
        if common_subsequence(own, around) < LEAST_COVERED * len(own):
            return None
        # The best stretch of little more than the item's length.
        size = len(own) + max(2, len(own) // 4)
        step = max(1, len(own) // 16)
        tried = range(0, max(1, len(around) - size + step), step)
        best = max(tried, key=lambda at: common_subsequence(own, around[at : at + size]))
        stretch = around[best : best + size]
        covered = common_subsequence(own, stretch) / len(own)
        answer = self.answers[item]
        if covered < LEAST_COVERED or len(answer.intersection(stretch)) < math.ceil(len(answer) / 2):
            return None
        return covered, start + best, start + best + len(stretch) - 1


def _some(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in parts of bounded length: words take many times the memory of their text."""
    for batch in batches:
        part = batch["text"].str.len().cumsum() // PART_CHARACTERS
        for _, rows in batch.groupby(part.to_numpy(), sort=False):
            yield rows


def _texts(documents: DataFrame) -> DataFrame:
    return documents.where(documents["text"].isNotNull()).select(
        documents["doc_id"].cast("string").alias("doc_id"), documents["text"].alias("text")
    )


def _search(texts: DataFrame, items: Items) -> DataFrame:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = np.zeros(len(items.number), dtype=np.int64), 0
        for batch in batches:
            n += len(batch)
            for text in batch["text"]:
                found[[items.number[w] for w in items.number.keys() & set(words_of(text))]] += 1
        yield pd.DataFrame({"word": np.append(np.flatnonzero(found), -1), "n": np.append(found[found > 0], n)})

    # One row for each word of the items.
    counted = dict(texts.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect())
    documents = counted.pop(-1, 0)
    frequency = np.zeros(len(items.number))
    frequency[list(counted)] = list(counted.values())
    items.weigh(frequency, documents)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spread = items.random()
        total = np.zeros_like(spread)
        for batch in _some(batches):
            row, word, value, *_ = items.passages([words_of(t) for t in batch["text"]])
            passages = items.project(row, word, value, spread)
            order = np.argsort(word, kind="stable")
            for some in np.array_split(order, max(1, len(order) // 100_000)):
                if len(some):
                    starts = np.flatnonzero(np.diff(word[some], prepend=-1))
                    sums = np.add.reduceat(passages[row[some]] * value[some, None].astype(np.float32), starts, axis=0)
                    total[word[some][starts]] += sums
        used = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame({"word": used, "sums": [total[n].tobytes() for n in used]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(s, dtype=np.float32).astype(np.float64) for s in group["sums"])
        return pd.DataFrame({"word": group["word"].iloc[:1], "sums": [total.astype(np.float32).tobytes()]})

    schema = "word long, sums binary"
    sums = texts.select("text").mapInPandas(multiply, schema).groupBy("word").applyInPandas(add, schema)
    corpus = np.zeros_like(items.random())
    for word, row in sums.collect():  # a row for each word of the items
        corpus[word] = np.frombuffer(row, dtype=np.float32)
    items.span(corpus)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _some(batches):
            texts = [words_of(t) for t in batch["text"]]
            row, word, value, text, place, size = items.passages(texts)
            best: dict[tuple[int, int], tuple] = {}
            good = items.promising(row, word, value)
            text, place, size, kept = text[good], place[good], size[good], good[row]
            row = np.cumsum(good)[row[kept]] - 1
            passages = items.project(row, word[kept], value[kept], items.onto)
            for start in range(0, len(passages), 8192):
                plain, latent = items.cosines(passages[start : start + 8192])
                # One try per passage and item, with the cosine of the most similar part.
                tries: dict[tuple[int, int], float] = {}
                for at, part in items.candidates(plain, latent, size[start : start + 8192]):
                    pair = (start + int(at), int(items.item[part]))
                    tries[pair] = max(tries.get(pair, 0.0), float(plain[at, part]), float(latent[at, part]))
                for (at, item), cosine in tries.items():
                    key = (int(text[at]), item)
                    if best.get(key, (0,))[0] < 1 and (found := items.match(item, texts[key[0]], int(place[at]))):
                        best[key] = max(best.get(key, (0,)), (found[0], cosine, *found[1:]))
            rows = [(batch["doc_id"].iloc[t], items.ids[i], *found) for (t, i), found in best.items()]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in MATCHES.split(", ")])

    return texts.mapInPandas(search, MATCHES)


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds.

    Columns: doc_id, item_id, covered (share of the item's words found in order), cosine,
    first_word and last_word of the stretch. Null and empty texts and items match
    nothing. Rows without an id and repeated rows are searched like any other.
    """
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string"), "text", answer).distinct()
    rows = [r for r in items.orderBy("item_id", "text").collect() if words_of(r[1])]
    texts, found = _texts(documents), None
    parts = np.cumsum([len(parts_of(words_of(r[1]))) for r in rows]) // PARTS_AT_ONCE
    for number in np.unique(parts):
        some = [r for r, n in zip(rows, parts, strict=True) if n == number]
        block = _search(texts, Items(*map(list, zip(*some, strict=True))))
        found = block if found is None else found.union(block)
    if found is None:
        found = documents.sparkSession.createDataFrame([], MATCHES)
    return stored(found, "benchmark-matches").withColumns(
        {
            "doc_id": F.col("doc_id").cast(documents.schema["doc_id"].dataType),
            "item_id": F.col("item_id").cast(benchmark.schema["item_id"].dataType),
        }
    )

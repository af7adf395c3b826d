"""Planted benchmark items are found, exact and paraphrased; other documents are not."""

import random

import numpy as np
import pytest

from shopvalue.llm import contamination
from shopvalue.llm.contamination import common_subsequence, contaminated, main_directions


def table(one, other):
    row = [0] * (len(other) + 1)
    for a in one:
        before, row = row, [0]
        for n, b in enumerate(other):
            row.append(before[n] + 1 if a == b else max(row[-1], before[n + 1]))
    return row[-1]


def test_common_subsequence():
    rng = random.Random(9)
    for _ in range(500):
        one, other = ([rng.choice("abcde") for _ in range(rng.randint(0, 70))] for _ in range(2))
        assert common_subsequence(one, other) == table(one, other)


@pytest.mark.parametrize("answers", [False, True])
def test_planted_items(spark, answers):
    rng = random.Random(10)
    common = ["".join(rng.choices("aeionrst", k=rng.randint(1, 4))) for _ in range(60)]
    rare = ["".join(rng.choices("abcdefghiklmnoprstuv", k=rng.randint(5, 10))) for _ in range(20000)]

    def text(n):
        return [rng.choice(common if rng.random() < 0.5 else rare) for _ in range(n)]

    items = [text(rng.randint(15, 60)) for _ in range(40)]
    docs, planted = [], set()
    for n in range(1200):
        words = text(rng.choice([3, 100, 1500]))
        if n % 4 == 0:
            item = rng.randrange(40)
            copy = [w for w in items[item] if n % 8 or rng.random() > 0.1]
            at = rng.randrange(len(words))
            words[at:at] = copy
            planted.add((n, item))
        docs.append((n, " ".join(words).capitalize() + ".", "x"))
    docs += [(9000, None, "x"), (9001, "", "x"), (None, ", ".join(items[3]), "x"), (0, docs[0][1], "x")]
    benchmark = [(n, " ".join(words), " ".join(words[-3:])) for n, words in enumerate(items)] + [(90, None, None), (91, " . ", None)]
    documents = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    known = spark.createDataFrame(benchmark, "item_id int, text string, answer string")
    found = contaminated(documents, known if answers else known.drop("answer"))
    pairs = {(r.doc_id, r.item_id) for r in found.collect()}
    assert (None, 3) in pairs
    pairs.remove((None, 3))
    assert pairs <= planted
    assert {p for p in planted if p[0] % 8} <= pairs
    assert len(pairs) >= (0.85 if answers else 0.97) * len(planted)


def test_items_much_longer_than_a_passage(spark):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghiklmnoprstuv", k=rng.randint(4, 9))) for _ in range(20000)]
    items = [rng.sample(words, n) for n in (33, 150, 300, 900)]
    docs = []
    for n in range(400):
        text = rng.choices(words, k=400)
        if n % 40 < 4:
            at = rng.randrange(400)
            text[at:at] = items[n % 40]
        docs.append((n, " ".join(text)))
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    known = spark.createDataFrame([(n, " ".join(i)) for n, i in enumerate(items)], "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(documents, known).collect()}
    assert found == {(n, n % 40) for n in range(400) if n % 40 < 4}


def test_item_copied_into_a_third_of_all_documents(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghiklmnoprstuv", k=rng.randint(2, 8))) for _ in range(5000)]
    item = " ".join(words[:30])
    docs = [(n, " ".join(rng.choices(words[100:], k=80)) + (f" {item}" if n % 3 == 0 else "")) for n in range(600)]
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    found = contaminated(documents, spark.createDataFrame([("a", item)], "item_id string, text string"))
    assert sorted(r.doc_id for r in found.collect()) == list(range(0, 600, 3))


def test_common_item_among_rarer_words_of_other_items(spark):
    rng = random.Random(13)
    words = ["".join(rng.choices("abcdefghiklmnoprstuv", k=rng.randint(4, 9))) for _ in range(3000)]
    item, *others = (words[n : n + 30] for n in range(0, 1230, 30))
    docs = []
    for n in range(600):
        text = rng.choices(words[1230:], k=80)
        if n % 3 == 0:
            around = rng.sample(words[30:1230], 12)
            text[40:40] = around[:6] + item + around[6:]
        docs.append((n, " ".join(text)))
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    known = spark.createDataFrame([("a", " ".join(item)), *(("b", " ".join(o)) for o in others)], "item_id string, text string")
    found = contaminated(documents, known).where("item_id = 'a'")
    assert sorted(r.doc_id for r in found.collect()) == list(range(0, 600, 3))


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id int, text string")
    assert contaminated(documents, items.limit(0)).count() == 0
    assert contaminated(documents.limit(0), items).count() == 0


def test_main_directions_of_a_tall_matrix():
    rng = np.random.default_rng(3)
    a = rng.standard_normal((900, 12)) * 0.7 ** np.arange(12) @ rng.standard_normal((12, 300))
    spread = rng.standard_normal((300, 40))
    found = main_directions(spread, a.T @ (a @ spread))
    true = np.linalg.svd(a)[2][:12].T
    assert np.allclose(found.T @ found, np.eye(found.shape[1]), atol=1e-6)
    assert np.allclose(found[:, :8] @ (found[:, :8].T @ true[:, :8]), true[:, :8], atol=1e-3)


@pytest.mark.parametrize("learned", [True, False])
def test_paraphrase_in_words_that_the_corpus_uses_together(spark, monkeypatch, learned):
    """Made-up synonyms: every telling word of one item has a companion in the other."""
    if not learned:
        monkeypatch.setattr(contamination, "main_directions", lambda spread, sums: np.zeros((len(spread), 0)))
    rng = random.Random(14)
    letters = lambda n: "".join(rng.choices("abcdefghiklmnoprstuv", k=n))
    common, names, others = [letters(4) for _ in range(40)], [letters(9) for _ in range(6)], [letters(9) for _ in range(6)]
    frame = rng.sample(common, 22)
    put = lambda words: " ".join(w for n, word in enumerate(frame) for w in ([words[n // 3], word] if n % 3 == 0 and n < 18 else [word]))
    docs = [(n, " ".join(rng.choices(common, k=60))) for n in range(3000)]
    # Pairs of companions, in passages of their own.
    docs += [(n, " ".join([names[n % 6], others[n % 6], *rng.choices(common, k=20)])) for n in range(3000, 3120)]
    docs += [(9000, f"{docs[0][1]} {put(others)} {docs[1][1]}")]
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    known = [(1, put(names), " ".join(frame[:4])), (2, " ".join([*others, *rng.choices(common, k=20)]), None)]
    found = contaminated(documents, spark.createDataFrame(known, "item_id int, text string, answer string")).collect()
    assert {(r.doc_id, r.item_id) for r in found if r.item_id == 1} == ({(9000, 1)} if learned else set())

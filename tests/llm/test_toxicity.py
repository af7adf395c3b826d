"""Accuracy on texts that the model has not seen. The insults are made up for the test."""

import random

from pyspark.sql import functions as F

from shopvalue.llm.toxicity import Model, scored, train


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("etaoinsr", k=rng.randint(2, 9))) for _ in range(800)]
    insults = ["grubbelkopp", "slimefoot", "mudwitzer", "zorkbrain"]
    docs, labels = [], []
    for n in range(1500):
        words = rng.choices(vocabulary, k=rng.choice([5, 40, 400]))
        toxic = n % 5 == 0
        for _ in range(rng.randint(1, 4) * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        docs.append((n, " ".join(words), 0.5))
        labels.append((n, int(toxic), "x"))
    docs += [(5000, None, None), (5001, "", None), (5002, "x" * 200_000, None), (None, "zorkbrain", None)]
    labels += [(5000, 1, None), (None, 1, None), (7, None, None), (9999, 1, None)]
    documents = spark.createDataFrame(docs, "doc_id long, text string, score double")
    known = spark.createDataFrame(labels, "doc_id long, toxic int, text string")
    model = train(documents, known, F.col("doc_id") % 3 != 0)
    found = scored(documents, model).collect()
    assert len(found) == len(docs) and all(0 <= r.score <= 1 for r in found)
    unseen = [(r.score >= 0.5, r.doc_id % 5 == 0) for r in found if r.doc_id is not None and r.doc_id < 1500 and r.doc_id % 3 == 0]
    assert sum(a == b for a, b in unseen) >= 0.95 * len(unseen)


def test_toxic_words_far_into_a_text_count_however_words_are_parted():
    model = Model(b" common words grubbelkopp", b" common words friendliness")
    rng = random.Random(9)
    words = ["".join(rng.choices("etaoinsr", k=rng.randint(2, 9))) for _ in range(3000)] + ["grubbelkopp"]
    spaced = model.features(" ".join(words))
    assert spaced[0] >= 4
    assert model.features("\n".join(words)) == model.features("\t ".join(words)) == spaced
    assert model.features("".join(words))[0] >= 4


def test_without_labels_everything_scores_zero(spark):
    documents = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in scored(documents, train(documents, none, F.lit(True))).collect()] == [0.0]
    assert scored(documents.limit(0), train(documents.limit(0), none, F.lit(True))).count() == 0

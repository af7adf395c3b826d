"""The stages one by one, on documents made for the test."""

import random

import corpus_pipeline as p

from pyspark.sql import functions as F


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghiklmnoprstuv", k=rng.randint(2, 8))) for _ in range(1000)]
    texts = {n: " ".join(rng.choices(words[100:], k=rng.choice([40, 300]))) for n in range(1200)}
    for n in range(0, 1200, 6):  # made-up insults
        texts[n] += " zorkbrain you slimefoot and grubbelkopp mudwitzer"
    texts[3001] = texts[1]
    texts[7] += " " + " ".join(words[:40])
    texts[11] += ' password = "made-up-for-this-test"'
    rows = [(n, t, "en", "s", len(t)) for n, t in texts.items()] + [(2000, None, None, None, None), (2001, "", None, None, 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(n, 1, int(n % 6 == 0)) for n in range(0, 1200, 2)] + [(n, 1, 0) for n in range(1, 1200, 4)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(words[:40]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    ids = []
    for _, stage in p.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema == documents.schema
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = {n for n in texts if n % 6}
    assert len(clean - ids[0]) <= 10 and len(ids[0] & set(range(0, 1200, 6))) <= 10
    assert ids[0] - ids[1] == {3001, 2001}
    assert ids[1] - ids[2] == {7}
    assert ids[2] == ids[3]
    masked = docs.where("doc_id = 11").first()
    assert masked.text.endswith("[assign]\"") and masked.n_chars == len(masked.text)
    packed = p.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == ids[3]
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_odd_tables(spark, tmp_path):
    """Repeated rows, missing ids and texts, and columns named like those that stages make."""
    rows = [(1, "one text of a few words", 7.5, "a"), (1, "one text of a few words", 7.5, "a"), (2, None, 1.0, None), (None, "lost", 0.0, "b")]
    rows += [(3, "one text of a few words", 2.0, "c"), (4, 'my secret = "made-up-for-this-test"', 3.0, "d")]
    names = "doc_id long, text string, score double, hits string"
    docs = spark.createDataFrame(rows, names)
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "never in any of them")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for table in (docs, docs.limit(0)):
        kept = table
        for _, stage in p.STAGES[:4]:
            kept = stage(spark, kept, str(tmp_path))
            assert kept.schema == docs.schema
        wanted = [r for r in rows if r[0] != 3] if table is docs else []
        wanted = [(*r[:1], 'my [assign]"' if r[0] == 4 else r[1], *r[2:]) for r in wanted]
        assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, wanted))
        packed = p.pack_sequences(spark, kept, str(tmp_path))
        assert {r.doc_id for r in packed.collect()} == {r[0] for r in wanted}

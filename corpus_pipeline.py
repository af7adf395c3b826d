"""From raw documents to training sequences, one stage after the other.

Toxic documents go, one document of each group of near duplicates stays, documents that
hold benchmark items go, secrets are masked, and what remains is packed into sequences.
Every stage works on all that the one before it kept.

All columns of the documents stay as they are, whatever their names. A null text counts as
empty; of several empty texts one stays. Rows that repeat a doc_id share its fate: if one of
them is a near duplicate or holds a benchmark item, all go. Rows without doc_id can't be named
as such, so only the toxicity stage drops any. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.llm import contamination, packing, secrets, simhash, toxicity
from shopvalue.llm.jobs import table, tokenizer_file
from shopvalue.llm.storage import stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rejected ids, which are written first so that their size is known."""
    return docs.join(stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents that are more likely ordinary than toxic."""
    model = toxicity.train(docs, table(spark, base_dir, "labels"), F.lit(True))
    rows = docs.select(docs["text"].alias("text"), F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    return toxicity.scored(rows, model).where("score < 0.5").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group."""
    return _without(docs, simhash.near_duplicates(docs).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents that hold no item of the benchmark."""
    return _without(docs, contamination.contaminated(docs, table(spark, base_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep all documents, with each secret replaced by the name of its kind."""
    masked = secrets.masked(docs, secrets.find_secrets(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The place of every piece of a document in the training sequences."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs

"""Jobs over the corpus tables of a folder: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` holds ``documents``, ``pages``, ``labels``, ``benchmark`` and ``embeddings``
as Parquet. Token ids come from ``byte_bpe_50k.json`` in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import secrets as secrets_of_python

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.llm import contamination, id_files, licenses, neighbours, packing, secrets, simhash, surrogates, toxicity, warc, whitening
from shopvalue.session import scratch_path


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page as a WARC record and list the records read back."""
    path = scratch_path(spark, "archive")
    warc.write_warc(table(spark, base_dir, "pages"), path)
    return warc.read_warc(spark, path)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 tokens."""
    return packing.pack(packing.token_pieces(table(spark, base_dir, "documents"), tokenizer_file()))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document and name its group of near duplicates."""
    return simhash.near_duplicates(table(spark, base_dir, "documents"))


def _listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find credentials in every document: counts, a digest of the plain ones, all spans."""
    found = secrets.find_secrets(table(spark, base_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, secrets.PLAIN),
        F.sha2(_listed(F.col("plain")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("plain", "linked"))).alias("spans"),
        F.size("linked").cast("long").alias("n_linked"),
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find license names and notices in every document.

    The score is 1 where a license is named, else the best containment of a notice.
    """
    found = licenses.find_licenses(table(spark, base_dir, "documents"))
    places = F.aggregate("phrases", F.lit(0).cast("long"), lambda n, p: n + p["places"])
    named, noticed = F.col("phrases.label"), F.col("notices.label")
    return found.select(
        "doc_id",
        "n_words",
        places.alias("n_base"),
        F.array_min("phrases.first").alias("first_word"),
        F.array_max("phrases.last").alias("last_word"),
        F.concat_ws(",", F.array_sort(named)).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union(named, noticed))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max("notices.containment"), F.lit(0.0)))
        .alias("score"),
    )


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth vector."""
    return neighbours.nearest_neighbours(table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector along the four directions in which they differ most, in unit variance."""
    return whitening.whitened(table(spark, base_dir, "embeddings"), components=4)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the labels is held out for tests."""
    documents = table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train(documents, table(spark, base_dir, "labels"), ~held_out)
    return toxicity.scored(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """List the documents that hold items of the benchmark, exact or paraphrased."""
    return contamination.contaminated(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def coded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as files of coded token ids, and list them as read back."""
    files = id_files.write_ids(table(spark, base_dir, "documents"), tokenizer_file(), scratch_path(spark, "ids"))
    return id_files.read_ids(files)


def private_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace personal data in all documents by surrogates.

    The environment variable ``SURROGATE_KEY`` holds the secret key. Without it each run
    draws its own, so surrogates can't be linked between runs.
    """
    key = os.environ.get("SURROGATE_KEY", "").encode() or secrets_of_python.token_bytes(32)
    return surrogates.pseudonymised(table(spark, base_dir, "documents"), key)

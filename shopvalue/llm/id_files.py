"""A corpus as files of coded token ids, in ascending order of documents.

Each task takes a range of doc_ids and writes one file under a name of its own, so a
repeated task never touches another's file. The list of files, which only holds those of
successful tasks, is what readers go by.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopvalue.llm.id_coder import pack_file, unpack_file
from shopvalue.llm.storage import open_store, stored
from shopvalue.llm.token_ids import ID_TYPE, word_ids

END = 2
FILE_BYTES = 24 << 20


def write_ids(documents: DataFrame, tokenizer_file: str, path: str, *, end: int = END) -> DataFrame:
    """Write the ids of all documents, each followed by ``end``, to the new folder ``path``.

    Returns (file, first, n_ids), one row per file. A null text counts as empty. Rows
    without doc_id are left out, as they have no place in the order; rows that repeat an
    id follow each other. An empty table gives no files.
    """
    texts = documents.where(documents["doc_id"].isNotNull()).select(
        documents["doc_id"].cast("long").alias("doc_id"), F.coalesce(documents["text"], F.lit("")).alias("text")
    )
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    last = np.array([end], dtype=ID_TYPE).tobytes()
    store, folder = open_store(path)
    store.create_dir(folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, doc_ids, lengths, ids = word_ids(tokenizer_file).encode, [], [], []
        for batch in batches:
            own = [encode(t) + last for t in batch["text"]]
            doc_ids.append(batch["doc_id"].to_numpy())
            lengths += [len(o) // 2 for o in own]
            ids.append(b"".join(own))
        if not lengths:
            return
        data = np.frombuffer(b"".join(ids), dtype=ID_TYPE)
        name = f"{path}/{uuid.uuid4().hex}.ids"
        task_store, inside = open_store(name)
        with task_store.open_output_stream(inside) as out:
            out.write(pack_file(np.concatenate(doc_ids), np.array(lengths), data))
        yield pd.DataFrame({"file": [name], "first": [int(doc_ids[0][0])], "n_ids": [len(data)]})

    ordered = texts.repartitionByRange(1 + size // FILE_BYTES, "doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInPandas(write, "file string, first long, n_ids long"), "id-files")


def read_ids(files: DataFrame, *, with_ids: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per document, from the files that ``files`` lists.

    ``start`` counts the ids of all documents before. The checksum is that of the ids as
    little-endian unsigned 32-bit integers; the ids themselves come along if asked for.
    """
    # One row per file, so one task can add them up.
    before = F.sum("n_ids").over(Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
    listed = files.select("file", F.coalesce(before, F.lit(0)).cast("long").alias("before"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, start in batch.itertuples(index=False):
                store, inside = open_store(file)
                with store.open_input_stream(inside) as opened:
                    doc_ids, lengths, ids = unpack_file(opened.read())
                ends = np.cumsum(lengths)
                own = [ids[e - n : e].astype("<u4") for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                out = {"doc_id": doc_ids, "start": start + ends - lengths, "n_tokens": lengths, "ids_crc32": [*map(zlib.crc32, own)]}
                yield pd.DataFrame(out | ({"ids": [o.astype("int32") for o in own]} if with_ids else {}))

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return listed.repartition(max(1, files.count())).mapInPandas(read, schema)

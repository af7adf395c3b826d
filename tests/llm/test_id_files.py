"""Ids survive coding exactly; damaged files are noticed."""

import os
import zlib

import numpy as np
import pytest

from shopvalue.llm import id_files
from shopvalue.llm.id_coder import BLOCK_IDS, decode_block, encode_block, pack_file, unpack_file
from shopvalue.llm.token_ids import WordIds, word_ids

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("size", [0, 1, 2047, 2048, 2049, 30000])
@pytest.mark.parametrize("kinds", [1, 2, 300, 65536])
def test_exact_round_trip(size, kinds):
    ids = (np.random.default_rng(size).zipf(1.3, size) % kinds).astype(np.uint16)
    doc_ids, lengths, found = unpack_file(pack_file(np.array([2**60]), np.array([size]), ids))
    assert doc_ids.tolist() == [2**60] and lengths.tolist() == [size] and (found == ids).all()


def test_repetition_is_cheap_and_damage_noticed():
    ids = np.tile(np.arange(100, dtype=np.uint16) * 401, 400)
    data = pack_file(np.array([1]), np.array([len(ids)]), ids)
    assert len(data) < 0.35 * len(ids)
    with pytest.raises(ValueError):
        unpack_file(data[:-900] + bytes([data[-900] ^ 1]) + data[-899:])


def test_contexts_are_learnt():
    # Made-up ids: each is one of two that its predecessor allows, so one bit tells it once that is learnt, instead of nine.
    coins, ids = np.random.default_rng(1).integers(0, 2, 200_000), [7]
    for coin in coins.tolist():
        ids.append((ids[-1] * 31 + 109 * coin + 17) % 401)
    assert len(encode_block(np.array(ids, dtype=np.uint16))) * 8 < 2 * len(ids)


def test_blocks_stand_alone_and_notice_any_damage():
    ids = (np.random.default_rng(2).zipf(1.2, BLOCK_IDS + 5000) % 50000).astype(np.uint16)
    assert (unpack_file(pack_file(np.array([1]), np.array([len(ids)]), ids))[2] == ids).all()
    block = encode_block(ids[-5000:])
    assert (decode_block(block, 5000) == ids[-5000:]).all()
    for at in (0, 5, len(block) // 2, len(block) - 400):
        with pytest.raises(ValueError):
            decode_block(block[:at] + bytes([block[at] ^ 64]) + block[at + 1 :], 5000)
    with pytest.raises(ValueError):
        decode_block(block[: len(block) // 8 * 4], 5000)


def test_a_full_block_of_one_id():
    ids = np.full(BLOCK_IDS, 7, dtype=np.uint16)
    assert np.array_equal(decode_block(encode_block(ids), BLOCK_IDS), ids)


def test_words_around_line_breaks_are_remembered_apart():
    coder = WordIds(TOKENIZER)
    words = ["tea", "Cups", "old,", "4th", "it's", "$$", "été."]
    texts = [f"{a}\n{b} {b}\n{a}\n" for a in words for b in words] + ["\n", "\na", "a\n\nb", "a \nb", "a\n b", "a\r\nb", " a\tb\n"]
    for text in texts:
        ids = coder._tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(coder.encode(text), dtype="<u2").tolist() == ids
    assert len(coder._words) < 4 * len(words)


def test_documents_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(id_files, "FILE_BYTES", 2000)
    rows = [(n * 7 % 101, f"text {n} " * (n % 30), n) for n in range(101)] + [(200, None, 0), (201, "", 0), (None, "lost", 0), (5, "again", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, start int")
    found = id_files.read_ids(id_files.write_ids(docs, TOKENIZER, f"{tmp_path}/ids"), with_ids=True).collect()
    encode, start = word_ids(TOKENIZER).encode, 0
    assert len(found) == len(rows) - 1
    texts = {}
    for doc_id, text, _ in rows:
        texts.setdefault(doc_id, []).append(np.frombuffer(encode(text or ""), dtype="<u2").tolist() + [2])
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == start and r.n_tokens == len(r.ids) and r.ids in texts[r.doc_id]
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4"))
        start += r.n_tokens
    assert [r.doc_id for r in sorted(found, key=lambda r: r.start)] == sorted(r[0] for r in rows if r[0] is not None)
    assert id_files.read_ids(id_files.write_ids(docs.limit(0), TOKENIZER, f"{tmp_path}/none")).count() == 0

"""Pieces, packings and their tokens."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from shopvalue.llm.packing import evolve, pack, token_pieces
from shopvalue.llm.token_ids import word_ids

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    "",
    " ",
    "a",
    " leading and trailing ",
    "two  spaces,\n\n lines\tand tabs \r\n",
    "l'été coûte 12€ — don't! x²½ Ⅷ 你好 𝒳 é  nbsp \x85 \x1c sep",
    "<|endoftext|> is text",
    "word, word. word! 'word' word's word,word 1word1 _word_ word",
    "naïve " * 50 + "\n" + "x" * 300,
    "<|endoftext|>",
    "an <|endoftext|> inside, <|endoftext and a| broken one|>",
]


def test_ids_equal_the_tokenizers_own():
    plain = Tokenizer.from_file(TOKENIZER)
    encode = word_ids(TOKENIZER).encode
    rng = random.Random(1)
    pool = ["a", "B", "é", " ", " ", "  ", "\n", ".", ",", "'s", "'", "1", "²", "_", " ", "́", "\x1d", "the", "ing", "好"]
    for text in TEXTS + ["".join(rng.choices(pool, k=rng.randint(1, 40))) for _ in range(4000)]:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text), dtype="<u2").tolist() == ids, repr(text)


def test_pieces_and_sequences(spark):
    rng = random.Random(2)
    rows = [(n, text, 0) for n, text in enumerate([*TEXTS, None])]
    rows += [(100 + n, "some words and more, " * rng.randint(0, 30), 0) for n in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    found = pack(token_pieces(docs, TOKENIZER, length=64, with_ids=True), length=64, shard_pieces=100).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4")) and len(r.ids) == r.length
    for doc_id, text, _ in rows:
        pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert [i for r in pieces for i in r.ids] == ids
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 64)))
        assert all(r.length == 64 for r in pieces[1:])
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
    for pieces in by_sequence.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64
    least = -(-sum(r.length for r in found) // 64)
    assert len(by_sequence) <= 1.02 * least + 4


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(docs, TOKENIZER)).count() == 0


def test_crossover_improves_on_best_fit():
    rng = random.Random(3)
    # Triplets that fill bins exactly, which greedy orders seldom find.
    lengths = []
    for _ in range(40):
        a, b = rng.randint(26, 45), rng.randint(26, 30)
        lengths += [a, b, 100 - a - b]
    rng.shuffle(lengths)
    first = evolve(lengths, 100, [], seed=0)
    people = first
    for n in range(40):
        people = evolve(lengths, 100, [p.numbers() for p in people], seed=n)
    assert people[0].score() < first[0].score()
    assert sorted(i for items in people[0].bins.values() for i in items) == list(range(120))
    assert all(sum(lengths[i] for i in items) <= 100 for items in people[0].bins.values())

"""Fingerprints, keys, groups and components against brute force."""

import random
import re
from collections import Counter

import numpy as np
import xxhash

from shopvalue.llm import simhash
from shopvalue.llm.components import components
from shopvalue.llm.golay import _remainder, nearby
from shopvalue.llm.simhash import fingerprint, keys, near_duplicates, spanning_links


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    counts = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s.encode(), 42) >> b & 1)
    return sum(1 << b for b, n in counts.items() if 2 * n > len(shingles))


def groups(links, nodes):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def test_every_value_is_near_one_code_word():
    values = np.arange(1 << 23, step=97)
    words, count = nearby(values)
    assert set(np.unique(count)) == {1, 6}
    assert (words[:, 0] < 4096).all()
    shifted = values ^ (1 << np.arange(len(values)) % 23)
    others, number = nearby(shifted)
    found = (words[:, :1] == others) & (np.arange(6) < number[:, None])
    assert found.any(axis=1).all()
    assert not _remainder(np.array([0, 0b101011100011])).any()


def test_close_fingerprints_share_a_key():
    rng = random.Random(1)
    one = [rng.getrandbits(64) for _ in range(20000)]
    other = [x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))) for x in one]
    sides = []
    for side in (one, other):
        own = [set() for _ in side]
        for at, key in keys(np.array(side, dtype=np.uint64)):
            for a, k in zip(at.tolist(), key.tolist(), strict=True):
                own[a].add(k)
        sides.append(own)
    assert all(a & b for a, b in zip(*sides, strict=True))


def test_fingerprints():
    for text in ["", " \n", "One", "one TWO", "a b c", "É É\x0bÉ a\x1cb c\xa0d", "x y z " * 9, "Ä b C d E f g"]:
        assert fingerprint(text) == slow_fingerprint(text)


def test_components(spark):
    rng = random.Random(2)
    links = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1200)] + [(5000, 5000), (None, 3)]
    links += [(rng.randint(2000, 2400), rng.randint(2000, 2400)) for _ in range(250)]
    real = [(a, b) for a, b in links if a is not None and a != b]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == groups(real, {n for link in real for n in link})
    assert len(found) == len({r.node for r in found})
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    rng = random.Random(3)
    vocabulary = [f"word{n}" for n in range(400)]
    rows = [(900, "", "x"), (901, None, "x"), (902, " \n ", None), (None, "alone here", None)]
    for base in range(12):
        words = rng.choices(vocabulary, k=250)
        for copy in range(25):
            changed = list(words)
            for _ in range(copy % 5):
                changed[rng.randrange(250)] = "new"
            rows.append((base * 25 + copy, " ".join(changed), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, simhash string")
    found = near_duplicates(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in found}
    assert all(prints[i] == slow_fingerprint(t or "") for i, t, _ in rows)
    ids = [i for i in prints if i is not None]
    links = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == groups(links, ids)
    assert len(set(groups(links, ids).values())) < len(ids) / 2
    assert near_duplicates(docs.limit(0)).count() == 0


def test_spanning_links_connect_what_is_close():
    rng = random.Random(4)
    bits = [rng.getrandbits(6) << 20 | rng.getrandbits(5) for _ in range(120)]
    near = [(a, b) for a in range(120) for b in range(a) if (bits[a] ^ bits[b]).bit_count() <= 1]
    found = spanning_links(np.array(bits, dtype=np.uint64), 1)
    assert groups(found, range(120)) == groups(near, range(120)) and set(map(frozenset, found)) <= set(map(frozenset, near))

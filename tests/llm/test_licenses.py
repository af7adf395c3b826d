"""Phrases and notices against a plain search."""

import random
import re
import textwrap

from shopvalue.llm.licenses import CONTAINMENT, NOTICES, PHRASES, TELLING, find_licenses, run_lengths


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def phrases(text):
    own, out = words(text), {}
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        at = [i for i in range(len(own)) if own[i : i + len(parts)] == parts]
        if at:
            out[label] = (len(at), min(at), max(at))
    return out


def notices(text):
    own, out = words(text), set()
    length, step = run_lengths(NOTICES)
    for start in range(0, len(own), step):
        for label, notice in NOTICES:
            wanted = set(words(notice))
            share = len(wanted & set(own[start : start + length])) / len(wanted)
            if share >= CONTAINMENT and f" {TELLING.get(label, '')} ".replace("  ", " ") in f" {' '.join(own)} ":
                out.add((start, label, round(share, 9)))
        if start + length >= len(own):
            break
    return out


def test_same_as_a_plain_search(spark):
    rng = random.Random(6)
    bits = [n for _, n in NOTICES] + ["MIT License", "cc-BY", "cc by cc by", "Apache\nLicense", "mit licenses", "GNU  General Public License."]
    texts = ["", None, "\n\n", "İ KELVIN K mit\x7flicense É", "mit license", "x" * 5000]
    for _ in range(300):
        own = []
        for bit in rng.choices(bits, k=rng.randint(1, 4)):
            parts = bit.split(" ")
            own += [p for p in parts if rng.random() > rng.choice([0, 0.1, 0.3])] + [rng.choice(["\n", " ", "été", ","])]
        texts.append(" ".join(own))
    rows = [(n if n else None, t, 5) for n, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, row int")
    found = find_licenses(docs).collect()
    assert len(found) == len(rows) + 1
    some = 0
    for r in found:
        text = texts[r.doc_id or 0] or ""
        assert r.n_words == len(words(text)), text
        assert {p.label: (p.places, p.first, p.last) for p in r.phrases} == phrases(text), text
        expected = notices(text)
        assert {(n.word, n.label, round(n.containment, 9)) for n in r.notices} == expected, text
        some += bool(expected)
    assert some > 50
    assert find_licenses(docs.limit(0)).count() == 0


def test_wrapped_notices_at_any_place(spark):
    rows = []
    for label, notice in NOTICES:
        for before in range(0, 90, 7):
            text = "Some other words. " * (before // 3) + "x " * (before % 3) + notice + " and more" * 40
            rows.append((label, "\n".join(" * " + line for line in textwrap.wrap(text, 40))))
    found = find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == len(rows)
    assert all(r.doc_id in {n.label for n in r.notices} for r in found)


# Sentences as they stand in projects, with the labels that a reader would give.
KNOWN = [
    ("Licensed under the Mozilla Public License, Version 2.0", {"mpl"}),
    ("Licensed under the Eclipse Public License, Version 2.0 (the License)", {"epl"}),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", {"epl"}),
    ("Licensed under the Apache License, Version 2.0", {"apache"}),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public"
     " License as published by the Free Software Foundation; either version 2.1 of the License", {"lgpl"}),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public"
     " License as published by the Free Software Foundation", {"agpl"}),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
     " License as published by the Free Software Foundation", {"gpl"}),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", {"cc-by"}),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", {"cc-by-sa"}),
    ("Creative Commons Attribution-NonCommercial 4.0 International", {"cc-by-nc"}),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", {"cc-by-nd"}),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", {"cc-by-nc-sa"}),
    ("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International", {"cc-by-nc-nd"}),
    ("The terms of this public notice were published by the general library foundation", set()),
]


def test_licenses_are_not_taken_for_more_permissive_neighbours(spark):
    docs = spark.createDataFrame([(n, text) for n, (text, _) in enumerate(KNOWN)], "doc_id long, text string")
    for r in find_licenses(docs).collect():
        assert {n.label for n in r.notices} | {p.label for p in r.phrases} == KNOWN[r.doc_id][1], KNOWN[r.doc_id][0]

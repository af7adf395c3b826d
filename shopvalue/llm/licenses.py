"""License notices in texts: named licenses, and runs of words that contain most of a notice.

Words are runs of ASCII digits and letters (case aside) and of characters beyond ASCII.

**Phrases** such as "mit license" name a license wherever their words stand in a row.

**Notices** are found by an exact set-similarity join of runs with templates: a run
matches if it has at least ``CONTAINMENT`` of the different words of a template. Runs go
across line breaks, as notices are usually wrapped, and overlap so far that any notice
lies whole in one of them, even with a quarter more words in between. Only words of
templates matter for the join, so runs are reduced to these at once. All words are
ordered by how often they occur in the whole corpus, rarest first. Then three filters
leave few pairs to verify, and lose none:

* length: the run has as many template words as the threshold asks for;
* prefix: a run that lacks all of a template's rarest words, as many as may be missing
  and one more, can't match;
* position: behind the first common word both sides still have enough words left.

Some licenses share most words with others that allow much less. So a notice also counts only
if its telling words stand in a row somewhere in the text: "attribution 4 0" for the plainest
of the Creative Commons licenses, whose other versions have more words in between.

Built-in functions do all of it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.llm.storage import stored

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CONTAINMENT = 0.8

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening sentences of common license notices.
NOTICES = [
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the"
            " GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except"
               " in compliance with the License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
            " and associated documentation files"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"
            " provided that the following conditions are met"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the"
             " GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the"
             " GNU Affero General Public License as published by the Free Software Foundation"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("mpl", "Licensed under the Mozilla Public License, Version 2.0"),
    ("epl", "made available under the terms of the Eclipse Public License"),
    ("epl", "Licensed under the Eclipse Public License, Version 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives 4.0 International"),
    ("cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"),
    ("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International"),
]

# Words in a row that tell a license from its neighbours. Labels not named here need none.
TELLING = {
    "gpl": "gnu general public license",
    "lgpl": "lesser general public license",
    "agpl": "affero general public license",
    "apache": "apache license",
    "mit": "associated documentation files",
    "mpl": "mozilla public license",
    "epl": "eclipse public license",
    "cc-by": "attribution 4 0",
    "cc-by-sa": "attribution sharealike",
    "cc-by-nc": "attribution noncommercial 4",
    "cc-by-nd": "attribution noderivatives",
    "cc-by-nc-sa": "attribution noncommercial sharealike",
    "cc-by-nc-nd": "attribution noncommercial noderivatives",
}


def _words(text: str) -> list[str]:
    """The different words of a template (ASCII)."""
    return list(dict.fromkeys("".join(c if c.isalnum() else " " for c in text.lower()).split()))


def run_lengths(notices: list[tuple[str, str]]) -> tuple[int, int]:
    """Words of a run, and words from the start of one run to the next."""
    longest = max(len("".join(c if c.isalnum() else " " for c in text).split()) for _, text in notices)
    return 2 * longest, 2 * longest - math.ceil(1.25 * longest)


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _phrases(words: Column) -> Column:
    """Per phrase that occurs: its label, number of places, first and last start.

    ``words`` has a space before and after each word, so the spaces before a place tell
    how many words precede it.
    """
    found = []
    for phrase, label in PHRASES.items():
        parts = F.split(words, f"(?<= ){phrase}(?= )", -1)
        first = _spaces(F.element_at(parts, 1)) - 1
        last = _spaces(words) - _spaces(F.element_at(parts, -1)) - phrase.count(" ") - 1
        place = F.struct(
            F.lit(label).alias("label"),
            (F.size(parts) - 1).cast("long").alias("places"),
            first.alias("first"),
            last.alias("last"),
        )
        found.append(F.when(F.contains(words, F.lit(f" {phrase} ")), place))
    return F.array_compact(F.array(*found))


def _templates(notices: list[tuple[str, str]], order: list[str], containment: float) -> list[tuple]:
    """Rows (notice, label, needed, word, place, size) for the prefix of each template."""
    rows = []
    for number, (label, text) in enumerate(notices):
        words = sorted(_words(text), key=order.index)
        needed = math.ceil(containment * len(words))
        rows += [(number, label, needed, w, i, len(words)) for i, w in enumerate(words[: len(words) - needed + 1])]
    return rows


def find_licenses(
    documents: DataFrame, *, notices: list[tuple[str, str]] = NOTICES, containment: float = CONTAINMENT
) -> DataFrame:
    """(doc_id, n_words, phrases, notices) per row of ``documents``.

    ``phrases`` lists label, places, first and last start for each phrase that occurs;
    ``notices`` the label and containment of every notice that a run matches and whose telling
    words the text has, with the number of the run's first word. A null text counts as empty and has neither. Rows without doc_id and
    repeated rows are treated like any other.
    """
    spark = documents.sparkSession
    vocabulary = sorted({w for _, text in notices for w in _words(text)})
    fewest = min(math.ceil(containment * len(_words(text))) for _, text in notices)
    known = F.array(*map(F.lit, vocabulary))
    # lower() also changes letters beyond ASCII, but no such change makes or splits a word.
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(documents["text"], F.lit(""))), NOT_A_WORD, " "))
    length, step = run_lengths(notices)

    def runs(words: Column) -> Column:
        """Start and template words of every run that has enough of them for some template."""
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - length + step - 1, F.lit(0)), F.lit(step))
        found = F.transform(
            starts,
            lambda at: F.struct(at.alias("word"), F.array_intersect(F.slice(words, at + 1, length), known).alias("words")),
        )
        return F.filter(found, lambda run: F.size(run["words"]) >= fewest)

    read = documents.select(documents["doc_id"].alias("doc_id"), words.alias("words"))
    read = read.withColumn("words", F.when(F.col("words") != "", F.concat(F.lit(" "), "words", F.lit(" "))).otherwise(" "))
    scanned = stored(
        read.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            (_spaces(F.col("words")) - 1).alias("n_words"),
            _phrases(F.col("words")).alias("phrases"),
            F.array_compact(F.array(*[F.when(~F.contains("words", F.lit(f" {p} ")), label) for label, p in TELLING.items()])).alias("untold"),
            # As the only element of an array, the words are split once and not for each run.
            F.flatten(F.transform(F.array(F.split(F.trim("words"), " ")), runs)).alias("runs"),
        ),
        "license-words",
    )
    blocks = scanned.select("row", F.inline("runs").alias("at_word", "words"))
    counted = blocks.select(F.explode("words").alias("word")).groupBy("word").count()
    often = dict(counted.collect())  # at most the words of the templates
    order = sorted(vocabulary, key=lambda w: (often.get(w, 0), w))

    templates = spark.createDataFrame(
        _templates(notices, order, containment), "notice int, label string, needed int, word string, place int, size int"
    )
    full = F.array(*[F.array(*map(F.lit, _words(text))) for _, text in notices])
    ranked = F.filter(F.array(*map(F.lit, order)), lambda w: F.array_contains("words", w))
    candidates = (
        blocks.withColumn("words", ranked)
        .select("row", "at_word", "words", F.posexplode("words").alias("at", "word"))
        .join(F.broadcast(templates), "word")  # a few rows for each of the notices above
        .where(F.size("words") >= F.col("needed"))
        .where(F.least(F.col("size") - F.col("place"), F.size("words") - F.col("at")) >= F.col("needed"))
    )
    shared = F.size(F.array_intersect("words", F.element_at(full, F.col("notice") + 1)))
    matched = (
        candidates.withColumn("shared", shared)
        .where("shared >= needed")
        .groupBy("row")
        .agg(F.collect_set(F.struct(F.col("at_word").alias("word"), "label", (F.col("shared") / F.col("size")).alias("containment"))).alias("notices"))
    )
    found = F.coalesce("notices", F.array().cast(matched.schema["notices"].dataType))
    told = F.filter(found, lambda notice: ~F.array_contains("untold", notice["label"]))
    return scanned.join(matched, "row", "left").select("doc_id", "n_words", "phrases", F.array_sort(told).alias("notices"))

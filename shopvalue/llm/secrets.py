"""Credentials in texts: plain ones, and weak candidates confirmed by their other parts.

Some secrets show by themselves: values assigned to telling names, access keys with a
known start, long hexadecimal strings. Others are only strings of a certain shape, and
most such strings are harmless. A credential, however, seldom comes alone: an access
identifier needs its secret, and both are used at some endpoint. So weak candidates count
only if the parts that complete them lie in the same text, with at most ``SCOPE``
characters between the end of one and the start of the other:

* a weak identifier needs a secret, and a weak secret an identifier;
* an endpoint needs both.

Plain findings complete weak ones too. This interval join compares no pairs. Each text is
cut into buckets of ``SCOPE`` characters, and a part has a piece in every bucket that it
reaches. Each bucket tells its neighbours only where its first piece of each role starts
and its last one ends: whoever looks for the nearest one needs no more. Built-in functions
do all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.llm.spans import in_parts, spans, with_value
from shopvalue.llm.storage import stored

SCOPE = 200

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kinds that stand for themselves, in the order of the results: pattern and role.
PLAIN = {
    "assign": (ASSIGN, "secret"),
    "access": ("AKIA[A-Z0-9]{14,}", "identifier"),
    "hex": ("[0-9a-f]{16,}", "secret"),
}
# Weak kinds: a code of capitals and digits, a random string of 40 letters and digits,
# and an address of a service.
WEAK = {
    "id": (r"(?<![A-Za-z0-9])(?!AKIA)(?=[A-Z0-9]{0,31}[A-Z])(?=[A-Z0-9]{0,31}[0-9])[A-Z0-9]{16,32}(?![A-Za-z0-9])", "identifier"),
    "key": (
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{0,39}[A-Z])(?=[A-Za-z0-9+/]{0,39}[a-z])(?=[A-Za-z0-9+/]{0,39}[0-9])"
        r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])",
        "secret",
    ),
    "endpoint": (r"""[a-z][a-z0-9+.-]{1,20}://[^\x00-\x20"'<>]+""", "endpoint"),
}
KINDS = [*PLAIN, *WEAK]
NEEDS = {"identifier": ["secret"], "secret": ["identifier"], "endpoint": ["identifier", "secret"]}


def _labelled(matches: Column, kind: str) -> Column:
    """Matches as (start, rank, end, kind), so that they sort by start and then kind."""
    rank, name = F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind")
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), rank, m["end"].alias("end"), name))


def _found(text: Column, kinds: dict[str, tuple[str, str]]) -> Column:
    """All matches of several kinds, by start."""
    lists = []
    for kind, (pattern, _) in kinds.items():
        matches = spans(text, pattern)
        if kind == "assign":  # the value must have 12 characters; short ones still use up their text
            matches = F.filter(matches, lambda m: F.length(F.regexp_extract(m["match"], ASSIGN, 2)) >= 12)
        lists.append(_labelled(matches, kind))
    return F.array_sort(F.concat(*lists))


def _nearest(pieces: DataFrame) -> DataFrame:
    """Per text and bucket, the bounds of the nearest pieces of each role in and around it."""
    ends = [f(F.when(F.col("role") == role, F.col(bound))).alias(f"{name}_{role}")
            for role in ("identifier", "secret") for name, f, bound in (("first", F.min, "start"), ("last", F.max, "end"))]
    buckets = pieces.groupBy("doc_id", "text_hash", "bucket").agg(*ends)
    told = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("step")
    columns = []
    for role in ("identifier", "secret"):
        first, last = F.col(f"first_{role}"), F.col(f"last_{role}")
        # The next bucket needs the last end, the previous one the first start, its own any.
        columns.append(F.max(F.when(F.col("step") == 1, last)).alias(f"before_{role}"))
        columns.append(F.max(F.when(F.col("step") == 0, last)).alias(f"within_{role}"))
        columns.append(F.min(F.when(F.col("step") == -1, first)).alias(f"after_{role}"))
    return (
        buckets.select("*", told)
        .withColumn("bucket", F.col("bucket") + F.col("step"))
        .groupBy("doc_id", "text_hash", "bucket")
        .agg(*columns)
    )


def find_secrets(documents: DataFrame) -> DataFrame:
    """(doc_id, text_hash, plain, linked) per row of ``documents``.

    ``plain`` and ``linked`` are arrays of (start, rank, end, kind) by start, in code
    points with an exclusive end; ``linked`` holds the confirmed weak candidates that lie
    outside plain findings. A null text counts as empty and has none; rows without
    doc_id and repeated rows are treated like any other.
    """
    text = F.coalesce(documents["text"], F.lit(""))
    scanned = stored(
        documents.select(
            documents["doc_id"].alias("doc_id"),
            F.xxhash64(text).alias("text_hash"),
            _found(text, PLAIN).alias("plain"),
            _found(text, WEAK).alias("weak"),
        ),
        "secret-candidates",
    )
    roles = F.create_map(*[F.lit(x) for kind, (_, role) in {**PLAIN, **WEAK}.items() for x in (kind, role)])
    bucket, part = F.col("bucket"), F.col("part")
    pieces = (
        scanned.where(F.size("weak") > 0)
        .dropDuplicates(["doc_id", "text_hash"])
        .select("doc_id", "text_hash", F.explode(F.concat("plain", "weak")).alias("part"))
        .withColumn("bucket", F.explode(F.sequence(F.floor(part["start"] / SCOPE), F.floor(part["end"] / SCOPE))))
        .withColumns(
            {
                "role": roles[part["kind"]],
                "start": F.greatest(part["start"], bucket * SCOPE),
                "end": F.least(part["end"], bucket * SCOPE + SCOPE - 1),
            }
        )
    )
    near = _nearest(pieces).withColumnsRenamed({"doc_id": "its_doc", "text_hash": "its_hash", "bucket": "its_bucket"})
    same = (
        F.col("doc_id").eqNullSafe(F.col("its_doc"))
        & (F.col("text_hash") == F.col("its_hash"))
        & (F.col("bucket") == F.col("its_bucket"))
    )

    def close(role: str) -> Column:
        """Whether any piece of a part has one of the role near it."""
        return F.bool_or(
            F.coalesce(
                F.col(f"within_{role}").isNotNull()
                | (F.col("start") - F.col(f"before_{role}") <= SCOPE)
                | (F.col(f"after_{role}") - F.col("end") <= SCOPE),
                F.lit(False),
            )
        ).alias(f"near_{role}")

    complete = F.lit(False)
    for role, needs in NEEDS.items():
        ok = F.col("role") == role
        for other in needs:
            ok &= F.col(f"near_{other}")
        complete |= ok
    linked = (
        pieces.where(part["kind"].isin(*WEAK))
        .join(near, same)
        .groupBy("doc_id", "text_hash", "part", "role")
        .agg(close("identifier"), close("secret"))
        .where(complete)
        .groupBy(F.col("doc_id").alias("its_doc"), F.col("text_hash").alias("its_hash"))
        .agg(F.array_sort(F.collect_list("part")).alias("linked"))
    )
    own = F.col("doc_id").eqNullSafe(F.col("its_doc")) & (F.col("text_hash") == F.col("its_hash"))
    outside = F.filter(
        F.coalesce("linked", F.array().cast(scanned.schema["weak"].dataType)),
        lambda w: ~F.exists("plain", lambda p: (p["start"] < w["end"]) & (w["start"] < p["end"])),
    )
    return scanned.join(linked, own, "left").select("doc_id", "text_hash", "plain", outside.alias("linked"))


def masked(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``documents`` with every finding of ``find_secrets`` replaced by ``[kind]``.

    Only texts with findings change. Overlapping findings are masked as one.
    """
    hits = (
        found.where(F.size("plain") + F.size("linked") > 0)
        .select("doc_id", "text_hash", F.array_sort(F.concat("plain", "linked")).alias("hits"))
        .dropDuplicates(["doc_id", "text_hash"])
    )
    # All columns of the documents stay together, so none can be mistaken for one of the hits.
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("document"))
    hits = stored(hits, "secrets")
    text, zero = F.col("document.text"), F.lit(0).cast("long")
    own = F.col("document.doc_id").eqNullSafe(hits["doc_id"]) & (F.xxhash64(text) == hits["text_hash"])

    def piece(of: Column, start: Column, end: Column) -> Column:
        return of.substr((start + 1).cast("int"), F.greatest(end - start, zero).cast("int"))

    def state(done: Column, at: Column) -> Column:
        return F.struct(done.alias("done"), at.alias("at"))

    def mask_part(whole: Column, part: Column) -> Column:
        """Mask a part of the hits in the stretch of text that they reach, counted from its start."""
        begin = whole["at"]
        stretch = piece(text, begin, F.array_max(F.transform(part, lambda hit: hit["end"])))

        def mask(local: Column, hit: Column) -> Column:
            start, end = hit["start"] - begin, hit["end"] - begin
            mark = F.when(start >= local["at"], F.concat(F.lit("["), hit["kind"], F.lit("]"))).otherwise("")
            return state(F.concat(local["done"], piece(local["text"], local["at"], start), mark), F.greatest(end, local["at"])).withField(
                "text", local["text"]
            )

        masked_part = F.aggregate(part, state(F.lit(""), zero).withField("text", stretch), mask)
        return with_value(masked_part, lambda new: state(F.concat(whole["done"], new["done"]), begin + new["at"]))

    whole = F.aggregate(
        in_parts(F.col("hits")), state(F.lit(""), zero), mask_part, lambda s: F.concat(s["done"], piece(text, s["at"], F.length(text)))
    )
    new = F.when(hits["hits"].isNotNull(), whole).otherwise(text)
    return rows.join(hits, own, "left").select(F.col("document").withField("text", new).alias("document")).select("document.*")

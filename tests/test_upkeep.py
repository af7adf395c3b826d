"""Whole tables written anew: nothing but names and removed customers may change."""

import os
import unicodedata
from collections import Counter, defaultdict

import pytest

from compare import assert_same_rows, data_dir
from shopvalue.operators.upkeep import respelled, standard_spellings
from shopvalue.plans import upkeep
from shopvalue.sources.store import current_version, version_path
from shopvalue.sources.tables import read_table


def tidy(text):
    return " ".join(unicodedata.normalize("NFC", text).split())


def expected(values):
    """{stored: (standard, rows)} by plain counting."""
    rows = Counter(v for v in values if v is not None)
    groups = defaultdict(Counter)
    for text, n in rows.items():
        groups[tidy(text).casefold()][tidy(text)] += n
    best = {key: min(found, key=lambda t: (-found[t], t)) for key, found in groups.items()}
    return {text: (best[tidy(text).casefold()], n) for text, n in rows.items()}


def rewritten(spark, root, source, folder):
    """A folder with the tables of ``root``'s newest version, and those of ``source`` that it lacks."""
    new = version_path(spark, root, current_version(spark, root)).removeprefix("file:")
    for base in (new, source):
        for name in os.listdir(base):
            if not (folder / name).exists():
                (folder / name).symlink_to(os.path.join(base, name))
    return str(folder)


def test_spellings_of_odd_names(spark):
    # Made-up spellings: accents in two forms, case that folds to more letters, odd white space.
    names = ["Café", "Café ", "CAFÉ", "CAFÉ", "Cafe", "Straße", "STRASSE", "strasse", " a \t b", "A B", "a b", "", "  ", None, "ﬁn", "FIN"]
    df = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "name string, standard int")
    found = standard_spellings(df, "name")
    assert {r.stored: (r.standard, r.rows) for r in found.collect()} == expected(names)
    assert standard_spellings(df.limit(0), "name").count() == 0
    clash = df.withColumnRenamed("standard", "position")
    after = respelled(clash, "name", found).orderBy("position")
    assert [r.name for r in after.collect()] == [n if n is None else expected(names)[n][0] for n in names]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_standard_spellings_in_whole_tables(spark, tmp_path, folder):
    base = data_dir(folder)
    got = upkeep.spelling_standardisation(spark, base, f"{tmp_path}/out").collect()
    wanted = {}
    for field, name in (("country", "customers"), ("product_name", "order_items")):
        before = read_table(spark, base, name).collect()
        wanted[field] = expected([r[field] for r in before])
        after = spark.read.parquet(version_path(spark, f"{tmp_path}/out", current_version(spark, f"{tmp_path}/out")) + f"/{name}.parquet")
        spelled = [tuple(wanted[field][v][0] if k == field and v is not None else v for k, v in r.asDict().items()) for r in before]
        assert Counter(map(tuple, after.collect())) == Counter(spelled)
        assert after.schema == read_table(spark, base, name).schema
    assert {(r.field, r.stored): (r.standard, r.rows) for r in got} == {(f, k): v for f in wanted for k, v in wanted[f].items()}
    (tmp_path / "again").mkdir()
    again = upkeep.spelling_standardisation(spark, rewritten(spark, f"{tmp_path}/out", base, tmp_path / "again"), f"{tmp_path}/second")
    assert again.where("stored <> standard").count() == 0 and again.count() > 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_removed_customers_leave_no_trace(spark, tmp_path, folder):
    base, root = data_dir(folder), f"{tmp_path}/out"
    removed = upkeep.removed_customer_erasure(spark, base, root)
    assert_same_rows(removed, base, upkeep.REMOVED_CUSTOMER_ERASURE_SQL)
    gone = {r.customer_id for r in removed.collect()}
    assert gone
    (tmp_path / "again").mkdir()
    cleaned = rewritten(spark, root, base, tmp_path / "again")
    for name in ("invoices", "tag_assignments", "rfm_segments"):
        before = [r.asDict() for r in read_table(spark, base, name).collect()]
        if name == "invoices":
            kept = [r | {"customer_id": None if r["customer_id"] in gone else r["customer_id"]} for r in before]
        else:
            kept = [r for r in before if r["customer_id"] not in gone]
        after = read_table(spark, cleaned, name)
        assert Counter(map(tuple, after.collect())) == Counter(tuple(r.values()) for r in kept)
    assert upkeep.removed_customer_erasure(spark, cleaned, f"{tmp_path}/second").count() == 0

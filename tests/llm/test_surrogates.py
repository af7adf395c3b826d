"""Surrogates of made-up personal data: same kind, distinct, and the same everywhere."""

import re

from shopvalue.llm import surrogates
from shopvalue.llm.surrogates import entities, iban_rest, pseudonymised, surrogate, valid_card

KEY = b"made up for the test"
TEXT = (
    "Write to anna.b@mail.example.com or call +1 (988) 555-2485. Card 4539 1488 0343 6467, host 42.144.35.254, "
    "SSN 123-45-6789, Frau Schmidt and Mr. Jones; Mme Дубова. Order 2390409500648961, version 1.2.3, year 2011-2012."
)


def test_kinds_and_formats():
    found = [(m.lastgroup, m[0]) for m in entities(TEXT)]
    assert [k for k, _ in found] == ["email", "phone", "card", "ip", "ssn", "name", "name", "name"]
    for kind, entity in found:
        new = surrogate(kind, entity, KEY)
        assert new != entity and new == surrogate(kind, entity, KEY) != surrogate(kind, entity, b"other")
        assert [m.lastgroup for m in entities(new)] == [kind]
        if kind in ("card", "phone", "ssn"):
            assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", entity)
    assert valid_card(re.sub(r"\D", "", surrogate("card", "4539 1488 0343 6467", KEY)))
    assert re.fullmatch("Frau [A-Z][a-z]+a", surrogate("name", "Frau Schmidt", KEY))
    assert re.fullmatch("Mme [А-Я][а-я]+", surrogate("name", "Mme Дубова", KEY))


def test_international_formats():
    # Made-up addresses and accounts.
    text = "jörg@müller.de from 2001:db8::42:7 and fe80:0:0:0:1:2:3:4b, std::abs at 12:30:45, IBAN DE89 3704 0044 0532 0130 00, Mr 王小明, Frau Ελένη"
    found = [(m.lastgroup, m[0]) for m in entities(text)]
    assert [k for k, _ in found] == ["email", "ip6", "ip6", "iban", "name", "name"]
    for kind, entity in found:
        new = surrogate(kind, entity, KEY)
        assert new != entity and [m.lastgroup for m in entities(new)] == [kind]
    account = surrogate("iban", "DE89 3704 0044 0532 0130 00", KEY)
    assert iban_rest(account) == iban_rest("DE89 3704 0044 0532 0130 00") == 1
    assert re.sub(r"\d", "0", account) == "DE00 0000 0000 0000 0000 00"
    assert re.fullmatch("Mr [一-\u9fff]{3,}", surrogate("name", "Mr 王小明", KEY))


def test_no_format_runs_out_of_surrogates():
    for kind, entity in [("ip", "42.1.2.3"), ("ssn", "123-45-6789"), ("card", "4539 1488 0343 6467"), ("phone", "555-123-4567")]:
        late = {surrogate(kind, entity, KEY, attempt) for attempt in range(40, 60)}
        assert len(late) == 20 and min(map(len, late)) > len(entity)


def test_numbers_side_by_side():
    # Made-up numbers; together they look like cards with a wrong check digit.
    def kinds(text):
        return [(m.lastgroup, m[0]) for m in entities(text)]

    assert kinds("555-123-4567 2025") == [("phone", "555-123-4567")]
    assert kinds("123-45-6789 555-123-4567") == [("ssn", "123-45-6789"), ("phone", "555-123-4567")]
    assert kinds("4539 1488 0343 6467 12") == [("card", "4539 1488 0343 6467")]
    assert kinds("77 4539148803436467") == [("card", "4539148803436467")]


def test_whole_names_and_later_mentions(spark):
    # Made-up people.
    text = "Mr John Smith met Mrs. Anna O'Neil-Brown. Smith left; Mr. Smith and John Smith's dog, Herr Dr. K. von Ahlen too."
    docs = spark.createDataFrame([(1, text), (2, "Mr. Smith. Smithson, John")], "doc_id long, text string")
    new = {r.doc_id: r for r in pseudonymised(docs, KEY).collect()}
    name = "([A-Z][a-z]+)"
    found = re.fullmatch(
        rf"Mr {name} {name} met Mrs. {name} [A-Z]'{name}-{name}. {name} left; Mr. {name} and {name} {name}'s dog, Herr Dr. [A-Z]. von {name} too.",
        new[1].text,
    )
    john, smith, anna, neil, brown, *later, ahlen = found.groups()
    assert later == [smith, smith, john, smith]
    assert not {john, smith, anna, neil, brown, ahlen} & {"John", "Smith", "Anna", "Neil", "Brown", "Ahlen"}
    assert new[2].text == f"Mr. {smith}. Smithson, John"
    assert (new[1].n_entities, new[2].n_entities) == (6, 1)


def test_collisions_are_resolved(spark, monkeypatch):
    # With so few surrogates for a start, most addresses collide.
    original = surrogates.surrogate
    few = lambda kind, entity, key, attempt=0: original(kind, "same" if attempt == 0 and kind == "ip" else entity, key, attempt)
    monkeypatch.setattr(surrogates, "surrogate", few)
    rows = [(n, f"from 42.1.2.{n} to 42.1.2.{(n + 1) % 40} by a@b.example.com", "x") for n in range(40)]
    rows += [(50, None, None), (51, "", None), (None, TEXT, None), (0, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_entities string")
    found = pseudonymised(docs, KEY).collect()
    assert len(found) == len(rows)
    pairs = {r.doc_id: re.findall(r"10\.[\d.]+\d", r.text) for r in found if r.doc_id is not None and r.doc_id < 40}
    assert all(pairs[n][1] == pairs[(n + 1) % 40][0] for n in range(40))
    assert len({p[0] for p in pairs.values()}) == 40
    assert {r.n_entities for r in found if r.doc_id in pairs} == {3}
    assert [r.text for r in found if r.doc_id == 50] == [None]
    assert pseudonymised(docs.limit(0), KEY).count() == 0

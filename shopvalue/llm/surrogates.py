"""Personal data replaced by surrogates of the same kind.

A surrogate looks like what it replaces: letters stay letters of the same script and case,
digits stay digits, separators stay, card and bank account numbers keep valid check digits,
addresses stay in a private range or reserved domain, and a name after a title keeps the ending that is
usual for that title. It depends only on the secret key and on the entity, so an entity
has the same surrogate in all documents.

Names are replaced word by word, whatever the title before them. So "Mr John Smith" and
"Mr. Smith" keep a surname in common, and so does "Smith" elsewhere in the same text.

Two entities could still get the same surrogate, or a surrogate could be somebody's real
data. So the distinct entities of the corpus are checked against each other: where
surrogates collide, all but one entity try again with the next number, until all are
distinct. Formats of fixed length hold only so many surrogates, so later tries are longer, and
the search always ends. Only entities that had to try again are looked up when texts are
rewritten.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.llm.storage import stored

TITLES = ("Mr", "Mrs", "Ms", "Miss", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señora", "Señor", "Sra", "Sr")
DEGREES = ("Dr", "Prof")
_CAPITAL = "[" + "".join(c for c in map(chr, range(0x2000)) if c.isupper()) + "]"
_FIRST = r"[^\W\d_a-z]"
# A word of a name, with initials and particles before it and others joined to it.
_NAME = (
    rf"(?:{_CAPITAL}\.\x20?|(?:van|von|der|den|de|del|della|di|da|dos|la|le)\x20)*(?:{_CAPITAL}['’])?"
    rf"%s[^\W\d_]+(?:['’-]{_CAPITAL}[^\W\d_]+)*"
)
# Letters and digits of addresses, in any European spelling.
_MAIL = "A-Za-z0-9À-ÖØ-öø-ɏ"
_HEX = "[0-9A-Fa-f]{1,4}"
# Kinds in order of preference where matches overlap.
KINDS = {
    "email": rf"(?<![{_MAIL}._%+-])[{_MAIL}._%+-]+@[{_MAIL}-]+(?:\.[{_MAIL}-]+)+",
    "iban": r"\b[A-Z]{2}\d{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "ip6": rf"(?<![\w:])(?:(?:{_HEX}:){{7}}{_HEX}|(?=[A-Fa-f:]*\d)(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\w:])",
    "card": r"(?<![\d-])\d(?:[\x20-]?\d){12,18}(?![\d-]*\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[\x20.-]?)?(?:\(\d{2,4}\)\x20?|\d{2,4}[\x20.-])\d{3,4}[\x20.-]\d{3,4}(?:-\d{3,4})?(?!\d)|\+\d{8,14}(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name": rf"(?<!\w)(?:{'|'.join(TITLES)})\.?\x20(?:(?:{'|'.join(DEGREES)})\b\.?\x20)*{_NAME % _FIRST}"
    rf"(?:\x20(?!(?:{'|'.join(TITLES)})\b){_NAME % _CAPITAL})*",
}
_BEFORE_NAMES = [title + end for title in TITLES for end in (" ", ". ")]
_NUMBERS = re.compile(r"\d[\dA-Z\x20().-]{5}")
_COLONS = re.compile(r"[0-9A-Fa-f]:[0-9A-Fa-f:]*:[0-9A-Fa-f]")
ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in KINDS.items()))
NO_CARD = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in KINDS.items() if kind != "card"))
_WORD = re.compile(r"(?<![^\W\d_])[^\W\d_a-z][^\W\d_]*")
WOMEN = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra")
# Consonants and vowels to write names with, by script.
SCRIPTS = {
    "latin": ("bcdfghklmnprstvz", "aeiou"),
    "greek": ("βγδζκλμνπρστ", "αεηιου"),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "hebrew": ("בגדזלמנרש", "אהוי"),
    "arabic": ("بتدرسلمن", "اوي"),
    "han": ("明华伟芳军丽强敏", "王李张刘陈杨赵黄"),
    "hangul": ("민서지현준영", "김이박최정강"),
}
# First and last letter of each script but Latin.
_RANGES = {"greek": "ͰϿ", "cyrillic": "Ѐԯ", "hebrew": "את", "arabic": "ءي", "han": "一\u9fff", "hangul": "가힣"}
# Tries within a format before surrogates get longer.
MOST_TRIES = 20


def _script(letter: str) -> str:
    return next((script for script, (first, last) in _RANGES.items() if first <= letter <= last), "latin")


def iban_rest(account: str) -> int:
    """What checks an account number: 1 if its check digits are right."""
    moved = re.sub(r"\s", "", account)
    return int("".join(str(int(c, 36)) for c in moved[4:] + moved[:4])) % 97


def valid_card(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _stream(key: bytes, text: str) -> Iterator[int]:
    block = 0
    while True:
        yield from hmac.digest(key, f"{block}:{text}".encode(), hashlib.sha256)
        block += 1


def _alike(text: str, numbers: Iterator[int]) -> str:
    """Other digits and letters in the same places; consonants and vowels take turns."""
    out, turn = [], 0
    for c in text:
        if c.isdigit():
            out.append(str(next(numbers) % 10))
        elif c.isalpha():
            letters = SCRIPTS[_script(c.lower())][turn % 2]
            new = letters[next(numbers) % len(letters)]
            out.append(new.upper() if c.isupper() else new)
            turn += 1
        else:
            out.append(c)
            turn = 0
    return "".join(out)


def _name(word: str, woman: bool, key: bytes, attempt: int) -> str:
    """Another word of a name, with the ending that is usual for women or men."""
    if word in DEGREES:
        return word
    numbers = _stream(key, f"name:{attempt}:{word}")
    if len(word) == 1:
        return _alike(word, numbers)
    new = _alike(word[:1] + word[1:].ljust(4 + attempt, word[-1]), numbers)
    consonants, vowels = SCRIPTS[_script(word[-1].lower())]
    end = vowels[0] if woman else consonants[next(numbers) % len(consonants)]
    return f"{new[:-1]}{end.upper() if word[-1].isupper() else end}"


def surrogate(kind: str, entity: str, key: bytes, attempt: int = 0) -> str:
    """The surrogate of an entity; other attempts give other ones."""
    if kind == "name":
        title, space, name = entity.partition(" ")
        woman = title.rstrip(".") in WOMEN
        return title + space + _WORD.sub(lambda m: _name(m[0], woman, key, attempt), name)
    numbers = _stream(key, f"{kind}:{attempt}:{entity}")
    if kind == "email":
        person, _, _ = entity.rpartition("@")
        # The name grows with the attempts, so even short ones become distinct.
        return f"{_alike(person + 'x' * attempt, numbers)}@{_alike('abcdef', numbers)}.example"
    if kind == "ip" and attempt < MOST_TRIES:
        return ".".join(["10", *(str(next(numbers)) for _ in range(3))])
    if kind in ("ip", "ip6"):
        return ":".join(["2001", "db8", *(f"{next(numbers) << 8 | next(numbers):x}" for _ in range(6))])
    if attempt >= MOST_TRIES:
        entity += "0" * (attempt - MOST_TRIES + 1)
    if kind == "iban":
        new = f"{entity[:2]}00{_alike(entity[4:], numbers)}"
        return f"{new[:2]}{98 - iban_rest(new):02}{new[4:]}"
    if kind == "phone" and entity.startswith("+"):
        code = re.match(r"\+\d{1,3}(?=\D)|\+\d", entity)[0]
        return code + _alike(entity[len(code) :], numbers)
    new = _alike(entity, numbers)
    if kind == "card" and valid_card(re.sub(r"\D", "", entity)):
        return next(n for n in (new[:-1] + str(d) for d in range(10)) if valid_card(re.sub(r"\D", "", n)))
    return new


def may_hold(text: str) -> bool:
    """Whether a text has what every kind needs: an at sign, a longer number, colons or a title."""
    if "@" in text or _NUMBERS.search(text) is not None or any(t in text for t in _BEFORE_NAMES):
        return True
    return ":" in text and _COLONS.search(text) is not None


def entities(text: str) -> Iterator[re.Match]:
    """All personal data in a text; a number without a valid check digit is no card."""
    found = ANY.search(text) if may_hold(text) else None
    while found:
        start, end = found.span()
        if found.lastgroup == "card" and not valid_card(re.sub(r"\D", "", found[0])):
            found = _within(text, found)
            # Other data may begin behind the first digit.
            end = found.end() if found else start + 1
        if found:
            yield found
        found = ANY.search(text, end)


def _within(text: str, digits: re.Match) -> re.Match | None:
    """What starts where ``digits``, which are no card, start: a card and other numbers, or another kind."""
    for space in reversed([m.start() for m in re.finditer(" ", digits[0])]):
        shorter = ANY.match(text, digits.start(), digits.start() + space)
        if shorter and shorter.lastgroup == "card" and valid_card(re.sub(r"\D", "", shorter[0])):
            return shorter
    return NO_CARD.match(text, digits.start())


def places(text: str) -> list[tuple[int, int, str, str, bool]]:
    """Start, end, kind and entity of all that is replaced in a text, and whether it counts.

    A name has a place for each of its words, with "Ms" or "Mr" before the word as its
    entity, and only the first one counts. The words of a name are also found where they
    stand without a title.
    """
    found = list(entities(text))
    people: dict[str, str] = {}
    for m in found:
        if m.lastgroup == "name":
            title, _, name = m[0].partition(" ")
            for word in _WORD.findall(name):
                if len(word) > 1 and word not in DEGREES:
                    people.setdefault(word, "Ms" if title.rstrip(".") in WOMEN else "Mr")
    out, at = [], 0

    def mentions(end: int) -> None:
        last = len(text)
        for m in _WORD.finditer(text, at, end) if people else ():
            if m[0] in people:
                out.append((*m.span(), "name", f"{people[m[0]]} {m[0]}", text[last : m.start()] not in (" ", "-")))
                last = m.end()

    for m in found:
        mentions(m.start())
        at = m.end()
        if m.lastgroup != "name":
            out.append((*m.span(), m.lastgroup, m[0], True))
            continue
        title, first = m[0].partition(" ")[0], True
        person = "Ms" if title.rstrip(".") in WOMEN else "Mr"
        for word in _WORD.finditer(text, m.start() + len(title), m.end()):
            if word[0] not in DEGREES:
                out.append((*word.span(), "name", f"{person} {word[0]}", first))
                first = False
    mentions(len(text))
    return out


def _known(text: str) -> set[tuple[str, str]]:
    """Kind and entity of all whose surrogates must be distinct: all but initials."""
    return {(kind, entity) for start, end, kind, entity, _ in places(text) if end - start > 1}


def _distinct(documents: DataFrame) -> DataFrame:
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(set().union(*map(_known, batch["text"])), columns=["kind", "entity"])

    texts = documents.where(documents["text"].isNotNull()).select(documents["text"].alias("text"))
    return stored(texts.mapInPandas(collect, "kind string, entity string").distinct(), "entities")


def repeated_attempts(known: DataFrame, key: bytes) -> DataFrame:
    """(entity, attempt) for the entities whose first surrogate was taken."""

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [surrogate(k, e, key, a) for k, e, a in zip(batch["kind"], batch["entity"], batch["attempt"], strict=True)]
            yield batch.assign(surrogate=made)

    schema = "kind string, entity string, attempt int, surrogate string"
    trying = known.withColumn("attempt", F.lit(0))
    settled = None
    while True:
        named = stored(trying.mapInPandas(name, schema), "surrogates")
        # The smallest entity of those with the same surrogate keeps it, unless it is real.
        first = named.groupBy("surrogate").agg(F.min("entity").alias("first"))
        taken = known.select(F.col("entity").alias("surrogate"))
        if settled is not None:
            taken = taken.union(settled.select("surrogate"))
        free = first.join(taken, "surrogate", "left_anti")
        kept = named.join(free, "surrogate").where("entity = first").select(*named.columns)
        settled = stored(kept if settled is None else settled.union(kept), "settled")
        trying = named.join(settled, "entity", "left_anti").select("kind", "entity", (F.col("attempt") + 1).alias("attempt"))
        if trying.isEmpty():
            return settled.where("attempt > 0").select("entity", "attempt")


def pseudonymised(documents: DataFrame, key: bytes) -> DataFrame:
    """``documents`` with surrogates in ``text``, and ``n_entities``, their number.

    A null text stays null and has none. Other columns stay, but for one named
    ``n_entities``, which is replaced.
    """
    again = stored(repeated_attempts(_distinct(documents), key), "attempts")
    columns = [c for c in documents.columns if c != "n_entities"]
    rows = documents.select(*[documents[c] for c in columns])

    def rewrite(texts: pd.Series, attempts: Iterator[dict]) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, attempts, strict=True):
            parts, at, count = [], 0, 0
            for start, end, kind, entity, counts in places(text or ""):
                new = surrogate(kind, entity, key, own.get(entity, 0))
                parts += [text[at:start], new.partition(" ")[2] if kind == "name" else new]
                at, count = end, count + counts
            out.append(("".join([*parts, text[at:]]) if parts else text, count))
        return pd.DataFrame(out, columns=["text", "n_entities"])

    @F.pandas_udf("text string, n_entities long")
    def plain(texts: pd.Series) -> pd.DataFrame:
        return rewrite(texts, ({} for _ in texts))

    @F.pandas_udf("text string, n_entities long")
    def looked_up(texts: pd.Series, attempts: pd.Series) -> pd.DataFrame:
        return rewrite(texts, (dict(a) if a is not None else {} for a in attempts))

    @F.pandas_udf("array<string>")
    def named(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [] if t is None else sorted({entity for _, entity in _known(t)}))

    if again.isEmpty():
        done = rows.withColumn("__new", plain("text"))
    else:
        # Attempts reach their documents through a hash of the text, without moving texts twice.
        held = rows.where("text IS NOT NULL").select(F.sha2(F.col("text").cast("binary"), 256).alias("__hash"), F.explode(named("text")).alias("entity"))
        own = held.distinct().join(again, "entity").groupBy("__hash").agg(
            F.map_from_entries(F.collect_list(F.struct("entity", "attempt"))).alias("__attempts")
        )
        hashed = rows.withColumn("__hash", F.sha2(F.col("text").cast("binary"), 256))
        done = hashed.join(stored(own, "text-attempts"), "__hash", "left").withColumn("__new", looked_up("text", "__attempts"))
    return done.select(*[F.col("__new.text").alias(c) if c == "text" else F.col(c) for c in columns], F.col("__new.n_entities").alias("n_entities"))

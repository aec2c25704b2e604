"""Personal data replaced by surrogates of the same kind.

Every detected entity gets a replacement drawn with a secret key: the same one
wherever it occurs, a different one for each entity, of the same form. Digits
stay digits and letters stay letters of their case and script, a valid card
number stays valid, an address keeps its parts, a given name its gender.

Draws can collide. All distinct entities of the corpus are therefore compared:
of those that drew the same surrogate, or one that really occurs, all but the
first draw again until every surrogate is unique.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gridscout.llm.columns import packed, unpacked
from gridscout.scratch import Scratch
from gridscout.llm.textblocks import text_column

TITLES = {"Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Herr": "m", "Frau": "f", "Monsieur": "m", "Madame": "f",
          "Mme": "f", "Mlle": "f", "Señor": "m", "Señora": "f", "Sr": "m", "Sra": "f", "Srta": "f", "Господин": "m", "Госпожа": "f",
          "Κύριος": "m", "Κυρία": "f", "السيد": "m", "السيدة": "f", "Dr": "", "Prof": "", "Доктор": ""}
#: words after which people give their own name
INTRODUCTIONS = ["my name is", "mein Name ist", "ich heiße", "je m'appelle", "mon nom est", "me llamo", "mi nombre es", "меня зовут"]
GIVEN_NAMES = {
    ("latin", "m"): ["Adam", "Bruno", "David", "Emil", "Hugo", "Jonas", "Lucas", "Martin", "Oscar", "Paul", "Simon", "Victor"],
    ("latin", "f"): ["Alice", "Clara", "Diana", "Emma", "Helena", "Julia", "Laura", "Maria", "Nina", "Olivia", "Sara", "Vera"],
    ("cyrillic", "m"): ["Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Роман"],
    ("cyrillic", "f"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Софья"],
    ("greek", "m"): ["Αλέξης", "Γιάννης", "Κώστας", "Νίκος", "Πέτρος"], ("greek", "f"): ["Άννα", "Ελένη", "Κατερίνα", "Μαρία", "Σοφία"],
    ("arabic", "m"): ["أحمد", "حسن", "خالد", "عمر", "يوسف"], ("arabic", "f"): ["سارة", "فاطمة", "ليلى", "مريم", "نور"],
}
SYLLABLES = {
    "latin": ["ba", "be", "do", "fa", "ga", "ke", "la", "lo", "ma", "mi", "na", "ne", "pa", "ra", "ri", "sa", "so", "ta", "ti", "vo"],
    "cyrillic": ["ба", "ве", "го", "да", "жо", "за", "ка", "ло", "ма", "ни", "по", "ра", "ро", "са", "та", "ти"],
    "greek": ["βα", "γε", "δο", "κα", "λο", "μα", "νι", "πα", "ρα", "σε", "τα", "φι"],
    "arabic": ["با", "دو", "را", "سي", "شا", "طو", "فا", "كا", "لو", "ما", "ني", "ها"],
}
LETTERS = {"latin": "abcdefghijklmnopqrstuvwxyz", "cyrillic": "абвгдежзийклмнопрстуфхцчшщъыьэюя", "greek": "αβγδεζηθικλμνξοπρστυφχψω",
           "arabic": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي", "hebrew": "אבגדהוזחטיכלמנסעפצקרשת"}
#: endings of Cyrillic surnames, by which men and women of one family differ
ENDINGS = re.compile("(?:ов|ев|ёв|ин|ын)(?P<a>а?)$|(?:ск|цк)(?:ий|ой|ая)$")
_NAMES = {name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names}
# a capital and more letters, as in Lopez, O'Brien or D'Angelo, but without the end of Lopez's
_WORD = r"(?<![^\W_])[^\W\d_a-zа-яß-öø-ÿ](?:[^\W\d_]+(?:['’](?!s\b)[^\W\d_]+)?|['’][^\W\d_]+)"
_INITIALS = r"(?:[^\W\d_a-zа-яß-öø-ÿ](?:\. ?| ))*"
_PARTICLE = r"(?:(?:(?:van|von|de|zu)(?: (?:der|den|la|las|los))?|del|da|di|du|dos|bin|ibn|al|el) )?"
# patterns are tried only where a text holds the sign that they can't do without
SIGNED = {
    "@": re.compile(r"(?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"),
    "AKIA": re.compile(r"(?P<key>AKIA[0-9A-Z]{16}\b)"),
}
# a secret's name, ':' or '=', and a value in quotes or of six characters or more; after a blank, calls such as get_token() are none
SECRET_SIGNS = ("pass", "pwd", "token", "secret", "key")
SECRET = re.compile(
    r"(?:pass(?:word|wd|phrase|code)?|pwd|token|secret|(?:api|access|secret|private|auth|encryption)[ _-]?key)"
    r"[\"']?[ \t]*(?::=|[:=])[ \t]*(?:\"(?P<double>[^\"\n]*[^\W_][^\"\n]*)\"|'(?P<single>[^'\n]*[^\W_][^'\n]*)'"
    r"|(?:(?<=[:=])|(?![\w.]+[(\[]))[\"']?(?P<secret>(?=\S{6})\S*[^\W_]))", re.I)
NUMBERS = re.compile(r"[+(\d][\d ./()\u00a0\u202f-]{5,}\d")
_GAP = r"[ .\u00a0\u202f-]"
_ANY_GAP = rf"(?:{_GAP}|/| ?\(|\)[ /-]?| [/-] )"
IBAN = re.compile(r"(?P<iban>[A-Z]{2}(?<!\w[A-Z]{2})\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w))")
IPV6 = re.compile(r"(?P<ipv6>(?<![\w:.])(?=[^\s:]*:[^\s:]*:)[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:]))")
NUMBER = re.compile(
    r"(?P<ip>(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d))"
    r"|(?P<ssn>(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-]))"
    r"|(?P<card>(?<![\w+])\d(?:[ -]?\d){12,18}(?!\w))"
    r"|(?P<phone>(?<![\w+])(?!\d\d?[./-]\d\d?[./-]\d{4}(?!\d))(?:"  # no date
    rf"\+(?:1(?:{_ANY_GAP}?\d){{10}}|[2-9](?:{_ANY_GAP}?\d){{6,14}})"  # international, in any groups
    rf"|(?=\(?\d(?:{_ANY_GAP}?\d){{8}})(?!000|\d{{14}})\(?0\d++(?:{_ANY_GAP}\d{{2,}}+)*+"  # with a leading 0, in any groups
    rf"|(?:[18]{_GAP}?)?\(\d{{3,5}}\){_GAP}?\d{{2,3}}{_GAP}?\d\d{_GAP}?\d\d"  # area code in brackets
    rf"|(?:1{_GAP})?(?:\(\d{{2,4}}\)|\d{{2,4}}){_GAP}\d{{3,4}}{_GAP}\d{{3,4}}"
    rf"|(?:8{_GAP})?\d{{2,4}}{_GAP}\d{{3}}(?:{_GAP}\d\d){{2}}|\d{{3}}(?:{_GAP}\d\d){{3}}"
    r")(?!\w))")
_PERSON = rf"(?P<person>{_INITIALS}{_PARTICLE}{_WORD}(?:(?:-| {_INITIALS}{_PARTICLE}){_WORD})*)"
PERSON = re.compile(rf"(?P<title>{'|'.join(TITLES)})\b\.? {_PERSON}")
INTRODUCED = re.compile(rf"(?P<title>(?i:{'|'.join(INTRODUCTIONS)})) {_PERSON}")
NAME = re.compile(_WORD)


def _draw(key: bytes, *of: object) -> Iterator[int]:
    """An endless stream of bytes that only the key and the given values determine."""
    counter = 0
    while True:
        yield from hmac.digest(key, repr((*of, counter)).encode(), hashlib.sha256)
        counter += 1


@lru_cache(1 << 16)
def script(letter: str) -> str:
    """The script of a letter, as Unicode names it; latin for those without surrogates of their own."""
    name = unicodedata.name(letter, "").partition(" ")[0].lower()
    return name if name in LETTERS else "latin"


def _like(text: str, stream: Iterator[int]) -> str:
    """Random characters of the same form; whatever is neither digit nor letter stays."""
    out = []
    for c in text:
        if c.isdigit():
            out.append(str(next(stream) % 10))
        elif c.isalpha():
            letters = LETTERS[script(c)]
            letter = letters[next(stream) % len(letters)]
            out.append(letter.upper() if c.isupper() else letter)
        else:
            out.append(c)
    return "".join(out)


def _iban_rest(iban: str) -> int:
    """What is left of an account number, its country moved to the end, modulo 97; 1 if it is valid."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


def _luhn(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10


def canonical(kind: str, text: str) -> str:
    """The form in which all spellings of one entity agree."""
    if kind in ("card", "phone", "ssn"):
        return "".join(filter(str.isdigit, text))
    if kind == "iban":
        return text.replace(" ", "")
    if kind == "ipv6":
        return ipaddress.IPv6Address(text).compressed
    return text.lower() if kind in ("email", "m", "f", "surname") else text


def surrogate(key: bytes, kind: str, entity: str, attempt: int = 0) -> str:
    """The replacement of a canonical entity at the given attempt, in canonical form."""
    stream = _draw(key, kind, entity, attempt)
    if kind == "email":
        name, _, domain = entity.partition("@")
        host, dot, top = domain.rpartition(".")
        return f"{_like(name, stream)}@{_like(host, _draw(key, 'domain', host))}{dot}{top}"
    if kind == "ip":
        return ".".join(str(1 + next(stream) % 254) for _ in range(4))
    if kind == "card":
        drawn = entity[0] + _like(entity[1:-1], stream)
        check = (_luhn(entity) - _luhn(drawn + "0")) % 10  # as valid, or as far from valid, as the original
        return drawn + str(check)
    if kind == "phone":  # country and area code keep their length, the leading digits stay
        return entity[:1] + _like(entity[1:], stream)
    if kind == "ssn":  # of the ranges that are given out
        return f"{1 + (next(stream) * 256 + next(stream)) % 665:03}{1 + next(stream) % 99:02}{1 + (next(stream) * 256 + next(stream)) % 9999:04}"
    if kind == "iban":  # a valid one of the same country
        drawn = f"{entity[:2]}00{_like(entity[4:], stream).upper()}"
        return f"{drawn[:2]}{98 - _iban_rest(drawn):02}{drawn[4:]}"
    if kind == "ipv6":
        return ipaddress.IPv6Address(bytes(next(stream) for _ in range(16))).compressed
    if kind == "key":
        return "AKIA" + "".join("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"[next(stream) % 32] for _ in entity[4:])
    if kind in ("m", "f"):
        names = GIVEN_NAMES.get((script(entity[0]), kind)) or GIVEN_NAMES["latin", kind]
        # more given names than the list has get a second part
        second = "" if attempt == 0 else "-" + surrogate(key, "surname", entity, attempt)
        return names[next(stream) % len(names)].lower() + second
    if kind == "surname":
        parts = SYLLABLES.get(script(entity[0])) or SYLLABLES["latin"]
        ending = ENDINGS.search(entity)
        if ending and ending["a"]:  # a woman's name is drawn as that of the men of her family
            return surrogate(key, kind, entity[:-1], attempt) + "а"
        return "".join(parts[next(stream) % len(parts)] for _ in range(3 + attempt // 4)) + (ending[0] if ending else "")
    # short secrets have few others of their form, so that later attempts are longer
    return _like(entity + "a" * (attempt // 4), stream)


def _poured(kind: str, original: str, new: str) -> str:
    """The surrogate's digits in the punctuation of the original, or its letters in the case of a name."""
    if kind in ("m", "f", "surname"):
        return new.upper() if original.isupper() else new.title()
    if kind == "iban":
        signs = iter(new)
        return "".join(c if c == " " else next(signs) for c in original)
    if kind not in ("card", "phone", "ssn"):
        return new
    digits = iter(new)
    return "".join(next(digits) if c.isdigit() else c for c in original)


def _is_address(text: str) -> bool:
    try:
        # neither :: nor ::1, which are nobody's, nor a name in a program such as a::b
        return ipaddress.IPv6Address(text).packed[:15] != bytes(15) and any(map(str.isdigit, text))
    except ValueError:
        return False


def _matches(text: str) -> Iterator[re.Match]:
    for sign, pattern in SIGNED.items():
        if sign in text:
            yield from pattern.finditer(text)
    lower = text.lower()
    if any(sign in lower for sign in SECRET_SIGNS):
        yield from SECRET.finditer(text)
    for numbers in NUMBERS.finditer(text):
        yield from NUMBER.finditer(text, numbers.start(), numbers.end() + 1)  # with the character that may rule a number out
    yield from (m for m in IBAN.finditer(text) if _iban_rest(m.group().replace(" ", "")) == 1)
    if "::" in text or text.count(":") > 6:
        yield from (m for m in IPV6.finditer(text) if _is_address(m.group()))
    yield from PERSON.finditer(text)
    if any(words.lower() in lower for words in INTRODUCTIONS):
        yield from INTRODUCED.finditer(text)


def _name_parts(match: re.Match) -> Iterator[tuple[str, str]]:
    """(part in lower case, kind) of a name after a title; initials and particles are left out."""
    person = match.group("person")
    # the pattern doesn't know the small letters of every alphabet
    parts = list(takewhile(lambda part: not part.group()[0].islower(), NAME.finditer(person)))
    for part in parts:
        word = part.group()
        first = " " not in person[parts[0].start():part.start()]
        given = word in _NAMES or first and " " in person[part.end():parts[-1].end()]
        gender = _NAMES.get(word) or TITLES.get(match.group("title")) or ("f" if word[-1] in "aаяαة" else "m")
        yield word.lower(), gender if given else "surname"


def entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every entity in order.

    The parts of a person's name are entities of their own. Where one follows a
    title, all its other mentions in the text count as well.
    """
    found, names = [], {}
    for match in _matches(text):
        kind = match.lastgroup
        if kind != "person":
            found.append((*match.span(kind), "secret" if kind in ("double", "single") else kind))
            continue
        for part, kind in _name_parts(match):
            names.setdefault(part, kind)
    if names:
        found += [(m.start(), m.end(), names[m.group().lower()]) for m in NAME.finditer(text) if m.group().lower() in names]
    apart, last = [], 0
    # digits and names inside an address or secret are no entity of their own
    for one in sorted(found, key=lambda one: (one[0], -one[1])):
        if one[0] >= last:
            apart.append(one)
            last = one[1]
    return apart


def _distinct_surrogates(found: DataFrame, key: bytes, scratch: Scratch) -> DataFrame:
    """(kind, entity, surrogate, attempt): a surrogate of its own for every entity."""
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind, entity, attempt = (batch.column(c).to_pylist() for c in ("kind", "entity", "attempt"))
            drawn = [surrogate(key, *x) for x in zip(kind, entity, attempt)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("kind", "entity")), pa.array(drawn, pa.string()),
                                              batch.column("attempt")], names=["kind", "entity", "surrogate", "attempt"])

    schema = "kind string, entity string, surrogate string, attempt int"
    known = scratch.keep(found.select("kind", "entity").distinct())
    real = known.select("kind", F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
    drawn = scratch.keep(known.withColumn("attempt", F.lit(0)).mapInArrow(draw, schema))
    while True:
        # whoever has held a surrogate longest keeps it
        first = W.partitionBy("kind", "surrogate").orderBy("attempt", "entity")
        judged = (drawn.withColumn("turn", F.row_number().over(first)).join(real, ["kind", "surrogate"], "left")
                  .withColumn("again", (F.col("turn") > 1) | F.col("real").isNotNull()))
        again = scratch.keep(judged.filter("again").select("kind", "entity", (F.col("attempt") + 1).alias("attempt")))
        if again.isEmpty():
            return drawn
        stay = judged.filter("NOT again").select("kind", "entity", "surrogate", "attempt")
        drawn = scratch.keep(stay.union(again.mapInArrow(draw, schema)))


def replace_personal_data(docs: DataFrame, key: bytes, text_col: str = "text", to: str = "safe_text") -> DataFrame:
    """``docs`` with each whole text in a new column ``to``, its personal data replaced, and n_replaced.

    A null text stays null, an empty one empty, both with n_replaced 0. Equal
    texts get equal results. Columns named ``to`` or n_replaced are replaced; all
    others stay as they are.
    """
    scratch = Scratch(docs.sparkSession, "surrogates")
    rows = packed(docs, text_col).withColumn("text_key", F.xxhash64("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, kind, canonical(kind, text[a:b])) for k, text in
                    zip(batch.column("text_key").to_pylist(), batch.column("text").to_pylist())
                    for a, b, kind in entities(text)]
            columns = zip(*sorted(set(rows))) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()))],
                                             names=["text_key", "kind", "entity"])

    found = scratch.keep(rows.select("text_key", "text").filter("text IS NOT NULL").mapInArrow(find, "text_key long, kind string, entity string"))
    # first draws are made anew where they are needed; only later ones have to reach their texts
    later = _distinct_surrogates(found, key, scratch).filter("attempt > 0")
    per_text = scratch.keep(found.distinct().join(later, ["kind", "entity"]).groupBy("text_key")
                            .agg(F.collect_list(F.struct("kind", "entity", "surrogate")).alias("later")))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made, counts = [], []
            for text, later in zip(batch.column("text").to_pylist(), batch.column("later").to_pylist()):
                known = {(x["kind"], x["entity"]): x["surrogate"] for x in later or ()}
                parts, last, n = [], 0, 0
                for a, b, kind in entities(text or ""):
                    entity = canonical(kind, text[a:b])
                    new = known.get((kind, entity)) or surrogate(key, kind, entity)
                    parts += [text[last:a], _poured(kind, text[a:b], new)]
                    last, n = b, n + 1
                made.append(None if text is None else "".join(parts) + text[last:])
                counts.append(n)
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(made, pa.string()), pa.array(counts, pa.int64())],
                                             names=[*kept, "safe", "n_replaced"])

    kept = ["row"] if to == text_col else ["text", "row"]
    schema = rows.select(*kept, F.lit(None).cast("string").alias("safe"), F.lit(None).cast("long").alias("n_replaced")).schema
    made = rows.join(per_text, "text_key", "left").drop("text_key").mapInArrow(replace, schema)
    return unpacked(made, docs, text_col, {to: "safe", "n_replaced": "n_replaced"})

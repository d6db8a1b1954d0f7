"""Personal data in texts: plain forms by pattern, disguised ones by undoing the disguise.

Small transducers rewrite a text and keep, for every character they put out, the
source characters it stands for. They turn look-alike letters and digits into
ASCII, spelled digits into digits, and "at"/"dot" disguises into signs. What the
patterns then find is mapped back to the places in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelbill.llm.common import free_worker_memory

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile("[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # From each @ outwards: long runs of letters are then read once, not once a letter.
    free, at = 0, text.find("@")
    while at >= 0:
        if found := _DOMAIN.match(text, at):
            local = _LOCAL.match(text[free:at][::-1]).end()
            if local:
                yield at - local, found.end()
                free = found.end()
        at = text.find("@", max(at + 1, free))


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Undisguised personal data as (kind, start, end), by kind and start.

    Matches of a kind don't overlap. IP parts are at most 255, cards have 16 to 19
    digits and a valid check digit, phone numbers 8 to 15 digits after the plus.
    """
    spans = [("email", *span) for span in _emails(text)]
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            spans.append(("ip", *found.span()))
    for found in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", found[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *found.span()))
    for found in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_NO_DIGIT.sub("", found[0])) <= 15:
            spans.append(("phone", *found.span()))
    return spans


# Letters of other scripts that look like ASCII ones, in pairs, and full-width forms.
_LOOKALIKES = dict(
    zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТУХІЈЅαοινρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhqwABEKMHOPCTYXIJSaoivpABEZHIKMNOPTYX", strict=True)
) | {chr(0xFEE0 + c): chr(c) for c in range(33, 127)}
# Spelled digits in English, German, French and Spanish.
_DIGITS = {
    word: str(digit)
    for digit, words in enumerate((
        "zero oh null zéro cero", "one eins un une uno una", "two zwei zwo deux dos", "three drei trois tres",
        "four vier quatre cuatro", "five fünf fuenf cinq cinco", "six sechs seis", "seven sieben sept siete",
        "eight acht huit ocho", "nine neun neuf nueve",
    ))
    for word in words.split()
}

_DIGIT_WORD = "(?:" + "|".join(_DIGITS) + ")"
_SPELLED = re.compile(rf"\b(?:(?:plus|más|mas)[ -]+)?{_DIGIT_WORD}(?:[ -]+{_DIGIT_WORD})+\b", re.I)
_WORD = re.compile(r"\w+")
_AT, _DOT = "at|ät|arobase|arobas|arroba", "dot|punkt|point|punto"
_OPEN, _SHUT = r"\s{0,3}[\[({<]\s{0,3}", r"\s{0,3}[\])}>]\s{0,3}"
_BRACKETED = re.compile(rf"{_OPEN}(?:({_AT}|@)|(?:{_DOT}|\.)){_SHUT}", re.I)
# Bare words count only in an address with another sign: "name at host dot com".
_ANY_AT = rf"(?:{_OPEN}(?:{_AT}|@){_SHUT}| (?:{_AT}) |@)"
_ANY_DOT = rf"(?:{_OPEN}(?:{_DOT}|\.){_SHUT}| (?:{_DOT}) |\.)"
_ADDRESS = re.compile(rf"(?<=[a-z0-9])({_ANY_AT})[a-z0-9-]+((?:{_ANY_DOT}[a-z0-9-]+)+)", re.I)
_BARE = re.compile(rf" (?:({_AT})|(?:{_DOT})) ", re.I)
_HIDDEN_DOT = re.compile(rf"{_OPEN}(?:{_DOT}|\.){_SHUT}| (?:{_DOT}) ", re.I)

_DISGUISED = re.compile(
    rf"[{re.escape(''.join(_LOOKALIKES))}]|[\[({{<]\s{{0,3}}(?:{_AT}|{_DOT}|@|\.)\s{{0,3}}[\])}}>]| (?:{_DOT}) |\b{_DIGIT_WORD}[ -]+{_DIGIT_WORD}[ -]", re.I
)

Edit = tuple[int, int, str]


def _lookalikes(text: str) -> Iterator[Edit]:
    for i, c in enumerate(text):
        if c in _LOOKALIKES:
            yield i, i + 1, _LOOKALIKES[c]


def _spelled_digits(text: str) -> Iterator[Edit]:
    for run in _SPELLED.finditer(text):
        end = run.start()
        for word in _WORD.finditer(text, *run.span()):
            yield end, word.end(), _DIGITS.get(word[0].lower(), "+")
            end = word.end()


def _signs(text: str) -> Iterator[Edit]:
    edits = {found.span(): "@" if found[1] else "." for found in _BRACKETED.finditer(text)}
    for run in _ADDRESS.finditer(text):
        first = _HIDDEN_DOT.search(run[2])
        # "look at mail.org" is no address, nor is "at this point in"; a plain address ends where it ends.
        if not first or (run[1] == "@" and run[2][0] == ".") or (run[1].lower() == " at " and first[0].lower() == " point "):
            continue
        edits |= {found.span(): "@" if found[1] else "." for found in _BARE.finditer(text, run.start(), run.end())}
    end = 0
    for (start, stop), sign in sorted(edits.items()):
        if start >= end:
            yield start, stop, sign
            end = stop


TRANSDUCERS: tuple[Callable[[str], Iterator[Edit]], ...] = (_lookalikes, _spelled_digits, _signs)


def undisguise(text: str) -> tuple[str, list[int], list[int]]:
    """The text after all transducers, with each character's source start and end."""
    starts, ends = list(range(len(text))), list(range(1, len(text) + 1))
    for transduce in TRANSDUCERS:
        out, new_starts, new_ends, at = [], [], [], 0
        for start, stop, sign in transduce(text):
            out += text[at:start], sign
            new_starts += starts[at:start]
            new_ends += ends[at:start]
            new_starts.append(starts[start])
            new_ends.append(ends[stop - 1])
            at = stop
        if at:
            text = "".join([*out, text[at:]])
            starts, ends = new_starts + starts[at:], new_ends + ends[at:]
    return text, starts, ends


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans with the disguised ones added, by kind and start."""
    text = text or ""
    plain = plain_spans(text)
    if not _DISGUISED.search(text):
        return plain, plain
    clear, starts, ends = undisguise(text)
    found = {(kind, starts[a], ends[b - 1]) for kind, a, b in plain_spans(clear)}
    extra = {s for s in found if not any(p[0] == s[0] and p[1] <= s[1] and s[2] <= p[2] for p in plain)}
    return plain, sorted({*plain, *extra}, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each stretch of overlapping spans replaced by its kind, as ``<EMAIL>``."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += text[at:start], f"<{kind.upper()}>"
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``plain_spans`` and ``spans`` to each document: lists of kind, start and
    end in code points. They replace columns of the same names. A null or empty
    text has none; every row is judged on its own."""
    kind = "array<struct<kind:string,start:int,end:int>>"
    given = documents.drop("plain_spans", "spans")
    found = given.withColumns({"plain_spans": F.array().cast(kind), "spans": F.array().cast(kind)})
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker_memory()
        for batch in batches:
            names = batch.schema.names
            pairs = [find_spans(text.as_py()) for text in batch.column(names.index("text"))]
            lists = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in pair[i]] for pair in pairs], arrow) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *lists], names=names)

    return found.mapInArrow(search, found.schema)


def redact(documents: DataFrame) -> DataFrame:
    """The documents with all personal data in their text replaced by its kind.

    Every row and column stays; texts without personal data, null ones among
    them, are unchanged.
    """

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker_memory()
        for batch in batches:
            place = batch.schema.names.index("text")
            texts = []
            for value in batch.column(place):
                text = value.as_py()
                spans = find_spans(text)[1]
                texts.append(redacted(text, spans) if spans else text)
            columns = [pa.array(texts, pa.string()) if i == place else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return documents.mapInArrow(clean, documents.schema)

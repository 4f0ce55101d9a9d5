"""Personal data in texts, also where it is written to be overlooked.

Email addresses, IP addresses, payment card numbers and phone numbers are found by their
written form. A second look reads the text through a transducer that undoes disguises:
letters of other scripts that look like Latin ones, digits spelled out, invisible
characters, ``(at)`` and ``(dot)``. The transducer remembers which characters of the source
each piece of its output stands for, so whatever is found there has its place in the source.

All patterns read a text in one pass, in time proportional to its length.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlab.sources.tables import scan_parquet, table_path

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and the look-behinds keep a failed attempt from being repeated at every later character.
_LOCAL = r"[A-Za-z0-9._%+-]"
_ADDRESS = _LOCAL + r"++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL_HERE = re.compile(_ADDRESS)
_EMAIL_NEXT = re.compile(f"(?<!{_LOCAL}){_ADDRESS}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")


class Found(NamedTuple):
    """An identifier at characters ``start`` to ``stop`` (exclusive) of a text."""

    kind: str
    start: int
    stop: int


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while text.find("@", at) >= 0:
        # Right behind an address the next may begin in the middle of a run of letters.
        match = _EMAIL_HERE.match(text, at) if at else None
        match = match or _EMAIL_NEXT.search(text, at)
        if match is None:
            return
        yield match.span()
        at = match.end()


def _is_ip(match: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.split("."))


def _is_card(match: str) -> bool:
    """16 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = _NOT_DIGIT.sub("", match)
    if not 16 <= len(digits) <= 19:
        return False
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_NOT_DIGIT.sub("", match)) <= 15


def plain_identifiers(text: str) -> list[Found]:
    """Identifiers in their usual form, by kind and place; those of one kind do not overlap."""
    found = [Found("email", *span) for span in _emails(text)]
    for kind, pattern, valid in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        found += [Found(kind, *m.span()) for m in pattern.finditer(text) if valid(m.group())]
    return found


# -- disguises ---------------------------------------------------------------------

#: Cyrillic and Greek letters that look like the Latin letter below them.
_LOOKALIKES = (
    "авеікмнорстухцѕјԁԛԝАВЕІКМНОРСТУХЅЈαεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "abeikmhopctyxusjdqwABEIKMHOPCTYXSJaeiknoptuxABEZHIKMNOPTYX",
)
_DIGITS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
_STYLED_BLOCKS = ((0x660, 0x670), (0x6F0, 0x6FA), (0x966, 0x970), (0x2070, 0x2190), (0x2460, 0x2500), (0xFE50, 0xFFF0), (0x1D400, 0x1D800))
_FOREIGN = re.compile("[\u0370-\u052f" + "".join(f"{chr(a)}-{chr(b - 1)}" for a, b in _STYLED_BLOCKS) + "]")
_INVISIBLE = re.compile("[\u00ad\u180e\u200b-\u200f\u2060-\u2064\ufeff]+")
# Each pattern begins with a character or a small set of them, which lets a text be searched quickly.
_BRACKETED = re.compile(r"[\[({<]\s*+(?:(?P<at>[Aa][Tt]|@)|[Dd][Oo][Tt]|\.)\s*+[\])}>]")
_SPOKEN_AT = re.compile(r"\s[Aa][Tt]\s++(?=[A-Za-z0-9-]++(?:\s++[Dd][Oo][Tt]\s++[A-Za-z0-9-]++)++)")
_SPOKEN_DOT = re.compile(r"\s[Dd][Oo][Tt]\s++(?=\w)")
_SPELLED = re.compile("|".join(_DIGITS), re.IGNORECASE)
_SPELLED_RUN = re.compile(rf"\b(?:{_SPELLED.pattern})(?:[\s-]++(?:{_SPELLED.pattern})\b){{2,}}", re.IGNORECASE)
_PLUS = re.compile(rf"[Pp]lus\s++(?=[0-9]|(?i:{_SPELLED.pattern})\b)")
_LETTER = re.compile(r"[0-9][OoIl](?=[0-9])")


@lru_cache(maxsize=1)
def _lookalikes() -> dict[int, str]:
    """Characters that look like one ASCII letter, digit or sign, such as wide, styled and foreign forms."""
    table = dict(zip(map(ord, _LOOKALIKES[0]), _LOOKALIKES[1]))
    for first, end in _STYLED_BLOCKS:
        for code in range(first, end):
            plain = unicodedata.normalize("NFKC", chr(code))
            digit = unicodedata.digit(chr(code), None)
            plain = plain if digit is None else str(digit)
            if len(plain) == 1 and plain.isascii():
                table[code] = plain
    return table


def _disguises(text: str) -> list[tuple[int, int, str]]:
    """Places of ``text`` and what stands there in truth, in order and without overlaps."""
    found = [(*m.span(), "") for m in _INVISIBLE.finditer(text)] if not text.isascii() else []
    signs = [(*m.span(), "@" if m["at"] else ".") for m in _BRACKETED.finditer(text)]
    lower = text.lower()
    if "dot" in lower:
        signs += [(*m.span(), "@") for m in _SPOKEN_AT.finditer(text)]
        signs += [(*m.span(), ".") for m in _SPOKEN_DOT.finditer(text)]
    for start, stop, sign in signs:  # with the space around them
        while start > 0 and text[start - 1].isspace():
            start -= 1
        while stop < len(text) and text[stop].isspace():
            stop += 1
        found.append((start, stop, sign))
    if "plus" in lower:
        found += [(*m.span(), "+") for m in _PLUS.finditer(text) if not text[max(m.start() - 1, 0) : m.start()].isalnum()]
    if sum(map(lower.count, _DIGITS)) > 2:
        for run in _SPELLED_RUN.finditer(text):
            end = run.start()
            for word in _SPELLED.finditer(text, *run.span()):
                found += [(end, word.start(), ""), (*word.span(), str(_DIGITS.index(word.group().lower())))]
                end = word.end()
    found += [(m.start() + 1, m.end(), "0" if m.group()[1] in "Oo" else "1") for m in _LETTER.finditer(text)]
    found.sort()
    apart, at = [], 0
    for disguise in found:
        if disguise[0] >= at:
            apart.append(disguise)
            at = disguise[1]
    return apart


def undisguised(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and where pieces of it begin: there and in the source.

    Piece ``k`` begins at character ``there[k]`` of the result and ``source[k]`` of ``text``. A
    piece is either copied character by character or stands for all it replaces.
    """
    if not text.isascii() and _FOREIGN.search(text):
        text = text.translate(_lookalikes())
    pieces, there, source, at, length = [], [0], [0], 0, 0
    for start, stop, sign in [*_disguises(text), (len(text), len(text), "")]:
        for piece, end in ((text[at:start], start), (sign, stop)):
            pieces.append(piece)
            length, at = length + len(piece), end
            there.append(length)
            source.append(at)
    return "".join(pieces), there, source


def disguised_identifiers(text: str, plain: list[Found]) -> list[Found]:
    """Identifiers that show only without disguises and are not part of one in ``plain``."""
    clear, there, source = undisguised(text)
    if clear == text:
        return []

    def in_source(position: int, end: int) -> int:
        """Where a character of ``clear`` begins (``end`` 0) or ends (1) in ``text``."""
        k = bisect_right(there, position) - 1
        copied = there[k + 1] - there[k] == source[k + 1] - source[k]
        return source[k] + position - there[k] + end if copied else source[k + end]

    known: dict[str, list[Found]] = {kind: [f for f in plain if f.kind == kind] for kind in KINDS}
    found = []
    for kind, start, stop in plain_identifiers(clear):
        here = Found(kind, in_source(start, 0), in_source(stop - 1, 1))
        before = bisect_right(known[kind], here.start, key=lambda f: f.start) - 1
        if before < 0 or known[kind][before].stop < here.stop:
            found.append(here)
    return found


def identifiers(text: str | None) -> tuple[list[Found], list[Found]]:
    """The plain and the disguised identifiers of a text; null has none."""
    plain = plain_identifiers(text or "")
    return plain, disguised_identifiers(text or "", plain)


# -- tables ------------------------------------------------------------------------

_SPANS = "array<struct<kind:string,start:int,stop:int,disguised:boolean>>"


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("disguised", pa.bool_())]))
    for batch in batches:
        rows = []
        for text in batch.column(1):
            plain, disguised = identifiers(text.as_py())
            spans = [(*f, False) for f in plain] + [(*f, True) for f in disguised]
            spans.sort(key=lambda f: (KINDS.index(f[0]), f[1]))
            rows.append([dict(zip(("kind", "start", "stop", "disguised"), f)) for f in spans])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` for every row: what was found, by kind and place in the text.

    Places count characters (code points), ``stop`` exclusive; ``disguised`` spans were found only
    without disguises. Null and empty texts have none. Repeated rows give repeated results, a
    null id stays null, other columns are not read, and an empty table gives no rows.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        _found, f"doc_id long, spans {_SPANS}"
    )


def redact(text: str | None) -> str | None:
    """The text with every identifier replaced by its kind, such as ``[email]``."""
    if text is None:
        return None
    pieces, at = [], 0
    for found in sorted((f for part in identifiers(text) for f in part), key=lambda f: (f.start, -f.stop)):
        if found.start >= at:
            pieces += [text[at : found.start], f"[{found.kind}]"]
        at = max(at, found.stop)
    return "".join([*pieces, text[at:]])


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of the whole ``documents`` table: counts per kind and the places as text."""
    found = personal_data(scan_parquet(spark, table_path(base_dir, "documents")))

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: ~s["disguised"])
    return found.select("doc_id", *map(count, KINDS), F.sha2(places(plain), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))

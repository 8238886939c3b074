"""Find personal data in text, plain or disguised, and mask it.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found
in the text as it is.  Disguised ones are found after a chain of rewriting
steps: look-alike letters and digits become ASCII, invisible characters go,
spelled-out digits become digits, and "at"/"dot" disguises become "@" and ".".
Every step keeps, for each character it writes, the source range it came from,
so an identifier found in the rewritten text is reported by its place in the
original text.  Offsets count code points; ends are exclusive.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from widewright.llm.batches import all_columns, map_texts
from widewright.session import table_path

KINDS = ("email", "ip", "card", "phone")
SPANS = ArrayType(StructType([
    StructField("kind", StringType()),
    StructField("start", IntegerType()),
    StructField("end", IntegerType()),
    StructField("disguised", BooleanType()),
]))
_SPANS_ARROW = pa.list_(pa.struct([
    ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_()),
]))


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool = False


# Possessive repeats keep the search linear on long runs of letters or digits.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn checksum."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly: per kind, leftmost and non-overlapping, in order of kind and start."""
    found = []
    if "@" in text:
        last = 0
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                found.append(Span("email", start, m.end()))
                last = m.end()
    for m in _DOTTED.finditer(text):
        numbers, at = m[0].split("."), m.start()
        for i in range(0, len(numbers) - 3, 4):
            four = numbers[i:i + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in four):
                found.append(Span("ip", at, end))
            at = end + 1
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(Span("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append(Span("phone", *m.span()))
    return found


# Cyrillic and Greek letters, each above the Latin letter that it looks like.
_LOOK_ALIKE = (
    "аеорсухіјѕԁАВЕКМНОРСТХοανΟΑ",
    "aeopcyxijsdABEKMHOPCTXoavOA",
)


def _ascii_forms() -> dict[int, str]:
    """Look-alikes of ASCII characters: listed letters, other digits, and full-width, circled and mathematical forms."""
    table = dict(zip(map(ord, _LOOK_ALIKE[0]), _LOOK_ALIKE[1], strict=True))
    for code in (*range(0x2100, 0x2150), *range(0x2460, 0x2500), *range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D800)):
        form = unicodedata.normalize("NFKC", chr(code))
        if len(form) == 1 and form.isascii():
            table[code] = form
    # The digits of all scripts, by their Unicode values.
    return table | {code: str(unicodedata.decimal(chr(code))) for code in range(0x600, 0x1FC00) if chr(code).isdecimal()}


_ASCII_FORM = _ascii_forms()

# Digits 0 to 9 in English, German, French and Spanish; "oh" is an English zero.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT = {name: str(i) for names in _DIGIT_NAMES for i, name in enumerate(names.split())} | {"oh": "0"}
_SIGN = {"plus": "+", "más": "+"}
_NAMES = "|".join(sorted(_DIGIT, key=len, reverse=True))
_SPELLED = re.compile(
    rf"\b(?:(?:plus|más)[ ,-]{{1,3}})?(?:{_NAMES}|[0-9])(?:[ ,.-]{{1,3}}(?:{_NAMES}|[0-9])){{6,}}\b", re.I
)
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]|[ ,.-]+")

# Top-level domains that may make "name at host.tld" an address even when the dot is written plainly.
_TOP_LEVEL = "com|org|net|edu|gov|info|io|de|fr|es|uk|eu"
_OPEN, _CLOSE = r"\s{0,3}[\[({<]\s{0,3}", r"\s{0,3}[\])}>]\s{0,3}"
_BRACKETED_AT = re.compile(rf"{_OPEN}(?:at|@|arroba){_CLOSE}", re.I)
_BRACKETED_DOT = re.compile(rf"{_OPEN}(?:dot|punkt|point|punto|\.){_CLOSE}", re.I)
_DOT = r"\s{1,3}(?:dot|punkt|punto)\s{1,3}"
_AT = r"(?<=[a-z0-9])\s{1,3}(?:at|arroba)\s{1,3}"
_SPOKEN_AT = re.compile(rf"{_AT}(?=[a-z0-9-]{{1,63}}(?:(?:\.|{_DOT})[a-z0-9-]{{1,63}}){{0,4}}{_DOT}[a-z]{{2,8}}\b)", re.I)
# With plain dots the words may just name a place on the web, unless those before them speak of mail.
_PERHAPS_AT = re.compile(rf"{_AT}(?=[a-z0-9-]{{1,63}}(?:\.[a-z0-9-]{{1,63}}){{0,4}}\.(?:{_TOP_LEVEL})\b)", re.I)
_MAIL_CUE = re.compile(r"\b(?:e-?mails?|mail|contact|correo|courriel|write to|schreib\w*)\b[^.!?]{0,40}$", re.I)
_SPOKEN_DOT = re.compile(_DOT, re.I)
_LABELS = rf"[a-z0-9_%+-]{{1,63}}(?:(?:\.|{_DOT})[a-z0-9_%+-]{{1,63}}){{0,4}}"
_ADDRESS = re.compile(rf"\b{_LABELS}@{_LABELS}|\b[0-9]{{1,3}}(?:(?:\.|{_DOT})[0-9]{{1,3}}){{3}}\b", re.I)
_INVISIBLE = "­​‌‍⁠﻿"
_DISGUISED = re.compile("[" + "".join(map(chr, _ASCII_FORM)) + _INVISIBLE + "]")

# What a text must hold to have plain or disguised identifiers, for Arrow's linear-time search over whole batches.
MAY_BE_PLAIN = "[0-9@]"
MAY_BE_DISGUISED = _DISGUISED.pattern + "|(?i:" + "|".join((
    rf"(?:{_NAMES}|[0-9])(?:[ ,.-]{{1,3}}(?:{_NAMES}|[0-9])){{6}}",
    r"[\[({<]\s*(?:at|@|arroba|dot|punkt|point|punto|\.)\s*[\])}>]",
    r"\s(?:dot|punkt|punto)\s",
    rf"\s(?:at|arroba)\s+[a-z0-9.-]+\.(?:{_TOP_LEVEL})\b",
)) + ")"


class Aligned:
    """A rewritten text with the source range of each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self.starts = np.arange(len(text), dtype=np.int32)
        self.ends = self.starts + 1

    def rewrite(self, edits: Iterable[tuple[int, int, str]]) -> None:
        """Replace the given ranges, in order; each written character stands for its whole range."""
        texts, starts, ends, done = [], [], [], 0
        for a, b, new in edits:
            source = (self.starts[a], self.ends[b - 1])
            texts += [self.text[done:a], new]
            starts += [self.starts[done:a], np.full(len(new), source[0], np.int32)]
            ends += [self.ends[done:a], np.full(len(new), source[1], np.int32)]
            done = b
        if texts:
            self.text = "".join([*texts, self.text[done:]])
            self.starts = np.concatenate([*starts, self.starts[done:]])
            self.ends = np.concatenate([*ends, self.ends[done:]])


def _spelled_digits(text: str):
    for run in _SPELLED.finditer(text):
        if run[0].replace(" ", "").replace("-", "").isdigit():
            continue
        for m in _TOKEN.finditer(text, *run.span()):
            word = m[0].lower()
            if not word.isdigit():
                yield m.start(), m.end(), _DIGIT.get(word, _SIGN.get(word, ""))


def undisguise(text: str) -> Aligned:
    """The text with disguises undone, aligned with the original."""
    out = Aligned(text)
    out.rewrite((m.start(), m.end(), _ASCII_FORM.get(ord(m[0]), "")) for m in _DISGUISED.finditer(text))
    out.rewrite(_spelled_digits(out.text))
    for pattern, new in ((_BRACKETED_AT, "@"), (_BRACKETED_DOT, "."), (_SPOKEN_AT, "@")):
        out.rewrite([(m.start(), m.end(), new) for m in pattern.finditer(out.text)])
    out.rewrite([
        (m.start(), m.end(), "@") for m in _PERHAPS_AT.finditer(out.text) if _MAIL_CUE.search(out.text[max(0, m.start() - 60):m.start()])
    ])
    # " dot " is a full stop only within an address: beside an at sign, or between numbers.
    out.rewrite([
        (m.start(), m.end(), ".")
        for address in _ADDRESS.finditer(out.text) for m in _SPOKEN_DOT.finditer(out.text, *address.span())
    ])
    return out


def find_spans(text: str, disguised: bool = True) -> list[Span]:
    """All identifiers of a text: the plain ones, and disguised ones not inside a plain one of their kind."""
    found = plain_spans(text)
    rewritten = undisguise(text) if disguised else None
    if rewritten is None or rewritten.text == text:
        return found
    plain = {kind: [s for s in found if s.kind == kind] for kind in KINDS}
    starts = {kind: [s.start for s in spans] for kind, spans in plain.items()}
    for s in plain_spans(rewritten.text):
        start, end = int(rewritten.starts[s.start]), int(rewritten.ends[s.end - 1])
        # Plain spans of a kind don't overlap, so only the last one that starts no later can hold this one.
        before = bisect_right(starts[s.kind], start)
        if not before or end > plain[s.kind][before - 1].end:
            found.append(Span(s.kind, start, end, True))
    return sorted(found, key=lambda s: (KINDS.index(s.kind), s.start, s.end))


def batch_spans(texts: pa.Array) -> dict[int, tuple[str, list[Span]]]:
    """Text and identifiers of those rows that have any."""
    disguised = pc.match_substring_regex(texts, MAY_BE_DISGUISED)
    either = pc.or_(disguised, pc.match_substring_regex(texts, MAY_BE_PLAIN))
    disguised, found = disguised.to_pylist(), {}
    for i in np.flatnonzero(either.to_numpy(zero_copy_only=False)).tolist():
        text = texts[i].as_py()
        if spans := find_spans(text, disguised[i]):
            found[i] = text, spans
    return found


def find_personal_data(docs: DataFrame, text: str = "text", column: str = "personal_data", keep=None) -> DataFrame:
    """Append the identifiers of each text as an array of (kind, start, end, disguised).

    Spans are sorted by kind (email, ip, card, phone) and start.  A NULL or
    empty text has an empty array; repeated rows are treated alike; a column
    already named ``column`` is replaced.
    """
    def run(texts: pa.Array) -> list[pa.Array]:
        found = batch_spans(texts)
        return [pa.array([[s._asdict() for s in found[i][1]] if i in found else [] for i in range(len(texts))], _SPANS_ARROW)]

    return map_texts(docs, run, [StructField(column, SPANS)], text=text, keep=keep)


def mask(text: str, spans: list[Span]) -> str:
    """The text with the spans replaced by their kind in brackets; overlapping ones become one mark."""
    out, done = [], 0
    for s in sorted(spans, key=lambda s: (s.start, -s.end)):
        if s.start >= done:
            out += [text[done:s.start], f"[{s.kind.upper()}]"]
        done = max(done, s.end)
    return "".join([*out, text[done:]])


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the identifiers in ``text`` by marks such as ``[EMAIL]``; NULL stays NULL, columns keep their order."""
    def run(texts: pa.Array) -> list[pa.Array]:
        found = batch_spans(texts)
        return [pa.array([mask(*found[i]) if i in found else None for i in range(len(texts))], pa.string())]

    masked = map_texts(docs, run, [StructField("__masked", StringType())], text=text)
    return masked.withColumn(text, F.coalesce("__masked", F.col(text))).select(*all_columns(docs))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: plain identifiers by kind, a digest of them, and all spans, disguised ones included."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    spans = F.col("personal_data")
    plain = F.filter(spans, lambda s: ~s["disguised"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return find_personal_data(docs, keep=["doc_id"]).select(
        "doc_id", *counts,
        F.sha2(_written(plain), 256).alias("base_sha256"),
        _written(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: s["disguised"])).cast("long").alias("n_disguised"),
    )

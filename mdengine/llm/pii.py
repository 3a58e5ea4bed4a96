"""Find personal data in texts, disguised forms included, at its exact place.

Plain forms are found first, by patterns over the text as it stands.  Then a
transducer rewrites the disguises of a text: letters and digits of other
scripts that look like ASCII ones, spelled digits, and words or brackets that
stand for ``@`` and ``.``.  It keeps, for each character it writes, the source
span it was read from, so that what the patterns find in the rewritten text
maps back to the original characters.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")

# Each first run of characters is taken whole, which leaves the matches as they
# are and keeps the time in proportion to the text, however long a run gets.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Letters of other scripts that look like an ASCII letter, by that letter.
LOOKALIKES = {
    "a": "аαɑ", "b": "ьƅ", "c": "сϲᴄ", "d": "ԁɗ", "e": "еєҽ", "g": "ɡց", "h": "һհ", "i": "іıιɩ", "j": "јϳ", "k": "кκᴋ",
    "l": "ӏ", "m": "мᴍ", "n": "пոռ", "o": "оοօσᴏ", "p": "рρ", "q": "ԛզ", "r": "гᴦ", "s": "ѕꜱ", "t": "тτᴛ", "u": "υսᴜ",
    "v": "νѵᴠ", "w": "ԝωᴡ", "x": "хχ", "y": "уγყ", "z": "ᴢ",
    "A": "АΑ", "B": "ВΒ", "C": "СϹ", "E": "ЕΕ", "H": "НΗ", "I": "ІΙӀ", "J": "Ј", "K": "КΚ", "M": "МΜ", "N": "Ν",
    "O": "ОΟՕ", "P": "РΡ", "Q": "Ԛ", "S": "ЅՏ", "T": "ТΤ", "W": "Ԝ", "X": "ХΧ", "Y": "ҮΥ", "Z": "Ζ",
}
_ASCII = {char: letter for letter, chars in LOOKALIKES.items() for char in chars}
DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
               "seven": "7", "eight": "8", "nine": "9"}

# Endings of spoken addresses; other words after "dot" are taken for prose.
TOP_DOMAINS = ("com", "org", "net", "edu", "gov", "info", "io", "co", "uk", "de", "fr", "es", "it", "nl", "eu", "ch", "at")
# Words that stand before "at" and a host in prose, as in "find us at example.com".
PROSE = frozenset("""
    are available back be down found here him her hosted info is it live look me more now online out page shop site
    store them there up us visit was website you
""".split())

_DIGIT_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
_DIGIT_RUN = re.compile(rf"(?i)(?<![a-z])(?:{_DIGIT_WORD}|[0-9])(?:[ ,.-]{{1,2}}(?:{_DIGIT_WORD}|[0-9])(?![a-z]))+")
_DIGIT_ITEM = re.compile(rf"(?i){_DIGIT_WORD}|[0-9]|\W+")
_BRACKETED = re.compile(r"(?i) ?[\[({<] ?(at|dot|@|\.) ?[\])}>] ?")
# Like the plain patterns, this takes every run of names whole, with or without an address behind it.
# After an "@", any ending counts.
_USER, _HOST, _POINT = "[A-Za-z0-9._%+-]++", "[A-Za-z0-9-]++", r"(?: dot |\.)"
_SPOKEN_ADDRESS = re.compile(
    rf"(?i)({_USER}(?: dot {_USER})*+)(?:@{_HOST}(?:{_POINT}{_HOST})+"
    rf"|( at ){_HOST}(?:{_POINT}{_HOST})*{_POINT}(?:{'|'.join(TOP_DOMAINS)})(?![A-Za-z0-9-]))?")
_SPOKEN_POINT = re.compile(r"(?i)(?<=[0-9]) dot (?=[0-9])")
_HINT = re.compile(rf"[\[({{<] ?(?:at|dot|@|\.) ?[\])}}>]| dot | at [a-z0-9-]+\.[a-z]|[ ,.-]{_DIGIT_WORD}(?![a-z])")


def _luhn(digits: str) -> bool:
    odd = digits[-1::-2]
    even = ("0246813579"[int(d)] for d in digits[-2::-2])
    return (sum(map(int, odd)) + sum(map(int, even))) % 10 == 0


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """Plain identifiers as ``(kind, start, end)`` by start, then kind; each kind's never overlap."""
    found = []
    if "@" in text:
        found += [("email", *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    if _DIGIT.search(text):
        if "." in text:
            found += [("ip", *m.span()) for m in _IP.finditer(text)
                      if m[1] and all(len(p) <= 3 and int(p) <= 255
                                      for p in (q.lstrip("0") or "0" for q in m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() >= 14 else ""
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text)
                      if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


@cache
def _lookalike(char: str) -> str:
    """The ASCII letter, digit or sign that ``char`` looks like or stands for, else itself; empty if it is invisible."""
    if char in _ASCII:
        return _ASCII[char]
    if unicodedata.category(char) == "Cf":
        return ""
    digit = unicodedata.decimal(char, None)
    plain = unicodedata.normalize("NFKC", char) if digit is None else str(digit)
    return plain if len(plain) == 1 and plain.isascii() and not plain.isspace() else char


class Rewriter:
    """The rewritten text, with the source span of each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self.starts = range(len(text))
        self.ends = range(1, len(text) + 1)

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Write each ``(start, end, new)`` in place of the old characters; each
        new character stands for the whole of what it replaces."""
        if not edits:
            return
        text, starts, ends, at = [], [], [], 0
        for start, end, new in edits:
            text += [self.text[at:start], new]
            starts += [*self.starts[at:start], *[self.starts[start]] * len(new)]
            ends += [*self.ends[at:start], *[self.ends[end - 1]] * len(new)]
            at = end
        self.text = "".join([*text, self.text[at:]])
        self.starts = [*starts, *self.starts[at:]]
        self.ends = [*ends, *self.ends[at:]]

    def source(self, start: int, end: int) -> tuple[int, int]:
        return self.starts[start], self.ends[end - 1]


def _spelled_digits(text: str) -> list[tuple[int, int, str]]:
    """Runs of single digits that hold a spelled one, joined."""
    edits = []
    for run in _DIGIT_RUN.finditer(text):
        if run[0].upper() != run[0].lower():
            for item in _DIGIT_ITEM.finditer(run[0]):
                new = DIGIT_WORDS.get(item[0].lower(), item[0] if item[0].isdigit() else "")
                edits.append((run.start() + item.start(), run.start() + item.end(), new))
    return edits


def _bracketed(text: str) -> list[tuple[int, int, str]]:
    """Signs in brackets: ``@``, and points as the word, which is then read like a spoken one."""
    return [(*m.span(), "@" if m[1].lower() in ("at", "@") else " dot ") for m in _BRACKETED.finditer(text)]


def _at_and_dot(text: str) -> list[tuple[int, int, str]]:
    """Spoken signs in addresses and between numbers."""
    sign = {"at": "@", "dot": "."}
    edits = [(*m.span(), ".") for m in _SPOKEN_POINT.finditer(text)]
    for address in _SPOKEN_ADDRESS.finditer(text):
        if address.end() == address.end(1):
            continue
        if address[2] and address[1].lower() in PROSE and " dot " not in address[0].lower():
            continue
        edits += [(address.start() + m.start(), address.start() + m.end(), sign[m[1].lower()])
                  for m in re.finditer(r"(?i) (at|dot) ", address[0])]
    free, at = [], 0
    for edit in sorted(edits):
        if edit[0] >= at:
            free.append(edit)
            at = edit[1]
    return free


def _adds(span: tuple[str, int, int], plain: dict[str, list[tuple[int, int]]]) -> bool:
    """Whether a span is apart from all plain ones, or covers those of its own kind and more."""
    kind, start, end = span
    for other, spans in plain.items():
        first, last = bisect_right(spans, start, key=lambda s: s[1]), bisect_left(spans, end, key=lambda s: s[0])
        if first < last and (other != kind or spans[first][0] < start or spans[last - 1][1] > end
                             or spans[first] == (start, end)):
            return False
    return True


def find_all(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Plain identifiers, and those that show only once disguises are undone.

    A disguised one overlaps a plain one only to cover it whole, as where a part of the
    name before a plain address is spelled out; all spans are of the source text."""
    plain = find_plain(text)
    strange = {} if text.isascii() else {c: new for c in set(text) if not c.isascii() and (new := _lookalike(c)) != c}
    if not strange and not _HINT.search(text.lower()):
        return plain, []
    new = Rewriter(text)
    hidden_chars = "".join(c for c, to in strange.items() if not to)
    if hidden_chars:
        new.replace([(*m.span(), "") for m in re.finditer(f"[{hidden_chars}]+", text)])
    new.text = new.text.translate(str.maketrans(strange))
    new.replace(_spelled_digits(new.text))
    new.replace(_bracketed(new.text))
    new.replace(_at_and_dot(new.text))
    if new.text == text:
        return plain, []
    by_kind = {kind: [s[1:] for s in plain if s[0] == kind] for kind in KINDS}
    hidden = [(kind, *new.source(start, end)) for kind, start, end in find_plain(new.text)]
    return plain, [span for span in hidden if _adds(span, by_kind)]


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        both = [find_all(text or "") for text in batch.column("_text").to_pylist()]
        columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in pair[i]] for pair in both],
                            pa.list_(span)) for i in (0, 1)]
        kept = batch.select([n for n in batch.schema.names if n != "_text"])
        yield pa.RecordBatch.from_arrays([*kept.columns, *columns],
                                         names=[*kept.schema.names, "plain_spans", "hidden_spans"])


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``plain_spans`` and ``hidden_spans`` to every row.

    Both are arrays of ``kind, start, end`` in code points, end exclusive, by
    start and then by the order of ``KINDS``.  Columns of these names are
    replaced.  A null or empty text has none; repeated rows are each searched;
    an empty table gives no rows.
    """
    spans = "array<struct<kind:string,start:int,end:int>>"
    rows = docs.drop("plain_spans", "hidden_spans", "_text")
    schema = ", ".join([*(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in rows.schema),
                        f"plain_spans {spans}", f"hidden_spans {spans}"])
    return rows.withColumn("_text", F.col(text_col).cast("string")).mapInArrow(_spans, schema)


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with every span replaced by its kind in angle brackets, such as ``<email>``.

    Where spans overlap, the first one's kind stands for all they cover together."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Put its kind in place of all personal data in every text, disguised forms included.

    Other columns and their order stay.  A null or empty text stays as it is, and so do
    texts without personal data; repeated rows are each masked; an empty table stays empty."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts = [text and mask(text, sum(find_all(text), [])) for text in part.column(place).to_pylist()]
                yield part.set_column(place, part.schema.names[place], pa.array(texts, pa.string()))
    return docs.withColumn(text_col, F.col(text_col).cast("string")).mapInArrow(
        run, T.StructType([T.StructField(f.name, T.StringType()) if f.name == text_col else f for f in docs.schema.fields]))

"""Personal data in texts: anchors found in one pass, then expanded by local parsers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of spans, in the order of the output.
KINDS = ("email", "ip", "card", "phone", "account", "login")
#: Words before an account number, a key or a password.
CUES = ("account", "acct", "iban", "passport", "password", "passwd", "api_key", "secret", "token", "konto", "compte", "cuenta")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9+][\x20().0-9+-]*")
# never starts within a run of digits, where it would read the same run again and again
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_VALUE = re.compile(r"""(?:\x20(?:number|no\.?|id))?\x20?[:=#]?\x20?["']?([A-Za-z0-9][A-Za-z0-9_-]{7,})""")
_LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789+":
        found.add_word(digit, "number")
    found.add_word("@", "at")
    found.add_word("://", "scheme")
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            found.add_word(form, "cue")
    found.make_automaton()
    return found


def _passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by kind and start; those of one kind don't overlap."""
    text = text or ""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    mail_end = numbers_end = value_end = 0
    for at, anchor in _anchors().iter(text):
        if anchor == "number":
            if at < numbers_end:
                continue
            numbers_end = _NUMBERS.match(text, at).end()
            for m in _IP.finditer(text, at, numbers_end):
                if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
                    found["ip"].append(m.span())
            for m in _CARD.finditer(text, at, numbers_end):
                if 13 <= len(digits := _digits(m[0])) <= 19 and _passes_luhn(digits):
                    found["card"].append(m.span())
            for m in _PHONE.finditer(text, at, numbers_end):
                if 9 <= len(_digits(m[0])) <= 15:
                    found["phone"].append(m.span())
        elif anchor == "at":
            start = at
            while start > mail_end and text[start - 1] in _LOCAL_PART:
                start -= 1
            if start < at and (domain := _DOMAIN.match(text, at + 1)):
                mail_end = domain.end()
                found["email"].append((start, mail_end))
        elif anchor == "scheme":
            if login := _LOGIN.match(text, at + 1):
                found["login"].append(login.span())
        elif at >= value_end and (value := _VALUE.match(text, at + 1)) and len(_digits(value[1])) >= 4:
            value_end = value.end()
            found["account"].append(value.span(1))
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (kind, start, end), for every whole text.

    Offsets count code points, the end is exclusive.  E-mail addresses, IPv4
    addresses, payment cards and phone numbers are matched leftmost first, each
    kind by itself; candidates that fail their check (range, checksum, number
    of digits) are dropped.  ``account`` spans are values with at least four
    digits after a cue word, ``login`` spans a name and password in a URL.
    Null and empty texts have no spans.  Each input row gives one row.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in personal_spans(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")

"""Personal data in whole texts by anchor expansion.

One Aho-Corasick pass finds anchors: at-signs, plus signs, digits, URL schemes and words that
announce an identifier.  From each anchor a small parser for that kind of data expands to
the exact boundaries and validates what it found.  Text without anchors costs no more than the pass.
Numbers with a space between them are read as one; if that one is no card or phone, the
separate numbers inside it are tried.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.columnar import map_small_batches, slices

#: Base kinds, in the order they are reported, then the kinds that cues and schemes add, then cards and phones
#: that stand directly beside other numbers.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account", "inner_card", "inner_phone")

#: Words before an identifier or secret; matched in lower case, capitalised and in capitals.
CUES = ("account", "api_key", "apikey", "iban", "passport", "password", "passwd", "secret", "ssn", "token")
#: Beginnings of public cloud access key ids, which are 20 capitals and digits long.
KEY_PREFIXES = ("AKIA", "ASIA")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_LOGIN = re.compile(r"://[^\s/@:\"<>]+(?::[^\s/@\"<>]*)?@[^\s/?#\"<>]+")
_ASSIGNED = re.compile(r"[ \t]{0,3}(?:[:=#]|is\b|no\.?|number)?[ \t]{0,3}[\"']?([A-Za-z0-9_+/.-]*[0-9][A-Za-z0-9_+/=-]*)")
#: What may stand between a cue and its value, and how it can begin; its longest word has six letters.
_BETWEEN = re.compile(r"[ \t]{0,3}(?:[:=#]|is\b|no\.?|number)?[ \t]{0,3}[\"']?")
_BETWEEN_STARTS = frozenset(" \t:=#\"'in")
_VALUE = re.compile(r"[A-Za-z0-9_+/.-]*")
_KEY = re.compile(r"(?:%s)[A-Z0-9]{16}(?![A-Za-z0-9])" % "|".join(KEY_PREFIXES))


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    for sign, kind in (("@", "email"), ("+", "phone"), ("://", "login")):
        found.add_word(sign, (kind, len(sign)))
    for cue in CUES:
        for spelling in {cue, cue.capitalize(), cue.upper()}:
            found.add_word(spelling, ("account", len(spelling)))
    for prefix in KEY_PREFIXES:
        found.add_word(prefix, ("key", len(prefix)))
    found.make_automaton()
    return found


def inner_cards(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Every card made of whole groups of digits inside a longer row of numbers.

    Cards are written in groups of four digits or more, only the last may be shorter.  Cards
    that overlap are all given, as any of them can be the real one.
    """
    groups = [match.span() for match in _DIGITS.finditer(text, start, end)]
    for i, (first, _) in enumerate(groups):
        digits = ""
        for low, high in groups[i:]:
            digits += text[low:high]
            if len(digits) > 19:
                break
            if len(digits) >= 13 and passes_luhn(digits):
                yield first, high
            if high - low < 4:
                break


def inner_phone(text: str, start: int, end: int, others: set[int]) -> tuple[int, int] | None:
    """The phone that begins a longer row of numbers, up to the first of ``others`` (where other
    personal data begins) that leaves a whole phone, or else as long as a phone can be."""
    count, longest = 0, None
    for match in _DIGITS.finditer(text, start, end):
        if count >= 9 and match.start() in others:
            break
        count += len(match[0])
        if count > 15:
            break
        if count >= 9:
            longest = start, match.end()
    return longest


class Finder:
    """Finds spans ``(kind, start, end)`` in code points, ends exclusive, by kind and then start."""

    def __init__(self):
        self._anchors = _automaton()

    def __call__(self, text: str | None) -> list[tuple[str, int, int]]:
        if not text:
            return []
        spans: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
        # Where the last match of a kind ended, kept or not: matches of a kind never overlap.
        done = dict.fromkeys((*KINDS, "key"), 0)
        # Matches with too many digits for one card or phone, or with a wrong check digit.
        rows: dict[str, list[tuple[int, int]]] = {"card": [], "phone": []}
        # Up to here no value can begin, as the stretch that was searched last holds no digit.
        dry = 0

        def take(kind: str, start: int, end: int, good: bool) -> None:
            done[kind] = end
            if good:
                spans[kind].append((kind, start, end))

        for last, (anchor, length) in self._anchors.iter(text):
            at = last - length + 1
            if anchor == "digit":
                if at >= done["card"]:
                    match = _CARD.match(text, at)
                    if match:
                        digits = re.sub("[ -]", "", match[0])
                        good = 13 <= len(digits) <= 19 and passes_luhn(digits)
                        take("card", at, match.end(), good)
                        if not good and len(digits) > 13:
                            rows["card"].append(match.span())
                    else:
                        done["card"] = at + 1
                if at >= done["ip"]:
                    match = _IP.match(text, at)
                    if match:
                        take("ip", at, match.end(), all(int(p.lstrip("0")[:4] or 0) <= 255 for p in match[0].split(".")))
                    else:
                        # A run of digits that begins no address has none inside either.
                        done["ip"] = _DIGITS.match(text, at).end()
            elif anchor == "email":
                start = at
                while start > done["email"] and _LOCAL.match(text[start - 1]):
                    start -= 1
                match = _DOMAIN.match(text, at + 1) if start < at else None
                if match:
                    take("email", start, match.end(), True)
            elif anchor == "phone":
                match = _PHONE.match(text, at) if at >= done["phone"] else None
                if match:
                    count = sum(c.isdigit() for c in match[0])
                    take("phone", at, match.end(), 9 <= count <= 15)
                    if count > 15:
                        rows["phone"].append(match.span())
            elif anchor == "login":
                start = at
                while start > done["login"] and text[start - 1].isalpha() and text[start - 1].isascii():
                    start -= 1
                match = _LOGIN.match(text, at) if start < at else None
                if match:
                    take("login", start, match.end(), True)
            elif anchor == "key":
                match = _KEY.match(text, at) if at >= done["account"] else None
                if match and not (at and text[at - 1].isalnum()):
                    take("account", at, match.end(), True)
            elif (at >= done["account"] and not (at and text[at - 1].isalpha())
                  and text[last + 1:last + 2] in _BETWEEN_STARTS and last + 8 >= dry):
                match = _ASSIGNED.match(text, last + 1)
                if match is None:
                    dry = _VALUE.match(text, _BETWEEN.match(text, last + 1).end()).end()
                elif len(match[1]) >= 6 and match.start(1) > last + 1:
                    take("account", match.start(1), match.end(1), True)
        for row in rows["card"]:
            spans["inner_card"] += [("inner_card", *card) for card in inner_cards(text, *row)]
        starts = sorted(start for kind in ("ip", "card", "inner_card") for _, start, _ in spans[kind])
        for row in rows["phone"]:
            others = set(starts[bisect_right(starts, row[0]):bisect_left(starts, row[1])])
            phone = inner_phone(text, *row, others)
            if phone:
                spans["inner_phone"].append(("inner_phone", *phone))
        return [span for kind in KINDS for span in spans[kind]]


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All personal data found in each whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per document: ``doc_id``,
    the number of spans of each kind (``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``n_login``, ``n_account``,
    ``n_inner_card``, ``n_inner_phone``; the last two are cards and phones directly beside other numbers),
    ``spans`` (each as kind:start:end in code points, end exclusive, by kind and start, comma-joined) and
    ``base_sha256`` (lower-case hex of that text for the first four kinds alone).  A null or empty text
    has no spans.  An empty table gives an empty result.
    """
    counts = [f"n_{kind}" for kind in KINDS]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder()
        for batch in slices(batches, "text"):
            found = [finder(text) for text in batch.column(1).to_pylist()]
            kinds = [[span[0] for span in spans] for spans in found]
            base = [_joined([s for s in spans if s[0] in BASE_KINDS]) for spans in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([k.count(kind) for k in kinds], pa.int64()) for kind in KINDS),
                 pa.array([hashlib.sha256(x.encode()).hexdigest() for x in base], pa.string()),
                 pa.array(list(map(_joined, found)), pa.string())], ["doc_id", *counts, "base_sha256", "spans"])

    numbers = ", ".join(f"{name} long" for name in counts)
    return map_small_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), find, f"doc_id long, {numbers}, base_sha256 string, spans string")


def mask(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with each span replaced by its kind in capitals, overlapping spans as one."""
    if not spans:
        return text
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.removeprefix('inner_').upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with personal data in ``text`` replaced by the name of its kind.

    Nulls stay null, and texts without personal data stay as they are, byte for byte.
    """
    columns = docs.columns
    place = columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder()
        for batch in slices(batches, "text"):
            texts = [mask(text, finder(text)) for text in batch.column(place).to_pylist()]
            arrays = list(batch.columns)
            arrays[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(arrays, names=batch.schema.names)

    return map_small_batches(docs, replace, docs.schema)

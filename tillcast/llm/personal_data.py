"""Finding personal data in texts, disguised or not, at its place in the source."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,plain:boolean>>"
Span = tuple[str, int, int]

# Possessive quantifiers and the checks before a run of digits keep each search linear in the text.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

#: Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = {
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X",
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d",
    "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P",
    "Τ": "T", "Υ": "Y", "Χ": "X", "α": "a", "ο": "o", "ν": "v", "ι": "i", "ρ": "p",
}
#: Number words in English, German, French and Spanish, from zero to nine.
DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
_WORD = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
_DOT_WORD = r"[ ]+dot[ ]+|[ ]*[(\[{][ ]*(?:dot|\.)[ ]*[)\]}][ ]*"
_PART = r"[A-Za-z0-9-]+"

_INVISIBLE = re.compile(r"[\u00ad\u200b-\u200d\u2060\ufeff]+")
_FOREIGN = re.compile(r"[\u0370-\u03ff\u0400-\u052f\u2010-\u2024\uff01-\uff5e\u00ad\u200b-\u200d\u2060\ufeff]")
_SPELLED = re.compile(rf"(?i)\b(?:plus[ -]+)?(?:{_WORD}|[0-9])(?:(?:[ -]+(?:dot[ -]+)?)(?:{_WORD}|[0-9])){{3,}}\b")
_NUMBER_PARTS = frozenset([*DIGIT_WORDS, *"0123456789", "dot", "plus"])
_BRACKETED = re.compile(r"[(\[{] *(?:at|@|dot|\.)")
_SPELLED_PART = re.compile(rf"(?i)({_WORD})|([0-9])|(plus)|(dot)|([ -]+)")
_ADDRESS = re.compile(
    rf"(?i)(?<=[A-Za-z0-9])(?:[ ]*[(\[{{][ ]*(?:at|@)[ ]*[)\]}}][ ]*(?={_PART}(?:\.|{_DOT_WORD}){_PART})"
    rf"|[ ]+at[ ]+(?={_PART}(?:{_DOT_WORD}){_PART})|(?P<bare>[ ]+at[ ]+)(?={_PART}\.{_PART})|@(?={_PART}(?:{_DOT_WORD}){_PART}))"
)
#: In a text read backwards: a word of a local name, and a part of one with the written-out dot before it.
_NAME_BACK = re.compile(r"[A-Za-z0-9._%+-]+")
_DOT_BACK = re.compile(r"(?i)([A-Za-z0-9_%+-]++)(?:[ ]+tod[ ]+|[ ]*[)\]}][ ]*(?:tod|\.)[ ]*[(\[{][ ]*)(?=[A-Za-z0-9])")
_BARE_AT = re.compile(r" at +[a-z0-9-]+\.[a-z0-9-]")
_NEXT_PART = re.compile(rf"(?i)({_PART})(\.|{_DOT_WORD})(?={_PART})")


def plain_spans(text: str) -> list[Span]:
    """E-mail addresses, IP addresses, card and phone numbers as written: (kind, start, end) in code points."""
    spans, floor = [], 0
    at = text.find("@")
    while at >= 0:
        start = floor + len(text[floor:at].rstrip(_LOCAL))
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            spans.append(("email", start, match.end()))
        floor = match.end() if match else at + 1
        at = text.find("@", floor)
    if not _DIGIT.search(text):
        return spans
    for kind, pattern, holds in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        if kind != "phone" or "+" in text:
            spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if holds(m[0])]
    return spans


def _is_ip(match: str) -> bool:
    return all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in match.split("."))


def _is_card(match: str) -> bool:
    digits = [int(c) for c in match if c not in " -"] if len(match) < 40 else []
    doubled = [d if k % 2 else (2 * d - 9 * (d > 4)) for k, d in enumerate(reversed(digits), 1)]
    return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(c in "0123456789" for c in match) <= 15


class Aligned:
    """A text under rewriting, with the source span of each of its characters."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, list(range(len(text))), list(range(1, len(text) + 1))

    def rewrite(self, edits: list[tuple[int, int, str]]) -> None:
        """Replace spans, in order and without overlaps; every new character stands for the whole old span."""
        text, starts, ends, at = [], [], [], 0
        for start, end, new in [*edits, (len(self.text), len(self.text), "")]:
            text += [self.text[at:start], new]
            starts += self.starts[at:start]
            ends += self.ends[at:start]
            if new:
                starts += [self.starts[start]] * len(new)
                ends += [self.ends[end - 1]] * len(new)
            at = end
        self.text, self.starts, self.ends = "".join(text), starts, ends


def _letters(text: str) -> Iterator[tuple[int, int, str]]:
    """Invisible characters go; look-alikes and full-width forms become ASCII."""
    for m in _FOREIGN.finditer(text):
        c = m[0]
        plain = "" if _INVISIBLE.match(c) else HOMOGLYPHS.get(c) or ("-" if "‐" <= c <= "―" else unicodedata.normalize("NFKC", c))
        if plain != c and plain.isascii():
            yield m.start(), m.end(), plain


def _digits(text: str) -> Iterator[tuple[int, int, str]]:
    """Runs of four or more spelled digits become numbers."""
    for run in _SPELLED.finditer(text):
        parts = list(_SPELLED_PART.finditer(text, run.start(), run.end()))
        if any(p[1] for p in parts):
            for p in parts:
                yield p.start(), p.end(), DIGIT_WORDS[p[1].lower()] if p[1] else p[2] or ("+" if p[3] else "." if p[4] else "")


def _is_local_name(back: str, at: int, end: int) -> bool:
    """Whether a bare "at" before a plain domain joins an address: only after a word with a letter and a digit, dot or
    underscore, or after a written-out dot, so that "look at example.com" is none."""
    word = _NAME_BACK.match(back, at, end)
    return bool(_DOT_BACK.match(back, at, end) or word and re.search("[A-Za-z]", word[0]) and re.search("[0-9._]", word[0]))


def _signs(text: str) -> Iterator[tuple[int, int, str]]:
    """`at` and `dot` become signs where they join the parts of an address."""
    done, back = 0, text[::-1]
    for m in _ADDRESS.finditer(text):
        if m.start() < done or (m["bare"] and not _is_local_name(back, len(text) - m.start(), len(text) - done)):
            continue
        # Dots in the local part, from right to left, as far as the last edit.
        at, dots = len(text) - m.start(), []
        while before := _DOT_BACK.match(back, at, len(text) - done):
            at = before.end()
            dots.append((len(text) - at, len(text) - before.end(1), "."))
        yield from reversed(dots)
        yield m.start(), m.end(), "@"
        at = m.end()
        while part := _NEXT_PART.match(text, at):
            yield part.start(2), part.end(2), "."
            at = part.end()
        done = at


def _may_have_digits(text: str) -> bool:
    """Four number words in a row, as any spelled identifier has."""
    return b"\1\1\1\1" in bytes(map(_NUMBER_PARTS.__contains__, text.lower().replace("-", " ").split()))


def _may_have_signs(text: str) -> bool:
    text = text.lower()
    return " dot " in text or _BRACKETED.search(text) is not None or _BARE_AT.search(text) is not None


#: Cheap tests of a text, each with the rewriting that it calls for.
_STEPS: tuple[tuple[Callable[[str], object], Callable[[str], Iterator[tuple[int, int, str]]]], ...] = (
    (_FOREIGN.search, _letters), (_may_have_digits, _digits), (_may_have_signs, _signs),
)


def disguised_spans(text: str) -> list[Span]:
    """What shows only after undoing look-alike letters, spelled digits and written-out signs, at its source place."""
    aligned = None
    for suits, step in _STEPS:
        now = aligned.text if aligned else text
        if suits(now) and (edits := list(step(now))):
            aligned = aligned or Aligned(text)
            aligned.rewrite(edits)
    if not aligned:
        return []
    return [(kind, aligned.starts[a], aligned.ends[b - 1]) for kind, a, b in plain_spans(aligned.text)]


def personal_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All spans (kind, start, end, plain), by kind as in KINDS, then by start; a null text has none.

    Disguised spans are added unless a plain one of their kind covers them; plain ones always stay.
    """
    text = text or ""
    plain = plain_spans(text)
    more = [s for s in dict.fromkeys(disguised_spans(text)) if not any(p[0] == s[0] and p[1] <= s[1] and s[2] <= p[2] for p in plain)]
    spans = [(*s, True) for s in plain] + [(*s, False) for s in more]
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def redact(text: str) -> str:
    """The text with `<KIND>` in place of all personal data; overlapping spans are replaced together."""
    out, at = [], 0
    for start, end, kind in _merged(personal_spans(text)):
        out += [text[at:start], f"<{kind.upper()}>"]
        at = end
    return "".join(out) + text[at:]


def _merged(spans: list[tuple[str, int, int, bool]]) -> list[tuple[int, int, str]]:
    out: list[tuple[int, int, str]] = []
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]), out[-1][2])
        else:
            out.append((start, end, kind))
    return out


def find_personal_data(text: Column | str) -> Column:
    """Column of the personal data in a text: an array of structs (kind, start, end, plain), empty for null."""

    @F.pandas_udf(SPAN_TYPE)
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "plain"), s, strict=True)) for s in personal_spans(t)] for t in texts], dtype=object)

    return found(text)


def redact_personal_data(text: Column | str) -> Column:
    """Column of the text with its personal data replaced; null stays null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else redact(t) for t in texts], dtype=object)

    return clean(text)

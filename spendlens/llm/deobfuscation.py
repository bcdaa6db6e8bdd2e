"""Transducers that deobfuscate identifiers and track the source offsets of each edit."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from operator import attrgetter
from typing import NamedTuple

DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# Cyrillic and Greek letters mapped to their Latin homoglyphs.
_CONFUSABLES = {
    "авеікмнорстухѕј": "abeikmhopctyxsj",
    "АВЕІКМНОРСТУХЅЈ": "ABEIKMHOPCTYXSJ",
    "αικνορυ": "aikvopu",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
}
_LAST_PLANE_WITH_HOMOGLYPHS = 0x1FFFF


class Transducer(NamedTuple):
    """A rewrite rule that replaces each match of ``pattern`` with ``output(match)``."""

    pattern: re.Pattern
    output: Callable[[str], str]


class Edit(NamedTuple):
    """Maps the output span ``[start, end)`` to the source span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


def _to_ascii(character: str) -> str | None:
    """Return a character's ASCII equivalent, an empty string if it is invisible, or ``None``."""
    category = unicodedata.category(character)
    normalized = unicodedata.normalize("NFKC", character)
    if category == "Nd":
        return str(unicodedata.decimal(character))
    if len(normalized) == 1 and normalized.isascii():
        return normalized
    return (
        "."
        if normalized == "\N{IDEOGRAPHIC FULL STOP}"
        else {"Cf": "", "Pd": "-"}.get(category)
    )


HOMOGLYPHS = {
    character: plain
    for character in map(chr, range(0x80, _LAST_PLANE_WITH_HOMOGLYPHS + 1))
    if (plain := _to_ascii(character)) is not None
} | {
    homoglyph: plain
    for pair in _CONFUSABLES.items()
    for homoglyph, plain in zip(*pair, strict=True)
}


def _delimited_pattern(word: str) -> str:
    """Build a regex for a word in brackets or between underscores, as in ``[at]`` or ``_dot_``."""
    return rf" {{0,3}}[\[({{<] ?(?:{word}) ?[\])}}>] {{0,3}}|_(?:{word})_"


def _names_to_digits(names: str) -> str:
    return "".join(
        str(DIGIT_NAMES.index(name)) for name in re.findall(_DIGIT, names.lower())
    )


def _make_transducer(pattern: str, output: Callable[[str], str]) -> Transducer:
    return Transducer(re.compile(pattern, re.ASCII | re.IGNORECASE), output)


_DIGIT = f"(?:{'|'.join(DIGIT_NAMES)})"
_DOT = _delimited_pattern(r"dot|\.") + r"|\b dot \b"
# Treat a bare "at" as an ordinary word unless a domain with an obfuscated dot follows it.
_BARE_AT = rf"\b at (?!the |a )(?=[a-z][a-z0-9.-]{{0,62}}(?:{_DOT}))"

TRANSDUCERS = (
    _make_transducer(
        r"[^\x00-\x7f]", lambda character: HOMOGLYPHS.get(character, character)
    ),
    _make_transducer(
        rf"(?<![a-z]){_DIGIT}(?:[ ,-]{{0,2}}{_DIGIT})*(?![a-z])", _names_to_digits
    ),
    _make_transducer(r"\bplus ?(?=[0-9])", lambda _: "+"),
    _make_transducer(r"(?<=[0-9]) (?:dash|hyphen) (?=[0-9])", lambda _: "-"),
    _make_transducer(
        rf"{_delimited_pattern('at|@')}|\b @ \b|{_BARE_AT}", lambda _: "@"
    ),
    _make_transducer(_DOT, lambda _: "."),
)

# Text that does not match this RE2 pattern contains no digit or at sign, even after
# deobfuscation. The prefilter lets nearly all prose skip the slower search.
IDENTIFIER_PREFILTER_PATTERN = (
    rf"[0-9@{''.join(HOMOGLYPHS)}]"
    rf"|(?i:(?:^|[^a-z]){_DIGIT}+(?:$|[^a-z])|[\[({{<_] ?(?:at|dot|\.)| dot )"
)


class DeobfuscatedText:
    """Text with all transducers applied, plus an offset mapping back to the source."""

    def __init__(self, source: str) -> None:
        self.text = source
        self._passes: list[list[Edit]] = []
        for transducer in TRANSDUCERS:
            self._apply(transducer)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of ``text`` to the shortest source span that produced it."""
        for edits in reversed(self._passes):
            start = _origin(edits, start)[0]
            end = _origin(edits, end - 1)[1]
        return start, end

    def _apply(self, transducer: Transducer) -> None:
        edits = [Edit(0, 0, 0, 0)]

        def replace_and_record(match: re.Match) -> str:
            replacement = transducer.output(match[0])
            if replacement != match[0]:
                start = edits[-1].end + match.start() - edits[-1].source_end
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        self.text = transducer.pattern.sub(replace_and_record, self.text)
        self._passes.append(edits)


def _origin(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the source span for one character of a transducer's output."""
    edit = edits[bisect_right(edits, position, key=attrgetter("start")) - 1]
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = edit.source_end + position - edit.end
    return source_position, source_position + 1

"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Each text is scanned as written and again after deobfuscation. Spans from the second scan are mapped
back to source offsets, so masking replaces exactly the obfuscated characters.

Null and empty texts have no spans and are unchanged by masking. Every row is processed
independently and in full, in time linear in its length, even if it is very long or duplicated.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat, lit, make_valid_utf8, upper
from pyspark.sql.pandas.types import from_arrow_type

from spendlens.functions.columns import ColumnOrName, column
from spendlens.llm.columns import empty_if_null, replace_spans
from spendlens.llm.deobfuscation import IDENTIFIER_PREFILTER_PATTERN, DeobfuscatedText

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A detected identifier at code point offsets ``[start, end)`` in a text."""

    kind: str
    start: int
    end: int
    disguised: bool


class Detector(NamedTuple):
    """A regex and a validator that filters its leftmost, non-overlapping matches."""

    pattern: "regex.Pattern"
    is_valid: Callable[[str], bool]


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15


# (*SKIP) does not affect the matches. It only avoids retrying a failed run from each character.
DETECTORS = {
    "email": Detector(
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": Detector(regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"), _is_ip_address),
    "card": Detector(regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": Detector(regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}


def find_spans(text: str) -> list[Span]:
    """Return a text's PII spans, ordered by start offset and then by detector.

    Obfuscated spans fully covered by plain spans of the same kind are omitted.
    """
    deobfuscated, spans = DeobfuscatedText(text), []
    for kind, detector in DETECTORS.items():
        covered = bytearray(len(text))
        for start, end in _find_valid_matches(detector, text):
            covered[start:end] = b"\1" * (end - start)
            spans.append(Span(kind, start, end, disguised=False))
        if deobfuscated.text != text:
            for start, end in (
                deobfuscated.source_span(*span)
                for span in _find_valid_matches(detector, deobfuscated.text)
            ):
                if not all(covered[start:end]):
                    spans.append(Span(kind, start, end, disguised=True))
    return sorted(spans, key=lambda span: span.start)


def personal_data_spans(text: ColumnOrName = "text") -> Column:
    """Return the text's PII spans as an array of structs with the fields of ``Span``."""

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = [[]] * len(texts)
        is_candidate = pc.match_substring_regex(texts, IDENTIFIER_PREFILTER_PATTERN)
        for row in np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False)).tolist():
            spans_by_row[row] = find_spans(texts[row].as_py())
        return pa.array(spans_by_row, _SPANS_TYPE)

    return detect_spans(make_valid_utf8(empty_if_null(text)))


def mask_personal_data(text: ColumnOrName = "text") -> Column:
    """Replace each identifier in the text with ``<EMAIL>``, ``<IP>``, ``<CARD>`` or ``<PHONE>``."""

    def build_placeholder(span: Column) -> Column:
        return concat(lit("<"), upper(span["kind"]), lit(">"))

    return replace_spans(column(text), personal_data_spans(text), build_placeholder)


def _find_valid_matches(detector: Detector, text: str) -> list[tuple[int, int]]:
    return [
        m.span() for m in detector.pattern.finditer(text) if detector.is_valid(m[0])
    ]

"""Detect and mask PII: email addresses, IP addresses, payment card numbers and phone numbers.

Patterns are matched against both the original and the deobfuscated text. Span offsets are in code points of the
original text, with an exclusive end. Rows are processed independently, without a shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wearwatch.llm.deobfuscation import OBFUSCATION_PREFILTER, NormalisedText

_SPANS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("base", pa.bool_()),
        ]
    )
)


class PiiSpan(NamedTuple):
    """A PII match in a text. `base` is true if it was detected without deobfuscation."""

    kind: str
    start: int
    end: int
    base: bool


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_email(found: str) -> bool:
    return "@" in found


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


# Regex and validator for each kind of PII. To keep matching linear on long runs of letters or digits, the email
# pattern also consumes runs that have no domain, and the IP pattern cannot start in the middle of a number.
DETECTORS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        _is_email,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
KINDS = tuple(DETECTORS)


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, is_valid) in DETECTORS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def find_pii_spans(text: str) -> list[PiiSpan]:
    """Return the PII spans in a text, sorted by kind (in `KINDS` order) and then by position."""
    is_base = dict.fromkeys(_detect(text), True)
    normalised = NormalisedText(text)
    if normalised.text != text:
        for kind, start, end in _detect(normalised.text):
            is_base.setdefault((kind, *normalised.source_span(start, end)), False)
    spans = (PiiSpan(*span, base) for span, base in is_base.items())
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def masked(text: str, spans: Sequence[PiiSpan]) -> str:
    """Replace each span with a placeholder for its kind, such as '<EMAIL>'. Overlapping spans merge into the first."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _find_pii_spans_batch(texts: pa.Array) -> list[list[PiiSpan]]:
    """Return the PII spans of each text. A vectorised prefilter skips texts with no digit, at sign or obfuscation."""
    candidate_mask = pc.match_substring_regex(texts, OBFUSCATION_PREFILTER).to_pylist()
    return [
        find_pii_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def find_pii(docs: DataFrame) -> DataFrame:
    """Add or overwrite a `pii` column with the `find_pii_spans` result for each row's text. Null text has no spans."""

    @arrow_udf("array<struct<kind: string, start: int, end: int, base: boolean>>")
    def find_pii_udf(texts: pa.Array) -> pa.Array:
        return pa.array(_find_pii_spans_batch(texts), _SPANS_TYPE)

    return docs.withColumn("pii", find_pii_udf("text"))


def mask_pii(docs: DataFrame) -> DataFrame:
    """Mask every span in `text` that `find_pii` would detect. Null text stays null."""

    @arrow_udf("string")
    def mask_pii_udf(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts.to_pylist(), _find_pii_spans_batch(texts))
        return pa.array(
            [
                masked(text, spans) if spans else text
                for text, spans in texts_with_spans
            ],
            texts.type,
        )

    return docs.withColumn("text", mask_pii_udf("text"))

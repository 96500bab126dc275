"""Deobfuscate addresses and numbers while tracking character offsets into the source text.

A transducer takes a text and yields edits. Transducers are applied in sequence, and a span of the normalised text is
mapped back through each of them to the source characters that produced it.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

# ASCII characters mapped to their homoglyphs: Cyrillic and Greek letters, dashes and dots.
HOMOGLYPH_MAP = {
    "a": "аα",
    "c": "с",
    "d": "ԁ",
    "e": "е",
    "h": "һ",
    "i": "іι",
    "j": "ј",
    "k": "кκ",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "v": "ν",
    "x": "хχ",
    "y": "у",
    "A": "АΑ",
    "B": "ВΒ",
    "C": "С",
    "E": "ЕΕ",
    "H": "НΗ",
    "I": "ІΙ",
    "J": "Ј",
    "K": "КΚ",
    "M": "МΜ",
    "N": "Ν",
    "O": "ОΟ",
    "P": "РΡ",
    "S": "Ѕ",
    "T": "ТΤ",
    "X": "ХΧ",
    "Y": "Υ",
    "Z": "Ζ",
    "-": "‐‑‒–−",
    ".": "。｡",
}

# The names of the digits 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# Shorter runs of numbers, whether spelled out or numeric, are treated as ordinary prose.
MIN_CONSECUTIVE_NUMBERS = 3

_HOMOGLYPH_TO_ASCII = {
    glyph: ascii_char
    for ascii_char, glyphs in HOMOGLYPH_MAP.items()
    for glyph in glyphs
}
_NAME_TO_DIGIT = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}

# Matches any character other than ASCII and common accented Latin letters.
_NON_LATIN_CHAR = re.compile(r"[^\x00-\x7fÀ-ɏ]")
_NUMBER = re.compile(rf"\b(?:{'|'.join(_NAME_TO_DIGIT)}|[0-9]+)\b", re.IGNORECASE)
_NUMBER_SEPARATOR = re.compile(
    r"[ ,.()-]{1,3}| ?[\[({<]? ?(?:dot|point) ?[\])}>]? ?", re.IGNORECASE
)
_PLUS_PREFIX = re.compile(r"(?:\bplus|\+) ?$", re.IGNORECASE)
_BRACKETED_SEPARATOR = re.compile(
    r" ?[\[({<] ?(?:(at|@)|dot|\.) ?[\])}>] ?", re.IGNORECASE
)
_SPELLED_SEPARATOR = re.compile(r" (?:(at|@)|dot|point|\.) ", re.IGNORECASE)
_OBFUSCATED_DOT = r"(?: (?:dot|point|\.) | ?[\[({<] ?(?:dot|\.) ?[\])}>] ?)"
_ANY_DOT = rf"(?:{_OBFUSCATED_DOT}|\.)"
_LABEL = "[a-z0-9-]++"
# An unbracketed "at" or "dot" counts as obfuscation only inside an email or IPv4 address pattern.
_SPELLED_EMAIL = re.compile(
    rf"(?<=[a-z0-9])( at {_LABEL}(?:\.{_LABEL})*+{_OBFUSCATED_DOT}|@| @ ){_LABEL}(?:{_ANY_DOT}{_LABEL})*+"
    rf"|(?<![0-9])[0-9]{{1,3}}(?:{_ANY_DOT}[0-9]{{1,3}}){{3}}(?![0-9])",
    re.IGNORECASE | re.ASCII,
)
_SPELLED_LOCAL_PART = re.compile(
    r"(?: dot [a-z0-9_+-]++)++\Z", re.IGNORECASE | re.ASCII
)
_MAX_LOCAL_PART_CHARS = 128

# RE2 prefilter: matches every text that a transducer would change, with few false positives.
# İ and ı are included because Python, unlike RE2, treats them as case variants of i.
OBFUSCATION_PREFILTER = (
    r"[^\x00-\x7f\x{c0}-\x{24f}]|[@0-9İı]|(?i:[\[({<] ?at ?[\])}>]|"
    rf"{_OBFUSCATED_DOT}|"
    rf"\b(?:{'|'.join(_NAME_TO_DIGIT)})\W+(?:(?:dot|point)\W+)?(?:{'|'.join(_NAME_TO_DIGIT)})\b)"
)


class Edit(NamedTuple):
    """A replacement for the characters from `start` (inclusive) to `end` (exclusive)."""

    start: int
    end: int
    replacement: str


Transducer = Callable[[str], Iterable[Edit]]


def homoglyphs(text: str) -> Iterator[Edit]:
    """Convert homoglyphs, full-width or styled characters and Unicode digits to ASCII; drop invisible characters."""
    for match in _NON_LATIN_CHAR.finditer(text):
        character = match[0]
        if unicodedata.category(character) == "Cf":
            replacement = ""
        elif character.isdecimal():
            replacement = str(unicodedata.decimal(character))
        else:
            replacement = _HOMOGLYPH_TO_ASCII.get(character) or unicodedata.normalize(
                "NFKC", character
            )
        if replacement.isascii():
            yield Edit(*match.span(), replacement)


def spelled_digits(text: str) -> Iterator[Edit]:
    """Convert spelled-out digits to numerals in runs of consecutive numbers, such as 'plus four four 20 seven'.

    A single spelled-out digit at the start or end of a run of numerals is treated as prose.
    """
    runs = []
    for number in _NUMBER.finditer(text):
        if runs and _NUMBER_SEPARATOR.fullmatch(
            text, runs[-1][-1].end(), number.start()
        ):
            runs[-1].append(number)
        else:
            runs.append([number])
    for run in runs:
        spelled = [number for number in run if number[0].lower() in _NAME_TO_DIGIT]
        if len(run) < MIN_CONSECUTIVE_NUMBERS or spelled in ([], run[:1], run[-1:]):
            continue
        if plus := _PLUS_PREFIX.search(
            text, max(0, run[0].start() - len("plus ")), run[0].start()
        ):
            yield Edit(*plus.span(), "+")
        for previous, number in zip([None, *spelled], spelled):
            if previous and not text[previous.end() : number.start()].strip(" ,-"):
                yield Edit(previous.end(), number.start(), "")
            yield Edit(*number.span(), _NAME_TO_DIGIT[number[0].lower()])


def bracketed_joints(text: str) -> Iterator[Edit]:
    """Replace bracketed separators such as '[at]', '(dot)' and '[.]' with '@' or '.'."""
    for match in _BRACKETED_SEPARATOR.finditer(text):
        yield Edit(*match.span(), "@" if match[1] else ".")


def spoken_joints(text: str) -> Iterator[Edit]:
    """Replace 'at' and 'dot' with symbols in 'jo at example dot com' or '10 dot 0 dot 0 dot 1', but not in prose."""
    cursor = 0
    for address in _SPELLED_EMAIL.finditer(text):
        search_start = max(cursor, address.start() - _MAX_LOCAL_PART_CHARS)
        local_part = address[1] and _SPELLED_LOCAL_PART.search(
            text, search_start, address.start()
        )
        cursor = address.end()
        for match in _SPELLED_SEPARATOR.finditer(
            text, (local_part or address).start(), cursor
        ):
            yield Edit(*match.span(), "@" if match[1] else ".")


TRANSDUCERS = (
    homoglyphs,
    spelled_digits,
    spoken_joints,
    bracketed_joints,
    spoken_joints,
)


class NormalisedText:
    """The normalised `text` produced by the transducers, with an offset mapping back to the source."""

    def __init__(self, source: str, transducers: Sequence[Transducer] = TRANSDUCERS):
        self.text, self._steps = source, []
        for transducer in transducers:
            if edits := list(transducer(self.text)):
                self._apply(edits)

    def _apply(self, edits: list[Edit]) -> None:
        parts = []
        new_starts = []
        read_pos = 0
        write_pos = 0
        for start, end, replacement in edits:
            parts += self.text[read_pos:start], replacement
            new_starts.append(write_pos + start - read_pos)
            read_pos = end
            write_pos = new_starts[-1] + len(replacement)
        self.text = "".join(parts) + self.text[read_pos:]
        self._steps.append((new_starts, edits))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of `text` to the corresponding span of the source."""
        for step in reversed(self._steps):
            start = _map_to_source_span(start, *step)[0]
            end = _map_to_source_span(end - 1, *step)[1]
        return start, end


def _map_to_source_span(
    position: int, new_starts: list[int], edits: list[Edit]
) -> tuple[int, int]:
    """Return the pre-edit span that produced the character at `position` in the edited text."""
    edit_idx = bisect_right(new_starts, position) - 1
    if edit_idx < 0:
        return position, position + 1
    start, end, replacement = edits[edit_idx]
    offset = position - new_starts[edit_idx] - len(replacement)
    return (start, end) if offset < 0 else (end + offset, end + offset + 1)

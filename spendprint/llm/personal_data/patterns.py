"""Rule-based PII matching and candidate span generation. Both run in time linear in the text length."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

RULE_BASED_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# High-recall patterns for each candidate kind. They overlap on purpose, and none matches across lines.
_CANDIDATE_PATTERNS = {
    "account": (
        r"\b\d{12,19}\b",
        r"\b\d{4}(?:[ .-]\d{3,6}){2,3}\b",
        r"\b[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?\b",
    ),
    "telephone": (
        r"(?:\+|\b00)\d{1,3}(?:[ ./-]?\(?\d{1,4}\)?){2,4}[ ./-]?\d{2,4}\b",
        r"(?:\(\d{2,5}\)|\b\d{2,5})(?:[ ./-]\d{2,8}){1,4}\b",
        r"\b\d{9,12}\b",
    ),
    "identity": (r"\b\d{3}[ -]?\d{2}[ -]?\d{4}\b",),
    "mailbox": (
        r"(?i)\b[\w.+-]{1,64}+ ?(?:@|[\[(]at[\])]|\bat\b) ?"
        r"[\w-]{1,63}+(?:(?:\.| ?[\[( ]dot[\]) ] ?)\w{2,24}\b){1,4}",
    ),
    "host": (r"(?i)\b[\da-f]{1,4}(?::{1,2}[\da-f]{1,4}){2,7}\b",),
    "secret": (r"(?<![\w+/-])(?=[A-Za-z_+/-]{0,64}\d)[\w+/-]{20,}+={0,2}",),
}
CANDIDATE_KINDS = tuple(_CANDIDATE_PATTERNS)

_CANDIDATE_REGEXES = [
    (kind, re.compile(pattern, re.ASCII))
    for kind, patterns in _CANDIDATE_PATTERNS.items()
    for pattern in patterns
]

# Every span contains a digit, an at sign, a bracketed "at", a spelled-out "dot", a bare "at" before a dotted
# name, or hex letters between colons. Texts and lines with none of these can be skipped.
PREFILTER_PATTERN = (
    r"(?i)[0-9@]|[\[(]at[\])]|[\[( ]dot[\]) ]|\bat\b ?[\w-]{1,63}\.\w|:[a-f]{1,4}:"
)
_PREFILTER_REGEX = re.compile(PREFILTER_PATTERN, re.ASCII)


class Span(NamedTuple):
    """A labelled range of code points, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_rule_based_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind and start offset.

    IP octets must be at most 255, card numbers must have 13 to 19 digits and pass the Luhn check, and phone
    numbers must have 9 to 15 digits. Invalid matches are dropped without rescanning their substrings.
    """
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def find_candidate_spans(text: str) -> list[Span]:
    """Return the sorted, distinct spans matched by any candidate pattern."""
    spans, line_end = set(), 0
    while hit := _PREFILTER_REGEX.search(text, line_end):
        line_start, line_end = text.rfind("\n", 0, hit.start()) + 1, text.find(
            "\n", hit.start()
        ) + 1 or len(text)
        for kind, pattern in _CANDIDATE_REGEXES:
            spans.update(
                Span(kind, *match.span())
                for match in pattern.finditer(text, line_start, line_end)
            )
    return sorted(spans)


def extract_digits(value: str) -> list[int]:
    """Return the ASCII digits in ``value`` as integers."""
    return [int(character) for character in value if character in digits]


def passes_luhn(digit_values: list[int]) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    return (
        sum(digit_values[::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digit_values[-2::-2])
    ) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by expanding from the at sign; searching from the left would repeatedly rescan long words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield Span("email", start, domain.end())


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(value: str) -> bool:
    digit_values = extract_digits(value)
    return 13 <= len(digit_values) <= 19 and passes_luhn(digit_values)


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15

"""Feature extraction for PII candidates, based on the value's format and its surrounding context."""

import re
from collections.abc import Iterable, Sequence

import numpy as np

from spendprint.llm.personal_data.patterns import (
    CANDIDATE_KINDS,
    Span,
    extract_digits,
    passes_luhn,
)

# Cue words that typically precede each kind of PII, and those that precede a non-PII number or code.
PII_CUES = {
    "account": (
        "card",
        "visa",
        "mastercard",
        "account",
        "iban",
        "konto",
        "carte",
        "tarjeta",
    ),
    "telephone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "identity": ("ssn", "social security", "taxpayer", "passport"),
    "mailbox": ("email", "mail", "contact", "write to"),
    "host": ("ip", "client", "host", "mac"),
    "secret": ("token", "key", "secret", "password", "bearer"),
}
NON_PII_CUES = (
    "order invoice tracking isbn serial version commit checksum timestamp total".split()
)

_CONTEXT_CHARS = 32
_CUE_PATTERNS = [
    re.compile(rf"(?<![^\W_])(?:{'|'.join(words)})\b")
    for words in (*PII_CUES.values(), NON_PII_CUES)
]
_DATE = re.compile(
    r"(?:19|20)\d\d[./-][01]\d[./-][0-3]\d\b|[0-3]\d[./-][0-3]\d[./-](?:19|20)\d\d\b"
)
_GROUP = re.compile(r"[^\W_]+")
_CLASS_RUN = re.compile(r"[0-9]+|[a-z]+|[A-Z]+")


def build_feature_matrix(candidates: Iterable[tuple[str, Span]]) -> np.ndarray:
    """Return one row of ``uint8`` features, capped at 255, for each ``(text, span)`` pair."""
    rows = [
        [
            *_extract_format_features(text[span.start : span.end], span.kind),
            *_extract_context_features(text, span),
        ]
        for text, span in candidates
    ]
    return np.minimum(rows, 255).astype(np.uint8)


def _extract_format_features(value: str, kind: str) -> Sequence[int]:
    digit_values = extract_digits(value)
    group_lengths = [len(group) for group in _GROUP.findall(value)]
    return (
        *(kind == candidate_kind for candidate_kind in CANDIDATE_KINDS),
        *(value.count(separator) for separator in " -.:/(+_"),
        len(value),
        len(digit_values),
        digit_values[0] if digit_values else 10,
        sum(map(str.isupper, value)),
        100 * len(_CLASS_RUN.findall(value)) // len(value),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        max(group_lengths),
        passes_luhn(digit_values),
        _DATE.match(value) is not None,
        "dot" in value.lower(),
    )


def _extract_context_features(text: str, span: Span) -> Sequence[int]:
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    right_context = text[span.end : span.end + 2]
    cue_ends = (
        [match.end() for match in pattern.finditer(left_context)]
        for pattern in _CUE_PATTERNS
    )
    cue_distances = [
        len(left_context) - ends[-1] if ends else _CONTEXT_CHARS for ends in cue_ends
    ]
    return (
        cue_distances[CANDIDATE_KINDS.index(span.kind)],
        min(cue_distances[:-1]),
        cue_distances[-1],
        any(map(str.isdigit, left_context[-2:])),
        any(map(str.isdigit, right_context)),
        left_context.endswith(("-", ".", "/", ":")),
        right_context.startswith(("-", "/", ":")),
    )

"""Regex patterns for standard PII formats, and validators that every detection must pass.

The patterns are written to run in linear time, even on very long runs of letters or digits.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from copydesk.llm.tagger import Span

_PATTERNS = {
    # A local part without a domain is consumed as a match, then rejected by the validator.
    "email": re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_TRIGGER_CHARS = {"email": "@", "ip": "0123456789", "card": "0123456789", "phone": "+"}
PATTERN_KINDS = tuple(_PATTERNS)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        12 <= len(digits) <= 19
        and sum(sum(divmod(term, 10)) for term in weighted) % 10 == 0
    )


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in re.findall("[0-9]+", value)]
    return len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


_VALIDATORS = {
    "email": lambda value: "@" in value
    or re.search(r"[(\[]at[)\]]", value) is not None,
    "ip": _is_ip_address,
    "card": _is_card_number,
    "phone": lambda value: 9 <= len(_extract_digits(value)) <= 15
    and not value.isalnum(),
    "ssn": lambda value: len(_extract_digits(value)) == 9 and not value.isalnum(),
}
# Each prefilter must match every value its validator accepts. Relax it if the validator is relaxed.
_PREFILTER_PATTERNS = {
    "email": r"@|[(\[]at[)\]]",
    "ip": r"[0-9](?:[^0-9]+[0-9]+){3}",
    "card": r"(?:[0-9][^0-9]*){12}",
    "phone": r"(?:[0-9][^0-9]*){9}",
    "ssn": r"(?:[0-9][^0-9]*){9}",
}


def is_plausible(kind: str, value: str) -> bool:
    """Validate a value beyond its format, checking digit counts, ranges and the Luhn checksum."""
    return kind not in _VALIDATORS or _VALIDATORS[kind](value)


def may_contain_pii(texts: pa.Array, kinds: Iterable[str]) -> np.ndarray:
    """Return a mask that is False for texts that cannot contain a valid value of any given kind.

    A kind without a validator matches every text.
    """
    pattern = "|".join(_PREFILTER_PATTERNS.get(kind, "") for kind in kinds)
    return (
        pc.match_substring_regex(texts, pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping regex matches that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if any(char in text for char in _TRIGGER_CHARS[kind])
        for match in pattern.finditer(text)
        if is_plausible(kind, match[0])
    ]

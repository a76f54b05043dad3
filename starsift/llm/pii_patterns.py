"""Detect PII in standard formats using regular expressions and checksums."""

import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "secret")
PATTERN_KINDS = KINDS[:4]


class Span(NamedTuple):
    """A PII span covering the code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation. Rejected matches are not rescanned."""
    return [
        Span(kind, *match.span())
        for kind, (required_substring, pattern, is_valid) in _PATTERNS.items()
        if required_substring in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def compute_luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of 10 for a valid card number."""
    return sum(map(int, digits[::-2])) + sum(
        sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]
    )


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_email(found: str) -> bool:
    return "@" in found


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)
    return 16 <= len(digits) <= 19 and compute_luhn_checksum(digits) % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= len(_extract_digits(found)) <= 15


# Maps kind to (required substring, regex, validator). The first two regexes also consume incomplete matches,
# which the validator then rejects; retrying from each of their characters would take quadratic time.
_PATTERNS = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        _is_email,
    ),
    "ip": (".", re.compile(r"[0-9][0-9]*+(?:(?:\.[0-9]++){3})?"), _is_ip),
    "card": ("", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": ("+", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}

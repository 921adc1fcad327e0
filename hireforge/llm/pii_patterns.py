"""Rule-based PII detection using regex patterns and validators."""

from __future__ import annotations

from typing import NamedTuple

import regex

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "iban", "ssn", "secret", "person", "address", "birth_date")

_NON_DIGITS = regex.compile(r"[^0-9]+")
_LUHN_DOUBLED_DIGITS = str.maketrans("0123456789", "0246813579")


class Span(NamedTuple):
    """A code point range from `start` to `end` (exclusive). `kind` is an index into `KINDS`."""

    start: int
    kind: int
    end: int


def luhn_sums(digits: str) -> tuple[int, int]:
    """Return the Luhn sums of `digits` when followed by an even and an odd number of digits, respectively."""
    even_pos_digits = digits[::-2]
    odd_pos_digits = digits[-2::-2]
    return (
        sum(map(int, even_pos_digits + odd_pos_digits.translate(_LUHN_DOUBLED_DIGITS))),
        sum(map(int, even_pos_digits.translate(_LUHN_DOUBLED_DIGITS) + odd_pos_digits)),
    )


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in match.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(match: str) -> bool:
    digits = _NON_DIGITS.sub("", match)
    return 12 <= len(digits) <= 19 and luhn_sums(digits)[0] % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_NON_DIGITS.sub("", match)) <= 15


# One (pattern, validator) pair per kind. The lookbehinds don't affect the matches; they prevent a long run from being
# rescanned from each of its characters.
_RULES = (
    (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
        bool,
    ),
    (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    (regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"), _is_card),
    (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost matches of each kind, sorted by start and kind. Invalid matches are not retried."""
    return sorted(
        Span(match.start(), kind, match.end())
        for kind, (pattern, validator) in enumerate(_RULES)
        for match in pattern.finditer(text)
        if validator(match[0])
    )

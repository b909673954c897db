"""Rule-based PII detection using regular expressions and validity checks."""

import re
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

# _EMAIL and _IP consume a whole run even when it is not an address, to avoid rescanning it.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind in turn, excluding invalid ones."""
    emails = _EMAIL.finditer(text) if "@" in text else ()
    matches = (
        [match for match in emails if match[1]],
        [
            match
            for match in _IP.finditer(text)
            if match[1] and _is_ipv4_address(match[0])
        ],
        [
            match
            for match in _CARD.finditer(text)
            if is_card_number(extract_digits(match[0]))
        ],
        [
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(extract_digits(match[0])) <= 15
        ],
    )
    return [
        Span(kind, *match.span())
        for kind, group in zip(PATTERN_KINDS, matches)
        for match in group
    ]


def extract_digits(text: str) -> str:
    return _NON_DIGITS.sub("", text)


def is_card_number(digits: str) -> bool:
    """Return whether the number has 13 to 19 digits and passes the Luhn check."""
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if it is valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_ipv4_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)

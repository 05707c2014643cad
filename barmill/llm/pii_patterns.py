"""Linear-time PII detection using regex patterns and check digit validation."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labeled text range. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return re.sub(r"[^0-9]+", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(text: str) -> bool:
    return 13 <= len(extract_digits(text)) <= 19 and passes_luhn(extract_digits(text))


# Maps each kind to its (regex, validator). The email and IP regexes also match their leading run
# alone, which fails validation, so a long run is consumed once instead of rescanned at each offset.
_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?",
        lambda t: "@" in t,
    ),
    "ip": (r"[0-9]+(?:(?:\.[0-9]++){3})?", _is_ip),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}

PATTERN_KINDS = tuple(_PATTERNS)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches per kind. Invalid matches are not retried."""
    # Every pattern requires at least one of these characters.
    if not any(character in text for character in "@0123456789"):
        return []
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]

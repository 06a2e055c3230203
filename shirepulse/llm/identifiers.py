"""Rule-based detection of personal identifiers (PII) in a text, and of candidates that may be identifiers.

Offsets are in code points, and end offsets are exclusive. Every search is linear in the length of the text.
"""

import re
import string
from collections.abc import Iterator

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
# A text with no match for this pattern contains no recognised identifiers or candidates.
PREFILTER_PATTERN = r"(?i)[0-9@]|[\[(]at[\])]| dot "

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

_NAME = r"[\w%+-]++"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_AT = rf"(?:@| ?[\[(]at[\])] ?| at (?={_NAME} dot ))"
_CANDIDATE = re.compile(
    rf"(?<![\w%+.-])(?:(?P<address>[\w%+.-]++{_AT}{_NAME}(?:{_DOT}{_NAME})*+)"
    r"|(?P<number>[+(]?[a-z]{0,8}+-?[0-9]\w*+(?:[-./:]\w++|(?:\) ?| \(?)[0-9]\w*+)*+))",
    re.IGNORECASE,
)
_MIN_CANDIDATE_DIGITS = 6


def _extract_digits(text: str) -> str:
    return _NOT_DIGITS.sub("", text)


def _is_ip(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card(text: str) -> bool:
    """Return whether the text has 16 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)
    weighted = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return (
        16 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def _is_phone(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning back from each ``@``. A forward search would retry at every letter of a long word."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def find_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each valid identifier. Matches are leftmost and do not overlap within a kind."""
    spans = [("email", *span) for span in _find_email_spans(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def find_candidates(
    text: str, excluded_spans: list[tuple[str, int, int]]
) -> Iterator[tuple[str, int, int]]:
    """Yield ``(form, start, end)`` for each possible identifier that does not overlap ``excluded_spans``.

    The ``address`` form is a name and a host, including variants with "at" and "dot" spelled out. The ``number``
    form is a code or a sequence of digit groups with at least six digits.
    """
    excluded_mask = bytearray(len(text))
    for _, start, end in excluded_spans:
        excluded_mask[start:end] = b"\1" * (end - start)
    for match in _CANDIDATE.finditer(text):
        is_plausible = (
            match["address"] or len(_extract_digits(match[0])) >= _MIN_CANDIDATE_DIGITS
        )
        if is_plausible and excluded_mask.find(1, *match.span()) < 0:
            yield match.lastgroup, *match.span()

"""Find strict and candidate PII spans, and extract features for the span classifier."""

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "ssn", "iban", "secret")


class Span(NamedTuple):
    """A text span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


# Strict formats. The empty alternative in the email pattern and the lookbehind in the IP pattern
# do not affect results: they avoid rescanning a long word or number from each of its characters.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+|)")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Loose formats, each guarded by a cheap prefilter for text that every match must contain.
_AT_PATTERN = r"(?: ?[\[({<]at[\])}>] ?| at | ?@ ?)"
_DOT_PATTERN = r"(?: ?[\[({<]dot[\])}>] ?| dot |\.)"
_LOOSE_PATTERNS = [
    (kind, re.compile(prefilter), re.compile(pattern))
    for kind, prefilter, pattern in [
        (
            "email",
            rf"@|at[\])}}>]|at [\w-]{{1,63}}{_DOT_PATTERN}\w",
            rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}{_AT_PATTERN}[\w-]{{1,63}}(?:{_DOT_PATTERN}[\w-]{{1,63}}){{1,5}}",
        ),
        (
            "ip",
            r":[0-9a-f]*:",
            r"(?i)(?<![\w:])[0-9a-f]{0,4}(?::[0-9a-f]{0,4}){2,7}(?![\w:])",
        ),
        (
            "iban",
            r"[0-9][0-9]",
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        ),
        (
            "secret",
            r"[0-9]",
            r"(?a)(?<![\w+/-])(?=[A-Za-z_+/-]*[0-9])[\w+/-]{20,}={0,2}",
        ),
    ]
]
_DIGIT_PATTERN = re.compile(r"[0-9]")
_NUMBER_PATTERN = re.compile(r"[+(]?[0-9]+(?:[ ().-]{1,2}[0-9]+)*")
_NUMBER_GROUP_PATTERN = re.compile(r"[+(]?([0-9]+)")
# Digit counts that qualify a sequence of digit groups as a candidate of each kind.
_DIGIT_COUNT_RANGES = {
    "phone": range(7, 16),
    "ssn": range(9, 10),
    "card": range(13, 20),
}
_MAX_GROUPS = 6

# Keywords that typically precede each kind of PII, or a non-PII number or code ("harmless").
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write"),
    "ip": ("ip", "address", "host", "client", "server"),
    "card": ("card", "visa", "mastercard", "amex", "credit"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "secret": ("token", "key", "secret", "password", "bearer"),
    "harmless": (
        *(
            "order",
            "invoice",
            "isbn",
            "serial",
            "part",
            "ticket",
            "tracking",
            "version",
        ),
        *("commit", "checksum", "sha1", "md5", "total", "price", "page", "date"),
    ),
}
_KEYWORD_PATTERNS = {
    kind: re.compile(rf"(?<![a-z])(?:{'|'.join(keywords)})(?![a-z])")
    for kind, keywords in CONTEXT_KEYWORDS.items()
}
_CONTEXT_CHARS = 32
_SSN_PATTERN = re.compile(r"(?!000|666|9)\d{3}([ -]?)(?!00)\d\d\1(?!0000)\d{4}")
_DATE_PATTERN = re.compile(
    r"(?:19|20)\d\d[.-]\d\d[.-]\d\d|\d\d?[.-]\d\d?[.-](?:19|20)\d\d|(?:19|20)\d\d-"
)


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each strict format that pass validation."""
    spans = []
    if "@" in text:
        spans += [
            Span("email", *match.span())
            for match in _EMAIL_PATTERN.finditer(text)
            if match[1]
        ]
    if _DIGIT_PATTERN.search(text):
        for kind, pattern in (
            ("ip", _IP_PATTERN),
            ("card", _CARD_PATTERN),
            ("phone", _PHONE_PATTERN),
        ):
            matches = pattern.finditer(text)
            spans += [
                Span(kind, *match.span())
                for match in matches
                if _passes_strict_validation(kind, match[0])
            ]
    return spans


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate PII spans. Candidates may overlap, and most are false positives."""
    lowered = text.lower()
    for kind, prefilter, pattern in _LOOSE_PATTERNS:
        if prefilter.search(lowered):
            yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
    if _DIGIT_PATTERN.search(text):
        for number_match in _NUMBER_PATTERN.finditer(text):
            groups = list(_NUMBER_GROUP_PATTERN.finditer(text, *number_match.span()))
            for index, first_group in enumerate(groups):
                digit_count = 0
                for last_group in groups[index : index + _MAX_GROUPS]:
                    digit_count += len(last_group[1])
                    kinds = (
                        kind
                        for kind, lengths in _DIGIT_COUNT_RANGES.items()
                        if digit_count in lengths
                    )
                    yield from (
                        Span(kind, first_group.start(), last_group.end())
                        for kind in kinds
                    )


def extract_features(text: str, span: Span) -> list[float]:
    """Build a feature vector from a span's format, adjacent characters and preceding keywords."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    right_context = text[span.end : span.end + _CONTEXT_CHARS]
    digits = _extract_digits(value)
    group_lengths = [len(group) for group in re.findall(r"[^\W_]+", value)] or [0]
    char_frequencies = [count / len(value) for count in Counter(value).values()]
    return [
        *(span.kind == kind for kind in KINDS),
        len(value),
        len(digits),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        int(digits[0]) if digits else -1,
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        *(
            value.count(separator)
            for separator in (" ", "-", ".", "+", "(", "[", "@", "/", " dot ")
        ),
        value.count("(") - value.count(")"),
        -sum(frequency * math.log2(frequency) for frequency in char_frequencies),
        _is_plausible(span.kind, value),
        _DATE_PATTERN.match(value) is not None,
        left_context[-1:].isalnum(),
        right_context[:1].isalnum(),
        re.search(r"[0-9][ ().:-]{1,2}\Z", left_context) is not None,
        re.match(r"[ ().:-]{1,2}[0-9]", right_context) is not None,
        _keyword_distance(span.kind, left_context),
        _keyword_distance("harmless", left_context),
    ]


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the final check digit is valid."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces, which is 1 for valid check digits."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _extract_digits(value: str) -> str:
    return "".join(_DIGIT_PATTERN.findall(value))


def _passes_strict_validation(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in value.split("."))
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = _extract_digits(value)
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_remainder(digits) == 0
    return 10 <= len(digits) <= 15


def _is_plausible(kind: str, value: str) -> bool:
    """Return whether a value passes the checksum or format check for its kind, if there is one."""
    if kind == "card":
        return luhn_remainder(_extract_digits(value)) == 0
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    if kind == "ssn":
        return _SSN_PATTERN.fullmatch(value) is not None
    if kind == "email":
        return (
            re.search(r"(?i)\W(?:com|org|net|edu|gov|info|[a-z]{2})\Z", value)
            is not None
        )
    if kind == "ip":
        try:
            return ipaddress.ip_address(value).version == 6
        except ValueError:
            return False
    return True


def _keyword_distance(kind: str, left_context: str) -> int:
    keyword_ends = [
        match.end() for match in _KEYWORD_PATTERNS[kind].finditer(left_context)
    ]
    return len(left_context) - keyword_ends[-1] if keyword_ends else _CONTEXT_CHARS

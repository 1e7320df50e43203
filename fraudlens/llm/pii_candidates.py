"""Rule-based PII matching, candidate span generation, and feature extraction for classifying candidates.

No pattern matches across a line break, and all run in time linear in the text length.
"""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "secret")

# Context keywords that indicate each PII kind, and those that indicate non-sensitive numbers and codes.
CUES = {
    "email": "email e-mail mail contact write correo courriel",
    "ip": "ip ipv6 address host client login",
    "card": "card visa mastercard amex credit debit karte carte tarjeta",
    "phone": "phone tel telephone call mobile cell fax telefon téléphone teléfono",
    "iban": "iban account bank transfer konto compte cuenta",
    "ssn": "ssn social taxpayer",
    "secret": "token key secret password bearer credential",
}
NEGATIVE_CUES = "order invoice tracking serial isbn version build commit checksum hash ticket total date part reference"

CONTEXT_CHARS = 40


class Span(NamedTuple):
    """A text span with offsets in code points, end-exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    """Return only the ASCII digits of ``value``."""
    return re.sub(r"[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    """Check whether the last digit is a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the IBAN mod-97 remainder, which is 1 when the check digits are valid."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _has_valid_octets(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value.replace("[.]", "."))
    except ValueError:
        return False
    return True


# The lookbehinds only skip start positions that cannot match because an earlier one in the same run failed.
_BASE_RULES = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        lambda value: True,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _has_valid_octets),
    "card": (
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        lambda value: 12 <= len(digits := extract_digits(value)) <= 19
        and passes_luhn(digits),
    ),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

_AT = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_CANDIDATE_PATTERNS = (
    ("email", re.compile(r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)*+")),
    (
        "email",
        re.compile(
            rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++", re.IGNORECASE
        ),
    ),
    (
        "ip",
        re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    ),
    ("ip", re.compile(r"(?<![0-9])[0-9]{1,3}(?:\[\.\][0-9]{1,3}){3}")),
    (
        "iban",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    ),
    (
        "secret",
        re.compile(
            r"(?<![\w+/-])(?=[\w+/-]*?[0-9])(?=[\w+/-]*?[A-Za-z])[\w+/-]{16,}+={0,2}",
            re.ASCII,
        ),
    ),
)
_NUMBERS = re.compile(r"[+(]?[0-9](?:[ ()./-]{0,2}[0-9])*+")
_GROUP = re.compile("[^ ]+")
_DIGIT_COUNTS = {"phone": range(7, 16), "ssn": range(9, 10), "card": range(13, 20)}
_MAX_DIGITS = max(counts[-1] for counts in _DIGIT_COUNTS.values())

# Prefilter: every span contains a match for this pattern.
_TRIGGER = re.compile(r"[0-9@:\[({]| dot | at [\w-]++\.\w", re.IGNORECASE)
_DATE = re.compile(
    r"(?:19|20)\d\d([./-])\d\d?\1\d\d?\b|\b\d\d?([./-])\d\d?\2(?:19|20)\d\d"
)

_FORMAT_VALIDATORS = {
    "email": lambda value: re.search(
        r"(?:\.|dot\W+)[a-z]{2,6}\Z", value[-16:], re.IGNORECASE
    )
    is not None,
    "ip": _is_ip_address,
    "card": lambda value: passes_luhn(extract_digits(value)),
    "phone": lambda value: re.fullmatch(
        r"\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}|0\d{1,4}[ /-][\d ]+", value
    )
    is not None,
    "iban": lambda value: iban_remainder(value) == 1,
    "ssn": lambda value: re.fullmatch(r"\d{3}-\d\d-\d{4}", value) is not None,
    "secret": lambda value: re.match(
        r"[a-z]{2,4}[_-]\w{16}|[A-Z]{4}[A-Z0-9]{16}\Z", value
    )
    is not None,
}


def find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each line that may contain a span."""
    end = 0
    while trigger := _TRIGGER.search(text, end):
        start = text.rfind("\n", 0, trigger.start()) + 1
        end = text.find("\n", trigger.start())
        end = len(text) if end < 0 else end
        yield start, end


def find_base_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield strictly formatted emails, IPv4 addresses, card and phone numbers that pass validation."""
    for kind, (pattern, is_valid) in _BASE_RULES.items():
        if kind != "email" or text.find("@", start, end) >= 0:
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text, start, end)
                if is_valid(match[0])
            )


def find_candidates(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield high-recall PII candidates, including every contiguous range of digit groups with a plausible length."""
    for kind, pattern in _CANDIDATE_PATTERNS:
        yield from (
            Span(kind, *match.span()) for match in pattern.finditer(text, start, end)
        )
    for run in _NUMBERS.finditer(text, start, end):
        groups = [
            (*group.span(), len(extract_digits(group[0])))
            for group in _GROUP.finditer(text, *run.span())
        ]
        for i, (span_start, _, _) in enumerate(groups):
            num_digits = 0
            for j in range(i, len(groups)):
                _, span_end, group_digits = groups[j]
                if (num_digits := num_digits + group_digits) > _MAX_DIGITS:
                    break
                yield from (
                    Span(kind, span_start, span_end)
                    for kind, counts in _DIGIT_COUNTS.items()
                    if num_digits in counts
                )


def _char_class(sign: str) -> int:
    """Classify a character: 0 whitespace or text boundary, 1 punctuation, 2 quote, 3 connector, 4 letter, 5 digit."""
    if not sign.strip():
        return 0
    return (
        5
        if sign.isdigit()
        else (
            4
            if sign.isalpha()
            else 3 if sign in "-/_#$" else 2 if sign in "\"'=" else 1
        )
    )


def _distance_to_cue(words_nearest_first: list[str], cues: str) -> int:
    cue_words = cues.split()
    return next(
        (
            distance
            for distance, word in enumerate(words_nearest_first)
            if word in cue_words
        ),
        CONTEXT_CHARS,
    )


def features(text: str, span: Span) -> list[float]:
    """Return a candidate's feature vector: a one-hot encoding over ``KINDS``, then format and context features."""
    value = text[span.start : span.end]
    right_context = text[span.end : span.end + 2]
    left_context = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    digits = extract_digits(value)
    tokens = re.findall(r"[^\W_]+", value)
    words = re.findall(r"e-mail|[^\W_]+", left_context.lower())[::-1]
    cue_dist = _distance_to_cue(words, CUES[span.kind])
    negative_cue_dist = _distance_to_cue(words, NEGATIVE_CUES)
    feature_values = [
        *(span.kind == kind for kind in KINDS),
        _FORMAT_VALIDATORS[span.kind](value),
        _DATE.search(value) is not None,
        len(value),
        len(digits),
        len(digits) / len(value),
        int(digits[:1] or -1),
        len(tokens),
        max(map(len, tokens), default=0),
        min(map(len, tokens), default=0),
        len(set(value)),
        value != value.lower() and value != value.upper(),
        *(sum(map(value.count, chars)) for chars in (" ", ".", "-", "([{")),
        *map(
            _char_class,
            (
                left_context[-2:-1],
                left_context[-1:],
                right_context[:1],
                right_context[1:],
            ),
        ),
        cue_dist,
        negative_cue_dist,
        cue_dist < negative_cue_dist,
    ]
    return list(map(float, feature_values))

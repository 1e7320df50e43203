"""Synthetic training text with labelled PII and hard negatives, for use when no labelled data is available.

Values with an unambiguous format often appear without a context cue. Plain digit sequences and hashes
are labelled as PII only when they follow one.
"""

import string
from random import Random

from fraudlens.llm.pii_candidates import (
    NEGATIVE_CUES,
    CUES,
    Span,
    iban_remainder,
    passes_luhn,
)

# Each of these template placeholders is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "&": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_WORD_PLACEHOLDER = "~"

_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~é.~@~.org",
        "~##@~.~.com",
        "~ [at] ~ [dot] com",
        "~.~(at)~.net",
        "~ at ~ dot org",
        "~ @ ~.com",
    ),
    "ip": (
        "2001:db8:" + "&&&&:" * 5 + "&&&&",
        "2001:db8::&&&&:&&&",
        "fe80::&&&&:&&:&&&&",
        "1##[.]##[.]#[.]1##",
    ),
    "card": (
        "4###.####.####.####",
        "5###/####/####/####",
        "4### #### #### ####",
        "5###############",
    ),
    "phone": (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "0%# %### ####",
        "0% ## ## ## ##",
        "0%##/%######",
    ),
    "iban": (
        "DE00" + "#" * 18,
        "DE00" + " ####" * 4 + " ##",
        "GB00 ^^^^" + " ####" * 3 + " ##",
        "FR00" + "#" * 23,
    ),
    "ssn": ("###-##-####",),
    "secret": ("sk_" + "*" * 28, "tok-" + "*" * 36, "KEYS" + "^" * 16),
}
_AMBIGUOUS_TEMPLATES = {
    "card": ("#" * 16, "#### #### #### ####", "####-####-####-####"),
    "phone": (
        "%#########",
        "%##-####",
        "%## ### ###",
        "%## %## ####",
        "00%# %## #######",
    ),
    "ssn": ("#########", "### ## ####"),
    "secret": ("&" * 32, "&" * 40, "&" * 64, "*" * 24, "*" * 42 + "=="),
    "email": ("~ at ~.com",),
}
_NON_PII_TEMPLATES = (
    *(
        "20##-0%-1#",
        "1#.0%.20##",
        "0%/1#/19##",
        "20##-0%-2# 1#:3#:4#",
        "1#:2#:5#",
        "19##-20##",
        "19## 19## 20##",
    ),
    *(
        "% ### ###",
        "%# ### ### ###",
        "%.###.###",
        "%#####.##",
        "#.########",
        "## ## ### # ####",
        "#### ### ## ####",
    ),
    *(
        "978-#-###-#####-#",
        "#-###-#####-#",
        "%.#.####.###",
        "%####-####",
        "###-#######-#######",
        "9##.3##.##.4##",
    ),
    *("#" * count for count in range(7, 20)),
    *(
        "&" * 32,
        "&" * 40,
        "&" * 64,
        "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
        "AB##" + "^" * 12,
        "^^##-^^^^-^^^^-^^^^",
    ),
    *(
        "~-~-~-20##",
        "/~/~/~#",
        "~_~_~#",
        "~@#.#.#",
        "~@~",
        "~ at ~.com",
        "## @ #.##",
        "~ at #.##",
    ),
)
_CUE_SEPARATORS = (" ", " ", ": ", " is ", " number ", " no. ", ' = "', "=", " me on ")
_ENDINGS = (" ", " ", " ", ", ", ". ", "\n", '" ', ") ")


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _fill_template(template: str, rng: Random) -> str:
    return "".join(
        (
            _random_word(rng)
            if char == _WORD_PLACEHOLDER
            else rng.choice(_ALPHABETS.get(char, char))
        )
        for char in template
    )


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    if kind == "card":
        payload = "".join(filter(str.isdigit, value[:-1]))
        return value[:-1] + next(
            digit for digit in string.digits if passes_luhn(payload + digit)
        )
    return value


def _random_mention(rng: Random) -> tuple[str | None, str, str]:
    """Return a random ``(kind, cue, value)``. ``kind`` is None for non-PII values, and ``cue`` may be empty."""
    draw = rng.random()
    if draw < 0.35:
        kind = rng.choice(list(_UNAMBIGUOUS_TEMPLATES))
        value = _with_check_digits(
            kind, _fill_template(rng.choice(_UNAMBIGUOUS_TEMPLATES[kind]), rng)
        )
        return kind, rng.choice(["", rng.choice(CUES[kind].split())]), value
    if draw < 0.55:
        kind = rng.choice(list(_AMBIGUOUS_TEMPLATES))
        return (
            kind,
            rng.choice(CUES[kind].split()),
            _fill_template(rng.choice(_AMBIGUOUS_TEMPLATES[kind]), rng),
        )
    return (
        None,
        rng.choice(["", rng.choice(NEGATIVE_CUES.split())]),
        _fill_template(rng.choice(_NON_PII_TEMPLATES), rng),
    )


def invented_example(seed: str) -> tuple[str, list[Span]]:
    """Generate a text with three values among filler words, and return it with its PII spans."""
    rng, text, spans = Random(seed), "", []
    for _ in range(3):
        kind, cue, value = _random_mention(rng)
        text += "".join(f"{_random_word(rng)} " for _ in range(rng.randint(0, 6)))
        if cue:
            text += rng.choice([cue, cue.capitalize()]) + rng.choice(_CUE_SEPARATORS)
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice(_ENDINGS)
    return text, spans

"""Labelled lines for the personal-data model: invented entities and decoys amid a corpus's words.

In a template, the part between ``«`` and ``»`` is the entity. ``#`` stands for a digit, ``%`` for a
hexadecimal digit, ``^`` for a capital or digit, ``~`` for any letter or digit, ``{w}`` for a word
and ``{W}`` for a capitalized one. Check digits are then put right.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence

from panewise.llm.pii_patterns import (
    Span,
    iban_remainder,
    extract_digits,
    is_card_number,
)

_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "~": string.ascii_letters + string.digits,
}
_SECRET_NAMES = ("token", "api_key", "secret", "password")
_ALPHABETIC_SECRET_TEMPLATES = (
    ": «{w}{w}»",
    ": «{W}{W}»",
    ' = "«{w}{w}»"',
    "=«{w}{w}»",
)
_TITLES = ("Mr.", "Mrs.", "Ms.", "Dr.", "Prof.", "Herr", "Frau", "Mme", "Sr.", "Sra.")
_STREETS = ("Street", "Avenue", "Road", "Lane", "Boulevard")

# How each kind of personal data is commonly written.
TEMPLATES = {
    "email": (
        *(
            "«{w}@{w}.com»",
            "«{w}.{w}@{w}.org»",
            "«{w}.##@{w}#.{w}.com»",
            "«{w} @ {w}.com»",
        ),
        *(
            "«{w} [at] {w} [dot] com»",
            "«{w}.{w} [at] {w} [dot] org»",
            "«{w}(at){w}.net»",
        ),
        *("«{w} (at) {w} (dot) com»", "«{w}[at]{w}.org»"),
        *(
            "«{w} at {w} dot org»",
            "«{w}.{w} at {w} dot com»",
            "«{w} dot {w} at {w} dot net»",
        ),
        *("«{w} AT {w} DOT com»", "«{w} at {w}.org»"),
    ),
    "ip": (
        "«2001:db8:a%%#:#%%b:c%%#:#%%d:e%%#:#%%f»",
        "«2001:db8::a%%#»",
        "«fe80::a%%#:#%%b»",
    ),
    "card": ("«4###############»", "«4### #### #### ####»", "«5###.####.####.####»"),
    "phone": (
        *(
            "«+1 (###) ###-####»",
            "«+## ### #######»",
            "«(###) ###-####»",
            "«###-###-####»",
        ),
        *(
            "«###.###.####»",
            "«0# ## ## ## ##»",
            "call «###-####»",
            "Tel. «0### #######»",
        ),
        "phone: «##########»",
    ),
    "secret": (
        *(f'{name} = "«{"%" * 40}»"' for name in _SECRET_NAMES),
        *(f"{name}: «a#{'~' * 10}»" for name in _SECRET_NAMES),
        *(f"«AKIA#{'^' * 15}»", f"«sk-a#{'~' * 30}»", f"«ghp_a#{'~' * 34}»"),
        *(f"Bearer «#{'~' * 40}»", "Bearer «{w}{W}{W}»"),
        *(
            name + value
            for name in _SECRET_NAMES
            for value in _ALPHABETIC_SECRET_TEMPLATES
        ),
    ),
    "national_id": ("«###-##-####»", "SSN «#########»", "passport «C########»"),
    "bank_account": (
        "«DE00 #### #### #### #### ##»",
        f"«FR00{'#' * 23}»",
        f"«ES00{' ####' * 5}»",
    ),
    "name": tuple(
        f"{title} «{name}»" for title in _TITLES for name in ("{W}", "{W} {W}")
    ),
    "address": tuple(
        f"«{house} {{W}} {street}»" for street in _STREETS for house in ("##", "###")
    ),
}

# Numbers, codes and phrases that are nobody's personal data.
_NEGATIVE_TEMPLATES = (
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "#########",
        "################",
        "#.#",
        "#.##",
        "#,###",
    ),
    *(
        "version #.",
        "Version #.#.",
        "BY-NC #.#.",
        "{W} #.#",
        "v#.#.##",
        "#.#.#",
        "9##.###.#.##",
    ),
    *(
        "20##-0#-1#",
        "##/##/20##",
        "##.##.20##",
        "1#:##",
        "1#:##:##",
        "19##-20##",
        "pp. ###-###",
    ),
    *(
        "$###.##",
        "## {W} {W}",
        "### {W}",
        "# # ## #",
        "### #### ##",
        "(20##)",
        "[##]",
        "{w}#",
        "@",
    ),
    *(
        "@{w}",
        "{W}-##",
        "#th",
        "ISBN 978-#-###-#####-#",
        "order ##########",
        "id: ~~~~~~~#",
    ),
    *(f"commit {'%' * 40}", f"checksum: {'%' * 32}"),
    *(
        "{w} dot {w}",
        "{w} at the dot",
        "{w} at ## {w}",
        "{w} at {w} {w} #",
        "{w}: {w} #",
    ),
    *(
        f"{name} {word}"
        for name in (*_SECRET_NAMES, "bearer")
        for word in ("{w}", "{w} {w}")
    ),
)

# What follows a word in prose, and in the one line in four that is littered with marks.
_PROSE_ENDINGS = ("", "", "", "", ",", ".")
_PUNCTUATION_NOISE = tuple(
    mark * count for mark in string.punctuation.replace("@", "") for count in (1, 2, 3)
)


def generate_synthetic_lines(
    words: Sequence[str], count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Lines with one or two entities or decoys each, and where the entities are."""
    draw = random.Random(seed)
    forms = [(kind, form) for kind, own in TEMPLATES.items() for form in own]
    forms += [("", decoy) for decoy in _NEGATIVE_TEMPLATES]

    def filler() -> list[str]:
        chosen = draw.choices(words, k=draw.randint(0, 3))
        return [word + draw.choice(endings) for word in chosen]

    for index in range(count):
        line, spans, endings = (
            "",
            [],
            _PUNCTUATION_NOISE if draw.random() < 0.25 else _PROSE_ENDINGS,
        )
        for kind, form in [
            forms[index % len(forms)],
            *draw.sample(forms, draw.random() < 0.3),
        ]:
            lead = " ".join([*filler(), ""])
            line += lead if line or draw.random() < 0.6 else lead.capitalize()
            before, entity, after = (
                re.split("[«»]", _fill_template(form, words, draw)) + ["", ""]
            )[:3]
            if kind:
                spans.append(
                    Span(kind, len(line + before), len(line + before + entity))
                )
            line += (
                before
                + _fix_checksum(kind, entity)
                + after
                + draw.choice([" ", " ", ", ", ". "])
            )
        rest = " ".join(filler())
        yield line + (
            rest.capitalize() if kind != "name" and draw.random() < 0.3 else rest
        ), spans


def _fill_template(form: str, words: Sequence[str], draw: random.Random) -> str:
    def value(match: re.Match) -> str:
        if match[0] in _ALPHABETS:
            return draw.choice(_ALPHABETS[match[0]])
        return (
            draw.choice(words) if match[0] == "{w}" else draw.choice(words).capitalize()
        )

    return re.sub(r"[#%^~]|\{[wW]\}", value, form)


def _fix_checksum(kind: str, entity: str) -> str:
    if kind == "card":
        numbers = (entity[:-1] + digit for digit in string.digits)
        return next(
            number for number in numbers if is_card_number(extract_digits(number))
        )
    if kind == "bank_account":
        return (
            f"{entity[:2]}{98 - iban_remainder(entity.replace(' ', '')):02}{entity[4:]}"
        )
    return entity

"""Synthetic labelled sentences for training a detector when no annotated data is available.

Each contains a random value that is either PII or a hard negative, such as a date or an order
number. Values with an ambiguous format are preceded by a cue word.
"""

import random
from collections.abc import Iterator
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from spendprint.llm.personal_data.features import PII_CUES, NON_PII_CUES
from spendprint.llm.personal_data.patterns import Span

# In the templates below, each of these placeholders expands to one random character, and * to a random word.
_ALPHABETS = {
    "#": digits,
    "%": digits + "abcdef",
    "^": ascii_uppercase,
    "?": ascii_letters + digits,
}

# For each kind: templates that are PII in any context, and templates that are PII only after a cue word.
_PII_TEMPLATES = {
    "account": (
        (
            "#" * 16,
            "#### #### #### ####",
            "####-####-####-####",
            "3### ###### #####",
            "^^## #### #### #### #### ##",
        ),
        ("#" * 12, "#" * 15, "#" * 19, "^^" + "#" * 20),
    ),
    "telephone": (
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "0### #######",
            "00## ### ### ####",
        ),
        ("#" * 10, "#" * 11, "### ### ###", "###-####"),
    ),
    "identity": (("###-##-####",), ("#" * 9, "### ## ####")),
    "mailbox": (
        ("* [at] * [dot] com", "*.*(at)*.org", "* at * dot net", "*## @ *.com"),
        ("*## at *.com", "* at *.com", "*.* at *.org"),
    ),
    "host": (
        (
            "2%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
            "2%%%:%%%::%%%%:%%%",
            "%%:%%:%%:%%:%%:%%",
        ),
        ("fe80::%%%:%",),
    ),
    "secret": (
        ("?" * 32, "?" * 40, "*_" + "?" * 36, "^^^^#^^#^^^#^#^^^^#^"),
        ("%" * 32, "%" * 40, "%" * 64),
    ),
}
# The same two template groups for non-PII values.
_NON_PII_TEMPLATES = (
    (
        *(
            "20##-0#-1#",
            "1#.0#.19##",
            "0#/2#/20##",
            "19##-20##",
            "1#:2#:3#",
            "20##-0#-2# 1#:0#",
            "##.##",
            "###-###",
        ),
        *(
            "###.###.###",
            "## ### ###",
            "##.##.###",
            "## ## ##",
            "#" * 9,
            "1" + "#" * 9,
            "1" + "#" * 12,
            "#" * 12,
        ),
        *("%" * 32, "%" * 40, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"),
        *(
            "*-*-*-20##",
            "*/*/*/##",
            "*_*_*_v#",
            "## at *.*",
            "* at *.com",
            "* at www.*.org",
        ),
    ),
    (
        "#" * 10,
        "#" * 16,
        "978" + "#" * 10,
        "####-####-####",
        "###-###-####",
        "###-##-####",
        "%" * 64,
        "?" * 22,
    ),
)
_CUE_SUFFIXES = (" ", ": ", " = ", ' = "', " no. ", " is ", "=")
_VALUE_SUFFIXES = (" ", " ", ". ", ", ", '" ', "\n", "! ", ") ")


class Example(NamedTuple):
    """A text labelled with all of its PII spans."""

    text: str
    spans: list[Span]


def generate_synthetic_examples(count: int, seed: int) -> Iterator[Example]:
    """Yield ``count`` synthetic sentences, about half of which contain PII."""
    rng = random.Random(seed)
    for _ in range(count):
        kind = rng.choice(list(_PII_TEMPLATES)) if rng.random() < 0.5 else None
        standalone, cue_dependent = _PII_TEMPLATES[kind] if kind else _NON_PII_TEMPLATES
        prefix, templates = (
            _fill_template(
                rng.choice(("", "* * ", "* *, ", "*.\n", "* (", "* # ")), rng
            ),
            standalone,
        )
        if rng.random() < 0.5:
            prefix += rng.choice(PII_CUES[kind] if kind else NON_PII_CUES) + rng.choice(
                _CUE_SUFFIXES
            )
            templates = rng.choice((standalone, cue_dependent))
        value = _fill_template(rng.choice(templates), rng)
        text = (
            prefix
            + value
            + rng.choice(_VALUE_SUFFIXES)
            + _fill_template(rng.choice(("* *", "*.", "# *")), rng)
        )
        yield Example(
            text, [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
        )


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "*":
            return "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9)))
        return rng.choice(_ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, template))

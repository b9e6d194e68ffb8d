"""Parse the ordered licence signature rules. See `rules.txt` for the format."""

import re
from importlib import resources
from typing import NamedTuple

# Confidence that a matching text states terms of use, by rule section, in descending priority.
CONFIDENCE = {
    "denial": 0.9,
    "version": 0.95,
    "wording": 0.95,
    "name": 0.8,
    "base": 0.7,
    "hint": 0.4,
}
BASE_SECTION = "base"

_KEYWORD = re.compile(r"<([a-z0-9]+)>")


class Rule(NamedTuple):
    """A licence detection rule. A `rank` of 0 is the highest priority. `pattern` includes the leading space."""

    number: int
    rank: int
    label: str
    keyword: str
    pattern: str
    confidence: float
    is_base: bool


def parse_rules(text: str) -> tuple[Rule, ...]:
    rules, section = [], None
    for line in filter(None, map(str.strip, text.splitlines())):
        if line.startswith("["):
            section = line.strip("[]")
        elif not line.startswith("#"):
            rules.append(_build_rule(len(rules), section, *line.split(maxsplit=1)))
    return tuple(rules)


def _build_rule(number: int, section: str, label: str, expression: str) -> Rule:
    keywords = _KEYWORD.findall(expression)
    if len(keywords) != 1 or section not in CONFIDENCE:
        raise ValueError(
            f"a rule needs a known section and exactly one keyword: {expression}"
        )
    # Only A-Z is lowercased in the input text, so non-ASCII patterns need case-insensitive matching.
    flags = "" if expression.isascii() else "(?iu)"
    pattern = f"{flags} {_KEYWORD.sub(keywords[0], expression)}(?= )"
    rank = list(CONFIDENCE).index(section)
    return Rule(
        number,
        rank,
        label,
        keywords[0],
        pattern,
        CONFIDENCE[section],
        section == BASE_SECTION,
    )


def load_default_rules() -> tuple[Rule, ...]:
    return parse_rules(
        resources.files(__package__).joinpath("rules.txt").read_text(encoding="utf-8")
    )

"""Infer an element's role in the page from its tag and its class, id and role attributes."""

import re
from enum import IntEnum
from functools import lru_cache


class Role(IntEnum):
    NONE = 0
    ARTICLE = 1
    MAIN = 2
    HEADLINE = 3
    MENU = 4
    HEADER = 5
    FOOTER = 6
    SIDEBAR = 7
    NOTICE = 8
    ADVERT = 9
    FORM = 10
    COMMENTS = 11


FIRST_BOILERPLATE_ROLE = Role.MENU
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Holds an element's training label: data-content="1" for main text, and "0" for boilerplate nested in it.
LABEL_ATTRIBUTE = "data-content"

_TAG_ROLES = {
    "article": Role.ARTICLE,
    "main": Role.MAIN,
    "nav": Role.MENU,
    "menu": Role.MENU,
    "header": Role.HEADER,
    "footer": Role.FOOTER,
    "aside": Role.SIDEBAR,
    "dialog": Role.NOTICE,
    "form": Role.FORM,
}
_ROLE_KEYWORDS = {
    Role.ARTICLE: "article articlebody story post entry prose",
    Role.MAIN: "main content maincontent",
    Role.MENU: "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar skip",
    Role.HEADER: "header masthead topbar logo",
    Role.FOOTER: "footer foot contentinfo copyright colophon legal",
    Role.SIDEBAR: "sidebar aside side rail complementary widget related recommended trending share sharing social tags",
    Role.NOTICE: "cookie cookies consent gdpr notice banner alert alertdialog dialog modal popup overlay paywall",
    Role.ADVERT: "ad ads advert adverts advertisement advertising adsbygoogle adslot sponsor sponsored promo",
    Role.FORM: "form search searchform login signup subscribe newsletter",
    Role.COMMENTS: "comment comments commentlist reply replies respond responses discussion disqus",
}
_KEYWORD_ROLES = {
    word: role for role, words in _ROLE_KEYWORDS.items() for word in words.split()
}

_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as has-sidebar or tag-advertising describe an element's context, not its role.
_MODIFIER_CLASS = re.compile(r"(?:^|[-_])(?:has|with|without|no|category|tag)[-_]")
_HIDDEN_STYLE = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
_RELEVANT_ATTRIBUTE = re.compile(
    rf"class|id|hidden|role|itemprop|style|{LABEL_ATTRIBUTE}", re.IGNORECASE
)
_MAX_CACHED_LENGTH = 200


def classify_element(tag: str, attributes: str) -> tuple[Role, bool, int]:
    """Return an element's role, whether it is hidden, and its label (-1 if unlabelled)."""
    if attributes and not _RELEVANT_ATTRIBUTE.search(attributes):
        attributes = ""
    return (
        _classify_element
        if len(attributes) <= _MAX_CACHED_LENGTH
        else _classify_element.__wrapped__
    )(tag, attributes)


@lru_cache(maxsize=1 << 14)
def _classify_element(tag: str, attributes: str) -> tuple[Role, bool, int]:
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    if tag in HEADINGS:
        # Ignore heading ids, which are slugs of the heading text, such as legal-history.
        values.pop("id", None)
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    words = [
        word.lower()
        for name in names
        if not _MODIFIER_CLASS.search(name)
        for word in _NAME_WORD.findall(name)
    ]
    roles = {
        _TAG_ROLES.get(tag, Role.NONE),
        *[_KEYWORD_ROLES.get(word, Role.NONE) for word in words],
    }
    role = max(roles)
    if Role.ARTICLE in roles or tag in HEADINGS:
        role = {Role.MAIN: Role.ARTICLE, Role.HEADER: Role.HEADLINE}.get(role, role)
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return role, bool(hidden), {"0": 0, "1": 1}.get(values.get(LABEL_ATTRIBUTE), -1)

"""Classify an HTML element's role in a page from its class, id, role and label attributes."""

from __future__ import annotations

import re
from functools import lru_cache

# Words that sites commonly use in class names, ids and roles.
_CONTENT_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle adv advert advertisement advertising adverts alert alertdialog aside
    author banner bottom breadcrumb breadcrumbs byline colophon comment comments complementary
    consent contentinfo cookie cookies copyright crumbs dialog disclaimer discussion disqus foot
    footer gdpr hidden legal links login masthead menu meta modal more nav navbar navigation
    newsletter notice overlay pager pagination paywall popular popup promo rail recommended related
    replies reply respond responses search secondary share sharing side sidebar signup social
    sponsor sponsored subscribe tags teaser toolbar topbar trending widget""".split()
)
_POSITION_PREFIXES = "global left main page right site sub top user".split()
_CONTAINER_SUFFIXES = (
    """area bar block box container form list panel posts section slot unit wrap
    wrapper""".split()
)
# Boilerplate words may have a position prefix or a container suffix, as in "subnav" and "adbox".
_BOILERPLATE_NAME_PATTERN = re.compile(
    f"(?:{'|'.join(_POSITION_PREFIXES)})?"
    f"(?:{'|'.join(sorted(_BOILERPLATE_WORDS))}){{1,2}}"
    f"(?:{'|'.join(_CONTAINER_SUFFIXES)})?"
)
_HEADER_WORDS = frozenset(("head", "header", "top"))
# Layout modifiers such as "has-sidebar" describe an element's children, not the element itself.
_LAYOUT_WORDS = frozenset(("has", "layout", "no", "with"))

# Common headings of boilerplate sections in English, German, French and Spanish.
CAPTION_PATTERN = re.compile(
    r"\W*(?:\w+ )?(?:comments?|responses|replies|kommentare?|commentaires?|comentarios?)[\W\d]*"
    r"|\W*(?:advertisement|sponsored|anzeige|werbung|publicité|publicidad|leave a (?:comment|reply)"
    r"|related(?: articles| posts| stories)?|most (?:read|popular)|share this(?: \w+)?)\W*",
    re.IGNORECASE,
)
MAX_CAPTION_CHARS = 40

UNNAMED, NAMED, DOUBTFUL, CONTENT, HEADER, FURNITURE, MIXED, _LAYOUT = range(8)

# Sentinel for ids such as "social-history", which could be boilerplate or a section's topic.
_AMBIGUOUS_ID = "#doubtful"
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def tokenize_name(value: str) -> tuple[str, ...]:
    return tuple(map(str.lower, _NAME_WORD_PATTERN.findall(value)))


@lru_cache(maxsize=4096)
def _classify_word(word: str) -> int:
    if _BOILERPLATE_NAME_PATTERN.fullmatch(word):
        return FURNITURE
    keywords = {CONTENT: _CONTENT_WORDS, HEADER: _HEADER_WORDS, _LAYOUT: _LAYOUT_WORDS}
    keywords[DOUBTFUL] = {_AMBIGUOUS_ID}
    return next(
        (category for category, words in keywords.items() if word in words), NAMED
    )


def names_from_id(words: tuple[str, ...]) -> tuple[str, ...]:
    """Return an id's words, or the ambiguous-id sentinel if it mixes boilerplate and topic words.

    Ids are often generated from headings, so a boilerplate word may just be part of the topic.
    """
    unclassified = (
        word for word in words if _classify_word(word) == NAMED and len(word) > 2
    )
    is_topical = any(
        word not in _POSITION_PREFIXES and word not in _CONTAINER_SUFFIXES
        for word in unclassified
    )
    return (
        (_AMBIGUOUS_ID,)
        if is_topical and FURNITURE in map(_classify_word, words)
        else words
    )


def get_representative_names(names: tuple[str, ...]) -> tuple[str, ...]:
    """Deduplicate names by category, which leaves the result of ``hint`` unchanged."""
    return tuple({_classify_word(name): name for name in names}.values())


@lru_cache(maxsize=4096)
def hint(names: tuple[str, ...]) -> int:
    categories = set(map(_classify_word, names))
    if FURNITURE in categories and _LAYOUT not in categories:
        return MIXED if CONTENT in categories else FURNITURE
    return max(categories - {FURNITURE, _LAYOUT}, default=NAMED if names else UNNAMED)

"""Classify HTML elements by their tags and attributes."""

import re
from collections.abc import Mapping

# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is never rendered as body text.
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)

# Block-level elements, split into text blocks and layout blocks.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure hgroup hr li ol p pre summary ul".split()
)
LAYOUT_BLOCK_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav section "
    "table tbody td tfoot th thead tr".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | LAYOUT_BLOCK_TAGS

# Maps a start tag to the open elements that it implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright disclaimer discussion disqus foot footer gdpr login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo promoted promotion recommended related replies "
    "reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Keywords that indicate an article or its body, and class name prefixes that describe a state or topic instead.
_ARTICLE_WORDS = frozenset("article content entry post story".split())
_MODIFIER_WORDS = frozenset("category has is no tag with without".split())

_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME_RE = re.compile("(?<![A-Za-z0-9])[A-Za-z]*+[0-9]++[A-Za-z][A-Za-z0-9]*")

Attributes = Mapping[str, str | None]


def extract_id_class_words(attributes: Attributes) -> set[str]:
    """Return the lowercase words in an element's id and class names, ignoring generated parts such as ``c4ad9``."""
    all_words = set()
    for name in f"{attributes.get('id') or ''} {attributes.get('class') or ''}".split():
        words = [
            word.lower()
            for word in _NAME_WORD_RE.findall(_GENERATED_NAME_RE.sub("", name))
        ]
        if words and words[0] not in _MODIFIER_WORDS:
            all_words.update(words)
    return all_words


def is_hidden(attributes: Attributes) -> bool:
    has_hidden_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return has_hidden_attr or bool(
        _HIDDEN_STYLE_RE.search(attributes.get("style") or "")
    )


def is_boilerplate(tag: str, attributes: Attributes, within_content: bool) -> bool:
    """Return whether an element is marked up as a menu, ad, notice or similar. Article headers do not count."""
    words = extract_id_class_words(attributes) if attributes else set()
    if (
        tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_WORDS
    ):
        return True
    return (
        (tag == "header" or "header" in words)
        and not within_content
        and not words & _ARTICLE_WORDS
    )


def is_article(tag: str, attributes: Attributes) -> bool:
    return tag == "article" or attributes.get("role") == "article"


def is_main(tag: str, attributes: Attributes) -> bool:
    return (
        tag == "main"
        or attributes.get("role") == "main"
        or attributes.get("itemprop") == "articleBody"
    )

"""Detect boilerplate such as menus, notices, ads and comments from a web page's markup."""

import re
from collections import Counter

from levybook.llm.html_blocks import HEADING_TAGS, SECTION_TAGS, TextBlock, Element

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot
    footer form gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond responses search share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_KEYWORDS = ("article", "entry", "post", "story")
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as has-sidebar or tag-cookies describe the page, not the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_A-Z]\S*")
_MAX_FORM_LENGTH = 1000


def find_boilerplate(elements: list[Element], blocks: list[TextBlock]) -> set[Element]:
    """Return the boilerplate elements and their descendants. Headings in an article's header count as content."""
    wrappers = _find_page_wrappers(elements, blocks)
    boilerplate = set()
    in_article = set()
    in_header = set()
    for element in elements:
        attribute_text = " ".join(
            element.attributes.get(name, "") for name in ("class", "id", "role")
        )
        tokens = {
            element.tag,
            *map(
                str.lower,
                _WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", attribute_text)),
            ),
        }
        is_flagged = not tokens.isdisjoint(_BOILERPLATE_KEYWORDS)
        if element.tag in ("article", "main") or element.parent in in_article:
            in_article.add(element)
        if element.parent in in_header:
            in_header.add(element)
            is_flagged |= element.tag not in (*HEADING_TAGS, "hgroup")
        elif (
            "header" in tokens
            and element.tag in SECTION_TAGS
            and element not in wrappers
        ):
            in_header.add(element)
            is_flagged |= element not in in_article and tokens.isdisjoint(
                _ARTICLE_KEYWORDS
            )
        if (
            (is_flagged and element not in wrappers)
            or element.tag in _BOILERPLATE_TAGS
            or element.parent in boilerplate
        ):
            boilerplate.add(element)
    return boilerplate


def _find_page_wrappers(
    elements: list[Element], blocks: list[TextBlock]
) -> set[Element]:
    """Return the elements that wrap the page content, regardless of their class, id or role.

    These are ``body``, ``main``, and any element that contains most of the text along with an ``h1``,
    a ``main`` or a long form.
    """
    text_lengths, candidates = Counter(), {
        element for element in elements if element.tag in ("h1", "main")
    }
    for block in blocks:
        text_lengths[block.element] += block.unlinked * (block.element.tag != "h1")
    for element in reversed(elements):
        text_lengths[element.parent] += text_lengths[element]
        if element in candidates or (
            element.tag == "form" and text_lengths[element] > _MAX_FORM_LENGTH
        ):
            candidates |= {element, element.parent}
    return {
        el
        for el in elements
        if el.tag in ("body", "main")
        or (el in candidates and 2 * text_lengths[el] > text_lengths[None])
    }

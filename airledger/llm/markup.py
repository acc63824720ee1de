"""Extract the visible lines of an HTML page and label each with its page region."""

import re
from collections import Counter
from html import unescape
from itertools import accumulate

# Page regions, ordered from least to most likely to be main content. FURNITURE is boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
# Keywords in a class, id or role that indicate menus, notices, adverts and reader comments.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies footer masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe".split()
)
# Classes with these prefixes describe an element's content or layout, not its purpose.
_DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
# An element with matching attributes is never a main content wrapper, regardless of its size.
_NON_WRAPPER_PATTERN = re.compile(
    r"comment|replies|hidden|display\s*:\s*none", re.IGNORECASE
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    r"([^<]+|<(?![a-z!?/]))"
    r"|<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\2\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|<[^>]*+>?",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python rejects integer strings with thousands of digits, and eight already exceed any code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def extract_visible_lines(html: str) -> list[tuple[str, int]]:
    """Return each block's text and region, with entities decoded and whitespace collapsed.

    A line break also ends a block. Boilerplate within a line of other text is dropped, and a
    link-only line is boilerplate unless it is inside an article. Unclosed and unmatched tags are
    tolerated. If no main or article region is found and over 90% of the text is boilerplate, a form
    or a class like content-sidebar-wrap may wrap the whole page, so the page is parsed again with
    such wrappers replaced by plain divs.
    """
    tokens = _TOKEN.findall(html)
    lines = _tokens_to_lines(tokens)
    if any(region > UNMARKED for _, region in lines):
        return lines
    unmarked_chars = sum(len(text) for text, region in lines if region == UNMARKED)
    is_mostly_boilerplate = 10 * unmarked_chars < sum(len(text) for text, _ in lines)
    return (
        _tokens_to_lines(_normalize_wrappers(tokens))
        if is_mostly_boilerplate
        else lines
    )


def _normalize_wrappers(tokens: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """Convert each form or div wrapping most of the text and an article or <h1> to a plain div."""
    tags = [token[3].lower() for token in tokens]
    cumulative_chars = [0, *accumulate(len(token[0].strip()) for token in tokens)]
    cumulative_content_tags = [0, *accumulate(tag in ("article", "h1") for tag in tags)]
    open_indices = {"div": [], "form": []}
    end_by_start = {}
    for i, (_, _, slash, _, _) in enumerate(tokens):
        starts = open_indices.get(tags[i])
        if slash and starts:
            end_by_start[starts.pop()] = i
        elif not slash and starts is not None:
            starts.append(i)
            end_by_start[i] = len(tokens)

    normalized = [*tokens, ("",) * 5]
    for start, end in end_by_start.items():
        wraps_content = (
            2 * (cumulative_chars[end] - cumulative_chars[start]) > cumulative_chars[-1]
            and cumulative_content_tags[end] > cumulative_content_tags[start]
        )
        if wraps_content and not _NON_WRAPPER_PATTERN.search(tokens[start][4]):
            normalized[start], normalized[end] = (
                ("", "", slash, "div", "") for slash in ("", "/")
            )
    return normalized


def _tokens_to_lines(tokens: list[tuple[str, ...]]) -> list[tuple[str, int]]:
    lines, text_parts, boilerplate_parts = [], [], []
    stack, open_tags = [("", UNMARKED)], Counter()
    line_region = FURNITURE

    def flush_line() -> None:
        nonlocal line_region
        if text_parts and (line := _normalize_text(text_parts)):
            lines.append((line, line_region))
        elif boilerplate_parts and (line := _normalize_text(boilerplate_parts)):
            lines.append((line, FURNITURE))
        text_parts.clear()
        boilerplate_parts.clear()
        line_region = FURNITURE

    def close_tag(tag: str) -> None:
        closed_tag = None if open_tags.get(tag) else tag
        while closed_tag != tag:
            closed_tag, _ = stack.pop()
            open_tags[closed_tag] -= 1

    for content, _, slash, tag, attributes in tokens:
        current_region, tag = stack[-1][1], tag.lower()
        if content:
            (boilerplate_parts if current_region == FURNITURE else text_parts).append(
                content
            )
            if (
                current_region > line_region
                and not content.isspace()
                and (current_region == ARTICLE or not open_tags["a"])
            ):
                line_region = current_region
        elif tag:
            if tag in _BLOCK_TAGS:
                flush_line()
                if tag != "br":
                    close_tag("p")
            if slash or (tag in _SIBLING_CLOSED_TAGS and stack[-1][0] == tag):
                close_tag(tag)
            if (
                not slash
                and tag not in _VOID_TAGS
                and not (tag == "svg" and attributes.endswith("/"))
            ):
                stack.append(
                    (
                        tag,
                        _classify_region(
                            tag, attributes, stack[-1][1], open_tags["article"]
                        ),
                    )
                )
                open_tags[tag] += 1
    flush_line()
    return lines


def _normalize_text(parts: list[str]) -> str:
    return " ".join(unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", "".join(parts))).split())


def _classify_region(
    tag: str, attributes: str, parent_region: int, article_depth: int
) -> int:
    """Return the region an element opens. Nested articles are treated as reader comments."""
    if tag in ("html", "body"):
        return parent_region
    matches = _ATTRIBUTE.findall(attributes.lower())
    values = {name: value.strip("\"'") for name, value in matches}
    if tag == "main" or values.get("role") == "main":
        return max(parent_region, MAIN)
    if (
        parent_region == FURNITURE
        or tag in _BOILERPLATE_TAGS
        or (values and _has_boilerplate_attributes(values))
    ):
        return FURNITURE
    if tag == "article":
        return FURNITURE if article_depth else ARTICLE
    return FURNITURE if tag == "header" and parent_region == UNMARKED else parent_region


def _has_boilerplate_attributes(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return True
    return any(
        not _BOILERPLATE_KEYWORDS.isdisjoint(
            re.split("[-_]", name.rstrip("0123456789"))
        )
        for attribute in ("class", "id", "role")
        for name in attributes.get(attribute, "").split()
        if not name.startswith(_DESCRIPTIVE_PREFIXES)
    )

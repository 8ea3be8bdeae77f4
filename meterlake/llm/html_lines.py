"""Extract candidate lines of article text from an HTML page."""

import re
from collections import Counter
from html import unescape
from itertools import groupby

# (text, is_prose) pairs, where is_prose means the markup identifies the line as article body text.
Lines = list[tuple[str, bool]]

# Tag groups, in order: void elements, block elements that start a new line, prose containers,
# elements implicitly closed by a sibling with the same tag, and boilerplate elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section
    summary table td th tr ul""".split()
)
_PROSE_TAGS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre td th".split())
_ITEM_TAGS = frozenset("dd dt li td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer iframe label menu nav noscript select svg template".split()
)
# Keywords in a class, id or role attribute that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related share sidebar social sponsor
    sponsored subscribe""".split()
)
# Modifier classes such as has-sidebar or tag-cookies describe the page, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*"
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|textarea|title)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^=>]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_SEPARATOR_PATTERN = re.compile(r"[\s|·/>»]*")

# Bit flags that a text run inherits from its enclosing elements. _FURNITURE marks boilerplate.
_FURNITURE, _FORM, _LINK, _PROSE, _MAIN, _ARTICLE = (1 << bit for bit in range(6))
_TAG_FLAGS = {
    "a": _LINK,
    "form": _FORM,
    **dict.fromkeys(_PROSE_TAGS, _PROSE),
    **dict.fromkeys(_BOILERPLATE_TAGS, _FURNITURE),
}


def _content_flags(tag: str, attributes: str, parent_flags: int) -> int:
    """Compute the flags for an element's content from its tag, attributes and parent's flags."""
    flags = parent_flags | _TAG_FLAGS.get(tag, 0)
    keywords = {tag}
    if attributes and tag not in ("html", "body"):
        attrs = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
        }
        identifiers = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        keywords.update(
            re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", identifiers))
        )
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        if is_hidden or not keywords.isdisjoint(_BOILERPLATE_WORDS):
            flags |= _FURNITURE
        if attrs.get("role") in ("main", "article") and tag != "article":
            tag = attrs["role"]
    # Some sites wrap a whole page in a form, or in an element named after its sidebar.
    if tag == "main":
        return flags & ~(_FURNITURE | _FORM) | _MAIN
    if tag == "article":
        return flags & ~_FORM | _ARTICLE
    # Keep headers inside an article or main element, since they contain the headline.
    return (
        flags | _FURNITURE
        if "header" in keywords and not flags & (_ARTICLE | _MAIN)
        else flags
    )


class _OpenElementStack:
    """Stack of open elements that handles missing end tags the way a browser would."""

    def __init__(self) -> None:
        self._stack = [("", "", 0)]  # (tag, innermost block tag, flags)
        self._open = Counter()

    @property
    def marks(self) -> int:
        return self._stack[-1][2]

    def close(self, tag: str) -> None:
        depth = self._open[tag]
        while depth and self._open[tag] == depth:
            self._open[self._stack.pop()[0]] -= 1

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and self._stack[-1][1] == "p":
            self.close("p")
        if tag in _ITEM_TAGS and self._stack[-1][1] == tag:
            self.close(tag)
        block_tag = tag if tag in _BLOCK_TAGS else self._stack[-1][1]
        self._stack.append(
            (tag, block_tag, _content_flags(tag, attributes, self.marks))
        )
        self._open[tag] += 1


def _extract_text_runs(html: str) -> list[tuple[int, int, str]]:
    """Return (line number, flags, text) for the possibly empty text run after each tag."""
    parts = _MARKUP_PATTERN.split(html)
    stack = _OpenElementStack()
    line_number = 0
    runs = [(0, 0, parts[0])]
    for closing, tag, attributes, text in zip(
        *(parts[group::5] for group in (2, 3, 4, 5))
    ):
        if tag:
            tag = tag.lower()
            line_number += tag in _BLOCK_TAGS
            if closing:
                stack.close(tag)
            elif tag not in _VOID_TAGS and not re.search(
                r"""(^|["'\s])/\Z""", attributes[-2:]
            ):
                stack.open(tag, attributes)
        runs.append((line_number, stack.marks, text))
    return runs


def extract_candidate_lines(html: str) -> Lines:
    """Return the page's lines in order, with HTML entities decoded and whitespace collapsed.

    Drops content marked up as boilerplate, content outside the ``article`` element (falling back
    to ``main``) if the page has one, and link-only lines outside an article.
    """
    runs = [
        run for run in _extract_text_runs(html) if not run[1] & (_FURNITURE | _FORM)
    ]
    region = next(
        (flag for flag in (_ARTICLE, _MAIN) if any(run[1] & flag for run in runs)), 0
    )
    region_runs = (run for run in runs if run[2] and run[1] & region == region)
    lines = []
    for _, line_runs in groupby(region_runs, key=lambda run: run[0]):
        fragments = [(flags, unescape(text)) for _, flags, text in line_runs]
        text = " ".join("".join(fragment for _, fragment in fragments).split())
        non_link_text = "".join(
            fragment for flags, fragment in fragments if not flags & _LINK
        )
        if text and (
            region == _ARTICLE or not _SEPARATOR_PATTERN.fullmatch(non_link_text)
        ):
            is_prose = any(flags & (_PROSE | _LINK) == _PROSE for flags, _ in fragments)
            lines.append((text, region == _ARTICLE and is_prose))
    return lines

"""A single-pass, linear-time parser for the block structure of HTML pages that tolerates malformed markup."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

# Semantic roles of page sections, mapped to the tags and attribute tokens that commonly indicate them.
ROLES = {
    "content": (
        "article main",
        "article body content entry main post prose story text",
    ),
    "menu": (
        "menu nav",
        "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip toolbar",
    ),
    "header": ("header", "banner brand branding hdr header logo masthead topbar"),
    "footer": (
        "footer",
        "colophon contentinfo copyright foot footer ftr imprint legal",
    ),
    "sidebar": (
        "aside",
        "aside complementary popular rail recommended related share sharing side sidebar social tags teaser "
        "trending widget",
    ),
    "notice": (
        "dialog",
        "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    ),
    "advert": (
        "",
        "ad ads adsbygoogle adv advert advertisement advertising adverts promo promoted sponsor sponsored",
    ),
    "form": ("fieldset form", "form login newsletter search signup subscribe"),
    "comments": (
        "",
        "comment comments discussion disqus feedback replies reply respond responses thread",
    ),
}
ROLE_BITS = {role: 1 << index for index, role in enumerate(ROLES)}

# Block-level tags, grouped by type. Group 0 is reserved for text blocks.
TAG_GROUPS = (
    "",
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "address blockquote caption figcaption figure pre summary",
    "dd dt li",
    "dl menu ol ul",
    "table tbody td tfoot th thead tr",
    "aside body center details dialog div fieldset footer form header hgroup html legend nav section",
    "article main",
)
_TAG_TO_GROUP = {
    tag: group for group, tags in enumerate(TAG_GROUPS) for tag in tags.split()
}
TEXT, PARAGRAPH, HEADLINE, CONTAINER, ARTICLE = 0, *(
    _TAG_TO_GROUP[tag] for tag in ("p", "h1", "div", "article")
)

_TAG_TO_ROLE = {
    tag: ROLE_BITS[role] for role, (tags, _) in ROLES.items() for tag in tags.split()
}
_WORD_TO_ROLE = {
    word: ROLE_BITS[role]
    for role, (_, words) in ROLES.items()
    for word in words.split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (iframe|noscript|script|style|template|textarea|title)(?=[\s/>]) .*? (?:</\1[^>]*+>?|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_ATTRIBUTE_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the role bitmask inferred from an element's attributes, and whether they hide the element."""
    roles, hidden = 0, False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for word in _ATTRIBUTE_WORD_PATTERN.findall(value):
                roles |= _WORD_TO_ROLE.get(word.lower(), 0)
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            hidden = True
    return roles, hidden


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements. Inline elements reuse the node of their enclosing block."""

    tag: str
    node: int
    hidden: bool


class Forest:
    """Nodes of a batch of pages, as parallel lists in document order. Each page has one root, which is its own parent.

    Attributes:
        stops: exclusive end index of each node's subtree.
        groups: each node's index into ``TAG_GROUPS``.
        roles: bitmask of the ``ROLE_BITS`` inferred from each node's tag and attributes.
        texts: decoded, whitespace-normalized text of each text block; empty for elements.
        link_chars: approximate number of characters inside links in each text block.
    """

    def __init__(self, pages: Iterable[str | None]):
        self.parents = []
        self.stops = []
        self.groups = []
        self.roles = []
        self.texts = []
        self.link_chars = []
        for page in pages:
            _PageParser(self).read(page or "")

    def add(
        self, parent: int, group: int, roles: int, text: str = "", link_chars: int = 0
    ) -> int:
        self.parents.append(parent)
        self.stops.append(len(self.parents))
        self.groups.append(group)
        self.roles.append(roles)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.parents) - 1


class _PageParser:
    """Parses one page into a forest. Unclosed elements close with their parent, and unmatched end tags close none."""

    def __init__(self, forest: Forest):
        self._forest = forest
        self._open = [
            _OpenElement("", forest.add(len(forest.parents), CONTAINER, 0), False)
        ]
        self._open_tags = Counter()
        self._link_depth = 0
        self._run = []
        self._run_links = 0
        self._run_roles = 0

    def read(self, page: str) -> None:
        parts = _MARKUP_PATTERN.split(page)
        self._text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end_block()
        while self._open:
            self._close()

    def _text(self, text: str) -> None:
        if self._open[-1].hidden or not self._run and not text.strip():
            return
        if "&" in text:
            # Truncate long character references: Python refuses to parse very long integers, and eight digits
            # already exceed every code point.
            text = html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self._run.append(text)
        if self._link_depth:
            self._run_links += len(text)

    def _end_block(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            self._forest.add(
                self._open[-1].node,
                TEXT,
                self._run_roles,
                text,
                min(self._run_links, len(text)),
            )
        self._run, self._run_links, self._run_roles = [], 0, 0

    def _close(self) -> str:
        tag, node, _ = self._open.pop()
        self._open_tags[tag] -= 1
        self._forest.stops[node] = len(self._forest.stops)
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return tag

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr":
                self._end_block()
            elif tag == "br":
                self._text(" ")
            return
        roles, hidden = _parse_attributes(attributes) if attributes else (0, False)
        parent = self._open[-1]
        if tag in _TAG_TO_GROUP:
            self._end_block()
            while parent.tag == "p" or parent.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
                parent = self._open[-1]
            node = self._forest.add(
                parent.node, _TAG_TO_GROUP[tag], roles | _TAG_TO_ROLE.get(tag, 0)
            )
            self._open.append(
                _OpenElement(
                    tag, node, parent.hidden or hidden and tag not in ("html", "body")
                )
            )
            self._open_tags[tag] += 1
        elif hidden or parent.hidden or tag in _SKIPPED_TAGS:
            if not attributes.endswith("/"):
                self._open.append(_OpenElement(tag, parent.node, True))
                self._open_tags[tag] += 1
        else:
            if tag == "a":
                self._link_depth = len(self._open)
            if not self._run:
                self._run_roles |= roles

    def _end_tag(self, tag: str) -> None:
        if tag in _TAG_TO_GROUP:
            self._end_block()
        elif tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

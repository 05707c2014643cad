"""A simplified DOM that keeps only a page's layout containers and their text.

Paragraphs, headings and list items are stored as text blocks in their container's content leaf,
not as nodes, so pages that share a template have the same tree regardless of article length.
"""

import re
from collections import Counter
from dataclasses import dataclass

from barmill.llm.markup import BLOCK_TAGS, parse_attributes, plain, tokenize_html

CONTENT_TAG = "#text"

# Markup cues. FURNITURE marks boilerplate; higher positive values are stronger article signals.
FURNITURE = -1
UNMARKED = 0
NAMED = 1
MAIN = 2
ARTICLE = 3

# A form is boilerplate unless it contains most of the text, as some sites wrap whole pages in one.
_FORM = -2

# Tags, ARIA roles and class name keywords that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form menu nav noscript object search select svg
    template video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sharing sidebar social sponsor sponsored
    subscribe toolbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())

_CONTAINER_TAGS = frozenset("article center details div header main section".split())
_LAYOUT_TAGS = frozenset("dl ol table td ul".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Modifier classes such as "has-sidebar" or "tag-social" do not indicate an element's purpose.
_MODIFIER_CLASS = re.compile(r"(?<![^\s_-])(?:category|has|no|tag|with)[_-]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass
class Node:
    """A container or content leaf. Parents precede their children; the root's parent is -1."""

    label: str
    parent: int
    cue: int = UNMARKED
    in_article: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    has_headline: bool = False


class PageTree:
    """A parsed page: its ``nodes``, and its ``blocks`` as (leaf index, text) in document order."""

    def __init__(self, html: str):
        self.nodes = [Node("root", -1)]
        self.blocks: list[tuple[int, str]] = []
        self._open = [("", 0)]
        self._open_count: Counter[str] = Counter()
        self._leaves: dict[int, int] = {}

        text_parts, link_parts, in_link = [], [], False
        for tag, attributes, _, text in tokenize_html(html):
            name = tag.lstrip("/")
            is_start_tag = name == tag and name not in _VOID_TAGS
            label, cue = (
                self._describe(name, attributes) if is_start_tag else (name, UNMARKED)
            )
            is_block = name in BLOCK_TAGS or name in _BOILERPLATE_TAGS
            if text_parts and (
                is_block or cue or not is_start_tag and self._ends_node(name)
            ):
                self._add_block(text_parts, link_parts)
                text_parts, link_parts = [], []
            if name == "a":
                in_link = is_start_tag
            if is_start_tag and (is_block or cue or self._open_count.get(name)):
                if name in BLOCK_TAGS or not attributes.endswith("/"):
                    self._start(name, label, cue)
            elif not is_start_tag and self._open_count.get(name):
                self._end(name)
            if text:
                text_parts.append(text)
                if in_link:
                    link_parts.append(text)
        self._add_block(text_parts, link_parts)

    def standings(self) -> list[int]:
        """Score each node as FURNITURE (boilerplate) or by the strength of its article markup.

        A leaf with high link density is boilerplate unless it is the article's longest leaf.
        Wrappers around the main content are never boilerplate.
        """
        nodes = self.nodes
        wrappers = set()
        h1_ancestors = set()
        chars = [node.chars for node in nodes]
        for idx in range(len(nodes) - 1, 0, -1):
            node = nodes[idx]
            if node.has_headline or idx in h1_ancestors:
                h1_ancestors.add(node.parent)
            if (
                idx in wrappers
                or node.cue == MAIN
                or node.cue == ARTICLE
                and idx in h1_ancestors
            ):
                wrappers.add(node.parent)
            if node.cue != FURNITURE or idx in wrappers:
                chars[node.parent] += chars[idx]

        scores = [UNMARKED]
        for idx, node in enumerate(nodes[1:], 1):
            parent_score = scores[node.parent]
            is_wrapper = (
                idx in wrappers or node.cue == _FORM and 2 * chars[idx] > chars[0]
            )
            is_boilerplate = (
                parent_score == FURNITURE or node.cue < UNMARKED and not is_wrapper
            )
            scores.append(FURNITURE if is_boilerplate else max(parent_score, node.cue))

        scored_leaves = [
            (score, node.chars) for score, node in zip(scores, nodes) if node.chars
        ]
        best_score, body_chars = max(scored_leaves, default=(UNMARKED, 0))
        for idx, node in enumerate(nodes):
            is_menu = node.links > 2 and 3 * node.link_chars > 2 * node.chars
            is_body = best_score > UNMARKED and node.chars == body_chars
            if is_menu and not is_body:
                scores[idx] = FURNITURE
        return scores

    def _describe(self, tag: str, attribute_text: str) -> tuple[str, int]:
        """Return an element's label (its tag and class names without digits) and markup cue."""
        if tag in ("html", "body"):
            return tag, UNMARKED
        attributes = parse_attributes(attribute_text) if attribute_text else {}
        label, words = tag, ()
        if "class" in attributes or "id" in attributes:
            label = " ".join([tag, *_NAME_WORD.findall(attributes.get("class", ""))])
            names = f"{attributes.get('class', '')} {attributes.get('id', '')}"
            words = [
                word.lower()
                for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))
            ]
        in_article = self.nodes[self._open[-1][1]].in_article
        is_page_header = (tag == "header" or "header" in words) and not in_article
        if tag in _BOILERPLATE_TAGS and tag != "form" or is_page_header:
            return label, FURNITURE
        if attributes and (
            attributes.get("role") in _BOILERPLATE_ROLES
            or not _BOILERPLATE_WORDS.isdisjoint(words)
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        ):
            return label, FURNITURE
        if tag == "form":
            return label, _FORM
        if tag == "article" or attributes.get("itemprop") == "articleBody":
            return label, ARTICLE
        if tag == "main" or attributes.get("role") == "main":
            return label, MAIN
        has_article_word = tag in (
            "div",
            "section",
            "td",
        ) and not _ARTICLE_WORDS.isdisjoint(words)
        return label, NAMED if has_article_word else UNMARKED

    def _start(self, tag: str, label: str, cue: int) -> None:
        while tag in _CLOSED_BY.get(self._open[-1][0], ()):
            self._end(self._open[-1][0])
        container = self._open[-1][1]
        in_article = self.nodes[container].in_article
        if cue or tag in _CONTAINER_TAGS or tag in _LAYOUT_TAGS and not in_article:
            self.nodes.append(Node(label, container, cue, in_article or cue > UNMARKED))
            container = len(self.nodes) - 1
        self._open.append((tag, container))
        self._open_count[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._open_count[closed_tag] -= 1

    def _ends_node(self, tag: str) -> bool:
        """Return whether closing this inline element may change the current container."""
        if not self._open_count.get(tag):
            return False
        (_, outer_container), (innermost_tag, container) = self._open[-2:]
        return innermost_tag != tag or container != outer_container

    def _add_block(self, text_parts: list[str], link_parts: list[str]) -> None:
        text = plain(text_parts)
        if not text:
            return
        container = self._open[-1][1]
        if container not in self._leaves:
            self._leaves[container] = len(self.nodes)
            self.nodes.append(Node(CONTENT_TAG, container))
        self.blocks.append((self._leaves[container], text))
        leaf = self.nodes[self._leaves[container]]
        leaf.chars += len(text)
        if self._open_count.get("h1"):
            leaf.has_headline = True
        elif link_parts:
            leaf.links += len(link_parts)
            leaf.link_chars += len(plain(link_parts))

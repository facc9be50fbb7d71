"""Parse a web page into a sequence of DOM leaf blocks and extract features for each block."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Inline elements, void elements (no end tag), and elements that render no prose.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "script style template title noscript svg iframe select textarea".split()
)

# Semantic elements, which add a feature to every descendant block.
_SEMANTIC_TAGS = frozenset(
    "article aside blockquote figure footer form header li main nav table".split()
)

# Maps a start tag to the elements with optional end tags that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

# Keywords that identify each page landmark in tags, classes, ids and roles.
_LANDMARK_WORDS = {
    "content": "article main content post entry story text body prose articlebody",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar",
    "header": "header masthead topbar",
    "footer": "footer foot copyright contentinfo legal colophon",
    "sidebar": "aside sidebar side widget related complementary recommended popular rail",
    "notice": "cookie cookies consent notice gdpr alert modal popup dialog disclaimer",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo banner",
    "form": "form button label newsletter subscribe signup login search",
    "comments": "comment comments reply replies discussion responses disqus",
    "extras": "share social tags byline meta",
}
_LANDMARK_BY_WORD = {
    word: landmark
    for landmark, words in _LANDMARK_WORDS.items()
    for word in words.split()
}
_BOILERPLATE_FEATURES = frozenset(
    f"part {landmark}" for landmark in _LANDMARK_WORDS if landmark != "content"
)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,}")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element, with the ancestor context needed to compute block features.

    Attributes:
        path: Tag and landmark features on the path from the root to this element.
        nearest: The innermost landmark.
        block: The innermost block-level element.
        container: The block-level element that encloses ``block``.
        prose: The number of non-link characters in the blocks directly within this element.
    """

    tag: str = ""
    path: frozenset[str] = frozenset()
    nearest: str = "none"
    is_shown: bool = True
    block: Element | None = None
    container: Element | None = None
    prose: int = 0


@dataclass(slots=True)
class Block:
    """A run of text uninterrupted by block-level tags and fully contained in ``element``."""

    element: Element
    text: str = ""
    linked: int = 0
    pieces: list[str] = field(default_factory=list)


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return visible blocks in order, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    # HTMLParser rejects some marked sections and overlong character references that browsers skip.
    parser.feed(
        _OVERLONG_CHARREF_PATTERN.sub(
            "&#0", html.removeprefix("\ufeff").replace("<![", "<! [")
        )
    )
    parser.close()
    return parser.blocks


def extract_block_features(blocks: list[Block]) -> list[tuple[str, ...]]:
    """Return ancestor, text and position features for each block.

    Text and position matter most when no ancestor is a landmark, so those features are crossed
    with landmark presence to give them separate weights in that case.
    """
    non_boilerplate = [
        block.element for block in blocks if _is_outside_boilerplate(block.element)
    ]
    max_prose = (
        max((element.container.prose for element in non_boilerplate), default=0) or 1
    )
    has_article = any("in article" in element.path for element in non_boilerplate)
    has_content = any(element.nearest == "content" for element in non_boilerplate)
    has_landmarks = any(block.element.nearest != "none" for block in blocks)
    title_container = _find_heading_container(blocks)
    features, after_title = [], False
    for block in blocks:
        element, text = block.element, block.text
        landmark = element.nearest
        tag = element.block.tag
        container = element.container
        in_article = "in article" in element.path
        landmark_scope = (
            "itself" if landmark != "none" else "others" if has_landmarks else "nothing"
        )
        outer = container.container
        ancestors = (container, outer, outer.container, outer.container.container)
        title_distance = title_container and (
            ancestors.index(title_container) if title_container in ancestors else "no"
        )
        features.append(
            (
                *element.path,
                f"nearest {landmark}",
                f"tag {tag}",
                f"tag {tag}, nearest {landmark}, in article {in_article}",
                f"plain {_is_outside_boilerplate(element)}, in article {in_article}, has article {has_article}",
                f"links {round(3 * block.linked / len(text))}, paragraph {tag == 'p'}",
                f"after title {after_title}",
                f"named {landmark_scope}, plain {_is_outside_boilerplate(element)}, has content {has_content}",
                f"named {landmark_scope}, with title {title_distance}",
                f"named {landmark_scope == 'itself'}, {tag} in {container.tag}",
                f"named {landmark_scope}, share {round(3 * container.prose / max_prose)}",
                f"named {landmark_scope}, outer share {round(3 * outer.prose / max_prose)}",
                f"named {landmark_scope}, length {min(len(text).bit_length() // 2, 4)}",
                f"named {landmark_scope}, sentence {text[-1] in '.!?'}",
                f"named {landmark_scope == 'itself'}, copyright {'©' in text}",
            )
        )
        after_title = after_title or tag == "h1"
    return features


def _find_heading_container(blocks: list[Block]) -> Element | None:
    """Return the ``h1`` container with the most prose, using the parent if it is a ``header``."""
    h1_containers = (
        block.element.container for block in blocks if block.element.block.tag == "h1"
    )
    candidates = [
        element.container if element.tag == "header" else element
        for element in h1_containers
    ]
    return max(
        reversed(candidates), key=lambda container: container.prose, default=None
    )


def _is_outside_boilerplate(element: Element) -> bool:
    return _BOILERPLATE_FEATURES.isdisjoint(element.path)


class _BlockParser(HTMLParser):
    """Splits HTML into blocks, tracking open elements on a stack and closing unclosed tags."""

    def __init__(self) -> None:
        super().__init__()
        root = Element()
        root.block = root.container = root
        self.blocks: list[Block] = []
        self._open = [root]
        self._open_tags: Counter[str] = Counter()
        self._current: Block | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif (
            tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and self._open[-1].is_shown
        ):
            self._end_block()
            while self._open[-1].block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._open[-1].block.tag)
        if tag not in _VOID_TAGS:
            self._open.append(_create_child_element(self._open[-1], tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.block is closed and closed.is_shown:
                self._end_block()
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        block = self._current
        is_blank = not data.strip()
        if not element.is_shown or (block is None and is_blank):
            return
        if block is None:
            block = self._current = Block(element)
        elif element is not block.element and not is_blank:
            block.element = element.block
        block.pieces.append(data)
        block.linked += len(data.strip()) if self._open_tags["a"] else 0

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        block, self._current = self._current, None
        if block is not None:
            block.text = " ".join("".join(block.pieces).split())
            block.linked = min(block.linked, len(block.text))
            if _is_outside_boilerplate(block.element):
                block.element.container.prose += len(block.text) - block.linked
            self.blocks.append(block)


def _create_child_element(
    parent: Element, tag: str, attributes: dict[str, str | None]
) -> Element:
    is_visible, words = parent.is_shown and tag not in _HIDDEN_TAGS, [tag]
    if attributes:
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        names = " ".join(filter(None, map(attributes.get, _NAMING_ATTRIBUTES)))
        words += map(
            str.lower,
            _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names)),
        )
        is_visible = is_visible and not is_hidden
    # Classes on <html> and <body> describe the whole page, so they are not treated as landmarks.
    landmarks = (
        []
        if tag in ("html", "body")
        else [_LANDMARK_BY_WORD[word] for word in words if word in _LANDMARK_BY_WORD]
    )
    nearest_landmark = min(landmarks, key="content".__eq__, default=parent.nearest)
    path = (
        parent.path.union(f"part {landmark}" for landmark in landmarks)
        if landmarks
        else parent.path
    )
    child = Element(
        tag, path, nearest_landmark, is_visible, parent.block, parent.container
    )
    if tag not in _INLINE_TAGS:
        child.block, child.container = child, parent.block
        child.path = path | {f"in {tag}"} if tag in _SEMANTIC_TAGS else path
    return child

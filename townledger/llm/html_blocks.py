"""Split HTML into visible text blocks and extract tag path, word and shape features for each.

Like a browser, the parser tolerates unclosed and stray tags, markup inside scripts, and truncated pages. It builds no
DOM tree and does not recurse, so it runs in time linear in the page size regardless of nesting depth.
"""

import html
import re
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# HTML elements grouped by layout and parsing behaviour.
BLOCK_TAGS = tuple(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

# Page sections and the keywords that commonly identify them in tags, classes, IDs and ARIA roles.
SECTION_KEYWORDS = {
    "article": "article main content post entry story",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar topbar skip",
    "header": "header masthead banner logo",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side complementary widget related recommended popular trending rail teaser tags",
    "notice": "notice cookie cookies consent gdpr alert dialog modal popup overlay disclaimer announcement",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion"
    " anuncio anuncios anzeige publicidad publicidade publicite reklama werbung",
    "form": "form search login signup subscribe newsletter",
    "comments": "comment comments reply replies respond responses discussion disqus"
    " comentario comentarios commentaire commentaires commenti kommentar kommentare",
    "sharing": "share sharing social follow",
}

_TAG_BITS = {tag: 1 << index for index, tag in enumerate(BLOCK_TAGS)}
_SECTION_BITS = {
    word: 1 << index
    for index, words in enumerate(SECTION_KEYWORDS.values())
    for word in words.split()
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Classes such as has-sidebar or tag-social describe an element's surroundings or topic, not its section type.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")

# Python rejects integer strings with thousands of digits, and eight digits already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

WORD_BUCKETS = 128
_PATH_BYTES = (2 * len(BLOCK_TAGS) + 2 * len(SECTION_KEYWORDS) + 7) // 8
_N_SHAPE_FEATURES = 19
N_FEATURES = 8 * _PATH_BYTES + _N_SHAPE_FEATURES + WORD_BUCKETS

# The features derived from section keywords, located at the end of the tag path features.
SECTION_FEATURES = slice(8 * _PATH_BYTES - 2 * len(SECTION_KEYWORDS), 8 * _PATH_BYTES)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and the state inherited from its ancestors. ``tags`` and ``parts`` (sections) are bitmasks.

    ``aside`` is the ``number`` of the nearest enclosing element marked as a non-article section, or 0 if there is none.
    ``article_aside`` is the value of ``aside`` at the nearest ``<article>``.
    """

    tag: str = ""
    number: int = 0
    block_at: int = 0
    block_tag: str = ""
    depth: int = 0
    container: int = 0
    tags: int = 0
    parts: int = 0
    nearest_parts: int = 0
    aside: int = 0
    article_aside: int = 0
    in_link: bool = False
    is_unread: bool = False


class Block(NamedTuple):
    """A run of inline text, its containing element, and the depth of its common ancestor with the previous block."""

    text: str
    element: Element
    link_share: float
    fork_depth: int


class _BlockParser:
    """Track the stack of open elements and buffer the text of the current block."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [Element()]
        self._open_tags = Counter()
        self._n_elements = 0
        self._pieces: list[str] = []
        self._holder: Element | None = None
        self._link_chars = self._fork_depth = 0

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not text or element.is_unread:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
        self._pieces.append(text)
        self._link_chars += len(text.strip()) * element.in_link
        if not text.isspace() and (
            self._holder is None or element.number < self._holder.number
        ):
            self._holder = element

    def end_block(self) -> None:
        if self._holder and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(
                    text,
                    self._holder,
                    min(self._link_chars / len(text), 1),
                    self._fork_depth,
                )
            )
            self._fork_depth = self._holder.depth
        self._pieces, self._holder, self._link_chars = [], None, 0

    def _close_from(self, stack_index: int) -> None:
        while len(self._stack) > stack_index:
            element = self._stack.pop()
            self._open_tags[element.tag] -= 1
            if element.tag in _TAG_BITS and not element.is_unread:
                self.end_block()
        self._fork_depth = min(self._fork_depth, self._stack[-1].depth)

    def end_tag(self, tag: str) -> None:
        while self._open_tags[tag]:
            current = self._stack[-1]
            if (
                current.tag in _TAG_BITS
                and tag not in _TAG_BITS
                and not current.is_unread
            ):
                return
            self._close_from(len(self._stack) - 1)
            if current.tag == tag:
                return

    def start_tag(self, tag: str, attribute_text: str) -> None:
        is_block = tag in _TAG_BITS
        if is_block:
            while (
                current := self._stack[-1]
            ).block_tag == "p" or current.block_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(current.block_at)
        parent = self._stack[-1]
        if (is_block or tag in ("br", "hr")) and not parent.is_unread:
            self.end_block()
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or tag in SKIPPED_TAGS
            and attribute_text.endswith("/")
        ):
            return

        section_bits = _SECTION_BITS.get(tag, 0)
        is_skipped = parent.is_unread or tag in SKIPPED_TAGS
        for name, value in _ATTRIBUTE.findall(attribute_text):
            name = name.lower()
            if name in ("class", "id", "role", "itemprop"):
                for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", value)):
                    section_bits |= _SECTION_BITS.get(word.lower(), 0)
            elif name == "hidden" or name == "style" and _INVISIBLE_STYLE.search(value):
                is_skipped = True

        self._n_elements += 1
        self._open_tags[tag] += 1
        aside = (
            self._n_elements
            if section_bits & ~_SECTION_BITS["article"]
            else parent.aside
        )
        self._stack.append(
            Element(
                tag=tag,
                number=self._n_elements,
                block_at=len(self._stack) if is_block else parent.block_at,
                block_tag=tag if is_block else parent.block_tag,
                depth=parent.depth + is_block,
                container=(
                    self._stack[parent.block_at].number
                    if is_block
                    else parent.container
                ),
                tags=parent.tags | _TAG_BITS.get(tag, 0),
                parts=parent.parts | section_bits,
                nearest_parts=section_bits or parent.nearest_parts,
                aside=aside,
                article_aside=aside if tag == "article" else parent.article_aside,
                in_link=parent.in_link or tag == "a",
                is_unread=is_skipped,
            )
        )


def split_blocks(page: str) -> list[Block]:
    """Return the visible text blocks in document order, with character references decoded and whitespace collapsed.

    A block ends where a block-level element starts or ends, and at a line break.
    """
    parser = _BlockParser()
    position = int(page.startswith("\N{BYTE ORDER MARK}"))
    while markup := _MARKUP.search(page, position):
        parser.add_text(page[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attribute_text = markup.groups("")
        tag = tag.lower()
        if is_end_tag:
            parser.end_tag(tag)
        elif tag in RAW_TEXT_TAGS:
            position = _RAW_TEXT_END[tag].search(page, position).start()
        elif tag:
            parser.start_tag(tag, attribute_text)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks


def label_blocks_from_markup(blocks: Sequence[Block]) -> list[bool]:
    """Label each block as main text if it is inside an ``<article>`` and in no other section.

    Headings in the article's header also count. The ``<article>`` containing the ``<h1>`` is accepted regardless of
    its attributes, so a class such as ``comments-open`` does not make it a comment section.
    """
    elements = [block.element for block in blocks]
    allowed_asides = {
        0,
        *(element.article_aside for element in elements if element.block_tag == "h1"),
    }

    def is_article_content(element: Element) -> bool:
        is_headline = (
            element.block_tag in HEADINGS
            and element.nearest_parts & _SECTION_BITS["header"]
        )
        aside = element.article_aside if is_headline else element.aside
        return bool(element.tags & _TAG_BITS["article"]) and aside in allowed_asides

    return list(map(is_article_content, elements))


def _common_ancestor_distances(
    blocks: Sequence[Block], anchor_index: int
) -> np.ndarray:
    """Return the number of levels from the anchor block up to its lowest common ancestor with each block."""
    fork_depths = [block.fork_depth for block in blocks]
    depth = blocks[anchor_index].element.depth
    before, after = (
        np.minimum.accumulate([depth, *side])
        for side in (fork_depths[anchor_index:0:-1], fork_depths[anchor_index + 1 :])
    )
    return depth - np.concatenate([before[:0:-1], after])


def extract_block_features(blocks: Sequence[Block]) -> np.ndarray:
    """Return a row of ``N_FEATURES`` per block of a page: tag path, shape and hashed word features, in that order."""
    features = np.zeros((len(blocks), N_FEATURES), np.float32)
    if not blocks:
        return features
    container_chars = Counter()
    aside_chars = Counter()
    for text, element, link_density, _ in blocks:
        container_chars[element.container] += len(text) * (1 - link_density) + 1
        aside_chars[element.aside] += len(text) * (1 - link_density) + 1
    max_chars = max(container_chars.values())
    total_chars = container_chars.total()
    headlines = {
        i: block.element
        for i, block in enumerate(blocks)
        if block.element.block_tag == "h1"
    }
    headline_containers = {element.container for element in headlines.values()}
    headline_asides = {0, *(element.aside for element in headlines.values())}
    headline_distances = (
        _common_ancestor_distances(blocks, max(headlines)).tolist()
        if headlines
        else [0] * len(blocks)
    )
    markup_labels = label_blocks_from_markup(blocks)
    has_article = any(markup_labels)

    tag_paths = []
    shape_features = []
    previous = Element()
    for row, (text, element, link_density, fork_depth), distance, in_article in zip(
        features, blocks, headline_distances, markup_labels
    ):
        tag_bits = element.tags << len(BLOCK_TAGS) | _TAG_BITS.get(element.block_tag, 0)
        section_bits = element.parts << len(SECTION_KEYWORDS) | element.nearest_parts
        tag_paths.append(
            (tag_bits << 2 * len(SECTION_KEYWORDS) | section_bits).to_bytes(_PATH_BYTES)
        )
        words = text.lower().encode().split()
        buckets = (
            np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORD_BUCKETS
        )
        row[-WORD_BUCKETS:] = np.bincount(buckets, minlength=WORD_BUCKETS) / len(words)
        shape_features.append(
            (
                min(len(words), 100) ** 0.5 / 5,
                1 / len(words),
                link_density,
                text[-1] in ".!?。",
                "©" in text,
                container_chars[element.container] / max_chars,
                container_chars[element.container] / total_chars,
                element.container in headline_containers,
                element.container == previous.container,
                min(previous.depth - fork_depth, 4) / 2,
                min(element.depth - fork_depth, 4) / 2,
                bool(headline_containers),
                min(distance, 4) / 2,
                element.aside != 0,
                element.aside in headline_asides,
                element.aside == element.article_aside,
                aside_chars[element.aside] / total_chars,
                in_article,
                has_article and not in_article,
            )
        )
        previous = element
    features[:, : 8 * _PATH_BYTES] = np.unpackbits(
        np.frombuffer(b"".join(tag_paths), np.uint8)
    ).reshape(len(blocks), -1)
    features[:, 8 * _PATH_BYTES : -WORD_BUCKETS] = shape_features
    return features

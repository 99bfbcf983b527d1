"""Parse a web page into a tree of block elements and their text, tolerating malformed HTML."""

import re
from dataclasses import dataclass, field
from html import unescape

# Tags that may contain an article, tags that only delimit a text block, and tags with no readable content.
CONTAINERS = frozenset(
    "article aside center details dialog div fieldset figure footer form header main menu nav section td".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption hgroup legend li ol p pre summary table tbody tfoot th thead tr "
    "ul".split()
)
NON_CONTENT_TAGS = "script style title textarea noscript template svg iframe select button object canvas video audio".split()
VOID = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)

# The open elements that each start tag implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and words in classes, ids and roles, that identify the boilerplate around an article.
NOISE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
NOISE_WORDS = ADVERT_WORDS | frozenset(
    "alert alertdialog banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo "
    "cookie cookies copyright dialog discussion disqus foot footer gdpr header login masthead menu menubar modal nav "
    "navbar navigation newsletter notice pager pagination popup related replies reply respond search share sharing "
    "side sidebar signup social subscribe toolbar topbar widget".split()
)
# Noise words that can also name part of an article, as in "side-effects" or "related-work".
AMBIGUOUS_NOISE_WORDS = frozenset("discussion foot related search side".split())
# Noise words that almost never name part of an article.
STRONG_NOISE_WORDS = ADVERT_WORDS | frozenset(
    "breadcrumbs comment comments disqus footer nav navbar sidebar".split()
)
# A class such as "entry-header" names the header of the article, not of the page.
ARTICLE_WORDS = frozenset("article entry post story".split())
# Class prefixes that describe a state or a topic, as in "has-sidebar" or "tag-cookies".
QUALIFIERS = frozenset("category has is no tag with without".split())

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>"""
    r"|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in NON_CONTENT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(
    r"&#\d{100,};?"
)  # guards against Python's digit limit for int conversion
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True)
class Element:
    tag: str
    parent: int
    name: str  # the tag plus its classes, falling back to its id
    noise: bool = False  # excluded from any enclosing article
    declared: bool = False  # explicitly marked up as the article or main content
    in_article: bool = False
    doubtful: bool = (
        False  # the name suggests noise, but may describe the topic instead
    )
    hidden: bool = False


@dataclass(slots=True)
class Block:
    element: int
    text: str
    link_chars: int


@dataclass
class Page:
    """Elements and blocks in document order. Element 0 is the body, and parents precede their children."""

    elements: list[Element] = field(
        default_factory=lambda: [Element("body", -1, "body")]
    )
    blocks: list[Block] = field(default_factory=list)


def parse(html: str) -> Page:
    html = _OVERLONG_CHAR_REF.sub("\ufffd", html)
    builder = _PageBuilder()
    position = 0
    unclosed_tags = set()
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            builder.text(html[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            builder.end(tag)
        elif tag not in _END_TAG_PATTERNS:
            builder.start(tag, attributes)
        elif tag not in unclosed_tags and not attributes.endswith("/"):
            if end_match := _END_TAG_PATTERNS[tag].search(html, position):
                position = end_match.end()
            elif tag in ("script", "style"):
                position = len(html)
            else:
                unclosed_tags.add(tag)
    builder.text(html[position:])
    builder.end_block()
    return builder.page


def _classify_element(
    tag: str, attributes: str, parent: int, in_article: bool
) -> Element:
    """Build an ``Element``, classifying it as content or noise from its tag and attributes.

    Headers are noise, except for an article's own header, which contains its title. Inline elements are noise only if
    they are adverts or hidden. Heading and section ids are often generated from their text, so an id is only trusted
    if all its words are noise words, or one is a strong noise word.
    """
    if not attributes:
        noise = tag in NOISE_TAGS and not (in_article and tag == "header")
        return Element(
            tag,
            parent,
            tag,
            noise,
            tag in ("article", "main"),
            in_article or tag == "article",
        )
    attrs = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    classes = attrs.get("class", "").split()
    role = attrs.get("role", "")
    element_id = "" if tag in HEADINGS else attrs.get("id", "")
    words_by_name = {
        name: [part.lower() for part in _NAME_PART.findall(name)]
        for name in [*classes, element_id, role]
    }
    relevant_names = {
        name: words
        for name, words in words_by_name.items()
        if QUALIFIERS.isdisjoint(words)
    }
    words = {word for name_words in relevant_names.values() for word in name_words}
    noise_markers = words & (
        NOISE_WORDS if tag in CONTAINERS or tag in TEXT_BLOCKS else ADVERT_WORDS
    ) | NOISE_TAGS & {tag}
    if in_article or words & ARTICLE_WORDS:
        noise_markers -= {"header"}
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    unambiguous_markers = noise_markers - AMBIGUOUS_NOISE_WORDS
    if not NOISE_WORDS.issuperset(words_by_name[element_id]):
        unambiguous_markers &= STRONG_NOISE_WORDS.union(
            [tag], *(words_by_name[name] for name in [*classes, role])
        )
    return Element(
        tag,
        parent,
        name=".".join(
            [
                tag,
                *sorted(
                    name
                    for name in classes or [element_id]
                    if name and name in relevant_names
                ),
            ]
        ),
        noise=bool(hidden or unambiguous_markers),
        declared=tag in ("article", "main")
        or role in ("article", "main")
        or attrs.get("itemprop") == "articleBody",
        in_article=in_article or tag == "article",
        doubtful=bool(noise_markers),
        hidden=bool(hidden),
    )


class _PageBuilder:
    """Builds a page from tags and text. Inline elements are not stored, and their text is dropped if they are noise."""

    def __init__(self):
        self.page = Page()
        self.current = 0
        self.open_tags: dict[str, int] = {}
        self.pieces: list[str] = []
        self.link_chars = 0
        self.in_link = False
        self.muted: list[str] = []

    def text(self, raw: str) -> None:
        if not self.muted:
            self.pieces.append(unescape(raw))
            self.link_chars += len(raw.strip()) if self.in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.page.blocks.append(
                Block(self.current, text, min(self.link_chars, len(text)))
            )
        self.pieces, self.link_chars, self.muted = [], 0, []

    def start(self, tag: str, attributes: str) -> None:
        elements = self.page.elements
        if tag in CONTAINERS or tag in TEXT_BLOCKS:
            self.end_block()
            while elements[self.current].tag == "p" or elements[
                self.current
            ].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            elements.append(
                _classify_element(
                    tag, attributes, self.current, elements[self.current].in_article
                )
            )
            self.current = len(elements) - 1
            self.open_tags[tag] = self.open_tags.get(tag, 0) + 1
        elif tag == "br":
            self.pieces.append(" ")
        elif tag in ("hr", "html", "head", "body"):
            self.end_block()
        elif tag not in VOID:
            self.in_link |= tag == "a" and "href" in attributes.lower()
            if (
                self.muted[-1] == tag
                if self.muted
                else attributes and _classify_element(tag, attributes, 0, True).noise
            ):
                self.muted.append(tag)

    def end(self, tag: str) -> None:
        if self.open_tags.get(tag):
            self.end_block()
            while self._close() != tag:
                pass
        elif self.muted and self.muted[-1] == tag:
            self.muted.pop()
        self.in_link &= tag != "a"

    def _close(self) -> str:
        closed = self.page.elements[self.current]
        self.open_tags[closed.tag] -= 1
        self.current, self.in_link = closed.parent, False
        return closed.tag

"""Tokenize possibly malformed HTML into tags and text runs, each labelled with a kind that can be weighted."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import pairwise, takewhile
from typing import NamedTuple

# Matches comments, declarations and raw text elements (all skipped), or captures a tag's slash, name and attributes.
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*+>?|(script|style|title|textarea)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LETTER = re.compile(r"\w")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncates numeric character references: eight digits already exceed Unicode, and Python rejects thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_INLINE_TAGS = frozenset(
    "a abbr b cite code del em font i img ins kbd mark q s small span strong sub sup time u wbr".split()
)
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
PROSE_TAGS = (
    _HEADING_TAGS | _INLINE_TAGS - {"a", "img"} | {"blockquote", "br", "p", "pre"}
)
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header iframe label menu nav noscript object select svg template
    video""".split()
)
# Keywords in class names, ids and roles that indicate boilerplate or main content.
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header masthead menu modal
    nav navbar navigation newsletter notice overlay pager pagination popup promo related replies reply share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())

# Element roles, ordered from boilerplate to the strongest article signal.
_FURNITURE, _HEADER, _PLAIN, _CONTENT, _ARTICLE = range(5)
# Minimum fraction of the page's non-link words an element needs to qualify as the article, unless it has the title.
_ARTICLE_SHARE = 0.25
# Minimum links for a link-only block to count as a menu, and maximum words in a title plus byline.
_MENU_LINKS, _TITLE_WORDS = 3, 30

BREAK = None


class Token(NamedTuple):
    """A run of ``count`` words or tags of one ``kind``. For tags, ``text`` is empty, or ``BREAK`` at a block boundary."""

    kind: str
    count: int
    text: str | None


def _classify_element(name: str, attributes: str) -> int:
    if name in _BOILERPLATE_TAGS:
        return _HEADER if name == "header" else _FURNITURE
    keywords = set()
    if attributes and name not in ("html", "body", "main"):
        for key, *values in _ATTRIBUTE.findall(attributes):
            key, value = key.lower(), "".join(values)
            is_hidden = key == "hidden" or (key, value) == ("aria-hidden", "true")
            if is_hidden or key == "style" and _INVISIBLE.search(value):
                return _FURNITURE
            if key in ("class", "id", "role", "itemprop") and name not in _HEADING_TAGS:
                keywords.update(map(str.lower, _NAME_PART.findall(value)))
    if boilerplate_keywords := keywords & _BOILERPLATE_NAMES:
        return _HEADER if boilerplate_keywords == {"header"} else _FURNITURE
    if name == "article":
        return _ARTICLE
    return (
        _CONTENT
        if name == "main"
        or name in ("div", "section", "td")
        and keywords & _CONTENT_NAMES
        else _PLAIN
    )


class _Element:
    __slots__ = (
        "name",
        "parent",
        "role",
        "block",
        "linked",
        "words",
        "total",
        "links",
        "titled",
        "dropped",
        "inside",
    )

    def __init__(self, name: str, parent: _Element | None, role: int) -> None:
        self.name = name
        self.parent = parent
        self.role = role
        self.block = self if parent is None or name in _BLOCK_TAGS else parent.block
        self.linked = name == "a" or parent is not None and parent.linked
        self.words = self.total = self.links = 0
        self.titled = name == "h1"
        self.dropped = self.inside = False


class Page:
    """A parsed HTML page with menus and markup-identified boilerplate removed.

    If ``trust_markup`` is false, tag names and attributes are ignored when assigning element roles.
    """

    def __init__(self, html: str, trust_markup: bool = True) -> None:
        self._trust_markup = trust_markup
        self._elements = [_Element("html", None, _PLAIN)]
        # Each event is (element, value, text), where value is "<", "</" or the word count of the text.
        self._events: list[tuple[_Element, str | int, str]] = []
        self._parse(html)
        self._drop_furniture()

    def _parse(self, html: str) -> None:
        stack = self._elements[:]
        open_tag_counts = Counter()
        events = self._events

        def close_tag(name: str) -> None:
            while open_tag_counts[name]:
                element = stack.pop()
                open_tag_counts[element.name] -= 1
                events.append((element, "</", ""))
                if element.name == name:
                    return

        parts = [*_MARKUP.split(html), None, None, None, None]
        for text, slash, name, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                text = unescape(
                    _LONG_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
                )
                word_count = len(text.split())
                stack[-1].words += (
                    word_count if _LETTER.search(text) and not stack[-1].linked else 0
                )
                events.append((stack[-1], word_count, text))
            if not name:
                continue
            name = name.lower()
            if slash:
                close_tag(name)
                continue
            if name in _BLOCK_TAGS and name != "br":
                close_tag("p")
            if name in _IMPLICITLY_CLOSED_TAGS and name in (
                stack[-1].name,
                stack[-1].block.name,
            ):
                close_tag(name)
            element = _Element(
                name,
                stack[-1],
                _classify_element(name, attributes) if self._trust_markup else _PLAIN,
            )
            self._elements.append(element)
            events.append((element, "<", ""))
            if name not in _VOID_TAGS and not (
                attributes.endswith("/") and name != "a" and name not in _BLOCK_TAGS
            ):
                stack.append(element)
                open_tag_counts[name] += 1

    def _sum_words(self) -> None:
        """Aggregate each subtree's non-link words, links and title flag, ignoring dropped words and titles."""
        for element in self._elements:
            element.total = 0 if element.dropped else element.words
            element.links = int(element.name == "a")
            element.titled = element.name == "h1" and not element.dropped
        for element in reversed(self._elements[1:]):
            element.parent.total += element.total
            element.parent.links += element.links
            element.parent.titled |= element.titled

    def _drop_furniture(self) -> None:
        """Drop boilerplate, except for headings in an article's header and wrappers around the whole page."""
        self._sum_words()
        root = self._elements[0]
        in_article, in_article_header = set(), set()
        for element in self._elements[1:]:
            parent, role = element.parent, element.role
            is_wrapper = (
                role == _FURNITURE and element.titled and 2 * element.total > root.total
            )
            if role >= _CONTENT or parent in in_article:
                in_article.add(element)
            if (
                parent in in_article_header
                and element.name in _HEADING_TAGS
                and role == _PLAIN
            ):
                continue
            is_menu = (
                element.links >= _MENU_LINKS
                and not element.total
                and not element.titled
            )
            element.dropped = (
                parent.dropped
                or role < _PLAIN
                and not is_wrapper
                or is_menu
                and element.block is element
            )
            is_article_header = (
                role == _HEADER and parent in in_article and not parent.dropped
            )
            if is_article_header or parent in in_article_header and role != _FURNITURE:
                in_article_header.add(element)
        self._sum_words()

    def _declared_core(self) -> _Element | None:
        """Return the main content element declared by the markup, or ``None`` if no candidate qualifies."""
        min_words = max(_ARTICLE_SHARE * self._elements[0].total, 1)
        candidates = (
            el
            for el in self._elements
            if el.role >= _CONTENT and (el.titled or el.total >= min_words)
        )
        ranked = sorted(
            candidates, key=lambda el: (el.role, el.titled, el.total), reverse=True
        )
        content = next(iter(ranked), None)
        # Among nested containers, pick the innermost that still holds the title and most of the non-link words.
        for candidate in ranked:
            if (
                candidate.role == content.role
                and candidate.titled
                and 2 * candidate.total > ranked[0].total
            ):
                content = candidate
        return content

    def _prose(self) -> Counter[_Element]:
        """Count the non-link words in each element's direct child blocks."""
        word_counts = Counter()
        for element in self._elements:
            word_counts[element.block.parent or element.block] += (
                0 if element.dropped else element.words
            )
        return word_counts

    def _densest_core(self) -> _Element:
        """Return the element whose child blocks have the most non-link words, expanded to its title or sibling sections."""
        densest = ancestor = self._prose().most_common(1)[0][0]
        while ancestor.parent is not None and not ancestor.titled:
            ancestor = ancestor.parent
        should_expand = (
            ancestor.total - densest.total <= _TITLE_WORDS
            or densest.name == "section"
            and densest.parent is ancestor
        )
        return (
            ancestor
            if should_expand and ancestor.name not in ("html", "body")
            else densest
        )

    def _parts(self, content: _Element) -> list[_Element]:
        """Return the content element and, unless it is a complete declared article, the siblings that may continue it."""
        if (
            content.role == _ARTICLE
            or content.role == _CONTENT
            and content.titled
            and content.total > _TITLE_WORDS
        ):
            return [content]
        word_counts = self._prose()

        def is_continuation(sibling: _Element) -> bool:
            is_similar = (
                sibling.name == content.name
                and word_counts[sibling] > 0
                and (content.role != _CONTENT or content.titled)
            )
            return (is_similar or sibling.role == content.role == _CONTENT) and not (
                content.titled and sibling.titled
            )

        siblings = [
            el
            for el in self._elements
            if el.parent is content.parent and (el.total or el is content)
        ]
        index = siblings.index(content)
        preceding = (
            []
            if content.titled
            else list(takewhile(is_continuation, reversed(siblings[:index])))
        )
        return [
            *reversed(preceding),
            content,
            *takewhile(is_continuation, siblings[index + 1 :]),
        ]

    def tokens(self) -> list[Token]:
        """Return the tokens in document order, collapsing each boilerplate subtree into a single tag.

        The main content is the ``declared`` article, falling back to the ``densest`` element, plus any siblings that
        may continue it. The kind of a word, link or tag token records whether it is ``inside`` or ``outside`` that
        content. Tags delimiting a content section are ``edge`` tokens, whose penalty the section's words must
        outweigh. No edge is emitted between a title and its body text.
        """
        declared = self._declared_core()
        content, strategy = (
            (declared, "declared") if declared else (self._densest_core(), "densest")
        )
        sections = self._parts(content)
        boundaries = {
            (section, marker) for section in sections for marker in ("<", "</")
        }
        word_count = 0
        for section, next_section in pairwise(sections):
            word_count += section.total
            if sections[0].titled and word_count <= _TITLE_WORDS:
                boundaries -= {(section, "</"), (next_section, "<")}
        content_roots = set(sections)
        for element in self._elements:
            element.inside = (
                element in content_roots
                or element.parent is not None
                and element.parent.inside
            )
        tokens = []
        for element, value, text in self._events:
            name = element.name
            location = f"{'inside' if element.inside else 'outside'} {strategy}"
            if text:
                if not element.dropped:
                    tokens.append(
                        Token(
                            f"{'link' if element.linked else 'word'} {location}",
                            value,
                            text,
                        )
                    )
                continue
            if element.dropped and (value == "</" or element.parent.dropped):
                continue
            if (element, value) in boundaries:
                kind = f"edge of {strategy}"
            else:
                tag_label = (
                    "furniture"
                    if element.dropped
                    else (
                        name if name in _BLOCK_TAGS or name in _INLINE_TAGS else "other"
                    )
                )
                kind = f"tag {tag_label} {location}"
            tokens.append(Token(kind, 1, BREAK if name in _BLOCK_TAGS else ""))
        return tokens


def blocks(tokens: Iterable[Token]) -> Iterator[tuple[int, int, str]]:
    """Yield ``(start, end, text)`` for each non-empty block, with whitespace normalized.

    The end-exclusive range runs from the block's first token containing words through its last.
    """
    fragments, word_token_indices = [], []
    for index, (_, count, text) in enumerate([*tokens, Token("", 0, BREAK)]):
        if text is BREAK:
            if word_token_indices:
                yield word_token_indices[0], word_token_indices[-1] + 1, " ".join(
                    "".join(fragments).split()
                )
            fragments, word_token_indices = [], []
        elif text:
            fragments.append(text)
            word_token_indices += [index] * (count > 0)


def plain_text(tokens: Iterable[Token]) -> str:
    """Render tokens as plain text, one block per line."""
    return "\n".join(text for _, _, text in blocks(tokens))

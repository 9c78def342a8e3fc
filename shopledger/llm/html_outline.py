"""Parse an HTML page into text blocks and score its containers for main content extraction."""

import re
from collections import Counter
from html.parser import HTMLParser

# Candidate containers for the main content, and all other elements that end a text block.
_CONTAINER_TAGS = frozenset("article center div main section td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li menu nav ol p pre summary table tbody tfoot
    th thead tr ul""".split()
)
# Void elements and document-level wrappers.
_IGNORED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Open elements that a start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Page region types. A frame (page layout) is not content, but an article nested in it is.
_CONTENT, _FRAME, _CLUTTER = range(3)
_LAYOUT_TAGS = frozenset("form header nav".split())
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe menu noscript object script select style svg
    template textarea title video""".split()
)
# Keywords in an element's class, id or role that indicate its region type.
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_LAYOUT_WORDS = frozenset(
    "form header masthead menu nav navbar navigation side sidebar".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer gdpr modal newsletter notice
    pager pagination popup promo related replies reply share sharing social sponsor sponsored
    subscribe widget""".split()
)
# Classes that describe an element's state or topic, such as "has-sidebar" or "tag-social".
_MODIFIER = re.compile(r"(?:^|\s)(?:has|is|no|with|without|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBERED = re.compile(r"[^\s_-]*\d\S*")
_MARKUP = re.compile(r"<[A-Za-z/!?]")
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")

# A parent inherits this fraction of a container's score, so it only wins by combining several.
_SCORE_PROPAGATION_FACTOR = 0.6
_TAG_BONUS = {"article": 3.0, "main": 2.0}
_TITLE_BONUS = 2.0
_MAX_PATH_SEGMENTS = 8
# Minimum link count and link density for an element to be treated as a menu.
_MENU_LINKS, _MENU_SHARE = 3, 0.8
_MENU_TAGS = frozenset("div ol section table td ul".split())


class _Element:
    """An HTML element with its range of text blocks and its text statistics."""

    def __init__(self, tag: str, part: int, path: tuple[str, ...], start: int):
        self.tag = tag
        self.part = part
        self.path = path
        self.first = start
        self.end = start
        self.score = self.chars = self.link_chars = self.links = 0
        self.has_title = False


class Outline(HTMLParser):
    """A parsed HTML page. Containers are identified by a selector-like path of tags and classes."""

    def __init__(self, html: str):
        super().__init__()
        self._blocks: list[str] = []
        self._containers: list[_Element] = []
        self._pending: list[str] = []
        self._open = [_Element("body", _CONTENT, ("body",), 0)]
        self._open_blocks = self._open.copy()
        self._open_tags = Counter()
        # Browsers treat a marked section as a comment, whereas HTMLParser may reject it.
        self.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html.replace("<![", "<!-[")))
        # If the page is truncated inside a tag or comment, close() would emit it as text.
        if not _MARKUP.match(self.rawdata):
            self.close()
        self._end_block()
        while self._open:
            self._pop()

    def scores(self) -> dict[str, float]:
        """Return the highest score among non-empty containers per path, inner containers first."""
        scores = {}
        for container in self._containers:
            has_title = container.has_title and container.tag != "body"
            bonus = _TAG_BONUS.get(container.tag, _TITLE_BONUS if has_title else 1.0)
            path = ">".join(container.path)
            scores[path] = max(scores.get(path, 0.0), bonus * container.score)
        return scores

    def text(self, path: str) -> str:
        """Return the text of all containers matching ``path``, in document order."""
        segments = tuple(path.split(">"))
        blocks = []
        last_end = 0
        for start, end in sorted(
            (x.first, x.end) for x in self._containers if x.path == segments
        ):
            blocks += self._blocks[max(start, last_end) : end]
            last_end = max(last_end, end)
        return "\n\n".join(blocks)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (innermost := self._open_blocks[-1].tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(innermost)
        elif tag == "br":
            self._pending.append(" ")
        if tag in _IGNORED_TAGS:
            return
        attributes = dict(attrs)
        path = self._open[-1].path
        if tag in _CONTAINER_TAGS:
            path = (
                *path[1 - _MAX_PATH_SEGMENTS :],
                _build_path_segment(tag, attributes.get("class") or ""),
            )
        element = _Element(tag, self._part(tag, attributes), path, len(self._blocks))
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_tags.get(tag):
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.part == _CONTENT:
            self._pending.append(data)
            num_chars = len(data.strip())
            element.chars += num_chars
            if self._open_tags.get("a"):
                element.link_chars += num_chars
            else:
                element.score += num_chars

    def _part(self, tag: str, attributes: dict[str, str | None]) -> int:
        parent_part = self._open[-1].part
        if (
            parent_part == _CLUTTER
            or tag in _BOILERPLATE_TAGS
            or attributes
            and _is_hidden(attributes)
        ):
            return _CLUTTER
        # Ignore syntax highlighting classes, such as "comment", inside code.
        is_code = self._open_tags.get("pre") or self._open_tags.get("code")
        words = _name_words(attributes) if attributes and not is_code else set()
        if words & _BOILERPLATE_WORDS and tag != "main":
            return _CLUTTER
        if tag in _TAG_BONUS:
            return _CONTENT
        layout_hints = words & _LAYOUT_WORDS | {tag} & _LAYOUT_TAGS
        if layout_hints == {"header"} and (
            self._open_tags.get("article") or words & {"entry", "post"}
        ):
            return parent_part
        if layout_hints:
            return _FRAME
        # Some sites wrap the whole page in one form.
        return (
            _CONTENT
            if words & _ARTICLE_WORDS and self._open_tags.get("form")
            else parent_part
        )

    def _end_block(self) -> None:
        if self._pending:
            if block := " ".join("".join(self._pending).split()):
                self._blocks.append(block)
            self._pending.clear()

    def _pop(self) -> str:
        element = self._open.pop()
        tag = element.tag
        self._open_tags[tag] -= 1
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._open_blocks.pop()
        if tag in _MENU_TAGS and self._is_menu(element):
            del self._blocks[element.first :]
            while self._containers and self._containers[-1].first >= element.first:
                self._containers.pop()
            return tag
        element.end = len(self._blocks)
        is_container = tag in _CONTAINER_TAGS or not self._open
        if (
            is_container
            and element.end > element.first
            and (element.score or tag in _TAG_BONUS)
        ):
            self._containers.append(element)
        if self._open and element.chars:
            parent = self._open[-1]
            parent.score += element.score * (
                _SCORE_PROPAGATION_FACTOR if is_container else 1
            )
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links + (tag == "a")
            parent.has_title |= tag == "h1" or element.has_title and not is_container
        return tag

    @staticmethod
    def _is_menu(element: _Element) -> bool:
        return (
            element.links >= _MENU_LINKS
            and element.link_chars >= _MENU_SHARE * element.chars
        )


def _build_path_segment(tag: str, classes: str) -> str:
    """Build a ``tag.class`` path segment, dropping or masking class parts that vary by page."""
    stable_classes = _NUMBERED.sub("*", _MODIFIER.sub(" ", classes.lower())).replace(
        ">", " "
    )
    return ".".join([tag, *sorted(set(stable_classes.split()))])


def _name_words(attributes: dict[str, str | None]) -> set[str]:
    names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
    return {word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub(" ", names))}


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    is_hidden_by_css = "display:none" in style or "visibility:hidden" in style
    return (
        is_hidden_by_css
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )

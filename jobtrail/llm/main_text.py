"""Extract the main text of web pages by scoring the DOM tree.

Paragraphs are scored by length and comma count, and the scores propagate to their ancestors. Each element's score is
discounted by its link density, and the highest-scoring element is selected along with its related siblings.
"""

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from jobtrail.llm.texts import with_computed_columns

# HTML tags grouped by parsing and rendering behavior.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address caption dd dt figcaption legend li p pre summary".split()
)
_GROUP_TAGS = frozenset(
    "blockquote details dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
_SECTION_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header html main menu nav section td th".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _GROUP_TAGS | _SECTION_TAGS
_LIST_CONTAINER_TAGS = frozenset("div dl ol section table ul".split())
# Start tag -> (open tags it implicitly closes, scope tags that prevent the close if they lie in between).
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

# Boilerplate is detected by tag, ARIA role, and keywords in the class or id.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"\b(?:ads?|adv|advert\w*|adsbygoogle|adslot|aside|banner|breadcrumbs?|comments?|commentlist|consent|cookies?"
    r"|copyright|discussion|disqus|foot|footer|gdpr|header|login|masthead|menu\w*|modal|nav|navbar|navigation"
    r"|newsletter|notices?|pager|pagination|popup|promo\w*|recommended|related|replies|reply|respond|share|sharing"
    r"|side|sidebar|signup|social|sponsor\w*|subscribe|teasers?|toolbar|topbar|widgets?)\b"
)
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:(?:reader |user )?comments?|replies|leave a (?:comment|reply)|related (?:articles|posts|stories)"
    r"|advertisement)(?: \(\d+\))?:?",
    re.IGNORECASE,
)
# Modifier classes, such as "has-sidebar", describe an element's state or topic rather than its purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|has|is|layout|no|tag|with)[-_]\S*|\S*-(?:closed|enabled|open)(?!\S))"
)
_CONTENT_NAME_PATTERN = re.compile(
    r"\b(?:article|body|content|entry|main|post|story|text)\b"
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python refuses to parse integers with thousands of digits; no valid code point has more than seven.
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_COMMAS = ",\N{FULLWIDTH COMMA}\N{IDEOGRAPHIC COMMA}\N{ARABIC COMMA}"
# The fraction of a paragraph's score added to each ancestor container, nearest first.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_SIBLING_SHARE, _LEAST_SIBLING_SCORE = 0.2, 5
_LINK_DENSITY_THRESHOLD = 0.5


@dataclass(eq=False)
class _Element:
    """A DOM element. ``names`` holds its class and id words, and ``section`` is the nearest scorable container."""

    tag: str
    parent: "_Element | None"
    names: str = ""
    is_furniture: bool = False
    is_article: bool = False
    has_content_name: bool = False
    has_landmark: bool = False
    has_content: bool = False
    n_chars: int = 0
    n_link_chars: int = 0
    points: float = 0.0

    def __post_init__(self) -> None:
        self.section = self if self.tag in _SECTION_TAGS else self.parent.section

    @property
    def link_density(self) -> float:
        return self.n_link_chars / max(1, self.n_chars)

    @property
    def score(self) -> float:
        bonus = 25 if self.is_article else 10 if self.has_content_name else 0
        return (self.points + bonus) * (1 - self.link_density) if self.points else 0.0


class _TextRun(NamedTuple):
    """The text between two tags. Runs in the same text block share a ``block`` index."""

    element: _Element
    block: int
    text: str
    is_link: bool


def extract_main_text(
    pages: DataFrame, column: str = "html", separator: str = "\n"
) -> DataFrame:
    """Add each full page's main content as ``text``, with blocks joined by ``separator``. Does not shuffle.

    Character references are decoded and whitespace within a block is collapsed. Malformed markup is repaired on a
    best-effort basis at any nesting depth. Null pages and pages with no article yield an empty string, and the first
    container wins a tie. Duplicate rows get the same result; columns other than ``text`` pass through.
    """
    return with_computed_columns(
        pages,
        column,
        "text string",
        lambda texts: ((separator.join(extract_main_blocks(t)),) for t in texts),
    )


def extract_main_blocks(page: str) -> list[str]:
    """Return the text blocks of a page's article in document order."""
    elements, runs = _parse_html(page)
    runs = _remove_boilerplate(elements, runs)
    _compute_text_lengths(elements, runs)
    blocks = list(_iter_text_blocks(runs))
    for element, text in blocks:
        _score_paragraph(element, text)

    selected = set(_select_article_elements(elements))
    for element in elements:
        is_link_list = (
            element.tag in _LIST_CONTAINER_TAGS
            and element.link_density > _LINK_DENSITY_THRESHOLD
        )
        if element.parent in selected and not is_link_list:
            selected.add(element)
    return [text for element, text in blocks if element in selected]


def _tokenize_html(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield (preceding text, tag name, is end tag, attributes) for each tag. Comments have an empty tag name."""
    position = 0
    while markup := _MARKUP_PATTERN.search(page, position):
        slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        yield page[position : markup.start()], (
            "" if tag in _RAW_TEXT_TAGS else tag
        ), bool(slash), attributes
        position = markup.end()
        if tag in _RAW_TEXT_TAGS and not slash and not attributes.endswith("/"):
            end_match = re.compile(rf"</{tag}\b", re.IGNORECASE).search(page, position)
            position = end_match.start() if end_match else len(page)
    yield page[position:], "", False, ""


def _parse_html(page: str) -> tuple[list[_Element], list[_TextRun]]:
    """Parse a page into elements (parents before children) and text runs."""
    root = _Element("html", None)
    elements = [root]
    runs = []
    stack = [root]
    depths_by_tag = {}
    block_index = 0

    def get_innermost_depth(tags: tuple[str, ...]) -> int:
        return max(
            (depths_by_tag[tag][-1] for tag in tags if depths_by_tag.get(tag)),
            default=0,
        )

    def close_elements_from(depth: int) -> None:
        while 0 < depth < len(stack):
            depths_by_tag[stack.pop().tag].pop()

    for text, tag, is_end_tag, attributes in _tokenize_html(
        page.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    ):
        if text:
            decoded = html.unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text))
            runs.append(
                _TextRun(
                    stack[-1],
                    block_index,
                    decoded,
                    is_link=bool(depths_by_tag.get("a")),
                )
            )
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            block_index += 1
        if is_end_tag:
            close_elements_from(
                get_innermost_depth(
                    tuple(_HEADING_TAGS) if tag in _HEADING_TAGS else (tag,)
                )
            )
        elif (
            tag
            and tag not in _VOID_TAGS
            and (tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/"))
        ):
            if tag in _BLOCK_TAGS:
                close_elements_from(get_innermost_depth(("p",)))
            tags_to_close, scope_tags = _IMPLICIT_CLOSE_RULES.get(tag, ((), ()))
            if tags_to_close and get_innermost_depth(
                tags_to_close
            ) > get_innermost_depth(scope_tags):
                close_elements_from(get_innermost_depth(tags_to_close))
            element = _create_element(tag, attributes, stack[-1])
            # Per the HTML standard, a nested article is a comment or related content, so treat it as boilerplate.
            element.is_furniture |= tag == "article" and bool(depths_by_tag.get(tag))
            depths_by_tag.setdefault(tag, []).append(len(stack))
            stack.append(element)
            elements.append(element)
    return elements, runs


def _create_element(tag: str, attribute_text: str, parent: _Element) -> _Element:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    class_and_id = _MODIFIER_CLASS_PATTERN.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    names = " ".join(_IDENTIFIER_WORD_PATTERN.findall(class_and_id)).lower()
    role = attributes.get("role", "").lower()
    is_main = "main" in (tag, role)
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    # Ignore page-level classes, which describe layout, and classes inside code, which mark up syntax.
    should_match_names = (
        tag not in ("html", "body")
        and not is_main
        and parent.tag not in ("pre", "code")
    )
    has_boilerplate_name = should_match_names and _BOILERPLATE_NAME_PATTERN.search(
        names
    )
    return _Element(
        tag,
        parent,
        names,
        is_furniture=bool(
            tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or is_hidden
            or has_boilerplate_name
        ),
        is_article="article" in (tag, role)
        or attributes.get("itemprop") == "articleBody",
        has_content_name=is_main
        or bool(should_match_names and _CONTENT_NAME_PATTERN.search(names)),
        has_landmark=is_main or tag == "h1",
    )


def _compute_text_lengths(elements: list[_Element], runs: list[_TextRun]) -> None:
    """Set the total and link character counts of each element's subtree."""
    for element in elements:
        element.n_chars = element.n_link_chars = 0
    for run in runs:
        n_chars = len(run.text.strip())
        run.element.n_chars += n_chars
        run.element.n_link_chars += n_chars * run.is_link
    for element in reversed(elements[1:]):
        element.parent.n_chars += element.n_chars
        element.parent.n_link_chars += element.n_link_chars


def _remove_boilerplate(
    elements: list[_Element], runs: list[_TextRun]
) -> list[_TextRun]:
    """Drop text runs inside boilerplate elements or elements that start with a heading such as "Comments"."""
    _compute_text_lengths(elements, runs)
    for element in reversed(elements[1:]):
        element.parent.has_landmark |= element.has_landmark
        element.parent.has_content |= (
            element.has_content or element.is_article or element.has_content_name
        )
    visited = {elements[0]}
    for run in (run for run in runs if not run.text.isspace()):
        element = run.element
        if (
            element.tag in _HEADING_TAGS
            and element.parent not in visited
            and _BOILERPLATE_HEADING_PATTERN.fullmatch(run.text.strip())
        ):
            element.parent.is_furniture |= not element.parent.has_landmark
        while element not in visited:
            visited.add(element)
            element = element.parent

    def is_page_wrapper(element: _Element) -> bool:
        is_header = element.tag == "header" or "header" in element.names
        contains_article = (
            element.has_landmark
            and not is_header
            or element.tag == "form"
            and element.has_content
        )
        return contains_article and 2 * element.n_chars > elements[0].n_chars

    dropped = set()
    for element in elements:
        if (
            element.parent in dropped
            or element.is_furniture
            and not is_page_wrapper(element)
        ):
            dropped.add(element)
    return [run for run in runs if run.element not in dropped]


def _iter_text_blocks(runs: list[_TextRun]) -> Iterator[tuple[_Element, str]]:
    """Yield the starting element and whitespace-normalized text of each non-empty block."""
    for _, group in groupby(runs, lambda run: run.block):
        block_runs = list(group)
        if text := " ".join("".join(run.text for run in block_runs).split()):
            yield block_runs[0].element, text


def _score_paragraph(element: _Element, text: str) -> None:
    """Add a paragraph's score to its containers: one point (less if short), one per comma, up to three for length."""
    points = (
        min(1, len(text) / 25) + sum(map(text.count, _COMMAS)) + min(3, len(text) / 100)
    )
    container = element.section
    for weight in _ANCESTOR_SCORE_WEIGHTS:
        container.points += points * weight
        if container.parent is None:
            return
        container = container.parent.section


def _select_article_elements(elements: list[_Element]) -> list[_Element]:
    """Return the article enclosing the highest-scoring container, or else that container and its related siblings."""
    best = max(elements, key=lambda element: element.score)
    if not best.score:
        return []
    ancestor = best
    while ancestor and not ancestor.is_article:
        ancestor = ancestor.parent
    if ancestor:
        return [ancestor]

    container = best
    while container.parent and container.parent.n_chars == container.n_chars:
        container = container.parent
    max_subtree_scores = {element: element.score for element in elements}
    for element in reversed(elements[1:]):
        max_subtree_scores[element.parent] = max(
            max_subtree_scores[element.parent], max_subtree_scores[element]
        )

    def is_related_sibling(sibling: _Element) -> bool:
        """Accept siblings with the same tag and names, and also prose if the container has no h1 or main landmark."""
        if (container.names or container.tag == "section") and (
            sibling.tag,
            sibling.names,
        ) == (container.tag, container.names):
            return sibling.link_density < _LINK_DENSITY_THRESHOLD
        is_prose = max_subtree_scores[sibling] >= max(
            _LEAST_SIBLING_SCORE, _SIBLING_SHARE * best.score
        )
        is_standalone_block = (
            sibling.tag in _PARAGRAPH_TAGS or sibling.tag in _GROUP_TAGS
        )
        return (
            not container.has_landmark
            and (is_prose or is_standalone_block)
            and sibling.link_density < _LINK_DENSITY_THRESHOLD / 2
        )

    return [
        element
        for element in elements
        if element is container
        or element.parent is container.parent
        and is_related_sibling(element)
    ]

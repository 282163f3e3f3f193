"""Extract the main text of web pages using line-block text density.

Stripping the markup leaves one line per text block, with empty lines inserted at container boundaries. Text length
summed over a sliding window of lines rises sharply where the article begins and drops to zero where it ends. Markup
hints, such as a line being a link or inside a footer, only adjust the line's weight; density alone decides what is
kept. Extraction runs in the scan stage and needs no shuffle.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from rosterflow.llm.batches import map_rows
from rosterflow.llm.documents import whole_text

# Standard HTML tags, grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 hr li ol p pre td th tr ul".split()
)
_LAYOUT_TAGS = frozenset(
    "address article aside body center details div figure footer form header main nav section summary table".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_PROSE_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th".split())
# Keywords that commonly mark boilerplate in class, id and role attributes.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright disclaimer footer masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe "
    "widget".split()
)
_PAGE_BOILERPLATE_NAMES = _BOILERPLATE_NAMES | {"header"}
# Keywords that only describe a position or container, so "share-buttons" is boilerplate just like "share".
_LAYOUT_NAMES = frozenset(
    "area articles bar block body bottom box button buttons container form icons inner item items left links list "
    "main page panel posts primary right section signup site slot stories thread top unit wrap wrapper".split()
)
# A name with one of these keywords, such as "has-sidebar" or "tag-social", describes content rather than boilerplate.
_MODIFIER_NAMES = frozenset("category enabled free has no tag with without".split())
# Weight of a link-only line. It keeps the density above zero, but cannot start or end a text range.
_MIN_LINE_WEIGHT = 1

# Every alternative also terminates at the end of input, so malformed markup is parsed in a single pass.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_REFERENCE = re.compile(r"&#0*+([0-9]{1,8})?[0-9]*+(?<=[0-9]{9})")


class _Element(NamedTuple):
    """An open HTML element, with flags derived from itself and its ancestors.

    ``furniture`` marks boilerplate, and ``doubtful`` marks a name that only partly matches boilerplate keywords, such
    as "social-impact". ``box`` and ``outer`` are the offsets of the two innermost enclosing layout elements.
    """

    name: str = ""
    furniture: bool = False
    doubtful: bool = False
    form: bool = False
    article: bool = False
    link: bool = False
    block: str = ""
    box: int = 0
    outer: int = 0


class _Line(NamedTuple):
    """A text block, its ``length`` excluding links and whitespace, and the element containing its last words."""

    text: str
    length: int
    element: _Element


def _open_element(
    parent: _Element, name: str, attributes: str, position: int
) -> _Element:
    attrs = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes.lower())
    }
    labels = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
    is_article = name in ("article", "main") or attrs.get("role") in ("article", "main")
    keywords = _BOILERPLATE_NAMES if parent.article else _PAGE_BOILERPLATE_NAMES
    label_words = (
        set(re.findall("[a-z]+", label))
        for label in labels
        if name not in ("html", "body", "main")
    )
    label_words = [
        words
        for words in label_words
        if words & keywords and not words & _MODIFIER_NAMES
    ]
    is_boilerplate = (
        name in _BOILERPLATE_TAGS
        or name == ("form" if parent.article else "header")
        or any(words - keywords <= _LAYOUT_NAMES for words in label_words)
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
    )
    return _Element(
        name,
        # Some sites never close their menu, so <main> does not inherit the boilerplate flag.
        is_boilerplate or (parent.furniture and name != "main"),
        bool(label_words or parent.doubtful) and not is_article,
        name == "form" or parent.form,
        is_article or parent.article,
        # Links usually indicate navigation, but a link in an article heading or paragraph counts as content.
        parent.link
        or (name == "a" and not (parent.article and parent.name in _PROSE_TAGS)),
        name if name in _PARAGRAPH_TAGS or name in _LAYOUT_TAGS else parent.block,
        *(
            (position, parent.box)
            if name in _LAYOUT_TAGS and name != "body"
            else (parent.box, parent.outer)
        ),
    )


def _strip_markup(html: str) -> Iterator[tuple[str, str, _Element]]:
    """Yield, for each tag, the preceding text, the tag name and the element containing that text."""
    stack = [_Element()]
    open_counts = Counter()
    position = 0
    for tag in _MARKUP.finditer(html):
        name = (tag["name"] or "").lower()
        yield html[position : tag.start()], name, stack[-1]
        position = tag.end()

        if tag["closing"] or (
            name == stack[-1].name and name in _IMPLICITLY_CLOSED_TAGS
        ):
            closed_tag = name
        else:
            closed_tag = (
                "p" if name in _PARAGRAPH_TAGS or name in _LAYOUT_TAGS else None
            )
        still_open = open_counts[closed_tag] - 1
        while 0 <= still_open < open_counts[closed_tag]:
            open_counts[stack.pop().name] -= 1
        if (
            name
            and not tag["closing"]
            and name not in _VOID_TAGS
            and not tag["attributes"].endswith((" /", '"/'))
        ):
            stack.append(_open_element(stack[-1], name, tag["attributes"], position))
            open_counts[name] += 1
    yield html[position:], "body", stack[-1]


def _decode_entities(text: str) -> str:
    if "&#" in text:
        # Python refuses to parse integers with thousands of digits; eight already exceed the Unicode range.
        text = _OVERLONG_REFERENCE.sub(r"&#0\1", text)
    return unescape(text)


def _lines(html: str) -> Iterator[_Line]:
    """Yield each text block of a page, dropping inline boilerplate such as a button within other text."""
    parts: list[tuple[str, _Element]] = []
    for text, tag, element in _strip_markup(html):
        if text or tag == "br":
            parts.append((_decode_entities(text) + " " * (tag == "br"), element))
        if parts and (tag in _PARAGRAPH_TAGS or tag in _LAYOUT_TAGS):
            text_elements = [parent for fragment, parent in parts if fragment.strip()]
            if content_elements := [
                parent for parent in text_elements if not parent.furniture
            ]:
                text_elements, parts = content_elements, [
                    part for part in parts if not part[1].furniture
                ]
            if text_elements:
                block = " ".join("".join(fragment for fragment, _ in parts).split())
                link_length = sum(
                    len("".join(fragment.split()))
                    for fragment, parent in parts
                    if parent.link
                )
                yield _Line(
                    block,
                    len(block) - block.count(" ") - link_length,
                    text_elements[-1],
                )
            parts = []


def _find_candidate_lines(lines: list[_Line], min_density: int) -> set[int]:
    """Return the indices of lines whose markup allows them to be main text. A form qualifies if it wraps the page."""
    candidates = [i for i, line in enumerate(lines) if not line.element.furniture]
    if any(lines[i].element.article and lines[i].length for i in candidates):
        return {i for i in candidates if lines[i].element.article}
    non_form = [i for i in candidates if not lines[i].element.form]
    non_form_length, total_length = (
        sum(lines[i].length for i in indices) for indices in (non_form, candidates)
    )
    return set(
        candidates
        if total_length - non_form_length > max(non_form_length, min_density / 2)
        else non_form
    )


def _line_weight(line: _Line, min_density: int) -> int:
    """Return a line's weight. Titles and lines inside an article element get a bonus of ``min_density``."""
    element = line.element
    if not line.length:
        return _MIN_LINE_WEIGHT if element.box else 0
    if (
        element.doubtful
        and element.block not in _PARAGRAPH_TAGS
        and line.length < min_density / 2
    ):
        return 0
    bonus = min_density if element.article or element.block == "h1" else 0
    return (
        _MIN_LINE_WEIGHT
        + bonus
        + (-(-line.length // 2) if element.doubtful else line.length)
    )


def _iter_line_weights(
    lines: list[_Line], window: int, min_density: int
) -> Iterator[tuple[str, int]]:
    """Yield each line's text and weight, inserting ``window`` empty lines at each container boundary."""
    candidates = _find_candidate_lines(lines, min_density)
    previous = None
    # A layout element containing only bare text is treated as a paragraph of its parent.
    containers = {
        (
            line.element.box
            if line.element.block in _PARAGRAPH_TAGS
            else line.element.outer
        )
        for line in lines
    }
    for i, line in enumerate(lines):
        weight = _line_weight(line, min_density) if i in candidates else 0
        element = line.element
        container = (
            "article"
            if element.article
            else element.box if element.box in containers else element.outer
        )
        if previous != (previous := container if weight else None):
            yield from [("", 0)] * window
        yield line.text, weight


def find_dense_text_ranges(
    weights: Sequence[int], window: int, min_density: int
) -> list[range]:
    """Return the text ranges from the first through the last one whose peak density reaches the threshold.

    Density is the sum of weights over a sliding window. A range covers a run of lines with nonzero density.
    """
    prefix_sums = [*accumulate([*weights, *[0] * window], initial=0)]
    densities = [
        prefix_sums[line + window] - prefix_sums[line] for line in range(len(weights))
    ]
    ranges, peaks = [], []
    for _, run in groupby(range(len(densities)), key=lambda line: densities[line] > 0):
        if text_lines := [line for line in run if weights[line] > _MIN_LINE_WEIGHT]:
            ranges.append(range(text_lines[0], text_lines[-1] + 1))
            peaks.append(max(densities[line] for line in text_lines))
    threshold = min(min_density, max(peaks, default=0) / 2)
    dense_indices = [i for i, peak in enumerate(peaks) if peak >= threshold]
    return ranges[dense_indices[0] : dense_indices[-1] + 1] if dense_indices else []


def _find_article_with_heading(html: str) -> int:
    """Return the offset of the first article with an h1 heading, regardless of its ancestors, or 0 if there is none."""
    start = None
    for tag in _MARKUP.finditer(html):
        name = (tag["name"] or "").lower()
        if name == "article":
            start = None if tag["closing"] else tag.start()
        elif name == "h1" and start is not None:
            return start
    return 0


def _extract_page_text(html: str, window: int, min_density: int) -> str:
    lines = list(_lines(html.removeprefix("\N{BYTE ORDER MARK}")))
    weighted_lines = list(_iter_line_weights(lines, window, min_density))
    ranges = find_dense_text_ranges(
        [weight for _, weight in weighted_lines], window, min_density
    )
    text = "\n\n".join(
        filter(
            None,
            (weighted_lines[line][0] for line_range in ranges for line in line_range),
        )
    )
    has_article = any(
        line.length and line.element.article and not line.element.furniture
        for line in lines
    )
    if not has_article and (start := _find_article_with_heading(html)):
        # A wrapper such as "sidebar-wrap" may be misclassified as boilerplate. Reparse from the article to skip it.
        return max(text, _extract_page_text(html[start:], window, min_density), key=len)
    return text


def extract_main_text(
    pages: DataFrame,
    window: int = 4,
    min_density: int = 200,
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return each row's ``keep`` columns, the main ``text`` of its ``html`` and its code point count, ``n_chars``.

    Density is the text length over ``window`` lines, excluding link text. The threshold is ``min_density``
    characters, or half the peak density on a sparse page. All text from the first dense range through the last is
    kept, including short paragraphs and link lists, except where density drops to zero in between. Markup-identified
    boilerplate has zero weight: menus, headers, footers, sidebars, notices, ads, forms, comments, and everything
    outside the article element if there is one. A name that only partly matches a boilerplate keyword halves the
    weight of prose but never removes it.

    Character references are decoded, whitespace within a text block is collapsed to one space, and blocks are joined
    by an empty line. Null HTML or HTML without text yields an empty string; malformed or very long HTML is parsed to
    the end. Null or duplicate ids pass through, empty input gives empty output, and columns not in ``keep`` are
    ignored. A ``keep`` column whose name collides with an output column is rejected.
    """

    def extract(html: str) -> tuple[str, int]:
        text = _extract_page_text(html, window, min_density)
        return text, len(text)

    return map_rows(
        pages, extract, [whole_text("html")], "text string, n_chars bigint", keep
    )

"""Main content extraction for an HTML page, given its site's template.

The template is the set of blocks repeated across a site. It misses user comments and rotating ads,
and cannot be detected for sites with too few pages, so tag and attribute heuristics are also used.
"""

import re
from collections.abc import Container, Iterable
from itertools import accumulate

from tallyline.llm.html_tree import HEADINGS, Element, Page

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object select svg template"
    " video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination"
    " popup promo recommended related replies reply share sidebar signup social sponsor sponsored"
    " subscribe toolbar topbar trending widget".split()
)
# Class/id keywords that mark a header as part of the article.
ARTICLE_WORDS = frozenset("article content entry post story".split())
PROSE_TAGS = HEADINGS | frozenset(
    "article blockquote dd dt figcaption li p pre td th tr".split()
)

# Without an <article> tag, use the headline's nearest ancestor with at least this fraction of the text.
ARTICLE_TEXT_SHARE = 0.2
# Link density above which a container outside an <article> tag is treated as a link list.
LINK_LIST_SHARE = 0.7

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S+")
_LABEL_WORD = re.compile("[a-z]+")


class _SubtreeSums:
    """Prefix sums of per-element values, for constant-time subtree totals."""

    def __init__(self, values: Iterable[int]):
        self._before = list(accumulate(values, initial=0))

    def __call__(self, element: Element) -> int:
        return self._before[element.end] - self._before[element.place]


class PageLayout:
    """A parsed page that provides its main text and the subtree digests for template detection."""

    def __init__(self, source: str):
        page = Page(source)
        self._elements = page.elements
        self._runs = page.runs
        self._headlines = _SubtreeSums(
            element.tag == "h1" for element in self._elements
        )
        self._paragraphs = _SubtreeSums(
            element.tag == "p" for element in self._elements
        )
        self._mains = _SubtreeSums(element.tag == "main" for element in self._elements)
        # Index of each element's outermost <article> ancestor (including itself), or 0 if none.
        self._article = [0] * len(self._elements)
        for element in self._elements[1:]:
            article_index = element.place if element.tag == "article" else 0
            self._article[element.place] = (
                self._article[element.parent] or article_index
            )

    @property
    def digest(self) -> int:
        """Content hash of the page, ignoring attributes, scripts, styles and HTML comments."""
        return self._elements[0].digest

    def subtrees(self) -> dict[int, bool]:
        """Map the digest of each block with text to whether the block could be article content."""
        return {
            element.digest: element.tag in PROSE_TAGS or self._wraps_article(element)
            for element in self._elements[1:]
            if element.digest and element.block == element.place
        }

    def main_text(self, template: Container[int]) -> str:
        """Return the article text in document order, excluding subtrees whose digest is in ``template``."""
        removed = self._removed(template)
        article = self._find_article(removed)
        article_range = range(article.place, article.end)
        fragments = (
            text
            for index, text in self._runs
            if index in article_range and not removed[index]
        )
        return " ".join("".join(fragments).split())

    def _wraps_article(self, element: Element) -> bool:
        has_title_and_body = self._headlines(element) and self._paragraphs(element)
        return bool(
            has_title_and_body
            or self._mains(element)
            or element.tag in ("html", "body")
        )

    def _removed(self, template: Container[int]) -> list[bool]:
        in_link = [False] * len(self._elements)
        for element in self._elements[1:]:
            in_link[element.place] = in_link[element.parent] or element.tag == "a"
        text_length = self._text_totals([True] * len(in_link))
        link_length = self._text_totals(in_link)

        removed = [False] * len(self._elements)
        for element in self._elements[1:]:
            if removed[element.parent] or self._is_furniture(element):
                removed[element.place] = True
            elif element.block == element.place:
                is_link_list = link_length(element) > LINK_LIST_SHARE * text_length(
                    element
                )
                removed[element.place] = element.digest in template or (
                    self._is_box(element)
                    and (is_link_list or self._is_widget(element, template))
                )
        return removed

    def _is_furniture(self, element: Element) -> bool:
        in_article = self._article[element.parent]
        # By HTML convention, a nested <article> is a user comment.
        is_comment = (
            element.tag == "article" and in_article and not self._headlines(element)
        )
        if is_comment or element.tag in BOILERPLATE_TAGS:
            return True
        words = []
        if element.raw_attributes:
            attributes = element.attributes
            is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
                attributes.get("style", "")
            )
            if is_hidden or attributes.get("role") in BOILERPLATE_ROLES:
                return True
            class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '')}"
            words = _LABEL_WORD.findall(_STATE_CLASS.sub("", class_and_id))
        if element.tag == "header" or (
            "header" in words and not self._wraps_article(element)
        ):
            is_article_header = (
                in_article or self._elements[element.parent].tag == "main"
            )
            return not (
                is_article_header
                or self._mains(element)
                or ARTICLE_WORDS.intersection(words)
            )
        has_boilerplate_word = (
            element.tag not in HEADINGS and not BOILERPLATE_WORDS.isdisjoint(words)
        )
        return (
            has_boilerplate_word or element.tag == "form"
        ) and not self._wraps_article(element)

    def _is_box(self, element: Element) -> bool:
        """Return whether the element is a non-prose container that is neither in nor around the article."""
        return not (
            element.tag in PROSE_TAGS
            or self._article[element.place]
            or self._wraps_article(element)
        )

    def _is_widget(self, element: Element, template: Container[int]) -> bool:
        """Return whether a container has dynamic content, such as comments, under a template heading."""
        first_child = self._elements[min(element.place + 1, element.end - 1)]
        has_headline_outside = self._headlines(self._elements[0]) > self._headlines(
            element
        )
        return (
            has_headline_outside
            and first_child.tag in HEADINGS
            and first_child.digest in template
        )

    def _find_article(self, removed: list[bool]) -> Element:
        root = self._elements[0]
        is_body = [
            self._elements[element.block].tag not in HEADINGS
            for element in self._elements
        ]
        body_length = self._text_totals(
            [body and not excluded for body, excluded in zip(is_body, removed)]
        )
        remaining = [
            element for element in self._elements if not removed[element.place]
        ]
        articles = [
            element
            for element in remaining
            if 0 < element.place == self._article[element.place]
        ]
        if titled_articles := [
            article for article in articles if self._headlines(article)
        ]:
            return max(titled_articles, key=body_length)

        scope = next((element for element in remaining if element.tag == "main"), root)
        headlines = (
            node
            for node in remaining
            if node.tag == "h1" and scope.place < node.place < scope.end
        )
        container = next(headlines, None)
        if container is None:
            return max(articles, key=body_length, default=scope)
        while container is not scope and body_length(
            container
        ) < ARTICLE_TEXT_SHARE * body_length(scope):
            container = self._elements[container.parent]
        return container

    def _text_totals(self, mask: list[bool]) -> _SubtreeSums:
        lengths = [0] * len(self._elements)
        for index, text in self._runs:
            if mask[index] and not text.isspace():
                lengths[index] += len(text)
        return _SubtreeSums(lengths)

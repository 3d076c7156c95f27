"""Main text extraction from HTML pages using DOM tree scoring.

Each paragraph is scored by length and comma count, and its score is propagated to its nearest
ancestor containers. Container scores are penalised by link density. The highest-scoring container
is selected, along with any siblings that appear to belong to the same article.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from marketlake.llm.memory import use_small_batches
from marketlake.llm.outline import HEADING_TAGS, Element, Outline, parse_outline
from marketlake.llm.words import sanitise_text

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form head header iframe menu nav noscript object "
    "script select style svg template textarea title video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment commentlist comments consent cookie cookies copyright disqus footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
_OFTEN_UNCLOSED_TAGS = frozenset(["form", "header", "nav"])
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
# Modifier classes such as "has-sidebar" or "tag-social" describe the article, not boilerplate.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_COMMENT_HEADING_PATTERN = re.compile(
    r"(?:\d+ |reader )?comments(?: \(\d+\))?|\d+ (?:comment|replies)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_CONTAINER_TAGS = frozenset(
    ["", *"article body center details div main section td".split()]
)
_LANDMARK_TAGS = frozenset(["article", "main"])
_PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dl figure ol p pre ul".split())
# Fraction of a paragraph's score added to each ancestor container, nearest first.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6)
_SIBLING_SCORE_RATIO = 0.2
_LINK_DENSITY_THRESHOLD = 0.5
# Bonus multiplier: article markup is a much stronger signal if the container has the headline.
_HEADLINE_FACTOR = 5


class _Block(NamedTuple):
    owner: int
    text: str
    linked: int


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` (the article from the full ``html``) and ``n_chars`` (its code point count).

    Removes menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, hidden
    elements and comments, but keeps the headline. Character references are decoded, whitespace is
    collapsed within each block, and blocks are joined with newlines in document order.

    Null or empty HTML and pages without an article produce an empty string. Malformed or truncated
    markup is parsed on a best-effort basis, and score ties go to the first container. Preserves
    all rows, overwrites existing output columns and requires no shuffle.
    """

    @arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article_text(html.as_py()) for html in batch), pa.string()
        )

    use_small_batches(pages.sparkSession)
    # Nondeterministic so Catalyst doesn't copy the UDF into text filters and parse each page twice.
    extracted_df = pages.withColumn(
        "text", extract.asNondeterministic()(sanitise_text("html"))
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def extract_article_text(html: str) -> str:
    """Extract the article text from a single page. See ``extract_main_text`` for details."""
    outline = parse_outline(html)
    blocks = _extract_content_blocks(outline)
    if not blocks:
        return ""
    article_mask = _ScoredTree(outline.elements, blocks).article()
    return "\n".join(block.text for block in blocks if article_mask[block.owner])


class _ScoredTree:
    """DOM tree annotated with each subtree's text length, link text length and score."""

    def __init__(self, elements: list[Element], blocks: list[_Block]):
        self._elements = elements
        self._length, self._linked, self._blocks = (
            [0] * len(elements) for _ in range(3)
        )
        self._container = [0] * len(elements)
        for idx, element in enumerate(elements):
            is_container = element.tag in _CONTAINER_TAGS
            self._container[idx] = (
                idx if is_container else self._container[element.parent]
            )
        for owner, text, link_length in blocks:
            self._length[owner] += len(text)
            self._linked[owner] += link_length
            self._blocks[owner] += 1
        for totals in (self._length, self._linked, self._blocks):
            for idx in range(len(elements) - 1, 0, -1):
                totals[elements[idx].parent] += totals[idx]
        self._outermost = list(range(len(elements)))
        for idx, element in enumerate(elements[1:], 1):
            if self._length[idx] == self._length[element.parent]:
                self._outermost[idx] = self._outermost[element.parent]
        self._headlines = {owner for owner, *_ in blocks if elements[owner].tag == "h1"}
        self._scores = self._score(blocks)

    def article(self) -> list[bool]:
        """Return a boolean mask of the elements whose text belongs to the article."""
        best_idx = max(sorted(self._scores), key=self._scores.get)
        article_idx = self._whole_article(best_idx)
        root_idx = self._outermost[article_idx]
        mask = [idx == root_idx for idx in range(len(self._elements))]
        for idx, element in enumerate(self._elements[1:], 1):
            if mask[element.parent]:
                mask[idx] = self._outermost[idx] == root_idx or not self._is_link_list(
                    idx
                )
            elif element.parent == self._elements[root_idx].parent and idx != root_idx:
                mask[idx] = self._continues(idx, article_idx, self._scores[best_idx])
        return mask

    def _score(self, blocks: list[_Block]) -> dict[int, float]:
        """Score containers, merging nested wrappers with the same text into the outermost one."""
        base_scores = defaultdict(float)
        for owner, text, link_length in blocks:
            commas = text.count(",") + text.count("，") + text.count("、")
            score = (min(len(text) / 25, 1) + len(text) / 100 + commas) * (
                1 - link_length / len(text)
            )
            idx = owner
            # Treat a container whose only block is its own text as a paragraph.
            if owner and self._blocks[owner] == 1 and not self._bonus(owner):
                idx = self._elements[owner].parent
            for weight in _ANCESTOR_SCORE_WEIGHTS:
                idx = self._outermost[self._container[idx]]
                base_scores[idx] += score * weight
                if not idx:
                    break
                idx = self._elements[idx].parent
        bonuses = defaultdict(float)
        for idx, wrapper_idx in enumerate(self._outermost):
            if wrapper_idx in base_scores:
                bonuses[wrapper_idx] = max(bonuses[wrapper_idx], self._bonus(idx))
        for idx in {
            self._outermost[self._container[owner]] for owner in self._headlines
        }:
            bonuses[idx] *= _HEADLINE_FACTOR
        return {
            idx: score * (1 + bonuses[idx]) * (1 - self._link_density(idx))
            for idx, score in base_scores.items()
        }

    def _bonus(self, idx: int) -> float:
        element = self._elements[idx]
        if (
            element.tag in _LANDMARK_TAGS
            or element.attributes.get("role") in _LANDMARK_TAGS
        ):
            return 1.0
        return 0.5 if _class_and_id_words(element) & _ARTICLE_WORDS else 0.0

    def _whole_article(self, best_idx: int) -> int:
        """Return the article landmark enclosing or within ``best_idx``, or ``best_idx`` if none.

        A descendant qualifies if it has all the container's text, or a headline and another block.
        """
        ancestor_idx = self._nearest(best_idx, ("article",))
        in_subtree = [idx == best_idx for idx in range(len(self._elements))]
        headline_landmarks = {
            self._nearest(idx, _LANDMARK_TAGS) for idx in self._headlines
        }
        candidates = []
        for idx, element in enumerate(self._elements[1:], 1):
            in_subtree[idx] |= in_subtree[element.parent]
            is_complete = (
                self._outermost[idx] == best_idx
                or idx in headline_landmarks
                and self._blocks[idx] > 1
            )
            if in_subtree[idx] and element.tag in _LANDMARK_TAGS and is_complete:
                candidates.append(idx)
        return ancestor_idx or max(
            candidates, key=self._length.__getitem__, default=best_idx
        )

    def _nearest(self, idx: int, tags: Collection[str]) -> int:
        while idx and self._elements[idx].tag not in tags:
            idx = self._elements[idx].parent
        return idx

    def _continues(self, sibling_idx: int, article_idx: int, best_score: float) -> bool:
        element = self._elements[sibling_idx]
        article_root = self._elements[self._outermost[article_idx]]
        if (
            not self._length[sibling_idx]
            or self._link_density(sibling_idx) > _LINK_DENSITY_THRESHOLD
        ):
            return False
        css_class = element.attributes.get("class")
        same_markup = (
            element.tag == article_root.tag
            and css_class == article_root.attributes.get("class")
        )
        has_high_score = (
            self._scores.get(sibling_idx, 0) >= _SIBLING_SCORE_RATIO * best_score
        )
        if self._elements[article_idx].tag in _LANDMARK_TAGS:
            return element.tag == "h1" or same_markup and has_high_score
        same_series = same_markup and (bool(css_class) or element.tag == "section")
        return element.tag in _PROSE_TAGS or has_high_score or same_series

    def _is_link_list(self, idx: int) -> bool:
        element = self._elements[idx]
        is_grouping_tag = element.tag in ("div", "dl", "ol", "section", "table", "ul")
        return is_grouping_tag and self._link_density(idx) > _LINK_DENSITY_THRESHOLD

    def _link_density(self, idx: int) -> float:
        return self._linked[idx] / max(self._length[idx], 1)


def _extract_content_blocks(outline: Outline) -> list[_Block]:
    """Strip boilerplate text from each block and return the non-empty blocks."""
    elements = outline.elements
    is_boilerplate = _flag_boilerplate(outline.elements)
    blocks = []
    for fragments in outline.blocks:
        fragments = [
            (idx, fragment) for idx, fragment in fragments if not is_boilerplate[idx]
        ]
        if text := _collapse_whitespace(fragment for _, fragment in fragments):
            link_text = _collapse_whitespace(
                fragment for idx, fragment in fragments if elements[idx].in_link
            )
            blocks.append(_Block(elements[fragments[0][0]].block, text, len(link_text)))
    return _drop_comment_sections(elements, blocks)


def _drop_comment_sections(
    elements: list[Element], blocks: list[_Block]
) -> list[_Block]:
    """Drop blocks in containers that start with a heading such as "3 Comments"."""
    is_comment = [False] * len(elements)
    max_seen_idx = 0
    for owner, text, _ in blocks:
        parent = elements[owner].parent
        if (
            parent > max_seen_idx
            and elements[owner].tag in HEADING_TAGS
            and _COMMENT_HEADING_PATTERN.fullmatch(text)
        ):
            is_comment[parent] = elements[owner].tag != "h1"
        max_seen_idx = max(max_seen_idx, owner)
    for idx, element in enumerate(elements[1:], 1):
        is_comment[idx] |= is_comment[element.parent]
    return [block for block in blocks if not is_comment[block.owner]]


def _flag_boilerplate(elements: list[Element]) -> list[bool]:
    """Return a boolean mask of boilerplate elements and their descendants.

    Wrappers around ``<main>``, or around an article with the headline, are not flagged for their
    class or id, or for being a page-wide form. Headings in an article's own header are preserved.
    """
    subtree_tags = [{element.tag} & {"main", "article", "h1"} for element in elements]
    for idx in range(len(elements) - 1, 0, -1):
        subtree_tags[elements[idx].parent] |= subtree_tags[idx]
    is_boilerplate, in_article, in_article_header = (
        [False] * len(elements) for _ in range(3)
    )
    for idx, element in enumerate(elements[1:], 1):
        parent = element.parent
        is_wrapper = (
            "main" in subtree_tags[idx]
            or len(subtree_tags[idx]) > 1
            or element.tag in ("html", "body")
        )
        if is_wrapper:
            labels = _classify_element(element) - _OFTEN_UNCLOSED_TAGS
        else:
            labels = (
                _classify_element(element)
                | _class_and_id_words(element) & _BOILERPLATE_WORDS
            )
        in_article[idx] = in_article[parent] or element.tag in _LANDMARK_TAGS
        is_article_header = labels == {"header"} and in_article[idx]
        if element.tag not in HEADING_TAGS:
            in_article_header[idx] = is_article_header or in_article_header[parent]
        is_boilerplate[idx] = (
            is_boilerplate[parent] or bool(labels) and not is_article_header
        )
    return [
        flagged or in_header
        for flagged, in_header in zip(is_boilerplate, in_article_header)
    ]


def _classify_element(element: Element) -> set[str]:
    labels = {element.tag} & _BOILERPLATE_TAGS
    attributes = element.attributes
    if attributes:
        labels |= {attributes.get("role")} & _BOILERPLATE_ROLES
        is_hidden = attributes.get("aria-hidden") == "true" or "hidden" in attributes
        if is_hidden or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""):
            labels.add("hidden")
    return labels


def _class_and_id_words(element: Element) -> set[str]:
    """Tokenise an element's class and id, skipping heading ids as they only repeat the text."""
    if not element.attributes:
        return set()
    keys = ("class",) if element.tag in HEADING_TAGS else ("class", "id")
    names = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(element.attributes.get(key) or "" for key in keys)
    )
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}


def _collapse_whitespace(fragments: Iterable[str]) -> str:
    return " ".join("".join(fragments).split())

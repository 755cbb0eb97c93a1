"""Outline of an HTML page, used to extract its main text once the host's template (boilerplate) blocks are known."""

from collections import Counter
from collections.abc import Iterable
from itertools import accumulate, groupby
from typing import NamedTuple

from tonemill.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Block,
    Element,
    parse_blocks,
)

_PROSE, _LINKED_PARAGRAPH, _LINKED_ITEM, _NAVIGATION, _HEADING, _TITLE = range(6)
_ITEM_TAGS = {"dd", "dt", "li", "td", "th"}


class Container(NamedTuple):
    """An element spanning the blocks ``[first, last)``, with the indices of its parent and article containers."""

    first: int
    last: int
    in_main: bool
    has_furniture: bool
    place: int
    parent: int
    article: int
    is_section: bool


class Outline(NamedTuple):
    """The text blocks of a page and their containers. Container 0 is the page root and also means "no article".

    Attributes:
        places: for each block, the ID of its DOM path.
        holders: for each block, the index of the container it is a paragraph of.
        in_body: for each block, whether it has the same DOM path as its enclosing ``article`` element, or the path
            with the most text.
    """

    texts: tuple[str, ...]
    kinds: list[int]
    places: list[int]
    holders: list[int]
    in_body: list[bool]
    containers: list[Container]

    @classmethod
    def of(cls, html: str, with_furniture: bool = False) -> "Outline":
        blocks = parse_blocks(html, with_furniture)
        has_page_title = any(
            elem.tag == "h1" and not _is_site_title(elem) for _, elem, _ in blocks
        )
        parents = list(map(_get_parent_container, blocks))
        seen = set()
        text_lengths = Counter()
        for block in blocks:
            text_lengths[bool(block.element.article), block.element.place] += len(
                block.text
            ) * (not block.is_link)
            element = (
                block.element
                if block.element.tag in CONTAINER_TAGS
                else block.element.container
            )
            while element and element not in seen:
                seen.add(element)
                element = element.container
        indices = {
            element: idx
            for idx, element in enumerate(
                sorted(seen, key=lambda element: element.number)
            )
        }
        _, body_path = max(
            text_lengths,
            key=lambda key: (key[0], text_lengths[key]),
            default=(False, None),
        )
        return cls(
            tuple(block.text for block in blocks),
            [
                (
                    _NAVIGATION
                    if has_page_title and _is_site_title(block.element)
                    else _classify_block(block)
                )
                for block in blocks
            ],
            [block.element.place for block in blocks],
            [indices[parent] for parent in parents],
            [
                elem.place in (body_path, elem.article and elem.article.place)
                for _, elem, _ in blocks
            ],
            [_build_container(element, indices) for element in indices],
        )

    def prose(self) -> list[str]:
        """Return the text of the blocks that are neither headings nor mostly links."""
        return [text for text, kind in zip(self.texts, self.kinds) if kind == _PROSE]

    def prose_lengths(self) -> list[int]:
        """Return each block's text length, or 0 if the block is not prose."""
        return [
            len(text) * (kind == _PROSE) for text, kind in zip(self.texts, self.kinds)
        ]

    def are_titles(self) -> list[bool]:
        """Return whether each block is a top-level heading."""
        return [kind == _TITLE for kind in self.kinds]

    def main_text(self, is_template: list[bool]) -> str:
        """Extract the article text from the non-template blocks.

        Template blocks split the article's container into runs of unique content. A run is dropped only if it follows
        a complete article body and its containers have different DOM paths, as with reader comments. Outside an
        ``article`` element, list items and table cells that are links are kept only between the article's paragraphs.
        """
        weights = [
            len(text) * (kind == _PROSE and not in_template)
            for text, kind, in_template in zip(self.texts, self.kinds, is_template)
        ]
        selected, prose_blocks, body_paths, body_length = [], [], set(), 0
        for in_template, blocks in groupby(
            self._scope(is_template, weights), key=is_template.__getitem__
        ):
            if in_template:
                continue
            run = list(blocks)
            run_prose = [block for block in run if weights[block]]
            run_weights = self._held(run_prose, weights)
            run_paths = {self.containers[idx].place for idx in run_weights}
            # A template heading starts a different section, even after a single paragraph.
            n_paragraphs = len(prose_blocks) + (
                bool(prose_blocks) and self.kinds[run[0] - 1] == _HEADING
            )
            if body_paths & run_paths or not _is_article_body(
                n_paragraphs, body_length, max(run_weights.values(), default=0)
            ):
                selected += run
                prose_blocks += run_prose
                body_paths |= run_paths
                body_length += run_weights.total()
        prose_span = range(prose_blocks[0], prose_blocks[-1]) if prose_blocks else ()
        selected = [block for block in selected if self.kinds[block] != _NAVIGATION]
        selected = [
            block
            for block in selected
            if self.kinds[block] != _LINKED_ITEM or block in prose_span
        ]
        prose_containers = {
            self.holders[block]
            for block in selected
            if self.kinds[block] != _LINKED_PARAGRAPH
        }
        article_containers = (
            idx for idx, container in enumerate(self.containers) if container.article
        )
        output_containers = prose_containers.union(
            article_containers if prose_containers else ()
        )
        return "\n".join(
            self.texts[block]
            for block in selected
            if self.holders[block] in output_containers
        )

    def _held(self, blocks: Iterable[int], weights: list[int]) -> Counter:
        """Sum the weights of ``blocks`` by parent container."""
        container_weights = Counter()
        for block in blocks:
            container_weights[self.holders[block]] += weights[block]
        return container_weights

    def _heaviest_after(self, container_idx: int, weights: list[int]) -> float:
        """Return the largest per-container prose weight among the blocks after the given container.

        A single line in an ancestor container is down-weighted because it may be a footer.
        """
        following = [
            block
            for block in range(self.containers[container_idx].last, len(weights))
            if weights[block]
        ]
        line_counts = Counter(self.holders[block] for block in following)
        totals = self._held(following, weights)
        return max(
            (
                totals[idx]
                / (5 if idx < container_idx and line_counts[idx] == 1 else 1)
                for idx in totals
            ),
            default=0,
        )

    def _scope(self, is_template: list[bool], weights: list[int]) -> list[int]:
        """Return the block indices of the best ``article`` element, falling back to a container around the title.

        The fallback expands to its parent while the parent is in the main content or adds only unique text, or while
        it holds only a lead paragraph and longer prose follows. A section is merged with the matching sibling sections
        that directly follow it.
        """
        if not self.texts:
            return []
        weight_sums = list(accumulate(weights, initial=0))
        titles = [
            block
            for block, kind in enumerate(self.kinds)
            if kind == _TITLE and not is_template[block]
        ]
        titled_articles = {
            self.containers[self.holders[title]].article for title in titles
        }

        def get_weight(idx: int) -> int:
            return _sum_in_container(weight_sums, self.containers[idx])

        def should_expand(idx: int) -> bool:
            current = self.containers[idx]
            parent = self.containers[self.containers[idx].parent]
            adds_layout = parent.has_furniture or _sum_in_container(
                layout_sums, parent
            ) > _sum_in_container(layout_sums, current)
            is_lead = get_weight(idx) < max_following and not _is_article_body(
                _sum_in_container(paragraph_sums, current),
                get_weight(idx),
                max_following,
            )
            return parent.in_main or (current.parent > 0 and not adds_layout) or is_lead

        articles = sorted({container.article for container in self.containers} - {0})
        best = max(
            articles,
            key=lambda article: (article in titled_articles, get_weight(article)),
            default=0,
        )
        if not best or not (
            best in titled_articles or 5 * get_weight(best) >= weight_sums[-1]
        ):
            container_weights = self._held(range(len(weights)), weights)
            best = (
                self.holders[titles[0]]
                if titles
                else max(container_weights, key=container_weights.get)
            )
            max_following = self._heaviest_after(best, weights)
            paragraph_sums = list(accumulate(map(bool, weights), initial=0))
            is_link = (kind in (_LINKED_ITEM, _NAVIGATION) for kind in self.kinds)
            layout_sums = list(accumulate(map(max, is_template, is_link), initial=0))
            while best and should_expand(best):
                best = self.containers[best].parent
        selected = self.containers[best]
        for other in self.containers[best + 1 :] if selected.is_section else ():
            if other.first == selected.last and other[4:] == selected[4:]:
                selected = selected._replace(last=other.last)
        span = range(selected.first, selected.last)
        has_title = any(title in span for title in titles)
        return [
            *(
                []
                if has_title
                else [title for title in titles if title < span.start][-1:]
            ),
            *span,
        ]


def _is_article_body(n_paragraphs: int, length: int, competing_length: int) -> bool:
    """Return whether prose is a full body rather than a lead, compared with another container's prose length."""
    return n_paragraphs > 1 and 2 * length >= competing_length


def _sum_in_container(prefix_sums: list[int], container: Container) -> int:
    return prefix_sums[container.last] - prefix_sums[container.first]


def _is_site_title(element: Element) -> bool:
    """Return whether a title is in a header outside the main content.

    Such a title is treated as the site name, unless the page has no other title.
    """
    return element.header and not element.main


def _build_container(element: Element, indices: dict[Element, int]) -> Container:
    parent = indices.get(element.container, 0)
    article = indices.get(element.article, 0)
    content_fields = element.first, element.last, element.main, element.has_furniture
    return Container(
        *content_fields, element.place, parent, article, element.tag == "section"
    )


def _get_parent_container(block: Block) -> Element:
    """Return the block's container. A ``div`` or table cell with a single block counts as a paragraph instead."""
    element = block.element
    is_paragraph = element.tag in ("div", "td") and element.last - element.first == 1
    return (
        element
        if element.tag in CONTAINER_TAGS and not is_paragraph
        else element.container
    )


def _classify_block(block: Block) -> int:
    if block.element.tag in HEADING_TAGS:
        return _TITLE if block.element.tag == "h1" else _HEADING
    if block.is_link and block.element.tag in _ITEM_TAGS:
        return _LINKED_PARAGRAPH if block.element.article else _LINKED_ITEM
    if block.is_link:
        return _LINKED_PARAGRAPH if block.element.tag == "p" else _NAVIGATION
    return _PROSE

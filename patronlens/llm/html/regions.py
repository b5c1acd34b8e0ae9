"""Select the main article region of a page from the lines classified as content."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import replace

import numpy as np

from patronlens.llm.html.lines import Element, LineParser
from patronlens.llm.html.markup import HEADING_TAGS, TEXT_BLOCK_TAGS

_UNDECLARED_WEIGHT = 0.25
_HEADLINE_BONUS = 4
_MAX_HEADLINE_DISTANCE = 4
_MAX_LINK_SHARE = 0.6
_PROSE_LINK_SHARE = 0.1
_NAME_CHARS = 60
_ROOT_TAGS = ("", "html", "body")
_SUBSECTION_TAGS = ("section", "table", "details")
_LIST_AND_ROW_TAGS = ("ul", "ol", "dl", "tr")


class Page:
    """A parsed page. ``chars`` holds each line's weighted character count, excluding links and boilerplate."""

    def __init__(self, parser: LineParser):
        self.lines = parser.lines
        text_chars = np.array(
            [len(line.text) - line.link_chars for line in self.lines], float
        )
        self._is_furniture = self._find_furniture(parser.furniture, text_chars)
        self._headline = self._find_headline(parser.title)
        text_chars[self._is_furniture] = 0
        self.chars = text_chars * self._declared_weights(text_chars)

    def region(self, is_content: np.ndarray) -> list[int]:
        """Return the line indices of the region with the most content and of the content regions adjacent to it."""
        containers = self._run_of_siblings(self._winner(is_content))
        article = containers[0].article
        container_set = set(containers)
        first = (article or containers[0]).first
        end = (containers[-1].article or containers[-1]).end
        body_indices = [
            idx
            for idx in range(first, end)
            if self.lines[idx].block.holder in container_set
        ]
        if not article:
            before = self._adjoining(body_indices, -1, is_content)
            after = self._adjoining(body_indices, 1, is_content)
            containers += [self.lines[idx].block.holder for idx in before + after]
            body_indices = sorted(before + body_indices + after)
        start = (
            self._headline
            if self._is_below_headline(body_indices[0])
            else body_indices[0]
        )
        line_range = range(min(first, start), max(end, body_indices[-1] + 1))
        is_dropped = self._is_furniture.copy()
        for block in self._other_blocks(containers, line_range):
            is_trailing = block.first > body_indices[-1]
            is_outside = (
                (is_trailing or block.end <= start)
                and not article
                and block.tag not in _SUBSECTION_TAGS
            )
            if (
                is_outside
                or self._is_teaser(block)
                or (is_trailing and self._is_thread(block))
            ):
                is_dropped[block.first : block.end] = True
        return [
            idx
            for idx in line_range
            if not (is_dropped[idx] or self._is_link_list(idx))
        ]

    def _find_furniture(
        self, candidates: list[Element], text_chars: np.ndarray
    ) -> np.ndarray:
        """Return a mask of boilerplate lines, exempting wrappers with most of the text and an h1 or main element."""
        is_content_start = [
            line.block.tag == "h1"
            or bool(line.block.main and line.block.main.first == idx)
            for idx, line in enumerate(self.lines)
        ]
        cum_starts = np.cumsum([0, *is_content_start])
        cum_chars = np.cumsum([0, *text_chars])
        depth_deltas = np.zeros(len(self.lines) + 1, int)
        for block in candidates:
            has_most_text = (
                2 * (cum_chars[block.end] - cum_chars[block.first]) > cum_chars[-1]
            )
            can_be_wrapper = block.tag != "header" and block.end - block.first > 1
            if not (
                can_be_wrapper
                and has_most_text
                and cum_starts[block.end] > cum_starts[block.first]
            ):
                depth_deltas[block.first] += 1
                depth_deltas[block.end] -= 1
        return np.cumsum(depth_deltas[:-1]) > 0

    def _find_headline(self, title: str) -> int | None:
        """Return the index of the best h1 or title-matching heading: by article/main ancestor, title match, length."""

        def rank_key(idx: int) -> tuple:
            line = self.lines[idx]
            return (
                bool(line.block.article or line.block.main),
                line.text in title,
                len(line.text),
            )

        headings = (
            idx
            for idx, line in enumerate(self.lines)
            if line.block.tag == "h1"
            or (line.block.tag in HEADING_TAGS and line.text in title)
        )
        return max(
            (idx for idx in headings if not self._is_furniture[idx]),
            key=rank_key,
            default=None,
        )

    def _declared_weights(self, text_chars: np.ndarray) -> np.ndarray:
        """Down-weight lines outside article/main elements, to zero if one contains both the headline and body text."""
        if self._headline is not None:
            heading = self.lines[self._headline].block
            content_root = heading.article or heading.main
            if (
                content_root
                and np.count_nonzero(text_chars[content_root.first : content_root.end])
                > 1
            ):
                indices = np.arange(len(text_chars))
                return (content_root.first <= indices) & (indices < content_root.end)
        in_content_root = np.array(
            [bool(line.block.article or line.block.main) for line in self.lines], bool
        )
        return np.where(
            in_content_root | ~text_chars[in_content_root].any(), 1, _UNDECLARED_WEIGHT
        )

    def _is_below_headline(self, idx: int) -> bool:
        if self._headline is None or idx <= self._headline:
            return False
        return (
            np.count_nonzero(self.chars[self._headline : idx]) <= _MAX_HEADLINE_DISTANCE
        )

    def _winner(self, is_content: np.ndarray) -> Element:
        """Return the layout block that directly contains the most content, boosting text just below the headline."""
        container_scores = Counter()
        paragraph_counts = Counter()
        group_scores = Counter()
        for idx in np.flatnonzero(is_content):
            container_scores[self.lines[idx].block.holder] += self.chars[idx]
        long_lines = np.flatnonzero(self.chars > _NAME_CHARS)
        paragraph_counts.update(
            self._party(self.lines[idx].block.holder) for idx in long_lines
        )
        for container, chars in container_scores.items():
            group_scores[self._party(container)] += chars
        for idx in filter(
            self._is_below_headline, long_lines[long_lines > (self._headline or 0)][:1]
        ):
            lead_group = self._party(self.lines[idx].block.holder)
            group_scores[lead_group] *= _HEADLINE_BONUS * paragraph_counts[lead_group]
        return max(
            container_scores,
            key=lambda block: (
                group_scores[self._party(block)],
                container_scores[block],
            ),
        )

    @staticmethod
    def _party(block: Element) -> object:
        """Return the grouping key for scoring. Single-paragraph siblings with the same tag and classes share a key."""
        return (
            (block.parent, block.tag, block.classes)
            if block.end - block.first == 1
            else block
        )

    def _run_of_siblings(self, seed: Element) -> list[Element]:
        """Expand a block to adjacent siblings with matching classes or structure, or prose under the same headline."""
        parent = seed.parent
        shares_headline = (
            parent and parent.tag not in _ROOT_TAGS and parent.first == self._headline
        )

        def is_continuation(block: Element) -> bool:
            if block.parent is not parent or block.tag != seed.tag:
                return False
            same_class = block.classes == seed.classes and bool(
                seed.classes or seed.tag == "section"
            )
            return (
                same_class
                or self._party(block) == self._party(seed)
                or (shares_headline and self._is_prose(block))
            )

        def are_adjacent(earlier: Element, later: Element) -> bool:
            between = (
                self.lines[i].block.holder
                for i in range(earlier.end, later.first)
                if self.chars[i]
            )
            return all(
                block is parent.holder or self._is_teaser(block)
                for block in dict.fromkeys(between)
            )

        if seed is seed.article:
            return [seed]
        siblings = list(
            filter(
                is_continuation, dict.fromkeys(line.block.holder for line in self.lines)
            )
        )
        low = high = siblings.index(seed)
        while low > 0 and are_adjacent(siblings[low - 1], siblings[low]):
            low -= 1
        while high + 1 < len(siblings) and are_adjacent(
            siblings[high], siblings[high + 1]
        ):
            high += 1
        return siblings[low : high + 1]

    def _adjoining(
        self, body_indices: list[int], step: int, is_content: np.ndarray
    ) -> list[int]:
        """Return the first and last line indices of each content region that extends the body in direction ``step``.

        Class names are ignored. The scan skips boilerplate and teasers, and stops at the headline or a comment thread.
        A single line is treated as a notice and a bare list as a post listing, unless it is a text block inside the
        common ancestor of the headline and the body.
        """
        headline = (
            self._headline
            if self._headline is not None and self._headline <= body_indices[-1]
            else None
        )
        ancestor = self.lines[body_indices[0]].block.holder
        while ancestor.parent and (
            headline is None
            or ancestor.first > headline
            or ancestor.end <= body_indices[-1]
        ):
            ancestor = ancestor.parent
        idx = (body_indices[-1] if step > 0 else body_indices[0]) + step
        boundaries = []
        has_gap = False
        while (headline or 0) <= idx < len(self.lines):
            block = self._region_from(idx, step, is_content)
            idx = block.end if step > 0 else block.first - 1
            line_range = range(max(block.first, headline or 0), block.end)
            tags = [self.lines[i].block.tag for i in line_range if is_content[i]]
            tags = [tag for tag in tags if tag not in HEADING_TAGS]
            is_inside = ancestor.first <= block.first < ancestor.end
            if self._is_teaser(block):
                has_gap = True
            elif tags and self._is_thread(block):
                break
            elif (len(tags) > 1 and set(tags) != {"li"}) or (
                is_inside and not has_gap and TEXT_BLOCK_TAGS & set(tags)
            ):
                boundaries += [line_range[0], line_range[-1]]
                has_gap = False
            elif tags and not is_inside:
                break
        return boundaries

    def _region_from(self, idx: int, step: int, is_content: np.ndarray) -> Element:
        """Return the next region from line ``idx``: the outermost new layout block, or an open block's direct lines.

        A block that starts with its own paragraphs is truncated after them, so the rest is evaluated separately.
        """
        block, last = self.lines[idx].block.holder, idx
        if block.first <= idx - step < block.end:
            while (
                0 <= last + step < len(self.lines)
                and self.lines[last + step].block.holder is block
            ):
                last += step
            return replace(block, first=min(idx, last), end=max(idx, last) + 1)
        while not block.parent.holder.first <= idx - step < block.parent.holder.end:
            block = block.parent.holder
        content = block.first + np.flatnonzero(is_content[block.first : block.end])
        if (
            step > 0
            and len(content)
            and (inner := self.lines[content[0]].block.holder).end > content[-1]
        ):
            direct_indices = [
                i
                for i in range(inner.first, inner.end)
                if self.lines[i].block.holder is inner
            ]
            if (
                sum(
                    is_content[i] and self.lines[i].block.tag == "p"
                    for i in direct_indices
                )
                > 1
            ):
                return replace(block, end=direct_indices[-1] + 1)
        return block

    def _other_blocks(
        self, containers: list[Element], line_range: range
    ) -> Iterator[Element]:
        """Yield the outermost layout blocks in ``line_range``, excluding ``containers`` and their ancestors."""
        ancestors = {None}
        for element in containers:
            while element not in ancestors:
                ancestors.add(element)
                element = element.parent
        idx = line_range.start
        while idx < line_range.stop:
            block = self.lines[idx].block.holder
            idx += 1
            if block not in ancestors:
                while block.parent.holder not in ancestors:
                    block = block.parent.holder
                yield block
                idx = max(idx, block.end)

    def _link_share(self, block: Element) -> float:
        lines = [
            line
            for line in self.lines[block.first : block.end]
            if line.block.tag != "h1"
        ]
        return sum(line.link_chars for line in lines) / max(
            sum(len(line.text) for line in lines), 1
        )

    def _is_prose(self, block: Element) -> bool:
        """Return whether a block starts with a paragraph, has low link density, and has no nested layout blocks."""
        line_blocks = [line.block for line in self.lines[block.first : block.end]]
        is_flat_text = line_blocks[0].tag == "p" and all(
            child.holder is block for child in line_blocks
        )
        return is_flat_text and self._link_share(block) < _PROSE_LINK_SHARE

    def _is_teaser(self, block: Element) -> bool:
        """Return whether a block is mostly links, or is one line with a link outside a text block, like most ads."""
        is_bare_line = (
            block.end - block.first == 1
            and self.lines[block.first].block.tag not in TEXT_BLOCK_TAGS
        )
        return self._link_share(block) > (0 if is_bare_line else _MAX_LINK_SHARE)

    def _is_thread(self, block: Element) -> bool:
        """Return whether a block is mostly similar sibling posts that each start with a short line, e.g. a username."""
        post_sizes = defaultdict(list)
        for idx in range(block.first, block.end - 1):
            post = self.lines[idx].block
            if (
                len(self.lines[idx].text) <= _NAME_CHARS
                and post.tag not in HEADING_TAGS
            ):
                while post.end - post.first < 2:
                    post = post.parent
                if post.first == idx and post.tag not in _LIST_AND_ROW_TAGS:
                    post_sizes[post.parent, post.tag].append(post.end - post.first)
        return any(
            len(sizes) > 1 and 2 * sum(sizes) > block.end - block.first
            for sizes in post_sizes.values()
        )

    def _is_link_list(self, idx: int) -> bool:
        """Return whether a line is mostly links and is either next to another such line or outside any text block."""

        def is_mostly_links(i: int) -> bool:
            line = self.lines[i]
            return not self._is_furniture[
                i
            ] and line.link_chars > _MAX_LINK_SHARE * len(line.text)

        block = self.lines[idx].block
        if not is_mostly_links(idx) or block.tag in HEADING_TAGS:
            return False
        neighbours = [
            i for i in (idx - 1, idx + 1) if block.holder.first <= i < block.holder.end
        ]
        return block is block.holder or any(map(is_mostly_links, neighbours))

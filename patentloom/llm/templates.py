"""Infer site templates from token equivalence classes (Arasu and Garcia-Molina, 2003).

Tokens with the same occurrence vector across a host's pages most likely come from the same part of
its template. A class is valid if its tags are properly nested and it is enclosed by a single other
valid class. Page content outside the valid classes is treated as the template's slot content.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import NamedTuple

from patentloom.llm.markup import END, KIND_BITS, ROOT, START, TEXT, Block, Page, Role

# Downweight lists of multi-field records (e.g. comments, teasers), which are rarely the article.
RECORD_DISCOUNT = 0.1
# Stop the article search at an element with at least this fraction of its text in paragraphs.
MIN_DIRECT_TEXT_RATIO = 0.1
# A container is a notice or ad if its unique text ratio, relative to the article's, is below this.
MIN_UNIQUE_TEXT_RATIO = 0.25
# An element with multiple links and less than this fraction of non-link text is a menu.
MIN_NON_LINK_RATIO = 0.3


class TokenStats(NamedTuple):
    """Per-host statistics for a frequent token. Element weights cover direct text only."""

    token: int
    parent: int
    vector: int
    pages: int
    occurrences: int
    mean_place: float
    weight: int
    distinct_weight: int


class TokenClass(NamedTuple):
    """An equivalence class: its tokens in page order and the index of its enclosing class."""

    tokens: list[int]
    parent: int | None


class Slot(NamedTuple):
    """An element's average text weight per page, before and after deduplication."""

    element: int
    weight: float
    distinct_weight: float
    in_record: bool


@dataclass
class Template:
    """Valid token classes, outermost first, and their slots. An empty template matches nothing."""

    classes: list[TokenClass] = field(default_factory=list)
    slots: list[Slot] = field(default_factory=list)

    @classmethod
    def deduce(cls, token_stats: Iterable[TokenStats]) -> "Template":
        groups = defaultdict(list)
        for stats in sorted(
            token_stats, key=lambda stats: (stats.mean_place, stats.token)
        ):
            groups[stats.vector].append(stats)
        class_by_token = {
            stats.token: key for key, group in groups.items() for stats in group
        }
        children = defaultdict(list)
        for key, group in groups.items():
            enclosing = {
                class_by_token.get(element, key)
                for element in _enclosing_elements(group)
            }
            if group[0].token == ROOT:
                children[None].append(key)
            elif len(enclosing) == 1 and key not in enclosing:
                children[enclosing.pop()].append(key)

        template = cls()
        boilerplate_weight = Counter()
        elements = []
        queue = [(key, None, False) for key in children[None]]
        for key, parent, in_record in queue:
            group = groups[key]
            start_tags = [stats for stats in group if stats.token & KIND_BITS == START]
            is_repeated = group[0].occurrences > group[0].pages
            in_record |= is_repeated and len(start_tags) > 1
            queue += [
                (child, len(template.classes), in_record) for child in children[key]
            ]
            template.classes.append(
                TokenClass([stats.token for stats in group], parent)
            )
            elements += [(stats, in_record) for stats in start_tags]
            for stats in group:
                if stats.token & KIND_BITS == TEXT:
                    boilerplate_weight[stats.parent, "all"] += stats.weight
                    boilerplate_weight[
                        stats.parent, "distinct"
                    ] += stats.distinct_weight
        for stats, in_record in elements:
            weight = (
                stats.weight - boilerplate_weight[stats.token, "all"]
            ) / stats.pages
            distinct = (
                stats.distinct_weight - boilerplate_weight[stats.token, "distinct"]
            ) / stats.pages
            template.slots.append(Slot(stats.token, weight, distinct, in_record))
        return template

    @classmethod
    def from_json(cls, text: str) -> "Template":
        data = json.loads(text)
        return cls(
            [*map(TokenClass._make, data["classes"])], [*map(Slot._make, data["slots"])]
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self), separators=(",", ":"))

    def main_text(self, page: Page) -> str:
        """Extract the page's article text without template boilerplate, one block per line."""
        template_tokens = self._tokens_in_order(page)
        blocks = [
            b for b in page.blocks if not b.surrounds and b.token not in template_tokens
        ]
        menus = _find_menu_elements(blocks)
        blocks = [block for block in blocks if block.element not in menus]
        slots = {
            slot.element: slot for slot in self.slots if slot.element in template_tokens
        }
        article = _PageTree(page, blocks, slots).article()
        return "\n".join(block.text for block in blocks if block.element in article)

    def _tokens_in_order(self, page: Page) -> set[int]:
        """Return the tokens of every class whose tags appear on the page in template order."""
        positions = {
            token: position for position, token in enumerate(dict.fromkeys(page.tokens))
        }
        template_tokens = set()
        for (tokens, _), tags in zip(self.classes, self._tags, strict=True):
            tag_positions = [positions.get(tag, -1) for tag in tags]
            if tag_positions[0] >= 0 and tag_positions == sorted(tag_positions):
                template_tokens.update(tokens)
        return template_tokens

    @cached_property
    def _tags(self) -> list[list[int]]:
        return [
            [tag for tag in tokens if tag & KIND_BITS != TEXT]
            for tokens, _ in self.classes
        ]


def _enclosing_elements(group: list[TokenStats]) -> set[int]:
    """Return the parents of a class's outermost tokens; empty if tags are absent or unbalanced."""
    enclosing, open_tags, has_tags = set(), [], False
    for stats in group:
        kind = stats.token & KIND_BITS
        if kind == END:
            if not open_tags or open_tags.pop() | END != stats.token:
                return set()
            has_tags = True
            continue
        if not open_tags:
            enclosing.add(stats.parent)
        if kind == START:
            open_tags.append(stats.token)
    return enclosing if has_tags and not open_tags else set()


def _find_menu_elements(blocks: list[Block]) -> set[int]:
    link_counts = Counter()
    non_link_margin = Counter()
    for block in blocks:
        link_counts[block.element] += block.links
        non_link_margin[block.element] += block.weight - MIN_NON_LINK_RATIO * len(
            block.text
        )
    return {
        element
        for element, count in link_counts.items()
        if count > 1 and non_link_margin[element] < 0
    }


class _PageTree:
    """A page's element tree, with text weights aggregated per subtree.

    Slots are weighted by their average text across the host's pages, so a short article can still
    be distinguished from a long ad. Elements missing from the template are weighted by their text
    on this page.
    """

    def __init__(
        self, page: Page, content_blocks: list[Block], slots: dict[int, Slot]
    ) -> None:
        self._elements, self._slots = page.elements, slots
        self._occurrences = Counter(page.tokens)
        self._children = defaultdict(list)
        self._filled = {block.element for block in content_blocks}
        self._titled = {e for e in self._filled if page.elements[e].role == Role.TITLE}
        self._all = Counter()
        self._distinct = Counter()
        self._promise = Counter()
        for block in content_blocks:
            self._all[block.element] += block.weight
        self._distinct.update(self._all)
        self._promise.update(self._all)
        for element, weight, distinct_weight, in_record in slots.values():
            self._all[element], self._distinct[element] = weight, distinct_weight
            self._promise[element] = distinct_weight * (
                RECORD_DISCOUNT if in_record else 1
            )

        for element, (parent, _) in reversed(page.elements.items()):
            if element != ROOT and (element in self._filled or self._promise[element]):
                self._children[parent].append(element)
                for totals in (self._all, self._distinct, self._promise):
                    totals[parent] += totals[element]
                for marked in (self._filled, self._titled):
                    if element in marked:
                        marked.add(parent)

    def article(self) -> set[int]:
        """Return the article's elements, including a title slot outside the article subtree."""
        root = self._top()
        titles = [e for e in self._titled if self._elements[e].role == Role.TITLE]
        selected = (
            [root]
            if root in self._titled
            else [root, *(e for e in titles if e in self._slots)]
        )
        for element in selected:
            selected += [
                child
                for child in self._children[element]
                if not self._rotates(child, root)
            ]
        return set(selected)

    def _top(self) -> int:
        """Find the article root by descending while a single container holds most of the text."""
        scores, node = self._promise, ROOT
        candidates = [e for e in scores if self._elements[e].role >= Role.MAIN]
        candidates = [
            e for e in candidates if e in self._titled or scores[e] > scores[ROOT] / 4
        ]
        if candidates:
            node = max(candidates, key=lambda e: (self._elements[e].role, scores[e], e))
        while self._elements[node].role != Role.ARTICLE:
            containers = [
                e
                for e in self._children[node]
                if self._elements[e].role >= Role.CONTAINER
            ]
            if not containers:
                break
            best = max(containers, key=scores.__getitem__)
            direct_score = scores[node] - sum(
                scores[container] for container in containers
            )
            if (
                scores[best] <= scores[node] / 2
                or (
                    direct_score >= MIN_DIRECT_TEXT_RATIO * scores[node]
                    and best not in self._titled
                )
                or (self._occurrences[best] > 1 and direct_score > 0)
                or (node != ROOT and node in self._titled and best not in self._titled)
                or (node != ROOT and node in self._slots and best not in self._slots)
            ):
                break
            node = best
        return node

    def _rotates(self, element: int, article_root: int) -> bool:
        """Return whether the element is a container of mostly duplicate text, e.g. rotating ads."""
        return (
            self._elements[element].role == Role.CONTAINER
            and self._distinct[element] * self._all[article_root]
            < MIN_UNIQUE_TEXT_RATIO * self._distinct[article_root] * self._all[element]
        )

"""Block features and pairwise edges for classifying the blocks of a page as content or boilerplate.

Markup is treated as a feature rather than a hard rule. A boilerplate signal such as `<form>` or
`class="sidebar-right"` penalizes the blocks inside it only to the extent that the page has better prose
outside it, so it removes a sidebar but not an article that it happens to wrap.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from outskirts.llm.html_blocks import (
    ARTICLE,
    HEADING_TAGS,
    MAIN,
    Block,
    Element,
    BoilerplateSignal,
    Page,
)

# Block features and their prior weights in log-odds, before any training.
TEXT_WEIGHTS = {
    "bias": -1.6,
    "log_words": 1.0,
    "link_share": -5.0,
    "ends_sentence": 0.6,
    "is_title": 2.0,
    "is_heading": 0.8,
    "is_paragraph": 0.6,
    "density": 2.5,
    "stock_rate": -3.0,
    "stock_cover": -12.0,
    "stock_out_of_place": -11.0,
}
MARKUP_WEIGHTS = {
    "claimed": 5.0,
    "outclaimed": -12.0,
    "suspicion": -14.0,
    "marked": -5.0,
    "mid_sentence": 9.0,
}
# Penalties, in log-odds, for assigning different labels to adjacent blocks and to siblings with the same tag.
ADJACENCY, KINSHIP = 1.5, 1.0

# Prose multipliers used to locate the article: under a full-strength boilerplate signal, in a heading,
# in an article element, and in one that contains the title.
_UNDER_MARK = 0.001
_IN_HEADING = 0.05
_IN_ARTICLE = 3
_WITH_TITLE = 30
_FARTHEST = 8
_TEXT_TAGS = HEADING_TAGS | frozenset("blockquote dd dt li p pre".split())
_SENTENCE_ENDS = '.!?…。"”'
# Word count of a short sentence. A line of this length gets half the prose weight, and each boilerplate
# phrase counts as this many words.
_SENTENCE_WORDS = 8
# Only phrases in the capture group count toward coverage, since a copyright notice may belong to the article.
_STOCK_PHRASES = re.compile(
    "©|all rights reserved|(this (?:web)?site uses cookies|we use cookies|privacy policy|terms of (?:use|service)"
    "|subscribe|newsletter|sign up|log in|advertisement|sponsored|share (?:this|on)|follow us|read more"
    "|leave a (?:comment|reply)|powered by)"
)
_STOCK_HEADING = re.compile(
    r"(?:(?:reader|user|no) )?comments\W*\d*\W*|\d+ (?:comments?|responses?|repl(?:y|ies))(?: (?:on|to) .*)?\W*"
    r"|leave a (?:comment|reply)\W*|related (?:articles|posts|stories)\W*|you (?:may|might) also like\W*",
    re.IGNORECASE,
)


@dataclass(slots=True, eq=False)
class _Scope:
    """All text under the same chain of boilerplate signals.

    `mass` is the prose weight of this scope and its nested scopes, after applying `discount`.
    """

    outer: "_Scope | None" = None
    strength: float = 0.0
    marked: float = 0.0
    discount: float = 1.0
    mass: float = 0.0
    suspicion: float = 0.0


def _boilerplate_phrase_ratios(block: Block, box: Element) -> tuple[float, float]:
    """Return the fractions of the line's words and characters attributed to the block's boilerplate phrases."""
    phrases = [] if box.tag == "h1" else _STOCK_PHRASES.findall(block.text.lower())
    return min(len(phrases) * _SENTENCE_WORDS / block.line.words, 1), sum(
        map(len, phrases)
    ) / len(block.line.text)


class BlockGraph:
    """A graph over the blocks of a page, with node `features` and weighted `edges()`."""

    def __init__(self, html: str):
        page = Page(html)
        self._elements = page.elements
        self.blocks = page.blocks
        self._boxes = [page.elements[block.box] for block in page.blocks]
        self._claims = [page.elements[block.holder].claim for block in page.blocks]
        self._page, self._inner = _Scope(), {}
        self._scopes = list(self._block_scopes())
        self._stock = [
            _boilerplate_phrase_ratios(block, box)
            for block, box in zip(self.blocks, self._boxes)
        ]
        self._masses = self._weigh()
        num_features = len(TEXT_WEIGHTS) + len(MARKUP_WEIGHTS)
        self.features = np.array(list(self._features()), float).reshape(
            -1, num_features
        )

    def labels(self) -> np.ndarray:
        """Return a weak label per block from markup alone: 1 for content, 0 for boilerplate, NaN if ambiguous."""
        boilerplate_scores = np.array([scope.suspicion for scope in self._scopes])
        return np.select(
            [
                boilerplate_scores > 0.5,
                (boilerplate_scores < 0.1) & np.equal(self._claims, ARTICLE),
            ],
            [0, 1],
            np.nan,
        )

    def edges(self) -> Iterator[tuple[int, int, float]]:
        """Yield `(a, b, cost)` for blocks that tend to share a label. No edge links different markup contexts."""
        last_sibling = {}
        contexts = list(zip(self._scopes, self._claims))
        for index, (box, context) in enumerate(zip(self._boxes, contexts)):
            if index and context == contexts[index - 1]:
                yield index - 1, index, ADJACENCY / max(
                    self._distance(self._boxes[index - 1].number, box.number) - 1, 1
                )
            sibling_key = box.parent, box.tag, context
            if sibling_key in last_sibling:
                yield last_sibling[sibling_key], index, KINSHIP
            last_sibling[sibling_key] = index

    def _enter(
        self, parent: _Scope, mark: BoilerplateSignal, effective_strength: float
    ) -> _Scope:
        if (parent, mark, effective_strength) not in self._inner:
            marked = max(parent.marked, effective_strength**2)
            discount = parent.discount * _UNDER_MARK ** (effective_strength**1.5)
            self._inner[parent, mark, effective_strength] = _Scope(
                parent, mark.strength, marked, discount
            )
        return self._inner[parent, mark, effective_strength]

    def _element_scopes(self) -> list[_Scope]:
        """Return the scope of each element.

        A signal is down-weighted if it wraps the title or the main element. A low-confidence signal is also
        down-weighted if it wraps any article.
        """
        elements = self._elements
        contains_main = [
            e.tag == "h1" or e.claim == MAIN > elements[e.parent].claim
            for e in elements
        ]
        contains_article = [
            e.claim == ARTICLE > elements[e.parent].claim for e in elements
        ]
        for element in reversed(elements):
            contains_main[element.parent] |= contains_main[element.number]
            contains_article[element.parent] |= contains_article[element.number]
        scopes = [self._page]
        for element in elements[1:]:
            scopes.append(scopes[element.parent])
            if mark := element.mark:
                effective_strength = mark.strength ** (
                    1 + contains_article[element.number]
                ) / (1 + 3 * contains_main[element.number])
                scopes[-1] = self._enter(scopes[-1], mark, effective_strength)
        return scopes

    def _block_scopes(self) -> Iterator[_Scope]:
        """Yield the scope of each block.

        A heading such as "3 comments" flags the rest of its section as boilerplate, as a wrapping element would.
        """
        scopes = self._element_scopes()
        boilerplate_section = range(0)
        heading_tag = ""
        for block, box in zip(self.blocks, self._boxes):
            if box.tag in HEADING_TAGS and (
                box.number not in boilerplate_section or box.tag <= heading_tag
            ):
                is_boilerplate = box.tag != "h1" and _STOCK_HEADING.fullmatch(
                    block.text
                )
                boilerplate_section = (
                    self._subtree(box.parent) if is_boilerplate else range(0)
                )
                heading_tag = box.tag
            scope = scopes[block.holder]
            yield (
                self._enter(scope, BoilerplateSignal(1.0, "heading"), 1.0)
                if box.number in boilerplate_section
                else scope
            )

    def _described(self) -> Iterator[tuple]:
        return zip(self.blocks, self._boxes, self._scopes, self._claims, self._stock)

    def _weigh(self) -> list[float]:
        """Return each block's share of the likely article prose, and set `mass` and `suspicion` on all scopes."""
        title_claim = max(
            (claim for claim, box in zip(self._claims, self._boxes) if box.tag == "h1"),
            default=0,
        )
        masses = []
        for block, box, scope, claim, (phrase_rate, _) in self._described():
            prose_weight = (
                len(block.text) * (1 - block.line.link_share) * (1 - phrase_rate)
            )
            prose_weight *= (
                _IN_HEADING
                if box.tag in HEADING_TAGS
                else block.line.words / (block.line.words + _SENTENCE_WORDS)
            )
            masses.append(
                prose_weight
                * scope.discount
                * max(_IN_ARTICLE**claim, _WITH_TITLE ** min(claim, title_claim))
            )
            scope.mass += masses[-1]
        for scope in reversed(self._inner.values()):
            scope.outer.mass += scope.mass
        total = self._page.mass or 1
        for scope in self._inner.values():
            scope.suspicion = max(
                scope.outer.suspicion,
                math.sqrt(scope.strength) * (1 - scope.mass / total),
            )
        return [mass / total for mass in masses]

    def _subtree(self, element_index: int) -> range:
        return range(element_index, self._elements[element_index].stop)

    def _densities(self) -> list[float]:
        """Return the prose density of each block's container, relative to the densest container.

        Density counts prose directly in the container and one level below it. All blocks inside the densest
        container get 1.
        """
        containers = [
            box.parent if box.tag in _TEXT_TAGS else box.number for box in self._boxes
        ]
        prose_weights = Counter()
        for container, mass in zip(containers, self._masses):
            prose_weights[container] += mass
            prose_weights[self._elements[container].parent] += mass * 0.6
        densest = self._subtree(max(prose_weights, key=prose_weights.get, default=0))
        return [
            container in densest
            or prose_weights[container] / (prose_weights[densest[0]] or 1)
            for container in containers
        ]

    def _features(self) -> Iterator[tuple]:
        mean_claim = sum(
            mass * claim for mass, claim in zip(self._masses, self._claims)
        )
        text_tag_share = sum(
            mass
            for mass, box in zip(self._masses, self._boxes)
            if box.tag in _TEXT_TAGS
        )
        for (block, box, scope, claim, (phrase_rate, phrase_coverage)), density in zip(
            self._described(), self._densities()
        ):
            yield (
                1,
                math.log(block.line.words + 1) - 2,
                block.line.link_share,
                block.line.text[-1] in _SENTENCE_ENDS,
                box.tag == "h1",
                box.tag != "h1" and box.tag in HEADING_TAGS,
                box.tag in ("p", "blockquote", "pre"),
                density * (1 - scope.suspicion),
                phrase_rate,
                phrase_coverage**2,
                phrase_rate * text_tag_share * (box.tag not in _TEXT_TAGS),
                claim if box.tag == "h1" else min(claim, mean_claim),
                max(mean_claim - claim, 0),
                scope.suspicion,
                scope.marked,
                block.holder != block.box
                and block.preceded_by not in _SENTENCE_ENDS
                and block.text[-1].isalnum(),
            )

    def _distance(self, a: int, b: int) -> int:
        """Return the tree distance between two elements, capped at `_FARTHEST`. Assumes parents precede children."""
        steps = 0
        while a != b and steps < _FARTHEST:
            a, b, steps = min(a, b), self._elements[max(a, b)].parent, steps + 1
        return steps

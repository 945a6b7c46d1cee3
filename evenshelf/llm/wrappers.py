"""Wrapper induction: find a layout's content nodes from the text that varies across its site.

Constant slots are template and varying slots are content. Menus, ads and comments also vary, so
only varying slots in the article region count, and markup helps locate that region. The headline
or the bulk of the text overrides hints from element names, and nothing within the region is
dropped because of its size.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from evenshelf.llm import dom
from evenshelf.llm.dom import Node

# A text is recurring if this share of a site's stories (at least two) have it in the same slot.
MIN_RECURRING_SHARE = 0.5

# In a slot that also has varying text, a text is template only if this share of stories have it.
HIGH_CONFIDENCE_SHARE = 0.9

_CONTENT_MARKERS = (dom.ARTICLE, dom.MAIN)
_SUSPECT_KINDS = (dom.FOREIGN, dom.DOUBTFUL, dom.HINTED)
_EXCLUDED_KINDS = frozenset([dom.FURNITURE, *_SUSPECT_KINDS])
_NESTED_EXCLUDED_KINDS = _EXCLUDED_KINDS - {dom.HINTED}
_DIGITS = re.compile("[0-9]+")


class SlotStats(NamedTuple):
    """Text statistics for one slot (aligned DOM position) across all of a site's stories.

    ``recurring`` lists (text hash, story count, character count). ``varying_chars`` and
    ``link_chars`` cover only the non-recurring texts.
    """

    n_stories: int = 1
    varying_chars: int = 0
    link_chars: int = 0
    recurring: tuple[tuple[int, int, int], ...] = ()


def story_of(layout: list[Node], blocks: list[dom.TextBlock]) -> int:
    """Fingerprint the article using only this page, so that repeated fetches get the same hash.

    Link-only blocks are ignored, as are digits outside prose, which tend to be counters and dates.
    """
    weights = [0] * len(layout)
    for block in blocks:
        weights[block.node] += len(block.text) - block.link_chars
    region = set(_WeightedLayout(layout, weights, is_compared=False).region())
    article_blocks = (
        block
        for block in blocks
        if block.node in region and block.link_chars < len(block.text)
    )
    texts = (
        (
            block.text
            if layout[block.node].tag in dom.PROSE_TAGS
            else _DIGITS.sub("", block.text)
        )
        for block in article_blocks
    )
    return xxh3_64_intdigest("\n".join(texts).encode()) >> 1


def assign_slot_ids(layout: list[Node], seed_layout: list[Node]) -> list[int]:
    """Assign each node a slot ID that is stable across the site's layouts.

    A node matched to the seed layout takes the index of its match. Any other node gets a hash of
    its path from the nearest matched ancestor.
    """
    matches = dom.match_trees(layout, seed_layout)
    slot_ids = []
    path_counts = Counter()
    for idx, node in enumerate(layout):
        if idx in matches:
            slot_ids.append(matches[idx])
        else:
            path = (slot_ids[node.parent], node.tag, node.name)
            path_counts[path] += 1
            slot_ids.append(
                xxh3_64_intdigest(repr((path, path_counts[path])).encode()) >> 1
            )
    return slot_ids


def induce_wrapper(
    layout: list[Node], slots: list[SlotStats], n_site_stories: int
) -> list[list[int] | None]:
    """Return None for each template node, and the template text hashes for each content node."""
    weights = [
        (slot.varying_chars - slot.link_chars) / slot.n_stories for slot in slots
    ]
    page = _WeightedLayout(layout, weights, is_compared=n_site_stories > 1)
    region = page.region()
    in_text_nodes = page.among_text(region)

    # If little text varies within a marked article, the stories are near-duplicates.
    article_slots = [slots[idx] for idx in region if page.in_article[idx]]
    recurring_chars = sum(
        n * n_chars for slot in article_slots for _, n, n_chars in slot.recurring
    )
    is_near_duplicate = recurring_chars > sum(
        slot.varying_chars for slot in article_slots
    )

    wrapper: list[list[int] | None] = [None] * len(layout)
    for idx in region:
        tag, slot = layout[idx].tag, slots[idx]
        is_menu = 2 * slot.link_chars > slot.varying_chars and idx not in in_text_nodes
        if tag not in dom.HEADING_TAGS and (
            page.in_header[idx] or (is_menu and tag != "p")
        ):
            continue
        keep_all_text = page.in_article[idx] and (is_near_duplicate or tag == "h1")
        wrapper[idx] = (
            [] if keep_all_text else _find_template_texts(slot, n_site_stories)
        )
    return wrapper


def _find_template_texts(slot: SlotStats, n_site_stories: int) -> list[int]:
    """Return the hashes of a slot's template texts.

    Duplicate articles also make text recur, so slots with varying text use a stricter threshold.
    """
    if not slot.varying_chars:
        return [text_hash for text_hash, _, _ in slot.recurring]
    min_stories = HIGH_CONFIDENCE_SHARE * n_site_stories
    template_chars = {
        text_hash: n * n_chars
        for text_hash, n, n_chars in slot.recurring
        if n >= min_stories
    }
    return (
        list(template_chars)
        if sum(template_chars.values()) < slot.varying_chars
        else []
    )


class _WeightedLayout:
    """A layout whose nodes are weighted by their amount of varying, non-link text per story.

    ``is_compared`` is True if variation was measured against other stories, and False if all text
    is assumed to vary. A node is "open" if it is eligible to be article content.
    """

    def __init__(self, layout: list[Node], weights: list[float], is_compared: bool):
        self.layout = layout
        self.weights = weights
        self.children = dom.build_child_lists(layout)
        self.in_article, self.in_header, self.in_main = (
            [False] * len(layout) for _ in range(3)
        )
        self.n_doubts = [0] * len(layout)
        self.in_foreign = [False] * len(layout)
        self.is_seen = [True] * len(layout)
        for idx, (parent, tag, _, role) in enumerate(layout[1:], 1):
            self.in_article[idx] = self.in_article[parent] or role == dom.ARTICLE
            self.in_header[idx] = self.in_header[parent] or role == dom.HEADER
            self.in_main[idx] = self.in_main[parent] or role in _CONTENT_MARKERS
            self.n_doubts[idx] = self.n_doubts[parent] + (role in _SUSPECT_KINDS)
            self.in_foreign[idx] = self.in_foreign[parent] or role == dom.FOREIGN
            self.is_seen[idx] = self.is_seen[parent] and role != dom.FURNITURE
            if role in _CONTENT_MARKERS or (tag == "p" and self.in_main[idx]):
                self.in_header[idx] = False

        candidates = [idx for idx in range(len(layout)) if self.is_seen[idx]]
        self.marks = [idx for idx in candidates if layout[idx].role in _CONTENT_MARKERS]
        varying_nodes = [idx for idx in candidates if weights[idx]]
        self.headings = [
            idx for idx in varying_nodes if layout[idx].tag in dom.HEADING_TAGS
        ]
        # In the site header, only comparing stories can distinguish a headline from the site name.
        self.headlines = [
            idx
            for idx in self.headings
            if layout[idx].tag == "h1"
            and (is_compared or self.in_main[idx] or not self.in_header[idx])
        ]
        text_nodes = [
            idx for idx in varying_nodes if layout[idx].tag not in dom.HEADING_TAGS
        ]
        if text_nodes and all(self.in_header[idx] for idx in text_nodes):
            self.in_header = [False] * len(layout)
        self.bodies = [idx for idx in text_nodes if not self.in_header[idx]]
        self.is_open = [
            is_seen and not n for is_seen, n in zip(self.is_seen, self.n_doubts)
        ]
        self._open_the_way_to_the_article()

    def region(self) -> list[int]:
        """Return the indices of the nodes in the article region."""
        headline = next(self._open(self.headlines), None)
        body_nodes = list(self._open(self.bodies))
        roots = self._marked_roots(headline, body_nodes) or self._unmarked_roots(
            headline, body_nodes
        )
        is_delimited = roots != [0] or headline is not None
        nodes = self._within(
            roots, _NESTED_EXCLUDED_KINDS if is_delimited else _EXCLUDED_KINDS
        )
        if headline is not None and all(self.layout[idx].tag != "h1" for idx in nodes):
            lead_paragraphs = [
                n
                for n in body_nodes
                if headline < n < roots[0] and self.layout[n].tag == "p"
            ]
            nodes += [headline, *lead_paragraphs]
        return nodes

    def among_text(self, region: list[int]) -> set[int]:
        """Return the nodes whose links count as content: article nodes after its first prose."""
        text_nodes = sorted(idx for idx in region if self.weights[idx])
        prose_nodes = [
            idx for idx in text_nodes if self.layout[idx].tag in dom.PROSE_TAGS - {"li"}
        ]
        if not prose_nodes:
            return set()
        container = self._container_of(prose_nodes)
        article_nodes = self._open(idx for idx in region if self.in_article[idx])
        return {
            n
            for n in [*article_nodes, *(self._within([container]) if container else ())]
            if n > prose_nodes[0]
        }

    def _open_the_way_to_the_article(self) -> None:
        """Override name-based exclusions to find an article by marker, headline or text weight."""
        markers = [idx for idx in self.marks if not self.in_foreign[idx]]
        for anchors in (markers, self.headlines):
            if anchors and not self._shows_an_article(self.headlines):
                self._open_down_to(min(anchors, key=self.n_doubts.__getitem__))
        excluded = [
            n for n in self.bodies if not self.is_open[n] and not self.in_foreign[n]
        ]
        if self._shows_an_article(self.headings):
            excluded = sorted(
                set(excluded).intersection(self._within(self._articles(), barred=()))
            )
        if self._weight_of(excluded) > self._weight_of(self._open(self.bodies)):
            self._open_down_to(max(excluded, key=self.weights.__getitem__))

    def _shows_an_article(self, titles: list[int]) -> bool:
        first_title = next(self._open(titles), len(self.layout))
        return any(
            self.in_main[idx] or (idx > first_title and self.layout[idx].tag == "p")
            for idx in self._open(self.bodies)
        )

    def _open_down_to(self, anchor: int) -> None:
        path = set(self._ancestry(anchor))
        for idx, (parent, _, _, role) in enumerate(self.layout[1:], 1):
            is_allowed = role not in _EXCLUDED_KINDS
            self.is_open[idx] |= idx in path or (self.is_open[parent] and is_allowed)

    def _articles(self) -> list[int]:
        """Return the open article elements that are not nested in another article."""
        in_article = self.in_article
        return [
            n
            for n in self._open(self.marks)
            if in_article[n] > in_article[self.layout[n].parent]
        ]

    def _marked_roots(self, headline: int | None, body_nodes: list[int]) -> list[int]:
        """Return the best marked article and the articles that match it.

        Fall back to the main element if there is no marked article or it is only a teaser.
        """
        layout, articles = self.layout, self._articles()
        if articles:
            headline_articles = set(self._ancestry(headline or 0)).intersection(
                articles
            )
            best = max(
                headline_articles or articles,
                key=lambda n: self._weight_of(self._within([n])),
            )
            roots = [
                n
                for n in articles
                if dom.matches_node_or_series(layout[n], layout[best])
            ]
            inside_nodes = self._within(roots)
            candidates = (
                n for n in body_nodes if headline is not None or layout[n].tag == "p"
            )
            outside_nodes = (idx for idx in candidates if not self.in_article[idx])
            has_title = any(layout[idx].tag == "h1" for idx in inside_nodes)
            if has_title or self._weight_of(inside_nodes) >= self._weight_of(
                outside_nodes
            ):
                return roots
        return [n for n in self._open(self.marks) if layout[n].role == dom.MAIN][:1]

    def _unmarked_roots(self, headline: int | None, body_nodes: list[int]) -> list[int]:
        """Return the container of the headline and the largest text after it, plus continuations.

        With no headline to mark the start of the article, return the container of all varying text.
        """
        ancestors = set() if headline is None else set(self._ancestry(headline))
        following = [
            n for n in body_nodes if ancestors and (n > headline or n in ancestors)
        ]
        if not following:
            varying_nodes = [idx for idx, weight in enumerate(self.weights) if weight]
            return [self._container_of(list(self._open(varying_nodes)) or [0])]
        largest_node = max(following, key=self.weights.__getitem__)
        container = self._container_of([headline, largest_node])
        if largest_node and not container:
            start = list(self._ancestry(headline))[-2]
            children = self._admitted(0, _NESTED_EXCLUDED_KINDS)
            return [
                child
                for child in children
                if child >= start or self.layout[child].tag in dom.PROSE_TAGS
            ]
        return [
            container,
            *(
                n
                for ancestor in self._ancestry(container)
                for n in self._continuations(ancestor)
            ),
        ]

    def _continuations(self, reference_idx: int) -> Iterator[int]:
        """Yield a node's later siblings that match it, are sections or have a content-like name."""
        reference = self.layout[reference_idx]
        for idx in self._open(self.children[reference.parent] if reference_idx else ()):
            node = self.layout[idx]
            is_similar = dom.matches_node_or_series(node, reference) and (
                reference.name or reference.parent
            )
            if idx > reference_idx and (
                is_similar or node.tag == "section" or dom.has_content_name(node)
            ):
                yield idx

    def _container_of(self, nodes: list[int]) -> int:
        """Return the lowest common ancestor of the nodes that is not itself a prose element."""
        subtree_counts = Counter(nodes)
        for idx in range(max(nodes), 0, -1):
            if (
                subtree_counts[idx] == len(nodes)
                and self.layout[idx].tag not in dom.PROSE_TAGS
            ):
                return idx
            subtree_counts[self.layout[idx].parent] += subtree_counts[idx]
        return 0

    def _within(
        self, roots: list[int], barred: Collection[str] = _EXCLUDED_KINDS
    ) -> list[int]:
        nodes = list(roots)
        for idx in nodes:
            nodes += self._admitted(idx, barred)
        return nodes

    def _admitted(self, idx: int, barred: Collection[str]) -> list[int]:
        children = self.children[idx]
        return [
            n for n in children if self.is_open[n] or self.layout[n].role not in barred
        ]

    def _ancestry(self, idx: int) -> Iterator[int]:
        while idx >= 0:
            yield idx
            idx = self.layout[idx].parent

    def _open(self, nodes: Iterable[int]) -> Iterator[int]:
        return (idx for idx in nodes if self.is_open[idx])

    def _weight_of(self, nodes: Iterable[int]) -> float:
        return sum(self.weights[idx] for idx in nodes)

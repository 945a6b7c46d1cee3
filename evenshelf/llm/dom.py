"""Parse HTML into a tree of block elements and their text blocks, and align two such trees."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that can repeat any number of times in body text. Siblings with the same label share a node.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figure li ol p pre ul".split()
)

_BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside caption center details dialog div fieldset figcaption footer form
    header hgroup legend main menu nav search section summary table td th tr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)

# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADING_TAGS,
}

# Roles inferred from an element's tag, class, id and ARIA role. FURNITURE is explicitly marked
# boilerplate. The last three are inferred from names alone: FOREIGN is excluded unless it contains
# the headline, DOUBTFUL unless it contains the article, and HINTED unless it is inside the article.
ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"
FOREIGN = "foreign"
DOUBTFUL = "doubtful"
HINTED = "hinted"
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)

# Class and id keywords for third-party content, site boilerplate and generic layout, respectively.
_EXTRANEOUS_CONTENT_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts comment commentlist comments consent
    discussion disqus replies reply respond responses sponsored""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """banner breadcrumb breadcrumbs cookie cookies footer menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related share sharing sidebar social sponsor
    subscribe widget""".split()
)
_GENERIC_LAYOUT_WORDS = frozenset(
    """app area article articles bar block bottom box button buttons container count entry inner
    item items left link links list main outer page panel post posts primary reader right secondary
    section signup site slot stories thread top unit user wrap wrapper""".split()
)
_CONTENT_WORDS = frozenset("article body content entry story text".split())
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TAG_START = re.compile("<[A-Za-z/!]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"(?:article|entry|node|page|post|story)[-_]?\d+|\d{3,}")
_STATE_NAME = re.compile(
    r"(?:category|has|no|tag|with)[-_].*|.*[-_](?:closed|enabled|open)"
)


class Node(NamedTuple):
    """An element in a layout tree. Node 0 is the page root, and parents precede their children."""

    parent: int
    tag: str
    name: str
    role: str


class TextBlock(NamedTuple):
    """A text run, its link character count, and whether it is the first or a duplicate in its node."""

    node: int
    text: str
    link_chars: int
    is_first: bool
    is_repeat: bool


def read_page(html: str) -> tuple[list[Node], list[TextBlock]]:
    """Parse a page into its layout and ordered visible text blocks, unescaped and whitespace-normalized."""
    parser = _LayoutParser()
    truncated_tag = _TAG_START.search(html, html.rfind(">") + 1)
    parser.feed(
        html[: truncated_tag.start() if truncated_tag else None].removeprefix("\ufeff")
    )
    parser.close()
    parser.end_block()
    return parser.nodes, parser.blocks


def build_child_lists(layout: list[Node]) -> list[list[int]]:
    """Return the child ids of each node, in document order."""
    children = [[] for _ in layout]
    for node_id, node in enumerate(layout[1:], 1):
        children[node.parent].append(node_id)
    return children


def match_trees(layout: list[Node], seed: list[Node]) -> dict[int, int]:
    """Map nodes to seed nodes using the maximum top-down, order-preserving matching of equal labels.

    This is simple tree matching (Yang, "Identifying syntactic differences between two programs",
    1991): the children of two matched nodes are aligned like a longest common subsequence.
    """
    if layout == seed:
        return {node_id: node_id for node_id in range(len(layout))}
    layout_children = build_child_lists(layout)
    seed_children = build_child_lists(seed)
    matcher = _SubtreeMatcher(layout, seed)
    matched = [(0, 0)]
    for node, seed_node in matched:
        rows, columns = layout_children[node], seed_children[seed_node]
        pairs = matcher.align(
            [matcher.own[n] for n in rows], [matcher.other[n] for n in columns]
        )
        matched += [(rows[i], columns[j]) for i, j in pairs]
    return dict(matched)


def matches_node_or_series(node: Node, template: Node) -> bool:
    """Check whether ``node`` equals ``template`` or is earlier in its numbered series (p7 vs. p100)."""
    if "#" in template.name:
        node, template = (
            n._replace(name=re.sub(r"\d+", "#", n.name)) for n in (node, template)
        )
    return node == template


def has_content_name(node: Node) -> bool:
    """Check whether an element's name contains a keyword that indicates body text."""
    return not _CONTENT_WORDS.isdisjoint(_split_name_words(node.name))


class _SubtreeMatcher:
    """Aligns the subtrees of two layouts. Identical subtrees share a shape id to memoize comparisons."""

    def __init__(self, layout: list[Node], seed: list[Node]):
        labels = [[(node.tag, node.name) for node in tree] for tree in (layout, seed)]
        shared_labels = set(labels[0]) & set(labels[1])
        shape_ids = {}
        self.own = [0] * len(layout)
        self.other = [0] * len(seed)
        for tree, tree_labels, shapes in zip(
            (layout, seed), labels, (self.own, self.other)
        ):
            for node, children in reversed(list(enumerate(build_child_lists(tree)))):
                # A label found in only one layout can never match, so omit it from the shape.
                child_shapes = tuple(
                    shapes[child]
                    for child in children
                    if tree_labels[child] in shared_labels
                )
                shapes[node] = shape_ids.setdefault(
                    (tree_labels[node], child_shapes), len(shape_ids)
                )
        self._labels, self._parts = zip(*shape_ids)
        self._sizes: dict[tuple[int, int], int] = {}

    def align(
        self, rows: Sequence[int], columns: Sequence[int]
    ) -> list[tuple[int, int]]:
        """Return the index pairs that match the most nodes across two sequences of sibling shapes."""
        pending = self._unmeasured(rows, columns)
        while pending:
            if (pair := pending.pop()) in self._sizes:
                continue
            layout_children, seed_children = (self._parts[shape] for shape in pair)
            if missing := self._unmeasured(layout_children, seed_children):
                pending += [pair, *missing]
            else:
                sizes = (
                    self._sizes[layout_children[i], seed_children[j]]
                    for i, j in self._pairs(layout_children, seed_children)
                )
                self._sizes[pair] = 1 + sum(sizes)
        return list(self._pairs(rows, columns))

    def _unmeasured(
        self, rows: Sequence[int], columns: Sequence[int]
    ) -> list[tuple[int, int]]:
        start = _common_prefix_length(rows, columns)
        positions = self._places(columns[start:])
        pairs = [(row, row) for row in set(rows[:start])]
        pairs += [
            (row, shape)
            for row in set(rows[start:])
            for shape in positions[self._labels[row]]
        ]
        return [pair for pair in pairs if pair not in self._sizes]

    def _pairs(
        self, rows: Sequence[int], columns: Sequence[int]
    ) -> Iterator[tuple[int, int]]:
        start = _common_prefix_length(rows, columns)
        yield from zip(range(start), range(start))
        rows, columns = rows[start:], columns[start:]
        if not rows or not columns:
            return

        # Keep only one row of the dynamic programming table, plus two bits per cell for traceback.
        positions = self._places(columns)
        prev_scores = np.zeros(len(columns) + 1, np.int32)
        traceback = []
        for row in reversed(rows):
            gains = np.zeros(len(columns), np.int32)
            for shape, indices in positions[self._labels[row]].items():
                gains[indices] = self._sizes[row, shape]
            match_scores = prev_scores[1:] + gains
            best_scores = np.maximum.accumulate(
                np.maximum(match_scores, prev_scores[:-1])[::-1]
            )[::-1]
            flags = [
                (gains > 0) & (best_scores == match_scores),
                best_scores == prev_scores[:-1],
            ]
            traceback.append(np.packbits(flags, axis=1, bitorder="little"))
            prev_scores[:-1] = best_scores

        i = j = 0
        while i < len(rows) and j < len(columns):
            is_match, skip_row = traceback[-1 - i][:, j // 8] >> j % 8 & 1
            if is_match:
                yield start + i, start + j
                i, j = i + 1, j + 1
            elif skip_row:
                i += 1
            else:
                j += 1

    def _places(
        self, shapes: Sequence[int]
    ) -> dict[tuple[str, str], dict[int, np.ndarray]]:
        """Return the positions of each shape, grouped by label."""
        by_shape = defaultdict(list)
        by_label = defaultdict(dict)
        for position, shape in enumerate(shapes):
            by_shape[shape].append(position)
        for shape, positions in by_shape.items():
            by_label[self._labels[shape]][shape] = np.array(positions)
        return by_label


def _common_prefix_length(rows: Sequence[int], columns: Sequence[int]) -> int:
    mismatches = (
        index for index, (row, column) in enumerate(zip(rows, columns)) if row != column
    )
    return next(mismatches, min(len(rows), len(columns)))


def _get_name_and_role(tag: str, attributes: dict[str, str | None]) -> tuple[str, str]:
    """Return an element's name (its first class or id, with serial numbers masked) and its role."""
    # Ignore the id of a heading or a paper's discussion section, as it only repeats the title text.
    ignore_id = tag in HEADING_TAGS or (tag, attributes.get("id")) == (
        "section",
        "discussion",
    )
    name_attrs = ["class"] if ignore_id else ["class", "id"]
    names = [
        name for attr in name_attrs for name in (attributes.get(attr) or "").split()
    ]
    inferred_roles = {
        _infer_role_from_name(name) for name in (names + [tag] if "-" in tag else names)
    }
    declared_role = attributes.get("role") or tag
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
    if is_hidden or tag in _BOILERPLATE_TAGS or declared_role in _BOILERPLATE_ROLES:
        role = FURNITURE
    elif FOREIGN in inferred_roles:
        role = FOREIGN
    elif declared_role in (ARTICLE, MAIN):
        role = declared_role
    elif declared_role == "form" or DOUBTFUL in inferred_roles:
        role = DOUBTFUL
    elif (tag == HEADER or HEADER in inferred_roles) and tag not in HEADING_TAGS:
        role = HEADER
    else:
        role = HINTED if HINTED in inferred_roles else ""
    return _SERIAL_NUMBER.sub("#", names[0]) if names else "", role


def _infer_role_from_name(name: str) -> str:
    """Infer a role from a name's keywords. Other words weaken it, as in share-price or text-widget."""
    words = set() if _STATE_NAME.fullmatch(name) else _split_name_words(name)
    other_words = (
        words - _EXTRANEOUS_CONTENT_WORDS - _BOILERPLATE_WORDS - _GENERIC_LAYOUT_WORDS
    )
    if words & _EXTRANEOUS_CONTENT_WORDS:
        return DOUBTFUL if other_words else FOREIGN
    if words & _BOILERPLATE_WORDS:
        return HINTED if other_words else DOUBTFUL
    return HEADER if other_words in ({"header"}, {"masthead"}) else ""


def _split_name_words(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(name)}


class _OpenElement(NamedTuple):
    tag: str
    node: int
    block_place: int
    is_link: bool
    is_unseen: bool


class _LayoutParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(-1, "page", "", "")]
        self.blocks = []
        self._prose_nodes: dict[Node, int] = {}
        self._open = [_OpenElement("page", 0, 0, False, False)]
        self._n_open = Counter()
        self._parts = []
        self._link_chars = 0
        self._texts_by_node = defaultdict(set)

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self.end_block()
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, *_get_name_and_role(tag, dict(attrs)))
        elif tag not in _VOID_TAGS:
            parent = self._open[-1]
            in_code = self._n_open["pre"] or self._n_open["code"]
            may_have_role = (
                (attrs or "-" in tag) and tag not in ("html", "body") and not in_code
            )
            role = _get_name_and_role(tag, dict(attrs))[1] if may_have_role else ""
            excluded_roles = (FURNITURE, FOREIGN) + (
                (DOUBTFUL,) if tag == "a" or "-" in tag else ()
            )
            is_excluded = (
                parent.is_unseen or tag in _NON_TEXT_TAGS or role in excluded_roles
            )
            self._push(
                _OpenElement(
                    tag, *parent[1:3], parent.is_link or tag == "a", is_excluded
                )
            )

    def handle_endtag(self, tag):
        if not self._n_open[tag]:
            return
        closes_blocks = tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS
        stop_depth = 0 if closes_blocks else self._open[-1].block_place
        for depth in range(len(self._open) - 1, stop_depth, -1):
            if self._open[depth].tag == tag:
                return self._close_from(depth)

    def handle_data(self, data):
        current = self._open[-1]
        if not current.is_unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if current.is_link else 0

    def end_block(self):
        if text := " ".join("".join(self._parts).split()):
            node = self._open[-1].node
            seen_texts = self._texts_by_node[node]
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(
                TextBlock(node, text, link_chars, not seen_texts, text in seen_texts)
            )
            seen_texts.add(text)
        self._parts, self._link_chars = [], 0

    def _start_block(self, tag: str, name: str, role: str):
        if self._open[-1].is_unseen:
            return self._push(self._open[-1]._replace(tag=tag))
        self.end_block()
        tags_to_close = {"p", *_IMPLIED_END_TAGS.get(tag, ())}
        while self._open[depth := self._open[-1].block_place].tag in tags_to_close:
            self._close_from(depth)
        parent = self._open[-1]
        node = self._node_for(Node(parent.node, tag, name, role))
        self._push(_OpenElement(tag, node, len(self._open), parent.is_link, False))

    def _node_for(self, node: Node) -> int:
        node_id = len(self.nodes)
        if node.tag in PROSE_TAGS:
            node_id = self._prose_nodes.setdefault(node, node_id)
        if node_id == len(self.nodes):
            self.nodes.append(node)
        return node_id

    def _push(self, element: _OpenElement):
        self._open.append(element)
        self._n_open[element.tag] += 1

    def _close_from(self, depth: int):
        if self._open[-1].block_place >= depth:
            self.end_block()
        while len(self._open) > depth:
            self._n_open[self._open.pop().tag] -= 1

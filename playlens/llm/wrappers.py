"""Wrapper induction: infer union-free regular expressions over tags from a host's pages (after Crescenzi et al. 2001).

Each page starts as a wrapper that matches only itself. Two wrappers are generalized by aligning their tag sequences
level by level. A node found on only one side joins a repeated group if it repeats its neighbors, and otherwise becomes
optional. Text is never part of the expression: each element has a text slot with bounded-size statistics on its content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

# Longer sibling sequences are generalized to ``(a? b? c?)+`` to keep alignment cheap.
MAX_SIBLINGS = 32
# Generic tags that say nothing about their content unless they are named. Two in a row do not imply a list.
ANONYMOUS_TAGS = frozenset({"div", "table", "tr", "td"})

_MAX_PERIOD = 3
_MIN_SIMILARITY = 0.6
# Base alignment score of a pair, added to its similarity. Named elements score higher because they anchor the template.
_NAMED_PAIR, _PLAIN_PAIR = 5.0, 0.1
_SKETCH_SIZE = 32
_HASH_RANGE = 2**32


@dataclass(eq=False)
class WrapperNode:
    """A wrapper tree node: an element, keyed by its tag and names, or a group, keyed by its member keys in parentheses.

    The node occurred ``count`` times across ``pages`` pages. Its own text slot held ``blocks`` text blocks with a total
    of ``chars`` characters, of which ``linked`` were link text. ``hashes`` is a k-minimum-values (KMV) sketch of those
    texts, used to estimate their distinct count.
    """

    key: str
    children: list[WrapperNode] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    any_order: bool = False
    pages: int = 1
    count: int = 1
    blocks: int = 0
    chars: int = 0
    linked: int = 0
    hashes: set[int] = field(default_factory=set)

    @property
    def is_group(self) -> bool:
        """Whether this node represents a sequence of elements rather than a single element."""
        return self.key.startswith("(")

    def elements(self) -> list[WrapperNode]:
        """Return the child elements, with groups flattened."""
        return [element for child in self.children for element in _members(child)]

    def walk(self) -> Iterator[WrapperNode]:
        """Yield this node and all of its descendants."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children

    def n_parts(self) -> int:
        """Return the number of nodes in this subtree, including this one."""
        return sum(1 for _ in self.walk())

    def n_distinct(self) -> float:
        """Return the number of distinct texts in the slot: exact up to the sketch size, estimated beyond it."""
        if len(self.hashes) <= _SKETCH_SIZE:
            return len(self.hashes)
        return min(
            _SKETCH_SIZE * _HASH_RANGE / sorted(self.hashes)[_SKETCH_SIZE], self.blocks
        )

    def pattern(self) -> str:
        """Render the expression as a string, with ``#TEXT`` for each non-empty text slot."""
        inner = "".join(child.pattern() for child in self.children)
        inner = "#TEXT" * bool(self.blocks) + (
            f"({inner})+" if self.any_order and not self.is_group else inner
        )
        body = inner if self.is_group else f"<{self.key}>{inner}</>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body

    def to_list(self) -> list:
        """Serialize this subtree to JSON-compatible nested lists."""
        children = [child.to_list() for child in self.children]
        flags = (self.optional, self.repeated, self.any_order)
        hashes = sorted(self.hashes)[: _SKETCH_SIZE + 1]
        return [
            self.key,
            children,
            *flags,
            self.pages,
            self.count,
            self.blocks,
            self.chars,
            self.linked,
            hashes,
        ]

    @classmethod
    def from_list(cls, data: list) -> WrapperNode:
        """Deserialize a subtree from the output of ``to_list``."""
        key, children, *scalar_fields, hashes = data
        return cls(
            key,
            [cls.from_list(child) for child in children],
            *scalar_fields,
            set(hashes),
        )


def generalize(
    target: WrapperNode, source: WrapperNode, on_other_pages: bool = True
) -> None:
    """Generalize ``target`` in place so that it also matches everything ``source`` matches.

    ``source`` is consumed and must not be reused. Pass ``on_other_pages=False`` if it is a sibling from the same pages.
    """
    target.pages = (
        target.pages + source.pages
        if on_other_pages
        else max(target.pages, source.pages)
    )
    target.repeated |= source.repeated
    target.optional |= source.optional
    target.count += source.count
    if source.blocks:
        target.blocks += source.blocks
        target.chars += source.chars
        target.linked += source.linked
        target.hashes |= source.hashes
        if len(target.hashes) > 4 * _SKETCH_SIZE:
            target.hashes = set(sorted(target.hashes)[: _SKETCH_SIZE + 1])

    if target.any_order or source.any_order:
        _merge_by_key(target)
        _merge_by_key(source)
        target.children += source.children
        _merge_by_key(target, on_other_pages)
    elif [child.key for child in target.children] == [
        child.key for child in source.children
    ]:
        for target_child, source_child in zip(target.children, source.children):
            generalize(target_child, source_child, on_other_pages)
    else:
        target.children = _resolve_mismatches(
            target.children, source.children, on_other_pages
        )
        if len(target.children) > MAX_SIBLINGS:
            _merge_by_key(target)


def prune(wrapper: WrapperNode, max_nodes: int) -> None:
    """Remove single-occurrence subtrees from a finished wrapper that has more than ``max_nodes`` nodes.

    Recurring nodes are always kept, so the result may still exceed the limit. A node seen only once adds no information
    beyond its enclosing element, but is kept where siblings share a key because it helps to align them.
    """
    if wrapper.n_parts() <= max_nodes:
        return
    stack = [wrapper]
    while stack:
        node = stack.pop()
        keys = [element.key for element in node.elements()]
        if len(set(keys)) == len(keys):
            node.children = [
                child
                for child in node.children
                if any(descendant.count > 1 for descendant in child.walk())
            ]
            stack += node.elements()


def match(page: WrapperNode, wrapper: WrapperNode) -> dict[WrapperNode, WrapperNode]:
    """Map each page element to the wrapper node it is an instance of. Unmatched elements are omitted."""
    matches, stack = {}, [(page, wrapper)]
    while stack:
        element, wrapper_node = stack.pop()
        matches[element] = wrapper_node
        if not element.children:
            continue
        candidates = wrapper_node.elements()
        keys = [candidate.key for candidate in candidates]
        is_ambiguous = len(set(keys)) < len(keys) and not element.any_order
        aligned = dict(align(element.children, candidates)) if is_ambiguous else {}
        fallbacks = {
            candidate.key: candidate
            for candidate in candidates
            if candidate.repeated or not is_ambiguous
        }
        for child in element.children:
            if candidate := aligned.get(child) or fallbacks.get(child.key):
                stack.append((child, candidate))
    return matches


def align(
    left: list[WrapperNode], right: list[WrapperNode]
) -> list[tuple[WrapperNode | None, WrapperNode | None]]:
    """Align two node sequences by key, preferring similar nodes. Unmatched nodes are paired with ``None``."""
    signatures = {node: _structure_signature(node) for node in left + right}
    scores = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, left_node in reversed(list(enumerate(left))):
        base_score = _NAMED_PAIR if "." in left_node.key else _PLAIN_PAIR
        for j, right_node in reversed(list(enumerate(right))):
            match_score = (
                scores[i + 1][j + 1]
                + base_score
                + _signature_similarity(signatures[left_node], signatures[right_node])
                if left_node.key == right_node.key
                else 0
            )
            scores[i][j] = max(match_score, scores[i + 1][j], scores[i][j + 1])
    pairs, i, j = [], 0, 0
    while i < len(left) or j < len(right):
        left_only = i < len(left) and scores[i][j] == scores[i + 1][j]
        right_only = not left_only and scores[i][j] == scores[i][j + 1]
        pairs.append((None if right_only else left[i], None if left_only else right[j]))
        i, j = i + (not right_only), j + (not left_only)
    return pairs


def _resolve_mismatches(
    left: list[WrapperNode], right: list[WrapperNode], on_other_pages: bool
) -> list[WrapperNode]:
    """Merge two differing sequences by grouping repeats first, then marking the unmatched nodes as optional."""
    for keys in dict.fromkeys(
        [*_find_tandem_repeats(left), *_find_tandem_repeats(right)]
    ):
        left = _group_repeats(left, keys)
        right = _group_repeats(right, keys)
    merged: list[WrapperNode] = []
    for left_node, right_node in align(left, right):
        node = left_node or right_node
        if left_node and right_node:
            generalize(left_node, right_node, on_other_pages)
        else:
            node.optional = True
        while merged and _is_same_repetition(merged[-1], node):
            node = _merge_repetitions(merged.pop(), node)
        merged.append(node)
    return merged


def _find_tandem_repeats(nodes: list[WrapperNode]) -> Iterator[tuple[str, ...]]:
    """Yield the member keys of existing groups, then any short sequence of distinct keys that occurs twice in a row."""
    yield from (
        tuple(member.key for member in node.children)
        for node in nodes
        if node.is_group and node.children
    )
    keys = tuple(node.key for node in nodes)
    for period in range(2, _MAX_PERIOD + 1):
        for start in range(len(keys) - 2 * period + 1):
            repeat_unit = keys[start : start + period]
            is_candidate = len(set(repeat_unit)) == period and not any(
                node.is_group for node in nodes[start : start + period]
            )
            if (
                is_candidate
                and ANONYMOUS_TAGS.isdisjoint(repeat_unit)
                and repeat_unit == keys[start + period : start + 2 * period]
            ):
                yield repeat_unit


def _group_repeats(
    nodes: list[WrapperNode], keys: tuple[str, ...]
) -> list[WrapperNode]:
    """Wrap each occurrence of the sequence ``keys`` in a repeated group, merging consecutive occurrences."""
    grouped, start = [], 0
    while start < len(nodes):
        members = nodes[start : start + len(keys)]
        if tuple(member.key for member in members) == keys:
            node = WrapperNode(
                f"({' '.join(keys)})",
                members,
                repeated=True,
                pages=max(member.pages for member in members),
            )
            start += len(keys)
        else:
            node, start = nodes[start], start + 1
        if node.is_group and grouped and grouped[-1].key == node.key:
            node = _merge_repetitions(grouped.pop(), node)
        grouped.append(node)
    return grouped


def _merge_by_key(parent: WrapperNode, on_other_pages: bool = False) -> None:
    """Generalize the children to a repeated group with one optional member per key."""
    members: dict[str, WrapperNode] = {}
    for child in parent.elements():
        child.optional = True
        if (member := members.setdefault(child.key, child)) is not child:
            generalize(member, child, on_other_pages)
    parent.children, parent.any_order = list(members.values()), True


def _is_same_repetition(first: WrapperNode, second: WrapperNode) -> bool:
    """Return whether two adjacent nodes repeat the same pattern. An occurrence of a group may omit some members."""
    if first.is_group or second.is_group:
        smaller_keys, larger_keys = sorted(
            ({member.key for member in _members(node)} for node in (first, second)),
            key=len,
        )
        return smaller_keys <= larger_keys
    has_quantifier = (
        first.optional or first.repeated or second.optional or second.repeated
    )
    if not has_quantifier or first.key != second.key or first.key.startswith("article"):
        return False
    return (
        first.key not in ANONYMOUS_TAGS
        or _signature_similarity(
            _structure_signature(first), _structure_signature(second)
        )
        > _MIN_SIMILARITY
    )


def _merge_repetitions(first: WrapperNode, second: WrapperNode) -> WrapperNode:
    optional = first.optional and second.optional
    if first.key == second.key:
        generalize(first, second, on_other_pages=False)
    else:
        first, second = sorted(
            (first, second), key=lambda node: (not node.is_group, -len(_members(node)))
        )
        first.children += _members(second)
        _merge_by_key(first)
    first.optional, first.repeated = optional, True
    return first


def _members(node: WrapperNode) -> list[WrapperNode]:
    return node.elements() if node.is_group else [node]


def _structure_signature(node: WrapperNode) -> tuple[set[str], float]:
    """Return the keys in a node's subtree and its smoothed average length of non-link text per occurrence."""
    subtree = list(node.walk())
    return {descendant.key for descendant in subtree}, 50 + sum(
        descendant.chars - descendant.linked for descendant in subtree
    ) / node.count


def _signature_similarity(
    first: tuple[set[str], float], second: tuple[set[str], float]
) -> float:
    """Return a score from 0 to 1: the Jaccard similarity of the keys, scaled down if the text lengths differ."""
    (keys, size), (other_keys, other_size) = first, second
    return (
        len(keys & other_keys)
        / len(keys | other_keys)
        * (min(size, other_size) / max(size, other_size)) ** 0.5
    )

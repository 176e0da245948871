"""Select the elements that make up a page's article, using the statistics of their matching wrapper nodes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from playlens.llm.markup import (
    BOILERPLATE_MARKER,
    MAX_LINK_SHARE,
    SUBHEADINGS,
    Page,
    get_tag,
)
from playlens.llm.wrappers import WrapperNode, match

_PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd th caption figcaption".split()
)
_PROSE_TAGS = _PARAGRAPH_TAGS | {"ul", "ol", "dl", "figure"}
_POST_TAGS = frozenset({"div", "li", "article"})
# Weight of a text-only child in its parent's score. A child with more than this share of the text outscores its parent.
_TEXT_CHILD_SHARE = 0.7
_LANDMARK_FACTOR = 3
_MIN_NOVELTY = 0.02
# An element seen on at least this many pages is template content if its novelty is below this share of the article's.
_TEMPLATE_PAGES, _TEMPLATE_NOVELTY = 3, 0.35


def extract_article(page: Page, wrapper: WrapperNode | None = None) -> str:
    """Return the article text of a page."""
    article_nodes = _PageLayout(
        page.root, match(page.root, wrapper) if wrapper else {}
    ).article()
    return " ".join(text for node, text in page.blocks if node in article_nodes)


class _ContentStats(NamedTuple):
    """Average character counts per page: total, non-link, and non-link weighted by novelty across pages."""

    chars: float
    plain: float
    novel: float


class _PageLayout:
    """Scores each element of a page using its model: the matching wrapper node, or the element itself if unmatched."""

    def __init__(self, root: WrapperNode, models: dict[WrapperNode, WrapperNode]):
        self.tags = {node: get_tag(node) for node in root.walk()}
        self.models = {node: models.get(node, node) for node in self.tags}
        self.parents = {child: node for node in self.tags for child in node.children}
        self.totals: dict[WrapperNode, _ContentStats] = {}
        self.scores: dict[WrapperNode, float] = {}
        self._weigh(root, 1)

    def article(self) -> set[WrapperNode]:
        """Return the elements whose direct text belongs to the article."""
        body = max(self.scores, key=self.scores.get)
        path_to_root = [body, *self._ancestors(body)]
        enclosing_article = next(
            (node for node in path_to_root if self.tags[node] == "article"), None
        )
        stack = (
            [enclosing_article]
            if enclosing_article
            else [*self._continuations(body), *self._title(path_to_root)]
        )
        article_novelty = self.totals[body].novel / max(self.totals[body].plain, 1)
        selected = set()
        while stack:
            selected.add(node := stack.pop())
            stack += (
                child
                for child in node.children
                if child in self.totals and self._belongs(child, article_novelty)
            )
        return selected

    def _weigh(self, node: WrapperNode, boost: float) -> None:
        """Aggregate content statistics, skipping boilerplate, and score each container as a candidate article body."""
        model, tag = self.models[node], self.tags[node]
        if tag in ("article", "main"):
            boost *= _LANDMARK_FACTOR
        novelty = (
            max((model.n_distinct() - 1) / (model.blocks - 1), _MIN_NOVELTY)
            if model.blocks > 1
            else 1
        )
        chars = model.chars / model.pages
        plain = (model.chars - model.linked) / model.pages
        novel = score = plain * novelty
        seen_models, has_title = set(), False
        for child in node.children:
            if self._is_furniture(child):
                continue
            self._weigh(child, boost)
            if self.models[child] not in seen_models:
                seen_models.add(self.models[child])
                child_stats = self.totals[child]
                child_tag = self.tags[child]
                chars = chars + child_stats.chars
                plain = plain + child_stats.plain
                novel = novel + child_stats.novel
                score += child_stats.novel * (
                    1
                    if child_tag in _PROSE_TAGS
                    else _TEXT_CHILD_SHARE * (not child.children)
                )
                has_title |= child_tag == "h1"
        self.totals[node] = _ContentStats(chars, plain, novel)
        if tag not in _PROSE_TAGS:
            # Penalize repeated elements: comments and teasers are many short records, while an article is one long one.
            self.scores[node] = (
                score * boost * (1 + has_title) * (model.pages / model.count) ** 0.5
            )

    def _is_furniture(self, node: WrapperNode) -> bool:
        """Return whether an element is marked as boilerplate and does not contain the article."""
        return node.key.endswith(BOILERPLATE_MARKER) and not self._wraps_article(node)

    def _is_post(self, node: WrapperNode) -> bool:
        """Return whether an element is a post: a repeated element that starts with a link-only byline."""
        if (
            not self.models[node].repeated
            or self.tags[node] not in _POST_TAGS
            or not node.children
        ):
            return False
        byline = self.totals.get(first_child := node.children[0])
        return (
            byline is not None
            and self.tags[first_child] not in _PROSE_TAGS
            and byline.chars > byline.plain == 0
        )

    def _is_thread(self, node: WrapperNode) -> bool:
        """Return whether an element is a post, or contains only posts and their heading."""
        if self._is_post(node):
            return True
        content_nodes = [
            child
            for child in node.children
            if child in self.totals and self.tags[child] not in SUBHEADINGS
        ]
        return (
            bool(content_nodes)
            and not node.blocks
            and all(map(self._is_thread, content_nodes))
        )

    def _wraps_article(self, node: WrapperNode) -> bool:
        """Return whether an element marked as boilerplate, such as a page-wide form, contains the article."""
        subtree = list(node.walk())
        tags = {self.tags[descendant] for descendant in subtree}
        if (
            "h1" in tags
            and "p" in tags
            and "main" not in tags
            and self.tags[node] != "header"
        ):
            return 2 * sum(descendant.chars for descendant in subtree) > sum(
                page_node.chars for page_node in self.tags
            )
        return "main" in tags

    def _ancestors(self, node: WrapperNode) -> Iterator[WrapperNode]:
        while node := self.parents.get(node):
            yield node

    def _continuations(self, body: WrapperNode) -> list[WrapperNode]:
        """Return the body and its siblings of the same kind, to handle articles that are split by an ad."""
        siblings = self.parents[body].children if body in self.parents else [body]
        is_named = body.key != self.tags[body] or body.key == "section"
        return [
            node
            for node in siblings
            if self.models[node] is self.models[body]
            or (is_named and node.key == body.key)
        ]

    def _title(self, path_to_root: list[WrapperNode]) -> list[WrapperNode]:
        """Return the ``h1`` nearest to the body, ignoring headings that repeat across pages."""
        titles = [node for node in self.totals if self.tags[node] == "h1"]
        titles = [
            title
            for title in titles
            if self.totals[title].novel >= _TEMPLATE_NOVELTY * self.totals[title].plain
        ]
        for ancestor in path_to_root:
            if candidates := [
                title for title in titles if ancestor in self._ancestors(title)
            ]:
                return candidates[:1]
        return []

    def _belongs(self, node: WrapperNode, article_novelty: float) -> bool:
        """Return whether an element in the article is content rather than comments, a link list or template text."""
        if self._is_thread(node):
            return False
        tag, stats = self.tags[node], self.totals[node]
        if (
            tag not in _PARAGRAPH_TAGS
            and stats.plain < (1 - MAX_LINK_SHARE) * stats.chars
        ):
            return tag == "td" or any(
                self.tags[descendant] == "h1" for descendant in node.walk()
            )
        if (
            node.key in _PROSE_TAGS
            or tag in ("thead", "tr", "td")
            or self.models[node].pages < _TEMPLATE_PAGES
        ):
            return True
        return stats.novel >= _TEMPLATE_NOVELTY * article_novelty * stats.plain

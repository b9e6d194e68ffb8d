"""Store a batch of page trees in flat arrays, and compute node features and labels."""

from collections.abc import Sequence
from itertools import chain

import numpy as np

from cardlake.llm.extraction.dom import KINDS, TEXT, Tree
from cardlake.llm.extraction.roles import FIRST_BOILERPLATE_ROLE, HEADINGS, Role
from cardlake.llm.support.arrays import counts_to_offsets, parent_indices

# Node states: CONTENT is main text, CLUTTER is boilerplate, and FRAME wraps main text and possibly boilerplate.
FRAME, CONTENT, CLUTTER = range(3)

_LENGTH_BINS = (1, 15, 40, 100, 300, 1000)
_SHARE_BINS = (0.02, 0.15, 0.4, 0.7, 0.95)
_DENSITY_BINS = (0.1, 0.35, 0.7)
_PROSE_KINDS = [KINDS[tag] for tag in ("p", "pre", "blockquote", *HEADINGS)]
_UNMARKED, _BESIDE_LANDMARK, _IN_MAIN, _IN_ARTICLE, _IN_CLUTTER = range(5)
_N_ZONES, _N_RELATIONS = 5, 6


class Forest:
    """The nodes of a batch of trees in document order. `levels` holds the node indices at each depth below `roots`."""

    def __init__(self, trees: Sequence[Tree]):
        sizes = np.array([len(tree.nodes) for tree in trees], np.int64)
        flat_values = chain.from_iterable(
            chain.from_iterable(tree.nodes for tree in trees)
        )
        columns = np.fromiter(flat_values, np.int64).reshape(-1, 7).T.copy()
        (
            parent,
            depth,
            self.kind,
            self.role,
            self.label,
            self.characters,
            self.linked,
        ) = columns
        self.roots = counts_to_offsets(sizes)[:-1]
        self.page = parent_indices(sizes)
        self.parent = parent + self.roots[self.page]
        self.levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )[1:]

    def subtree_sums(self, *columns: np.ndarray) -> np.ndarray:
        sums = np.column_stack(columns).astype(float)
        for level in reversed(self.levels):
            self.add_to_parents(sums, level, sums[level])
        return sums.T

    def add_to_parents(
        self, totals: np.ndarray, level: np.ndarray, values: np.ndarray
    ) -> None:
        parents = self.parent[level]
        group_starts = np.flatnonzero(np.diff(parents, prepend=-1))
        totals[parents[group_starts]] += np.add.reduceat(values, group_starts)

    def inherited_max(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum value on the path from the root to each node."""
        values = values.copy()
        for level in self.levels:
            values[level] = np.maximum(values[level], values[self.parent[level]])
        return values

    def page_max(self, values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, self.roots)[self.page]

    def _count_children(self, mask: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, mask, len(mask))

    def features(self) -> tuple[np.ndarray, int]:
        """Return each node's feature indices and the total feature count. All features are language-independent."""
        n_chars, n_link_chars, n_titles, n_main_tags = self.subtree_sums(
            self.characters,
            self.linked,
            self.kind == KINDS["h1"],
            self.kind == KINDS["main"],
        )
        zone, role = self._zones(n_chars - n_link_chars, n_titles + n_main_tags > 0)
        node_prose_chars = np.where(
            zone == _IN_CLUTTER, 0, self.characters - self.linked
        )
        (prose_chars,) = self.subtree_sums(node_prose_chars)
        prose_share = prose_chars / np.maximum(self.page_max(prose_chars), 1)
        link_density_bin = np.digitize(
            n_link_chars / np.maximum(n_chars, 1), _DENSITY_BINS
        )
        kind = np.where(self.kind == TEXT, self.kind[self.parent], self.kind)
        is_title = (self.kind == KINDS["h1"]) & (prose_chars > 0)
        title_relation = self.inherited_max(
            self._count_children(is_title) > 0
        ) + self.page_max(is_title.astype(int))
        core_relation = self._relation_to_core(node_prose_chars)
        templates = (
            (kind, max(KINDS.values()) + 1),
            (role, len(Role)),
            (np.digitize(n_chars, _LENGTH_BINS), len(_LENGTH_BINS) + 1),
            (np.digitize(prose_share, _SHARE_BINS), len(_SHARE_BINS) + 1),
            (
                2 * link_density_bin + np.isin(kind, _PROSE_KINDS),
                2 * len(_DENSITY_BINS) + 2,
            ),
            (2 * (n_titles > 0) + (self.kind == TEXT), 4),
            (core_relation, _N_RELATIONS),
            (3 * core_relation + title_relation, 3 * _N_RELATIONS),
        )
        offsets = counts_to_offsets([_N_ZONES * size for _, size in templates])
        feature_idx = [
            offset + _N_ZONES * values + zone
            for offset, (values, _) in zip(offsets, templates)
        ]
        return np.column_stack(feature_idx), offsets[-1]

    def _zones(
        self, non_link_chars: np.ndarray, has_title_or_main: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's zone, derived from the surrounding markup, and its effective role.

        A boilerplate role is ignored on an element that contains the title and most of the text, such as a form
        wrapping the whole page. An article role is ignored on a teaser with only a small share of the text.
        """
        text_share = non_link_chars / np.maximum(self.page_max(non_link_chars), 1)
        wraps_page = (
            (self.role >= FIRST_BOILERPLATE_ROLE)
            & has_title_or_main
            & (text_share > 0.6)
            & (self.role != Role.HEADER)
        )
        role = np.where(wraps_page, Role.NONE, self.role)
        in_boilerplate = self.inherited_max(role >= FIRST_BOILERPLATE_ROLE)
        (prose_chars,) = self.subtree_sums(
            np.where(in_boilerplate, 0, self.characters - self.linked)
        )
        landmark = np.select(
            [role == Role.ARTICLE, role == Role.MAIN],
            [_IN_ARTICLE, _IN_MAIN],
            _UNMARKED,
        )
        zone = self.inherited_max(
            np.where(
                prose_chars > 0.2 * self.page_max(prose_chars), landmark, _UNMARKED
            )
        )
        zone = np.where(zone < self.page_max(zone), _BESIDE_LANDMARK, zone)
        return np.where(in_boilerplate, _IN_CLUTTER, zone), role

    def _relation_to_core(self, node_prose_chars: np.ndarray) -> np.ndarray:
        """Encode each node's position relative to the core, the element whose direct paragraphs have the most text."""
        is_text_only_div = (self.kind == KINDS["div"]) & (
            self._count_children(self.kind != TEXT) == 0
        )
        is_paragraph = np.isin(self.kind, _PROSE_KINDS) | is_text_only_div
        container = np.where(
            is_paragraph[self.parent], self.parent[self.parent], self.parent
        )
        container_chars = np.bincount(container, node_prose_chars, len(container))
        is_core = (container_chars == self.page_max(container_chars)) & (
            container_chars > 0
        )
        (n_subtree_cores,) = self.subtree_sums(is_core)
        is_near_core = self.inherited_max(self._count_children(is_core) > 0)
        is_after_core = np.arange(len(container)) > self.page_max(
            np.where(is_core, np.arange(len(container)), 0)
        )
        return np.select(
            [self.inherited_max(is_core), n_subtree_cores > 0],
            [5, 4],
            2 * is_near_core + is_after_core,
        )

    def states(self) -> np.ndarray:
        """Return the ground-truth state of each node. In an unlabelled page, even the root is `CLUTTER`.

        A page with no manual labels and exactly one <article> uses it as content, excluding boilerplate roles in it.
        """
        is_article = self.kind == KINDS["article"]
        is_auto_labelled = (self.page_max(self.label) < 1) & (
            np.bincount(self.page, is_article)[self.page] == 1
        )
        label = np.where(
            is_auto_labelled,
            np.select([self.role >= FIRST_BOILERPLATE_ROLE, is_article], [0, 1], -1),
            self.label,
        )
        is_content = self.inherited_max(label == 1) & ~self.inherited_max(label == 0)
        (n_content_nodes,) = self.subtree_sums(is_content)
        return np.select([is_content, n_content_nodes > 0], [CONTENT, FRAME], CLUTTER)

    def labelled_pages(self) -> np.ndarray:
        return self.states()[self.roots] != CLUTTER

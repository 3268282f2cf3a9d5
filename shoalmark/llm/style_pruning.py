"""Identify the regions of a page layout that contain the article, using scores from the site style tree."""

from dataclasses import dataclass, replace

STYLE_DECAY = 0.9
MIN_ARTICLE_SHARE = 0.3
# A subtree with less text than this may contain only a title.
MIN_ARTICLE_CHARS = 200


@dataclass(frozen=True)
class ScoredNode:
    """A page region with the scores of its style tree node.

    ``presentation`` and ``content`` are importance scores from 0 to 1. They measure how much its child layout and its
    own text, respectively, vary across the site's pages. ``chars`` is the mean length of that text.
    """

    parent: int
    tag: str
    is_furniture: bool
    has_title: bool
    n_styles: int
    presentation: float
    content: float
    chars: float
    link_share: float
    is_on_most_pages: bool

    @property
    def importance(self) -> float:
        """The content score discounted by link density. Links count as navigation, however much they vary."""
        return self.content * (1 - self.link_share)


def _path_to_root(nodes: list[ScoredNode], index: int) -> list[int]:
    """Return the indices of a node and its ancestors, ending at the root."""
    path = []
    while index >= 0:
        path.append(index)
        index = nodes[index].parent
    return path


def _propagate_flags(nodes: list[ScoredNode], flags: list[bool]) -> list[bool]:
    """Return whether each node or any of its ancestors is flagged."""
    flags = list(flags)
    for index, node in enumerate(nodes[1:], 1):
        flags[index] = flags[index] or flags[node.parent]
    return flags


def _subtree_sums(nodes: list[ScoredNode], values: list[float]) -> list[float]:
    sums = list(values)
    for index in range(len(nodes) - 1, 0, -1):
        sums[nodes[index].parent] += sums[index]
    return sums


def compute_composite_importance(nodes: list[ScoredNode]) -> list[float]:
    """Score each subtree by blending the length-weighted importance of its contents with its presentation score.

    The more styles a node has, the more weight its presentation score gets.
    """
    subtree_chars = _subtree_sums(nodes, [node.chars for node in nodes])
    weighted = [node.chars * node.importance for node in nodes]
    composite = [0.0] * len(nodes)
    for index in reversed(range(len(nodes))):
        node = nodes[index]
        decay = STYLE_DECAY ** (node.n_styles - 1)
        composite[index] = (1 - decay) * node.presentation + decay * weighted[
            index
        ] / max(subtree_chars[index], 1e-9)
        if index:
            weighted[node.parent] += subtree_chars[index] * composite[index]
    return composite


def _boost_nested_tables(nodes: list[ScoredNode]) -> list[ScoredNode]:
    """Score tables at least as high as their enclosing text, since cells are too short to vary between pages."""
    boosted, scores = [], []
    for node in nodes:
        is_table_node = node.tag in ("table", "td")
        scores.append(
            max(
                node.content * (node.chars > 0),
                scores[node.parent] if is_table_node else 0,
            )
        )
        boosted.append(replace(node, content=scores[-1]) if is_table_node else node)
    return boosted


def _flag_boilerplate(nodes: list[ScoredNode]) -> list[bool]:
    """Flag the regions that the markup identifies as boilerplate, along with their descendants.

    Wrappers of the main element, the header around an article's title, and regions containing both a title and most of
    the page's text are exempt.
    """
    in_article = _propagate_flags(
        nodes, [node.tag in ("article", "main") for node in nodes]
    )
    title_counts = _subtree_sums(nodes, [node.has_title for node in nodes])
    main_counts = _subtree_sums(nodes, [node.tag == "main" for node in nodes])
    subtree_chars = _subtree_sums(nodes, [node.chars for node in nodes])

    def is_exempt(index: int) -> bool:
        is_heading = in_article[index] and nodes[index].tag not in ("aside", "nav")
        has_most_text = subtree_chars[index] > max(
            subtree_chars[0] / 2, MIN_ARTICLE_CHARS
        )
        return main_counts[index] > 0 or (
            title_counts[index] > 0 and (is_heading or has_most_text)
        )

    return _propagate_flags(
        nodes,
        [
            node.is_furniture and not is_exempt(index)
            for index, node in enumerate(nodes)
        ],
    )


def _compute_text_weights(
    nodes: list[ScoredNode], min_importance: float, is_dominant_layout: bool
) -> list[float]:
    """Return each region's text length if it is an article candidate, otherwise 0.

    If only a title varies, the pages are near-duplicates and the article looks like template text. Entropy is then
    ignored for regions that are not on most pages, or for all regions if nothing varies in the site's dominant layout.
    """
    lengths = [
        node.chars * (not is_boilerplate)
        for node, is_boilerplate in zip(nodes, _flag_boilerplate(nodes))
    ]
    weights = [
        length * (node.importance >= min_importance)
        for node, length in zip(nodes, lengths)
    ]
    if any(
        weight > node.has_title * MIN_ARTICLE_CHARS
        for node, weight in zip(nodes, weights)
    ):
        return weights
    ignore_entropy = is_dominant_layout and not any(weights)
    return [
        (
            length * (1 - node.link_share >= min_importance)
            if ignore_entropy or not node.is_on_most_pages
            else weight
        )
        for node, length, weight in zip(nodes, lengths, weights)
    ]


def flag_article_regions(
    nodes: list[ScoredNode], min_importance: float, is_dominant_layout: bool
) -> list[bool]:
    """Return whether each region's text belongs to the article.

    Low-importance subtrees and texts are pruned, as is anything the markup identifies as boilerplate. The article is
    then the smallest subtree containing the title that is an ``article`` element or has a large share of the remaining
    text. This excludes comments and teasers, which vary as much as the article does.
    """
    nodes = _boost_nested_tables(nodes)
    weights = _compute_text_weights(nodes, min_importance, is_dominant_layout)

    indices = range(len(nodes))
    body_index = max(indices, key=weights.__getitem__)
    title_index = next((i for i in indices if nodes[i].has_title and weights[i]), None)
    ancestors = _path_to_root(nodes, body_index if title_index is None else title_index)
    protected = {*ancestors, *_path_to_root(nodes, body_index)}
    below_threshold = [
        score < min_importance for score in compute_composite_importance(nodes)
    ]
    pruned = _propagate_flags(
        nodes,
        [below_threshold[i] and not weights[i] and i not in protected for i in indices],
    )

    subtree_weights = _subtree_sums(
        nodes, [0 if pruned[i] else weights[i] for i in indices]
    )
    article_ancestors = [i for i in ancestors if nodes[i].tag == "article"]
    min_weight = max(MIN_ARTICLE_SHARE * subtree_weights[0], MIN_ARTICLE_CHARS)
    large_ancestors = [
        i
        for i in ancestors
        if title_index is not None and subtree_weights[i] >= min_weight
    ]
    article_root = [*article_ancestors, *large_ancestors, 0][0]
    in_article = _propagate_flags(nodes, [i == article_root for i in indices])
    return [in_article[i] and not pruned[i] and weights[i] > 0 for i in indices]

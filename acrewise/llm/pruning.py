"""Prune a page layout to its main content using per-node statistics from the site style tree."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from acrewise.llm.furniture import CELL_TAGS
from acrewise.llm.page_tree import CONTAINER_TAGS

# Weight of the subtree's content in the importance of a node that has a single style.
ATTENUATION = 0.9

# Score multiplier for a container that is inside an `article` or contains a headline.
LANDMARK_WEIGHT = 4

# Text up to this length is more likely a title or a lead than the body of an article.
LEAD_CHARS = 150

# Fraction of the article's information a later paragraph container needs to count as a continuation.
CONTINUATION_SHARE = 0.4

# Minimum page count to treat repeated text as a template; fewer pages may just share an article.
TEMPLATE_MIN_PAGES = 5


@dataclass(frozen=True)
class Node:
    """A layout element, with statistics aggregated over all pages of the site that contain it.

    Attributes:
        all_pages: The number of distinct pages that contain the node.
        presentation: The entropy of its styles (child sequences), from 0 to 1.
        content: 1 minus the mean entropy of its own text blocks across pages: 0 if every page
            has the same blocks, and 1 if no two pages share one.
        chars: The mean length of its own text.
        link_chars: The portion of `chars` that is link text.
    """

    tag: str
    parent: int
    name: str
    is_furniture: bool
    has_headline: bool
    has_subhead: bool
    has_paragraphs: bool
    all_pages: int
    n_styles: int
    presentation: float
    content: float
    chars: float
    link_chars: float

    @property
    def information(self) -> float:
        """The characters per page that are neither link text nor repeated from other pages."""
        return self.content * max(0.0, self.chars - self.link_chars)


def compute_content_mask(nodes: Sequence[Node], threshold: float) -> list[bool]:
    """Return a mask, in document order, of the nodes whose text belongs to the article.

    A branch is pruned if its markup marks it as boilerplate, if its composite importance is below
    `threshold` times that of the main branch throughout, or if it is outside the main branch.
    """
    boilerplate_mask = _flag_boilerplate(nodes)
    main_idx = _find_main_node(nodes, boilerplate_mask)
    if main_idx is None:
        return [False] * len(nodes)
    importance = _composite_importance(nodes)
    subtree_max = list(importance)
    for idx in reversed(range(1, len(nodes))):
        parent = nodes[idx].parent
        subtree_max[parent] = max(subtree_max[parent], subtree_max[idx])
    cutoff = threshold * importance[main_idx]

    noise_mask: list[bool] = []
    for idx, node in enumerate(nodes):
        # The cells of a list or table within the article are kept or pruned as a unit.
        is_cell = node.tag in CELL_TAGS and node.parent > main_idx
        noise_mask.append(
            noise_mask[node.parent] if is_cell else subtree_max[idx] < cutoff
        )
    article_mask = _flag_main_branch(
        nodes, main_idx, [b or n for b, n in zip(boilerplate_mask, noise_mask)]
    )
    return [
        in_article and not is_boilerplate and (node.has_headline or not is_noisy)
        for node, in_article, is_boilerplate, is_noisy in zip(
            nodes, article_mask, boilerplate_mask, noise_mask
        )
    ]


def _subtree_totals(nodes: Sequence[Node], values: Sequence[float]) -> list[float]:
    """Sum `values` over each node and its descendants."""
    totals = list(values)
    for idx in reversed(range(1, len(nodes))):
        totals[nodes[idx].parent] += totals[idx]
    return totals


def _propagate_to_descendants(
    nodes: Sequence[Node], flags: Sequence[bool]
) -> list[bool]:
    propagated = list(flags)
    for idx in range(1, len(nodes)):
        propagated[idx] |= propagated[nodes[idx].parent]
    return propagated


def _flag_boilerplate(nodes: Sequence[Node]) -> list[bool]:
    """Flag subtrees marked up as boilerplate, except page wrappers such as forms or layout classes."""
    landmarks = _subtree_totals(
        nodes, [node.has_headline or node.tag == "main" for node in nodes]
    )
    # A nested header that contains only a headline belongs to the article.
    noisy_parents = {
        node.parent for node in nodes if node.is_furniture or node.link_chars
    }
    title_flags = (
        n.tag == "header"
        and n.parent > 0
        and landmarks[idx]
        and idx not in noisy_parents
        for idx, n in enumerate(nodes)
    )
    wrapper_flags = _flag_wrappers(nodes, landmarks)
    boilerplate_mask = [
        n.is_furniture and not (w or t)
        for n, w, t in zip(nodes, wrapper_flags, title_flags)
    ]
    return _propagate_to_descendants(nodes, boilerplate_mask)


def _flag_wrappers(nodes: Sequence[Node], landmarks: Sequence[float]) -> list[bool]:
    """Flag nodes with a title, paragraphs and more information than all non-boilerplate nodes."""
    subheads = _subtree_totals(
        nodes, [node.has_subhead and not node.is_furniture for node in nodes]
    )
    paragraphs = _subtree_totals(
        nodes, [node.has_paragraphs and not node.is_furniture for node in nodes]
    )
    is_untitled = not any(node.has_headline and node.information for node in nodes)
    subtree_info = [node.information for node in nodes]
    for idx, node in reversed(list(enumerate(nodes))[1:]):
        is_layout = node.tag == "form" or (" " in node.name and "sidebar" in node.name)
        is_titled = landmarks[idx] or (is_untitled and is_layout and subheads[idx])
        if node.is_furniture and not (is_titled and paragraphs[idx]):
            subtree_info[idx] = 0.0
        subtree_info[node.parent] += subtree_info[idx]
    boilerplate_mask = _propagate_to_descendants(
        nodes, [node.is_furniture for node in nodes]
    )
    content_info = sum(
        node.information
        for node, flagged in zip(nodes, boilerplate_mask)
        if not flagged
    )
    return [information > content_info for information in subtree_info]


def _composite_importance(nodes: Sequence[Node]) -> list[float]:
    """Compute importance bottom-up, blending each node's presentation with its subtree's content."""
    chars = _subtree_totals(nodes, [node.chars for node in nodes])
    weighted_info = [node.information for node in nodes]
    parents = {node.parent for node in nodes}
    importance = [0.0] * len(nodes)
    for idx, node in reversed(list(enumerate(nodes))):
        content_weight = ATTENUATION**node.n_styles if idx in parents else 1.0
        content = weighted_info[idx] / chars[idx] if chars[idx] else 0.0
        importance[idx] = (
            1 - content_weight
        ) * node.presentation + content_weight * content
        if idx:
            weighted_info[node.parent] += importance[idx] * chars[idx]
    return importance


def _find_main_node(
    nodes: Sequence[Node], boilerplate_mask: Sequence[bool]
) -> int | None:
    """Find the container whose paragraphs have the most information, breaking ties by text length.

    An article repeated on every page of a small site still gets a nonzero score. Returns None if
    the page contains only the site template.
    """
    parents = {node.parent for node in nodes}
    plain_leaf_mask = [
        not (
            idx in parents
            or node.has_paragraphs
            or node.has_headline
            or node.has_subhead
        )
        for idx, node in enumerate(nodes)
    ]
    sibling_counts = Counter(
        (n.parent, n.tag, n.name)
        for n, is_plain in zip(nodes, plain_leaf_mask)
        if is_plain
    )
    in_article = _propagate_to_descendants(
        nodes, [node.tag == "article" for node in nodes]
    )
    discounted_info = _discounted_information(nodes, boilerplate_mask)
    containers = [0]
    information = Counter()
    chars = Counter()
    for idx, node in enumerate(nodes):
        # Treat matching text-only sibling containers as paragraphs of their parent.
        is_paragraph = (
            plain_leaf_mask[idx]
            and sibling_counts[node.parent, node.tag, node.name] > 1
        )
        if idx:
            containers.append(
                idx
                if node.tag in CONTAINER_TAGS and not is_paragraph
                else containers[node.parent]
            )
        is_landmark = node.has_paragraphs and (node.has_headline or in_article[idx])
        is_template = (
            not (node.content or is_landmark) and node.all_pages >= TEMPLATE_MIN_PAGES
        )
        if node.chars and not (boilerplate_mask[idx] or is_template):
            non_link_chars = node.chars - node.link_chars
            is_duplicate = is_landmark and not node.content
            score = (
                non_link_chars / node.all_pages**2
                if is_duplicate
                else discounted_info[idx]
            )
            information[containers[idx]] += score
            chars[containers[idx]] += non_link_chars
    with_headline = {
        container for container, node in zip(containers, nodes) if node.has_headline
    }
    with_paragraphs = {
        container for container, node in zip(containers, nodes) if node.has_paragraphs
    }
    for idx in information:
        if idx in with_paragraphs and (idx in with_headline or in_article[idx]):
            information[idx] *= LANDMARK_WEIGHT
    return max(chars, key=lambda idx: (information[idx], chars[idx]), default=None)


def _discounted_information(
    nodes: Sequence[Node], boilerplate_mask: Sequence[bool]
) -> list[float]:
    """Return each node's information, discounting records (e.g. comments) by the preceding text.

    Records are lists, repeated sibling containers, and containers that repeat on other pages.
    """
    sibling_counts = Counter((node.parent, node.tag, node.name) for node in nodes)
    n_children = Counter(node.parent for node in nodes)
    node_info = [
        0.0 if flagged else node.information
        for node, flagged in zip(nodes, boilerplate_mask)
    ]
    title_idx = next(
        (idx for idx, node in enumerate(nodes) if node.has_headline and node_info[idx]),
        0,
    )
    preceding_info = list(
        accumulate(
            (n * (idx >= title_idx) for idx, n in enumerate(node_info)), initial=0.0
        )
    )

    weights, run_starts = [1.0], {}
    for idx, node in enumerate(nodes[1:], start=1):
        key = (node.parent, node.tag, node.name)
        parent = nodes[node.parent]
        fills_parent = node.parent and sibling_counts[key] == n_children[node.parent]
        is_repeated = sibling_counts[key] > 1 or (fills_parent and parent.n_styles > 2)
        is_run = is_repeated and (node.name or fills_parent)
        weight = 1.0
        if node.tag in ("dl", "ol", "ul") or (node.tag in CONTAINER_TAGS and is_run):
            weight /= (
                1 + (preceding_info[run_starts.setdefault(key, idx)] / LEAD_CHARS) ** 2
            )
        weights.append(min(weight, weights[node.parent]))
    return [information * weight for information, weight in zip(node_info, weights)]


def _flag_main_branch(
    nodes: Sequence[Node], main_idx: int, pruned_mask: Sequence[bool]
) -> list[bool]:
    """Flag the `article` enclosing the main node, or else the node, related siblings and title."""
    if not main_idx and nodes[0].has_headline and nodes[0].has_paragraphs:
        return _exclude_minor_containers(nodes)
    article_idx = main_idx
    while article_idx and nodes[article_idx].tag != "article":
        article_idx = nodes[article_idx].parent
    root = nodes[article_idx or main_idx]
    siblings = [idx for idx, node in enumerate(nodes) if node.parent == root.parent]
    same_tag = {idx for idx in siblings if nodes[idx].tag == root.tag}
    matching = {idx for idx in same_tag if nodes[idx].name == root.name}
    roots = (
        matching
        if not article_idx and (root.name or root.tag == "section")
        else {article_idx or main_idx}
    )
    branch_mask = _propagate_to_descendants(
        nodes, [idx in roots for idx in range(len(nodes))]
    )

    headlines = [
        idx for idx, n in enumerate(nodes) if n.has_headline and not pruned_mask[idx]
    ]
    if not headlines and not article_idx:
        headlines = (
            [min(roots) - 1] if _is_plain_title(nodes, min(roots), pruned_mask) else []
        )
    title_idx = max((idx for idx in headlines if idx < min(roots)), default=None)
    if title_idx is None or any(branch_mask[idx] for idx in headlines):
        return branch_mask
    if title_idx >= root.parent > 0 and not article_idx:
        # The parent contains both the title and the body, so treat it like an `article`.
        cutoff = 0 if root.tag == "section" else CONTINUATION_SHARE * root.information
        prose = {idx for idx in siblings if nodes[idx].tag not in CONTAINER_TAGS}
        prose |= {
            idx
            for idx in same_tag
            if nodes[idx].has_paragraphs and nodes[idx].information > cutoff
        }
        roots |= {idx for idx in matching | prose if idx > title_idx}
        roots.update(range(title_idx + 1, main_idx))
        branch_mask = _propagate_to_descendants(
            nodes, [idx in roots for idx in range(len(nodes))]
        )
        branch_mask[root.parent] = True
    branch_mask[title_idx] = True
    return branch_mask


def _exclude_minor_containers(nodes: Sequence[Node]) -> list[bool]:
    """Mask out low-information top-level containers when the article is directly in the body."""
    subtree_info = _subtree_totals(nodes, [node.information for node in nodes])
    cutoff = CONTINUATION_SHARE * nodes[0].information
    region_tags = CONTAINER_TAGS - {"article", "section"}
    minor_mask = [
        not n.parent and n.tag in region_tags and info < cutoff
        for n, info in zip(nodes, subtree_info)
    ]
    return [not is_minor for is_minor in _propagate_to_descendants(nodes, minor_mask)]


def _is_plain_title(
    nodes: Sequence[Node], start_idx: int, pruned_mask: Sequence[bool]
) -> bool:
    """Check whether the node before the article's `start_idx` is a short line in the same container."""
    if nodes[start_idx].parent <= 0 or pruned_mask[start_idx - 1]:
        return False
    node = nodes[start_idx - 1]
    is_adjacent = (
        nodes[start_idx].parent in (start_idx - 1, node.parent)
        and node.tag not in CELL_TAGS
    )
    return (
        is_adjacent and not node.has_paragraphs and 0 < node.information <= LEAD_CHARS
    )

"""Per-page steps of template extraction: validate equivalence classes, measure slots and locate the article.

A *slot* is the path hash of an element that contains text. The article is selected by weight, where a slot's weight
is its mean share of a page's variable text across the host. Pages with the same layout are therefore handled
consistently, however long one page's comments are. Only elements missing from the template are weighted from the
page itself. Boilerplate keywords in class names are never decisive on their own: they only lower a weight, which
resolves ambiguous cases.
"""

from collections import Counter, defaultdict
from collections.abc import Container, Iterator, Mapping
from dataclasses import dataclass, field

from fluebook.llm.html_outline import (
    ARTICLE,
    CELL,
    CHROME,
    CONTAINER,
    END,
    FORM,
    HEADER,
    HEADING,
    HEADLINE,
    MAIN,
    PARAGRAPH,
    SUSPECTED_BOILERPLATE,
    TEXT,
)

ROOT_CLASS = 0

# Additional node flag: boilerplate children were removed from this node.
_PRUNED = 2 * SUSPECTED_BOILERPLATE

# The share of its parent's weight that a container needs to be selected as the article. The threshold is lower
# for a *story*: a container with a headline and more blocks than just a heading and byline.
_CONTAINER_SHARE, _STORY_SHARE = 0.6, 0.25
_MAX_HEADING_BLOCKS = 2

# Weight multipliers: for constant or stock text, and for suspected boilerplate with and without a template.
_CONSTANT = 0.05
_SUSPECT_SLOT = 0.5
_SUSPECT_ELEMENT = 0.1


@dataclass(frozen=True)
class Template:
    """A host's ``constant`` text tokens, with each slot's mean share of page weight and mean variable block count.

    ``stock`` holds the small slots that rotate through a few recurring texts, such as ads and notices.
    """

    constant: Container[int]
    shares: Mapping[int, float]
    lengths: Mapping[int, float]
    stock: Container[int]


def infer_class_nesting(
    tokens: list[int],
    class_by_token: Mapping[int, int],
    constant_tokens: Container[int] = (),
) -> dict[int, tuple[tuple[int, ...], int] | None]:
    """Map each class on the page to its token order and parent class, or to ``None`` if it is invalid.

    A class is valid if its tokens always repeat in the same order, and each occurrence lies between two consecutive
    tokens of any enclosing occurrence. If two classes interleave, the one that starts later is invalid.
    Nesting is checked on markup only, since ``constant_tokens`` may appear in, e.g., just one of many paragraphs.
    """
    classified_tokens = [
        (token, class_by_token[token]) for token in tokens if token in class_by_token
    ]
    sequences = defaultdict(list)
    for token, class_id in classified_tokens:
        sequences[class_id].append(token)
    orders = {
        class_id: tuple(dict.fromkeys(sequence))
        for class_id, sequence in sequences.items()
    }
    invalid = {
        c
        for c, order in orders.items()
        if tuple(sequences[c]) != order * (len(sequences[c]) // len(order))
    }

    markup = {
        c: [token for token in order if token not in constant_tokens]
        for c, order in orders.items()
    }
    parents, open_classes = {}, [ROOT_CLASS]
    for token, class_id in classified_tokens:
        if class_id in invalid or token in constant_tokens:
            continue
        if token == markup[class_id][0]:
            parents.setdefault(class_id, open_classes[-1])
            open_classes.append(class_id)
        while open_classes[-1] != class_id:
            invalid.add(open_classes.pop())
        if token == markup[class_id][-1]:
            open_classes.pop()
    return {
        class_id: None if class_id in invalid else (order, parents[class_id])
        for class_id, order in orders.items()
    }


def measure_slots(
    page: Mapping[str, list], constant_tokens: Container[int]
) -> Iterator[tuple[int, float, int, int | None]]:
    """Yield each populated slot with its weight share, variable block count and, if it is small, content hash."""
    nodes = _build_content_nodes(page, constant_tokens)
    nodes_by_slot = defaultdict(list)
    for node in nodes:
        if not node.bits & TEXT:
            nodes_by_slot[node.token].append(node)
    for slot, slot_nodes in nodes_by_slot.items():
        is_small = all(node.n_blocks <= _MAX_HEADING_BLOCKS for node in slot_nodes)
        share = sum(node.weight for node in slot_nodes) / (nodes[0].weight or 1)
        yield slot, share, sum(node.n_varying for node in slot_nodes), (
            slot_nodes[0].content if is_small else None
        )


def find_article_blocks(page: Mapping[str, list], template: Template) -> list[int]:
    """Return the indices of the text blocks that make up the page's article."""
    nodes = _build_content_nodes(page, template.constant)
    _apply_template_weights(nodes, template)
    _unflag_article_wrappers(nodes)
    region = _region(nodes)
    blocks = sorted(
        _collect_body_blocks(region, template), key=lambda block: block.first
    )
    is_mostly_variable = (
        sum(block.n_chars if block.n_varying else -block.n_chars for block in blocks)
        > 0
    )
    if is_mostly_variable and not region.inner & ARTICLE:
        # Keep constant text within the body, such as recipe headings. Trailing constant text belongs to the template.
        while not blocks[-1].n_varying:
            blocks.pop()
    while blocks and _is_sidebar_heading(blocks[-1]):
        blocks.pop()
    preceding_blocks = [
        node for node in nodes if node.bits & TEXT and node.first < region.first
    ]
    headlines = [
        block
        for block in preceding_blocks
        if block.parent.bits & HEADLINE and _is_article_headline(block.parent)
    ]
    return [
        block.first
        for block in (*(() if region.inner & HEADLINE else headlines[-1:]), *blocks)
    ]


@dataclass(slots=True, eq=False)
class _Node:
    """An element or text block, with totals over the blocks it contains. ``first`` is the index of its first block.

    ``inner`` combines the flags of the node and its descendants, and ``outer`` those of its ancestors. ``weight``
    counts variable, non-link characters. ``trust`` is the weight multiplier applied if it is suspected boilerplate.
    """

    token: int
    bits: int
    parent: "_Node | None"
    first: int
    outer: int = 0
    inner: int = 0
    n_chars: int = 0
    n_linked: int = 0
    n_blocks: int = 0
    n_varying: float = 0
    weight: float = 0.0
    content: int = 0
    trust: float = _SUSPECT_ELEMENT
    children: list["_Node"] = field(default_factory=list)

    @property
    def trusted_weight(self) -> float:
        return (
            self.weight * self.trust
            if self.bits & SUSPECTED_BOILERPLATE
            else self.weight
        )


def _build_content_nodes(
    page: Mapping[str, list], constant_tokens: Container[int]
) -> list[_Node]:
    """Build the page tree, prune boilerplate, and return the root and all remaining nodes with text in pre-order."""
    nodes, parent, n_blocks = [], None, 0
    tokens = zip(
        page["tokens"], page["bits"], page["n_chars"], page["n_linked"], strict=True
    )
    for token, flags, n_chars, n_linked in tokens:
        if flags & END:
            parent = parent.parent
            continue
        nodes.append(node := _Node(token, flags, parent, n_blocks))
        if parent:
            node.outer = parent.outer | parent.bits
            parent.children.append(node)
        if flags & TEXT:
            node.n_chars, node.n_linked, node.n_blocks, node.content = (
                n_chars,
                n_linked,
                1,
                token,
            )
            node.n_varying = int(token not in constant_tokens)
            node.weight = (n_chars - n_linked) * (node.n_varying or _CONSTANT)
            n_blocks += 1
        else:
            parent = node
    _aggregate_node_stats(nodes)

    content_nodes, stack = [], [nodes[0]]
    while stack:
        content_nodes.append(node := stack.pop())
        if node.children:
            non_empty_children = [child for child in node.children if child.n_blocks]
            node.children = [
                child
                for child in non_empty_children
                if not _is_boilerplate(child, nodes[0])
            ]
            node.bits |= _PRUNED * (len(node.children) < len(non_empty_children))
            stack += reversed(node.children)
    _aggregate_node_stats(content_nodes)
    return [node for node in content_nodes if node.n_blocks or not node.parent]


def _aggregate_node_stats(nodes: list[_Node]) -> None:
    for node in reversed(nodes):
        if not node.bits & TEXT:
            node.inner = node.bits
            node.n_chars = node.n_linked = node.n_blocks = node.n_varying = (
                node.weight
            ) = node.content = 0
            for child in node.children:
                node.inner |= child.inner
                node.n_chars += child.n_chars
                node.n_linked += child.n_linked
                node.n_blocks += child.n_blocks
                node.n_varying += child.n_varying
                node.weight += child.weight
                node.content = hash((node.content, child.content))


def _is_boilerplate(node: _Node, root: _Node) -> bool:
    """Return whether an element's tag or link density marks it as boilerplate. Article wrappers are exempt."""
    if node.bits & TEXT or node.inner & MAIN:
        return False
    in_article = node.outer & (ARTICLE | MAIN)
    is_dominant = 2 * node.weight > root.weight
    if node.inner & HEADLINE and (in_article or is_dominant):
        return False
    if (
        node.bits & HEADER
        and node.inner & HEADING
        and (node.outer & ARTICLE or (is_dominant and node.inner & ARTICLE))
    ):
        return False
    if node.bits & CHROME:
        return not (
            node.bits & FORM
            and is_dominant
            and not in_article
            and node.inner & (ARTICLE | HEADING | PARAGRAPH)
        )
    if node.n_blocks > 1:
        return node.n_linked > 0.8 * node.n_chars and not node.inner & (
            ARTICLE | PARAGRAPH
        )
    is_plain_container = node.bits & CONTAINER and node.inner == node.bits
    return bool(
        is_plain_container and not in_article and node.n_linked > 0.6 * node.n_chars
    )


def _apply_template_weights(nodes: list[_Node], template: Template) -> None:
    """Assign each slot's host-wide averages to its elements. Other nodes are rescaled along with their parent."""
    token_counts = Counter(node.token for node in nodes)
    scales = {None: 1.0}
    total_weight = nodes[0].weight
    for node in nodes:
        scales[node] = scales[node.parent]
        if node.token in template.shares:
            has_stock_text = node.n_varying and node.token in template.stock
            expected = (
                total_weight
                * template.shares[node.token]
                / token_counts[node.token]
                * (_CONSTANT if has_stock_text else 1)
            )
            scales[node], node.weight, node.trust = (
                expected / (node.weight or 1),
                expected,
                _SUSPECT_SLOT,
            )
            node.n_varying = template.lengths[node.token] / token_counts[node.token]
        else:
            node.weight *= scales[node]


def _unflag_article_wrappers(nodes: list[_Node]) -> None:
    """Clear ``SUSPECTED_BOILERPLATE`` on elements that contain a headline and most of the page's weight."""
    for node in nodes[1:]:
        node.outer = node.parent.outer | node.parent.bits
        if node.inner & HEADLINE and 2 * node.weight > nodes[0].weight:
            node.bits &= ~SUSPECTED_BOILERPLATE


def _region(nodes: list[_Node]) -> _Node:
    """Return the best ``<article>`` element, falling back to the innermost container with most of the weight.

    Comments and teasers also use ``<article>``, so one without a headline is rejected if it is small or another
    container qualifies.
    """

    def score_article(article: _Node) -> float:
        return article.trusted_weight * (
            article.trust if article.outer & SUSPECTED_BOILERPLATE else 1
        )

    root = nodes[0]
    min_weight = _STORY_SHARE * nodes[0].weight
    articles = [node for node in nodes if node.bits & ARTICLE]
    region = max(
        articles,
        key=lambda article: (_is_article_container(article), score_article(article)),
        default=root,
    )
    alternatives = (
        node
        for node in nodes
        if _is_article_container(node)
        and not node.inner & ARTICLE
        and node.weight > min_weight
    )
    if not region.inner & HEADLINE and (
        score_article(region) < min_weight or any(alternatives)
    ):
        region = root
    while not region.bits & ARTICLE and (child := _find_article_child(region)):
        region = child
    return region


def _find_article_child(region: _Node) -> _Node | None:
    """Return the child that contains the whole article, or ``None`` if no single child does."""
    best = max(
        region.children,
        key=lambda c: (c.inner & MAIN, _is_article_container(c), _body_score(c)),
        default=None,
    )
    if best is None or best.inner & MAIN:
        return best
    siblings = [
        child for child in region.children if child is not best and child.n_varying
    ]
    if not best.bits & CONTAINER or any(
        s.token == best.token or s.bits & (PARAGRAPH | HEADING) for s in siblings
    ):
        return None
    if _is_article_container(best):
        return best if best.weight > _STORY_SHARE * region.weight else None
    has_alternative = best.bits & SUSPECTED_BOILERPLATE and any(
        s.inner & HEADING and s.n_varying > _MAX_HEADING_BLOCKS for s in siblings
    )
    return (
        best
        if best.weight > _CONTAINER_SHARE * region.weight and not has_alternative
        else None
    )


def _collect_body_blocks(region: _Node, template: Template) -> list[_Node]:
    """Collect the region's text blocks outside sidebars. A sidebar that outweighs them is included as body text."""
    blocks, body_weight, to_expand = [], 0.0, [region]
    while to_expand:
        sidebars_by_slot = defaultdict(list)
        stack = [child for node in to_expand for child in node.children]
        while stack:
            node = stack.pop()
            if node.bits & TEXT:
                blocks.append(node)
                body_weight += node.weight * (
                    _CONSTANT if node.parent.bits & HEADING else 1
                )
            elif _is_sidebar(node, template):
                sidebars_by_slot[node.token].append(node)
            else:
                stack += node.children
        best_sidebars = max(
            sidebars_by_slot.values(),
            key=lambda sidebars: sum(map(_body_score, sidebars)),
            default=[],
        )
        to_expand = (
            best_sidebars if sum(map(_body_score, best_sidebars)) > body_weight else []
        )
    return blocks


def _is_sidebar(node: _Node, template: Template) -> bool:
    """Return whether an element is a container of stock text, or suspected boilerplate that is not body text."""
    is_stock = node.token in template.stock
    is_single_block = node.n_blocks == 1
    if node.inner & HEADLINE:
        return bool(node.bits & SUSPECTED_BOILERPLATE) and not _is_article_headline(
            node
        )
    if node.inner & HEADING and (
        node.bits & HEADER or (is_single_block and not node.inner & _PRUNED)
    ):
        return False
    if node.bits & SUSPECTED_BOILERPLATE:
        return is_stock or not (
            is_single_block
            and not node.bits & CONTAINER
            and node.token in template.shares
        )
    return bool(is_stock and node.bits & CONTAINER and not node.bits & CELL)


def _is_sidebar_heading(last_block: _Node) -> bool:
    """Return whether the body's last block is a suspected boilerplate subheading whose section was excluded."""
    return (
        last_block.parent.bits & (HEADING | HEADLINE | SUSPECTED_BOILERPLATE)
        == HEADING | SUSPECTED_BOILERPLATE
    )


def _is_article_headline(node: _Node) -> bool:
    """Return whether a headline belongs to the article rather than the site.

    Its text must be variable. Suspected boilerplate only qualifies in a template slot or an article or main element.
    """
    is_trusted = node.trust == _SUSPECT_SLOT or node.outer & (ARTICLE | MAIN)
    return bool(
        node.n_varying
        and (is_trusted or not (node.bits | node.outer) & SUSPECTED_BOILERPLATE)
    )


def _is_article_container(node: _Node) -> bool:
    has_body = node.bits & ARTICLE or node.n_varying > _MAX_HEADING_BLOCKS
    return bool(node.bits & CONTAINER and node.inner & HEADLINE and has_body)


def _body_score(node: _Node) -> float:
    """Score an element as the article body, penalizing suspected boilerplate with repeated children, e.g. comments."""
    child_slots = [
        child.token
        for child in node.children
        if child.bits & CONTAINER or child.n_blocks > 1
    ]
    is_boilerplate_list = node.bits & SUSPECTED_BOILERPLATE and len(
        set(child_slots)
    ) < len(child_slots)
    return node.trusted_weight * (_SUSPECT_ELEMENT if is_boilerplate_list else 1)

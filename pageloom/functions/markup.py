"""Select elements and text from a page's ``nodes`` column (see ``html_nodes``).

A ``predicate`` is a SQL condition on the variable ``node``. A ``nodes`` argument is a node array in document order.
Every builder makes a fixed number of passes over its array, so long pages stay cheap to process.
"""

from __future__ import annotations

from pageloom.functions.html_nodes import HEADING_TAGS
from pageloom.functions.sql_text import let, literal, literals

PAGE_NODES = "nodes"


def tag(*names: str) -> str:
    return f"node.tag IN ({literals(names)})"


def has_class(*names: str) -> str:
    return (
        "("
        + " OR ".join(
            f"array_contains(node.classes, {literal(name)})" for name in names
        )
        + ")"
    )


IS_HEADING = tag(*sorted(HEADING_TAGS))


def attribute(element: str, name: str) -> str:
    return f"{element}.attrs[{literal(name)}]"


def select(predicate: str, nodes: str = PAGE_NODES) -> str:
    return f"filter({nodes}, node -> {predicate})"


def first(predicate: str, nodes: str = PAGE_NODES) -> str:
    return f"get({select(predicate, nodes)}, 0)"


def any_node(predicate: str, nodes: str = PAGE_NODES) -> str:
    return f"coalesce(exists({nodes}, node -> {predicate}), false)"


def descendants(element: str) -> str:
    """Return an element's descendants, or null if the element is null."""
    return let("parent", element, f"slice({PAGE_NODES}, parent.id + 2, parent.size)")


def text(nodes: str) -> str:
    """Join the text nodes with spaces; null if there is no text."""
    return let(
        "joined", f"array_join({nodes}.text, ' ')", "if(joined = '', NULL, joined)"
    )


def first_text(predicate: str, nodes: str = PAGE_NODES) -> str:
    return text(descendants(first(predicate, nodes)))


def all_texts(predicate: str, nodes: str = PAGE_NODES) -> str:
    """Return the text of each matching element, dropping nulls."""
    return f"array_compact(transform({select(predicate, nodes)}, element -> {text(descendants('element'))}))"


def all_descendants(predicate: str) -> str:
    """Return the distinct descendants of all matching elements."""
    return nodes_by_id(descendant_ids(predicate))


def exclude_descendants(predicate: str, nodes: str = PAGE_NODES) -> str:
    """Remove the descendants of matching elements from ``nodes``."""
    remaining_nodes = nodes_by_id(
        f"array_except(whole.id, {descendant_ids(predicate, 'whole')})"
    )
    return let(
        "whole", nodes, f"if({any_node(predicate, 'whole')}, {remaining_nodes}, whole)"
    )


def descendant_ids(predicate: str, nodes: str = PAGE_NODES) -> str:
    """Return the sorted descendant ids of matching elements, without duplicates even when matches are nested.

    Sorting starts and ends independently and pairing them gives non-nested ranges that cover the same ids.
    """
    start = "greatest(parent.id, get(ends, i - 1)) + 1"
    ranges = f"transform(parents, (parent, i) -> if({start} <= ends[i], sequence({start}, ends[i]), array()))"
    ends = "sort_array(transform(parents, parent -> parent.id + parent.size))"
    return let(
        "parents",
        select(f"({predicate}) AND node.size > 0", nodes),
        let("ends", ends, f"flatten({ranges})"),
    )


def children(element: str) -> str:
    return exclude_descendants("true", descendants(element))


def nodes_by_id(ids: str) -> str:
    return f"transform({ids}, node_id -> {PAGE_NODES}[node_id])"


def positions(predicate: str, nodes: str) -> str:
    """Return the 0-based positions of matching nodes within ``nodes``."""
    return f"array_compact(transform({nodes}, (node, i) -> if({predicate}, i, NULL)))"


def split_at(predicate: str, nodes: str) -> str:
    """Split ``nodes`` before each matching node, producing n + 1 segments for n matches."""
    boundaries = (
        f"concat(array(0), {positions(predicate, 'whole')}, array(size(whole)))"
    )
    segments = "transform(sequence(1, size(cuts) - 1), i -> slice(whole, cuts[i - 1] + 1, cuts[i] - cuts[i - 1]))"
    return let("whole", nodes, let("cuts", boundaries, segments))

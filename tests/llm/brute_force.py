"""Pure Python reference implementations that several tests check the operators against."""

import string


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def min_reachable_ids(nodes, ids, edges):
    """Return the smallest non-null id in each row's connected component. ``nodes`` and ``ids`` have one entry per row."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    nodes_with_ids = [
        (node, row_id) for node, row_id in zip(nodes, ids) if row_id is not None
    ]
    return [
        min(
            (row_id for other, row_id in nodes_with_ids if other in components[node]),
            default=None,
        )
        for node in nodes
    ]

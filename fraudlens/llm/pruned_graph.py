"""Build and beam-search a robust-pruned directed graph of unit vectors (Subramanya et al., 2019).

Row i of `edges` is the adjacency list of node i, padded with i itself. Distances are squared.
Searches and pruning run in batches so that NumPy can vectorise them.
"""

import numpy as np

from fraudlens.llm import arrays

_NO_NODE = -1
_ENTRY_NODES = 16
_BATCH_SIZE = 512

# A beam entry packs its distance, node id and expanded flag into one sortable integer.
_EMPTY_ENTRY = np.iinfo(np.int64).max


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    diffs = points - others
    return np.einsum("nd,nd->n", diffs, diffs)


def _unpack_node_ids(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _EMPTY_ENTRY, _NO_NODE, (entries & 0xFFFFFFFF) >> 1)


def _beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each query's nearest unexpanded node until its `width` nearest are all expanded.

    Returns the nodes in the final beams, and all nodes expanded during the search.
    """
    seen = np.zeros((len(queries), len(edges)), bool)
    beams = np.full((len(queries), width), _EMPTY_ENTRY)
    active, expanded = np.arange(len(queries)), []
    candidates = np.tile(np.arange(min(_ENTRY_NODES, len(edges))), (len(queries), 1))
    while len(active):
        row, col = np.nonzero(~seen[active[:, None], candidates])
        query, node = active[row], candidates[row, col]
        seen[query, node] = True
        distance = _squared_distances(
            points.take(node, axis=0), queries.take(query, axis=0)
        )
        entries = np.full(candidates.shape, _EMPTY_ENTRY)
        entries[row, col] = distance.view(np.int32).astype(np.int64) << 32 | node << 1
        merged = np.sort(np.hstack([beams[active], entries]), axis=1)[:, :width]
        beams[active] = merged

        is_unexpanded = merged & 1 == 0
        has_unexpanded = is_unexpanded.any(axis=1)
        active = active[has_unexpanded]
        nearest = is_unexpanded.argmax(axis=1)[has_unexpanded]
        beams[active, nearest] |= 1
        expanded.append(np.full(len(queries), _NO_NODE))
        expanded[-1][active] = _unpack_node_ids(beams[active, nearest])
        candidates = edges[expanded[-1][active]]
    return _unpack_node_ids(beams), np.column_stack(expanded)


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return the `width` nearest nodes found for each query, nearest first, padded with -1."""
    batches = np.split(queries, range(_BATCH_SIZE, len(queries), _BATCH_SIZE))
    return np.vstack(
        [_beam_search(points, edges, batch, width)[0] for batch in batches]
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    relaxation: float,
) -> np.ndarray:
    """Select up to `degree` diverse neighbours for each node from its distinct `candidates`.

    Candidates are considered nearest first, and skipped if they are closer to a selected neighbour
    than to the node. A second pass fills the remaining slots, skipping only candidates that are at
    least `relaxation` times closer to a selected neighbour.
    """
    rows = np.arange(len(nodes))
    candidates = np.where(candidates == _NO_NODE, nodes[:, None], candidates)
    diffs = points[candidates] - points[nodes, None]
    dot_products = diffs @ np.ascontiguousarray(diffs.mT)
    dist_to_node = np.einsum("ncc->nc", dot_products).copy()
    available = candidates != nodes[:, None]
    dist_to_selected = np.full(dist_to_node.shape, np.inf, np.float32)

    edges = np.tile(nodes[:, None], degree)
    counts = np.zeros(len(nodes), int)
    for factor in (1.0, relaxation**2):
        active = rows
        while len(active := active[counts[active] < degree]):
            eligible = available[active] & (
                factor * dist_to_selected[active] > dist_to_node[active]
            )
            nearest = np.where(eligible, dist_to_node[active], np.inf).argmin(axis=1)
            has_eligible = eligible.any(axis=1)
            active = active[has_eligible]
            nearest = nearest[has_eligible]
            edges[active, counts[active]], available[active, nearest] = (
                candidates[active, nearest],
                False,
            )
            counts[active] += 1
            dist_to_new = (
                dist_to_node[active]
                + dist_to_node[active, nearest, None]
                - 2 * dot_products[active, nearest]
            )
            dist_to_selected[active] = np.minimum(dist_to_selected[active], dist_to_new)
    return edges


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, new_nodes: np.ndarray, relaxation: float
) -> None:
    """Re-prune the out-neighbours of `new_nodes` in place, adding reverse edges as candidates."""
    degree = edges.shape[1]
    sources = np.repeat(new_nodes, degree)
    targets = edges[new_nodes].ravel()
    order = np.flatnonzero(sources != targets)
    order = order[np.argsort(targets[order], kind="stable")]
    run_starts = arrays.find_run_starts(targets[order])
    counts = np.diff(run_starts, append=len(order))
    # Batch nodes with similar candidate counts together to minimise padding.
    size_classes = np.frexp((counts - 1) // 8)[1]
    for size_class in np.unique(size_classes).tolist():
        bucket = np.flatnonzero(size_classes == size_class)
        batch_size = max(_BATCH_SIZE >> size_class, 1)
        for batch in np.split(bucket, range(batch_size, len(bucket), batch_size)):
            nodes = targets[order[run_starts[batch]]]
            n_incoming = counts[batch]
            incoming = np.full((len(batch), n_incoming.max()), _NO_NODE)
            positions = arrays.parent_indices(n_incoming), arrays.concat_ranges(
                0, n_incoming
            )
            incoming[positions] = sources[
                order[arrays.concat_ranges(run_starts[batch], n_incoming)]
            ]
            candidates = np.hstack([edges[nodes], incoming])
            edges[nodes] = robust_prune(points, nodes, candidates, degree, relaxation)


def build_graph(
    points: np.ndarray, degree: int, width: int, relaxation: float
) -> np.ndarray:
    """Build the adjacency lists for `points`, which must be single precision and in random order.

    Nodes are inserted in batches of doubling size. A greedy search finds each node's candidate
    neighbours, which are then pruned. An extra edge to the next node keeps every node reachable.
    """
    nodes = np.arange(len(points))
    edges = np.tile(nodes[:, None], degree)
    n_inserted = 1
    while n_inserted < len(points):
        new_nodes = nodes[n_inserted : n_inserted + min(n_inserted, _BATCH_SIZE)]
        _, candidates = _beam_search(
            points, edges[:n_inserted], points[new_nodes], width
        )
        edges[new_nodes] = robust_prune(
            points, new_nodes, candidates, degree, relaxation
        )
        _add_reverse_edges(points, edges, new_nodes, relaxation)
        n_inserted += len(new_nodes)
    next_nodes = np.roll(nodes, -1)
    has_next_edge = (edges == next_nodes[:, None]).any(axis=1)
    return np.column_stack([edges, np.where(has_next_edge, nodes, next_nodes)])

"""A flat, robust-pruned proximity graph over the unit vectors of one shard.

Based on Vamana (Subramanya et al., NeurIPS 2019), with insertion in batches of increasing size.
Two changes keep searches from getting stuck in dense clusters. *Short* edges, those within the
search range, fill at most half of a node's adjacency list and are followed only once the search is
in range. Nodes left unreachable by pruning get a few extra edges from the nearest visited nodes.
"""

from dataclasses import dataclass

import numpy as np

# Prune an edge if a selected neighbour is closer to its target than the source is, by this factor.
_ALPHA = 1.2
_NUM_MEDOIDS = 16
_NUM_ANCHORS = 4
_QUERIES_PER_BATCH = 512
_LLOYD_STEPS = 6
# Allowance for float32 rounding error in cosine similarities.
_COSINE_TOLERANCE = 1e-4
_NO_EDGE = -1


def normalize_rows(vecs: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, rescaling first to avoid overflow."""
    scaled = np.ldexp(
        vecs.astype(np.float64), -np.frexp(np.abs(vecs).max(axis=1))[1][:, None]
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def centroids(vecs: np.ndarray, k: int, threshold: float) -> np.ndarray:
    """Return up to ``k`` spherical k-means centroids. Seeding skips vectors in range of a seed."""
    rng = np.random.default_rng(len(vecs))
    seeds, max_cosine = [0], vecs @ vecs[0]
    while (
        len(seeds) < k
        and (weights := np.where(max_cosine < threshold, 1.0 - max_cosine, 0)).any()
    ):
        seeds.append(np.argmax(weights / rng.exponential(size=len(vecs))))
        max_cosine = np.maximum(max_cosine, vecs @ vecs[seeds[-1]])
    centers = vecs[seeds]
    for _ in range(_LLOYD_STEPS):
        assignments = (vecs @ centers.T).argmax(axis=1)
        sums = (np.arange(len(centers))[:, None] == assignments).astype(
            vecs.dtype
        ) @ vecs
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.divide(sums, norms, out=centers, where=norms > 0)
    return centers


def medoids(vecs: np.ndarray, threshold: float) -> np.ndarray:
    """Return the search entry points: indices of the rows nearest to the shard's centroids."""
    return np.unique((centroids(vecs, _NUM_MEDOIDS, threshold) @ vecs.T).argmax(axis=1))


def in_range(
    a: np.ndarray, b: np.ndarray, pair_mask: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the row pairs in ``pair_mask`` with cosine similarity >= ``threshold``."""
    rows = np.flatnonzero(pair_mask.any(axis=1))
    columns = np.flatnonzero(pair_mask.any(axis=0))
    matches = np.zeros_like(pair_mask)
    if 32 * np.count_nonzero(pair_mask) > len(rows) * len(columns):
        matches[np.ix_(rows, columns)] = a[rows] @ b[columns].T >= threshold
        return matches & pair_mask
    i, j = np.nonzero(pair_mask)
    matches[i, j] = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    return matches


@dataclass
class Graph:
    """A proximity graph.

    ``edges`` holds each node's adjacency list, padded with -1. ``short`` marks the edges in range.
    """

    vecs: np.ndarray
    edges: np.ndarray
    entries: np.ndarray
    threshold: float
    beam: int

    def __post_init__(self):
        self.vecs = self.vecs.astype(np.float32)
        self.reach = self.threshold - _COSINE_TOLERANCE
        batches = _query_batches(len(self.vecs))
        edge_cosines = [
            self._cosines(self.vecs[batch], self.edges[batch]) for batch in batches
        ]
        self.short = np.concatenate(edge_cosines) >= self.reach

    @classmethod
    def build(
        cls, vecs: np.ndarray, threshold: float, degree: int, beam: int
    ) -> "Graph":
        """Insert the rows in random order: search, prune the candidates, and add reverse edges."""
        entries = medoids(vecs, threshold)
        graph = cls(
            vecs, np.full((len(vecs), degree), _NO_EDGE), entries, threshold, beam
        )
        order = np.random.default_rng(len(vecs)).permutation(len(vecs))
        n_inserted = 0
        while n_inserted < len(order):
            nodes = order[
                n_inserted : n_inserted
                + min(max(n_inserted, degree), _QUERIES_PER_BATCH)
            ]
            graph._prune(nodes, graph._search(graph.vecs[nodes])[0])
            graph._link_back(nodes)
            n_inserted += len(nodes)
        return cls(
            vecs, np.hstack([graph.edges, graph._rescues()]), entries, threshold, beam
        )

    def range_search(self, queries: np.ndarray, own: bool = False) -> np.ndarray:
        """Return a query-by-node mask of the nodes found in range, within rounding tolerance.

        Runs a greedy beam search, then expands the results along short edges until no new nodes
        are in range. Set ``own`` when query i is node i.
        """
        sources, slots = np.nonzero(self.short)
        linked, endpoints = np.unique(
            [sources, self.edges[sources, slots]], return_inverse=True
        )
        adjacency = np.zeros((len(linked), len(linked)), np.float32)
        adjacency[endpoints[0], endpoints[1]] = adjacency[
            endpoints[1], endpoints[0]
        ] = 1
        matches = np.zeros((len(queries), len(self.vecs)), bool)
        for batch in _query_batches(len(queries)):
            batch_queries = queries[batch].astype(np.float32)
            visited, cosines = self._search(batch_queries)
            rows, columns = np.nonzero(cosines >= self.reach)
            matches[batch[rows], visited[rows, columns]] = True
            if own:
                matches[batch, batch] = True
            batch_matches = frontier = checked = matches[np.ix_(batch, linked)]
            while frontier.any():
                candidates = (frontier.astype(np.float32) @ adjacency > 0) & ~checked
                frontier = in_range(
                    batch_queries, self.vecs[linked], candidates, self.reach
                )
                batch_matches = batch_matches | frontier
                checked = checked | candidates
            matches[np.ix_(batch, linked)] = batch_matches
        return matches

    def _search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search from the entry points; return each query's expanded nodes and cosines."""
        n = len(queries)
        seen = np.zeros((n, len(self.vecs) + 1), bool)
        beam = np.full((n, self.beam), _NO_EDGE)
        scores, pending = np.full(beam.shape, -np.inf, np.float32), np.zeros(
            beam.shape, bool
        )
        active, frontier, history = np.arange(n), np.tile(self.entries, (n, 1)), []
        while len(active):
            frontier = np.where(seen[active[:, None], frontier], _NO_EDGE, frontier)
            seen[active[:, None], frontier] = True
            scores = np.hstack([scores, self._cosines(queries[active], frontier)])
            top_k = (
                np.arange(len(active))[:, None],
                np.argsort(-scores, axis=1)[:, : self.beam],
            )
            beam, scores = np.hstack([beam, frontier])[top_k], scores[top_k]
            pending = np.hstack([pending, frontier != _NO_EDGE])[top_k]

            has_pending = pending.any(axis=1)
            active, beam, scores, pending = (
                x[has_pending] for x in (active, beam, scores, pending)
            )
            current = np.arange(len(active)), pending.argmax(axis=1)
            pending[current] = False
            history.append((active, beam[current], scores[current]))
            skip_edge = (
                self.short[beam[current]] & (scores[current] < self.reach)[:, None]
            )
            frontier = np.where(skip_edge, _NO_EDGE, self.edges[beam[current]])
        visited = np.full((n, len(history)), _NO_EDGE)
        cosines = np.full((n, len(history)), -np.inf)
        for hop, (rows, nodes, values) in enumerate(history):
            visited[rows, hop], cosines[rows, hop] = nodes, values
        return visited, cosines

    def _prune(self, nodes: np.ndarray, new_candidates: np.ndarray) -> None:
        """Reselect each node's edges, nearest first, from its neighbours and ``new_candidates``."""
        degree = self.edges.shape[1]
        rows = np.arange(len(nodes))
        candidates = np.hstack([self.edges[nodes], new_candidates])
        candidates[candidates == nodes[:, None]] = _NO_EDGE
        cosines = self._cosines(self.vecs[nodes], candidates)
        order = (
            rows[:, None],
            np.argsort(-cosines, axis=1)[:, : 2 * max(degree, self.beam)],
        )
        candidates = candidates[order]
        cosines = cosines[order]
        candidate_vecs = self.vecs[candidates]
        pairwise_cosines = candidate_vecs @ candidate_vecs.transpose(0, 2, 1)
        prune_threshold = 1 - (1 - cosines) / _ALPHA**2
        eligible = candidates != _NO_EDGE
        is_short = cosines >= self.reach
        n_short = np.zeros_like(rows)
        for slot in range(degree):
            best = rows, eligible.argmax(axis=1)
            self.edges[nodes, slot] = np.where(
                eligible[best], candidates[best], _NO_EDGE
            )
            self.short[nodes, slot] = eligible[best] & is_short[best]
            n_short += self.short[nodes, slot]
            eligible &= (pairwise_cosines[best] < prune_threshold) & (
                candidates != candidates[best][:, None]
            )
            eligible &= ~is_short | (n_short < degree // 2)[:, None]

    def _link_back(self, nodes: np.ndarray) -> None:
        """Add the reverse of each new edge as a candidate and re-prune the target nodes."""
        targets, incoming = self._reversed(nodes, self.edges[nodes])
        for batch in _query_batches(len(targets)):
            self._prune(targets[batch], incoming[batch])

    def _rescues(self) -> np.ndarray:
        """Return extra edges to nodes missed by their own search, from the nearest visited nodes."""
        anchors = np.full((len(self.vecs), _NUM_ANCHORS), _NO_EDGE)
        for nodes in _query_batches(len(self.vecs)):
            visited, cosines = self._search(self.vecs[nodes])
            nearest = np.take_along_axis(
                visited, np.argsort(-cosines)[:, :_NUM_ANCHORS], axis=1
            )
            unreachable = (visited != nodes[:, None]).all(axis=1)
            anchors[nodes[unreachable], : nearest.shape[1]] = nearest[unreachable]
        anchor_nodes, anchor_edges = self._reversed(np.arange(len(self.vecs)), anchors)
        extra_edges = np.full((len(self.vecs), anchor_edges.shape[1]), _NO_EDGE)
        extra_edges[anchor_nodes] = anchor_edges
        return extra_edges

    def _reversed(
        self, nodes: np.ndarray, edges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct targets of ``edges`` and the nearest few source nodes of each."""
        rows, slots = np.nonzero(edges != _NO_EDGE)
        sources, targets = nodes[rows], edges[rows, slots]
        order = np.lexsort(
            [-self._cosines(self.vecs[nodes], edges)[rows, slots], targets]
        )
        unique_targets, starts, target_idx = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        rank = np.arange(len(order)) - starts[target_idx]
        incoming = np.full((len(unique_targets), self.edges.shape[1] // 2), _NO_EDGE)
        within_limit = rank < incoming.shape[1]
        incoming[target_idx[within_limit], rank[within_limit]] = sources[order][
            within_limit
        ]
        return unique_targets, incoming

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each query's cosine similarity to its row of ``nodes``, with -inf for padding."""
        products = (self.vecs.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == _NO_EDGE, -np.inf, products)


def _query_batches(n: int) -> list[np.ndarray]:
    return [
        np.arange(start, min(n, start + _QUERIES_PER_BATCH))
        for start in range(0, n, _QUERIES_PER_BATCH)
    ]

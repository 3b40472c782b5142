"""Simple in-memory reference implementations of the graph algorithms."""

from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

from linkrank.plans import common_sql
from tests.comparison import run_sql, collect_tuples


def select(data_dir: str, ctes: str, query: str) -> list[tuple]:
    """Run a query against the given shared CTEs and return its rows as tuples."""
    return collect_tuples(run_sql(data_dir, common_sql.build_query(ctes, select=query)))


def verdict_ids(data_dir: str, table: str) -> set[int]:
    """Return the page IDs in the ``trusted`` or ``spam`` table."""
    return {page for (page,) in select(data_dir, common_sql.VERDICTS, f"FROM {table}")}


class SmallGraph:
    """An in-memory multigraph backed by an edge list and adjacency sets."""

    def __init__(self, edges: Iterable[tuple[int, int]], ids: Iterable[int] = ()):
        self.edges = list(edges)
        self.ids = sorted(
            {*ids, *(endpoint for edge in self.edges for endpoint in edge)}
        )
        self.targets, self.sources, self.neighbors = (
            defaultdict(set) for _ in range(3)
        )
        for src, dst in self.edges:
            self.targets[src].add(dst)
            self.sources[dst].add(src)
            self.neighbors[src].add(dst)
            self.neighbors[dst].add(src)

    @classmethod
    def load(cls, data_dir: str, ctes: str = common_sql.WEB_GRAPH) -> "SmallGraph":
        ids = (page for (page,) in select(data_dir, ctes, "FROM vertices"))
        return cls(select(data_dir, ctes, "SELECT src, dst FROM edges"), ids)

    def distances(self, start: int, adjacency: dict[int, set[int]]) -> dict[int, int]:
        """Return BFS distances from ``start`` over ``targets``, ``sources`` or ``neighbors``."""
        return {
            page: hops for page, (hops, _) in self.nearest([start], adjacency).items()
        }

    def nearest(
        self, origins: Iterable[int], adjacency: dict[int, set[int]]
    ) -> dict[int, tuple]:
        """Map each reachable page to (distance, nearest origin), breaking ties by lowest ID."""
        queue = sorted(origins)
        visited = {origin: (0, origin) for origin in queue}
        for page in queue:
            hops, origin = visited[page]
            for neighbor in adjacency[page]:
                if neighbor not in visited:
                    visited[neighbor] = (hops + 1, origin)
                    queue.append(neighbor)
        return visited

    def supporters_by_hop(self) -> list[dict[int, int]]:
        """Count the other pages that reach each page within ``h`` hops, indexed by ``h``.

        The last entry holds the converged counts.
        """
        bitsets = {page: 1 << bit for bit, page in enumerate(self.ids)}
        counts, frontier = [dict.fromkeys(self.ids, 0)], set(self.ids)
        while frontier:
            updates = {}
            for src in frontier:
                for dst in self.targets[src]:
                    updates[dst] = updates.get(dst, bitsets[dst]) | bitsets[src]
            frontier = {page for page in updates if updates[page] != bitsets[page]}
            bitsets |= updates
            counts.append(
                counts[-1] | {page: bitsets[page].bit_count() - 1 for page in frontier}
            )
        return counts

    def weak_components(self) -> list[set[int]]:
        visited, components = set(), []
        for page in self.ids:
            if page not in visited:
                components.append(set(self.distances(page, self.neighbors)))
                visited |= components[-1]
        return components

    def strong_components(self) -> list[set[int]]:
        """Find strongly connected components using Kosaraju's algorithm."""
        visited, postorder = set(), []
        stack = [(None, iter(self.ids))]
        while stack:
            page = next(
                (neighbor for neighbor in stack[-1][1] if neighbor not in visited), None
            )
            if page is None:
                postorder.append(stack.pop()[0])
            else:
                visited.add(page)
                stack.append((page, iter(self.targets[page])))
        components = []
        for root in reversed(postorder[:-1]):
            if root in visited:
                visited.remove(root)
                members = [root]
                for page in members:
                    members += self.sources[page] & visited
                    visited -= self.sources[page]
                components.append(set(members))
        return components

    def dead_end_layers(self) -> dict[int, int | None]:
        layers, remaining, layer = dict.fromkeys(self.ids), set(self.ids), 1
        while removed := {
            page for page in remaining if not self.targets[page] & remaining
        }:
            layers |= dict.fromkeys(removed, layer)
            remaining, layer = remaining - removed, layer + 1
        return layers

    def core_numbers(self) -> dict[int, int]:
        """Compute core numbers by repeatedly removing pages of degree <= k, for k = 1, 2, ..."""
        remaining = {
            page: adj - {page} for page, adj in self.neighbors.items() if adj - {page}
        }
        cores, k = {}, 0
        while remaining:
            k += 1
            queue = [page for page, adj in remaining.items() if len(adj) <= k]
            for page in queue:
                cores[page] = k
                for neighbor in remaining.pop(page):
                    remaining[neighbor].remove(page)
                    if len(remaining[neighbor]) == k:
                        queue.append(neighbor)
        return cores

    def walk(
        self, restart: dict, iterations: int = 300, start_factor: float = 1
    ) -> dict:
        """Iterate ``x = restart + 0.85 * in(x)`` from ``x = start_factor * restart``."""
        src, dst = np.searchsorted(
            self.ids, np.array(self.edges, dtype=np.int64).reshape(-1, 2)
        ).T
        edge_weights = 0.85 / np.bincount(src)[src]
        restart_vector = np.array([restart.get(page, 0.0) for page in self.ids])
        scores = start_factor * restart_vector
        for _ in range(iterations):
            scores = restart_vector + np.bincount(
                dst, scores[src] * edge_weights, len(self.ids)
            )
        return dict(zip(self.ids, scores.tolist()))

    def pagerank(self, iterations: int = 300) -> dict[int, float]:
        return self.walk(dict.fromkeys(self.ids, 0.15), iterations)

    def modularity(self, community: dict[int, int]) -> float:
        pairs = {(min(edge), max(edge)) for edge in self.edges if edge[0] != edge[1]}
        degrees = Counter(community[endpoint] for pair in pairs for endpoint in pair)
        internal = Counter(
            community[a] for a, b in pairs if community[a] == community[b]
        )
        return sum(
            internal[c] / len(pairs) - (n / (2 * len(pairs))) ** 2
            for c, n in degrees.items()
        )


def component_rows(components: list[set[int]]) -> list[tuple[int, int, int]]:
    """Return ``id, component, component_size`` rows, labeling each component by its lowest ID."""
    labeled = ((members, min(members)) for members in components)
    return [
        (page, label, len(members)) for members, label in labeled for page in members
    ]


def pairwise_auc(positives: Iterable[float], negatives: Iterable[float]) -> float:
    """Compute ROC AUC by comparing every positive score with every negative score."""
    return float(
        (np.sign(np.subtract.outer(list(positives), list(negatives))).mean() + 1) / 2
    )

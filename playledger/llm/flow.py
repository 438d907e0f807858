"""Plan a data mixture: the word budget of each source, and the documents that supply it.

Both steps work on aggregate counts. A *pattern* is a set of sources and represents all documents
that belong to exactly those sources.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
SourcePattern = tuple[Source, ...]

# The repetition cost is piecewise linear, with this many segments per epoch.
STEPS_PER_EPOCH = 8


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, capping each source at ``max_epochs`` times its size.

    Any excess over a cap is redistributed to the other sources. Unweighted sources get zero.
    """
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_budget = Fraction(budget)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        fair_share = remaining_budget * active_weights[source] / remaining_weight
        targets[source] = min(fair_share, Fraction(max_epochs * sizes[source]))
        remaining_budget = remaining_budget - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


class _FlowNetwork:
    """Flow network that routes words from patterns to their sources, with quotas as capacities."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.inflow: dict[Source, Counter[SourcePattern]] = defaultdict(Counter)
        self._room = Counter(quotas)
        self._dead_ends: set[Source] = set()

    def _path(self, start: SourcePattern) -> list[tuple[SourcePattern, Source]]:
        """Find an augmenting path to a source with spare capacity, or return an empty list.

        Each arc after the first reroutes flow away from the previous arc's source.
        """
        queue, visited = deque([(start, [])]), set()
        while queue:
            pattern, arcs = queue.popleft()
            for source in pattern:
                if source in visited or source in self._dead_ends:
                    continue
                visited.add(source)
                path = [*arcs, (pattern, source)]
                if self._room[source]:
                    return path
                queue.extend(
                    (neighbor, path)
                    for neighbor, flow in self.inflow[source].items()
                    if flow
                )
        self._dead_ends |= visited
        return []

    def push(self, pattern: SourcePattern, word_count: int) -> None:
        """Push up to ``word_count`` words from ``pattern``, rerouting existing flow as needed."""
        while word_count and (arcs := self._path(pattern)):
            reverse_arcs = [
                (next_pattern, source)
                for (_, source), (next_pattern, _) in zip(arcs, arcs[1:])
            ]
            last_source = arcs[-1][1]
            bottleneck = min(
                word_count,
                self._room[last_source],
                *(self.inflow[s][p] for p, s in reverse_arcs),
            )
            for updated_arcs, sign in ((arcs, 1), (reverse_arcs, -1)):
                for arc_pattern, source in updated_arcs:
                    self.inflow[source][arc_pattern] += sign * bottleneck
            self._room[last_source] -= bottleneck
            word_count -= bottleneck


def solve_min_cost_flow(
    sizes: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[SourcePattern, dict[Source, int]]:
    """Return the word count each pattern supplies to each of its sources, by min-cost max-flow.

    The cost per word rises with the epochs a pattern has consumed, so unseen text is used before
    any is repeated. Only the arcs into the patterns have a cost, so the shortest augmenting path
    always uses the cheapest of those still available, and they are filled in order of cost.
    """
    network = _FlowNetwork(quotas)
    for step in range(max_epochs * STEPS_PER_EPOCH):
        for pattern, size in sizes.items():
            start, end = (size * steps // STEPS_PER_EPOCH for steps in (step, step + 1))
            network.push(pattern, end - start)
    return {p: {source: network.inflow[source][p] for source in p} for p in sizes}

"""Word budget allocation across sources: capped targets and a minimum-cost flow to meet them.

Both operate on aggregates per source or per source combination, never on individual documents.
"""

from collections import Counter, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
# The combination of sources that a document belongs to.
SourcePattern = tuple[Source, ...]

# Number of cost increments during each pass over a pattern's words.
STEPS_PER_PASS = 8


def allocate_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, int], total: float
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other sources."""
    targets = dict.fromkeys(weights, 0.0)
    exact_weights = {
        source: Fraction(weight) for source, weight in weights.items() if weight > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(exact_weights.values())
    for source in sorted(
        exact_weights, key=lambda source: caps[source] / exact_weights[source]
    ):
        target = min(caps[source], remaining * exact_weights[source] / remaining_weight)
        targets[source] = float(target)
        remaining = remaining - target
        remaining_weight = remaining_weight - exact_weights[source]
    return targets


def solve_min_cost_flow(
    pattern_sizes: Mapping[SourcePattern, int],
    quotas: Mapping[Source, int],
    max_repeats: int,
) -> dict[Source, Counter[SourcePattern]]:
    """Compute a minimum-cost maximum flow of words from patterns to their sources' quotas.

    A pattern's capacity is ``max_repeats`` times its size, split into steps, and each word costs
    its step number. This convex cost prefers unused text over repeats and spreads repeats evenly.

    Uses the successive shortest path algorithm. Only the arcs into the patterns have a cost, so the
    shortest path starts at the cheapest step with spare capacity that can reach an unmet quota.
    """
    flow = {source: Counter() for source in quotas}
    demand = dict(quotas)
    used, saturated = Counter(), set()
    for step in range(1, max_repeats * STEPS_PER_PASS + 1):
        for pattern, size in pattern_sizes.items():
            capacity = size * step // STEPS_PER_PASS
            while used[pattern] < capacity and (
                path := _find_augmenting_path(pattern, flow, demand, saturated)
            ):
                reverse_arcs = [
                    (supplier, source)
                    for (_, source), (supplier, _) in zip(path, path[1:])
                ]
                residuals = (
                    flow[source][supplier] for supplier, source in reverse_arcs
                )
                bottleneck = min(
                    capacity - used[pattern], demand[path[-1][1]], *residuals
                )
                for arcs, delta in ((path, bottleneck), (reverse_arcs, -bottleneck)):
                    for supplier, source in arcs:
                        flow[source][supplier] += delta
                used[pattern] += bottleneck
                demand[path[-1][1]] -= bottleneck
    return {source: +inflows for source, inflows in flow.items()}


def _find_augmenting_path(
    start: SourcePattern,
    flow: Mapping[Source, Counter[SourcePattern]],
    demand: Mapping[Source, int],
    saturated: set[Source],
) -> list[tuple[SourcePattern, Source]] | None:
    """Return the forward arcs of a path to an unmet quota, found by breadth-first search.

    Each arc replaces flow from the next arc's pattern, freeing it to be rerouted. If no path
    exists, the visited sources can never have one, so they are added to ``saturated``.
    """
    queue, visited = deque([(start, [])]), set()
    while queue:
        pattern, arcs = queue.popleft()
        for source in pattern:
            if source not in visited and source not in saturated:
                visited.add(source)
                path = [*arcs, (pattern, source)]
                if demand[source]:
                    return path
                queue.extend((supplier, path) for supplier in +flow[source])
    saturated |= visited
    return None

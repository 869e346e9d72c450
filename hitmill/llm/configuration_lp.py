"""Bin packing over a histogram of item lengths, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits into one sequence. The LP minimises the
fractional number of configurations needed to cover the demand for every length (Gilmore and
Gomory, 1961). Its running time depends only on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from itertools import chain

import numpy as np

from hitmill.llm.arrays import lengths_to_bounds

Configuration = tuple[int, ...]

_INITIAL_PRICING_ROUNDS = 40
_WARM_START_PRICING_ROUNDS = 8
_REWARDS_PER_PRICING = 6
_UPDATES_PER_REWARD = 10
_LEARNING_RATE = 30.0
_TRIAL_SHARE = 0.01
_TOLERANCE = 1e-3


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return configuration counts that pack exactly `demand[n]` items of each length n.

    The capacity is the last index of `demand`. The LP solution is rounded iteratively: each pass
    fixes at least half of it and re-solves for the remaining demand. After each pass, best-fit
    decreasing completes a candidate plan; the candidate with the fewest sequences is returned.
    """
    remaining = demand.astype(np.int64)
    solver = ConfigurationProgram(len(demand) - 1)
    fixed: Counter[Configuration] = Counter()
    plans = []
    while remaining.any():
        fixed += _round_solution(
            solver.solve(
                remaining,
                _WARM_START_PRICING_ROUNDS if fixed else _INITIAL_PRICING_ROUNDS,
            ),
            remaining,
        )
        plans.append(_pack_remaining(fixed, remaining))
    return min(plans, key=Counter.total, default=fixed)


class ConfigurationProgram:
    """Multiplicative-weights solver for the LP, warm-started from its previous solution.

    Each length has a weight, whose logarithm is its dual price. An update step scales up the
    weights of under-covered lengths, and with them the usage of their configurations. A reward step
    scales up the usage of configurations whose total price exceeds the cost of one sequence. New
    configurations come from knapsack pricing (column generation), and unused ones are pruned.
    """

    def __init__(self, capacity: int) -> None:
        self.prices = np.arange(capacity + 1) / capacity
        self._usage: dict[Configuration, float] = {}

    def solve(
        self, demand: np.ndarray, pricing_rounds: int
    ) -> dict[Configuration, float]:
        """Return a near-optimal fractional usage of configurations that covers `demand`."""
        lengths = np.flatnonzero(demand).tolist()
        counts = demand.tolist()
        usage = {
            c: x
            for c, x in self._usage.items()
            if all(c.count(n) <= counts[n] for n in c)
        }
        # Including the configurations of any feasible packing lets the demand be met exactly.
        feasible_plan = _pack_remaining(Counter(), demand)
        for _ in range(pricing_rounds):
            scale = _TRIAL_SHARE if usage else 1.0
            usage = {c: scale * count for c, count in feasible_plan.items()} | usage
            for config in find_best_configurations(self.prices, lengths, demand):
                usage.setdefault(
                    config, _TRIAL_SHARE * min(counts[n] for n in config) / len(config)
                )
            usage = self._reweigh(usage, demand)
        self._usage = usage
        return usage

    def _reweigh(
        self, initial_usage: dict[Configuration, float], demand: np.ndarray
    ) -> dict[Configuration, float]:
        sizes = np.array([len(config) for config in initial_usage])
        lengths = np.fromiter(chain(*initial_usage), np.intp)
        starts = lengths_to_bounds(sizes)[:-1]
        config_ids = np.repeat(np.arange(len(sizes)), sizes)
        usage, active = np.array([*initial_usage.values()]), np.flatnonzero(demand)
        delta = np.zeros(len(demand))

        def sum_by_length(values: np.ndarray) -> np.ndarray:
            return np.bincount(lengths, values[config_ids], len(demand))[active]

        for _ in range(_REWARDS_PER_PRICING):
            usage *= np.exp(
                (
                    _LEARNING_RATE * (np.bincount(config_ids, self.prices[lengths]) - 1)
                ).clip(-9, 9)
            )
            for _ in range(_UPDATES_PER_REWARD):
                coverage = sum_by_length(usage)
                # Divide the correction among a configuration's items to avoid overshooting.
                delta[active] = (
                    np.log(demand[active] / coverage)
                    * coverage
                    / sum_by_length(usage * sizes)
                )
                usage *= np.exp(np.bincount(config_ids, delta[lengths]).clip(-9, 9))
                self.prices += delta / _LEARNING_RATE
        cutoffs = _TOLERANCE * np.minimum.reduceat(demand[lengths], starts) / sizes
        return {
            c: x
            for c, x, cutoff in zip(initial_usage, usage.tolist(), cutoffs.tolist())
            if x >= cutoff
        }


def find_best_configurations(
    prices: np.ndarray, lengths: list[int], demand: np.ndarray
) -> list[Configuration]:
    """For each length, return the highest-value configuration with that length as its longest.

    Lengths are added in ascending order, so a single knapsack table yields all the results.
    """
    capacity = len(prices) - 1
    best_value = np.zeros(capacity + 1)
    # Backpointers: the best solution at each capacity is its last bundle of items, linked to the
    # earlier solution for the remaining space.
    last_bundle = np.full(capacity + 1, -1, np.int32)
    bundles: list[tuple[Configuration, np.ndarray]] = []
    best_configs = []
    for length in lengths:
        for count in _binary_split(min(int(demand[length]), capacity // length) - 1):
            _update_knapsack(
                (length,) * count,
                prices[length] * count,
                best_value,
                last_bundle,
                bundles,
            )
        config = (length,)
        space = capacity - length
        bundle_id = last_bundle[capacity - length]
        while bundle_id >= 0:
            items, backpointers = bundles[bundle_id]
            config, space = config + items, space - sum(items)
            bundle_id = backpointers[space]
        best_configs.append(config)
        if 2 * length < capacity:
            _update_knapsack(
                (length,), prices[length], best_value, last_bundle, bundles
            )
    return best_configs


def _binary_split(count: int) -> list[int]:
    """Split `count` into 1, 2, 4, ... and a remainder, whose subset sums cover 0 to `count`."""
    sizes = [1 << power for power in range((count + 1).bit_length() - 1)]
    return sizes + [count - sum(sizes)] * (count > sum(sizes))


def _update_knapsack(
    items: Configuration,
    price: float,
    best_value: np.ndarray,
    last_bundle: np.ndarray,
    bundles: list[tuple[Configuration, np.ndarray]],
) -> None:
    """Apply one 0/1 knapsack step in place, taking `items` wherever the value ties or improves."""
    size = sum(items)
    candidate_value = best_value[:-size] + price
    bundles.append((items, last_bundle.copy()))
    np.copyto(
        last_bundle[size:],
        len(bundles) - 1,
        where=candidate_value >= best_value[size:] - 1e-12,
    )
    np.maximum(best_value[size:], candidate_value, out=best_value[size:])


def _round_solution(
    usage: dict[Configuration, float], remaining: np.ndarray
) -> Counter[Configuration]:
    """Fix the integer parts, then round up the largest fractions until half of `usage` is fixed.

    The packed items are subtracted from `remaining` in place.
    """
    fixed: Counter[Configuration] = Counter()

    def allocate(config: Configuration, max_bins: int) -> int:
        counts = Counter(config)
        num_bins = min(
            max_bins,
            *(int(remaining[length]) // count for length, count in counts.items())
        )
        for length, count in counts.items():
            remaining[length] -= num_bins * count
        fixed[config] += num_bins
        return num_bins

    shortfall = sum(usage.values()) / 2 - sum(
        allocate(c, int(x)) for c, x in usage.items() if x >= 1
    )
    for config in sorted(usage, key=lambda c: usage[c] % 1, reverse=True):
        if shortfall <= 0:
            break
        shortfall -= allocate(config, 1)
    return fixed


def _pack_remaining(
    fixed: Counter[Configuration], remaining: np.ndarray
) -> Counter[Configuration]:
    """Complete the `fixed` plan by packing the remaining items with best-fit decreasing.

    Identical sequences are filled in bulk, so the cost does not depend on the number of items.
    """
    capacity = len(remaining) - 1
    bins = sorted(
        (capacity - sum(config), config, num_bins) for config, num_bins in fixed.items()
    )
    bins.append((capacity, (), int(remaining.sum())))
    for length in np.flatnonzero(remaining)[::-1].tolist():
        num_items = int(remaining[length])
        while num_items:
            space, config, num_bins = bins.pop(bisect_left(bins, (length,)))
            per_bin = min(space // length, num_items)
            num_filled = min(num_bins, num_items // per_bin)
            num_items -= per_bin * num_filled
            insort(
                bins,
                (space - per_bin * length, config + (length,) * per_bin, num_filled),
            )
            if num_filled < num_bins:
                insort(bins, (space, config, num_bins - num_filled))
    plan: Counter[Configuration] = Counter()
    for _, config, num_bins in bins:
        plan[tuple(sorted(config, reverse=True))] += num_bins
    del plan[()]
    return plan

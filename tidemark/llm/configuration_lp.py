"""Bin packing over a length histogram using the configuration linear program (LP).

A *configuration* is a multiset of lengths that fit in one sequence. The LP chooses how often to use
each so that the demand for every length is covered with the fewest sequences. There are far too
many configurations to enumerate, so each length is assigned a weight, and each pass covers the
demand with the highest-value configurations found by a knapsack solver under those weights. Each
weight is then multiplied by the factor by which its configurations fell short of a full sequence's
value. This moves towards the optimum, where all configurations in use have equal value and no other
has a higher one. Any set of weights also gives a lower bound, and iteration stops once a solution
is close to it.

The fractional solution is then rounded, and the remaining items are packed best-fit decreasing.

Time and memory depend on the sequence capacity, not on the number of items.
"""

import math
from collections import Counter

import numpy as np

# (length, item count) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

# Maximum fraction of any length's demand covered in one step.
_STEP = 0.5
# Price decay rate: within a pass, covering a length's full demand scales its price by exp(-_RATE).
_RATE = 0.001
# Initial weights are the lengths raised to this power, since long items are harder to place.
_FIRST_POWER = 1.003
# Prices are weights quantized to this many integer units per token. This keeps sums exact and
# limits each knapsack table entry to a few corrections per phase.
_UNITS = 8
# Stop once the solution is within this relative gap of the lower bound.
_GAP = 0.001
# Otherwise use the best result within the pass limit, which is lower with many distinct lengths.
_MAX_PASSES, _LENGTHS_IN_ALL_PASSES = 30, 12_000


def _candidate_values(prices: np.ndarray, dp: np.ndarray, capacity: int) -> np.ndarray:
    """Return the best value for ``capacity`` given a first item of length 1, 2, and so on."""
    return prices[1 : capacity + 1] + dp[:capacity][::-1]


def solve_knapsack(prices: np.ndarray) -> np.ndarray:
    """Return the unbounded knapsack optimum per capacity, where length i has value ``prices[i]``."""
    dp = np.zeros(len(prices))
    for capacity in range(1, len(prices)):
        dp[capacity] = _candidate_values(prices, dp, capacity).max(initial=0)
    return dp


def backtrack_configuration(
    target: float, prices: np.ndarray, dp: np.ndarray
) -> Configuration:
    """Backtrack through the :func:`solve_knapsack` table for a configuration of value >= ``target``.

    Prices may have decreased since the table was built. Stale entries are corrected in place, so
    one table can be reused for many configurations. Returns an empty tuple if none is found.
    """
    selected, capacity = [], len(prices) - 1
    while target > 0:
        values = _candidate_values(prices, dp, capacity)
        dp[capacity] = values.max(initial=0)
        if dp[capacity] >= target:
            selected.append(capacity - int((values >= target)[::-1].argmax()))
            capacity = capacity - selected[-1]
            target = target - prices[selected[-1]]
        elif selected:
            capacity = capacity + selected[-1]
            target = target + prices[selected.pop()]
        else:
            break
    return tuple(sorted(Counter(selected).items(), reverse=True))


def _cover_demand(demand: np.ndarray, weights: np.ndarray) -> Counter[Configuration]:
    """Run one pass, greedily adding highest-value configurations of lengths with unmet demand."""
    prices = np.where(demand > 0, _UNITS * np.maximum(weights, 1), -np.inf)
    unmet_demand = demand.astype(float)
    amounts = Counter()
    while (dp := solve_knapsack(np.floor(prices)))[-1]:
        # Each phase accepts every configuration within one token's price of the optimum.
        target = max(dp[-1] - _UNITS + 1, 1)
        while configuration := backtrack_configuration(target, np.floor(prices), dp):
            amount = min(
                min(_STEP * demand[size], unmet_demand[size]) / n
                for size, n in configuration
            )
            amounts[configuration] += amount
            for length, count in configuration:
                unmet_demand[length] -= amount * count
                prices[length] *= math.exp(-_RATE * amount * count / demand[length])
                if unmet_demand[length] < 0.01:
                    prices[length] = -np.inf
    return amounts


def _compute_shortfalls(
    amounts: dict[Configuration, float], weights: np.ndarray
) -> np.ndarray:
    """Return, per length, the mean ratio of a full sequence's value to its configurations' value."""
    item_counts = np.zeros(len(weights))
    ratio_sums = np.zeros(len(weights))
    for configuration, amount in amounts.items():
        value = sum(weights[length] * count for length, count in configuration)
        for length, count in configuration:
            item_counts[length] += amount * count
            ratio_sums[length] += amount * count * (len(weights) - 1) / value
    return np.divide(
        ratio_sums, item_counts, out=np.ones(len(weights)), where=item_counts > 0
    )


def solve_lp_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Approximately solve the LP for ``demand``, the item count per length from 0 to capacity."""
    lengths = np.arange(len(demand))
    weights = np.where(demand > 0, lengths**_FIRST_POWER, 0)
    best_solution = {}
    min_sequences = math.inf
    lower_bound = demand @ lengths / lengths[-1]
    for _ in range(
        min(_MAX_PASSES, 1 + _LENGTHS_IN_ALL_PASSES // (1 + np.count_nonzero(demand)))
    ):
        amounts = _cover_demand(demand, weights)
        if amounts.total() < min_sequences:
            best_solution = amounts
            min_sequences = amounts.total()
        if min_sequences < (1 + _GAP) * lower_bound + 1:
            break
        weights *= _compute_shortfalls(amounts, weights)
        lower_bound = max(lower_bound, demand @ weights / solve_knapsack(weights)[-1])
    return best_solution


def _remaining_capacity(configuration: Configuration, capacity: int) -> int:
    return capacity - sum(length * count for length, count in configuration)


def _extend_configuration(
    configuration: Configuration, length: int, count: int
) -> Configuration:
    item_counts = Counter(dict(configuration)) + Counter({length: count})
    return tuple(sorted(item_counts.items(), reverse=True))


def pack_best_fit_decreasing(
    plan: dict[Configuration, int], demand: np.ndarray
) -> dict[Configuration, int]:
    """Add items to a plan, longest first, placing each in the fullest sequence that fits it."""
    capacity = len(demand) - 1
    bins_by_slack = [Counter() for _ in range(capacity + 1)]
    for configuration, num_bins in plan.items():
        bins_by_slack[_remaining_capacity(configuration, capacity)][
            configuration
        ] += num_bins

    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            slack = next(
                (slack for slack in range(length, capacity) if bins_by_slack[slack]),
                capacity,
            )
            configuration, num_bins = (
                bins_by_slack[slack].popitem() if slack < capacity else ((), remaining)
            )
            count = min(slack // length, remaining)
            num_filled = min(num_bins, remaining // count)
            bins_by_slack[slack - count * length][
                _extend_configuration(configuration, length, count)
            ] += num_filled
            if configuration and num_filled < num_bins:
                bins_by_slack[slack][configuration] = num_bins - num_filled
            remaining -= num_filled * count
    return {
        configuration: n for bins in bins_by_slack for configuration, n in bins.items()
    }


def plan_sequences(demand: np.ndarray) -> dict[Configuration, int]:
    """Return the number of sequences per configuration, with exactly one slot for every item."""
    remaining, plan = demand.copy(), {}
    for configuration, amount in sorted(
        solve_lp_relaxation(demand).items(), reverse=True
    ):
        num_bins = min(
            round(amount), *(int(remaining[length]) // n for length, n in configuration)
        )
        if num_bins:
            plan[configuration] = num_bins
            for length, count in configuration:
                remaining[length] -= num_bins * count
    return pack_best_fit_decreasing(plan, remaining)

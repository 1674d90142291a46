"""Bin packing for the item lengths of one shard. Each bin is a list of item indices."""

import bisect
from collections import defaultdict
from collections.abc import Iterable

import numpy as np

Bins = list[list[int]]


def pack_bins(lengths: list[int], capacity: int) -> Bins:
    """Pack items longest first with `pack_sum_of_squares`, then repack the partially filled bins.

    The sum-of-squares heuristic reserves space for future items. Once all items are placed, the
    few bins that are not full are repacked with best fit, if that reduces the bin count.
    """
    longest_first = sorted(range(len(lengths)), key=lambda item: -lengths[item])
    full_bins, open_bins = pack_sum_of_squares(longest_first, lengths, capacity)
    items_to_repack = {item for items in open_bins for item in items}
    repacked_bins = pack_best_fit(
        filter(items_to_repack.__contains__, longest_first), lengths, capacity
    )
    return full_bins + min(open_bins, repacked_bins, key=len)


def pack_sum_of_squares(
    items: Iterable[int], lengths: list[int], capacity: int
) -> tuple[Bins, Bins]:
    """Pack `items` in order and return the full bins and the open (partially filled) bins.

    Each placement minimizes the sum, over all gaps (remaining capacities), of the squared number
    of open bins with that gap. Ties go to the fullest bin (Csirik et al., "On the Sum-of-Squares
    Algorithm for Bin Packing"). This keeps a wide range of gaps available, so most bins end up
    exactly full.
    """
    bins_by_gap = defaultdict(list)
    # Change in the objective from removing or adding a bin at each gap. New and full bins cost 0.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity] = add_cost[0] = 0
    for item in items:
        length = lengths[item]
        new_gap = int(np.argmin(remove_cost[length:] + add_cost[:-length]))
        old_gap = new_gap + length
        bins_by_gap[new_gap].append(
            [] if old_gap == capacity else bins_by_gap[old_gap].pop()
        )
        bins_by_gap[new_gap][-1].append(item)
        for gap in {old_gap, new_gap} - {0, capacity}:
            n_bins = len(bins_by_gap[gap])
            remove_cost[gap] = 1 - 2 * n_bins if n_bins else np.inf
            add_cost[gap] = 1 + 2 * n_bins
    return bins_by_gap.pop(0, []), [
        open_bin for bins in bins_by_gap.values() for open_bin in bins
    ]


def pack_best_fit(items: Iterable[int], lengths: list[int], capacity: int) -> Bins:
    """Pack `items` in order, placing each in the fullest bin that has room for it."""
    bins, gaps = [], []
    for item in items:
        best_fit_index = bisect.bisect_left(gaps, (lengths[item], 0))
        if best_fit_index == len(gaps):
            gaps.append((capacity, len(bins)))
            bins.append([])
        gap, bin_index = gaps.pop(best_fit_index)
        bins[bin_index].append(item)
        bisect.insort(gaps, (gap - lengths[item], bin_index))
    return bins

"""Bin packing within a single task: best-fit decreasing, improved by local search over underfull bins.

A bin is a list of item lengths. Sets of lengths are stored as integer bitmasks, so the best fit can be found with a
single shift.
"""

import heapq
import itertools
from collections import Counter, defaultdict
from collections.abc import Iterable

Bin = list[int]
Bundle = tuple[int, ...]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Pack items in decreasing order of length, placing each in the bin where it leaves the least free space."""
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    free_space_mask = 0
    for length in sorted(lengths, reverse=True):
        free_space, best_bin = capacity, []
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        best_bin.append(length)
        bins_by_free_space[free_space - length].append(best_bin)
        free_space_mask |= 1 << (free_space - length)
    return [items for bins in bins_by_free_space.values() for items in bins]


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Exchange items between bins in place until the sum of squared loads stops increasing. Return non-empty bins.

    A bin swaps up to two of its items for one or two items of greater total length from a bin with an equal or
    lower load. Each swap increases the sum and concentrates the free space in a few bins until they are empty.
    """
    while _run_exchange_pass(
        [items for items in bins if 0 < sum(items) < capacity], capacity
    ):
        pass
    return [items for items in bins if items]


def _run_exchange_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each bin, fullest first, by exchanging items with the remaining bins. Return whether any item moved."""
    bins.sort(key=sum, reverse=True)
    candidates = _ExchangeCandidates()
    heap = []
    moved = False
    for bin_index, items in enumerate(bins):
        candidates.add(bin_index, items)
        heap.append((capacity - sum(items), bin_index))
    while heap:
        free_space, bin_index = heapq.heappop(heap)
        receiver = bins[bin_index]
        if bin_index not in candidates or free_space != capacity - sum(receiver):
            continue
        candidates.withdraw(bin_index)
        while exchange := candidates.best_for(receiver, capacity - sum(receiver)):
            outgoing, donor, incoming = exchange
            candidates.withdraw(donor)
            _move_bundle(outgoing, receiver, bins[donor])
            _move_bundle(incoming, bins[donor], receiver)
            candidates.add(donor, bins[donor])
            heapq.heappush(heap, (capacity - sum(bins[donor]), donor))
            moved = True
    return moved


class _ExchangeCandidates:
    """Index of the single items and item pairs available for exchange, keyed by total length."""

    def __init__(self) -> None:
        self.bundles: dict[int, dict[int, Bundle]] = {}
        self.donors: dict[int, dict[int, None]] = defaultdict(dict)
        self.totals = 0

    def __contains__(self, number: int) -> bool:
        return number in self.bundles

    def add(self, number: int, items: Bin) -> None:
        self.bundles[number] = _bundles_by_length(items)
        for total in self.bundles[number]:
            self.donors[total][number] = None
            self.totals |= 1 << total

    def withdraw(self, number: int) -> None:
        for total in self.bundles.pop(number):
            del self.donors[total][number]
            if not self.donors[total]:
                self.totals ^= 1 << total

    def best_for(
        self, items: Bin, free_space: int
    ) -> tuple[Bundle, int, Bundle] | None:
        """Return the (outgoing, donor, incoming) exchange that best fills ``free_space``, or None if none helps."""
        best_gain, best_exchange = 0, None
        for total, outgoing in {0: (), **_bundles_by_length(items)}.items():
            gain = ((self.totals >> (total + 1)) & ((1 << free_space) - 1)).bit_length()
            if gain > best_gain:
                # The most recently added donor is either the emptiest bin or one already being emptied.
                donor = next(reversed(self.donors[total + gain]))
                best_gain = gain
                best_exchange = (outgoing, donor, self.bundles[donor][total + gain])
        return best_exchange


def _bundles_by_length(items: Bin) -> dict[int, Bundle]:
    counts = Counter(items)
    pairs = itertools.combinations_with_replacement(counts, 2)
    return {a + b: (a, b) for a, b in pairs if a != b or counts[a] > 1} | {
        length: (length,) for length in counts
    }


def _move_bundle(bundle: Bundle, source: Bin, target: Bin) -> None:
    for length in bundle:
        source.remove(length)
    target.extend(bundle)

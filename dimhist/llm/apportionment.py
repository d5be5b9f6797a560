"""Proportional budget allocation using exact arithmetic."""

import heapq
from collections.abc import Sequence
from fractions import Fraction
from math import ceil


def allocate_capped_shares(
    budget: Fraction, weights: Sequence[float | Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``budget`` in proportion to ``weights``, redistributing any excess over a cap to the other entries."""
    weights = [Fraction(weight) for weight in weights]
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    eligible_indices = [index for index, weight in enumerate(weights) if weight > 0]
    for index in sorted(
        eligible_indices, key=lambda index: caps[index] / weights[index]
    ):
        shares[index] = min(
            Fraction(caps[index]), budget * weights[index] / remaining_weight
        )
        budget = budget - shares[index]
        remaining_weight = remaining_weight - weights[index]
    return shares


def allocate_sainte_lague(
    seats: int, votes: Sequence[Fraction], caps: Sequence[int]
) -> list[int]:
    """Allocate seats by highest quotient ``votes / (2 * allocated + 1)``, subject to ``caps``.

    Ties go to the lowest index, and increasing ``seats`` never reduces an allocation. All but about
    one seat per entry are allocated in bulk (those with quotients above a common threshold), so the
    running time does not grow with ``seats``.
    """
    guaranteed_shares = allocate_capped_shares(
        Fraction(max(0, seats - len(votes))), votes, caps
    )
    allocated = [ceil(share - Fraction(1, 2)) for share in guaranteed_shares]

    def make_heap_entry(index: int) -> tuple[Fraction, int]:
        return -Fraction(votes[index]) / (2 * allocated[index] + 1), index

    heap = sorted(
        make_heap_entry(index)
        for index in range(len(votes))
        if votes[index] > 0 and allocated[index] < caps[index]
    )
    remaining_seats = seats - sum(allocated)
    while remaining_seats and heap:
        _, index = heapq.heappop(heap)
        allocated[index], remaining_seats = allocated[index] + 1, remaining_seats - 1
        if allocated[index] < caps[index]:
            heapq.heappush(heap, make_heap_entry(index))
    return allocated

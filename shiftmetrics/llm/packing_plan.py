"""Plan the bin packing of pieces into sequences, using only the histogram of their lengths.

Each step exhausts a length or a set of identical sequences, so the plan's size and cost depend on the capacity and not
on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import comb
from operator import attrgetter

import numpy as np

_MAX_FILLER_PIECES = 3


@dataclass(frozen=True)
class Pattern:
    """A number of ``sequences`` that each hold ``copies[length]`` pieces of each length, with ``room`` tokens free."""

    copies: Counter
    sequences: int
    room: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Place ``histogram[length]`` pieces of each length: in exactly full sequences first, the rest by best fit."""
    unplaced = _UnplacedPieces(histogram, capacity)
    patterns = []
    for longest in sorted(histogram, reverse=True):
        while unplaced.counts[longest] and (copies := unplaced.exact_fill(longest)):
            patterns.append(Pattern(copies, unplaced.consume(copies), 0))
    return patterns + pack_best_fit_decreasing(+unplaced.counts, capacity)


def pack_best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[Pattern]:
    """Place each piece, longest first, into the fullest sequence that has room for it."""
    patterns, by_room = [], attrgetter("room")
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(patterns, length, key=by_room)
            target = (
                patterns.pop(index)
                if index < len(patterns)
                else Pattern(Counter(), remaining, capacity)
            )
            per_sequence = min(target.room // length, remaining)
            num_sequences = min(target.sequences, remaining // per_sequence)
            filled = Pattern(
                target.copies + Counter({length: per_sequence}),
                num_sequences,
                target.room - per_sequence * length,
            )
            insort(patterns, filled, key=by_room)
            if target.copies and num_sequences < target.sequences:
                insort(
                    patterns,
                    Pattern(
                        target.copies, target.sequences - num_sequences, target.room
                    ),
                    key=by_room,
                )
            remaining -= per_sequence * num_sequences
    return patterns


class _UnplacedPieces:
    """The pieces not yet placed, with an index of the sums of one, two and three of their lengths.

    ``_ways[n][total]`` counts the ordered choices of ``n`` available lengths that sum to ``total``. The table is
    indexed directly by total, so a single lookup tells whether a gap can be filled.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = Counter(histogram)
        self._capacity = capacity
        self._ways = np.zeros((_MAX_FILLER_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length in +self.counts:
            self._index(length, +1)

    def exact_fill(self, longest: int) -> Counter | None:
        """Find a full sequence starting with ``longest``, adding the next longest piece until fillers close the gap."""
        copies, gap, length = Counter(), self._capacity, longest
        while length:
            copies[length] += 1
            gap -= length
            for num_pieces in range(_MAX_FILLER_PIECES + 1):
                for fillers in self._summing_to(gap, num_pieces):
                    candidate = copies + Counter(fillers)
                    if all(
                        self.counts[filler] >= candidate[filler] for filler in fillers
                    ):
                        return candidate
            length = next(
                (
                    n
                    for n in range(min(length, gap), 0, -1)
                    if self.counts[n] > copies[n]
                ),
                0,
            )
        return None

    def consume(self, copies: Counter) -> int:
        """Remove the pieces for as many sequences of ``copies`` as possible, and return the number of sequences."""
        num_sequences = min(
            self.counts[length] // per_sequence
            for length, per_sequence in copies.items()
        )
        for length, per_sequence in copies.items():
            self.counts[length] -= num_sequences * per_sequence
            if not self.counts[length]:
                self._index(length, -1)
        return num_sequences

    def _summing_to(self, total: int, num_pieces: int) -> Iterator[tuple[int, ...]]:
        """Yield tuples of lengths that sum to ``total``, most balanced first to save short pieces for small gaps."""
        if not self._ways[num_pieces, total]:
            return
        if num_pieces == 0:
            yield ()
            return
        candidates = np.flatnonzero(
            self._ways[1, : total + 1] * self._ways[num_pieces - 1, total::-1]
        )
        for first in candidates[candidates * num_pieces <= total][::-1].tolist():
            for rest in self._summing_to(total - first, num_pieces - 1):
                yield first, *rest

    def _index(self, length: int, sign: int) -> None:
        """Add a length to the index (``sign`` +1) or remove it (-1), using the binomial theorem."""
        for num_pieces in range(_MAX_FILLER_PIECES, 0, -1):
            for multiplicity in range(1, min(num_pieces, self._capacity // length) + 1):
                shift = multiplicity * length
                self._ways[num_pieces, shift:] += (
                    sign**multiplicity
                    * comb(num_pieces, multiplicity)
                    * self._ways[num_pieces - multiplicity, :-shift]
                )

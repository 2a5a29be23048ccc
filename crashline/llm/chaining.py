"""Seed chaining and word-level seed-and-extend alignment between two texts."""

import math
from collections.abc import Iterator, Sequence
from itertools import count

Match = tuple[int, int]

# X-drop threshold: stop extending once the score trails the best score by the cost of this many edits.
_MAX_EDIT_LAG = 5


class MaxFenwickTree:
    """A Fenwick tree indexed by rank, with O(log n) updates and exclusive prefix-maximum queries."""

    def __init__(self, size: int, nothing):
        self._nodes = [nothing] * (size + 1)

    def store(self, rank: int, value) -> None:
        node = rank + 1
        while node < len(self._nodes) and self._nodes[node] < value:
            self._nodes[node] = value
            node += node & -node

    def below(self, rank: int):
        prefix_max = self._nodes[0]
        while rank:
            prefix_max = max(prefix_max, self._nodes[rank])
            rank -= rank & -rank
        return prefix_max


def find_collinear_chains(
    matches: Sequence[Match], reward: int
) -> Iterator[list[Match]]:
    """Group (text position, source position) matches into chains that increase in both positions, best first.

    Each match scores `reward`, and the gap penalty between two matches is their distance summed over both texts. The
    penalty separates into one term per endpoint, so the best predecessor is found with a prefix-maximum query.
    """
    matches = sorted(matches, key=lambda match: (match[0], -match[1]))
    ranks = {
        pos: rank
        for rank, pos in enumerate(sorted({source_pos for _, source_pos in matches}))
    }
    tree = MaxFenwickTree(len(ranks), (-math.inf, None))
    scores, predecessors = [], []
    for index, (pos, source_pos) in enumerate(matches):
        prefix_max, predecessor = tree.below(ranks[source_pos])
        chain_score = prefix_max - pos - source_pos
        scores.append(reward + max(chain_score, 0))
        predecessors.append(predecessor if chain_score > 0 else None)
        tree.store(ranks[source_pos], (scores[-1] + pos + source_pos, index))

    unassigned = set(range(len(matches)))
    for index in sorted(unassigned, key=scores.__getitem__, reverse=True):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def extend_alignment(
    words: Sequence, source: Sequence, match: Match, step: int, edit_cost: float
) -> tuple[int, int, int]:
    """Extend a match forwards (step 1) or backwards (-1) and return the best (text length, source length, edits).

    Each aligned word scores 1. For each edit count, only the furthest point on each diagonal is kept, as in Zhang
    et al. (2000), "A greedy algorithm for aligning DNA sequences", so matching runs cost one comparison per word.
    """
    start, source_start = match if step > 0 else (match[0] - 1, match[1] - 1)
    remaining, source_remaining = (
        (len(words) - start, len(source) - source_start) if step > 0 else match
    )
    best_score, best_alignment = 0.0, (0, 0, 0)
    frontier = {0: 0}
    for edits in count():
        next_frontier = {}
        for diag, length in frontier.items():
            limit = min(remaining, source_remaining - diag)
            if length > limit:
                continue
            while (
                length < limit
                and words[start + step * length]
                == source[source_start + step * (length + diag)]
            ):
                length += 1
            score = length + min(diag, 0) - edit_cost * edits
            if score > best_score:
                best_score = score
                best_alignment = (length, length + diag, edits)
            if score > best_score - edit_cost * _MAX_EDIT_LAG:
                for next_diag, next_length in (
                    (diag - 1, length + 1),
                    (diag, length + 1),
                    (diag + 1, length),
                ):
                    if next_length > next_frontier.get(next_diag, -1):
                        next_frontier[next_diag] = next_length
        if not next_frontier:
            return best_alignment
        frontier = next_frontier

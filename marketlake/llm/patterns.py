"""Compute a sequence packing plan from a histogram of piece sizes.

Implements the histogram packing of Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). Its cost depends on the capacity, not on the number of pieces.
"""

import bisect
import math
from collections import Counter

import numpy as np

# Each entry is a pattern (piece counts by size) and the number of sequences that use it.
PackingPlan = list[tuple[Counter, int]]

# A pattern that gains less than this fraction of a piece would be lost to rounding anyway.
_MIN_GAIN = 0.1
_EPSILON = 1e-9
# Offsets added before flooring: round to nearest, round down, and round down minus one.
_ROUNDING_OFFSETS = (0.5, 0.01, -0.99)


def plan_sequences(histogram: np.ndarray) -> PackingPlan:
    """Return a plan packing exactly ``histogram[size]`` pieces of each size from 1 to the capacity.

    The capacity is the histogram's last index. Repeat counts are fitted and rounded for patterns
    that fill it exactly, and the remaining pieces are packed by best fit. Rounding lower gives best
    fit more options, which helps on sparse histograms, so three rounding offsets are compared.
    """
    patterns = enumerate_full_patterns(histogram > 0)
    repeats = fit_repeats(patterns, histogram.astype(float))
    active_idx = np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]
    plans = (
        _complete_plan(
            patterns[active_idx], np.floor(repeats[active_idx] + offset), histogram
        )
        for offset in _ROUNDING_OFFSETS
    )
    return min(plans, key=sequence_count)


def sequence_count(plan: PackingPlan) -> int:
    return sum(count for _, count in plan)


def _complete_plan(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> PackingPlan:
    """Apply the repeat counts, capped by the available pieces, and pack the rest by best fit."""
    remaining, plan = histogram.astype(np.int64), []
    for sizes, target_count in zip(patterns.tolist(), repeats.tolist()):
        pattern = Counter(size for size in sizes if size)
        count = min(
            int(target_count),
            *(
                int(remaining[size]) // per_sequence
                for size, per_sequence in pattern.items()
            ),
        )
        if count > 0:
            plan.append((pattern, count))
            remaining[list(pattern)] -= count * np.array(list(pattern.values()))
    return plan + pack_best_fit(remaining)


def enumerate_full_patterns(size_mask: np.ndarray) -> np.ndarray:
    """Return all ways to fill the capacity with up to three available sizes; 0 is an empty slot."""
    capacity = len(size_mask) - 1
    is_allowed = np.concatenate(([True], size_mask[1:]))
    sizes = np.flatnonzero(is_allowed)
    smallest, middle = (sizes[index] for index in np.triu_indices(len(sizes)))
    patterns = np.column_stack((smallest, middle, capacity - smallest - middle))
    ordered = patterns[patterns[:, 2] >= middle]
    return ordered[is_allowed[ordered[:, 2]]]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares (NNLS).

    Uses the Lawson-Hanson active-set method. The solution has no more patterns than there are
    sizes, so rounding affects few pieces.
    """
    active_set = _ActiveSet(patterns, len(histogram))
    slots = np.ascontiguousarray(patterns.T)
    min_gain = max(_MIN_GAIN, _EPSILON * histogram.max())
    for _ in range(10 * len(histogram) if len(patterns) else 0):
        residual = histogram - active_set.pieces()
        residual[0] = 0
        gains = residual[slots[0]] + residual[slots[1]] + residual[slots[2]]
        best_idx = int(gains.argmax())
        if gains[best_idx] < min_gain or not active_set.admit(
            best_idx, gains[best_idx]
        ):
            break
    repeats = np.zeros(len(patterns))
    repeats[active_set.members] = active_set.repeats
    return repeats


class _ActiveSet:
    """The active patterns, their optimal repeat counts, and the inverse of their Gram matrix."""

    def __init__(self, patterns: np.ndarray, num_sizes: int):
        self._patterns, self._sizes = patterns, num_sizes
        self._inverse = np.zeros((num_sizes, num_sizes))
        self.members = np.empty(0, np.int64)
        self.repeats = np.empty(0)

    def pieces(self) -> np.ndarray:
        active_patterns = self._patterns[self.members]
        return np.bincount(
            active_patterns.ravel(), np.repeat(self.repeats, 3), self._sizes
        )

    def admit(self, pattern_idx: int, gain: float) -> bool:
        """Add a pattern and drop any whose repeat count it reduces to zero.

        Return False, without adding it, if it is linearly dependent on the active patterns.
        """
        column = np.bincount(self._patterns[pattern_idx], minlength=self._sizes)
        column[0] = 0
        gram_row = column[self._patterns[self.members]].sum(axis=1)
        nonzero_idx = np.flatnonzero(gram_row)
        coefficients = (
            gram_row[nonzero_idx] @ self._inverse[nonzero_idx, : len(gram_row)]
        )
        schur_complement = column @ column - gram_row @ coefficients
        if schur_complement < _EPSILON:
            return False
        direction = np.append(-coefficients, 1)
        self._update(direction, 1 / schur_complement)
        self.members, self.repeats = np.append(self.members, pattern_idx), np.append(
            self.repeats, 0
        )
        solution = self.repeats + direction * gain / schur_complement
        while len(negative := np.flatnonzero(solution < 0)):
            steps = self.repeats[negative] / (
                self.repeats[negative] - solution[negative]
            )
            self.repeats = np.maximum(
                self.repeats + steps.min() * (solution - self.repeats), 0
            )
            solution = self._drop(negative[steps.argmin()], solution)
        self.repeats = solution
        return True

    def _drop(self, index: int, solution: np.ndarray) -> np.ndarray:
        last = len(solution) - 1
        row = self._inverse[index, : last + 1].copy()
        solution = solution - row * solution[index] / row[index]
        self._update(row, -1 / row[index])
        for values in (
            self._inverse,
            self._inverse.T,
            self.members,
            self.repeats,
            solution,
        ):
            values[index] = values[last]
            values[last] = 0
        self.members, self.repeats = self.members[:last], self.repeats[:last]
        return solution[:last]

    def _update(self, vector: np.ndarray, factor: float) -> None:
        nonzero_idx = np.flatnonzero(np.abs(vector) > _EPSILON**1.5)
        for rows in np.array_split(nonzero_idx, len(nonzero_idx) // 64 + 1):
            self._inverse[rows, : len(vector)] += np.outer(
                vector[rows] * factor, vector
            )


def pack_best_fit(histogram: np.ndarray) -> PackingPlan:
    """Pack by best-fit decreasing, filling all sequences with the same pattern in one step."""
    capacity = len(histogram) - 1
    groups = [(capacity, Counter(), math.inf)]
    for size in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[size])
        while remaining:
            free_space, pattern, count = groups.pop(
                bisect.bisect_left(groups, size, key=_remaining_capacity)
            )
            per_sequence = min(free_space // size, remaining)
            num_filled = min(count, remaining // per_sequence)
            remaining -= num_filled * per_sequence
            if num_filled < count:
                bisect.insort(
                    groups,
                    (free_space, pattern, count - num_filled),
                    key=_remaining_capacity,
                )
            updated_group = (
                free_space - per_sequence * size,
                pattern + Counter({size: per_sequence}),
                num_filled,
            )
            bisect.insort(groups, updated_group, key=_remaining_capacity)
    return [(pattern, count) for _, pattern, count in groups if pattern]


def _remaining_capacity(group: tuple[int, Counter, float]) -> int:
    return group[0]

"""Bounded edit distance checks using banded alignment."""

import numpy as np

_UNREACHED = -2


def _extend_diagonals(
    source: np.ndarray, target: np.ndarray, furthest: np.ndarray, diagonals: np.ndarray
) -> None:
    """Advance `furthest` in place past each diagonal's run of matches, using increasing strides."""
    remaining = np.minimum(len(source), len(target) - diagonals) - furthest
    active, stride = np.flatnonzero(remaining > 0), 1
    while len(active):
        steps = np.arange(stride)
        positions = furthest[active, None] + steps
        target_values = target.take(positions + diagonals[active, None], mode="clip")
        matches = (source.take(positions, mode="clip") == target_values) & (
            steps < remaining[active, None]
        )
        all_match = matches.all(axis=1)
        match_lengths = np.where(all_match, stride, matches.argmin(axis=1))
        furthest[active] += match_lengths
        remaining[active] -= match_lengths
        active = active[all_match]
        stride = min(64 * stride, 1024)


def within_edit_distance(
    source: np.ndarray, target: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_distance`.

    Uses Ukkonen's algorithm: for each edit count, track the furthest point on every diagonal that
    can still reach the end. Similar sequences therefore cost little more than a linear scan.
    """
    final_diagonal = len(target) - len(source)
    if abs(final_diagonal) > max_distance:
        return False
    diagonals = np.zeros(1, np.int64)
    furthest = np.zeros(1, np.int64)
    for edits_left in range(max_distance - 1, -2, -1):
        _extend_diagonals(source, target, furthest, diagonals)
        if (furthest[diagonals == final_diagonal] == len(source)).any():
            return True
        padded = np.concatenate([[_UNREACHED] * 2, furthest, [_UNREACHED] * 2])
        furthest = np.maximum(padded[:-2], np.maximum(padded[1:-1], padded[2:]) + 1)
        diagonals = np.arange(diagonals[0] - 1, diagonals[-1] + 2)
        ends = np.minimum(len(source), len(target) - diagonals)
        in_band = (abs(diagonals - final_diagonal) <= edits_left) & (
            ends >= np.maximum(-diagonals, 0)
        )
        diagonals = diagonals[in_band]
        furthest = np.minimum(furthest, ends)[in_band]
    return False

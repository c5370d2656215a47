"""Brute-force reference implementations of models that SQL cannot express. Points are (seconds, value)."""

import statistics

import numpy as np


def huber_loss(points, intercept: float, slope: float, delta: float = 5.0) -> float:
    """Return the mean Huber loss of a line, with time in minutes since the first point."""
    minutes, values = _to_arrays(points)
    abs_residuals = np.abs(values - intercept - slope * minutes)
    return np.where(
        abs_residuals <= delta,
        abs_residuals**2 / 2,
        delta * (abs_residuals - delta / 2),
    ).mean()


def min_huber_loss(points, delta: float = 5.0) -> float:
    """Return the minimum mean Huber loss of a linear fit.

    Runs iteratively reweighted least squares well past convergence.
    """
    minutes, values = _to_arrays(points)
    weights = np.ones(len(values))
    for _ in range(3_000):
        slope, intercept = np.polyfit(minutes, values, 1, w=np.sqrt(weights))
        weights = delta / np.maximum(
            np.abs(values - intercept - slope * minutes), delta
        )
    return huber_loss(points, intercept, slope, delta)


def segments(points, depth: int = 4) -> list[tuple]:
    """Run exhaustive binary segmentation and return (start time, end time, size, mean) per segment."""
    values = [value for _, value in points]

    def compute_split_cost(split: int) -> float:
        return round(
            sum(np.var(side) * len(side) for side in (values[:split], values[split:])),
            6,
        )

    split = min(range(5, len(points) - 4), key=compute_split_cost, default=None)
    if depth and split and abs(np.mean(values[:split]) - np.mean(values[split:])) > 10:
        return segments(points[:split], depth - 1) + segments(points[split:], depth - 1)
    return [(points[0][0], points[-1][0], len(points), statistics.fmean(values))]


def _to_arrays(points) -> tuple[np.ndarray, np.ndarray]:
    seconds, values = np.array(points, dtype=float).T
    return (seconds - seconds[0]) / 60, values

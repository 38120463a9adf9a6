"""The cube method of balanced sampling (Deville and Tillé, 2004), for one block of documents.

Inclusion probabilities are rounded to 0 or 1 under two balancing constraints: the document count and the total
document size must keep their expected values.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Probabilities within this tolerance of 0 or 1 are treated as already rounded.
TOLERANCE = 1e-9

# In the landing phase, a count error of 1 costs as much as a size error of this fraction of the median document size.
_COUNT_WEIGHT = 0.1


def is_fractional(probs: np.ndarray | float) -> np.ndarray | bool:
    return (probs > TOLERANCE) & (probs < 1 - TOLERANCE)


def _update_probabilities(
    probs: list[float],
    units: Sequence[int],
    direction: Sequence[int],
    rng: np.random.Generator,
) -> None:
    """Randomly move the probabilities of ``units`` along ``direction`` to a cube face, preserving expected values."""
    bounds = [
        (-probs[unit] / step, (1 - probs[unit]) / step)
        for unit, step in zip(units, direction)
        if step
    ]
    lower = max(map(min, bounds))
    upper = min(map(max, bounds))
    distance = lower if rng.random() * (upper - lower) < upper else upper
    for unit, step in zip(units, direction):
        probs[unit] += distance * step


def run_flight_phase(
    probs: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    max_fractional: int = 2,
) -> np.ndarray:
    """Round all but at most ``max_fractional`` probabilities, preserving both totals and every expected value.

    Three fractional probabilities at a time move along the null space of the two constraints until one reaches a face
    of the cube (Chauvet and Tillé, "A Fast Algorithm for Balanced Sampling", 2006), so this runs in linear time.
    Most units left fractional are the largest documents, because only they can offset each other in the landing phase.
    """
    units = np.flatnonzero(is_fractional(probs))
    largest = np.argsort(-sizes[units], kind="stable")[: max_fractional * 3 // 4]
    pending, active = [
        *units[largest].tolist(),
        *np.delete(units, largest).tolist(),
    ], []
    probs, sizes = probs.tolist(), sizes.tolist()
    while len(pending) + len(active) > max(max_fractional, 2):
        while len(active) < 3:
            active.append(pending.pop())
        a, b, c = (sizes[unit] for unit in active)
        _update_probabilities(
            probs, active, (1, -1, 0) if a == b == c else (b - c, c - a, a - b), rng
        )
        active = [unit for unit in active if is_fractional(probs[unit])]
    probs = np.array(probs)
    return np.where(is_fractional(probs), probs, probs.round())


def land(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the few remaining fractional probabilities by exhaustive search, minimizing the error in both totals."""
    units = np.flatnonzero(is_fractional(probs))
    roundings = np.arange(1 << len(units))[:, None] >> np.arange(len(units)) & 1
    errors = roundings - probs[units]
    costs = (errors @ sizes[units] / max(np.median(sizes), 1)) ** 2 + (
        _COUNT_WEIGHT * errors.sum(axis=1)
    ) ** 2
    rounded_probs = probs.round()
    rounded_probs[units] = roundings[costs.argmin()]
    return rounded_probs


def run_unbiased_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the fractional probabilities without bias, relaxing the count constraint first, then the size constraint.

    The total size is off by less than one document (possibly the largest), and the count by less than two.
    """
    probs = run_flight_phase(probs, sizes, rng)
    units = np.flatnonzero(is_fractional(probs) & (sizes > 0))
    probs = probs.tolist()
    if len(units) == 2:
        _update_probabilities(probs, units, (sizes[units[1]], -sizes[units[0]]), rng)
    return (rng.random(len(probs)) < probs).astype(float)

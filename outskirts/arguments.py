"""Argument validation that runs before any data is read."""

import math
from dataclasses import dataclass
from numbers import Integral


def validate_distance(**distances: float) -> None:
    """Raise `ValueError` unless every argument is a positive, finite distance."""
    for name, value in distances.items():
        if value is None or not 0 < value < math.inf:
            raise ValueError(
                f"{name} must be a positive, finite distance, got {value!r}"
            )


def validate_count(**counts: int) -> None:
    """Raise `ValueError` unless every argument is a positive integer."""
    for name, value in counts.items():
        if not isinstance(value, Integral) or value < 1:
            raise ValueError(
                f"{name} must be a whole number of at least 1, got {value!r}"
            )


def validate_fraction(**fractions: float) -> None:
    """Raise `ValueError` unless every argument is in (0, 1]."""
    for name, value in fractions.items():
        if value is None or not 0 < value <= 1:
            raise ValueError(f"{name} must be above 0 and at most 1, got {value!r}")


@dataclass(frozen=True)
class FrequentItemParams:
    """Support threshold for frequent items and error bounds for sticky sampling.

    An item is frequent if it makes up at least a fraction `phi` of its stream. Sticky sampling reports
    no items below `phi - epsilon`, and misses a frequent item with probability at most `delta`.
    """

    phi: float
    epsilon: float
    delta: float

    def __post_init__(self) -> None:
        validate_fraction(phi=self.phi, epsilon=self.epsilon, delta=self.delta)
        if self.epsilon >= self.phi or self.delta == 1:
            raise ValueError(
                f"need 0 < epsilon < phi <= 1 and 0 < delta < 1, got {self}"
            )

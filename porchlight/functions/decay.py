"""Exponential decay of integer scores. Each step is floored, so n steps differ from one multiplication by a power."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# e ** -45 is below 2 ** -64, so any 64-bit score has converged after 45 / rate steps.
_UNDERFLOW_EXPONENT = 45.0


def validate_decay_rate(rate: float) -> float:
    """Return the rate as a float, rejecting values that would increase scores or make them negative."""
    if not 0 <= rate <= 1:
        raise ValueError(f"a decay rate lies between 0 and 1, not at {rate}")
    return float(rate)


def decayed(score: Column, rate: Column) -> Column:
    """Apply one decay step: ``floor(score - score * rate)`` in double precision."""
    return F.floor(score - score * rate)


def apply_decay_steps(score: Column, rate: Column, num_steps: Column) -> Column:
    """Apply ``num_steps`` decay steps. The count may vary per row and may be zero."""
    capped_steps = F.least(
        num_steps, F.ceil(F.try_divide(F.lit(_UNDERFLOW_EXPONENT), rate))
    ).cast("int")
    return F.aggregate(F.array_repeat(rate, capped_steps), score, decayed)

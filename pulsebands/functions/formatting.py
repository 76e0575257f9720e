"""Number formatting for the human-readable result strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, places: int) -> Column:
    """Half-up rounding of the value as meant, not of its binary error.

    A mean such as 29.05 can arrive as 29.049999999999997 after floating-point
    sums; rounding to 10 places first removes that noise, so the half-up step
    sees 29.05 and gives 29.1.
    """
    return F.round(F.round(c, 10), places)


def one_place(c: Column) -> Column:
    """A number as text with exactly one decimal place ('140.0', '36.0'), half up."""
    return round_half_up(c, 1).cast("decimal(38,1)").cast("string")

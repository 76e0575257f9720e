"""Column expressions shared by the jobs: parsing, text clean-up and formatting."""

from pulsebands.functions.parsing import (
    blank_to_null,
    collapse_spaces,
    empty_to_null,
    iso_date,
    plain_integer,
    plain_number,
    pseudonym,
)
from pulsebands.functions.formatting import one_place, round_half_up

__all__ = [
    "blank_to_null",
    "collapse_spaces",
    "empty_to_null",
    "iso_date",
    "one_place",
    "plain_integer",
    "plain_number",
    "pseudonym",
    "round_half_up",
]

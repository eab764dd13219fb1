"""Column expressions used throughout the package."""

from salescast.functions.columns import (
    is_iso_date,
    month_start,
    month_start_of,
    months_between_starts,
    parse_iso_date,
    round_money,
    round_units,
    utc_date,
    valid_units,
)
from salescast.functions.stats import chi2_upper_tail, erfc, Z80, Z95

__all__ = [
    "is_iso_date",
    "month_start",
    "month_start_of",
    "months_between_starts",
    "parse_iso_date",
    "round_money",
    "round_units",
    "utc_date",
    "valid_units",
    "chi2_upper_tail",
    "erfc",
    "Z80",
    "Z95",
]

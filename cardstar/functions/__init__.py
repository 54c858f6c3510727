"""Column functions: text parsing, load stamps and surrogate keys."""

from cardstar.functions.parse import (
    parse_decimal,
    parse_flag,
    parse_int,
    parse_long,
    parse_money,
    parse_month_year,
    parse_timestamp,
)
from cardstar.functions.keys import (
    OPEN_END,
    differs,
    run_stamp,
    surrogate_key,
)

__all__ = [
    "OPEN_END", "differs", "parse_decimal", "parse_flag", "parse_int", "parse_long",
    "parse_money", "parse_month_year", "parse_timestamp", "run_stamp", "surrogate_key",
]

"""Column-level helpers shared by all operators (pure ``Column`` builders)."""

from profitmart.functions.dates import Calendar, utc_date, utc_day_number
from profitmart.functions.money import margin_pct, money_sum
from profitmart.functions.text import NULL_TOKENS, trim_ws

__all__ = [
    "Calendar",
    "NULL_TOKENS",
    "margin_pct",
    "money_sum",
    "trim_ws",
    "utc_date",
    "utc_day_number",
]

"""Column expressions shared by the operators and jobs."""
from tabulant.functions.missing import is_missing, is_finite
from tabulant.functions.months import (
    MONTH_ABBREVIATIONS,
    month_year_parts,
    is_month_year,
)
from tabulant.functions.text import (
    split_items,
    strip_white_space,
    fold_item,
    delete_quotes,
    is_blank,
)

__all__ = [
    "is_missing",
    "is_finite",
    "MONTH_ABBREVIATIONS",
    "month_year_parts",
    "is_month_year",
    "split_items",
    "strip_white_space",
    "fold_item",
    "delete_quotes",
    "is_blank",
]

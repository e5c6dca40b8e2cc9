"""Text helpers for multi-valued and hand-typed registry fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property), at either end of a text.
_EDGE_SPACE = r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$"


def split_items(text: Column, sep: str = ",") -> Column:
    """Cut ``text`` at every literal ``sep``; items keep their exact text.

    Empty items (from ``a,,b``, a trailing separator or an empty string) are
    kept as ``''``. NULL gives NULL, so ``explode`` emits nothing for it.
    """
    return F.split(text, re.escape(sep), -1)


def strip_white_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def fold_item(text: Column) -> Column:
    """Trimmed, lower-cased form of a name, for case-insensitive grouping."""
    return F.lower(strip_white_space(text))


def is_blank(text: Column) -> Column:
    """True for text that is empty or only white space; NULL stays NULL."""
    return strip_white_space(text) == F.lit("")


def delete_quotes(text: Column) -> Column:
    """Delete every double-quote character."""
    return F.replace(text, F.lit('"'), F.lit(""))

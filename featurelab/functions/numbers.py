"""Reading numbers out of text columns.

Text columns hold numbers as decimal literals such as ``'135000.0'`` or
``'-12005'``. ``parse_decimal`` returns a double only for a well-formed literal
(after trimming) and NULL for anything else -- NULL, ``''``, ``'NaN'``, words --
so casts never fail under ANSI mode and never silently accept junk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction, optional exponent.
DECIMAL_LITERAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def parse_decimal(c: Column, pattern: str = DECIMAL_LITERAL, strip: str | None = None) -> Column:
    """Double value of a text column when it is a decimal literal, else NULL.

    ``strip`` is a regex character class of characters to trim from both ends
    (default: spaces only).
    """
    if strip is None:
        trimmed = F.trim(c)
    else:
        trimmed = F.regexp_replace(c, rf"^{strip}+|{strip}+\z", "")
    return F.when(trimmed.rlike(pattern), trimmed.try_cast("double"))

"""Report formatting as Column expressions.

Numbers are rounded on their exact binary value first — ties, which only
exact binary halves such as 0.125 can be, go to even — and only then
printed; a missing number prints as ``--`` instead of a literal null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "--"


# Veltkamp splitting constant (2**27 + 1): splits a double into two halves
# whose products with a small integer are exact.
_SPLIT = 134217729.0


def round_exact(value: Column, decimals: int) -> Column:
    """Round the exact binary value to ``decimals`` places, ties to even.

    ``bround`` rounds the shortest decimal form of a double, so 2.675 (stored
    as 2.67499999…) would become 2.68. When the shortest form ends in a 5
    just past the kept digits, the sign of ``value·10^(d+1) − N`` is
    computed exactly (Dekker's split product), and the value is rounded
    down, up, or — only when exactly halfway — to even.
    """
    scale = float(10 ** (decimals + 1))
    n = F.rint(value * scale)
    repr_tie = (F.abs(n) % 10 == 5) & (F.bround(value, decimals + 1) == value)
    high = value * _SPLIT
    head = high - (high - value)
    tail = value - head
    diff = (head * scale - n) + tail * scale
    rounded = (F.when(~repr_tie | (diff == 0), F.bround(value, decimals))
               .when(diff > 0, (n + 5) / scale)
               .otherwise((n - 5) / scale))
    # A negative value (or negative zero) that rounds to zero keeps its sign,
    # as printf shows it; atan2(-0.0, -1) is -pi, which tells -0.0 from 0.0.
    negative = (value < 0) | (F.atan2(value, F.lit(-1.0)) < 0)
    return F.when(negative & (rounded == 0), F.lit(-0.0)).otherwise(rounded)


def fixed(value: Column, decimals: int = 2, signed: bool = False) -> Column:
    """Fixed-point text with optional sign; null stays null."""
    pattern = f"%{'+' if signed else ''}.{decimals}f"
    return F.when(value.isNotNull(),
                  F.format_string(pattern, round_exact(value, decimals)))


def format_value(value: Column, unit_label: Column | None = None,
                 signed: bool = False) -> Column:
    """Two decimals, optional sign, then a blank and the unit; ``--`` if null."""
    text = fixed(value, 2, signed)
    if unit_label is not None:
        text = F.concat_ws(" ", text, unit_label)
        text = F.when(value.isNotNull(), text)
    return F.coalesce(text, F.lit(MISSING))


def format_percent(value: Column) -> Column:
    return F.coalesce(F.concat(fixed(value, 2), F.lit("%")), F.lit(MISSING))

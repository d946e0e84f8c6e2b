"""Number parsing for text fields: decimal commas, grouped thousands, Chinese
ten-thousand units, percents and plain unsigned decimals."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tessera.functions.util import as_col

DECIMAL_COMMA_PATTERN = r"^-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?\z"
UNSIGNED_DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"


def parse_decimal_comma(text, precision: int = 12, scale: int = 2) -> Column:
    """``'2,55'`` -> 2.55, ``'1.234,56'`` -> 1234.56, ``'3'`` -> 3.00; null
    for null or text of any other shape."""
    t = as_col(text)
    normalised = F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(t.rlike(DECIMAL_COMMA_PATTERN), normalised.try_cast(f"decimal({precision},{scale})"))


def is_unsigned_decimal(text) -> Column:
    """Whole text is digits, optionally followed by '.' and more digits."""
    return as_col(text).rlike(UNSIGNED_DECIMAL_PATTERN)


def parse_grouped_amount(text, precision: int = 20, scale: int = 2) -> Column:
    """Amounts such as ``162754.99``, ``162,754.99`` or ``16.2755万`` (a
    trailing 万 multiplies by ten thousand); null for anything else."""
    t = F.replace(as_col(text), F.lit(","), F.lit(""))
    wan = t.endswith("万")
    body = F.when(wan, F.substring_index(t, "万", 1)).otherwise(t)
    value = F.when(is_unsigned_decimal(body), body.try_cast("decimal(30,8)"))
    scaled = F.when(wan, value * F.lit(10000)).otherwise(value)
    return scaled.cast(f"decimal({precision},{scale})")


def parse_percent(text, precision: int = 12, scale: int = 6) -> Column:
    """``'35.5%'`` -> 0.355, a plain number is already a fraction; else null."""
    t = as_col(text)
    pct = t.endswith("%")
    body = F.when(pct, F.substring_index(t, "%", 1)).otherwise(t)
    value = F.when(body.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), body.try_cast("decimal(30,10)"))
    return F.when(pct, value / F.lit(100)).otherwise(value).cast(f"decimal({precision},{scale})")

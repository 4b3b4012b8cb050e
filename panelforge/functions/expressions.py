"""Column expressions shared by the operators. All are built-in Spark SQL functions, so they
stay inside whole-stage code generation; no Python runs per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain signed decimal, optionally with an exponent: 12, -3.5, .5, 5., 1.2e+01.
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Signed infinity in any letter case.
INFINITY_TEXT = r"(?i)^[+-]?(inf|infinity)$"


def strip_whitespace(c: Column) -> Column:
    """Remove white space (spaces, tabs, new lines) at both ends, like Python's ``str.strip``."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_numeric_text(c: Column) -> Column:
    """Text to double the way a forgiving numeric parser does: a trimmed plain number or a
    signed ``inf``/``infinity`` gives its value; anything else (``n/a``, ``''``, ``1,000``,
    ``nan``, ``1d``, ``0x10``) gives NULL. ``try_cast`` alone would accept ``1d`` and ``nan``."""
    t = strip_whitespace(c.cast("string"))
    return (
        F.when(t.rlike(NUMERIC_TEXT), t.try_cast("double"))
        .when(t.rlike(INFINITY_TEXT),
              F.when(t.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that comparisons and aggregates treat it as missing."""
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even(c: Column, digits: int) -> Column:
    """``x * 10^d`` rounded to the nearest integer with halves to even, divided by ``10^d``:
    0.125 gives 0.12 at two decimals, as a display rounding of binary doubles does."""
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def fixed_decimals(c: Column, digits: int) -> Column:
    """Correctly rounded fixed-point text of a double without thousands separators."""
    return F.regexp_replace(F.format_number(c, digits), ",", "")


def significance_stars(p: Column) -> Column:
    """``***``, ``**`` and ``*`` for p strictly below 0.01, 0.05 and 0.10."""
    return (F.when(p < 0.01, "***").when(p < 0.05, "**").when(p < 0.10, "*").otherwise(""))


def normalized_name(c: Column, underscores: bool = True) -> Column:
    """Column-name normalisation as an expression: trim, lower-case, spaces to underscores."""
    out = F.lower(strip_whitespace(c))
    return F.regexp_replace(out, " ", "_") if underscores else out


def normalize_name(name: str, underscores: bool = True) -> str:
    """The same normalisation for one name held on the driver (a schema field)."""
    out = name.strip().lower()
    return out.replace(" ", "_") if underscores else out

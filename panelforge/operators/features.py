"""Derived variables and distribution-based transforms: ratios, logs, interactions,
winsorizing and the three binning rules (equal-width right-closed cuts, left-closed histogram
bins and quantile splits).

Whole-sample statistics (bounds, min and max, medians) are a handful of numbers: they are
computed by one distributed aggregate, brought to the driver and applied as literals, so the
row-level work stays one narrow, code-generated projection with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import nan_to_null
from .quantiles import quantile_row


def add_ratio(df: DataFrame, name: str, num: str, den: str) -> DataFrame:
    """``num / den``; NULL when either is NULL or the denominator is zero."""
    return df.withColumn(name, F.try_divide(nan_to_null(F.col(num)), nan_to_null(F.col(den))))


def add_zero_filled_ratios(df: DataFrame, ratios: dict, den: str) -> DataFrame:
    """``coalesce(num, 0) / den`` for each ``name: num``; the source columns keep their NULLs."""
    d = nan_to_null(F.col(den))
    return df.withColumns({name: F.try_divide(F.coalesce(nan_to_null(F.col(num)), F.lit(0.0)), d)
                           for name, num in ratios.items()})


def add_log(df: DataFrame, name: str, col: str) -> DataFrame:
    """Natural log where the value is positive, otherwise NULL."""
    c = nan_to_null(F.col(col))
    return df.withColumn(name, F.when(c > 0, F.log(c)))


def add_interaction(df: DataFrame, name: str, a: str, b: str, if_absent: bool = False) -> DataFrame:
    """``a * b`` (uncentred). With ``if_absent`` an existing column is kept."""
    if if_absent and name in df.columns:
        return df
    return df.withColumn(name, F.col(a) * F.col(b))


def _clip(c: Column, lo: float | None, hi: float | None) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (``greatest`` alone would turn NULL into ``lo``)."""
    if lo is None or hi is None:
        return c
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def winsor_bounds(df: DataFrame, cols, lower: float = 0.01, upper: float = 0.99) -> dict:
    """Pooled interpolated ``lower`` and ``upper`` quantiles per column: ``{col: (lo, hi)}``."""
    q = quantile_row(df, cols, [lower, upper])
    return {c: (q.get((c, float(lower))), q.get((c, float(upper)))) for c in cols}


def winsorize(df: DataFrame, cols, lower: float = 0.01, upper: float = 0.99,
              bounds: dict | None = None) -> DataFrame:
    """Clip each column to its pooled quantile bounds; no row is dropped."""
    bounds = bounds or winsor_bounds(df, cols, lower, upper)
    return df.withColumns({c: _clip(F.col(c), *bounds[c]) for c in cols})


def _linspace(lo: float, hi: float, n: int) -> list[float]:
    """Equal-width edges ``lo + i * step`` with the last edge exactly ``hi``."""
    step = (hi - lo) / n
    return [lo + i * step for i in range(n)] + [hi]


def column_range(df: DataFrame, col: str) -> tuple:
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return row.lo, row.hi


def cut_edges(lo: float, hi: float, n: int) -> list[float]:
    """Edges of ``n`` equal-width right-closed bins over [lo, hi]. The lowest edge moves down
    by 0.1% of the range so the minimum falls inside bin 0; a constant column is first widened
    by 0.1% of its value on each side (0.001 at zero)."""
    if lo is None:
        return []
    if lo == hi:
        lo = lo - (0.001 * abs(lo) if lo != 0 else 0.001)
        hi = hi + (0.001 * abs(hi) if hi != 0 else 0.001)
        return _linspace(lo, hi, n)
    edges = _linspace(lo, hi, n)
    edges[0] = edges[0] - (hi - lo) * 0.001
    return edges


def _count_edges(x: Column, edges: list[float], strict: bool) -> Column:
    """Number of the given edges below ``x`` (``<`` when strict, else ``<=``). Edges are sorted,
    so a balanced CASE tree needs only log2(len(edges)) comparisons per row."""
    def tree(lo: int, hi: int) -> Column:
        # count of edges[lo:hi] below x, knowing all of edges[:lo] are below
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        below = (F.lit(edges[mid]) < x) if strict else (F.lit(edges[mid]) <= x)
        return F.when(below, tree(mid + 1, hi)).otherwise(tree(lo, mid))
    return tree(0, len(edges))


def cut_bin(x: Column, edges: list[float]) -> Column:
    """Right-closed bin index: the number of inner edges strictly below ``x``; NULL stays NULL."""
    inner = edges[1:-1]
    return F.when(x.isNotNull(), _count_edges(x, inner, strict=True).cast("int"))


def histogram_edges(lo: float, hi: float, n: int) -> list[float]:
    """Edges of ``n`` equal-width left-closed bins over [lo, hi] (the last bin also closed on
    the right); a constant column spans [lo - 0.5, hi + 0.5]."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return _linspace(lo, hi, n)


def histogram_bin(x: Column, edges: list[float]) -> Column:
    """Left-closed bin index: the number of inner edges at or below ``x``."""
    return F.when(x.isNotNull(), _count_edges(x, edges[1:-1], strict=False).cast("int"))


def bin_equal_width(df: DataFrame, col: str, n: int, name: str = "bin") -> tuple[DataFrame, list]:
    """Add the right-closed equal-width bin of ``col`` over its sample range; returns the frame
    and the edges (the bounds of bin ``i`` are ``edges[i]`` and ``edges[i + 1]``)."""
    lo, hi = column_range(df, col)
    edges = cut_edges(lo, hi, n)
    if not edges:
        return df.withColumn(name, F.lit(None).cast("int")), edges
    return df.withColumn(name, cut_bin(F.col(col), edges)), edges


def median_split_edges(df: DataFrame, col: str) -> list[float]:
    """Edges [min, median, max] of a two-way quantile split; repeated edges are an error."""
    lo, hi = column_range(df, col)
    med = quantile_row(df, [col], [0.5]).get((col, 0.5))
    if lo is None or not (lo < med < hi):
        raise ValueError(f"quantile edges of {col} are not unique: {lo}, {med}, {hi}")
    return [lo, med, hi]


def bin_quantile(df: DataFrame, col: str, labels=("Low Leverage", "High Leverage"),
                 name: str = "grp") -> DataFrame:
    """Split at the median: ``labels[0]`` when ``col <= median`` (ties go low), else
    ``labels[1]``; NULL stays NULL."""
    _, med, _ = median_split_edges(df, col)
    c = F.col(col)
    return df.withColumn(name, F.when(c.isNull(), F.lit(None).cast("string"))
                         .when(c <= F.lit(med), F.lit(labels[0])).otherwise(F.lit(labels[1])))

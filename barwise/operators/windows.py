"""Row-count window indicators over a per-series time order.

Every frame counts rows and ends at the current row, so calendar gaps do not
matter, only bar positions.  All expressions share one
``partitionBy(series).orderBy(time)`` spec, which Spark evaluates in a single
Window node after a single sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(series_key: Sequence[str], time_col: str = "bar_time") -> WindowSpec:
    return Window.partitionBy(*series_key).orderBy(F.col(time_col).asc())


def trailing(w: WindowSpec, rows: int) -> WindowSpec:
    """The last ``rows`` rows up to and including the current one."""
    return w.rowsBetween(-(rows - 1), Window.currentRow)


def running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def position(w: WindowSpec) -> Column:
    """1-based position of the bar in its series."""
    return F.row_number().over(w)


def prev_value(col: str, w: WindowSpec) -> Column:
    return F.lag(F.col(col), 1).over(w)


def sma_strict(col: str, w: WindowSpec, window: int = 20) -> Column:
    """Mean of the last ``window`` values, NULL unless all of them exist.

    When the frame is flat (min == max) the value itself is returned, so 20
    equal closes give exactly that close instead of a summation artefact
    such as 100.09999999999997.
    """
    frame = trailing(w, window)
    full = F.count(F.col(col)).over(frame) == window
    flat = F.min(F.col(col)).over(frame) == F.max(F.col(col)).over(frame)
    return F.when(full, F.when(flat, F.col(col)).otherwise(F.avg(F.col(col)).over(frame)))


def sma_partial(col: str, w: WindowSpec, window: int) -> Column:
    """Mean of the present values among the last ``window`` rows; NULL only
    when none is present."""
    frame = trailing(w, window)
    flat = F.min(F.col(col)).over(frame) == F.max(F.col(col)).over(frame)
    return F.when(flat, F.min(F.col(col)).over(frame)).otherwise(F.avg(F.col(col)).over(frame))


def bollinger(
    col: str, w: WindowSpec, window: int = 20, dev: float = 2.0
) -> tuple[Column, Column, Column]:
    """(middle, upper, lower) bands: strict mean +/- ``dev`` population
    standard deviations of the same ``window`` values."""
    frame = trailing(w, window)
    mid = sma_strict(col, w, window)
    sigma = F.stddev_pop(F.col(col)).over(frame)
    full = F.count(F.col(col)).over(frame) == window
    upper = F.when(full, mid + F.lit(dev) * sigma)
    lower = F.when(full, mid - F.lit(dev) * sigma)
    return mid, upper, lower


def present_count(col: str, w: WindowSpec) -> Column:
    """Number of present values so far in the series."""
    return F.count(F.col(col)).over(running(w))


def gain_loss(col: str, w: WindowSpec) -> tuple[Column, Column]:
    """Upward and downward moves against the previous bar; 0 when either
    value is missing (``greatest`` skips NULL)."""
    d = F.col(col) - F.lag(F.col(col), 1).over(w)
    return F.greatest(d, F.lit(0.0)), F.greatest(-d, F.lit(0.0))


def top_rows(df: DataFrame, w: WindowSpec, k: int, name: str = "rank") -> DataFrame:
    """First ``k`` rows per partition in window order, with their rank.
    Catalyst plans this as a per-partition group limit before the shuffle."""
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)

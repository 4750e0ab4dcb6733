"""Technical indicators on bar series, as one composable transform.

``add_indicators`` adds any subset of the catalogue below to a DataFrame of
bars.  Rolling means, bands and lags are window expressions over one
``partitionBy(series).orderBy(time)`` spec; the exponential family (EMA,
MACD, RSI) is one streaming fold (``smoothing.exponential_fold``) placed
after the windows, so the chain needs a single shuffle on the series key
(none if the input is already partitioned by it, as ``current_series``
leaves it).

Catalogue (defaults in ``IndicatorParams``):

- ``n``: 1-based bar position in the series.
- ``is_last``: true on the series' latest bar (a ``lead`` in the same
  window, so picking the latest bar needs no further shuffle).
- ``prev_close``: close of the preceding bar.
- ``sma_strict``: mean of the last 20 closes, NULL unless all 20 exist.
- ``sma_20`` / ``sma_50``: mean of the present closes among the last 20/50
  bars (defined from the first bar on).
- ``bb_m``, ``bb_h``, ``bb_l``: strict 20-bar mean and +/- 2 population
  standard deviations.
- ``ema_12`` / ``ema_26``: exponential means (span 12/26) seeded with the
  first present close.
- ``macd``: ema_12 - ema_26 once 26 closes have been present.
- ``macd_signal``: span-9 exponential mean of ``macd`` seeded at its first
  value, shown from its ninth value on.
- ``macd_hist``: macd - macd_signal.
- ``rsi_14``: relative strength index; gains and losses are smoothed with
  a = 1/14 from a zero start, NULL for the first 13 bars, 100 when the
  smoothed loss is 0.
- ``prev_ema_12`` / ``prev_sma_strict``: the previous bar's values.
- ``backtest``: the long-only EMA-over-strict-SMA rule, as columns
  ``position``, ``step``, ``entry_price``, ``entry_time`` and ``pnl``
  (see ``smoothing.Crossover``).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.operators import windows as win
from barwise.operators.smoothing import Crossover, Smoother, exponential_fold, span_alpha

FEATURE_COLUMNS = (
    "sma_20",
    "sma_50",
    "ema_12",
    "ema_26",
    "macd",
    "macd_signal",
    "macd_hist",
    "rsi_14",
    "bb_h",
    "bb_l",
    "bb_m",
)
SIGNAL_COLUMNS = ("sma_strict", "ema_12", "rsi_14")

_EXPONENTIAL = {"ema_12", "ema_26", "macd", "macd_signal", "macd_hist", "rsi_14", "prev_ema_12", "backtest"}


@dataclass(frozen=True)
class IndicatorParams:
    sma_window: int = 20
    long_window: int = 50
    fast: int = 12
    slow: int = 26
    signal: int = 9
    rsi_window: int = 14
    band_window: int = 20
    band_dev: float = 2.0


def add_indicators(
    bars: DataFrame,
    series_key: Sequence[str],
    columns: Iterable[str],
    time_col: str = "bar_time",
    close: str = "close",
    params: IndicatorParams = IndicatorParams(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``bars`` with the requested indicator columns appended.

    ``bars`` must hold one row per (series_key, time_col).  ``keep`` limits
    the other columns carried along (the Python fold cannot prune unused
    columns itself, so naming them saves Arrow transfer).
    """
    requested = list(dict.fromkeys(columns))
    if keep is not None:
        bars = bars.select(*dict.fromkeys([*series_key, time_col, close, *keep]))
    return _series_path(bars, series_key, requested, time_col, close, params)


def _series_path(bars, series_key, want, time_col, close, params):
    """Window expressions then the exponential fold, per series."""
    want = list(want)
    unknown = set(want) - {"n", "is_last", "prev_close", "prev_sma_strict", "sma_strict", "bb_m", "bb_h", "bb_l", "sma_20", "sma_50"} - _EXPONENTIAL
    if unknown:
        raise ValueError(f"unknown indicator columns: {sorted(unknown)}")
    p = params
    w = win.series_window(list(series_key), time_col)
    need_exp = bool(_EXPONENTIAL & set(want))
    need_rsi = "rsi_14" in want
    need_macd = bool({"macd", "macd_signal", "macd_hist"} & set(want))
    need_signal = bool({"macd_signal", "macd_hist"} & set(want))

    exprs = []
    internal = []
    if "n" in want or need_rsi:
        exprs.append(win.position(w).alias("n"))
        if "n" not in want:
            internal.append("n")
    if "is_last" in want:
        exprs.append(F.lead(F.col(time_col), 1).over(w).isNull().alias("is_last"))
    if "prev_close" in want:
        exprs.append(win.prev_value(close, w).alias("prev_close"))
    if ("backtest" in want or "prev_sma_strict" in want) and "sma_strict" not in want:
        want.append("sma_strict")
        internal.append("sma_strict")
    if "sma_strict" in want:
        exprs.append(win.sma_strict(close, w, p.sma_window).alias("sma_strict"))
    if "sma_20" in want:
        exprs.append(win.sma_partial(close, w, p.sma_window).alias("sma_20"))
    if "sma_50" in want:
        exprs.append(win.sma_partial(close, w, p.long_window).alias("sma_50"))
    if {"bb_m", "bb_h", "bb_l"} & set(want):
        mid, upper, lower = win.bollinger(close, w, p.band_window, p.band_dev)
        for name, expr in (("bb_m", mid), ("bb_h", upper), ("bb_l", lower)):
            if name in want:
                exprs.append(expr.alias(name))
    if need_macd:
        exprs.append(win.present_count(close, w).alias("_present"))
        internal.append("_present")
    if need_rsi:
        gain, loss = win.gain_loss(close, w)
        exprs += [gain.alias("_gain"), loss.alias("_loss")]
        internal += ["_gain", "_loss"]
    if not exprs:
        # A window keeps the series partitioning the fold relies on.
        exprs.append(win.position(w).alias("_n"))
        internal.append("_n")
    out = bars.select("*", *exprs)
    if "prev_sma_strict" in want:
        # Same window spec: Spark reuses the partitioning and the sort.
        out = out.withColumn("prev_sma_strict", F.lag("sma_strict", 1).over(w))

    if need_exp:
        smoothers = []
        lags = ["ema_12"] if "prev_ema_12" in want else []
        cross = Crossover("ema_12", "sma_strict", close) if "backtest" in want else None
        if {"ema_12", "prev_ema_12", "backtest"} & set(want) or need_macd:
            smoothers.append(Smoother("ema_12", close, span_alpha(p.fast)))
        if "ema_26" in want or need_macd:
            smoothers.append(Smoother("ema_26", close, span_alpha(p.slow)))
        counts: list[str] = []
        macd_spec = None
        if need_macd:
            macd_spec = ("ema_12", "ema_26", "_present", p.slow)
            if need_signal:
                smoothers.append(Smoother("_signal", "macd", span_alpha(p.signal)))
                counts.append("macd")
        if need_rsi:
            smoothers.append(Smoother("_up", "_gain", 1.0 / p.rsi_window))
            smoothers.append(Smoother("_down", "_loss", 1.0 / p.rsi_window))
            internal += ["_up", "_down"]
        out = exponential_fold(
            out, list(series_key), time_col, smoothers, macd=macd_spec, counts=counts, lags=lags, crossover=cross
        )
        if need_signal:
            internal += ["_signal", "macd_obs"]
            out = out.withColumn(
                "macd_signal", F.when(F.col("macd_obs") >= p.signal, F.col("_signal"))
            )
            if "macd_hist" in want:
                out = out.withColumn("macd_hist", F.col("macd") - F.col("macd_signal"))
        if need_rsi:
            up, down = F.col("_up"), F.col("_down")
            rsi = F.when(
                F.col("n") >= p.rsi_window,
                F.when(down == 0.0, F.lit(100.0)).otherwise(
                    F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + up / down)
                ),
            )
            out = out.withColumn("rsi_14", rsi)
        drop = [c for c in ("ema_12", "ema_26", "macd") if c not in want and c in out.columns]
        if "macd_signal" not in want:
            drop.append("macd_signal")
        internal += drop
    return out.drop(*[c for c in dict.fromkeys(internal) if c in out.columns])

"""Signals as they stood when each bar arrived, beside those of today's bars.

Bars arrive late and are corrected later, and every correction changes the
averages of all later bars.  Instead of computing the averages anew for each
bar, the rows of a series are gone through in order of arrival.  Rows that
arrive in bar order form a run and are computed together; a late row takes the
averages back to its bar, from where the next run goes on.  So a row costs as
many steps as it is late.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from barwise.functions.labels import BUY, SELL
from barwise.operators.smoothing import span_alpha

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEAN_BARS = 20
ALPHA = span_alpha(12)
SIGNALS = (
    "symbol string, interval string, bar_time timestamp_ntz, known_at timestamp, shown_signal string, final_signal string"
)


def strict_mean(close: np.ndarray, window: int = MEAN_BARS) -> np.ndarray:
    """Mean of the last ``window`` closes, NaN unless all are present; equal
    closes give exactly that close."""
    out = np.full(len(close), np.nan)
    if len(close) >= window:
        frames = np.lib.stride_tricks.sliding_window_view(close, window)
        total = np.zeros(len(frames))
        for i in range(window):  # oldest first, as a window average adds them
            total += frames[:, i]
        flat = frames.min(axis=1) == frames.max(axis=1)
        out[window - 1 :] = np.where(flat, frames[:, 0], total / window)
    return out


def shown_and_final(bar: np.ndarray, fetched: np.ndarray, close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each bar's signal is BUY: from the rows fetched until its first
    row arrived, and from all rows.

    ``bar`` numbers the bars of one series from 0; rows are sorted by bar and
    ``fetched``, without copies.  A missing close is NaN."""
    n = int(bar[-1]) + 1 if len(bar) else 0
    value, average = np.full(n, np.nan), np.full(n, np.nan)
    there, buy, shown = (np.zeros(n, bool) for _ in range(3))
    valid = 0  # averages of the bars before this one are up to date

    def go_on(last: int) -> None:
        reach = 2 * MEAN_BARS
        while True:  # far enough back for the mean and the latest present close
            start = max(valid - reach, 0)
            before = np.flatnonzero(there[start:valid]) + start
            present = np.flatnonzero(~np.isnan(value[before]))
            if start == 0 or (len(before) >= MEAN_BARS and len(present)):
                break
            reach *= 2
        new = np.flatnonzero(there[valid : last + 1]) + valid
        known = np.concatenate([before, new])
        seed = int(present[-1]) if len(present) else 0
        smoothed = value[known[seed:]]
        if len(present):
            smoothed[0] = average[known[seed]]
        smoothed = pd.Series(smoothed).ewm(alpha=ALPHA, adjust=False).mean().to_numpy()
        average[new] = smoothed[len(smoothed) - len(new) :]
        buy[new] = average[new] > strict_mean(value[known])[len(before) :]

    order = np.lexsort((bar, fetched))
    first = np.append(True, bar[1:] != bar[:-1])[order] if n else np.zeros(0, bool)
    cuts = np.flatnonzero(np.diff(bar[order]) <= 0) + 1
    for run, fresh in zip(np.split(order, cuts), np.split(first, cuts)):
        if not len(run):
            continue
        value[bar[run]], there[bar[run]] = close[run], True
        valid = min(valid, int(bar[run[0]]))
        if fresh.any():
            arrived = bar[run[fresh]]
            go_on(int(arrived[-1]))
            shown[arrived] = buy[arrived]
            valid = int(arrived[-1]) + 1
    if valid < n:
        go_on(n - 1)
    return shown, buy


def signals_over_time(rows: DataFrame) -> DataFrame:
    """known_at, shown_signal and final_signal of every bar of ``rows`` (symbol,
    interval, bar_time, fetched_at, close).

    A task holds the rows of one series; the calendar bounds them (about 35,000
    bars of 15 minutes in a year)."""

    def judge(series: pa.Table) -> pa.Table:
        series = series.sort_by([("bar_time", "ascending"), ("fetched_at", "ascending")])
        time, fetched = (series.column(c).cast(pa.int64()).to_numpy() for c in ("bar_time", "fetched_at"))
        new_bar = np.append(True, time[1:] != time[:-1])
        once = new_bar | np.append(True, fetched[1:] != fetched[:-1])
        close = series.column("close").to_numpy().astype(float)
        shown, final = shown_and_final((np.cumsum(new_bar) - 1)[once], fetched[once], close[once])
        out = series.select(["symbol", "interval", "bar_time", "fetched_at"]).filter(pa.array(new_bar))
        out = out.rename_columns(["symbol", "interval", "bar_time", "known_at"])
        for name, buy in (("shown_signal", shown), ("final_signal", final)):
            out = out.append_column(name, pa.array(np.where(buy, BUY, SELL), pa.string()))
        return out

    rows = rows.select("symbol", "interval", "bar_time", "fetched_at", "close")
    return rows.groupBy("symbol", "interval").applyInArrow(judge, SIGNALS)

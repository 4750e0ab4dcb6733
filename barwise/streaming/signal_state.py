"""Per-symbol indicator state for streams of final bars.

``stream_signals`` keeps, per symbol, what the next bar needs: its position
n, the last 20 closes, the EMA 12 value with its run of missing closes, the
two RSI smoothers and the last close.  It is a ``groupBy(symbol)``
``applyInPandasWithState`` step, so Spark checkpoints the state with the
stream and a restart resumes exactly where the last committed batch ended.

Input bars must reach it in time order per symbol, each once; a bar at or
before the symbol's last processed time is ignored, which makes replays
after a failure harmless.  New bars of a symbol are computed together, with
the smoothing of the batch jobs continued from the state.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from barwise.functions import labels
from barwise.operators.smoothing import _ewm, _trailing_missing

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SMA_WINDOW = 20
EMA_ALPHA = 2.0 / 13.0
RSI_ALPHA = 1.0 / 14.0
RSI_WINDOW = 14

OUTPUT = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_time", T.TimestampNTZType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("sma_20", T.DoubleType()),
        T.StructField("ema_12", T.DoubleType()),
        T.StructField("rsi_14", T.DoubleType()),
    ]
)

STATE = T.StructType(
    [
        T.StructField("last_time", T.TimestampNTZType()),
        T.StructField("n", T.LongType()),
        T.StructField("closes", T.ArrayType(T.DoubleType())),
        T.StructField("ema", T.DoubleType()),
        T.StructField("ema_gap", T.LongType()),
        T.StructField("up", T.DoubleType()),
        T.StructField("down", T.DoubleType()),
        T.StructField("last_close", T.DoubleType()),
    ]
)


def _strict_mean(closes: np.ndarray) -> np.ndarray:
    """Mean of every SMA_WINDOW closes in a row; NaN if one is missing."""
    rows = np.lib.stride_tricks.sliding_window_view(closes, SMA_WINDOW)
    return np.where(rows.min(axis=1) == rows.max(axis=1), rows[:, -1], rows.mean(axis=1))


def _step_bars(key, batches: Iterator[pd.DataFrame], state):
    """All new bars of a symbol at once, continued from its state."""
    frames = [b for b in batches if not b.empty]
    if not frames:
        return
    last_time, n, closes, ema, gap, up, down, last_close = state.get if state.exists else (None, 0, [], None, 0, None, None, None)
    bars = pd.concat(frames).sort_values("bar_time").drop_duplicates("bar_time")
    if last_time is not None:
        bars = bars[bars["bar_time"] > pd.Timestamp(last_time)]
    if bars.empty:
        return
    new = bars["close"].to_numpy(dtype=float)
    one = np.zeros(len(new), dtype=int)  # a single series

    def smoothed(values: np.ndarray, alpha: float, value: float | None, missing: int = 0) -> np.ndarray:
        return _ewm(values, one, alpha, None if value is None else (value, missing))

    kept = np.full(SMA_WINDOW - 1, np.nan)
    if closes:
        earlier = np.array(closes, dtype=float)[1 - SMA_WINDOW :]
        kept[-len(earlier) :] = earlier
    closes = np.append(kept, new)
    change = np.nan_to_num(np.diff(new, prepend=np.nan if last_close is None else last_close))
    emas = smoothed(new, EMA_ALPHA, ema, gap)
    ups = smoothed(np.maximum(change, 0.0), RSI_ALPHA, up)
    downs = smoothed(np.maximum(-change, 0.0), RSI_ALPHA, down)
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = np.where(downs == 0.0, 100.0, 100.0 - 100.0 / (1.0 + ups / downs))
    number = n + np.arange(1, len(new) + 1)
    yield pd.DataFrame({
        "symbol": key[0], "bar_time": bars["bar_time"].to_numpy(), "close": new, "sma_20": _strict_mean(closes),
        "ema_12": emas, "rsi_14": np.where(number >= RSI_WINDOW, rsi, np.nan),
    })

    def present(value: float) -> float | None:
        return None if np.isnan(value) else float(value)

    missing = _trailing_missing(new, 0, gap) if present(emas[-1]) is not None else 0
    state.update((
        bars["bar_time"].iloc[-1].to_pydatetime(), int(number[-1]), [present(c) for c in closes[-SMA_WINDOW:]],
        present(emas[-1]), missing, float(ups[-1]), float(downs[-1]), present(new[-1]),
    ))


def stream_signals(bars: DataFrame) -> DataFrame:
    """Strict SMA 20, EMA 12, RSI 14 and labels for a stream of final bars
    (columns symbol, bar_time, close)."""
    raw = bars.select("symbol", "bar_time", "close").groupBy("symbol").applyInPandasWithState(
        _step_bars, OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout
    )
    return raw.select(
        "symbol",
        "bar_time",
        "close",
        "sma_20",
        "ema_12",
        "rsi_14",
        labels.trend_label().alias("trend"),
        labels.rsi_zone().alias("rsi_zone"),
        labels.trade_signal().alias("signal"),
    )

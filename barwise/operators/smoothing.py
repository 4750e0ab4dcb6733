"""Exponential smoothing per series as a streaming, order-preserving fold.

Each value depends on the previous output, which no Spark window aggregate
expresses.  The rows are hash-partitioned by series and sorted by time
(normally by the window step that runs first), then ``mapInPandas`` walks
each partition's Arrow batches in order.  Within a batch pandas' compiled
``groupby().ewm(adjust=False)`` smooths every series; the last series' state
(value and trailing run of missing inputs) is carried into the next batch.
Memory stays at one Arrow batch however long a series is, unlike a grouped
``applyInPandas`` that materialises a whole group.

Smoothing rule (pandas ``ewm(alpha=a, adjust=False)``): the first present
input seeds the value; at a later present input ``x`` after ``g`` missing
inputs, with ``w = (1-a)**(g+1)``, the value becomes ``(w*p + a*x)/(w + a)``;
an input equal to the current value leaves it exactly unchanged; a missing
input repeats the value.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark import cloudpickle

# Ship this module's functions with the tasks, so Python workers need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Smoother:
    """Output column ``name`` smooths input column ``source`` with ``alpha``.

    ``source`` may name an earlier smoother's output or the MACD difference
    ``macd`` computed inside the fold.
    """

    name: str
    source: str
    alpha: float


def span_alpha(span: int) -> float:
    return 2.0 / (span + 1.0)


def gap_limit(alpha: float) -> int:
    """Missing inputs after which the old weight (1-a)**g underflows to 0.0.

    Seeding a carried value with more missing rows than this gives exactly
    the same result as seeding it with the true (longer) run."""
    if alpha >= 1.0:
        return 1
    return int(math.ceil(760.0 / -math.log1p(-alpha))) + 1


def _ewm(values: np.ndarray, gid: np.ndarray, alpha: float, seed: tuple[float, int] | None) -> np.ndarray:
    """pandas ``ewm(adjust=False)`` per contiguous group; ``seed`` continues
    the first group from a previous batch (value, trailing missing count)."""
    skip = 0
    if seed is not None and not np.isnan(seed[0]):
        gap = min(seed[1], gap_limit(alpha))
        pre = np.full(1 + gap, np.nan)
        pre[0] = seed[0]
        values = np.concatenate([pre, values])
        gid = np.concatenate([np.full(1 + gap, gid[0]), gid])
        skip = 1 + gap
    out = (
        pd.Series(values)
        .groupby(gid, sort=False)
        .ewm(alpha=alpha, adjust=False)
        .mean()
        .to_numpy()
    )
    return out[skip:]


def _trailing_missing(values: np.ndarray, start: int, prior: int) -> int:
    """Missing inputs after the last present one in ``values[start:]``."""
    tail = values[start:]
    present = np.flatnonzero(~np.isnan(tail))
    if present.size == 0:
        return prior + tail.size
    return int(tail.size - 1 - present[-1])


def _group_ids(keys: pd.DataFrame) -> np.ndarray:
    """Contiguous group number per row of a batch sorted by ``keys``."""
    change = np.zeros(len(keys), dtype=bool)
    change[0] = True
    for col in keys.columns:
        v = keys[col].to_numpy()
        if len(v) > 1:
            change[1:] |= v[1:] != v[:-1]
    return np.cumsum(change)


@dataclass(frozen=True)
class Crossover:
    """Long-only rule walked in the same pass: go long when ``fast > slow``,
    flat when ``fast < slow``, otherwise (tie or a missing side) keep the
    position; fills at ``price`` of the signal bar.

    Emits ``position`` (0/1 after the bar), ``step`` (+1 entry, -1 exit, 0),
    ``entry_price`` and ``entry_time`` of the latest entry at or before the
    bar, and ``pnl`` (price - entry price) on exit bars."""

    fast: str
    slow: str = ""
    price: str = "close"
    # Level mode: long when ``fast < low``, flat when ``fast > high``.
    low: float | None = None
    high: float | None = None


def _ffill(values: pd.Series, gid: np.ndarray, carry, cont: bool) -> pd.Series:
    """Forward fill within groups; the first group starts from ``carry``."""
    out = values.groupby(gid, sort=False).ffill()
    if cont and carry is not None:
        first = (gid == gid[0]) & out.isna().to_numpy()
        if first.any():
            out = out.copy()
            out[first] = carry
    return out


def _shift(values: pd.Series, gid: np.ndarray, carry, cont: bool) -> pd.Series:
    """Previous row's value within groups; the first row may take ``carry``."""
    out = values.groupby(gid, sort=False).shift(1)
    if cont and carry is not None:
        out = out.copy()
        out.iloc[0] = carry
    return out


def exponential_fold(
    df: DataFrame,
    series_key: Sequence[str],
    time_col: str,
    smoothers: Sequence[Smoother],
    macd: tuple[str, str, str, int] | None = None,
    counts: Sequence[str] = (),
    lags: Sequence[str] = (),
    crossover: Crossover | None = None,
    rsi: tuple[str, str, str, int] | None = None,
) -> DataFrame:
    """Append smoothed columns to ``df``.

    ``df`` must hold every row of a series in one partition (any hash
    partitioning on ``series_key`` does; a preceding window over the series
    provides it).  ``macd = (fast, slow, count_col, warmup)`` derives column
    ``macd`` = fast - slow where ``count_col >= warmup`` before the smoothers
    that read it.  ``counts`` names smoother sources whose running count of
    present values is also emitted, as ``<source>_obs``.  ``lags`` names
    smoother outputs also emitted for the previous bar, as ``prev_<name>``.
    ``crossover`` walks the long-only rule in the same pass.  ``rsi = (up,
    down, n_col, window)`` derives ``_rsi`` from two smoothers for rules
    that trade on it.

    Everything that depends on the smoothed values and on bar order happens
    here, because Spark cannot see that the output is still partitioned by
    series: a window after this step would shuffle again.
    """
    key = list(series_key)
    ordered = df.sortWithinPartitions(*key, time_col)
    new_fields = [T.StructField(s.name, T.DoubleType()) for s in smoothers]
    if macd is not None:
        new_fields.insert(0, T.StructField("macd", T.DoubleType()))
    new_fields += [T.StructField(f"{c}_obs", T.LongType()) for c in counts]
    new_fields += [T.StructField(f"prev_{c}", T.DoubleType()) for c in lags]
    if crossover is not None:
        time_type = df.schema[time_col].dataType
        new_fields += [
            T.StructField("position", T.IntegerType()),
            T.StructField("step", T.IntegerType()),
            T.StructField("entry_price", T.DoubleType()),
            T.StructField("entry_time", time_type),
            T.StructField("pnl", T.DoubleType()),
        ]
    lag_cols = list(lags)
    schema = T.StructType(list(df.schema.fields) + new_fields)
    specs = list(smoothers)
    count_cols = list(counts)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state_key = None
        state: dict[str, tuple[float, int]] = {}
        obs_state: dict[str, int] = {}
        lag_state: dict[str, float] = {}
        cross_state: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            gid = _group_ids(pdf[key])
            first_key = tuple(pdf[key].iloc[0])
            cont = state_key is not None and first_key == state_key
            last_start = int(np.searchsorted(gid, gid[-1]))
            cols: dict[str, np.ndarray] = {}

            def add_macd() -> None:
                fast, slow, count_col, warmup = macd
                if "macd" in cols or fast not in cols or slow not in cols:
                    return
                ready = pdf[count_col].to_numpy() >= warmup
                cols["macd"] = np.where(ready, cols[fast] - cols[slow], np.nan)

            new_state: dict[str, tuple[float, int]] = {}
            for s in specs:
                if macd is not None:
                    add_macd()
                src = cols[s.source] if s.source in cols else pdf[s.source].to_numpy(dtype=float)
                seed = state.get(s.name) if cont else None
                out = _ewm(src, gid, s.alpha, seed)
                cols[s.name] = out
                prior_gap = seed[1] if (seed is not None and last_start == 0) else 0
                new_state[s.name] = (
                    float(out[-1]),
                    _trailing_missing(src, last_start, prior_gap),
                )
            if macd is not None:
                add_macd()
            if rsi is not None:
                up, down = cols[rsi[0]], cols[rsi[1]]
                with np.errstate(divide="ignore", invalid="ignore"):
                    value = np.where(down == 0.0, 100.0, 100.0 - 100.0 / (1.0 + up / down))
                cols["_rsi"] = np.where(pdf[rsi[2]].to_numpy() >= rsi[3], value, np.nan)
            new_obs: dict[str, int] = {}
            for c in count_cols:
                src = cols[c] if c in cols else pdf[c].to_numpy(dtype=float)
                present = (~np.isnan(src)).astype(np.int64)
                run = pd.Series(present).groupby(gid, sort=False).cumsum().to_numpy()
                if cont:
                    run = run + np.where(gid == gid[0], obs_state.get(c, 0), 0)
                cols[f"{c}_obs"] = run
                new_obs[c] = int(run[-1])
            new_lag: dict[str, float] = {}
            for c in lag_cols:
                prev = _shift(pd.Series(cols[c]), gid, lag_state.get(c), cont)
                cols[f"prev_{c}"] = prev.to_numpy(dtype=float)
                new_lag[c] = float(cols[c][-1])
            if crossover is not None:
                fast = cols[crossover.fast] if crossover.fast in cols else pdf[crossover.fast].to_numpy(dtype=float)
                if crossover.low is not None:
                    want = np.where(fast < crossover.low, 1.0, np.where(fast > crossover.high, 0.0, np.nan))
                else:
                    slow = pdf[crossover.slow].to_numpy(dtype=float)
                    want = np.where(fast > slow, 1.0, np.where(fast < slow, 0.0, np.nan))
                pos = _ffill(pd.Series(want), gid, cross_state.get("position"), cont).fillna(0.0)
                prev_pos = _shift(pos, gid, cross_state.get("position"), cont).fillna(0.0)
                step = (pos - prev_pos).to_numpy()
                price = pdf[crossover.price].to_numpy(dtype=float)
                times = pdf[time_col]
                entry_px = _ffill(pd.Series(np.where(step == 1, price, np.nan)), gid, cross_state.get("entry_price"), cont)
                entry_t = _ffill(times.where(step == 1), gid, cross_state.get("entry_time"), cont)
                cols["position"] = pos.to_numpy().astype(np.int32)
                cols["step"] = step.astype(np.int32)
                cols["entry_price"] = entry_px.to_numpy(dtype=float)
                cols["entry_time"] = entry_t.to_numpy()
                cols["pnl"] = np.where(step == -1, price - cols["entry_price"], np.nan)
                last_entry_t = entry_t.iloc[-1]
                cross_state = {
                    "position": float(pos.iloc[-1]),
                    "entry_price": float(entry_px.iloc[-1]),
                    "entry_time": None if pd.isna(last_entry_t) else last_entry_t,
                }
            state_key = tuple(pdf[key].iloc[-1])
            state = new_state
            obs_state = new_obs
            lag_state = new_lag
            out_pdf = pdf.assign(**{f.name: cols[f.name] for f in new_fields})
            yield out_pdf

    return ordered.mapInPandas(fold, schema)

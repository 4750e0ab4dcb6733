"""Past price patterns that look like each asset's latest days.

Every latest pattern is compared with every earlier window of every asset.
Patterns and histories are dealt into blocks; a task compares two blocks by
matrix products and passes on each pattern's best matches only.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import windows as win
from barwise.plans.daily import _daily
from barwise.plans.quality import add_medians
from barwise.sources.tables import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAYS = 20
FOLLOWED_BY = 5
MATCHES = 5
# A history goes to every block of patterns and a pattern to every block of
# histories.  Patterns are short, so many of them fit a block.
PATTERN_BLOCK, HISTORY_BLOCK = 2048, 128
AT_ONCE = 512  # patterns in one matrix product
FOUND = (
    "symbol string, pattern_end timestamp_ntz, match_symbol string, match_end timestamp_ntz, "
    "similarity double, next_change_pct double"
)


def unit_runs(runs: np.ndarray) -> np.ndarray:
    """Each row of closes around its mean, of length 1; equal closes have no shape
    and become NaN.  The dot product of two such rows is their correlation."""
    flat = runs.min(axis=1) == runs.max(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        around = runs - runs.mean(axis=1, keepdims=True)
        return np.where(flat[:, None], np.nan, around / np.sqrt((around * around).sum(axis=1, keepdims=True)))


def most_alike(shapes: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each shape the earliest of the runs most like it, and their
    correlation, rounded to 9 decimals before runs are compared."""
    alike = shapes @ runs.T
    best = alike.argmax(axis=1)
    top = alike[np.arange(len(shapes)), best]
    # Only an earlier run this close to the best can be equal to it once rounded.
    tied = np.flatnonzero((alike > top[:, None] - 2e-9).argmax(axis=1) < best)
    best[tied] = np.clip(alike[tied], -1, 1).round(9).argmax(axis=1)
    return best, np.clip(top, -1, 1).round(9)


def compare_blocks(patterns: pa.Table, histories: pa.Table) -> pa.Table:
    """The best matches of each pattern among these histories."""
    histories = histories.sort_by("symbol")  # the order of equally good matches
    closes = histories["closes"].combine_chunks().flatten().to_numpy()
    ends = np.cumsum(histories["closes"].combine_chunks().value_lengths().to_numpy(), dtype=np.int64)
    shapes = unit_runs(patterns["pattern"].combine_chunks().flatten().to_numpy().reshape(-1, DAYS))
    known = np.flatnonzero(~np.isnan(shapes).any(axis=1))
    similarity = np.full((len(shapes), len(ends)), -2.0)
    last = np.zeros(similarity.shape, np.int64)  # place of the match's last close in ``closes``
    for k, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
        if end - start < DAYS + FOLLOWED_BY:
            continue
        runs = unit_runs(np.lib.stride_tricks.sliding_window_view(closes[start : end - FOLLOWED_BY], DAYS))
        usable = np.flatnonzero(~np.isnan(runs).any(axis=1))
        for some in np.split(known, range(AT_ONCE, len(known), AT_ONCE)) if len(usable) else []:
            best, similarity[some, k] = most_alike(shapes[some], runs[usable])
            last[some, k] = start + usable[best] + DAYS - 1
    ranked = np.argsort(-similarity, axis=1, kind="stable")[:, :MATCHES]
    owner = np.repeat(np.arange(len(shapes)), ranked.shape[1])
    match = ranked.ravel()
    found = similarity[owner, match] >= -1
    owner, match = owner[found], match[found]
    at = last[owner, match]
    return pa.table({
        "symbol": patterns["symbol"].take(owner),
        "pattern_end": patterns["pattern_end"].take(owner),
        "match_symbol": histories["symbol"].take(match),
        "match_end": histories["times"].combine_chunks().flatten().take(pa.array(at)),
        "similarity": similarity[owner, match],
        "next_change_pct": (closes[at + FOLLOWED_BY] - closes[at]) / closes[at] * 100,
    })


def similar_histories(spark: SparkSession, root: str) -> DataFrame:
    """For each asset, the five assets with the window most like its last 20
    closes, and how the price went on in the 5 days after it.

    Closes of 0 and bars whose close jumps away and back are left out."""
    bars = _daily(spark, root).select("symbol", "bar_time", "close").where("close is not null")
    clean = add_medians(bars, ["symbol"]).where("not suspect and close > 0")
    history = F.array_sort(F.collect_list(F.struct("bar_time", "close")))
    histories = clean.groupBy("symbol").agg(history.alias("bars")).select(
        "symbol", F.col("bars.bar_time").alias("times"), F.col("bars.close").alias("closes")
    )
    histories = written(histories, "histories")
    pattern = F.slice("closes", -DAYS, DAYS)
    patterns = histories.where(F.size("closes") >= DAYS).select("symbol", F.element_at("times", -1).alias("pattern_end"), pattern.alias("pattern"))
    patterns = patterns.where(F.array_min("pattern") < F.array_max("pattern"))
    symbols = histories.count()
    blocks = {"pattern_block": 1 + symbols // PATTERN_BLOCK, "history_block": 1 + symbols // HISTORY_BLOCK}

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("symbol"), F.lit(blocks[own])).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1)))
        # Both sides come from one table; a cogroup needs columns of their own.
        df = df.select(*[F.col(c).alias(c) for c in df.columns])
        return df.withColumn(own, block).withColumn(other, every).groupBy("pattern_block", "history_block")

    left = dealt(patterns, "pattern_block", "history_block")
    right = dealt(histories, "history_block", "pattern_block")
    found = left.cogroup(right).applyInArrow(compare_blocks, FOUND)
    order = win.Window.partitionBy("symbol").orderBy(F.desc("similarity"), F.asc("match_symbol"))
    return win.top_rows(found, order, MATCHES, "rank").select(
        "symbol", F.col("rank").cast("int"), "pattern_end", "match_symbol", "match_end", "similarity", "next_change_pct"
    )
